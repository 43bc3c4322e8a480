"""Job folders live under the session's shared checkpoint folder, per release and source."""

from revscope import __version__
from revscope.workspace import job_dir, source_key, table_path, work_root


def test_outputs_go_under_the_checkpoint_folder(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    assert work_root(spark) == base.rstrip("/")
    path = job_dir(spark, "reviewer_profiles", "/data/tables/")
    assert path == f"{base.rstrip('/')}/revscope/{__version__}/reviewer_profiles/{source_key('/data/tables')}"


def test_source_keys_are_stable_and_distinct():
    assert source_key("/a/b") == source_key("/a/b/")
    assert source_key("/a/b") != source_key("/a/c")
    assert table_path("/a/b/", "reviews") == "/a/b/reviews.parquet"
