"""Streaming jobs: final tables equal the batch results; restarts neither lose nor repeat rows."""

import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from revscope.plans import reviewers

from revscope.streaming import reviews as streams


def _landing(sf01, parts):
    """Split the review table, in its arrival order, into consecutive arriving files."""
    table = pq.read_table(os.path.join(sf01, "reviews.parquet"))
    df = table.to_pandas()
    folder = tempfile.mkdtemp(prefix="run-landing-")
    size = -(-len(df) // parts)
    chunks = [df.iloc[i * size:(i + 1) * size] for i in range(parts)]
    return folder, chunks, table.schema


def _drop(folder, chunk, schema, i):
    pq.write_table(pa.Table.from_pandas(chunk, schema=schema, preserve_index=False),
                   os.path.join(folder, f"part-{i:03d}.parquet"))


def test_ingest_resumes_without_loss_or_repeats(spark, sf01):
    folder, chunks, schema = _landing(sf01, 3)
    out = tempfile.mkdtemp(prefix="run-out-")
    _drop(folder, chunks[0], schema, 0)
    _drop(folder, chunks[1], schema, 1)
    first = streams.run_stream_ingest(spark, folder, out).count()
    assert first == len(chunks[0]) + len(chunks[1])
    again = streams.run_stream_ingest(spark, folder, out).count()
    assert again == first
    _drop(folder, chunks[2], schema, 2)
    final = streams.run_stream_ingest(spark, folder, out)
    batch = reviewers.typed_reviews(spark.read.parquet(os.path.join(sf01, "reviews.parquet")))
    assert final.count() == batch.count()
    assert final.exceptAll(batch).count() == 0 and batch.exceptAll(final).count() == 0
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == batch.where(~F.col("valid")).count()


def test_profiles_and_daily_counts_with_late_rows(spark, sf01):
    folder, chunks, schema = _landing(sf01, 2)
    out_p = tempfile.mkdtemp(prefix="run-out-")
    out_d = tempfile.mkdtemp(prefix="run-out-")
    _drop(folder, chunks[0], schema, 0)
    streams.run_stream_reviewer_profiles(spark, folder, out_p)
    streams.run_stream_daily_reviews(spark, folder, out_d)
    _drop(folder, chunks[1], schema, 1)
    profiles = streams.run_stream_reviewer_profiles(spark, folder, out_p)
    daily = streams.run_stream_daily_reviews(spark, folder, out_d)
    want = reviewers.reviewer_profile_table(
        spark.read.parquet(os.path.join(sf01, "reviews.parquet"))
    ).select(*profiles.columns)
    rounded = [F.round(c, 9).alias(c) if c == "avg_ratings" else F.col(c) for c in profiles.columns]
    assert profiles.select(*rounded).exceptAll(want.select(*rounded)).count() == 0
    assert profiles.count() == want.count()
    raw = pd.read_parquet(os.path.join(sf01, "reviews.parquet"))
    per_day = raw.groupby(pd.to_datetime(raw["unixReviewTime"], unit="s").dt.date).size()
    got = {r.day: r.reviews for r in daily.collect()}
    assert got == per_day.to_dict()


def test_dedup_and_alerts_exactly_once(spark, sf01):
    folder, chunks, schema = _landing(sf01, 2)
    out_u = tempfile.mkdtemp(prefix="run-out-")
    out_a = tempfile.mkdtemp(prefix="run-out-")
    catalog = spark.read.parquet(os.path.join(sf01, "products.parquet"))
    _drop(folder, chunks[0], schema, 0)
    streams.run_stream_review_dedup(spark, folder, out_u)
    streams.run_stream_dangling_reviews(spark, folder, catalog, out_a)
    # A later file repeats rows of the first file, as copies arriving after their originals.
    _drop(folder, pd.concat([chunks[1], chunks[0].head(50)]), schema, 1)
    distinct = streams.run_stream_review_dedup(spark, folder, out_u)
    alerts = streams.run_stream_dangling_reviews(spark, folder, catalog, out_a)
    alerts = streams.run_stream_dangling_reviews(spark, folder, catalog, out_a)
    full = spark.read.parquet(os.path.join(sf01, "reviews.parquet"))
    assert distinct.count() == full.distinct().count()
    assert distinct.exceptAll(full.distinct()).count() == 0
    want = full.select(*streams.ALERT_COLUMNS).join(
        catalog.select("asin").distinct(), "asin", "left_anti").count()
    assert alerts.count() == want + 50 - chunks[0].head(50)["asin"].isin(
        catalog.select("asin").toPandas()["asin"]).sum()



def test_compacted_upserts_read_the_same(spark, sf01):
    folder, chunks, schema = _landing(sf01, 3)
    out = tempfile.mkdtemp(prefix="run-out-")
    _drop(folder, chunks[0], schema, 0)
    streams.run_stream_product_ratings(spark, folder, out, max_files_per_trigger=1)
    _drop(folder, chunks[1], schema, 1)
    before = streams.run_stream_product_ratings(spark, folder, out, max_files_per_trigger=1)
    table_schema = before.schema
    upto = streams.compact_upserts(spark, out, "asin", ["countRating", "meanRating"], table_schema)
    assert upto == 1
    after = streams.current_table(spark, out, "asin", ["countRating", "meanRating"], table_schema)
    assert sorted(after.collect()) == sorted(before.collect())
    _drop(folder, chunks[2], schema, 2)
    final = streams.run_stream_product_ratings(spark, folder, out, max_files_per_trigger=1)
    raw = pd.read_parquet(os.path.join(sf01, "reviews.parquet"))
    want = raw.groupby("asin")["overall"].agg(["count", "mean"])
    got = {r.asin: (r.countRating, r.meanRating) for r in final.collect()}
    assert set(got) == set(want.index)
    for asin, (n, mean) in got.items():
        assert n == want.loc[asin, "count"] and abs(mean - want.loc[asin, "mean"]) < 1e-9


def test_long_change_logs_are_compacted(spark, sf01, monkeypatch):
    monkeypatch.setattr(streams, "COMPACT_BATCHES", 2)
    folder, chunks, schema = _landing(sf01, 3)
    out = tempfile.mkdtemp(prefix="run-out-")
    for number, chunk in enumerate(chunks):
        _drop(folder, chunk, schema, number)
        table = streams.run_stream_product_ratings(spark, folder, out)
    assert [d for d in os.listdir(f"{out}/snapshots") if "=" in d] == ["upto=1"]
    raw = pd.read_parquet(os.path.join(sf01, "reviews.parquet"))
    assert {r.asin: r.countRating for r in table.collect()} == raw.groupby("asin").size().to_dict()


def test_dedup_of_files_in_reverse_date_order(spark, sf01):
    folder, _, schema = _landing(sf01, 1)
    rows = pd.read_parquet(os.path.join(sf01, "reviews.parquet"))
    rows = rows.sort_values("unixReviewTime", ascending=False).reset_index(drop=True)
    out = tempfile.mkdtemp(prefix="run-out-")
    half = len(rows) // 2
    _drop(folder, rows[:half], schema, 0)
    streams.run_stream_review_dedup(spark, folder, out)
    _drop(folder, rows[half:], schema, 1)
    distinct = streams.run_stream_review_dedup(spark, folder, out)
    assert distinct.count() == spark.read.parquet(
        os.path.join(sf01, "reviews.parquet")).distinct().count()


def test_top_products_in_any_file_order_and_after_restarts(spark, sf01):
    folder, chunks, schema = _landing(sf01, 4)
    out = tempfile.mkdtemp(prefix="run-out-")
    for number, chunk in enumerate(reversed(chunks)):  # the newest reviews come first
        _drop(folder, chunk, schema, number)
        if number != 1:
            table = streams.run_stream_top_products(spark, folder, out, k=3, max_files_per_trigger=1)
    raw = pd.read_parquet(os.path.join(sf01, "reviews.parquet"))
    days = pd.to_datetime(raw["unixReviewTime"], unit="s").dt.date
    counts = raw.groupby([days.rename("day"), "asin"]).size().rename("n").reset_index()
    counts = counts.sort_values(["day", "n", "asin"], ascending=[True, False, True])
    counts["rank"] = counts.groupby("day").cumcount() + 1
    want = counts[counts["rank"] <= 3][["day", "rank", "asin", "n"]].itertuples(index=False, name=None)
    assert sorted(tuple(r) for r in table.collect()) == sorted(want)


def test_a_batch_written_again_does_not_read_its_first_try(spark, sf01):
    folder, chunks, schema = _landing(sf01, 2)
    out = tempfile.mkdtemp(prefix="run-out-")
    _drop(folder, chunks[0], schema, 0)
    before = streams.run_stream_top_products(spark, folder, out).collect()
    # What a failed first try of the next batch may leave, made up for the test.
    wrong = spark.createDataFrame(
        [(before[0].day, [(10**6, "made up")])], streams._RANKING_SCHEMA
    )
    streams._write_batch(wrong, f"{out}/changes", 1)
    _drop(folder, chunks[1], schema, 1)
    table = streams.run_stream_top_products(spark, folder, out)
    assert table.where("asin = 'made up'").count() == 0
