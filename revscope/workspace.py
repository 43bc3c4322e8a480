"""Where jobs keep their outputs, models and checkpoints.

Jobs never pick a machine-local folder on their own: the base folder is the shared one the
cluster names in ``spark.checkpoint.dir`` (or the one set with ``SparkContext.setCheckpointDir``).
Only when neither is set on a local master -- a laptop or a test session -- does
:func:`work_root` create a fresh temporary folder and register it as the checkpoint folder, so
later calls reuse it. On a cluster an unset folder is an error, never a silent local path.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

_OWN_ROOT_KEY = "spark.revscope.workRoot"


def _session_conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def work_root(spark: SparkSession) -> str:
    """Base folder for job outputs: the session's checkpoint folder, or a fresh one if unset."""
    base = _session_conf(spark, "spark.checkpoint.dir")
    if base:
        return base.rstrip("/")
    own = _session_conf(spark, _OWN_ROOT_KEY)
    if own:
        return own
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir adds a random sub-folder; keep outputs beside it.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder shared by all executors (for example on "
            "HDFS or object storage); job outputs and checkpoints are written there"
        )
    root = tempfile.mkdtemp(prefix="revscope-")
    spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    spark.conf.set(_OWN_ROOT_KEY, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir():
        return
    base = _session_conf(spark, "spark.checkpoint.dir")
    if base:
        spark.sparkContext.setCheckpointDir(base)
    else:
        work_root(spark)


def source_key(source_dir: str) -> str:
    """Short stable name for a source folder, so outputs of different inputs do not mix."""
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """Output folder of one job over one source folder, for this release of the package.

    The release is part of the path so that stream checkpoints and saved models written by an
    older definition of a job are never resumed by a newer, possibly incompatible one.
    """
    from revscope import __version__

    return f"{work_root(spark)}/revscope/{__version__}/{job}/{source_key(source_dir)}"


def table_path(source_dir: str, name: str) -> str:
    """Location of ``<name>.parquet`` in a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def path_is_dir(spark: SparkSession, path: str) -> bool:
    """Ask the Hadoop file system (local, HDFS or object store) whether ``path`` is a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder, with all that is in it, that the calling job itself wrote in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder (survives lost executors)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
