"""CSV scans that keep ids, quotes, commas and non-ASCII text intact.

Spark's CSV defaults escape quotes with a backslash; files written by pandas-style tools double
them instead, so ``escape='"'`` is set. Ids are declared as text, because inference would turn
``0516005759`` into a number. ``multiLine`` is on only when asked, since it stops file splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: A file with line breaks inside fields can't be split, so one task reads it whole.
ROWS_PER_FILE = 50_000


def write_csv(df: DataFrame, path: str) -> None:
    """Export ``df`` as CSV with a header, quoting where needed and doubling inner quotes.

    No file holds more than ``ROWS_PER_FILE`` rows, so many tasks can share the reading of a large
    export even if its fields hold line breaks.
    """
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def _reader(spark: SparkSession, multi_line: bool):
    return (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true" if multi_line else "false")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    text_columns: list[str] | None = None,
    long_columns: list[str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV with a header and inferred types.

    Columns named in ``text_columns`` (ids) are never inferred as numbers; whole-number columns
    in ``long_columns`` are widened to ``bigint``. Inference costs an extra pass over the files.
    """
    reader = _reader(spark, multi_line).option("inferSchema", "true")
    inferred = reader.csv(path).schema
    fields = []
    for f in inferred.fields:
        if text_columns and f.name in text_columns:
            fields.append(T.StructField(f.name, T.StringType()))
        elif long_columns and f.name in long_columns and isinstance(
            f.dataType, (T.IntegerType, T.ShortType, T.ByteType)
        ):
            fields.append(T.StructField(f.name, T.LongType()))
        else:
            fields.append(f)
    return _reader(spark, multi_line).schema(T.StructType(fields)).csv(path)


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    multi_line: bool = False,
    missing: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Read CSV against ``schema``; fields that do not fit become NULL instead of failing the job.

    Fields equal to one of the ``missing`` tokens, such as ``NA``, are NULL. Every field is read as text and then converted with ``try_cast``, so a misfit is visible as
    text that is present but does not convert. Returns ``(rows, misfits)``: the typed rows, and a
    one-row count of rows holding at least one field that did not fit.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = _reader(spark, multi_line).schema(as_text).csv(path)
    if missing:
        raw = raw.select(
            *[F.when(~F.col(c).isin(*missing), F.col(c)).alias(c) for c in raw.columns]
        )
    typed = []
    misfit_flags = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            typed.append(F.col(f.name))
            continue
        converted = F.col(f.name).try_cast(f.dataType)
        typed.append(converted.alias(f.name))
        misfit_flags.append(F.col(f.name).isNotNull() & converted.isNull())
    rows = raw.select(*typed)
    any_misfit = F.lit(False)
    for flag in misfit_flags:
        any_misfit = any_misfit | flag
    misfits = raw.agg(F.count_if(any_misfit).alias("rows_not_fitting"))
    return rows, misfits
