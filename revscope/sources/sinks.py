"""Writers for job outputs: overwrite-in-place tables and nested JSON reports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing earlier output, and return the written table.

    Returning the read-back table means downstream work starts from the durable copy rather than
    recomputing the lineage.
    """
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # An empty partitioned table has no file to tell its columns.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json_report(report: DataFrame, path: str) -> None:
    """Write a small report DataFrame as one JSON file, replacing earlier output.

    Reports are a handful of rows, so a single output file is intended. NULL fields are kept.
    """
    (
        report.coalesce(1)
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .json(path)
    )
