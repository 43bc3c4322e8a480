"""Streaming review jobs: typed ingest, maintained profiles and ratings, daily counts with late
rows, dangling-product alerts and de-duplication.

Each ``run_*`` function starts its query with an available-now trigger (process what has
arrived, then stop) and returns the current output table as a batch DataFrame. Run again on the
same folders, a query resumes from its checkpoint: nothing is lost and nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revscope.functions.columns import text_year, utc_date, vote_counts
from revscope.plans.reviewers import INGEST_REVIEWS_SQL, TYPED_REVIEW_COLUMNS, typed_reviews
from revscope.sources.tables import REVIEW_COLUMNS, REVIEWS_SCHEMA, read_products
from revscope.workspace import path_exists, path_is_dir, table_path

BATCH = "batch_id"
DEFAULT_LATENESS = "450 days"


def review_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream review Parquet files from ``path``: a folder of arriving files, or one file.

    The schema is declared, never inferred per file; files are taken in arrival order.
    """
    reader = spark.readStream.schema(REVIEWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder; a replay of the batch replaces it."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    return spark.read.schema(full).parquet(path)


def latest_per_key(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The current table from a change log: for each key, the row of its latest batch.

    ``max_by`` is aggregated partially in each task, so a key changed in many batches is
    reduced before the shuffle.
    """
    latest = changes.groupBy(key).agg(
        F.max_by(F.struct(*columns), F.col(BATCH)).alias("row")
    )
    return latest.select(key, *[F.col("row")[c].alias(c) for c in columns])


# --- typed ingest ---------------------------------------------------------------------------


def _typed_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], REVIEWS_SCHEMA)
    return typed_reviews(empty).schema


def run_stream_ingest(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest arriving review files into the typed table; malformed rows also to quarantine."""
    typed_path, quarantine_path = f"{out}/typed", f"{out}/quarantine"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        typed = typed_reviews(batch, keep_raw=True).persist()
        try:
            _write_batch(typed.select(*TYPED_REVIEW_COLUMNS), typed_path, batch_id)
            bad = typed.where(~F.col("valid")).select(
                "reviewerID", "asin", "helpful", "unixReviewTime", "reviewTime"
            )
            _write_batch(bad, quarantine_path, batch_id)
        finally:
            typed.unpersist()

    stream = review_stream(spark, source, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(each_batch), f"{out}/checkpoint")
    return _read_batches(spark, typed_path, _typed_schema(spark)).select(*TYPED_REVIEW_COLUMNS)


def stream_ingest_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed review table kept current from the review files, exactly once."""
    from revscope.workspace import job_dir

    return run_stream_ingest(
        spark, table_path(source_dir, "reviews"), job_dir(spark, "stream_ingest_reviews", source_dir)
    )


# --- maintained aggregates -------------------------------------------------------------------


SNAPSHOT = "upto"
#: Batches in the change log that are read one by one before a new snapshot is written.
COMPACT_BATCHES = 50


def _latest_snapshot(
    spark: SparkSession, out: str, schema: T.StructType
) -> tuple[DataFrame | None, int]:
    """The newest snapshot and the last batch that it holds; (None, -1) before the first.

    A snapshot whose write was cut short has no success mark and is passed over.
    """
    if not path_exists(spark, f"{out}/snapshots"):
        return None, -1
    full = T.StructType([*schema.fields, T.StructField(SNAPSHOT, T.LongType())])
    snapshots = spark.read.schema(full).parquet(f"{out}/snapshots")
    batches = [r[0] for r in snapshots.select(SNAPSHOT).distinct().collect()]  # one a snapshot
    for upto in sorted(batches, reverse=True):
        if path_exists(spark, f"{out}/snapshots/{SNAPSHOT}={upto}/_SUCCESS"):
            return snapshots.where(F.col(SNAPSHOT) == upto), upto
    return None, -1


def current_table(
    spark: SparkSession,
    out: str,
    key: str,
    columns: list[str],
    schema: T.StructType,
    before: int | None = None,
) -> DataFrame:
    """The current upserted table: the latest snapshot plus the changes written after it.

    ``before`` leaves out the changes of that batch, which may be one that is written again, and
    of later ones.
    """
    changes = _read_batches(spark, f"{out}/changes", schema)
    if before is not None:
        changes = changes.where(F.col(BATCH) < before)
    snapshot, upto = _latest_snapshot(spark, out, schema)
    if snapshot is None:
        return latest_per_key(changes, key, columns)
    base = snapshot.select(key, *columns, F.lit(upto).cast("long").alias(BATCH))
    later = changes.where(F.col(BATCH) > upto)
    return latest_per_key(base.unionByName(later), key, columns)


def compact_upserts(
    spark: SparkSession, out: str, key: str, columns: list[str], schema: T.StructType
) -> int | None:
    """Write the current table as a snapshot up to the latest batch; return that batch id.

    Readers then combine the snapshot with later changes only. Nothing is deleted: change
    folders up to the snapshot can be expired by the storage's own retention.
    """
    changes = _read_batches(spark, f"{out}/changes", schema)
    latest = changes.agg(F.max(BATCH)).first()[0]
    if latest is None:
        return None
    current = current_table(spark, out, key, columns, schema)
    current.write.mode("overwrite").parquet(f"{out}/snapshots/{SNAPSHOT}={latest}")
    return latest


def _run_upserts(
    spark: SparkSession, aggregated: DataFrame, key: str, columns: list[str], out: str
) -> DataFrame:
    """Run a streaming aggregation in update mode and append each batch's changed keys to a
    change log; return the current table (latest row per key).

    A snapshot is written whenever ``COMPACT_BATCHES`` batches came after the last one.
    """
    changes_path = f"{out}/changes"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select(key, *columns), changes_path, batch_id)

    _run(
        aggregated.writeStream.outputMode("update").foreachBatch(each_batch),
        f"{out}/checkpoint",
    )
    return _compacted_table(spark, out, key, columns, aggregated.select(key, *columns).schema)


def _compacted_table(
    spark: SparkSession, out: str, key: str, columns: list[str], schema: T.StructType
) -> DataFrame:
    """The current table, after writing a snapshot if the last one is ``COMPACT_BATCHES`` old."""
    latest = _read_batches(spark, f"{out}/changes", schema).agg(F.max(BATCH)).first()[0]
    if latest is not None and latest - _latest_snapshot(spark, out, schema)[1] >= COMPACT_BATCHES:
        compact_upserts(spark, out, key, columns, schema)
    return current_table(spark, out, key, columns, schema)


PROFILE_COLUMNS = [
    "number_products_rated",
    "avg_ratings",
    "reviewing_since",
    "helpful_votes",
    "total_votes",
]


def run_stream_reviewer_profiles(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep reviewer profiles current; state holds sums per reviewer, durable in the checkpoint."""
    helpful, total = vote_counts("helpful")
    agg = (
        review_stream(spark, source, max_files_per_trigger)
        .where(F.col("reviewerID").isNotNull())
        .groupBy("reviewerID")
        .agg(
            F.count(F.lit(1)).alias("number_products_rated"),
            F.sum("overall").alias("rating_sum"),
            F.count("overall").alias("rating_n"),
            F.min(text_year("reviewTime")).alias("reviewing_since"),
            F.sum(helpful).alias("helpful_votes"),
            F.sum(total).alias("total_votes"),
        )
        .withColumn("avg_ratings", F.try_divide(F.col("rating_sum"), F.col("rating_n")))
    )
    return _run_upserts(spark, agg, "reviewerID", PROFILE_COLUMNS, out)


def stream_reviewer_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviewer profiles kept current from the review stream."""
    from revscope.workspace import job_dir

    return run_stream_reviewer_profiles(
        spark,
        table_path(source_dir, "reviews"),
        job_dir(spark, "stream_reviewer_profiles", source_dir),
    )


def run_stream_product_ratings(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep each reviewed asin's review count and mean rating current."""
    agg = (
        review_stream(spark, source, max_files_per_trigger)
        .groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("countRating"),
            F.sum("overall").alias("rating_sum"),
            F.count("overall").alias("rating_n"),
        )
        .withColumn("meanRating", F.try_divide(F.col("rating_sum"), F.col("rating_n")))
    )
    return _run_upserts(spark, agg, "asin", ["countRating", "meanRating"], out)


def stream_product_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reviewed asin review count and mean rating, kept current from the stream."""
    from revscope.workspace import job_dir

    return run_stream_product_ratings(
        spark,
        table_path(source_dir, "reviews"),
        job_dir(spark, "stream_product_ratings", source_dir),
    )


def run_stream_daily_reviews(
    spark: SparkSession,
    source: str,
    out: str,
    lateness: str = DEFAULT_LATENESS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Reviews and mean rating per UTC day; late rows within ``lateness`` update their day.

    The watermark trails the latest event time by ``lateness``; days behind it are final and
    their state is dropped, which bounds the state to the accepted lateness.
    """
    events = review_stream(spark, source, max_files_per_trigger).withColumn(
        "event_time", F.timestamp_seconds("unixReviewTime")
    )
    agg = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.sum("overall").alias("rating_sum"),
            F.count("overall").alias("rating_n"),
        )
        .select(
            utc_date(F.unix_seconds(F.col("w.start"))).alias("day"),
            "reviews",
            (F.try_divide(F.col("rating_sum"), F.col("rating_n"))).alias("mean_rating"),
        )
    )
    return _run_upserts(spark, agg, "day", ["reviews", "mean_rating"], out)


def stream_daily_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews and mean rating per UTC day from the stream, late rows accepted."""
    from revscope.workspace import job_dir

    return run_stream_daily_reviews(
        spark,
        table_path(source_dir, "reviews"),
        job_dir(spark, "stream_daily_reviews", source_dir),
    )


TOP_PRODUCTS = 10
_RANKING_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField(
            "ranking",
            T.ArrayType(
                T.StructType([T.StructField("n", T.LongType()), T.StructField("asin", T.StringType())])
            ),
        ),
    ]
)


def run_stream_top_products(
    spark: SparkSession,
    source: str,
    out: str,
    k: int = TOP_PRODUCTS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """(day, rank, asin, reviews): the ``k`` most-reviewed products of every UTC day.

    The checkpoint keeps a count for each day and product for good, as rows may come however late.
    Counts only grow, so a day's new ranking is found among its last one and the products that the
    batch has changed; no other counts are read. A change log keeps one row for each day and batch.
    """
    counts = (
        review_stream(spark, source, max_files_per_trigger)
        .groupBy(utc_date("unixReviewTime").alias("day"), "asin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    entry = F.struct("n", "asin")

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        rows = changed.select("day", "asin", "n").persist()
        try:
            if path_exists(spark, f"{out}/changes"):
                last = current_table(spark, out, "day", ["ranking"], _RANKING_SCHEMA, batch_id)
                last = last.join(rows.select("day").distinct(), "day", "left_semi")
                listed = last.select("day", F.inline("ranking")).select("day", "asin", "n")
                known = rows.unionByName(listed).groupBy("day", "asin").agg(F.max("n").alias("n"))
            else:
                known = rows
            best = Window.partitionBy("day").orderBy(F.col("n").desc(), "asin")
            top = known.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            in_order = F.array_sort(F.collect_list(F.struct("rank", entry.alias("entry"))))
            ranking = F.transform(in_order, lambda r: r["entry"]).alias("ranking")
            _write_batch(top.groupBy("day").agg(ranking), f"{out}/changes", batch_id)
        finally:
            rows.unpersist()

    _run(counts.writeStream.outputMode("update").foreachBatch(each_batch), f"{out}/checkpoint")
    table = _compacted_table(spark, out, "day", ["ranking"], _RANKING_SCHEMA)
    return table.select("day", F.posexplode("ranking").alias("at", "entry")).select(
        "day", (F.col("at") + 1).alias("rank"), "entry.asin", F.col("entry.n").alias("reviews")
    )


def stream_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most-reviewed products of every day, kept current from the review stream."""
    from revscope.workspace import job_dir

    return run_stream_top_products(
        spark,
        table_path(source_dir, "reviews"),
        job_dir(spark, "stream_top_products", source_dir),
    )


# --- alerts and de-duplication ---------------------------------------------------------------

ALERT_COLUMNS = ["reviewerID", "asin", "unixReviewTime", "overall"]


def run_stream_dangling_reviews(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    out: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every streamed review naming no catalog product to an alert table, exactly once.

    The catalog is a static table joined to each micro-batch (stream-static anti join); the
    Parquet file sink commits each batch once through its own log.
    """
    # The distinct ids are cached for the life of the query instead of being re-read and
    # re-deduplicated for every micro-batch.
    ids = catalog.select("asin").where(F.col("asin").isNotNull()).distinct().persist()
    try:
        alerts = (
            review_stream(spark, source, max_files_per_trigger)
            .select(*ALERT_COLUMNS)
            .join(ids, "asin", "left_anti")
        )
        _run(
            alerts.select(*ALERT_COLUMNS)
            .writeStream.format("parquet")
            .option("path", f"{out}/alerts"),
            f"{out}/checkpoint",
        )
    finally:
        ids.unpersist()
    return spark.read.parquet(f"{out}/alerts").select(*ALERT_COLUMNS)


def stream_dangling_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts for streamed reviews naming no catalog product, written exactly once."""
    from revscope.workspace import job_dir

    return run_stream_dangling_reviews(
        spark,
        table_path(source_dir, "reviews"),
        read_products(spark, source_dir),
        job_dir(spark, "stream_dangling_reviews", source_dir),
    )


def row_key(columns: list[str]) -> F.Column:
    """SHA-256 of the row as JSON: equal rows (NULL equal to NULL) share the key.

    State keeps this 64-character key instead of the full review text.
    """
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def run_stream_review_dedup(
    spark: SparkSession,
    source: str,
    out: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Write each distinct review row once, in whatever order the files arrive.

    The hash of every row seen stays in the checkpoint for good, as a copy may come at any time;
    for large streams that state belongs in the RocksDB state store.
    """
    distinct = (
        review_stream(spark, source, max_files_per_trigger)
        .withColumn("row_key", row_key(REVIEW_COLUMNS))
        .dropDuplicates(["row_key"])
        .select(*REVIEW_COLUMNS)
    )
    _run(
        distinct.writeStream.format("parquet").option("path", f"{out}/distinct"),
        f"{out}/checkpoint",
    )
    return spark.read.parquet(f"{out}/distinct").select(*REVIEW_COLUMNS)


def stream_review_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct review row of the stream written once."""
    from revscope.workspace import job_dir

    return run_stream_review_dedup(
        spark, table_path(source_dir, "reviews"), job_dir(spark, "stream_review_dedup", source_dir)
    )


# The final tables equal these batch results over the whole review table.
STREAM_INGEST_REVIEWS_SQL = INGEST_REVIEWS_SQL
STREAM_REVIEWER_PROFILES_SQL = """
SELECT reviewerID, count(*) AS number_products_rated, avg(overall) AS avg_ratings,
       min(CASE WHEN regexp_matches(right(reviewTime, 4), '^[0-9]{4}$')
                THEN CAST(right(reviewTime, 4) AS INTEGER) END) AS reviewing_since,
       sum(CASE WHEN regexp_matches(helpful, '^\\[ *([0-9]+) *, *([0-9]+) *\\]$')
                THEN CAST(regexp_extract(helpful, '^\\[ *([0-9]+) *, *([0-9]+) *\\]$', 1) AS BIGINT)
           END) AS helpful_votes,
       sum(CASE WHEN regexp_matches(helpful, '^\\[ *([0-9]+) *, *([0-9]+) *\\]$')
                THEN CAST(regexp_extract(helpful, '^\\[ *([0-9]+) *, *([0-9]+) *\\]$', 2) AS BIGINT)
           END) AS total_votes
FROM reviews WHERE reviewerID IS NOT NULL GROUP BY reviewerID
"""

STREAM_PRODUCT_RATINGS_SQL = """
SELECT asin, count(*) AS countRating, avg(overall) AS meanRating FROM reviews GROUP BY asin
"""

STREAM_DAILY_REVIEWS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS day,
       count(*) AS reviews, avg(overall) AS mean_rating
FROM reviews GROUP BY 1
"""

STREAM_TOP_PRODUCTS_SQL = """
SELECT day, CAST(rank AS INTEGER) AS rank, asin, reviews
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY reviews DESC, asin COLLATE "binary")
             AS rank
      FROM (SELECT DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS day, asin,
                   count(*) AS reviews
            FROM reviews GROUP BY ALL))
WHERE rank <= 10
"""

STREAM_DANGLING_REVIEWS_SQL = """
SELECT reviewerID, asin, unixReviewTime, overall FROM reviews
WHERE asin NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL)
"""

STREAM_REVIEW_DEDUP_SQL = "SELECT DISTINCT * FROM reviews"

