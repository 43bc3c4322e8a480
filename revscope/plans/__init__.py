"""End-to-end jobs. Each public job is a function ``(spark, source_dir) -> DataFrame`` that reads
the tables it needs from ``source_dir`` (``<source_dir>/<table>.parquet``).

Constants ending in ``_SQL`` state the same result in DuckDB SQL over the raw tables; the tests
compare each job with its statement.
"""
