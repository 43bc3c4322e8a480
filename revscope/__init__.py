"""revscope: Spark-native analytics for product-review and product-catalog data.

The package is organised the way a Spark job is:

* ``sources``   -- table readers with declared schemas, literal decoding, CSV and report sinks
* ``functions`` -- column expressions (vote pairs, years, first category, tokens, rounding)
* ``operators`` -- reusable DataFrame operators (profiles, joins, integrity checks, graph,
  imputation, text, encoding, models)
* ``plans``     -- the end-to-end jobs, each a function ``(spark, source_dir) -> DataFrame``
* ``streaming`` -- Structured Streaming versions of the review jobs

Every job is expressed with the DataFrame API or ``pyspark.ml`` so Catalyst can prune columns,
push filters into the Parquet scan and plan partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
