"""Structured Streaming versions of the review jobs.

Every stream reads the review files with the declared schema, records its progress in a
checkpoint folder, and writes with an exactly-once pattern: the file sink's own commit log, or
``foreachBatch`` writing each micro-batch to a folder named by its batch id (a replayed batch
overwrites the same folder). Keyed results are kept current as an append-only change log read
back as the latest row per key.
"""
