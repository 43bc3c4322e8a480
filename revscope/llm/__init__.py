"""Operators that prepare text corpora for language-model training.

Each module holds one operator with column names and thresholds as parameters, and one job
``(spark, source_dir) -> DataFrame`` that applies it to a whole table. Unless a module says
otherwise: a NULL text counts as empty, extra columns of the input are ignored (they may carry
any name), and an empty table gives an empty result with the same columns.
"""
