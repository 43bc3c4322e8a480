"""General-purpose relational operators with column names as parameters.

These are thin, declarative compositions of DataFrame calls; Catalyst prunes, pushes down and
plans them. They exist so jobs state intent (``dangling_keys``) rather than join mechanics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Imputer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revscope.functions.columns import present


def project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the columns named in ``mapping`` (in its order), renamed to its values."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast several columns at once; values that do not convert become NULL unless ``strict``."""
    converted = {
        c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t)) for c, t in types.items()
    }
    return df.withColumns(converted)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals the literal ``value`` (pushed into the scan when possible)."""
    return df.where(F.col(column) == F.lit(value))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no missing value in ``columns``; NaN counts as missing in float columns."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in columns:
        ok = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return df.where(cond)


def enrich(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left"):
    """Equi-join ``right``'s columns onto ``left``; the strategy is left to the planner."""
    return left.join(right, on, how)


def explode_map(df: DataFrame, column: str, keep: Sequence[str], outer: bool = False):
    """One ``(key, value)`` row per map entry; ``outer`` keeps rows with NULL or empty maps."""
    gen = F.explode_outer(column) if outer else F.explode(column)
    return df.select(*keep, gen.alias("key", "value"))


def aggregate(
    df: DataFrame, keys: Sequence[str], specs: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Grouped aggregates: ``specs`` maps a column to functions among count, mean, min, max, sum.

    Output columns are named ``<function>_<column>``; counts skip NULLs.
    """
    funcs = {"count": F.count, "mean": F.avg, "min": F.min, "max": F.max, "sum": F.sum}
    aggs = [funcs[f](c).alias(f"{f}_{c}") for c, fs in specs.items() for f in fs]
    return df.groupBy(*keys).agg(*aggs)


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact number of distinct non-NULL values per column, one row ``countDistinct_<col>``."""
    return df.agg(*[F.count_distinct(c).alias(f"countDistinct_{c}") for c in columns])


def count_where(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One row with the number of rows meeting each named condition."""
    return df.agg(*[F.count_if(p).alias(name) for name, p in predicates.items()])


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order (top-k per task, then merged)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def impute(
    df: DataFrame,
    column: str,
    strategy: str,
    output: str,
    value=None,
    relative_error: float = 0.001,
) -> DataFrame:
    """Fill missing values of ``column`` into ``output``.

    ``mean`` and ``median`` treat NULL and NaN as missing and use ``pyspark.ml``'s ``Imputer``
    (the median is an observed value within ``relative_error`` in rank); ``constant`` fills
    NULL only with ``value``.
    """
    if strategy == "constant":
        return df.withColumn(output, F.coalesce(F.col(column), F.lit(value)))
    staged = df.withColumn(output, present(F.col(column)).cast("double"))
    imputer = Imputer(
        strategy=strategy, inputCols=[output], outputCols=[output], relativeError=relative_error
    )
    if staged.where(F.col(output).isNotNull()).limit(1).count() == 0:
        return staged  # nothing to learn from: leave the column missing
    return imputer.fit(staged).transform(staged)


def vector_mean(df: DataFrame, column: str) -> DataFrame:
    """Element-wise mean of a vector or array column as ``(position, mean)`` rows."""
    from pyspark.ml.functions import array_to_vector

    col = F.col(column)
    if isinstance(df.schema[column].dataType, T.ArrayType):
        col = array_to_vector(col)
    mean = df.agg(vector_to_array(Summarizer.mean(col)).alias("m"))
    return mean.select(F.posexplode("m").alias("position", "mean"))


def dangling_keys(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL ``child.column`` values with no ``parent.key`` equal to them."""
    keys = child.select(F.col(column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    parents = parent.select(F.col(key).alias("_k"))
    return keys.join(parents, "_k", "left_anti").withColumnRenamed("_k", column)


def flag_membership(df: DataFrame, column: str, other: DataFrame, other_column: str, flag: str):
    """Add boolean ``flag``: whether the row's ``column`` occurs in ``other.other_column``."""
    members = (
        other.select(F.col(other_column).alias("_member"))
        .where(F.col("_member").isNotNull())
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    joined = df.join(members, df[column] == members["_member"], "left")
    return joined.drop("_member").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
