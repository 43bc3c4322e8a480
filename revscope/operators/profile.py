"""Column profiles and summary statistics.

Every summary here is one ``agg`` over the input: Spark computes partial aggregates inside each
task and merges them after a single small shuffle, so the cost is one scan however many
statistics a report asks for. Only exact quantiles take a few scans.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revscope.functions.columns import present, round_half_even
from revscope.workspace import cut_lineage

DESCRIBE_FIELDS = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")


def moments(df: DataFrame, columns: Sequence[str], total_name: str = "count_total") -> DataFrame:
    """One row: row count, and ``mean_X``, sample ``variance_X`` and ``numNulls_X`` per column."""
    aggs: list[Column] = [F.count(F.lit(1)).alias(total_name)]
    for c in columns:
        aggs += [
            F.avg(c).alias(f"mean_{c}"),
            F.var_samp(c).alias(f"variance_{c}"),
            F.count_if(F.col(c).isNull()).alias(f"numNulls_{c}"),
        ]
    return df.agg(*aggs)


#: Value ranges that one counting pass tells apart, for each range that it divides.
_RANGES = 4096


def values_at(
    df: DataFrame, columns: Sequence[str], places: Callable[[int], Iterable[int]]
) -> list[tuple[int, dict[int, float]]]:
    """Each column's number of values, and those at given places of its sorted order, exactly.

    Place 0 is the least value. ``places`` gets a column's number of non-NULL values. Nothing is sorted: each pass counts the
    values in ranges, with the least and the greatest of each, and the next one divides only those
    ranges that hold a wanted place, until a range has a single value. The first ranges widen with
    the distance from zero, so that outliers cost no passes. NaN is the greatest value. The driver
    gets one row for each range, however many rows or different values there are.
    """

    def counted(parts: list[Column], first: bool) -> list[list]:
        values = df.select(F.inline(F.array_compact(F.array(*parts))))
        x = F.col("x")
        if first:
            scaled = F.signum(x) * F.log1p(F.abs(x)) * (_RANGES / 1420)
        else:
            scaled = (x - F.col("lo")) / (F.col("hi") - F.col("lo")) * _RANGES
        number = F.when(F.isnan(x), 2 * _RANGES).otherwise(F.floor(scaled))
        ranges = values.groupBy("part", number.alias("number")).agg(
            F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")
        )
        found = [[] for _ in parts]
        for row in sorted(ranges.collect(), key=lambda r: r["number"]):
            found[row["part"]].append(row)
        return found

    def part(number: int, column: str, lo: float | None = None, hi: float | None = None) -> Column:
        x = F.col(column).cast("double")
        inside = x.isNotNull() if lo is None else x.between(lo, hi)
        bounds = [F.lit(b).cast("double").alias(name) for b, name in ((lo, "lo"), (hi, "hi"))]
        return F.when(inside, F.struct(F.lit(number).alias("part"), x.alias("x"), *bounds))

    found: list[dict[int, float]] = [{} for _ in columns]
    ranges = counted([part(i, c) for i, c in enumerate(columns)], first=True)
    sizes = [sum(row["n"] for row in rows) for rows in ranges]
    # (column, rows of its ranges, values below them, wanted places)
    open_parts = [
        (i, rows, 0, set(places(sizes[i]))) for i, rows in enumerate(ranges) if rows
    ]
    while open_parts:
        divided = []
        for column, rows, below, wanted in open_parts:
            for row in rows:
                own = [p for p in wanted if below <= p < below + row["n"]]
                if own and (row["lo"] == row["hi"] or math.isnan(row["lo"])):
                    found[column].update(dict.fromkeys(own, row["lo"]))
                elif own:
                    divided.append((column, row["lo"], row["hi"], below, own))
                below += row["n"]
        if not divided:
            break
        ranges = counted(
            [part(i, columns[c], lo, hi) for i, (c, lo, hi, _, _) in enumerate(divided)], first=False
        )
        open_parts = [(c, rows, b, own) for (c, _, _, b, own), rows in zip(divided, ranges)]
    return list(zip(sizes, found))


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> list[list[float | None]]:
    """Each column's quantiles, interpolated between neighbouring values; None without values."""

    def places(n: int) -> list[int]:
        return [around(p * (n - 1)) for p in fractions for around in (math.floor, math.ceil)]

    def quantile(values: dict[int, float], at: float) -> float:
        low, high = math.floor(at), math.ceil(at)
        if values[low] == values[high]:
            return values[low]
        return (high - at) * values[low] + (at - low) * values[high]

    return [
        [quantile(values, p * (n - 1)) if n else None for p in fractions]
        for n, values in values_at(df, columns, places)
    ]


def describe(
    df: DataFrame,
    columns: Sequence[str],
    exact: bool = True,
    accuracy: int = 10000,
    rounded: int | None = None,
    measure_name: str = "measure",
) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per column; one row per column.

    ``exact`` quartiles interpolate linearly between order statistics, found by
    :func:`exact_quantiles`; otherwise ``percentile_approx`` with ``accuracy``
    bounds the rank error by ``n / accuracy`` at a fixed memory cost. ``rounded`` rounds every
    value except the count, ties to even.
    """
    fracs = [0.25, 0.5, 0.75]
    structs = []
    if exact:
        df = cut_lineage(df.select(*columns))  # read several times
        quartiles = exact_quantiles(df, columns, fracs)
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        if exact:
            q = F.array(*[F.lit(v).cast("double") for v in quartiles[i]])
        else:
            q = F.percentile_approx(x, F.array(*[F.lit(p) for p in fracs]), accuracy)
        structs.append(
            F.struct(
                F.lit(c).alias(measure_name),
                F.count(x).alias("count"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"),
                F.min(x).alias("min"),
                F.get(q, 0).alias("p25"),
                F.get(q, 1).alias("p50"),
                F.get(q, 2).alias("p75"),
                F.max(x).alias("max"),
            )
        )
    wide = df.agg(*[s.alias(f"s{i}") for i, s in enumerate(structs)])
    long = wide.select(F.inline(F.array(*[F.col(f"s{i}") for i in range(len(structs))])))
    if rounded is not None:
        long = long.select(
            measure_name,
            "count",
            *[round_half_even(k, rounded).alias(k) for k in DESCRIBE_FIELDS if k != "count"],
        )
    return long


def missing_percents(df: DataFrame, nan_is_missing: bool = True) -> dict[str, Column]:
    """For each column, the aggregate that gives its percentage of missing values.

    NaN counts as missing in floating-point columns; empty text does not.
    """
    found = {}
    for f in df.schema.fields:
        missing = F.col(f.name).isNull()
        if nan_is_missing and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(f.name)
        found[f.name] = F.lit(100.0) * F.avg(missing.cast("double"))
    return found


def null_percent(df: DataFrame, prefix: str = "", nan_is_missing: bool = True) -> DataFrame:
    """Percentage of missing values per column, as rows ``(item, value)``."""
    rows = [
        F.struct(F.lit(prefix + name).alias("item"), value.alias("value"))
        for name, value in missing_percents(df, nan_is_missing).items()
    ]
    return df.agg(F.array(*rows).alias("a")).select(F.inline("a"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are present; NULL when undefined.

    ``regr_*`` aggregates skip pairs with a NULL and yield NULL for a constant column instead of
    failing, and ``try_divide`` keeps a zero variance from raising.
    """
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.when(F.regr_count(y, x) >= 2, F.try_divide(sxy, F.sqrt(sxx * syy)))


def corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All ordered pairs of ``columns``: ``(col_a, col_b, n, corr)`` from a single aggregation.

    Only unordered pairs are aggregated; (b, a) reuses the aggregates of (a, b), which keeps
    the aggregation buffer -- and the generated code -- about half as wide.
    """
    rows = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            x = F.col(a).cast("double")
            y = F.col(b).cast("double")
            n = F.regr_count(y, x)
            r = pearson(x, y)
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                 n.alias("n"), r.alias("corr")))
            if a != b:
                rows.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"),
                                     n.alias("n"), r.alias("corr")))
    return df.agg(F.array(*rows).alias("a")).select(F.inline("a"))


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Frequency of each non-NULL value, the most frequent first, ties by value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))
    return counts.orderBy(F.col(name).desc(), column)


def approx_quantiles(
    df: DataFrame, column: str, fractions: Iterable[float], accuracy: int = 10000
) -> DataFrame:
    """``(fraction, value)`` rows from one ``percentile_approx`` pass over present values."""
    fr = list(fractions)
    x = present(F.col(column))
    q = df.agg(F.percentile_approx(x, F.array(*[F.lit(p) for p in fr]), accuracy).alias("q"))
    return q.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(float(p)) for p in fr]).alias("fraction"),
                F.coalesce(F.col("q"), F.array_repeat(F.lit(None).cast("double"), len(fr))).alias(
                    "value"
                ),
            )
        )
    )


def element_stats(df: DataFrame, column: str, length: int) -> DataFrame:
    """Per position of an array column: mean, sample variance, min and max, in one pass.

    Missing positions (shorter arrays) are skipped.
    """
    structs = []
    for i in range(length):
        v = F.get(F.col(column), i)
        structs.append(
            F.struct(
                F.lit(i).alias("position"),
                F.avg(v).alias("mean"),
                F.var_samp(v).alias("variance"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
            )
        )
    return df.agg(F.array(*structs).alias("a")).select(F.inline("a"))
