"""Scalar column functions over review and product fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A vote pair as written in `helpful`: "[a, b]" with optional spaces around each integer.
VOTE_PAIR_PATTERN = r"^\[ *([0-9]+) *, *([0-9]+) *\]$"

SECONDS_PER_DAY = 86400
# Length of a year without leap days, in seconds (365 * 86400).
SECONDS_PER_365_DAYS = 31536000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vote_counts(helpful: ColumnOrName) -> tuple[Column, Column]:
    """(helpful_votes, total_votes) from '[a, b]' text; both NULL for any other text."""
    c = _col(helpful)
    ok = c.rlike(VOTE_PAIR_PATTERN)
    a = F.when(ok, F.regexp_extract(c, VOTE_PAIR_PATTERN, 1).try_cast("bigint"))
    b = F.when(ok, F.regexp_extract(c, VOTE_PAIR_PATTERN, 2).try_cast("bigint"))
    both = a.isNotNull() & b.isNotNull()
    return F.when(both, a), F.when(both, b)


def text_year(review_time: ColumnOrName) -> Column:
    """Last four characters as an integer year; NULL unless they are four ASCII digits."""
    tail = F.substring(_col(review_time), -4, 4)
    return F.when(tail.rlike("^[0-9]{4}$"), tail.cast("int"))


def utc_date(epoch_seconds: ColumnOrName) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    days = F.floor(_col(epoch_seconds) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def calendar_year(epoch_seconds: ColumnOrName) -> Column:
    """UTC calendar year of epoch seconds."""
    return F.year(utc_date(epoch_seconds))


def epoch_year(epoch_seconds: ColumnOrName) -> Column:
    """1970 plus whole 365-day years: the year arithmetic that ignores leap days."""
    return (F.floor(_col(epoch_seconds) / F.lit(SECONDS_PER_365_DAYS)) + F.lit(1970)).cast("int")


def present(value: ColumnOrName) -> Column:
    """The value with NaN turned into NULL, so aggregates skip it like any missing value."""
    c = _col(value)
    return F.when(~F.isnan(c), c)


def first_category(categories: ColumnOrName, blank_as_null: bool) -> Column:
    """First name of the first path of a decoded ``array<array<string>>``.

    NULL when the list or its first path is empty; a blank name '' stays '' unless
    ``blank_as_null``.
    """
    name = F.get(F.get(_col(categories), 0), 0)
    return F.nullif(name, F.lit("")) if blank_as_null else name


def title_text(title: ColumnOrName) -> Column:
    """Title with NULL filled by 'unknown'; '' and other titles stay as they are."""
    return F.coalesce(_col(title), F.lit("unknown"))


def title_tokens(title: ColumnOrName) -> Column:
    """Lower-cased title split at every single space; empty tokens and punctuation are kept."""
    return F.split(F.lower(title_text(title)), " ", -1)


def round_half_even(value: ColumnOrName, digits: int = 2) -> Column:
    """Round to ``digits`` decimals with ties to even on the scaled value (0.125 -> 0.12)."""
    scale = float(10**digits)
    return F.rint(_col(value) * F.lit(scale)) / F.lit(scale)


def tokenize(text: ColumnOrName) -> Column:
    """Lower-case and split at every single space; punctuation and empty tokens stay."""
    return F.split(F.lower(_col(text)), " ", -1)


def related_count(related_map: ColumnOrName, relation: str) -> Column:
    """Length of one relation's list: 0 for an empty list, NULL for a missing key or map."""
    ids = F.try_element_at(_col(related_map), F.lit(relation))
    return F.when(ids.isNotNull(), F.size(ids)).cast("int")


def all_related(related_map: ColumnOrName) -> Column:
    """Every id of every relation's list, concatenated in map order."""
    return F.flatten(F.array_compact(F.map_values(_col(related_map))))
