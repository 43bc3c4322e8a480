"""Column expressions shared by the jobs. All are built-in Spark SQL expressions (no Python UDFs)."""

from revscope.functions.columns import (
    calendar_year,
    epoch_year,
    first_category,
    present,
    round_half_even,
    text_year,
    title_text,
    title_tokens,
    utc_date,
    vote_counts,
)
from revscope.functions.literals import (
    decode_categories,
    decode_related,
    decode_sales_rank,
    dict_entries,
    first_entry,
    literal_as_json,
)

__all__ = [
    "calendar_year",
    "decode_categories",
    "decode_related",
    "decode_sales_rank",
    "dict_entries",
    "epoch_year",
    "first_category",
    "first_entry",
    "literal_as_json",
    "present",
    "round_half_even",
    "text_year",
    "title_text",
    "title_tokens",
    "utc_date",
    "vote_counts",
]
