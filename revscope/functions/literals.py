"""Decode nested columns written as Python literal text, without ever evaluating the data.

Product fields arrive as text such as ``{'Pet Care': 2041}`` or ``[['Books', 'Art']]``. The
JSON reader built into Spark (``from_json`` with single quotes allowed) reads these once the
one Python-only escape in the data, ``\\xNN``, is rewritten to the JSON escape ``\\u00NN``.
Values that still do not fit the expected type decode to NULL, so callers can count them.

Python dictionaries keep each key once: at the position where it first appears, with the value
written last. ``from_json`` keeps repeated keys, so :func:`dict_entries` restores that rule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

SALES_RANK_TYPE = "map<string,int>"
CATEGORIES_TYPE = "array<array<string>>"
RELATED_TYPE = "map<string,array<string>>"

# An unescaped \xNN (preceded by an even number of backslashes) -> \u00NN.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"
_HEX_AS_UNICODE = r"$1\\u00$2"

_QUOTED = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+\""""
#: What each literal holds outside its strings.
_SHAPES = {
    SALES_RANK_TYPE: r"^\s*\{[\s:,0-9-]*\}\s*$",
    CATEGORIES_TYPE: r"^\s*\[\s*(\[[\s,]*\][\s,]*)*+\]\s*$",
    RELATED_TYPE: r"^\s*\{\s*(:\s*\[[\s,]*\][\s,]*)*+\}\s*$",
}

_JSON_OPTIONS = {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_as_json(text: ColumnOrName) -> Column:
    """Rewrite Python ``\\xNN`` escapes as JSON ``\\u00NN`` escapes.

    The regular expression only runs on text that contains ``\\x`` at all.
    """
    c = _col(text)
    has_escape = F.instr(c, "\\x") > 0
    return F.when(has_escape, F.regexp_replace(c, _HEX_ESCAPE, _HEX_AS_UNICODE)).otherwise(c)


def _decode(text: ColumnOrName, type_ddl: str) -> Column:
    """The literal as ``type_ddl``; NULL for text of another shape or with anything behind it.

    ``from_json`` ignores what follows a value and reads nested values as text. So the text is
    parsed as the only element of a list, and what stands outside its strings must be brackets
    and separators of the expected shape.
    """
    parsed = F.from_json(
        F.concat(F.lit("["), literal_as_json(text), F.lit("]")), f"array<{type_ddl}>", _JSON_OPTIONS
    )
    outside = F.regexp_replace(_col(text), _QUOTED, "")
    return F.when((F.size(parsed) == 1) & outside.rlike(_SHAPES[type_ddl]), F.get(parsed, 0))


def dict_entries(raw_map: ColumnOrName) -> Column:
    """Entries of a decoded map with Python dict semantics for repeated keys.

    Each key is kept once, at its first position, with the last value written for it.
    """
    entries = F.map_entries(_col(raw_map))
    first_seen = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, 1, i), lambda p: p["key"] == e["key"]),
    )
    return F.transform(
        first_seen,
        lambda e: F.struct(
            e["key"].alias("key"),
            F.element_at(F.filter(entries, lambda p: p["key"] == e["key"]), -1)["value"].alias(
                "value"
            ),
        ),
    )


def _as_dict(raw_map: Column) -> Column:
    """Apply the repeated-key rule, skipping the work when the keys are already distinct."""
    distinct_keys = F.size(F.array_distinct(F.map_keys(raw_map))) == F.size(raw_map)
    return F.when(raw_map.isNull() | distinct_keys, raw_map).otherwise(
        F.map_from_entries(dict_entries(raw_map))
    )


def decode_sales_rank(text: ColumnOrName) -> Column:
    """``{'Category': rank, ...}`` -> ``map<string,int>`` in written order; NULL if undecodable."""
    return _as_dict(_decode(text, SALES_RANK_TYPE))


def decode_categories(text: ColumnOrName) -> Column:
    """``[['a', 'b'], ['c']]`` -> ``array<array<string>>``; NULL if undecodable."""
    return _decode(text, CATEGORIES_TYPE)


def decode_related(text: ColumnOrName) -> Column:
    """``{'also_viewed': [ids], ...}`` -> ``map<string,array<string>>``; NULL if undecodable."""
    return _as_dict(_decode(text, RELATED_TYPE))


def first_entry(decoded_map: ColumnOrName) -> Column:
    """First entry (key, value) of a decoded map in written order; NULL for a NULL or empty map."""
    return F.get(F.map_entries(_col(decoded_map)), 0)


LITERAL_TYPES = {
    "salesRank": SALES_RANK_TYPE,
    "categories": CATEGORIES_TYPE,
    "related": RELATED_TYPE,
}


def with_decoded(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add decoded literal columns: ``columns`` maps a raw text column to its output name.

    The text is parsed once, in its own projection. The Python dict rule for repeated keys
    then reads the parsed column: Spark does not share subexpressions inside the lambdas of
    higher-order functions, so applying it to the parse expression directly would re-parse
    the text for every map entry. Only ``salesRank``, ``categories`` and ``related`` are known.
    """
    parsed_names = {raw: f"__parsed_{raw}" for raw in columns}
    parsed = df.select(
        "*",
        *[_decode(raw, LITERAL_TYPES[raw]).alias(parsed_names[raw]) for raw in columns],
    )
    finished = []
    for raw, out in columns.items():
        p = F.col(parsed_names[raw])
        value = p if LITERAL_TYPES[raw] == CATEGORIES_TYPE else _as_dict(p)
        finished.append(value.alias(out))
    keep = [F.col(c) for c in df.columns if c not in set(columns.values())]
    return parsed.select(*keep, *finished)

