"""DuckDB expressions shared by the SQL statements that state what the jobs compute."""

# Vote pair "[a, b]" with optional spaces around each integer.
VOTE_PATTERN = r"'^\[ *([0-9]+) *, *([0-9]+) *\]$'"


def helpful_votes(col: str = "helpful") -> str:
    """DuckDB: first integer of a well-formed vote pair."""
    return (
        f"CASE WHEN regexp_matches({col}, {VOTE_PATTERN}) "
        f"THEN TRY_CAST(regexp_extract({col}, {VOTE_PATTERN}, 1) AS BIGINT) END"
    )


def total_votes(col: str = "helpful") -> str:
    """DuckDB: second integer of a well-formed vote pair."""
    return (
        f"CASE WHEN regexp_matches({col}, {VOTE_PATTERN}) "
        f"THEN TRY_CAST(regexp_extract({col}, {VOTE_PATTERN}, 2) AS BIGINT) END"
    )


def text_year(col: str = "reviewTime") -> str:
    """DuckDB: last four characters as a year when they are four digits."""
    return (
        f"CASE WHEN regexp_matches(right({col}, 4), '^[0-9]{{4}}$') "
        f"THEN CAST(right({col}, 4) AS INTEGER) END"
    )


def utc_date(col: str = "unixReviewTime") -> str:
    """DuckDB: UTC date of epoch seconds."""
    return f"(DATE '1970-01-01' + CAST(floor({col} / 86400) AS INTEGER))"


def calendar_year(col: str = "unixReviewTime") -> str:
    """DuckDB: UTC calendar year of epoch seconds."""
    return f"CAST(year({utc_date(col)}) AS INTEGER)"


def epoch_year(col: str = "unixReviewTime") -> str:
    """DuckDB: 1970 plus whole 365-day years."""
    return f"CAST(1970 + floor({col} / 31536000) AS INTEGER)"


def present(col: str = "price") -> str:
    """DuckDB: the value with NaN as NULL."""
    return f"CASE WHEN NOT isnan({col}) THEN {col} END"


def round2(expr: str) -> str:
    """DuckDB: round to two decimals, ties to even."""
    return f"round_even(({expr}) * 100, 0) / 100"


def _unquote(token: str) -> str:
    """A quoted Python string token (with its quotes) -> its text, via a JSON string."""
    inner = f"substr({token}, 2, length({token}) - 2)"
    # Inside the quotes: \' becomes ', a bare " is escaped for JSON, \xNN becomes \u00NN.
    as_json = (
        f"regexp_replace(replace(replace(replace({inner}, '\\\"', '\"'), "
        f"'\"', '\\\"'), '\\''', ''''), '\\\\x([0-9a-fA-F]{{2}})', '\\\\u00\\1', 'g')"
    )
    return f"json_extract_string(CAST('\"' || {as_json} || '\"' AS JSON), '$')"


# First quoted name of the first path of a categories literal such as [['A', 'B'], ['C']].
_FIRST_NAME_TOKEN = (
    r"""regexp_extract(categories, '^\[\[(''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")', 1)"""
)


def first_category(col: str = "categories", blank_as_null: bool = False) -> str:
    """DuckDB: first name of the first path of a categories literal."""
    token = _FIRST_NAME_TOKEN.replace("categories", col)
    name = f"CASE WHEN {token} <> '' THEN {_unquote(token)} END"
    if blank_as_null:
        return f"nullif({name}, '')"
    return name


def first_category_or_unknown(col: str = "categories") -> str:
    """DuckDB: first category, 'unknown' when missing or blank."""
    return f"coalesce({first_category(col, blank_as_null=True)}, 'unknown')"


# One "'key': integer" entry of a salesRank literal; group 1 is the quoted key, group 2 the rank.
_RANK_ENTRY = r"""('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"): *(-?[0-9]+)""".replace("'", "''")


def sales_rank_keys(col: str = "salesRank") -> str:
    """DuckDB: category names of a salesRank literal, in written order."""
    return (
        f"list_transform(regexp_extract_all({col}, '{_RANK_ENTRY}', 1), "
        f"lambda k: {_unquote('k')})"
    )


def sales_rank_values(col: str = "salesRank") -> str:
    """DuckDB: ranks of a salesRank literal, in written order."""
    return (
        f"list_transform(regexp_extract_all({col}, '{_RANK_ENTRY}', 2), "
        f"lambda v: CAST(v AS INTEGER))"
    )


# A quoted id inside a related literal (relation names are quoted too and are excluded).
_QUOTED = r"""'([^'\\]*)'""".replace("'", "''")
RELATION_NAMES = "('also_bought', 'also_viewed', 'bought_together', 'buy_after_viewing')"


def related_ids(col: str = "related") -> str:
    """All ids of every list of a related literal, in written order (ids need no unescaping)."""
    return (
        f"list_filter(regexp_extract_all({col}, '{_QUOTED}', 1), "
        f"lambda x: x NOT IN {RELATION_NAMES})"
    )


def related_list(relation: str, col: str = "related") -> str:
    """The id list of one relation, NULL when the literal is NULL or lacks that relation."""
    body = f"regexp_extract({col}, '''{relation}'': \\[([^\\]]*)\\]', 1)"
    has = f"regexp_matches({col}, '''{relation}'': \\[')"
    return (
        f"CASE WHEN {has} THEN regexp_extract_all({body}, '{_QUOTED}', 1) END"
    )
