"""Find credentials in texts, with Spark SQL functions alone.

Three patterns find what is written like a credential: assignments to a name such as ``token``,
access keys and long hexadecimal strings. Beside them, every long string of one character class
is read in sliding windows, whose Shannon entropy is kept up to date by the counts of the
character that leaves and the one that enters. Strings with a window over the class's threshold
are reported too, unless an allow-list pattern explains them or a credential was found there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.workspace import table_path


@dataclass(frozen=True)
class Pattern:
    """A kind of credential: ``group`` of each match must have ``least`` characters or more.

    ``hint`` is a cheap pattern that occurs in every text with such a match.
    """

    kind: str
    regex: str
    hint: str
    group: int = 0
    least: int = 1


@dataclass(frozen=True)
class EntropyClass:
    """Strings of one character class and the bits a character from which they look random."""

    kind: str
    regex: str
    bits: float


PATTERNS = (
    Pattern(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        r"(?i:passw|secret|token|api_?key)",
        group=2,
        least=8,
    ),
    Pattern("access", r"AKIA[A-Z0-9]+", "AKIA", least=16),
    Pattern("hex", r"[0-9a-f]+", r"[0-9a-f]{32}", least=32),
)
WINDOW = 20
#: From few symbols to many. About one in a hundred random strings of ``WINDOW`` characters has less
#: entropy than its class's threshold.
ENTROPY_CLASSES = (
    EntropyClass("entropy_hex", r"(?<![A-Za-z0-9])[0-9A-Fa-f]{20,}(?![A-Za-z0-9])", 2.9),
    EntropyClass("entropy_base32", r"(?<![A-Za-z0-9])[A-Z2-7]{20,}(?![A-Za-z0-9])", 3.34),
    EntropyClass("entropy_upper", r"(?<![A-Za-z0-9])[A-Z0-9]{20,}(?![A-Za-z0-9])", 3.4),
    EntropyClass("entropy_lower", r"(?<![A-Za-z0-9])[a-z0-9]{20,}(?![A-Za-z0-9])", 3.4),
    EntropyClass("entropy_base64", r"[A-Za-z0-9+/_-]{20,}", 3.64),
)
#: Long strings that are no secrets: words, numbers, names of joined words (with a number at the
#: end), paths and hyphenated names, UUIDs. Possessive repeats take strings of any length.
ALLOWED = (
    r"^[A-Za-z]?[a-z]+$|^[A-Z]+$|^[0-9]+$",
    r"^[a-z]*+(?:[A-Z][a-z]++)*+[0-9]{0,4}$",
    r"^[/_-]*+(?:[0-9]++|[A-Z]{2,}+|[A-Za-z]?[a-z]*+)(?:[/_-]++(?:[0-9]++|[A-Z]{2,}+|[A-Za-z]?[a-z]*+))++$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
)

_SPANS = "array<struct<start: int, kind_no: int, end: int, kind: string, found: string>>"


def pattern_spans(text: Column, pattern: Pattern, kind_no: int) -> Column:
    """All leftmost matches of a pattern that don't overlap, with their places in characters.

    The text between matches comes from splitting at the same pattern; adding up the lengths of
    both gives the places.
    """
    parts = F.arrays_zip(
        F.split(text, pattern.regex, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(pattern.group)).alias("value"),
    )

    def advance(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["between"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(
            start.alias("start"),
            F.lit(kind_no).alias("kind_no"),
            end.alias("end"),
            F.lit(pattern.kind).alias("kind"),
            part["found"].alias("found"),
        )
        # Only the last part, behind the last match, has no value.
        kept = F.coalesce(F.length(part["value"]) >= pattern.least, F.lit(False))
        spans = F.when(kept, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.cast(_SPANS).alias("spans"))

    nothing = F.array().cast(_SPANS)
    first = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    spans = F.aggregate(parts, first, advance, lambda state: state["spans"])
    return F.when(text.rlike(pattern.hint), spans).otherwise(nothing)


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any window of a string.

    With S the sum of n * log2(n) over a window's character counts n, its entropy is
    log2(window) - S / window. Sliding on changes S by two counts only.
    """

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def count(char: Column, within: Column) -> Column:
        return F.length(within) - F.length(F.replace(within, char, F.lit("")))

    def enter(state: Column, char: Column) -> Column:
        """Add a character; if the window is full, drop its first one before."""
        held = state["held"]
        full = F.length(held) == window
        leaving = count(F.substring(held, 1, 1), held)
        total = state["total"] + F.when(full, weight(leaving - 1) - weight(leaving)).otherwise(0.0)
        held = F.when(full, F.substring(held, 2, window)).otherwise(held)
        entering = count(char, held)
        total = total + weight(entering + 1) - weight(entering)
        complete = F.length(held) == window - 1
        least = F.when(complete, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(
            F.concat(held, char).alias("held"), total.alias("total"), least.alias("least")
        )

    least = F.aggregate(
        F.split(string, ""),
        F.struct(
            F.lit("").alias("held"), F.lit(0.0).alias("total"), F.lit(float(window) * 64).alias("least")
        ),
        enter,
        lambda state: state["least"],
    )
    return F.log2(F.lit(float(window))) - least / window


def _random_looking(spans: Column, kind: EntropyClass, found: Column) -> Column:
    """The spans over the entropy threshold that no allowed pattern and no found span explains."""

    def keep(span: Column) -> Column:
        allowed = F.lit(False)
        for regex in ALLOWED:
            allowed = allowed | span["found"].rlike(regex)
        known = F.exists(
            found, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"])
        )
        return ~allowed & ~known & (highest_entropy(span["found"]) >= kind.bits)

    return F.filter(spans, keep)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then by kind, joined by commas."""
    return F.array_join(
        F.transform(
            F.array_sort(spans),
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def find_secrets(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256 and spans.

    ``spans`` lists everything found as ``kind:start:end`` (characters, end exclusive), by start,
    then by kind. ``base_sha256`` is the SHA-256 of the same list for the three patterns only.
    NULL and empty texts hold nothing; repeated rows are searched each time.
    """
    text = F.col("text")
    found = documents.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    found = found.select(
        "doc_id", "text", *[pattern_spans(text, p, k).alias(p.kind) for k, p in enumerate(PATTERNS)]
    )
    found = found.withColumn("base", F.concat(*[F.col(p.kind) for p in PATTERNS]))
    found = found.withColumn("known", F.col("base"))
    for number, kind in enumerate(ENTROPY_CLASSES, len(PATTERNS)):
        strings = Pattern(kind.kind, kind.regex, kind.regex)
        spans = pattern_spans(text, strings, number)
        found = found.withColumn("random", _random_looking(spans, kind, F.col("known")))
        found = found.withColumn("known", F.concat("known", "random"))
    return found.select(
        "doc_id",
        *[F.size(p.kind).cast("long").alias(f"n_{p.kind}") for p in PATTERNS],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.col("known")).alias("spans"),
    )


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document."""
    return find_secrets(spark.read.parquet(table_path(source_dir, "documents")))
