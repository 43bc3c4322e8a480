"""Language identification by fusing evidence: the text, its declared language, its origin.

The text's likelihood under each language comes from byte trigrams, learned from a bounded sample
of each language's labelled documents. The declared language counts by how often documents of each language
declare it. The prior of a host is smoothed level by level: a host's own mix of languages leans
on that of its domain, the domain's on that of its address suffix, and the suffix's on the whole
corpus. All of these are grouped counts over every row. Texts that fit no known language, and
those without a letter, are ``UNKNOWN``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm.words import text_slices
from revscope.workspace import cut_lineage, table_path

UNKNOWN = "und"
#: Labelled rows that each language is learned from.
SAMPLE_ROWS = 4000
TABLE_BITS = 15
#: Overlapping trigrams aren't independent: a text counts as this many of them at most.
MOST_GRAMS = 100
#: A text fits no language if its best one explains it so much worse than even odds would.
LEAST_EVIDENCE = -5.0
#: Rows that the level above weighs when a host's mix of languages is smoothed.
PRIOR_WEIGHT = 20.0


def _letter_codes() -> np.ndarray:
    """Lower-case letters and non-ASCII bytes as they are, everything else as a space."""
    codes = np.full(256, 32, np.uint32)
    codes[97:123] = np.arange(97, 123)
    codes[65:91] = np.arange(97, 123)
    codes[128:] = np.arange(128, 256)
    return codes


_CODES = _letter_codes()


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table index of the trigram at each byte, -1 where it has no letter in the middle or would
    leave its text; and the text that each byte belongs to."""
    codes = np.concatenate([[32], _CODES[data], [32]]).astype(np.uint32)
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    packed = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
    index = ((packed * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)).astype(np.int64)
    index[codes[1:-1] == 32] = -1
    index[edges] = -1
    index[edges - 1] = -1
    return index, row


@dataclass
class LanguageModel:
    """Log-probability of every trigram in each language; a text of no language scores evenly."""

    languages: list[str]
    log_probs: np.ndarray

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the evidence for each language against none, and its number of trigrams."""
        out = np.zeros((len(texts), len(self.languages)))
        counts = np.zeros(len(texts), np.int64)
        for first, data, offsets in text_slices(texts):
            index, row = grams(data, offsets)
            used = index >= 0
            index, row, n = index[used], row[used], len(offsets) - 1
            counts[first : first + n] = found = np.bincount(row, minlength=n)
            for k, table in enumerate(self.log_probs):
                total = np.bincount(row, table[index], minlength=n)
                out[first : first + n, k] = total / np.maximum(found, 1)
        evidence = (out + TABLE_BITS * np.log(2)) * np.minimum(counts, MOST_GRAMS)[:, None]
        return evidence, counts


def fit_model(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    sample_rows: int = SAMPLE_ROWS,
) -> LanguageModel:
    """Learn from about ``sample_rows`` labelled rows of each language, or all if it has fewer.

    Rows are chosen by a hash of their id and text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for first, data, offsets in text_slices(batch.column(1)):
                index, row = grams(data, offsets)
                own = names[first : first + len(offsets) - 1][row[index >= 0]]
                for name in set(own):
                    n = np.bincount(index[index >= 0][own == name])
                    at = np.flatnonzero(n)
                    yield pa.RecordBatch.from_pydict(
                        {"lang": [name] * len(at), "gram": at, "n": n[at]}
                    )

    usable = labelled.select(
        F.col(language_column).alias("lang"),
        F.col(text_column).alias("text"),
        F.pmod(F.xxhash64(id_column, text_column), F.lit(1 << 30)).alias("draw"),
    ).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    sample = (
        usable.join(F.broadcast(sizes), "lang")
        .where(F.col("draw") * F.col("size") < F.lit(float(sample_rows << 30)))
        .select("lang", "text")
    )
    rows = (
        sample.mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), 1 << TABLE_BITS), 0.1)
    counts[rows["lang"].map(languages.index), rows["gram"]] += rows["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def _host_priors(scored: DataFrame, levels: Sequence[str], languages: Sequence[str]) -> DataFrame:
    """Log prior of each language for every value of the finest of ``levels``."""

    def counts(keys: Sequence[str]) -> DataFrame:
        own = [F.count_if(F.col("guess") == name).alias(f"n{k}") for k, name in enumerate(languages)]
        return scored.groupBy(*keys).agg(*own) if keys else scored.agg(*own)

    whole = counts([]).first()
    total = sum(whole) + len(languages)
    parent = [F.lit((n + 1.0) / total) for n in whole]
    table = None
    for depth in range(len(levels)):
        keys = list(reversed(levels[len(levels) - 1 - depth :]))
        level = counts(keys)
        if table is not None:
            level = level.join(table, keys[:-1])
            parent = [F.col(f"p{k}") for k in range(len(languages))]
        seen = sum((F.col(f"n{k}") for k in range(len(languages))), F.lit(0))
        table = level.select(
            *keys,
            *[
                ((F.col(f"n{k}") + PRIOR_WEIGHT * parent[k]) / (seen + PRIOR_WEIGHT)).alias(f"p{k}")
                for k in range(len(languages))
            ],
        )
    return table.select(
        *levels, F.array(*[F.log(f"p{k}") for k in range(len(languages))]).alias("prior")
    )


def identify(
    table: DataFrame,
    model: LanguageModel,
    row_id: Column,
    text: Column,
    declared: Column,
    origin: Sequence[Column],
) -> DataFrame:
    """One row per row of ``table``: row_id, declared, lang, confidence and text_lang.

    ``declared`` is a language tag such as ``en-GB``. ``origin`` lists where the text is from,
    finest first (host, domain, suffix; or just a source). ``text_lang`` is what the text alone
    says. Missing declarations and origins are values of their own. NULL or empty texts and those
    without letters have the language ``UNKNOWN`` and a confidence of 0.
    """
    languages = model.languages
    levels = [f"level{k}" for k in range(len(origin))]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence, n = model.scores(batch.column(batch.num_columns - 1))
            best = evidence.argmax(axis=1) if len(languages) else np.zeros(len(n), int)
            known = (n > 0) & (evidence.max(axis=1, initial=-np.inf) > LEAST_EVIDENCE)
            guess = [languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1],
                    pa.array(guess, pa.string()),
                    pa.array(evidence.tolist(), pa.list_(pa.float64())),
                ],
                names=[*batch.schema.names[:-1], "guess", "evidence"],
            )

    tag = F.lower(F.substring_index(F.trim(declared), "-", 1))
    inputs = table.select(
        row_id.cast("long").alias("row_id"),
        F.when(tag.isin(languages), tag).otherwise("").alias("declared"),
        *[F.coalesce(c, F.lit("")).alias(name) for c, name in zip(origin, levels)],
        text.alias("text"),
    )
    schema = "row_id long, declared string, " + "".join(f"{c} string, " for c in levels)
    scored = cut_lineage(inputs.mapInArrow(score, schema + "guess string, evidence array<double>"))
    if not languages:
        return scored.select(
            "row_id", "declared", F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("confidence"),
            F.lit(UNKNOWN).alias("text_lang"),
        )

    pairs = {
        (r["declared"], r["guess"]): r["count"]
        for r in scored.groupBy("declared", "guess").count().collect()
    }
    of_guess = {g: sum(n for (_, x), n in pairs.items() if x == g) for g in languages}
    says = {
        d: [
            float(np.log((pairs.get((d, g), 0) + 1) / (of_guess[g] + len(languages) + 1)))
            for g in languages
        ]
        for d in ["", *languages]
    }
    declares = F.create_map(
        *[x for d, row in says.items() for x in (F.lit(d), F.array(*map(F.lit, row)))]
    )
    priors = cut_lineage(_host_priors(scored, levels, languages))
    fused = scored.join(priors, levels).select(
        "row_id",
        "declared",
        "guess",
        F.zip_with(
            F.zip_with("evidence", "prior", lambda a, b: a + b),
            declares[F.col("declared")],
            lambda a, b: a + b,
        ).alias("score"),
    )
    top = F.array_max("score")
    known = F.col("guess") != UNKNOWN
    sure = 1 / F.aggregate("score", F.lit(0.0), lambda total, x: total + F.exp(x - top))
    name = F.element_at(
        F.array(*map(F.lit, languages)), F.array_position("score", top).cast("int")
    )
    return fused.select(
        "row_id",
        "declared",
        F.when(known, name).otherwise(UNKNOWN).alias("lang"),
        F.when(known, sure).otherwise(0.0).alias("confidence"),
        F.col("guess").alias("text_lang"),
    )


def visible_text(html: Column) -> Column:
    """A page's text: without comments, scripts, styles, tags and entities."""
    hidden = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>|&#?\w{1,10};"
    return F.regexp_replace(html, hidden, " ")


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every web page, from its text, its ``lang`` attribute and its address."""
    pages = spark.read.parquet(table_path(source_dir, "pages"))
    model = fit_model(spark.read.parquet(table_path(source_dir, "documents")))
    host = F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
    found = identify(
        pages,
        model,
        F.col("page_id"),
        visible_text(F.col("html")),
        F.regexp_extract("html", r"""(?i)<html[^>]*?\blang\s*=\s*["']?([A-Za-z-]+)""", 1),
        [host, F.substring_index(host, ".", -2), F.substring_index(host, ".", -1)],
    )
    return found.withColumnRenamed("row_id", "page_id")


def document_languages(documents: DataFrame) -> DataFrame:
    """Language of every document, from its text, its ``lang`` column and its source."""
    return identify(
        documents,
        fit_model(documents),
        F.col("doc_id"),
        F.col("text"),
        F.col("lang"),
        [F.col("source")],
    ).withColumnRenamed("row_id", "doc_id")
