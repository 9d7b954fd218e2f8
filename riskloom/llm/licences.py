"""Detect licence texts and notices by the Dice coefficient of word bigrams, using only Spark built-ins.

A notice is a sentence or a line, a file header is a paragraph, and a licence file is a whole text, so
all of these *passages* of a document are normalised and compared with the templates. For sets of ``a``
and ``b`` bigrams, Dice is ``2 * overlap / (a + b)``. It can reach the threshold ``t`` only if
``2 * min(a, b) >= t * (a + b)``, so templates outside these size bounds are skipped.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import array, literal_array
from riskloom.llm.common.frames import left_join_null_safe, broadcast_if_small, row_key
from riskloom.llm.licence_templates import TEMPLATES

NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
PASSAGE_DELIMITERS = (r"\n\s*\n", r"\n", r"\n|(?<=[.!?])\s")
# (pattern, replacement) pairs that canonicalise equivalent phrases in lowercase text without punctuation.
# Only the first word of a replacement may be new to the text; ``_filter_candidates`` relies on this.
NORMALISATION_RULES = (
    (r"\blicence", "license"),
    (r"\b(?:available|distributed|published|released) under\b", "licensed under"),
    (r"^(?:this|the|all) \w+ (?:is|are) licensed under\b", "licensed under"),
    (r"(?<=under) the terms of\b", ""),
    (r"\bv ?(?=\d)", "version "),
)
_EPSILON = 1e-9


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add all ``licences`` found in each text, and the best match as ``licence`` with its ``dice`` score.

    ``templates`` are (licence, text) pairs. Each passage matches only its closest template, with ties
    broken by licence name. If nothing matches, as with null or empty text, ``licences`` is empty and
    the other two columns are null. Duplicate rows get the same result.
    """
    if not 0 < threshold <= 1 or not templates:
        raise ValueError(
            "give at least one template and a threshold above 0 and at most 1"
        )
    templates_df = _build_template_bigrams(docs.sparkSession, templates)
    postings = templates_df.select(
        "template", "licence", "template_size", F.explode("bigrams").alias("bigram")
    )
    candidates = _filter_candidates(
        docs, [row.bigrams for row in templates_df.collect()], threshold
    )

    def compute_dice(overlap: Column) -> Column:
        return 2 * overlap / (F.col("size") + F.col("template_size"))

    matches = (
        _explode_passage_bigrams(candidates)
        .join(broadcast_if_small(postings), "bigram")
        .where(compute_dice(F.least("size", "template_size")) >= threshold - _EPSILON)
        .groupBy("row_key", "passage", "size", "template", "licence", "template_size")
        .agg(compute_dice(F.count_distinct("bigram")).alias("dice"))
        .where(F.col("dice") >= threshold - _EPSILON)
        .groupBy("row_key", "passage")
        .agg(F.min(F.struct(-F.col("dice"), "licence", "dice")).alias("closest"))
        .groupBy("row_key")
        .agg(
            F.min("closest").alias("best"),
            F.sort_array(F.collect_set("closest.licence")).alias("licences"),
        )
        .select("row_key", "best.licence", "best.dice", "licences")
    )
    scanned = left_join_null_safe(
        docs, row_key(), broadcast_if_small(matches, F.size("licences"))
    )
    return scanned.withColumn(
        "licences", F.coalesce("licences", F.array().cast("array<string>"))
    )


def normalise_text(text: Column) -> Column:
    """Lowercase the text, collapse non-alphanumeric runs to single spaces and canonicalise equivalent phrases."""
    text = F.trim(F.regexp_replace(F.lower(text), NON_WORD_PATTERN, " "))
    for pattern, replacement in NORMALISATION_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def _with_bigrams(df: DataFrame, size_col: str) -> DataFrame:
    """Replace ``text`` with its distinct word ``bigrams`` and store their count in ``size_col``."""
    left_words = F.slice("words", 1, F.size("words") - 1)
    right_words = F.slice("words", 2, F.size("words"))
    bigrams = F.array_distinct(
        F.zip_with(
            left_words, right_words, lambda left, right: F.concat_ws(" ", left, right)
        )
    )
    return (
        df.withColumn("words", F.split(normalise_text(F.col("text")), " "))
        # The generator prevents Catalyst from duplicating this expression in inferred filters.
        .withColumn("bigrams", F.explode(F.array(bigrams)))
        .withColumn(size_col, F.size("bigrams"))
        .drop("text", "words")
    )


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    pairs = array(literal_array(pair) for pair in templates)
    templates_df = spark.range(0, 1, 1, 1).selectExpr(
        f"posexplode({pairs}) AS (template, pair)"
    )
    templates_df = templates_df.selectExpr(
        "template", "pair[0] AS licence", "pair[1] AS text"
    )
    return _with_bigrams(templates_df, "template_size")


def _explode_passage_bigrams(docs: DataFrame) -> DataFrame:
    """Return one row per distinct ``bigram`` in each passage, with the passage's bigram count as ``size``."""
    passages = F.concat(
        F.array("text"), *(F.split("text", pattern) for pattern in PASSAGE_DELIMITERS)
    )
    passages_df = docs.select(
        row_key().alias("row_key"), F.array_distinct(passages).alias("passages")
    )
    passages_df = passages_df.select(
        "row_key", F.posexplode_outer("passages").alias("passage", "text")
    )
    return (
        _with_bigrams(passages_df, "size")
        .withColumn("bigram", F.explode("bigrams"))
        .drop("bigrams")
    )


def _filter_candidates(
    docs: DataFrame, template_bigrams: list[list[str]], threshold: float
) -> DataFrame:
    """Filter out documents that cannot match any template, to avoid computing their bigrams.

    A match shares at least ``t / (2 - t)`` of a template's bigrams. The template's rarest words in the
    corpus are chosen as anchors until too few anchor-free bigrams remain, so every match must contain an
    anchor. Words that normalisation can introduce are ineligible. If a template has too few eligible
    words, all documents are returned.
    """

    def to_word_array(words: set[str]) -> Column:
        return F.split(F.lit(" ".join(sorted(words))), " ")

    words = F.split(F.lower("text"), NON_WORD_PATTERN)
    introduced_words = tuple(
        replacement.split()[0] for _, replacement in NORMALISATION_RULES if replacement
    )
    eligible_words = {
        word
        for bigrams in template_bigrams
        for bigram in bigrams
        for word in bigram.split()
    }
    eligible_words = {
        word for word in eligible_words if not word.startswith(introduced_words)
    }
    doc_words = docs.select(
        F.explode_outer(F.array_intersect(words, to_word_array(eligible_words))).alias(
            "word"
        )
    )
    doc_frequencies = dict(doc_words.groupBy("word").count().collect())
    anchors: set[str] = set()
    for bigrams in filter(None, template_bigrams):
        min_overlap = math.ceil(
            threshold / (2 - threshold) * len(bigrams) * (1 - 4 * _EPSILON)
        )
        pairs = [bigram.split() for bigram in bigrams]
        while (
            len(pairs := [pair for pair in pairs if anchors.isdisjoint(pair)])
            >= min_overlap
        ):
            anchor_candidates = [
                word for pair in pairs for word in pair if word in eligible_words
            ]
            if not anchor_candidates:
                return docs
            anchors.add(
                min(anchor_candidates, key=lambda word: doc_frequencies.get(word, 0))
            )
    return docs.where(F.arrays_overlap(words, to_word_array(anchors)))
