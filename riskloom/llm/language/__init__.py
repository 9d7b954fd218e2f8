"""Word- and document-level language identification with a linear-chain conditional random field (CRF).

Only document-level labels are available, so training sequences are built by splicing runs of words from
documents in different languages. This provides word labels and language switches for learning transitions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common.arrays import sum_segments, find_run_starts
from riskloom.llm.common.batches import CHUNK_BYTES, to_list_array, with_batch_columns
from riskloom.llm.common.words import ALPHABETIC_TABLE, Words
from riskloom.llm.language.chains import Chains
from riskloom.llm.language.features import N_FEATURES, Lexicon, WordFeatures

UNDETERMINED = "und"
MEAN_RUN_WORDS = 24
SPANS_SCHEMA = "array<struct<first_word: long, n_words: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """A CRF language identifier with per-language feature weights and language transition weights."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        max_passages: int = 4000,
        passage_chars: int = 500,
        max_languages: int = 256,
        n_steps: int = 20,
        seed: int = 42,
    ) -> "LanguageModel":
        """Train on a bounded, seeded sample of the rows that have both ``text`` and ``lang``.

        The sample contains at most ``max_passages`` passages of ``passage_chars`` characters, taken at
        random offsets and stratified equally across the ``max_languages`` most frequent languages.
        """
        sample = _sample_passages(
            labelled_docs, max_passages, passage_chars, max_languages, seed
        )
        languages, labels = np.unique([lang for lang, _ in sample], return_inverse=True)
        words = _tokenize(pa.array([text for _, text in sample], pa.string()))
        labels = labels[words.rows]
        lexicon = Lexicon.of(words.hashes, labels, len(languages))
        weights = np.zeros((N_FEATURES, len(languages)), np.float32)
        model = cls(
            languages.tolist(),
            lexicon,
            weights,
            np.zeros((len(languages),) * 2, np.float32),
        )
        if len(languages) > 1:
            model._maximise_likelihood(
                words, labels, n_steps, np.random.default_rng(seed)
            )
        return model

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its ``score`` and single-language word ``spans``, using only ``text``.

        The prediction is the language with the highest expected fraction of words, with ties broken by
        name, and the score is that fraction. Null texts and texts without letters get ``und``, score 0
        and no spans, as do all texts if the model had no training data.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        schema = f"lang_pred string, score double, spans {SPANS_SCHEMA}"
        # Intermediate arrays have one column per language, so use smaller chunks for more languages.
        chunk_bytes = CHUNK_BYTES // (1 + len(self.languages) // 16)
        return with_batch_columns(
            docs,
            lambda texts: model_bc.value._label(texts),
            schema,
            chunk_bytes=chunk_bytes,
        )

    def _label(self, texts: list[bytes]) -> tuple:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
        words = _tokenize(
            pa.array([text.decode(errors="replace") for text in texts], pa.string())
        )
        features = WordFeatures(words, self.lexicon)
        marginals, _ = Chains(words.counts).marginals(
            features.scores(self.weights), self.transitions
        )
        shares = (
            sum_segments(marginals.astype(np.float64), words.counts)
            / np.maximum(words.counts, 1)[:, None]
        )
        lang_names = pa.array([*self.languages, UNDETERMINED])
        predictions = np.where(
            words.counts > 0, shares.argmax(axis=1), len(self.languages)
        )
        labels = marginals.argmax(axis=1)
        span_starts = find_run_starts(words.rows, labels)
        spans = {
            "first_word": span_starts - words.offsets[words.rows[span_starts]],
            "n_words": np.diff(span_starts, append=len(labels)),
            "lang": lang_names.take(labels[span_starts]),
        }
        scores = shares.max(axis=1).round(5).clip(0, 1)
        return (
            lang_names.take(predictions),
            scores,
            to_list_array(words.rows[span_starts], len(texts), spans),
        )

    def _maximise_likelihood(
        self, words: Words, labels: np.ndarray, n_steps: int, rng: np.random.Generator
    ) -> None:
        """Maximise the L2-regularised log-likelihood with AdaGrad, reshuffling runs of words at each step."""
        features = WordFeatures(words, self.lexicon)
        chains = Chains(np.array([len(labels)]))
        observed = np.eye(len(self.languages), dtype=np.float32)[labels]
        parameters = (self.weights, self.transitions)
        learning_rates = (0.1, 0.5)
        accumulators = [np.ones_like(param) for param in parameters]
        for _ in range(n_steps):
            run_ids = words.rows + np.cumsum(
                rng.random(len(labels)) < 1 / MEAN_RUN_WORDS
            )
            order = np.argsort(rng.permutation(run_ids[-1] + 1)[run_ids], kind="stable")
            scores = features.scores(self.weights)[order]
            expected, expected_transitions = chains.marginals(scores, self.transitions)
            residuals = observed.copy()
            residuals[order] -= expected
            observed_transitions = (
                observed[order[chains.followers - 1]].T
                @ observed[order[chains.followers]]
            )
            gradients = (
                features.totals(residuals),
                observed_transitions - expected_transitions,
            )
            for param, gradient, accumulator, learning_rate in zip(
                parameters, gradients, accumulators, learning_rates
            ):
                gradient -= param
                accumulator += gradient**2
                param += learning_rate * gradient / np.sqrt(accumulator)


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words, treating texts without letters as empty."""
    texts = pc.if_else(
        pc.match_substring_regex(texts, r"\p{L}"), pc.utf8_lower(texts), ""
    )
    return Words.of(texts.cast(pa.binary()).to_pylist(), ALPHABETIC_TABLE)


def _sample_passages(
    docs: DataFrame,
    max_passages: int,
    passage_chars: int,
    max_languages: int,
    seed: int,
) -> list:
    """Sample up to ``max_passages`` rows of ``(lang, passage)``, independently of partitioning."""
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    lang_counts = (
        docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_languages)
        .collect()
    )
    if not lang_counts:
        return []
    # Scale the sampling key so that ``quota`` rows per language are expected to fall below 1.
    quota = max_passages / len(lang_counts)
    scales = F.create_map(
        *(
            F.lit(item)
            for lang, n_rows in lang_counts
            for item in (lang, n_rows / quota)
        )
    )
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    sample_key = (
        F.shiftrightunsigned(row_hash, 11)
        / float(1 << 53)
        * F.try_element_at(scales, "lang")
    )
    start = 1 + F.pmod(
        row_hash, F.greatest(F.length("text") - passage_chars + 1, F.lit(1))
    )
    passage = F.make_valid_utf8(F.substring("text", start.cast("int"), passage_chars))
    sampled = docs.select(
        sample_key.alias("draw"), "lang", passage.alias("passage")
    ).where("draw < 1")
    return sampled.orderBy(*sampled.columns).limit(max_passages).drop("draw").collect()
