"""Fit the context-mixing byte model and the unigram baseline, and score texts under both."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import array
from riskloom.llm.common.arrays import lengths_to_offsets
from riskloom.llm.common.batches import CHUNK_BYTES, iter_text_chunks, to_utf8_bytes
from riskloom.llm.common.counting import BROADCAST_KEYS, count_words, sum_weights
from riskloom.llm.common.frames import left_join_null_safe, broadcast_if_small, row_key
from riskloom.llm.common.words import Words
from riskloom.llm.scoring.mixer import Mixer
from riskloom.llm.scoring.predictors import (
    BROADCAST_CONTEXTS,
    Predictors,
    count_contexts,
    map_shards,
)

TUNING_SHARD_BYTES = 4 << 20
SCORING_SHARD_BYTES = 8 << 20
# Values of the ``similar_by`` column are hashed into this many groups.
N_GROUPS = 256


@dataclass(frozen=True)
class ContextMixingModel:
    """A byte model made of corpus context counts for the bit predictors and each text's initial mixer."""

    contexts: DataFrame
    mixer: Mixer

    @classmethod
    def fit(cls, docs: DataFrame, tune_on_one_in: int = 16) -> "ContextMixingModel":
        """Count the contexts in ``text``, one row per distinct context, and train the mixer.

        Training the mixer on already counted text would overweight long contexts. One in ``tune_on_one_in``
        distinct texts is therefore held out to train the mixer, and contributes to the counts only afterwards.
        """
        is_tuning = F.pmod(F.xxhash64(to_utf8_bytes()), tune_on_one_in) == 0
        contexts = count_contexts(
            docs.where(~is_tuning), docs.where(is_tuning), _count_bytes(docs)
        )
        return cls(contexts, _train_mixer(docs.where(is_tuning), contexts))

    def code_lengths(
        self,
        docs: DataFrame,
        broadcast_contexts: int = BROADCAST_CONTEXTS,
        similar_by: str | None = None,
    ) -> DataFrame:
        """Return the code length in ``bits`` for each distinct ``row_key``, including the end marker.

        Texts with the same value in the ``similar_by`` column, such as language, are co-located so that each
        shard needs fewer contexts. This does not affect the result.
        """
        mixer = self.mixer
        n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        group = F.pmod(F.hash(similar_by or F.lit(0)), N_GROUPS)
        group_sizes = dict(
            docs.groupBy(group).agg(F.sum(F.length(to_utf8_bytes()) + 1)).collect()
        )
        n_bytes = sum(group_sizes.values())
        n_shards = (
            max(n_bytes // SCORING_SHARD_BYTES, min(n_bytes // CHUNK_BYTES, n_tasks))
            + 1
        )

        def score_shard(shard: pa.Table, contexts: pa.Table) -> pa.Table:
            predictors = Predictors.of(contexts)
            # Larger chunks let more texts of similar length be batched together.
            chunks = iter_text_chunks(shard["text"], 2 * SCORING_SHARD_BYTES)
            bits = np.concatenate(
                [mixer.code_lengths(texts, predictors) for _, texts in chunks]
            )
            return pa.table({"row_key": shard["row_key"], "bits": bits})

        texts = docs.select(
            row_key().alias("row_key"),
            to_utf8_bytes().alias("text"),
            group.alias("group"),
        )
        texts = texts.withColumn(
            "shard", _assign_balanced_shard(group_sizes, n_shards)
        ).drop("group")
        schema = "row_key long, bits double"
        scored_df = map_shards(
            texts, self.contexts, score_shard, schema, n_shards, broadcast_contexts
        )
        return scored_df.groupBy("row_key").agg(F.max("bits").alias("bits"))


@dataclass(frozen=True)
class UnigramModel:
    """Counts of whitespace-separated words (with A-Z lowercased), plus one end token per text."""

    words: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "UnigramModel":
        word_counts = count_words(docs)
        n_texts = docs.count()
        n_distinct, n_words = word_counts.selectExpr(
            "count(*)", "zeroifnull(sum(count))"
        ).first()
        return cls(word_counts, n_texts, n_words + n_texts, n_distinct + (n_texts > 0))


def score_texts(
    docs: DataFrame,
    model: ContextMixingModel,
    baseline: UnigramModel,
    smoothing: float = 0.5,
    broadcast_keys: int = BROADCAST_KEYS,
    similar_by: str | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, byte model ``score`` and ``bits_per_byte``, and baseline metrics.

    ``score`` and ``base_score`` are base-10 log probabilities of the full text, including its end marker. The
    baseline adds ``smoothing`` to every count, including that of a single unknown token; ``n_known`` of the
    text's ``n_tokens`` are in its vocabulary. A null text is treated as empty, so the end marker is its only
    token and byte. Duplicate rows get identical scores, and models fit on no text use a uniform distribution.
    ``similar_by`` only affects performance; see :meth:`ContextMixingModel.code_lengths`.
    """

    def tokenize(texts: list[bytes]) -> tuple:
        words = Words.of(texts)
        return (
            words.rows,
            [words.hashes],
            [words.counts + 1, [len(text) + 1 for text in texts]],
        )

    bits_df = broadcast_if_small(
        model.code_lengths(docs, min(broadcast_keys, BROADCAST_CONTEXTS), similar_by)
    )
    weight = F.log10(F.col("count") / smoothing + 1)
    weights_df = baseline.words.withColumns(
        {"weight": weight, "is_phrase": F.lit(False)}
    )
    keyed_df = docs.select("doc_id", "text", row_key().alias("text_key"))
    scored_df = sum_weights(
        keyed_df, weights_df, tokenize, "n_tokens long, n_bytes long", broadcast_keys
    )
    scored_df = left_join_null_safe(scored_df, F.col("text_key"), bits_df)
    unknown_log_prob = math.log10(
        smoothing / (baseline.n_tokens + smoothing * (baseline.n_distinct + 1))
    )
    end_weight = math.log10(baseline.n_texts / smoothing + 1)
    return scored_df.select(
        "doc_id",
        "n_tokens",
        (F.col("n_found") + int(baseline.n_texts > 0)).alias("n_known"),
        (F.col("n_tokens") * unknown_log_prob + F.col("weight_sum") + end_weight).alias(
            "base_score"
        ),
        (F.col("bits") * -math.log10(2)).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _count_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.length(to_utf8_bytes()) + 1)).first()[0] or 0


def _assign_balanced_shard(group_sizes: dict[int, int], n_shards: int) -> Column:
    """Assign shards by splitting the groups' concatenated byte ranges evenly.

    ``row_key`` determines a row's position within the range of its ``group``.
    """
    offsets = lengths_to_offsets(
        [group_sizes.get(group, 0) for group in range(N_GROUPS)]
    ).tolist()
    offsets_col = F.expr(array(f"{offset}L" for offset in offsets))
    start = offsets_col[F.col("group")]
    end = offsets_col[F.col("group") + 1]
    position = start + F.pmod("row_key", F.greatest(end - start, F.lit(1)))
    return F.floor(position / (offsets[-1] // n_shards + 1))


def _train_mixer(docs: DataFrame, contexts: DataFrame) -> Mixer:
    """Train one mixer online per shard of distinct texts, in hash order, and average their parameters."""
    texts = docs.select(to_utf8_bytes().alias("text"))
    n_shards = _count_bytes(docs) // TUNING_SHARD_BYTES + 1
    uniform = Mixer.even()

    def train_shard(shard: pa.Table, context_rows: pa.Table) -> pa.Table:
        mixer = Mixer.even()
        predictors = Predictors.of(context_rows, with_set_aside=False)
        for _, chunk in iter_text_chunks(
            shard.sort_by("draw")["text"], CHUNK_BYTES // 8
        ):
            mixer.code_lengths(chunk, predictors, learn=True)
        params = np.append(mixer.weights, mixer.corrections)
        return pa.table({"position": np.arange(len(params)), "value": params})

    sharded_df = texts.distinct().withColumn("draw", F.xxhash64("text", F.lit("shard")))
    sharded_df = sharded_df.withColumn("shard", F.pmod("draw", n_shards))
    params_df = map_shards(
        sharded_df, contexts, train_shard, "position long, value float", n_shards
    )
    means = np.float32(
        [
            mean
            for _, mean in sorted(params_df.groupBy("position").avg("value").collect())
        ]
    )
    if not len(means):
        return uniform
    return Mixer(
        means[: uniform.weights.size].reshape(uniform.weights.shape),
        means[uniform.weights.size :],
    )
