"""Predefined queries that run the corpus operators over full tables. Each takes ``(spark, folder)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import find_benchmark_matches, count_matched_words
from riskloom.llm.html_text import extract_text
from riskloom.llm.jaccard import link_documents
from riskloom.llm.language import LanguageModel
from riskloom.llm.licences import scan_licences
from riskloom.llm.line_dedup import remove_boilerplate
from riskloom.llm.mixing import assign_cyclic_weights, plan_mix
from riskloom.llm.scoring.models import ContextMixingModel, UnigramModel, score_texts
from riskloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UNWANTED_TOPIC_RULES,
    UrlRule,
    apply_url_rules,
)
from riskloom.sources.tables import read_table

SITE_RULES = (
    UrlRule.for_site(ALLOW, "com", "/"),
    UrlRule.for_site(BLOCK, "example.com", "/en/"),
    UrlRule.for_site(ALLOW, "www.example.com", "/en/"),
    UrlRule.for_site(BLOCK, "net", "/es/"),
    UrlRule.for_site(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
LEAK_WORDS = 10


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each document and its word spans, holding out a quarter from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions = LanguageModel.fit(docs.where("NOT held_out")).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "spans")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in verbatim ten-word benchmark matches and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.array_distinct("matches.item_id"))
    return find_benchmark_matches(docs, benchmark, LEAK_WORDS, verbatim=True).select(
        "doc_id",
        "n_words",
        count_matched_words(F.col("matches")).alias("n_hit"),
        F.size(F.array_compact(item_ids)).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences in each document and score the best match's similarity to its template."""
    docs = read_table(spark, folder, "documents")
    return scan_licences(docs).select("doc_id", "licence", "dice", "licences")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's log probability under a byte model and a unigram baseline, with a fifth held out."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(1, of=5)
    train_docs = docs.where(~is_held_out)
    baseline = UnigramModel.fit(train_docs)
    return score_texts(
        docs, ContextMixingModel.fit(train_docs), baseline, similar_by="lang"
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(baseline.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.75 over five-word shingles."""
    return link_documents(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title and formatted visible text of each web page."""
    return extract_text(read_table(spark, folder, "pages")).select(
        "page_id", "title", "text"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the longest matching site ``rule``, falling back to a blocked ``phrase``."""
    verdicts = apply_url_rules(
        read_table(spark, folder, "pages"), SITE_RULES + UNWANTED_TOPIC_RULES
    )
    is_site_rule = F.col("rule").isin([rule.name for rule in SITE_RULES])
    rule = F.when(is_site_rule, F.col("rule"))
    phrase = F.when(~is_site_rule, F.col("rule"))
    return verdicts.select(
        "page_id", "host", "path", rule.alias("rule"), "verdict", phrase.alias("phrase")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document for source weights 5, 2, 1 and a budget of 150% of the corpus."""
    docs = read_table(spark, folder, "documents")
    mix_plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document's text."""
    docs = read_table(spark, folder, "documents")
    return remove_boilerplate(docs).select("doc_id", "text", "n_lines_removed")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
