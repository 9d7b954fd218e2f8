"""Build a training mix from raw documents in five stages, each consuming the previous stage's full output.

A stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every stage
accepts nulls in any column, duplicate rows, extra columns and empty input. All but the last return
exactly their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import quoted
from riskloom.llm.decontamination import find_benchmark_matches
from riskloom.llm.jaccard import drop_near_duplicates
from riskloom.llm.language import LanguageModel
from riskloom.llm.line_dedup import remove_boilerplate
from riskloom.llm.mixing import assign_cyclic_weights, plan_mix, repeat_documents
from riskloom.llm.queries import BUDGET_SHARE, LEAK_WORDS, MAX_EPOCHS, SOURCE_WEIGHTS
from riskloom.session import start_session
from riskloom.sources.storage import materialize
from riskloom.sources.tables import read_table, write_table

MIN_LANGUAGE_SHARE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or has no language covering at least half its words.

    If no row has a ``lang`` label to train on, only texts that are null or have no letters are dropped.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return (
        model.identify(_to_operator_input(docs))
        .where(F.col("score") >= MIN_LANGUAGE_SHARE)
        .select("row.*")
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by five or more sources, and drop documents left blank as a result.

    ``n_chars`` is updated where the text changes.
    """
    is_modified = F.col("n_lines_removed") > 0
    cleaned = remove_boilerplate(_to_operator_input(docs)).where(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    return cleaned.select(row.alias("row")).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID per group. Texts without words are not grouped."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ten-word sequence from a benchmark item, or a shorter item in full."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    match_results = find_benchmark_matches(
        _to_operator_input(docs), benchmark, LEAK_WORDS, verbatim=True
    )
    return match_results.where(F.size("matches") == 0).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix plan, with ``epoch`` as each copy's zero-based index."""
    mix_plan = plan_mix(
        _to_operator_input(docs),
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        BUDGET_SHARE,
        MAX_EPOCHS,
    )
    row = F.col("row").withField("epoch", F.col("epoch"))
    return repeat_documents(mix_plan).select(row.alias("row")).select("row.*")


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``sf_dir``, materializing each stage as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write the table ``training_mix`` of a folder's documents."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("input_folder")
    parser.add_argument("output_folder")
    options = parser.parse_args()
    training_mix = run(start_session("riskloom corpus"), options.input_folder)
    write_table(training_mix, options.output_folder, "training_mix").groupBy(
        "source"
    ).count().show()


def _to_operator_input(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original columns in ``row`` so outputs cannot overwrite them."""
    return docs.select(
        "doc_id", "text", "source", F.struct(*map(quoted, docs.columns)).alias("row")
    )


if __name__ == "__main__":
    main()
