"""Command-line interface with one subcommand per job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.features.histories import MAX_STATUSES
from riskloom.functions.credit import DEFAULT_THRESHOLD
from riskloom.lending import DEFAULT_SEED, SOURCE_TABLES
from riskloom.models.core import CoreModel
from riskloom.models.kinds import BASELINE_KIND, MODEL_KINDS
from riskloom.models.settings import TrainingSettings
from riskloom.models.validation import cross_validate, get_labelled_examples
from riskloom.operators.encoding import MAX_LEVELS
from riskloom.operators.rollups import CATEGORICAL_STATISTICS, NUMERIC_STATISTICS
from riskloom.operators.sampling import N_FOLDS, VALIDATION_FRACTION
from riskloom.plans.bureau_store import BureauStore
from riskloom.plans.cleaning_steps import STEPS, run_cleaning_steps, parse_steps
from riskloom.plans.comparison import compare_saved_models
from riskloom.plans.decisioning import decide_applications
from riskloom.plans.explaining import TOP_REASONS, explain_saved_model
from riskloom.plans.exploration import explore
from riskloom.plans.feature_store import (
    build_feature_store,
    open_feature_store,
    summarize_build,
)
from riskloom.plans.feature_tables import build_feature_tables
from riskloom.plans.history_features import build_history_features
from riskloom.plans.ingestion import CsvSource, ingest_lines, load_sources
from riskloom.plans.preprocessing import CleaningRules, preprocess
from riskloom.plans.recalibration import CUT_OFF, recalibrate
from riskloom.plans.scoring import score_applicants
from riskloom.plans.training import train_and_select
from riskloom.plans.trial_data import TRIAL_FRACTION, build_trial_data
from riskloom.plans.tuning import tune
from riskloom.queries import (
    cleaning,
    evaluation,
    exploration,
    features,
    modelling,
    profiles,
    samples,
)
from riskloom.session import start_session
from riskloom.sources.storage import read_json
from riskloom.sources.tables import read_table, write_table
from riskloom.streaming.aggregations import DECISION_MONITOR, LOAN_STATUS, PAYMENTS
from riskloom.streaming.runtime import read_parquet_stream
from riskloom.streaming.scoring import start_decision_stream

Options = argparse.Namespace

STREAMING_AGGREGATIONS = {
    "payments": PAYMENTS,
    "loan-status": LOAN_STATUS,
    "monitor": DECISION_MONITOR,
}
ANALYSES = {
    name: function
    for module in (
        profiles,
        exploration,
        cleaning,
        samples,
        features,
        evaluation,
        modelling,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print its report."""
    options = _build_parser().parse_args(argv)
    report = options.job(start_session(f"riskloom {options.command}"), options)
    if report is not None:
        report.show(MAX_DISPLAY_ROWS, truncate=40)


def _load(spark: SparkSession, options: Options) -> DataFrame:
    """store CSV source files as tables, with declared or inferred types"""
    files = {name: f"{name}.csv" for name in SOURCE_TABLES} | dict(options.file)
    schemas = {name: StructType.fromDDL(ddl) for name, ddl in options.schema}
    columns = {name: column_names for name, *column_names in options.columns}
    if unknown_tables := (schemas.keys() | columns.keys()) - files.keys():
        raise ValueError(f"unknown table(s): {', '.join(sorted(unknown_tables))}")
    sources = {
        name: CsvSource(file, schemas.get(name), columns.get(name), options.row_limit)
        for name, file in files.items()
    }
    return load_sources(
        spark, options.csv_folder, options.table_folder, sources, options.narrow
    )


def _ingest(spark: SparkSession, options: Options) -> DataFrame:
    """validate delivered application lines"""
    lines = read_table(spark, options.input_folder, "application_csv")
    return ingest_lines(lines, options.output_folder).groupBy("outcome").count()


def _sample(spark: SparkSession, options: Options) -> None:
    """cut a trial data set of some applicants with all their history"""
    build_trial_data(
        spark,
        options.input_folder,
        options.output_folder,
        options.fraction,
        options.seed,
    )


def _explore(spark: SparkSession, options: Options) -> DataFrame:
    """profile the labelled applicants and their histories"""
    return explore(spark, options.input_folder, options.report_folder)


def _preprocess(spark: SparkSession, options: Options) -> DataFrame:
    """fill gaps and encode categories in every source table"""
    encoding = None if options.encoding == "none" else options.encoding
    one_hot_options = options.flag_columns, options.max_levels
    rules = CleaningRules(
        options.numbers,
        options.categories,
        encoding,
        options.outliers,
        *one_hot_options,
    )
    return preprocess(
        spark, options.input_folder, options.output_folder, options.fraction, rules
    )


def _clean(spark: SparkSession, options: Options) -> None:
    """clean the application tables by chosen steps, and keep them as they are after each"""
    standard_steps = dict(zip(STEPS, cleaning.STANDARD_RECIPE))
    steps = [standard_steps[name] for name in options.steps]
    if options.recipe:
        steps = parse_steps(read_json(spark, options.recipe))
    step_outputs = run_cleaning_steps(
        spark, options.input_folder, options.output_folder, steps
    )
    print(f"the cleaned tables are in {options.output_folder}/step_{len(step_outputs)}")


def _feature_tables(spark: SparkSession, options: Options) -> None:
    """build readable feature tables from the cleaned stage, or else from the raw tables"""
    folders = options.input_folder, options.stage_folder, options.feature_folder
    result = build_feature_tables(spark, *folders, max_statuses=options.max_statuses)
    print(f"read from: {result.read_from}")


def _history_features(spark: SparkSession, options: Options) -> None:
    """roll all history tables up to the applicant, into one wide train and test table"""
    settings = options.numbers, options.categories, options.exclude
    result = build_history_features(
        spark, options.input_folder, options.feature_folder, *settings
    )
    print(
        f"{len(result.features)} features; skipped histories: {', '.join(result.skipped) or 'none'}"
    )


def _features(spark: SparkSession, options: Options) -> DataFrame:
    """build the numeric train and test matrices"""
    folders = options.input_folder, options.feature_folder
    matrix = build_feature_store(spark, *folders, max_statuses=options.max_statuses)
    return summarize_build(spark, matrix, options.feature_folder)


def _train(spark: SparkSession, options: Options) -> DataFrame:
    """train and compare models, save the best and score the test applicants"""
    settings = (
        TrainingSettings.read(spark, options.settings) if options.settings else options
    )
    return train_and_select(
        spark,
        options.feature_folder,
        options.model_folder,
        options.score_folder,
        models=settings.learners if options.settings else options.models,
        input_folder=options.input_folder,
        validation_fraction=settings.validation_fraction,
        seed=settings.seed,
        save_all=options.save_all,
    ).leaderboard


def _tune(spark: SparkSession, options: Options) -> DataFrame:
    """train the candidates of a settings file, and save the best with its settings"""
    folders = options.feature_folder, options.model_folder, options.input_folder
    return tune(spark, options.settings, *folders).leaderboard.orderBy("candidate_no")


def _compare(spark: SparkSession, options: Options) -> DataFrame:
    """compare saved models: leaderboard, ROC curves and their most important features"""
    report = compare_saved_models(
        spark, options.feature_folder, options.model_folders, options.report_folder
    )
    return report["leaderboard"].orderBy("place")


def _recalibrate(spark: SparkSession, options: Options) -> DataFrame:
    """turn logged scores into probabilities of default, learned before a cut-off and checked after it"""
    recalibrate(spark, options.input_folder, options.output_folder, options.cut_off)
    return read_table(spark, options.output_folder, "check_report").orderBy(
        "model_name", "decision"
    )


def _cross_validate(spark: SparkSession, options: Options) -> DataFrame:
    """estimate one kind of model's AUC and its spread"""
    examples = get_labelled_examples(open_feature_store(spark, options.feature_folder))
    cv_results = cross_validate(
        examples, MODEL_KINDS[options.model], options.folds, options.seed
    )
    return (
        cv_results.select("fold", "fold_auc", "mean_auc", "auc_spread")
        .distinct()
        .orderBy("fold")
    )


def _score(spark: SparkSession, options: Options) -> DataFrame:
    """score the test applicants with a saved model"""
    folders = options.model_folder, options.input_folder, options.score_folder
    scores = score_applicants(spark, *folders, options.threshold, options.single_file)
    return scores.groupBy("predicted").count()


def _explain(spark: SparkSession, options: Options) -> DataFrame:
    """give the reasons behind a saved linear or boosted model's scores"""
    folders = options.feature_folder, options.model_folder, options.report_folder
    return explain_saved_model(spark, *folders, options.top).feature_ranking.orderBy(
        "place"
    )


def _decide(spark: SparkSession, options: Options) -> DataFrame:
    """run, or resume, the whole chain from raw tables to decisions"""
    decisions = decide_applications(
        spark, options.input_folder, options.work_folder, options.models
    )
    return decisions.groupBy("split", "decision").count().orderBy("split", "decision")


def _merge_bureau(spark: SparkSession, options: Options) -> None:
    """merge a delivery of bureau records into the stored bureau features"""
    records = read_table(spark, options.delivery_folder, "bureau")
    merged = BureauStore(spark, options.store_folder).merge(records, options.delivery)
    print(
        f"delivery {options.delivery} {'is merged' if merged else 'was merged before'}"
    )


def _train_core(spark: SparkSession, options: Options) -> DataFrame:
    """fit and save the eight-field model that scores streams"""
    model = CoreModel.fit(read_table(spark, options.input_folder, "application_train"))
    model.save(spark, options.model_folder)
    return model.describe(spark)


def _stream(spark: SparkSession, options: Options) -> None:
    """keep payment features, loan statuses or the decision monitor current"""
    aggregation = STREAMING_AGGREGATIONS[options.result]
    stream_df = read_parquet_stream(
        spark, options.inbox_folder, aggregation.input_schema
    )
    aggregation.start(
        stream_df, options.output_folder, options.every
    ).awaitTermination()


def _stream_decisions(spark: SparkSession, options: Options) -> None:
    """decide on applications as they arrive"""
    schema = CoreModel.load(spark, options.model_folder).input_schema
    stream_df = read_parquet_stream(spark, options.inbox_folder, schema)
    query = start_decision_stream(
        stream_df, options.model_folder, options.output_folder, options.every
    )
    query.awaitTermination()


def _analyse(spark: SparkSession, options: Options) -> DataFrame:
    """run one of the ready-made analyses, such as roc_auc or missing_profile"""
    analysis, kwargs = ANALYSES[options.analysis], {}
    if options.save_in and "output_folder" in inspect.signature(analysis).parameters:
        kwargs["output_folder"] = f"{options.save_in}/{options.analysis}"
        print(f"the tables that the analysis writes are in {kwargs['output_folder']}")
    result = analysis(spark, options.input_folder, **kwargs)
    return (
        write_table(result, options.save_in, options.analysis)
        if options.save_in
        else result
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit scoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")

    def add_command(name: str, job: Callable, *folders: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for folder in folders:
            subparser.add_argument(f"{folder}_folder")
        return subparser.add_argument

    seed_kwargs = {"type": int, "default": DEFAULT_SEED}
    trigger_kwargs = {
        "help": "keep running at an interval such as '1 minute' instead of only catching up"
    }
    input_kwargs = {"help": "raw tables to build the features from if none are saved"}
    status_kwargs = {
        "type": int,
        "default": MAX_STATUSES,
        "help": "the most application statuses to count",
    }

    add_argument = add_command("load", _load, "csv", "table")
    add_argument(
        "--file", nargs=2, action="append", default=[], metavar=("TABLE", "FILE_NAME")
    )
    add_argument(
        "--schema",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "'COLUMN TYPE, ...'"),
    )
    add_argument(
        "--columns", nargs="+", action="append", default=[], metavar=("TABLE", "COLUMN")
    )
    add_argument("--row-limit", type=int)
    add_argument(
        "--narrow",
        action="store_true",
        help="store numbers in the smallest types that hold them",
    )

    add_command("ingest", _ingest, "input", "output")

    add_argument = add_command("sample", _sample, "input", "output")
    add_argument("--fraction", type=float, default=TRIAL_FRACTION)
    add_argument("--seed", **seed_kwargs)

    add_command("explore", _explore, "input", "report")

    add_argument = add_command("preprocess", _preprocess, "input", "output")
    add_argument("--fraction", type=float, default=1.0)
    add_argument(
        "--numbers",
        choices=["median", "approximate_median", "mean", "zero"],
        default="median",
    )
    add_argument("--categories", choices=["mode", "missing"], default="mode")
    add_argument("--encoding", choices=["codes", "flags", "none"], default="codes")
    add_argument("--outliers", choices=["clip", "remove"])
    add_argument(
        "--flag-columns",
        nargs="+",
        metavar="COLUMN",
        help="the text columns that become flags",
    )
    add_argument(
        "--max-levels",
        type=int,
        default=MAX_LEVELS,
        help="the most levels that become a table's flags",
    )

    add_argument = add_command("clean", _clean, "input", "output")
    add_argument("--steps", nargs="+", choices=STEPS, default=list(STEPS))
    add_argument(
        "--recipe",
        metavar="FILE",
        help="JSON list of steps with their columns and settings",
    )

    add_command("feature-tables", _feature_tables, "input", "stage", "feature")(
        "--max-statuses", **status_kwargs
    )
    add_command("features", _features, "input", "feature")(
        "--max-statuses", **status_kwargs
    )

    add_argument = add_command(
        "history-features", _history_features, "input", "feature"
    )
    add_argument(
        "--numbers",
        nargs="*",
        choices=NUMERIC_STATISTICS,
        default=list(NUMERIC_STATISTICS),
    )
    add_argument(
        "--categories",
        nargs="*",
        choices=CATEGORICAL_STATISTICS,
        default=list(CATEGORICAL_STATISTICS),
    )
    add_argument("--exclude", nargs="+", default=[], metavar="COLUMN")

    add_argument = add_command("train", _train, "feature", "model", "score")
    add_argument("--input-folder", **input_kwargs)
    add_argument(
        "--settings",
        metavar="FILE",
        help="JSON file of models and split, in place of the next three",
    )
    add_argument("--models", nargs="+", choices=MODEL_KINDS, default=list(MODEL_KINDS))
    add_argument("--validation-fraction", type=float, default=VALIDATION_FRACTION)
    add_argument("--seed", **seed_kwargs)
    add_argument(
        "--save-all",
        action="store_true",
        help="also save every model, for the compare job",
    )

    add_argument = add_command("tune", _tune, "feature", "model")
    add_argument("settings", help="JSON file of candidates and split")
    add_argument("--input-folder", **input_kwargs)

    add_command("compare", _compare, "feature", "report")("model_folders", nargs="+")

    add_argument = add_command("recalibrate", _recalibrate, "input", "output")
    add_argument("--cut-off", type=datetime.fromisoformat, default=CUT_OFF)

    add_argument = add_command("cross-validate", _cross_validate, "feature")
    add_argument("--model", choices=MODEL_KINDS, default=BASELINE_KIND)
    add_argument("--folds", type=int, default=N_FOLDS)
    add_argument("--seed", **seed_kwargs)

    add_argument = add_command("score", _score, "model", "input", "score")
    add_argument("--threshold", type=float, default=DEFAULT_THRESHOLD)
    add_argument("--single-file", action="store_true")

    add_argument = add_command("explain", _explain, "feature", "model", "report")
    add_argument(
        "--top",
        type=int,
        default=TOP_REASONS,
        help="the number of reasons per applicant",
    )

    add_argument = add_command("decide", _decide, "input", "work")
    add_argument("--models", nargs="+", choices=MODEL_KINDS, default=[BASELINE_KIND])

    add_argument = add_command("merge-bureau", _merge_bureau, "delivery", "store")
    add_argument(
        "--delivery", type=int, required=True, help="the delivery's own number"
    )

    add_command("train-core", _train_core, "input", "model")

    add_argument = add_command("stream", _stream, "inbox", "output")
    add_argument("--result", choices=STREAMING_AGGREGATIONS, required=True)
    add_argument("--every", **trigger_kwargs)

    add_argument = add_command(
        "stream-decisions", _stream_decisions, "inbox", "model", "output"
    )
    add_argument("--every", **trigger_kwargs)

    add_argument = add_command("analyse", _analyse, "input")
    add_argument(
        "analysis", choices=ANALYSES, metavar="analysis", help="one of: %(choices)s"
    )
    add_argument(
        "--save-in",
        metavar="FOLDER",
        help="keep the result and any written tables under its name",
    )
    return parser
