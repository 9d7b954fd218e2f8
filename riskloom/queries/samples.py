"""Trial samples, validation splits and class weights."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import to_select_exprs
from riskloom.lending import APPLICANT_KEY, HISTORY_TABLES, LABEL
from riskloom.operators import sampling
from riskloom.operators.rollups import join_rollup
from riskloom.operators.segments import label_balance
from riskloom.plans.trial_data import (
    TRIAL_FRACTION,
    build_trial_data,
    count_history_rows,
)
from riskloom.sources.storage import scratch_folder
from riskloom.sources.tables import read_table, write_table


def _read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "application_train").select(APPLICANT_KEY, LABEL)


def sample_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible 10% sample of the repayment rows."""
    return sampling.sample_rows(
        read_table(spark, folder, "installments_payments"), TRIAL_FRACTION
    )


def sample_applicants_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """Save a 10% sample of labelled applicants with full history, and count history rows per applicant."""
    table_names = ["application_train", *HISTORY_TABLES]
    sampled_tables = build_trial_data(
        spark, folder, scratch_folder(spark, "trial"), names=table_names
    )
    sampled_keys = sampled_tables["application_train"].selectExpr(
        APPLICANT_KEY, "true AS drawn"
    )
    applicants = _read_labels(spark, folder).join(sampled_keys, APPLICANT_KEY, "left")
    flagged_applicants = applicants.selectExpr(
        APPLICANT_KEY, LABEL, "drawn IS TRUE AS sampled"
    )
    return join_rollup(flagged_applicants, count_history_rows(sampled_tables))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out 20% of each class, and save the size and default rate of both splits."""
    split_df = sampling.stratified_split(_read_labels(spark, folder))
    write_table(
        sampling.split_summary(split_df),
        scratch_folder(spark, "split"),
        "split_summary",
    )
    return split_df


def split_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class distribution of the training set, the validation set and both combined."""
    split_df = sampling.stratified_split(_read_labels(spark, folder))
    return label_balance(
        split_df.selectExpr(LABEL, "explode(array(split, 'both')) AS split"), ["split"]
    )


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign labelled applicants to five stratified cross-validation folds."""
    return sampling.stratified_folds(_read_labels(spark, folder))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled applicant's training weight under both weighting schemes."""
    labels = _read_labels(spark, folder)
    class_counts = sampling.class_sizes(labels)
    weight_exprs = {
        f"{scheme}_weight": sampling.class_weight_expr(
            sampling.class_weights(*class_counts, scheme)
        )
        for scheme in ("balanced", "positive")
    }
    return labels.selectExpr("*", *to_select_exprs(weight_exprs))
