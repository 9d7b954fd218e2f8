"""Test end-to-end job outputs and behaviour on failure or rerun."""

import json
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from riskloom import cli
from riskloom.operators.calibration import Calibration
from riskloom.plans.bureau_store import BureauStore
from riskloom.plans.feature_tables import build_feature_tables
from riskloom.plans.preprocessing import preprocess
from riskloom.sources.tables import read_table, write_table
from tests.support import NAN, assert_same_rows, get_data_folder, collect_sorted_rows

NUMERIC_COLUMNS = ["amt_credit", "days_birth", "ext_rating_2", "legacy_limit"]
APPLICATION_COLUMNS = [*NUMERIC_COLUMNS, "code_gender", "occupation_type"]
NARROW_TABLES = {
    "application_train": ["sk_id_curr", "target", *APPLICATION_COLUMNS],
    "application_test": ["sk_id_curr", *APPLICATION_COLUMNS],
    "bureau": ["sk_id_bureau", "sk_id_curr", "credit_active", "amt_credit_sum_debt"],
    "installments_payments": ["sk_id_curr", "days_due", "days_paid"],
}


class SimulatedJobFailure(Exception):
    """Raised to simulate an arbitrary job failure."""


class FailingEstimator:
    def fit(self, training, validation=None):
        raise SimulatedJobFailure("out of memory")


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    """Return a raw data folder containing only a subset of the source tables and columns."""
    folder = tmp_path_factory.mktemp("raw")
    for name, columns in NARROW_TABLES.items():
        arrow_table = pq.read_table(
            f"{get_data_folder('sf0.01')}/{name}.parquet", columns=columns
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def stored(folder, name):
    return pd.read_parquet(Path(folder) / f"{name}.parquet")


def read_table_by_applicant(folder, name):
    return stored(folder, name).set_index("sk_id_curr").sort_index()


def test_explore_job_writes_reports(spark, raw, tmp_path, capsys):
    cli.main(["explore", raw, str(tmp_path)])
    summary = json.loads((tmp_path / "summary.json").read_text())
    assert (summary["n_columns"], summary["previous_rows"]) == (8, None)
    assert str(summary["n_rows"]) in capsys.readouterr().out
    report_names = [path.stem for path in tmp_path.glob("*.parquet")]
    assert len(report_names) == 9 and all(
        len(stored(tmp_path, name)) for name in report_names
    )


@pytest.mark.parametrize("job", ["preprocess", "sample"])
def test_job_rejects_same_input_and_output_path(spark, raw, job):
    with pytest.raises(ValueError, match="must differ"):
        cli.main([job, raw, f"file:{raw}/"])


def test_default_encoded_and_unencoded_stages_produce_same_features(
    spark, raw, tmp_path, capsys
):
    for name, options in {"coded": [], "plain": ["--encoding", "none"]}.items():
        cli.main(["preprocess", raw, str(tmp_path / name), *options])
        cli.main(
            [
                "feature-tables",
                "nowhere",
                str(tmp_path / name),
                str(tmp_path / f"from {name}"),
            ]
        )
        assert "read from: stage" in capsys.readouterr().out
    feature_dfs = (
        read_table(spark, str(tmp_path / f"from {name}"), "test")
        for name in ("coded", "plain")
    )
    assert_same_rows(*feature_dfs)


@pytest.mark.parametrize(
    ("kind", "name", "value"),
    [
        ("boosted_balanced", "leafs", 8),
        ("boosted_balanced", "max_leaves", 1),
        ("boosted_balanced", "max_rounds", 2.5),
        ("boosted_balanced", "learning_rate", "fast"),
        ("random_forest", "row_fraction", 0),
        ("logistic", "max_depth", 3),
    ],
)
def test_invalid_hyperparameter_is_reported_before_reading_data(
    spark, tmp_path, kind, name, value
):
    (tmp_path / "bad.json").write_text(
        json.dumps({"candidates": [{"model": kind, name: value}]})
    )
    with pytest.raises(ValueError, match=name):
        cli.main(["train", *["nowhere"] * 3, "--settings", str(tmp_path / "bad.json")])


def test_recalibration_fits_only_on_deduplicated_scores_before_cutoff(
    spark, table, tmp_path
):
    before_cutoff = datetime(2024, 12, 31, 23, 59, tzinfo=UTC)
    cutoff = datetime(2025, 1, 1, tzinfo=UTC)
    rows = [(n, "a", before_cutoff, 0.3, int(n == 0)) for n in range(20)] + [
        (0, "a", before_cutoff, 0.3, 1)
    ]
    rows += [
        (20, "a", before_cutoff, 0.6, 1),
        (21, "a", before_cutoff, 0.7, 0),
        (22, "a", before_cutoff, NAN, 1),
    ]
    rows += [
        (23, "a", cutoff, 0.1, 1),
        (24, "a", cutoff, 0.9, 0),
        (25, "b", cutoff, 0.5, None),
    ]
    schema = "score_id bigint, model_name string, scored_at timestamp, score double, target int"
    write_table(table(schema, rows), str(tmp_path), "score_log")
    cli.main(["recalibrate", str(tmp_path), str(tmp_path), "--cut-off", "2025-01-01"])
    assert len(stored(tmp_path, "scores")) == 25
    assert collect_sorted_rows(Calibration.load(spark, str(tmp_path)).steps) == [
        ("a", 0.6, 1, 1),
        ("a", 0.3, 1, 19),
    ]
    expected_report = [
        ("a", "Manual Review", 1, 0.1, 0.05, 1.0),
        ("a", "Reject", 1, 0.9, 0.5, 0.0),
    ]
    expected_report += [("b", None, 1, 0.5, None, None)]
    assert_same_rows(read_table(spark, str(tmp_path), "check_report"), expected_report)


def test_feature_tables_are_pruned_and_downcast_consistently(spark, raw, tmp_path):
    result = build_feature_tables(spark, raw, str(tmp_path / "none"), str(tmp_path))
    train_df, test_df = result.datasets.values()
    assert train_df.drop("target").dtypes == test_df.dtypes
    dtypes = dict(test_df.dtypes)
    assert "legacy_limit" not in dtypes and "payment_late_count" in dtypes
    assert (dtypes["bureau_loan_count"], dtypes["age"], dtypes["age_group"]) == (
        "tinyint",
        "float",
        "string",
    )


def test_cli_runs_and_saves_analysis_by_name(spark, raw, tmp_path):
    cli.main(["analyse", raw, "class_balance", "--save-in", str(tmp_path)])
    assert stored(tmp_path, "class_balance").pct.sum() == pytest.approx(100)


def test_incremental_merges_match_full_rebuild(spark, awkward_folder, tmp_path):
    bureau_df = read_table(spark, awkward_folder, "bureau")
    merged_store, rebuilt_store = (
        BureauStore(spark, str(tmp_path / name)) for name in ("merged", "rebuilt")
    )
    applied = [
        merged_store.merge(bureau_df.where(f"sk_id_bureau % 3 = {n}"), n)
        for n in (1, 0, 1, 2)
    ]
    assert applied == [True, True, False, True]
    rebuilt_store.merge(bureau_df, 0)
    batch_columns = ("first_delivery", "last_delivery")
    assert_same_rows(
        merged_store.features().drop(*batch_columns),
        rebuilt_store.features().drop(*batch_columns),
    )
