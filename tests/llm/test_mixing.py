"""Tests for source mixing: allocating targets by water-filling and repeating documents to meet them."""

import random

import pytest

from riskloom.llm import queries
from riskloom.llm.mixing import (
    assign_cyclic_weights,
    plan_mix,
    repeat_documents,
    water_fill,
)
from tests.llm.support import read_stored_rows, with_clashing_columns, words_of
from tests.support import get_data_folder, to_pandas, collect_sorted_rows


def test_weights_cycle_over_sources_by_code_point_with_null_last(documents):
    sources = ["b", None, "\U0001f600", "～", "B", "b", "a10", "a2"]
    weights_df = assign_cyclic_weights(
        documents([(0, "", "en", source) for source in sources]), (5, 2, 1)
    )
    assert dict(weights_df.collect()) == {
        "B": 5,
        "a10": 2,
        "a2": 1,
        "b": 5,
        "～": 2,
        "\U0001f600": 1,
        None: 5,
    }


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (16, [10, 4, 2, 0, 0]),
        (110, [20, 60, 30, 0, 0]),
        (200, [20, 80, 100, 0, 0]),
        (9999, [20, 80, 2000, 0, 0]),
    ],
)
def test_redistributes_excess_budget_until_no_source_exceeds_cap(
    table, budget, targets
):
    rows = [(0, 10, 5.0), (1, 40, 2.0), (2, 1000, 1.0), (3, 0, 5.0), (4, 70, 0.0)]
    allocation_df = water_fill(
        table("source int, source_size long, weight double", rows), budget, max_epochs=2
    )
    assert [
        target for _, target in collect_sorted_rows(allocation_df, "source", "target")
    ] == pytest.approx(targets)


def test_skewed_sources_meet_targets_regardless_of_partitioning(
    documents, table, many_tasks
):
    rng = random.Random(1)
    sources = ["hot", "hot", "cold", None]
    rows = [
        (n, "w " * rng.randint(0, 40), "en", rng.choice(sources)) for n in range(900)
    ]
    weights_df = table(
        "source string, weight double",
        [("hot", 1.0), ("cold", 1.0), (None, 0.7), ("gone", 9.0)],
    )
    plan_df = plan_mix(documents(rows), weights_df, budget_share=1.1)
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(
        plan_mix(documents(rows, 5), weights_df, budget_share=1.1)
    )
    assert collect_sorted_rows(plan_df) != collect_sorted_rows(
        plan_mix(documents(rows), weights_df, budget_share=1.1, seed=7)
    )
    plan_df = to_pandas(plan_df).assign(taken=lambda pdf: pdf["size"] * pdf.copies)
    for _, group in plan_df.groupby("source", dropna=False):
        assert abs(group.taken.sum() - group.target.iloc[0]) <= 20
        assert group.copies.max() - group.copies.min() == 1
    assert plan_df.drop_duplicates("source").target.sum() == pytest.approx(
        1.1 * plan_df["size"].sum()
    )


def test_handles_edge_case_rows_and_column_collisions(documents, table):
    rows = [(1, "a b", None, "x")] * 2 + [
        (None, None, None, "x"),
        (2, "w " * 100_000, "en", "y"),
    ]
    weights_df = table("source string, weight double", [("x", 1.0)])
    plan_df = plan_mix(with_clashing_columns(documents(rows)), weights_df)
    assert collect_sorted_rows(
        plan_df, "doc_id", "size", "source_size", "target", "copies", "weight"
    ) == [
        (1, 2, 4, 8.0, 2, "unrelated"),
        (1, 2, 4, 8.0, 2, "unrelated"),
        (2, 100_000, 100_000, 0.0, 0, "unrelated"),
        (None, 0, 4, 8.0, 2, "unrelated"),
    ]
    assert collect_sorted_rows(
        repeat_documents(plan_df).where("doc_id = 1"), "epoch"
    ) == [(0,), (0,), (1,), (1,)]
    assert (
        plan_mix(documents([]), assign_cyclic_weights(documents([]), [1])).count() == 0
    )


def test_corpus_mix_approximates_targets_within_two_epochs(spark):
    mix = to_pandas(queries.source_mix(spark, get_data_folder("sf0.001"))).set_index(
        "doc_id"
    )
    stored_rows = read_stored_rows("documents", "doc_id", "text", "source")
    assert mix["size"].to_dict() == {
        doc_id: len(words_of(text)) for doc_id, text, _ in stored_rows
    }
    assert (mix.taken <= 2 * mix["size"]).all()
    by_source = mix.groupby({doc_id: source for doc_id, _, source in stored_rows})
    assert by_source.target.first().sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
