"""Tests for the five pipeline stages, using a corpus with injected bad records."""

import pytest

import corpus_pipeline
from riskloom.llm.common import frames
from riskloom.sources.storage import materialize
from riskloom.sources.tables import write_table
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = generate_text(1000, 30)


@pytest.fixture
def folder(table, tmp_path):
    write_table(
        table("item_id long, text string", [(0, BENCHMARK_ITEM)]),
        str(tmp_path),
        "benchmark",
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_injected_records(
    spark, documents, folder, many_tasks, monkeypatch
):
    # Disable the broadcast threshold so the stages use the same joins as on a large corpus.
    monkeypatch.setattr(frames, "BROADCAST_VALUES", -1)
    clean_rows = [(n, generate_text(n, 100), "aa", f"site {n % 6}") for n in range(24)]
    clean_rows += [
        (n, generate_text(n, 100, "sch ung eit"), "bb", None) for n in range(24, 30)
    ]
    bad_rows = [
        (100, None),
        (101, "12 34"),
        (102, "Mitako so!"),
        clean_rows[6],
        (103, clean_rows[7][1] + " ko"),
    ]
    bad_rows.append((104, f"{generate_text(104, 50)} {BENCHMARK_ITEM.upper()[:120]}"))
    rows = [
        (n, f"Mitako so!\n{text}" if n < 6 else text, *rest)
        for n, text, *rest in clean_rows
    ]
    docs_df = with_clashing_columns(
        documents(rows + [(*row, "aa", "site 0")[:4] for row in bad_rows])
    )
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    expected_dtypes = docs_df.dtypes
    remaining_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == expected_dtypes
        remaining_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs_df.where("doc_id >= 100"), "doc_id"
                )
            ]
        )
    assert remaining_ids == [[102, 103, 104], [103, 104], [104], []]
    assert (
        sorted(collect_sorted_rows(docs_df, "doc_id", "text", "lang", "source"))
        == clean_rows
    )
    assert docs_df.where("n_chars <> length(text) OR score <> 'unrelated'").isEmpty()

    mixed_rows = collect_sorted_rows(
        corpus_pipeline.mix_sources(spark, docs_df, folder), "doc_id", "epoch"
    )
    assert (
        len(set(mixed_rows))
        == len(mixed_rows)
        == pytest.approx(1.5 * len(clean_rows), abs=3)
    )
    assert {epoch for _, epoch in mixed_rows} == {0, 1}


def test_handles_empty_corpus(spark, documents, folder):
    empty_df = write_table(documents([]), folder, "documents")
    mixed_df = corpus_pipeline.run(spark, folder)
    assert mixed_df.columns == [*empty_df.columns, "epoch"] and mixed_df.isEmpty()
