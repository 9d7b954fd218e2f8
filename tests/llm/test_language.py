"""Tests for the language ID conditional random field: marginals, code-switching and held-out accuracy."""

import zlib
from itertools import product

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.language import LanguageModel
from riskloom.llm.language.chains import Chains
from tests.llm.support import generate_text, read_stored_rows, with_clashing_columns
from tests.support import get_data_folder, to_pandas, collect_sorted_rows

SYLLABLES = {"aa": "ta ko mi de", "bb": "sch ung eit de", "cc": "é жу 字 de"}


@pytest.fixture(scope="module")
def labelled(documents):
    rows = [
        (n, generate_text(n, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    return documents(
        [*rows, (None, "ta ko", None), (None, None, "aa"), (None, "123", "digits")]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 0, 5, 1])
    transitions = rng.normal(size=(3, 3))
    scores = rng.normal(size=(lengths.sum(), 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(len(scores)), lengths.cumsum()[:-1]):
        paths = np.array(list(product(range(3), repeat=len(positions))), int)
        transition_scores = transitions[paths[:, :-1], paths[:, 1:]]
        path_weights = np.exp(
            scores[positions, paths].sum(axis=1) + transition_scores.sum(axis=1)
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = Chains(lengths).marginals(scores, transitions)
    np.testing.assert_allclose(actual[0], marginals)
    np.testing.assert_allclose(actual[1], transition_counts)


def test_detects_code_switches_and_labels_shared_words_by_context(model, documents):
    text = "Kota mita de de tako, SCHUNG eitung de ungsch. ЖУÉ 字жу de é字"
    (row,) = model.identify(documents([text])).collect()
    assert [tuple(span) for span in row.spans] == [
        (0, 5, "aa"),
        (5, 4, "bb"),
        (9, 4, "cc"),
    ]
    assert row.lang_pred == "aa" and row.score == pytest.approx(5 / 13, abs=0.05)
    assert (
        model.transitions.diagonal().min()
        > model.transitions[~np.eye(3, dtype=bool)].max()
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled):
    limits = {"max_passages": 12, "passage_chars": 50}
    model_a, model_b = (
        LanguageModel.fit(labelled.repartition(n), **limits) for n in (1, 4)
    )
    np.testing.assert_equal(model_a.weights, model_b.weights)
    assert len(model_a.lexicon.words) <= 12 * 25 / 3


def test_handles_edge_case_rows_and_column_collisions(model, documents):
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 — ½ €", "und"),
        ("kota", "aa"),
        ("kota", "aa"),
    ]
    cases += [(generate_text(1, 60_000, SYLLABLES["bb"]), "bb"), ("字" * 100_000, "cc")]
    docs_df = with_clashing_columns(
        documents([(None, text, "wrong") for text, _ in cases])
    )
    predictions_df = model.identify(docs_df)
    assert sorted(
        collect_sorted_rows(predictions_df, "text", "lang_pred"), key=repr
    ) == sorted(cases, key=repr)
    assert predictions_df.where(
        "(lang_pred = 'und') <> (score = 0) OR score NOT BETWEEN 0 AND 1"
    ).isEmpty()
    assert model.identify(documents([])).collect() == []
    assert set(
        collect_sorted_rows(
            LanguageModel.fit(documents([])).identify(docs_df), "lang_pred"
        )
    ) == {("und",)}
    single_language_df = LanguageModel.fit(docs_df).identify(docs_df)
    assert set(collect_sorted_rows(single_language_df, "lang_pred", "score")) == {
        ("und", 0),
        ("wrong", 1),
    }


def test_predicts_languages_of_held_out_documents(spark):
    predictions = to_pandas(
        queries.document_languages(spark, get_data_folder("sf0.01"))
    )
    languages = dict(read_stored_rows("documents", "doc_id", "lang", size="sf0.01"))
    assert len(predictions) == len(languages)
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out]
    assert (held_out.lang_pred == held_out.doc_id.map(languages)).mean() > 0.97
