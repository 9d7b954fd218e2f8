"""Tests for licence matching on synthetic documents against a brute-force template comparison."""

import random

import pytest

from riskloom.llm import queries
from riskloom.llm.licence_templates import TEMPLATES
from riskloom.llm.licences import scan_licences
from tests.llm.support import generate_text, read_stored_rows, with_clashing_columns
from tests.support import (
    assert_same_rows,
    get_data_folder,
    get_physical_plan,
    collect_sorted_rows,
)

MIT_TEXT = max((text for licence, text in TEMPLATES if licence == "MIT"), key=len)


def test_detects_notices_headers_and_licence_files(documents):
    header = "# This program is free software; you can redistribute it and/or modify it under the terms of\n"
    header += "# the GNU General Public Licence as published by the Free Software Foundation; version 2 of\n"
    header += "# the Licence, or any later version.\n\nprint(1)"
    cases = [
        (
            f"{generate_text(1, 50)}\nReleased under the MIT License.\n{generate_text(2, 50)}",
            ["MIT"],
        ),
        (
            "A photo. This image is published under CC BY-SA 3.0! Enjoy.",
            ["CC-BY-SA-3.0"],
        ),
        (
            f"MIT License\n\nCopyright (c) 2020 Somebody\n{MIT_TEXT.replace('merge, ', '')}",
            ["MIT"],
        ),
        (header, ["GPL-2.0"]),
        (
            "ALL RIGHTS RESERVED\nLicensed under the Apache License v2.0",
            ["Apache-2.0", "LicenseRef-All-Rights-Reserved"],
        ),
        ("Licensed under the Homemade License.", []),
        (
            "People ask whether all rights reserved by a publisher pass to whoever buys the firm",
            [],
        ),
        (f"{generate_text(3, 60_000)}\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("license", []),
        ("", []),
        (None, []),
    ]
    rows = [(None, text) for text, _ in cases * 2]
    scanned_df = scan_licences(with_clashing_columns(documents(rows)))
    assert_same_rows(collect_sorted_rows(scanned_df, "text", "licences"), cases * 2)
    missing_flags_df = scanned_df.selectExpr(
        "licence IS NULL", "dice IS NULL", "size(licences) = 0"
    )
    assert set(collect_sorted_rows(missing_flags_df)) == {
        (True, True, True),
        (False, False, False),
    }
    assert scan_licences(documents([])).count() == 0


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_all_matches(documents, many_tasks, threshold):
    rng = random.Random(5)
    templates = [
        (f"licence {n}", generate_text(n, rng.randint(1, 14), "ta ko mi"))
        for n in range(25)
    ]

    def perturb_text(text):
        words = text.split() + generate_text(rng.random(), 2).split()
        return " ".join(word for word in words if rng.random() < 0.85)

    def get_bigrams(text):
        return set(zip(text.split(), text.split()[1:]))

    def find_best_match(text):
        pairs = [
            (name, get_bigrams(text), get_bigrams(template))
            for name, template in templates
        ]
        neg_dice, name = min(
            (-2 * len(a & b) / max(len(a) + len(b), 1), name) for name, a, b in pairs
        )
        return (text, name, -neg_dice) if -neg_dice >= threshold else (text, None, None)

    expected = [
        find_best_match(perturb_text(rng.choice(templates)[1])) for _ in range(300)
    ]
    assert 30 < sum(name is not None for _, name, _ in expected) < 290
    scanned_df = scan_licences(
        documents([text for text, *_ in expected]), templates, threshold
    )
    assert_same_rows(
        collect_sorted_rows(scanned_df, "text", "licence", "dice"), expected
    )


def test_corpus_scan_finds_all_notices_without_python_udfs(spark):
    scanned_df = queries.document_licences(spark, get_data_folder("sf0.01"))
    assert not any(
        node in get_physical_plan(scanned_df) for node in ("Python", "Arrow", "Pandas")
    )
    stored_rows = read_stored_rows("documents", "doc_id", "text", size="sf0.01")
    expected_ids = [
        (doc_id,)
        for doc_id, text in stored_rows
        if "icense" in text or "rights reserved" in text
    ]
    assert expected_ids
    assert_same_rows(
        collect_sorted_rows(scanned_df.where("licence IS NOT NULL"), "doc_id"),
        expected_ids,
    )
