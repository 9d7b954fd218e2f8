"""Tests for URL filtering against brute-force rule matching. All URLs are synthetic."""

import random
import re

from riskloom.llm import queries
from riskloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UNWANTED_TOPIC_RULES,
    UrlRule,
    apply_url_rules,
    build_rule_index,
)
from tests.llm.support import read_stored_rows, with_clashing_columns
from tests.support import assert_same_rows, get_data_folder, collect_sorted_rows


def test_applies_longest_site_rule_and_falls_back_to_phrase_rules(table):
    cases = [
        ("https://A.Com/x?y#z", "a.com", "/x", "com/", ALLOW),
        ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", BLOCK),
        ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", BLOCK),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://myexample.com/en/1", "myexample.com", "/en/1", "com/", ALLOW),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", ALLOW),
        ("http://example.com", "example.com", "", None, ALLOW),
        ("http://example.net:80/es/", "example.net:80", "/es/", None, ALLOW),
        ("x://net/fr/a\nb", "net", "/fr/a\nb", "net/fr/", BLOCK),
        ("http://É.org/a.net/es/", "É.org", "/a.net/es/", None, ALLOW),
        ("http://a.org?u=http://b.net/es/", "a.org", "", None, ALLOW),
        ("http://casino-win.org/", "casino-win.org", "/", "casino", BLOCK),
        ("http://casino-win.com/", "casino-win.com", "/", "com/", ALLOW),
        (
            "http://alphabets.org/" + "a/" * 50_000,
            "alphabets.org",
            "/" + "a/" * 50_000,
            None,
            ALLOW,
        ),
        ("example.com/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = with_clashing_columns(table("url string", [case[0] for case in cases]))
    verdicts_df = apply_url_rules(pages_df, queries.SITE_RULES + UNWANTED_TOPIC_RULES)
    assert_same_rows(
        collect_sorted_rows(verdicts_df, "url", "host", "path", "rule", "verdict"),
        cases,
    )


def test_indexed_rule_lookup_matches_brute_force(table, many_tasks):
    rng = random.Random(3)
    url_parts = ["ad", "ads", "b1", "x", ".", "/", "-"]
    addresses = [
        "".join(rng.choices(url_parts, k=rng.randint(0, 9))) for _ in range(400)
    ]
    patterns = [
        rng.choice(["", "||"]) + "".join(rng.choices([*url_parts, "*", "^"], k=4))
        for _ in range(150)
    ]
    rules = [
        UrlRule(f"rule {n}", pattern, BLOCK, rng.randint(0, 5))
        for n, pattern in enumerate(patterns)
    ]
    rules = [rule for rule in rules if len(rule.pattern.strip("|*^")) > 2]

    def find_highest_priority_match(address):
        matching_rules = [
            rule
            for rule in rules
            if re.search(rule.regex.replace(r"\z", r"\Z"), address)
        ]
        return (
            max(matching_rules, key=lambda rule: rule.priority).name
            if matching_rules
            else None
        )

    expected = [
        (f"s://{address}", find_highest_priority_match(address))
        for address in addresses
    ]
    assert len({name for _, name in expected}) > 30
    verdicts_df = apply_url_rules(
        table("url string", [url for url, _ in expected]), rules
    )
    assert_same_rows(collect_sorted_rows(verdicts_df, "url", "rule"), expected)


def test_indexes_rules_by_rarest_complete_token(table):
    rules = [
        UrlRule("site", "||shop.com/cart/"),
        UrlRule("open", "rare.com/x*"),
        UrlRule("none", "ban*ner"),
    ]
    url_tokens_df = table("token string", ["com"] * 3 + ["shop"] + ["cart"] * 2)
    index_rows = collect_sorted_rows(
        build_rule_index(url_tokens_df, rules), "rule", "token"
    )
    assert index_rows == [("none", ""), ("open", "com"), ("site", "shop")]


def test_handles_empty_tables_and_rule_lists(table):
    assert apply_url_rules(table("url string", []), queries.SITE_RULES).count() == 0
    no_rules_df = apply_url_rules(table("url string", ["a://b"]), [], BLOCK)
    assert collect_sorted_rows(no_rules_df, "rule", "verdict") == [(None, BLOCK)]


def test_assigns_longest_matching_site_rule_to_each_page(spark):
    verdicts = queries.url_verdicts(spark, get_data_folder("sf0.01")).collect()
    urls = dict(read_stored_rows("pages", "page_id", "url", size="sf0.01"))
    assert len(verdicts) == len(urls)
    for page in verdicts:
        assert f"://{page.host}{page.path}" in urls[page.page_id]
        sites = [rule.name.split("/", 1) for rule in queries.SITE_RULES]
        matching_rules = [
            f"{host}/{path}"
            for host, path in sites
            if f".{page.host}".endswith(f".{host}") and page.path.startswith(f"/{path}")
        ]
        assert page.rule == max(matching_rules, key=len, default=None)
