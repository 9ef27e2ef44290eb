"""Tests for URL rule mining and classification. All URLs are made up."""

import itertools
import random
import re

import pytest

from playlake.llm import queries
from playlake.llm.corpus import read_table
from playlake.llm.url_rules import classify_urls, label_by_host_keywords, mine_rules
from playlake.operators.frames import create_literal_df
from tests.compare import collect_rows
from tests.llm.corpora import (
    assert_rows_pass_through,
    generate_words,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["host", "path", "rule", "verdict", "mined_rule", "confidence"]
LABELS = "url string, blocked boolean"
LISTED = "host string, path string, verdict string"


@pytest.mark.parametrize("basket_tokens", [2, 12])
def test_mined_rules_match_brute_force(spark, basket_tokens):
    rng = random.Random(5)
    words = "free cash win now news blog shop help docs".split()
    baskets = [set(rng.sample(words, rng.randint(1, 5))) for _ in range(600)]
    spam_flags = [
        {"free", "cash"} <= basket or {"win", "now", "shop"} <= basket
        for basket in baskets
    ]
    labels = [is_spam != (rng.random() < 0.02) for is_spam in spam_flags]
    expected = {}
    for tokens in (
        set(subset)
        for size in (1, 2, 3)
        for subset in itertools.combinations(words, size)
    ):
        matched_labels = [
            label
            for basket, label in zip(baskets, labels, strict=True)
            if tokens <= basket
        ]
        if (
            sum(matched_labels) >= 5
            and sum(matched_labels) / len(matched_labels) >= 0.9
            and not any(rule < tokens for rule in expected)
        ):
            expected[frozenset(tokens)] = (
                sum(matched_labels),
                sum(matched_labels) / len(matched_labels),
            )
    urls = [f"https://{n}/{'/'.join(basket)}" for n, basket in enumerate(baskets)]
    rows = list(zip(urls, labels, strict=True))
    labeled_df = create_literal_df(
        spark, [*rows, *rows[:50], (None, True), (urls[0], None)], LABELS
    )
    mined_rules_df = mine_rules(labeled_df, min_urls=5, basket_tokens=basket_tokens)
    actual = {
        frozenset(token[5:] for token in rule.tokens): (rule.support, rule.confidence)
        for rule in mined_rules_df.collect()
    }
    assert actual == expected and len(expected) >= 2

    unseen_urls = [
        "http://a.test/CASH-for-free",
        "http://free.test/cash",
        "http://ok.test/free/cash",
    ]
    pages_df = create_literal_df(spark, zip(unseen_urls), "url string")
    classified_df = classify_urls(
        pages_df,
        create_literal_df(spark, [("ok.test", None, "allow")], LISTED),
        mined_rules_df,
    )
    assert collect_rows(classified_df.select("host", "verdict", "mined_rule")) == [
        ("a.test", "block", "path:cash path:free"),
        ("free.test", "allow", None),
        ("ok.test", "allow", "path:cash path:free"),
    ]


@pytest.mark.parametrize("basket_tokens", [2, 5, 12])
def test_extends_rules_until_confidence_threshold_is_met(spark, basket_tokens):
    patterns = [
        ("cash", "free", "now", "win"),
        ("big", "claim", "gift", "prize", "today"),
    ]
    examples = [
        ((*words, *extra), True) for words in patterns for extra in ((), ("page",))
    ] + [(("page",), False)]
    examples += [
        (subset, False)
        for words in patterns
        for subset in itertools.combinations(words, len(words) - 1)
    ]
    rows = [
        (f"http://{n}/{'/'.join(words)}", blocked)
        for n, (words, blocked) in enumerate(examples * 2)
    ]
    mined_rules_df = mine_rules(
        create_literal_df(spark, rows, LABELS), basket_tokens=basket_tokens
    )
    actual = [
        (tuple(token[5:] for token in rule.tokens), rule.support, rule.confidence)
        for rule in mined_rules_df.collect()
    ]
    assert sorted(actual) == [(words, 4, 1.0) for words in sorted(patterns)]


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    long_path = "/".join(generate_words("path", 300))
    mined_rules_df = mine_rules(
        create_literal_df(
            spark, [(f"http://{n}/{long_path}", True) for n in range(5)], LABELS
        )
    )
    assert {len(rule.tokens) for rule in mined_rules_df.collect()} == {1}


def test_finds_rule_among_individually_more_predictive_tokens(spark):
    long_path = "/".join(generate_words("path", 100))
    examples = [
        (f"{long_path}/quick/lucky", True),
        (f"{long_path}/quick", False),
        (f"{long_path}/lucky", False),
    ]
    examples += [("quick", False), ("lucky", False)] * 4
    rows = [
        (f"http://{n}/{path}", blocked)
        for n, (path, blocked) in enumerate(examples * 5)
    ]
    mined_rules_df = mine_rules(create_literal_df(spark, rows, LABELS))
    assert [(rule.tokens, rule.support) for rule in mined_rules_df.collect()] == [
        (["path:lucky", "path:quick"], 5)
    ]


def test_applies_listed_rules_to_edge_case_urls(spark):
    cases = {
        "https://WWW.Example.NET/en/a?x=/#y": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "a://É.example.com/de/\n://b.org/fr/": (
            "É.example.com",
            "/de/\n://b.org/fr/",
            "example.com/de/",
            "block",
        ),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "block"),
        "://"
        + "a." * 20_000
        + "org/fr/": ("a." * 20_000 + "org", "/fr/", "org/fr/", "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    edge_case_rules = [("tie.test", "/", "allow"), ("TIE.test", "/", "block")]
    edge_case_rules += [
        (None, "/", "block"),
        ("", "", "block"),
        ("internet", "/", None),
    ]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, [(url,) for url in [*cases, *cases]], "url string")
    )
    listed_rules_df = create_literal_df(
        spark, [*queries.LISTED_URL_RULES, *edge_case_rules], LISTED
    )
    rows = assert_rows_pass_through(
        classify_urls(
            pages_df, listed_rules_df, mine_rules(label_by_host_keywords(pages_df))
        ),
        pages_df,
        RESULT_COLUMNS,
    )
    assert {
        row["url"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in rows
    } == cases


def test_handles_empty_inputs(spark):
    pages_df = create_literal_df(spark, [], "url string")
    classified_df = classify_urls(
        pages_df,
        create_literal_df(spark, [], LISTED),
        mine_rules(label_by_host_keywords(pages_df)),
    )
    assert_rows_pass_through(classified_df, pages_df, RESULT_COLUMNS)


def test_url_verdicts_query_blocks_spam_hosts_when_no_listed_rule_matches(
    spark, large_dir
):
    rows = queries.url_verdicts(spark, large_dir).collect()
    assert len(rows) == read_table(spark, large_dir, "pages").count()
    unlisted_verdicts = {
        (bool(re.search("casino|bets|pills|ads-", row.host)), row.verdict)
        for row in rows
        if row.rule is None
    }
    assert unlisted_verdicts == {(True, "block"), (False, "allow")}
