"""Tests for the wildcard automaton (against equivalent regexes) and URL classification. All URLs are synthetic."""

import re

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import sort_rows, collect_sorted_rows, with_conflicting_columns
from tracegrid.llm.queries import SITE_RULES, get_reference_sql, url_verdicts
from tracegrid.llm.urls import (
    UrlRule,
    build_host_word_rules,
    classify_urls,
    build_site_rule,
)
from tracegrid.llm.wildcards import WildcardAutomaton

GLOB_TO_REGEX = {
    "a": "a",
    "b": "b",
    "/": "/",
    "é": "é",
    "?": "[^/]",
    "[b/]": "[b/]",
    r"\*": r"\*",
}
WILDCARD_TO_REGEX = {"": "", "*": "[^/]*", "**": ".*"}
GLOB_TOKENS = st.tuples(
    st.sampled_from(list(GLOB_TO_REGEX)), st.sampled_from(list(WILDCARD_TO_REGEX))
)


@settings(max_examples=300, deadline=None)
@given(
    globs=st.lists(
        st.tuples(
            st.sampled_from(list(WILDCARD_TO_REGEX)), st.lists(GLOB_TOKENS, max_size=6)
        ),
        max_size=30,
    ),
    padding=st.integers(1, 130),
    texts=st.lists(st.text("ab/é*z😀", max_size=9), max_size=20),
)
def test_first_match_agrees_with_regex_across_machine_word_boundaries(
    globs, padding, texts
):
    patterns = [
        "b" * padding,
        *(prefix + "".join(map("".join, tokens)) for prefix, tokens in globs),
    ]
    regexes = ["b" * padding]
    regexes += [
        WILDCARD_TO_REGEX[prefix]
        + "".join(
            GLOB_TO_REGEX[token] + WILDCARD_TO_REGEX[wildcard]
            for token, wildcard in tokens
        )
        for prefix, tokens in globs
    ]
    texts = [*texts, "b" * padding]
    expected = [
        next((n for n, regex in enumerate(regexes) if re.fullmatch(regex, text)), -1)
        for text in texts
    ]
    assert WildcardAutomaton(patterns).first_match(texts).tolist() == expected


def test_classifies_edge_case_urls(spark):
    long_path = "/de/" + "x/" * 20_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "HTTP://É.Example.NET/en/a#b?c": (
            "É.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://a.com/b.net/?u=http://c.net/": ("a.com", "/b.net/", None, "allow"),
        "://a\n.org/fr/\n": ("a\n.org", "/fr/\n", "org/fr/", "allow"),
        "http://big-casino.org/en/": ("big-casino.org", "/en/", None, "block"),
        "http://big-casino.org/fr/": ("big-casino.org", "/fr/", "org/fr/", "allow"),
        "http://roads.org/a.casino.html": (
            "roads.org",
            "/a.casino.html",
            None,
            "allow",
        ),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/de/",
            "block",
        ),
    }
    pages = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in cases] * 2, "url string"),
        "host",
        "rule",
        "verdict",
    )
    classified_df = classify_urls(pages, [*SITE_RULES, *build_host_word_rules()])
    expected = sort_rows([(url, *outcome) for url, outcome in cases.items()] * 2)
    assert (
        collect_sorted_rows(classified_df, "url", "host", "path", "rule", "verdict")
        == expected
    )
    assert classify_urls(pages.limit(0), SITE_RULES).collect() == []


def test_ties_defaults_and_literal_wildcards(spark):
    pages = spark.createDataFrame(
        [("x://a.org/*/",), ("x://a.org/b/",), ("x://b.org/c.exe",)], "url string"
    )
    rules = [
        build_site_rule("allow", "A.org", "/*/"),
        UrlRule("allow", ".b.**"),
        UrlRule("block", "**.exe", "programs"),
    ]
    actual = collect_sorted_rows(
        classify_urls(pages, rules, default="block"), "url", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == [
        ("a.org/*/", "allow"),
        (None, "block"),
        ("programs", "block"),
    ]
    assert collect_sorted_rows(classify_urls(pages, []), "verdict") == [("allow",)] * 3


def test_url_normalisation_prevents_filter_bypass(spark):
    bypass_attempts = [
        "kim@example.com.:80/de/",
        "example.com/%64e/a",
        "example.com//de/.",
        "example.com/../en/../de/b/..",
    ]
    urls = [
        f"http://{address}"
        for address in [
            *bypass_attempts,
            "a.net",
            "example.com/de",
            "example.com/de/../en/",
        ]
    ]
    classified_df = classify_urls(
        spark.createDataFrame(enumerate(urls), "id long, url string"),
        SITE_RULES,
        resolve=True,
    )
    assert [
        verdict for _, verdict in collect_sorted_rows(classified_df, "id", "verdict")
    ] == 5 * ["block"] + 2 * ["allow"]


def test_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{corpus_dir}/pages.parquet'")
        expected = sort_rows(
            connection.sql(get_reference_sql("url_verdicts")).fetchall()
        )
    assert collect_sorted_rows(url_verdicts(spark, corpus_dir)) == expected
