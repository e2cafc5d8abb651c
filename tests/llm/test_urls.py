"""Tests for URL filtering rules. All hostnames are fictitious."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.queries import SITES, url_verdicts
from skyledger.llm.urls import (
    ALLOW,
    BLOCK,
    build_file_type_rule,
    build_host_word_rule,
    apply_url_rules,
    build_site_rules,
)
from skyledger.llm.wildcards import GlobAutomaton
from tests.llm.corpora import lower_ascii, pages, records, sample_rows, collect_tuples

GLOB_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "a*": "a[^/]*",
    "?**": "[^/].*",
    r"\*": r"\*",
}
LONG_PATH = "/" + "x/" * 20_000 + "setup.exe"
# Each URL with its expected host, path, rule and verdict.
CASES = [
    (
        "https://Example.COM/en/A?x=/#y",
        "example.com",
        "/en/A",
        "example.com/en/",
        BLOCK,
    ),
    (
        "https://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "https://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        BLOCK,
    ),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("https://casino.example.com/de/", "casino.example.com", "/de/", "com/", ALLOW),
    ("https://example.com?/en/", "example.com", "", None, ALLOW),
    ("https://example.net:80/es/", "example.net:80", "/es/", None, BLOCK),
    ("https://a.example/b.net/es/://c", "a.example", "/b.net/es/://c", None, ALLOW),
    ("://net/fr/\n", "net", "/fr/\n", "net/fr/", BLOCK),
    ("https://Äfree-bets.example", "Äfree-bets.example", "", "bets", BLOCK),
    ("https://alphabets.example/-bets-", "alphabets.example", "/-bets-", None, ALLOW),
    ("https://www.closed.example", "www.closed.example", "", "closed.example", BLOCK),
    ("https://closed.examples/", "closed.examples", "/", None, ALLOW),
    (f"https://a.example{LONG_PATH}", "a.example", LONG_PATH, "*.exe", BLOCK),
    ("example.com/en/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=6), max_size=40),
    st.lists(st.text("aé/*", max_size=7), min_size=1),
    st.integers(55, 64),
)
def test_glob_automaton_matches_equivalent_regexes(globs, strings, first_glob_length):
    globs = [["a"] * first_glob_length, *globs]
    patterns = ["".join(map(GLOB_TO_REGEX.get, glob)) for glob in globs]
    expected = [
        next(
            (i for i, pattern in enumerate(patterns) if re.fullmatch(pattern, text)), -1
        )
        for text in strings
    ]
    assert (
        GlobAutomaton(list(map("".join, globs))).first_match(pa.array(strings)).tolist()
        == expected
    )


def test_handles_edge_cases_and_rule_precedence(spark):
    site_rules = build_site_rules([*SITES, (BLOCK, "closed.example")])
    rules = [
        *site_rules,
        build_host_word_rule(BLOCK, "bets"),
        build_file_type_rule(BLOCK, "exe"),
    ]
    pages_df = pages(spark, [(None, case[0], None) for case in CASES * 2])
    assert Counter(
        collect_tuples(
            apply_url_rules(pages_df, rules), "url", "host", "path", "rule", "verdict"
        )
    ) == Counter(CASES * 2)
    assert set(
        collect_tuples(apply_url_rules(pages_df, [], default=BLOCK), "rule", "verdict")
    ) == {(None, BLOCK)}
    assert not records(apply_url_rules(pages(spark, []), rules))


def test_blocks_non_canonical_variants_of_blocked_urls(spark):
    rules = [
        *build_site_rules(SITES),
        build_host_word_rule(BLOCK, "bets"),
        build_file_type_rule(BLOCK, "exe"),
    ]
    cases = [
        ("https://guest@bets.example:8080", "bets", BLOCK),
        ("https://%42ets.example/", "bets", BLOCK),
        ("https://example.net./fr/a", "net/fr/", BLOCK),
        ("https://example.net//de/../../%65s/.", "net/es/", BLOCK),
        ("https://example.net\\es\\a", "net/es/", BLOCK),
        ("https://a.example/setup%2Eexe", "*.exe", BLOCK),
        ("https://www.example.com:443/en/", "www.example.com/en/", ALLOW),
        ("https://example.net/de/a%20b/%ff", None, ALLOW),
        ("https://@:/..", None, ALLOW),
    ]
    verdicts_df = apply_url_rules(
        pages(spark, [(1, case[0], None) for case in cases]), rules
    )
    assert sorted(
        collect_tuples(
            verdicts_df.filter("rule IS NULL"), "url", "resolved_rule", "verdict"
        )
    ) == sorted(cases)


def test_query_matches_string_comparison_reference(spark, sample_dir):
    rows_by_page_id = {
        row["page_id"]: row for row in records(url_verdicts(spark, sample_dir))
    }
    for page_id, url in sample_rows(sample_dir, "pages", "page_id", "url"):
        host, slash, rest = re.split("[?#]", url.partition("://")[2])[0].partition("/")
        host, path, row = lower_ascii(host), slash + rest, rows_by_page_id.pop(page_id)
        matching_rules = [
            (len(site), site, verdict)
            for verdict, site in SITES
            for site_host, site_path in [site.split("/", 1)]
            if f".{host}".endswith(f".{site_host}") and path.startswith(f"/{site_path}")
        ]
        _, site, verdict = max(
            matching_rules, default=(0, None, BLOCK if row["wildcard_rule"] else ALLOW)
        )
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (
            host,
            path,
            site,
            verdict,
        )
    assert not rows_by_page_id
