import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import queries
from hazecast.llm.__main__ import main
from hazecast.llm.arrays import Ragged
from hazecast.llm.urls import UNWANTED_HOSTS, classify_urls, site_rules
from hazecast.llm.wildcards import WildcardAutomaton
from tests.llm.support import run_corpus_sql, with_clashing_columns
from tests.support import assert_same_rows, make_df, collect_sorted

GLOB_TO_REGEX = {
    "a": "a",
    "b": "b",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "[a-b]": "[ab]",
    r"\*": r"\*",
}
GLOB_TO_REGEX |= {"*a": "[^/]*a", "**/": ".*/", "*?": "[^/]+", "**?": ".*[^/]"}


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.lists(st.sampled_from(sorted(GLOB_TO_REGEX)), max_size=5), max_size=40),
    st.lists(st.text("abé/*", max_size=7), max_size=30),
)
def test_first_match_agrees_with_equivalent_regexes(patterns, strings):
    automaton = WildcardAutomaton(["".join(pattern) for pattern in patterns])
    regexes = ["".join(map(GLOB_TO_REGEX.get, pattern)) for pattern in patterns]
    expected = [
        next((n for n, r in enumerate(regexes) if re.fullmatch(r, s)), -1)
        for s in strings
    ]
    actual = automaton.first_match(Ragged.of_bytes(pa.array(strings, pa.string())))
    assert actual.tolist() == expected


def test_automaton_states_carry_across_machine_word_boundaries():
    automaton = WildcardAutomaton(["ab" * 100 + "*c", "**"])
    strings = Ragged.of_bytes(pa.array(["ab" * 100 + "xc", "ab" * 99 + "xc"]))
    assert automaton.n_words == 4
    assert automaton.first_match(strings).tolist() == [0, 1]


def test_classify_urls_returns_expected_verdicts(spark):
    long_path = "/es/" + "x" * 20_000
    # The URLs are made up for this test.
    cases = [
        (
            "http://A.Example.COM/en/1?q=/x",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "://m.www.example.com/en/#a",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://net/fr/", "net", "/fr/", "net/fr/", "block"),
        ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
        ("http://a.org/b.net/es/://c", "a.org", "/b.net/es/://c", None, "allow"),
        ("http://big-casino.test/", "big-casino.test", "/", "gambling", "block"),
        ("http://roads.test/casino.html", "roads.test", "/casino.html", None, "allow"),
        (f"http://a.net{long_path}", "a.net", long_path, "net/es/", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [
        (0, *cases[0]),
        *((n, *case) for n, case in enumerate(cases)),
        (None, *cases[0]),
    ]
    pages = make_df(spark, "page_id long, url string", [row[:2] for row in rows])
    pages = with_clashing_columns(pages)
    classified_df = classify_urls(
        pages, [*site_rules(queries.SITE_VERDICTS), *UNWANTED_HOSTS]
    )
    assert collect_sorted(classified_df) == [
        (page_id, *expected) for page_id, _, *expected in rows
    ]
    assert collect_sorted(classify_urls(pages.limit(0))) == []
    assert set(
        collect_sorted(classify_urls(pages, [], "block"), "rule", "verdict")
    ) == {(None, "block")}


def test_query_matches_reference_sql(spark, sample_data):
    expected = run_corpus_sql(queries.URL_VERDICTS_SQL, sample_data)
    assert_same_rows(queries.url_verdicts(spark, sample_data), expected)


def test_cli_writes_query_results_to_parquet(spark, small_data, tmp_path):
    main(["url_verdicts", "--data", small_data, "--output", f"{tmp_path}/verdicts"])
    output_df = spark.read.parquet(f"{tmp_path}/verdicts")
    assert collect_sorted(output_df) == collect_sorted(
        queries.url_verdicts(spark, small_data)
    )
