"""Tests that token-indexed rule matching agrees with brute-force matching on synthetic URLs."""

from __future__ import annotations

import random
import re

import pytest

from revloom.llm import queries, sql, url_filter
from revloom.operators.tables import create_small_table
from tests.comparison import assert_rows_equal
from tests.llm.corpora import write_data_folder, run_reference_sql, make_pages

SITES_SCHEMA = "host string, path string, action string"
LONG_PATH = "/en/" + "a/" * 50_000
# Maps each URL to its expected (host, path, rule, verdict).
CASES = {
    "http://WWW.Example.NET/en/A?x=1#y": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://planet/a.net/": ("planet", "/a.net/", None, "allow"),
    "http://a.com?to=b.net/": ("a.com", "", None, "allow"),
    "x://É\n.example.com/de/://a": (
        "É\n.example.com",
        "/de/://a",
        "example.com/de/",
        "block",
    ),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://exampleXcom/de/": ("examplexcom", "/de/", None, "allow"),
    "http://casino.example.org/fr/": ("casino.example.org", "/fr/", "org/fr/", "allow"),
    "http://casino.example.org/es/": ("casino.example.org", "/es/", None, "block"),
    "http://a.org/occasinos?spam": ("a.org", "/occasinos", None, "block"),
    f"http://example.net{LONG_PATH}": (
        "example.net",
        LONG_PATH,
        "example.net/en/",
        "allow",
    ),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_site_rules(spark, rule_rows):
    return url_filter.compile_site_rules(
        create_small_table(spark, rule_rows, SITES_SCHEMA)
    )


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_handles_edge_case_and_duplicate_urls(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    rows = [*enumerate(CASES), *[(None, "http://net/")] * 20]
    pages = make_pages(spark, rows)
    result = queries.url_verdicts(
        spark, write_data_folder(tmp_path, pages=pages)
    ).collect()
    assert_rows_equal(
        [row[:5] for row in result], [(page_id, *CASES[url]) for page_id, url in rows]
    )
    assert_rows_equal(result, run_reference_sql(sql.URL_VERDICTS, pages=pages))


def test_sample_pages_match_reference_sql_without_python_udfs(spark, sample_data):
    result = queries.url_verdicts(spark, sample_data)
    pages = queries.read_table(spark, sample_data, "pages")
    assert_rows_equal(result, run_reference_sql(sql.URL_VERDICTS, pages=pages))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", plan)


def test_random_patterns_match_brute_force_reference(spark):
    rng = random.Random(1)
    parts = ["ab", "b", "c1", ".", "/", "-", "("]
    patterns = {
        "".join(rng.choices([*parts, "*", "^"], k=rng.randint(3, 6)))
        for _ in range(300)
    }
    addresses = ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(400)]
    wildcards = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|\A|\Z)"}
    regexes = {
        p: re.compile("".join(wildcards.get(c, re.escape(c)) for c in p))
        for p in patterns
    }

    def find_longest_match(address):
        matches = [pattern for pattern in patterns if regexes[pattern].search(address)]
        return max(matches, key=lambda pattern: (len(pattern), pattern), default=None)

    raw_rules = create_small_table(
        spark, [(p, "block") for p in patterns], "pattern string, action string"
    )
    pages = make_pages(spark, enumerate(f"http://{address}" for address in addresses))
    result = url_filter.filter_urls(pages, url_filter.compile_pattern_rules(raw_rules))
    assert_rows_equal(
        result.select("page_id", "rule"), enumerate(map(find_longest_match, addresses))
    )


def test_wildcards_do_not_backtrack_on_long_urls(spark):
    rule_rows = [("^a^*a/*a/*a/*end", "block"), ("^*/first", "block")]
    rules = url_filter.compile_pattern_rules(
        create_small_table(spark, rule_rows, "pattern string, action string")
    )
    urls = [f"x://h{LONG_PATH}", f"x://h{LONG_PATH}end", "x:///first"]
    result = url_filter.filter_urls(make_pages(spark, enumerate(urls)), rules)
    assert_rows_equal(
        result.select("page_id", "verdict"), enumerate(["allow", "block", "block"])
    )


def test_indexes_rule_by_rarest_complete_token(spark):
    rule_rows = [("example.com", "/de/partial", "block")]
    rules = make_site_rules(spark, rule_rows)
    tokens = create_small_table(
        spark, zip(["example", "com"] * 3 + ["de"]), "token string"
    )
    assert url_filter._index_by_rarest_token(rules, tokens).first().token == "de"


def test_block_rule_wins_ties_and_host_only_rule_matches_without_path(spark):
    rule_rows = [("a.org", None, "allow"), ("A.org", "", "block"), (None, "/", "block")]
    rules = make_site_rules(spark, rule_rows)
    pages = make_pages(spark, enumerate(["x://a.org", "x://a.org.uk/"]))
    result = url_filter.filter_urls(pages, rules, default="review")
    assert_rows_equal(
        result.select("page_id", "verdict"), [(0, "block"), (1, "review")]
    )
    assert (
        url_filter.filter_urls(pages, rules.limit(0)).where("verdict = 'allow'").count()
        == 2
    )
    assert url_filter.filter_urls(make_pages(spark, []), rules).isEmpty()
