"""Tests for URL rule matching against brute-force evaluation of every rule on every URL."""

import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from barrelbook.llm.jobs import URL_RULES, url_verdicts
from barrelbook.llm.url_rules import (
    ALLOW,
    CATCH_ALL_TOKEN,
    BLOCK,
    find_candidate_rules,
    index_rules,
    classify_urls,
    pattern_rule,
    site_rule,
)
from tests.llm.support import assert_matches_statement, assert_single_pass, write_corpus
from tests.support import create_df

LONG_PATH = "/x" * 500_000 + "/wp-login.php"

EXPECTED_BY_URL = {
    "https://Shop.Example.COM/en/1?a=/b#c": (
        "shop.example.com",
        "/en/1",
        "example.com/en/",
        "block",
        None,
    ),
    "https://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
        None,
    ),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow", None),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow", None),
    "https://example.com?x=/en/": ("example.com", "", None, "allow", None),
    "https://example.com:80/en/": ("example.com:80", "/en/", None, "allow", None),
    "http://net/es/": ("net", "/es/", "net/es/", "block", None),
    "http://É.org/a.net/fr/?u=x://b.net/fr/": (
        "É.org",
        "/a.net/fr/",
        None,
        "allow",
        None,
    ),
    "http://casino-win.example.org/": (
        "casino-win.example.org",
        "/",
        None,
        "block",
        "^casino^",
    ),
    "http://casino-win.example.com/": (
        "casino-win.example.com",
        "/",
        "com/",
        "allow",
        "^casino^",
    ),
    "http://roads.example.org/casino": (
        "roads.example.org",
        "/casino",
        None,
        "allow",
        None,
    ),
    "http://adult-education.org/": (
        "adult-education.org",
        "/",
        None,
        "allow",
        "^adult-education^",
    ),
    "http://a.org/Download/b/c.EXE": (
        "a.org",
        "/Download/b/c.EXE",
        None,
        "block",
        "/download/*.exe|",
    ),
    f"http://a.org{LONG_PATH}": ("a.org", LONG_PATH, None, "block", "/wp-login.php"),
    "example.com/en/": ("", "", None, "allow", None),
    "": ("", "", None, "allow", None),
    None: ("", "", None, "allow", None),
}


def create_urls_df(spark, urls):
    return create_df(spark, [(url,) for url in urls], url="string")


def test_returns_expected_verdicts_with_duplicates_and_column_collisions(spark):
    urls_df = create_urls_df(spark, [*EXPECTED_BY_URL] * 2).selectExpr(
        "url", "1 AS host", "2 AS verdict", "3 AS token"
    )
    classified_df = classify_urls(urls_df, URL_RULES)
    rows = classified_df.select(
        "url", "host", "path", "rule", "verdict", "pattern"
    ).collect()
    assert (
        len(rows) == 2 * len(EXPECTED_BY_URL)
        and {row.url: row[1:] for row in rows} == EXPECTED_BY_URL
    )
    assert_single_pass(classified_df)


def test_indexed_classification_matches_brute_force(spark):
    rng = random.Random(4)
    fragments = ["ab", "cd", "Ef", "7", ".", "/", "-", "é"]
    urls = [
        "x://" + "".join(rng.choices(fragments, k=rng.randint(0, 12)))
        for _ in range(500)
    ]
    patterns = {
        "".join(rng.choices([*fragments, "*", "^", "^", "|"], k=rng.randint(3, 6)))
        for _ in range(300)
    }
    rules = [
        pattern_rule(rng.choice([ALLOW, BLOCK]), pattern)
        for pattern in sorted(patterns)
    ]
    expected = dict.fromkeys(urls, (None, ALLOW))
    for rule in sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict, rule.name)
    ):
        matching_urls = pc.filter(
            urls, pc.match_substring_regex(pc.ascii_lower(urls), rule.expression)
        ).to_pylist()
        expected |= dict.fromkeys(matching_urls, (rule.name, rule.verdict))
    assert len(set(expected.values())) > 20
    assert {
        row.url: (row.pattern, row.verdict)
        for row in classify_urls(create_urls_df(spark, urls), rules).collect()
    } == expected


def test_rules_are_indexed_by_rarest_token_and_run_only_on_candidate_urls(spark):
    urls = [
        "http://a.example.com/",
        "http://b.example.com/",
        "http://rare.example.com/rare",
    ]
    rules = [
        site_rule(BLOCK, "rare.example.com/"),
        site_rule(BLOCK, "example.com/absent/pre"),
    ]
    rules += [pattern_rule(BLOCK, "a*z")]
    index = index_rules(create_urls_df(spark, urls), rules)
    assert index == {
        "rare": [rules[0]],
        "absent": [rules[1]],
        CATCH_ALL_TOKEN: [rules[2]],
    }
    candidates_by_rule = {
        rule: row_indices.tolist()
        for rule, row_indices in find_candidate_rules(index, pa.array(urls))
    }
    assert candidates_by_rule == {rules[0]: [2], rules[2]: [0, 1, 2]}


def test_block_wins_ties_and_unmatched_urls_use_default(spark):
    urls_df = create_urls_df(spark, ["http://a.org"])
    assert (
        classify_urls(urls_df, [site_rule(BLOCK, "a.org"), site_rule(ALLOW, "a.org")])
        .first()
        .verdict
        == BLOCK
    )
    assert classify_urls(urls_df, [], default=BLOCK).first().verdict == BLOCK
    with pytest.raises(ValueError):
        site_rule("maybe", "a.org")


def test_job_matches_reference_sql(spark, larger_sample_dir, tmp_path):
    edge_case_dir = write_corpus(
        tmp_path / "odd", pages=list(enumerate(EXPECTED_BY_URL))
    )
    empty_dir = write_corpus(tmp_path / "empty")
    for data_dir in (larger_sample_dir, edge_case_dir, empty_dir):
        assert_matches_statement(url_verdicts, spark, data_dir)
