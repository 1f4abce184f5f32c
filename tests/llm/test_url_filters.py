"""Test indexed URL rule matching against brute-force matching."""

import random
import re

from tests.llm.corpus import (
    assert_matches_sql,
    create_input_df,
    preserves_conflicting_columns,
    with_clashing_columns,
)
from tillgate.llm import jobs, url_filters
from tillgate.llm.url_filters_sql import LONGEST_SITE_RULES

# Synthetic URLs mapped to their expected host, path, site rule and verdict under the default rules.
CASES = {
    "http://A.Example.NET/en/x?q#f": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://net.com/a.net/?to=http://b.net/": ("net.com", "/a.net/", None, "allow"),
    "http://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
    "http://casino-win.org/fr/": ("casino-win.org", "/fr/", "org/fr/", "allow"),
    "http://casino-win.org/en/": ("casino-win.org", "/en/", None, "block"),
    "http://occasino.org/#casino": ("occasino.org", "/", None, "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "x://a.net/" + "b/" * 100_000: ("a.net", "/" + "b/" * 100_000, "net/", "block"),
}


def compile_rules(spark, site_rules=(), wildcard_rules=()):
    site_rules_df = url_filters.site_rules(
        create_input_df(spark, "site_rules", site_rules)
    )
    wildcard_rules_df = url_filters.wildcard_rules(
        create_input_df(spark, "wildcard_rules", wildcard_rules)
    )
    return site_rules_df.union(wildcard_rules_df)


def pages(spark, urls):
    return create_input_df(spark, "pages", [(None, url, None) for url in urls])


def test_filter_urls_matches_sql_and_uses_no_python_udfs(spark, sample_dir):
    result_df = jobs.filter_urls(spark, sample_dir)

    assert_matches_sql(result_df, LONGEST_SITE_RULES, sample_dir, "pages")
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )


def test_handles_edge_case_urls_and_rules(spark):
    rules_df = compile_rules(
        spark,
        [
            *jobs.DEFAULT_RULES["site_rules"] * 2,
            (None, "/", "block"),
            ("org", None, None),
        ],
        [*jobs.DEFAULT_RULES["wildcard_rules"], (None, "block"), ("", "block")],
    )
    pages_df = with_clashing_columns(pages(spark, [*CASES] * 2)).selectExpr(
        "*", "1 AS verdict"
    )

    result = url_filters.apply_url_rules(pages_df, rules_df).collect()

    assert len(result) == 2 * len(CASES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in result
    } == CASES
    assert preserves_conflicting_columns(result)
    assert url_filters.apply_url_rules(pages_df.limit(0), rules_df).collect() == []
    assert {
        row.verdict
        for row in url_filters.apply_url_rules(pages_df, compile_rules(spark)).collect()
    } == {"allow"}


def test_indexed_wildcard_lookup_matches_brute_force(spark):
    rng = random.Random(0)
    parts = ["ab", "b", "c1", "C1", "é", ".", "-", "/", "?", "(", "\\"]
    urls = ["x://" + "".join(rng.choices([*parts, "*"], k=9)) for _ in range(400)]
    patterns = {
        "".join(rng.choices([*parts, "*", "*"], k=rng.randint(3, 5)))
        for _ in range(150)
    }

    def matches_url(pattern, url):
        body = ".*".join(map(re.escape, pattern.split("*")))
        start = "(?<![a-z0-9])" if re.match("[a-zA-Z0-9]", pattern) else ""
        end = "(?![a-z0-9])" if re.search("[a-zA-Z0-9]$", pattern) else ""
        return re.search(start + body + end, url[4:], re.IGNORECASE | re.ASCII)

    rules_df = compile_rules(
        spark, wildcard_rules=[(pattern, "block") for pattern in patterns]
    )
    result = url_filters.apply_url_rules(pages(spark, urls), rules_df).collect()

    for row in result:
        matching_patterns = [
            pattern for pattern in patterns if matches_url(pattern, row.url)
        ]
        assert row.pattern == max(
            matching_patterns, key=lambda p: (len(p), p), default=None
        )
    assert len({row.pattern for row in result}) > 20


def test_rules_are_indexed_by_rarest_token(spark):
    targets_df = spark.range(300).selectExpr(
        "concat('site', id, '.example.com#/') AS target"
    )
    rules_df = compile_rules(
        spark, [(f"site{i}.example.com", "/", "block") for i in range(200)]
    )

    assert url_filters.candidates(targets_df, rules_df).count() == 200
