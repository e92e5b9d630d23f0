"""Tests for the Bloom filter cascade against exact set membership, and URL filtering against brute-force rule matching."""

import random

import pytest
from pyspark.sql.functions import array, col

from tests.llm.support import run_reference_sql, with_conflicting_columns
from tests.support import (
    assert_results_equal,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
    collect_sorted_values,
)
from wattsettle.llm import url_filter
from wattsettle.llm.bloom_cascade import build_cascade
from wattsettle.llm.queries import URL_RULES, url_verdicts
from wattsettle.llm.url_filter import (
    filter_urls,
    find_hosts_with_words,
    build_rule_table,
)


def create_pages_df(spark, urls: list, ids: list | None = None):
    rows = list(zip(ids or range(len(urls)), urls, strict=True))
    return with_conflicting_columns(create_df(spark, "page_id long, url string", rows))


def test_cascade_membership_is_exact_within_universe(spark):
    universe_df = spark.range(0, 200_000, 1, 3).selectExpr("id", "string(id) AS key")
    members_df = spark.range(0, 300_000, 40, 2).selectExpr(
        "nullif(string(id), '299960') AS key"
    )
    cascade = build_cascade(members_df.union(members_df), universe_df)
    assert len(cascade.filters) >= 3 and cascade.size_in_bytes < 3 * 7500
    assert universe_df.where(
        cascade.contains(array("key"))[0] != (col("id") % 40 == 0)
    ).isEmpty()
    with pytest.raises(ValueError, match="bytes"):
        build_cascade(members_df, universe_df, max_bytes=100)


def test_filter_matches_brute_force_on_random_rules_and_urls(spark):
    rng = random.Random(9)

    def generate_host_and_path(max_labels: int, max_segments: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_labels))
        )
        return host, "".join(
            rng.choices(["/", "/x", "/é", "/xy"], k=rng.randint(0, max_segments))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3, 2))
        for _ in range(60)
    ]
    urls = [generate_host_and_path(4, 3) for _ in range(600)]

    def find_longest_match(host: str, path: str) -> tuple:
        matches = [
            (
                len(host_suffix + path_prefix),
                len(host_suffix),
                verdict,
                host_suffix + path_prefix,
            )
            for verdict, host_suffix, path_prefix in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        return (max(matches)[3], max(matches)[2]) if matches else (None, "allow")

    result_df = filter_urls(
        create_pages_df(spark, [f"http://{host}{path}" for host, path in urls]),
        build_rule_table(spark, rules),
    )
    assert collect_sorted_rows(result_df) == [
        (page_id, *url, *find_longest_match(*url)) for page_id, url in enumerate(urls)
    ]
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Exchange" not in get_executed_plan(result_df)


def test_handles_edge_case_urls_and_blocked_hosts(spark):
    long_host = "a." * 100_000 + "example.org"
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/A?x=/#",
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        ("x://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?u=http://a.com/de/", "example.org", "", None, "allow"),
        ("http://É.com:80/de/\n", "É.com:80", "/de/\n", None, "allow"),
        ("http://big-casino.com/en/", "big-casino.com", "/en/", None, "block"),
        ("http://big-casino.com/fr/", "big-casino.com", "/fr/", "com/fr/", "allow"),
        ("http://roads.net", "roads.net", "", None, "allow"),
        (f"http://{long_host}/en/12", long_host, "/en/12", "example.org/en/1", "block"),
        *[(url, "", "", None, "allow") for url in ("example.org/es/", "", None, None)],
    ]
    ids = [*range(len(cases) - 2), None, None]
    pages_df = create_pages_df(spark, [case[0] for case in cases], ids)
    result = collect_sorted_rows(
        filter_urls(
            pages_df,
            build_rule_table(spark, URL_RULES),
            find_hosts_with_words(pages_df),
        )
    )
    assert result[2:] + result[:2] == [
        (page_id, *case[1:]) for page_id, case in zip(ids, cases, strict=True)
    ]


def test_handles_empty_inputs_and_incomplete_rules(spark):
    single_page_df = create_pages_df(spark, ["http://a.org/x"])
    assert collect_sorted_rows(
        filter_urls(single_page_df, build_rule_table(spark, [])), "rule", "verdict"
    ) == [(None, "allow")]
    incomplete_rules_df = build_rule_table(
        spark, [("allow", None, "/x"), ("block", "A.org", None)]
    )
    assert collect_sorted_rows(
        filter_urls(single_page_df, incomplete_rules_df), "rule", "verdict"
    ) == [("a.org", "block")]
    assert filter_urls(
        create_pages_df(spark, []), build_rule_table(spark, URL_RULES)
    ).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    assert_results_equal(
        url_verdicts(spark, sample_dir), run_reference_sql(sample_dir, "url_verdicts")
    )


def test_skips_candidate_keys_for_rules_longer_than_url(spark, monkeypatch):
    captured_universes = []

    def build_cascade_spy(members, universe, max_bytes):
        captured_universes.append(collect_sorted_values(universe, "key"))
        return build_cascade(members, universe, max_bytes)

    monkeypatch.setattr(url_filter, "build_cascade", build_cascade_spy)
    rules = [
        ("block", "a." * n_labels + "org", "/" + "x" * length)
        for n_labels in range(4)
        for length in range(1, 60)
    ]
    result_df = filter_urls(
        create_pages_df(spark, ["http://a.org/xxy"]), build_rule_table(spark, rules)
    )
    assert collect_sorted_rows(result_df, "rule", "verdict") == [("a.org/xx", "block")]
    assert captured_universes == [
        [
            f"block {host}{path}"
            for host in ("a.org", "org")
            for path in ("/x", "/xx", "/xxy")
        ]
    ]
