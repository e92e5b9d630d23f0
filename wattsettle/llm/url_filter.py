"""URL allowlists and blocklists, applied with a Bloom filter cascade instead of a join.

A URL can match only a few keys: each host suffix combined with each path prefix. The cascade is built over the
candidate keys of all pages, so lookups for those pages are exact.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    left,
    length,
    lit,
    raise_error,
    size,
    split,
    struct,
    transform,
    when,
)

from wattsettle.llm.bloom_cascade import MAX_BYTES, build_cascade
from wattsettle.llm.expressions import ascii_lower, bind, url_host, url_path

# Hostname tokens that indicate gambling, pornography, drug sellers, advertising and link farms.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# List types in ascending order of precedence: blocked sites, allow rules, block rules.
_LIST_TYPES = ("site", "allow", "block")


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``filter_urls`` from manually maintained (verdict, host, path prefix) tuples."""
    rules_df = spark.range(1, numPartitions=1).select(
        explode(lit([*map(list, rules)]).cast("array<array<string>>"))
    )
    return rules_df.selectExpr("col[0] AS verdict", "col[1] AS host", "col[2] AS path")


def find_hosts_with_words(
    pages: DataFrame, words: Iterable[str] = BLOCKED_WORDS
) -> DataFrame:
    """Return each distinct ``host`` containing one of ``words``, delimited by dots, hyphens, underscores or digits."""
    hosts = pages.select(url_host(col("url")).alias("host"))
    word_array = array(*map(lit, words)).cast("array<string>")
    return hosts.where(
        arrays_overlap(split("host", "[.0-9_-]+"), word_array)
    ).distinct()


def _union_rule_lists(rules: DataFrame, blocked_sites: DataFrame | None) -> DataFrame:
    """Union the rules and blocked sites into one DataFrame of ``list``, ``host`` and ``path``."""
    verdict = col("verdict")
    path = coalesce("path", lit(""))
    validated_verdict = when(verdict.isin("allow", "block"), verdict).otherwise(
        raise_error("A rule must allow or block.")
    )
    entries = rules.select(validated_verdict.alias("list"), "host", path.alias("path"))
    if blocked_sites is not None:
        entries = entries.unionByName(
            blocked_sites.selectExpr("'site' AS list", "host", "'' AS path")
        )
    is_valid = "host != '' AND NOT contains(host, '/') AND (path = '' OR startswith(path, '/'))"
    return entries.where(is_valid).withColumn("host", ascii_lower(col("host")))


def _host_and_path_lengths() -> tuple[Column, Column]:
    """Return the number of labels in the ``host`` column and the length of ``path``."""
    return size(split("host", r"\.")), length("path")


def _build_candidate_keys(shapes: Sequence[tuple[str, int, int]]) -> Column:
    """Build candidate lookup keys from the ``host`` and ``path`` columns, as structs that sort by precedence.

    Each shape is a (list type, host label count, path length) combination found in the lists. Large lists have
    thousands of shapes, so those with more labels or a longer path than the URL are skipped.
    """

    def build_candidate(shape: Column) -> Column:
        rank = shape[0]
        num_labels = shape[1]
        path_length = shape[2]
        host = call_function("substring_index", col("host"), lit("."), -num_labels)
        rule = concat(host, left("path", path_length))
        return struct(
            (rank > 0).alias("is_rule"),
            length(rule).alias("length"),
            length(host).alias("host_length"),
            rank.alias("rank"),
            rule.alias("rule"),
            concat_ws(" ", lit(list(_LIST_TYPES))[rank], rule).alias("key"),
        )

    encoded_shapes = [
        [_LIST_TYPES.index(list_type), num_labels, path_length]
        for list_type, num_labels, path_length in sorted(shapes)
    ]
    # A JSON string needs a single JVM call, whereas a nested list literal needs one call per number.
    shapes_col = from_json(lit(json.dumps(encoded_shapes)), "array<array<int>>")

    def filter_shapes(url_lengths: Column) -> Column:
        return F.filter(
            shapes_col,
            lambda shape: (shape[1] <= url_lengths[0]) & (shape[2] <= url_lengths[1]),
        )

    return transform(
        bind(array(*_host_and_path_lengths()), filter_shapes), build_candidate
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_sites: DataFrame | None = None,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Return the ``host``, ``path``, matched ``rule`` and ``verdict`` for each row of ``pages`` (page_id, url).

    A rule (verdict, host, path) matches its host and all subdomains by path prefix. The longest rule wins; ties go
    to the longer host, then to ``block``. If no rule matches, a page is blocked when its host equals or is a
    subdomain of a ``host`` in ``blocked_sites``, and allowed otherwise. The Bloom filters sent to tasks are limited
    to ``max_bytes``.

    A null URL, or one without ``://``, has an empty host and path and is allowed. A rule without a host matches
    nothing, and one without a path matches every path. Ids are passed through, so null ids and duplicate rows are
    preserved. Only keys compatible with both the URL and the lists are looked up, so neither a very long URL nor
    a very varied list multiplies the work. Empty input returns an empty DataFrame.
    """
    entries = _union_rule_lists(rules, blocked_sites)
    shapes = entries.select("list", *_host_and_path_lengths()).distinct().collect()
    urls = pages.select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    urls = urls.withColumn("candidates", _build_candidate_keys(shapes))
    cascade = build_cascade(
        entries.select(concat("list", lit(" "), "host", "path").alias("key")),
        urls.select(explode("candidates.key").alias("key")),
        max_bytes,
    )
    membership_df = urls.withColumn("listed", cascade.contains(col("candidates.key")))
    best_match_df = membership_df.withColumn(
        "best", array_max(F.filter("candidates", lambda _, i: col("listed")[i]))
    )
    return best_match_df.select(
        "page_id",
        "host",
        "path",
        when(col("best.is_rule"), col("best.rule")).alias("rule"),
        when(col("best.rank") != _LIST_TYPES.index("allow"), "block")
        .otherwise("allow")
        .alias("verdict"),
    )
