"""Near-duplicate clustering with SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find.

The algorithm avoids enumerating all pairs in a bucket:

1. Documents with identical shingle sets are clustered up front; only the one with the smallest id is processed further.
2. Each document is verified against the head (smallest id) of each of its buckets. This is linear in the bucket size
   and resolves every bucket whose members all end up connected, regardless of how many near duplicates it holds.
3. Unresolved buckets may still be missing an edge between two components. Such an edge requires most of a document's
   shingles to occur in another component, which prunes documents that only share a passage.
4. Remaining pairs that share a rare shingle are found by prefix filtering (Xiao et al., 2008): with shingles sorted by
   ascending frequency, the first shared shingle must fall in both prefixes. Each candidate pair is verified once.
5. Any other edge must rely on common shingles alone, which prunes pages derived from one template by unique edits.
   The rest are compared exactly, in bounded-size tiles that emit only edges that merge components. Comparisons are
   skipped within a bucket's largest component, and among documents that can only match a smaller document.

The resulting clusters therefore cover every edge that all-pairs verification within each bucket would find.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    size,
    xxhash64,
)

from wattsettle.llm.batches import (
    to_list_array,
    unpack_list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from wattsettle.llm.corpus import deduplicate_by_doc_id
from wattsettle.llm.superminhash import (
    compute_band_keys,
    compute_set_fingerprints,
    compute_shingle_sets,
    compute_signatures,
)
from wattsettle.llm.union_find import EDGE_SCHEMA, UnionFind, find_connected_components
from wattsettle.operators.joins import join_lookup
from wattsettle.operators.skew import join_salted
from wattsettle.storage.scratch import Scratch, materialize

# Expected number of shingles per block. A tile compares two blocks.
BLOCK_SHINGLES = 150_000
# Maximum document frequency of a rare shingle. Bounds the candidate pairs per shingle without affecting results.
RARE_DOC_FREQUENCY = 16

_FINGERPRINT = ["set_a", "set_b"]


def _compute_sketches(
    docs: DataFrame, width: int, bands: int, band_rows: int
) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> list:
        offsets, shingles = compute_shingle_sets(texts, width)
        band_keys = compute_band_keys(
            compute_signatures(offsets, shingles, bands * band_rows), bands
        )
        buckets = to_list_array(
            np.arange(len(texts) + 1) * bands, band_keys.reshape(-1).view(np.int64)
        )
        return [
            np.diff(offsets),
            *[
                part.view(np.int64)
                for part in compute_set_fingerprints(offsets, shingles)
            ],
            buckets,
        ]

    schema = "n_shingles bigint, set_a bigint, set_b bigint, buckets array<bigint>"
    return map_texts(docs, sketch_batch, schema)


def _compute_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    def shingle_batch(texts: pa.Array) -> list:
        offsets, shingles = compute_shingle_sets(texts, width)
        return [to_list_array(offsets, shingles.view(np.int64))]

    return map_texts(docs, shingle_batch, "shingles array<bigint>")


def _join_groups(
    rows: DataFrame, group_stats: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Join document rows to the materialized ``group_stats``, using its ``count`` to decide which keys to salt."""
    return join_salted(
        rows, group_stats.drop("count"), key, ["doc_id"], how, counts=group_stats
    )


def _with_canonical_ids(sketches: DataFrame, scratch: Scratch) -> DataFrame:
    """Add an ``original`` column holding the smallest doc_id with the same non-empty shingle set."""
    by_fingerprint = sketches.where("n_shingles > 0").groupBy(*_FINGERPRINT)
    duplicate_groups = by_fingerprint.agg(
        F.min("doc_id").alias("original"), count("*").alias("count")
    ).where("count > 1")
    joined = _join_groups(
        sketches, scratch.keep(duplicate_groups), _FINGERPRINT, "left"
    )
    return joined.withColumn("original", coalesce("original", "doc_id"))


def _get_bucket_members(canonical_sketches: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``bucket``, ``doc_id``, ``n_shingles`` and ``head`` (smallest doc_id) for multi-member buckets."""
    entries = canonical_sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    heads = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("head"), count("*").alias("count")
    )
    return scratch.keep(
        _join_groups(entries, scratch.keep(heads.where("count > 1")), ["bucket"])
    )


def _link_to_bucket_heads(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int, scratch: Scratch
) -> DataFrame:
    """Verify each member against its bucket heads. A head's shingles are shuffled once per salt, not per member."""
    pairs = scratch.keep(
        members.where("doc_id != head").select("doc_id", "head").distinct()
    )
    member_counts = scratch.keep(pairs.groupBy("head").count())
    head_sets = join_lookup(
        shingle_sets.toDF("head", "head_shingles"), member_counts, "head", "left_semi"
    )
    joined = join_salted(
        join_lookup(shingle_sets, pairs, "doc_id"),
        head_sets,
        ["head"],
        ["doc_id"],
        counts=member_counts,
    )
    overlap = size(array_intersect("shingles", "head_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("head_shingles")
    matches = joined.where((100 + min_percent) * overlap >= min_percent * total_size)
    return scratch.keep(matches.selectExpr("doc_id AS left", "head AS right"))


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with the smallest id it is connected to in ``components``."""
    joined = join_salted(
        rows,
        components.withColumnRenamed("node", "component"),
        ["component"],
        ["doc_id"],
        "left",
    )
    return joined.withColumn("component", coalesce("smallest", "component")).drop(
        "smallest"
    )


def _filter_cross_component_rows(
    rows: DataFrame, key: str, scratch: Scratch
) -> DataFrame:
    """Keep rows whose ``key`` occurs in multiple components, adding the key's row count as ``holders``."""
    key_stats = rows.groupBy(key).agg(
        expr("min(component) != max(component) AS mixed"), expr("count(*) AS count")
    )
    shared_keys = scratch.keep(key_stats.where("mixed").drop("mixed"))
    return _join_groups(rows, shared_keys.withColumn("holders", col("count")), [key])


def _find_linkable_docs(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int, scratch: Scratch
) -> DataFrame:
    """Return documents that share enough shingles with other components to reach the similarity threshold.

    The shared ``shingles`` are sorted by ascending frequency; the last ``n_common`` exceed ``RARE_DOC_FREQUENCY``.
    """
    member_docs = scratch.keep(
        members.select("doc_id", "component", "n_shingles").distinct()
    )
    postings = join_lookup(shingle_sets, member_docs, "doc_id").select(
        *member_docs.columns, explode("shingles").alias("shingle")
    )
    shared_shingles = (
        _filter_cross_component_rows(postings, "shingle", scratch)
        .groupBy(*member_docs.columns)
        .agg(
            expr(
                "sort_array(collect_list(struct(holders, shingle))).shingle AS shingles"
            ),
            expr(f"int(count_if(holders > {RARE_DOC_FREQUENCY})) AS n_common"),
        )
    )
    return scratch.keep(
        shared_shingles.where(f"100L * size(shingles) >= {min_percent} * n_shingles")
    )


def _pairs_by_prefix(linkable_docs: DataFrame, min_percent: int) -> DataFrame:
    """Return pairs that share a rare shingle followed, in both documents, by enough shingles to reach the threshold."""
    prefix_expr = f"slice(shingles, 1, size(shingles) - greatest(n_common, int(({min_percent} * n_shingles - 1) div 100)))"
    postings = linkable_docs.selectExpr("*", "size(shingles) AS shared").selectExpr(
        "*", f"posexplode({prefix_expr})"
    )
    posting_expr = "struct(doc_id, component, n_shingles, shared - pos AS rest)"
    inverted_index = postings.groupBy("col").agg(
        expr(f"collect_list({posting_expr}) AS holders")
    )
    can_match = f"{100 + min_percent}L * least(a.rest, b.rest) >= {min_percent}L * (a.n_shingles + b.n_shingles)"
    partners_expr = f"explode(filter(holders, b -> a.component < b.component AND {can_match}).doc_id) AS partner"
    return (
        inverted_index.selectExpr("holders", "explode(holders) AS a")
        .selectExpr("a.doc_id", partners_expr)
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, linkable_docs: DataFrame, min_percent: int
) -> DataFrame:
    """Return component edges (``EDGE_SCHEMA``) for the materialized pairs that reach the similarity threshold."""
    partners = linkable_docs.selectExpr(
        "doc_id AS partner", "struct(component, n_shingles, shingles) AS other"
    )
    joined = join_lookup(linkable_docs, pairs, "doc_id").join(partners, "partner")
    overlap = "size(array_intersect(shingles, other.shingles))"
    total_size = "(n_shingles + other.n_shingles)"
    matches = joined.where(
        f"{100 + min_percent}L * {overlap} >= {min_percent}L * {total_size}"
    )
    return matches.selectExpr("component AS left", "other.component AS right")


def _find_common_shingle_candidates(
    members: DataFrame, linkable_docs: DataFrame, min_percent: int, scratch: Scratch
) -> DataFrame:
    """Return members that could match another document with the same ``head`` on common shingles alone.

    ``is_loose`` flags members with too few to match a document of their own size, so it is never set on the smaller
    document of a matching pair. Buckets with the same head overlap heavily, so they are processed once, not per band.
    """
    common_counts = linkable_docs.where(
        f"100L * n_common >= {min_percent} * n_shingles"
    ).select("doc_id", "n_common")
    candidates = join_lookup(members, common_counts, "doc_id").select(
        "head", "doc_id", "component", "n_shingles", "n_common"
    )
    is_loose = expr(f"{100 + min_percent}L * n_common < {2 * min_percent} * n_shingles")
    candidates = scratch.keep(candidates.distinct().withColumn("is_loose", is_loose))
    min_partner_size = expr(
        "min(n_shingles) FILTER (WHERE NOT is_loose) AS least_partner"
    )
    head_stats = scratch.keep(
        candidates.groupBy("head").agg(min_partner_size, expr("count(*) AS count"))
    )
    has_partner = f"{100 + min_percent}L * n_common >= {min_percent} * (n_shingles + least_partner)"
    return _join_groups(candidates, head_stats, ["head"]).where(has_partner)


def _tiles(members: DataFrame, block_shingles: int, scratch: Scratch) -> DataFrame:
    """Hash-partition the documents of each ``head`` into blocks and replicate each block to its tiles (block pairs).

    Block ids form three consecutive ranges: ``settled`` (the largest component), ``open`` (other members without
    ``is_loose``) and ``loose`` (the rest). Open blocks pair with all blocks; the other two types skip their own type.
    """
    component_sizes = members.groupBy("head", "component").agg(
        expr("sum(n_shingles) AS load"),
        expr("sum(if(is_loose, n_shingles, 0)) AS loose"),
    )
    head_totals = component_sizes.groupBy("head").agg(
        expr("max(struct(load, loose, component)) AS largest"),
        expr("sum(load - loose) AS open"),
        expr("sum(loose) AS loose"),
    )
    block_counts = head_totals.where("open + loose > largest.load").selectExpr(
        "head",
        "largest.component AS largest",
        f"ceil(largest.load / {block_shingles}) AS settled",
        f"ceil((open - largest.load + largest.loose) / {block_shingles}) AS open",
        f"ceil((loose - largest.loose) / {block_shingles}) AS loose",
    )
    block_expr = """CASE WHEN component = largest THEN pmod(xxhash64(doc_id), settled)
        WHEN is_loose THEN settled + open + pmod(xxhash64(doc_id), loose)
        ELSE settled + pmod(xxhash64(doc_id), open) END"""
    other_blocks_expr = "sequence(if(block < settled, settled, 0), settled + open + if(block < settled + open, loose, 0) - 1)"
    assigned = join_salted(
        members, scratch.keep(block_counts), ["head"], ["doc_id"]
    ).withColumn("block", expr(block_expr))
    replicated = assigned.withColumn("other", explode(expr(other_blocks_expr)))
    tile = xxhash64("head", least("block", "other"), greatest("block", "other")).alias(
        "tile"
    )
    return replicated.select(
        tile,
        "doc_id",
        "component",
        "n_shingles",
        (col("block") >= col("other")).alias("probes"),
    )


def _diff_from_majority(
    doc_indices: np.ndarray, codes: np.ndarray, documents: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each document as its symmetric difference from the set of shingles that most documents contain.

    This preserves pairwise Hamming distances while making the shingle lists much shorter.
    """
    is_majority = 2 * np.bincount(codes) > documents
    is_missing = np.ones((documents, is_majority.sum()), bool)
    majority_mask = is_majority[codes]
    is_missing[
        doc_indices[majority_mask], (np.cumsum(is_majority) - 1)[codes[majority_mask]]
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    return np.concatenate((doc_indices[~majority_mask], missing_rows)), np.concatenate(
        (codes[~majority_mask], np.flatnonzero(is_majority)[missing_cols])
    )


def _link_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Compare each probe document with the documents in other components and return the edges that merge them."""
    offsets, shingles = unpack_list_array(tile["shingles"].combine_chunks())
    lengths = np.diff(offsets)
    set_sizes = tile["n_shingles"].to_numpy()
    encoded = pa.array(shingles).dictionary_encode().indices.to_numpy()
    doc_indices, codes = _diff_from_majority(
        np.repeat(np.arange(len(tile)), lengths), encoded, len(tile)
    )
    codes_by_doc = codes[np.argsort(doc_indices, kind="stable")]
    diff_sizes = np.bincount(doc_indices, minlength=len(tile))
    docs_by_code = doc_indices[np.argsort(codes)]
    code_counts = np.bincount(codes)
    doc_offsets = lengths_to_offsets(diff_sizes)
    code_offsets = lengths_to_offsets(code_counts)
    labels = tile["component"].to_numpy().copy()
    union_find = UnionFind()
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        probe_codes = codes_by_doc[doc_offsets[probe] : doc_offsets[probe + 1]]
        shared_diffs = np.bincount(
            docs_by_code[
                concat_ranges(code_offsets[probe_codes], code_counts[probe_codes])
            ],
            minlength=len(tile),
        )
        overlap = (
            lengths + lengths[probe] - diff_sizes - len(probe_codes)
        ) // 2 + shared_diffs
        is_match = (
            (100 + min_percent) * overlap
            >= min_percent * (set_sizes + set_sizes[probe])
        ) & (labels != labels[probe])
        if matched_labels := np.unique(labels[is_match]).tolist():
            for label in matched_labels:
                union_find.union(label, int(labels[probe]))
            labels[np.isin(labels, matched_labels)] = labels[probe]
    return pa.Table.from_batches([union_find.links()])


def _find_remaining_links(
    members: DataFrame,
    shingle_sets: DataFrame,
    min_percent: int,
    block_shingles: int,
    scratch: Scratch,
) -> DataFrame:
    """Find the edges between components that verification against bucket heads missed."""
    unresolved = _filter_cross_component_rows(
        members.where("doc_id != head"), "bucket", scratch
    )
    linkable_docs = _find_linkable_docs(unresolved, shingle_sets, min_percent, scratch)
    prefix_edges = _verify_pairs(
        scratch.keep(_pairs_by_prefix(linkable_docs, min_percent)),
        linkable_docs,
        min_percent,
    )
    common_shingles = linkable_docs.selectExpr(
        "doc_id", "slice(shingles, size(shingles) - n_common + 1, n_common) AS shingles"
    )
    tiles = _tiles(
        _find_common_shingle_candidates(
            unresolved, linkable_docs, min_percent, scratch
        ),
        block_shingles,
        scratch,
    ).join(common_shingles, "doc_id")
    tile_edges = tiles.groupBy("tile").applyInArrow(
        lambda tile: _link_tile(tile, min_percent), EDGE_SCHEMA
    )
    return scratch.keep(prefix_edges.union(tile_edges))


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 75,
    bands: int = 36,
    band_rows: int = 4,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates, returning ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two documents match if the Jaccard similarity of their sets of ``width``-word shingles, compared as 64-bit hashes,
    is at least ``min_percent``. Clusters are the connected components of the matches. ``component_id`` is the smallest
    id in the cluster, and ``kept`` is true for that document. With the default banding, the LSH false-negative rate is
    about one in a million for a pair at exactly 75% similarity, and under one in a hundred million at 80%.

    Null or blank text has no shingles and forms a singleton cluster. Text with fewer than ``width`` words yields one
    shingle. Rows with a null id are dropped, and rows with the same id are deduplicated
    (``deduplicate_by_doc_id``). Text is never truncated. Extra columns are ignored, regardless of name.
    Empty input produces empty output.
    """
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Shingles have at least one word, and the similarity is 1 to 100 percent."
        )
    docs = deduplicate_by_doc_id(docs.select(col("doc_id").cast("long"), "text"))
    with Scratch(docs.sparkSession) as scratch:
        sketches = _with_canonical_ids(
            scratch.keep(_compute_sketches(docs, width, bands, band_rows)), scratch
        )
        members = _get_bucket_members(
            sketches.where("n_shingles > 0 AND doc_id = original"), scratch
        )
        candidates = join_lookup(
            docs,
            scratch.keep(members.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        shingle_sets = scratch.keep(_compute_shingle_sets(candidates, width))
        head_components = find_connected_components(
            _link_to_bucket_heads(members, shingle_sets, min_percent, scratch)
        )
        members = _relabel_components(
            members.withColumn("component", col("doc_id")), head_components
        )
        merged_components = find_connected_components(
            _find_remaining_links(
                members, shingle_sets, min_percent, block_shingles, scratch
            )
        )
        clusters = sketches.select(
            "doc_id", "n_shingles", col("original").alias("component")
        )
        clusters = _relabel_components(
            _relabel_components(clusters, head_components), merged_components
        )
        return materialize(
            clusters.selectExpr(
                "doc_id",
                "n_shingles",
                "component AS component_id",
                "doc_id = component AS kept",
            )
        )


def find_duplicate_ids(docs: DataFrame, previous_docs: DataFrame) -> DataFrame:
    """Return every ``doc_id`` except the smallest in each cluster, also matching on versions in ``previous_docs``.

    Two documents match if any version of one is a near duplicate of any version of the other, so duplicates that
    diverged during cleaning stay in the same cluster. doc_id must be unique within each DataFrame.
    """
    with Scratch(docs.sparkSession) as scratch:
        versions = scratch.keep(
            previous_docs.selectExpr(
                "xxhash64(doc_id) AS version", "bigint(doc_id) AS owner", "text"
            )
        )
        version_lookup = scratch.keep(versions.drop("text"))
        clusters = find_near_duplicates(
            docs.select("doc_id", "text").union(versions.select("version", "text"))
        )
        edges = clusters.where("NOT kept").selectExpr(
            "doc_id", "doc_id AS left", "component_id AS right"
        )
        for endpoint in ("left", "right"):
            joined = join_salted(
                edges,
                version_lookup.withColumnRenamed("version", endpoint),
                [endpoint],
                ["doc_id"],
                "left",
            )
            edges = joined.withColumn(endpoint, coalesce("owner", endpoint)).drop(
                "owner"
            )
        doc_edges = scratch.keep(
            edges.where(col("left") != col("right")).select("left", "right")
        )
        return materialize(
            find_connected_components(doc_edges).selectExpr("node AS doc_id")
        )
