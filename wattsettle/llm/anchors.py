"""Bucket the suffixes of a corpus so that suffixes with a common prefix share a bucket.

A suffix's anchor is its minimizer: the minimum hash of the half-width k-grams in its first ``width`` bytes (winnowing;
Schleimer, Wilkerson and Aiken, 2003). Adjacent suffixes usually share an anchor, so they are shuffled together as one
text segment. Anchors are counted first: a segment whose anchor occurs in no other document cannot match and is dropped
before the shuffle, and a skewed anchor is salted across several buckets (``lanes``).
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from wattsettle.llm.batches import (
    to_list_array,
    unpack_byte_array,
    unpack_list_array,
    splitmix64_mix,
    lengths_to_offsets,
)

# ``text`` begins at byte offset ``start`` of its document and covers the prefixes of a run of consecutive suffixes.
SEGMENT_SCHEMA = (
    "bucket bigint, is_split boolean, doc_id bigint, start int, text binary"
)

_MAX_SUFFIXES = 128
_CHUNK_BYTES = 512 * _MAX_SUFFIXES
# Any large odd number works as the multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_HASH_BITS = np.uint64(32)


class _Segments(NamedTuple):
    """Byte ranges in the concatenated texts, each with its document's row index (``owners``) and its anchor.

    An anchor packs a shard ID (the ``ward`` column) into its high 32 bits and a fingerprint into its low 32 bits.
    """

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    anchors: np.ndarray


def _compute_window_min_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum k-gram hash in each sliding window of ``width`` bytes."""
    octet_hashes = (
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * _HASH_MULTIPLIER
    )
    octet_hashes ^= octet_hashes >> _HALF_HASH_BITS
    kgram_bytes = 8 * max(width // 16, 1)
    hashes = np.zeros(len(data) - kgram_bytes + 1, np.uint64)
    for offset in range(0, kgram_bytes, 8):
        hashes += octet_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    span = 1
    while step := min(span, width - kgram_bytes + 1 - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _split_into_segments(
    offsets: np.ndarray, data: np.ndarray, width: int, num_shards: int
) -> _Segments:
    """Split texts into segments wherever the anchor changes. Each text must have at least ``width`` bytes."""
    num_suffixes = len(data) - width + 1
    is_boundary = np.zeros(len(data), bool)
    boundary_hashes = []
    is_boundary[::_MAX_SUFFIXES] = is_boundary[offsets[:-1]] = is_boundary[
        offsets[1:] - width + 1
    ] = True
    for chunk_start in range(0, num_suffixes, _CHUNK_BYTES):
        hashes = _compute_window_min_hashes(
            data[chunk_start : chunk_start + _CHUNK_BYTES + width - 1], width
        )
        is_boundary[chunk_start + 1 : chunk_start + len(hashes)] |= (
            hashes[1:] != hashes[:-1]
        )
        boundary_hashes.append(
            hashes[is_boundary[chunk_start : chunk_start + len(hashes)]]
        )
    boundaries = np.flatnonzero(is_boundary[: num_suffixes + 1])
    hashes = splitmix64_mix(np.concatenate(boundary_hashes))
    anchors = (
        (hashes >> _HALF_HASH_BITS) % np.uint64(num_shards) << _HALF_HASH_BITS
        | hashes.astype(np.uint32)
    ).view(np.int64)
    doc_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    is_within_doc = boundaries[:-1] + width <= offsets[doc_indices + 1]
    return _Segments(
        *(
            values[is_within_doc]
            for values in (
                boundaries[:-1],
                boundaries[1:] + width - 1,
                doc_indices,
                anchors,
            )
        )
    )


def _find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal non-negative values, followed by the final end offset."""
    return np.flatnonzero(np.diff(values, prepend=-1, append=-1))


def _count_block_anchors(block: pa.Table, width: int, num_shards: int) -> pa.Table:
    """Return one row per shard: the block's anchors, their segment counts and whether each is in several documents."""
    segments = _split_into_segments(
        *unpack_byte_array(block["text"].combine_chunks()), width, num_shards
    )
    sort_order = np.argsort(segments.anchors)
    run_offsets = _find_run_offsets(segments.anchors[sort_order])
    doc_indices = segments.owners[sort_order]
    is_shared = np.minimum.reduceat(
        doc_indices, run_offsets[:-1]
    ) < np.maximum.reduceat(doc_indices, run_offsets[:-1])
    anchors = segments.anchors[sort_order[run_offsets[:-1]]]
    shard_offsets = _find_run_offsets(anchors >> 32)
    list_columns = {
        "marks": anchors.astype(np.int32),
        "counts": np.diff(run_offsets).astype(np.int32),
        "is_shared": is_shared,
    }
    key_columns = {
        "ward": anchors[shard_offsets[:-1]] >> 32,
        "block": pa.repeat(block["block"][0], len(shard_offsets) - 1),
    }
    return pa.table(
        key_columns
        | {
            name: to_list_array(shard_offsets, values)
            for name, values in list_columns.items()
        }
    )


def _find_shared_anchors(shard: pa.Table, lane_rows: int) -> pa.Table:
    """For each block, return its anchors in this shard that occur in several documents, with their salt counts."""
    offsets, fingerprints = unpack_list_array(shard["marks"].combine_chunks())
    _, codes, block_counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    salt_counts = np.ceil(
        np.bincount(codes, unpack_list_array(shard["counts"].combine_chunks())[1])
        / lane_rows
    ).astype(np.int32)
    is_shared = (block_counts[codes] > 1) | shard[
        "is_shared"
    ].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    anchors = shard["ward"][0].as_py() << 32 | fingerprints[is_shared].view(
        np.uint32
    ).astype(np.int64)
    offsets = lengths_to_offsets(is_shared)[offsets]
    list_columns = {
        "anchors": to_list_array(offsets, anchors),
        "lanes": to_list_array(offsets, salt_counts[codes[is_shared]]),
    }
    return pa.table({"block": shard["block"], **list_columns}).filter(
        np.diff(offsets) > 0
    )


def _select_segments_to_shuffle(
    block: pa.Table, anchor_lookup: pa.Table, width: int, num_shards: int
) -> pa.Table:
    """Return the block's segments whose anchors appear in ``anchor_lookup``, as ``SEGMENT_SCHEMA`` rows."""
    offsets, data = unpack_byte_array(block["text"].combine_chunks())
    shared_anchors, salt_counts = (
        unpack_list_array(anchor_lookup[name].combine_chunks())[1]
        for name in ("anchors", "lanes")
    )
    segments = _split_into_segments(offsets, data, width, num_shards)
    sort_order = np.argsort(shared_anchors)
    positions = np.searchsorted(shared_anchors[sort_order], segments.anchors)
    is_shared = np.append(shared_anchors[sort_order], -1)[positions] == segments.anchors
    starts, ends, doc_indices, anchors = (values[is_shared] for values in segments)
    doc_ids = block["doc_id"].to_numpy()[doc_indices]
    starts_in_doc = starts - offsets[doc_indices]
    salt_counts = salt_counts[sort_order[positions[is_shared]]]
    salts = splitmix64_mix(
        (doc_ids + starts_in_doc).view(np.uint64)
    ) % salt_counts.astype(np.uint64)
    raw_bytes = data.tobytes()
    texts = pa.array(
        [
            raw_bytes[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ],
        pa.binary(),
    )
    columns = [
        anchors + (salts * _HASH_MULTIPLIER).view(np.int64),
        salt_counts > 1,
        doc_ids,
        starts_in_doc.astype(np.int32),
        texts,
    ]
    return pa.table(columns, ["bucket", "is_split", "doc_id", "start", "text"])


def find_shared_segments(
    docs: DataFrame, width: int, tasks: int, blocks: int, lane_rows: int
) -> DataFrame:
    """Return ``SEGMENT_SCHEMA`` rows covering every suffix whose first ``width`` bytes also occur in another document.

    ``docs`` must have a unique ``doc_id`` and a binary ``text`` of at least ``width`` bytes. Documents are
    hash-partitioned by ID into ``blocks`` blocks, and anchors into the same number of shards. Anchors are
    pre-aggregated, so each block emits an anchor only once. Equal prefixes share a ``bucket`` of at most roughly
    ``lane_rows`` segments, unless their anchor was salted, which ``is_split`` indicates.
    """
    blocks = math.ceil(blocks / tasks) * tasks
    # Both passes over the blocks reuse the same shuffle files.
    docs_with_block = docs.select(
        pmod(xxhash64("doc_id"), blocks).alias("block"), "doc_id", "text"
    )
    by_block = docs_with_block.repartition(tasks, "block").groupBy("block")
    anchor_counts = by_block.applyInArrow(
        lambda block: _count_block_anchors(block, width, blocks),
        "ward bigint, block bigint, marks array<int>, counts array<int>, is_shared array<boolean>",
    )
    shared_anchors = (
        anchor_counts.repartition(tasks, "ward")
        .groupBy("ward")
        .applyInArrow(
            lambda shard: _find_shared_anchors(shard, lane_rows),
            "block bigint, anchors array<bigint>, lanes array<int>",
        )
    )
    return by_block.cogroup(
        shared_anchors.repartition(tasks, "block").groupBy("block")
    ).applyInArrow(
        lambda block, anchor_lookup: _select_segments_to_shuffle(
            block, anchor_lookup, width, blocks
        ),
        SEGMENT_SCHEMA,
    )
