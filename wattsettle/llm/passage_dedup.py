"""Passage deduplication: remove text that occurs in an earlier document, using a corpus-wide suffix array.

Spark partitions suffixes into buckets by prefix (``anchors``), and each task sorts its own partition. The partition's
longest-previous-factor array (``previous_factors``) identifies suffixes with a long enough match in an earlier
document. For salted buckets, suffixes with no match within their salt are compared in a second pass, which receives
one copy of each distinct suffix per salt. Exact duplicate documents are handled up front and never sorted.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    lag,
    lead,
    length,
    lit,
    sort_array,
    when,
    xxhash64,
)

from wattsettle.concurrency import get_task_count
from wattsettle.llm.anchors import find_shared_segments
from wattsettle.llm.batches import limit_batch_bytes, unpack_byte_array, concat_ranges
from wattsettle.llm.corpus import deduplicate_by_doc_id
from wattsettle.llm.previous_factors import longest_previous_factors
from wattsettle.operators.joins import join_lookup
from wattsettle.operators.relational import project, union_by_name
from wattsettle.operators.skew import join_salted
from wattsettle.storage.scratch import Scratch, materialize

# Bytes of text segmented at a time, and the segment count above which a bucket is salted.
BLOCK_BYTES = 4 << 20
ROWS_PER_SALT = 2048

_TASK_BYTES = 32 << 20
_SORTED_BYTES = 128 << 10
_SPAN = ("doc_id", "start", "end")


def _find_exact_duplicate_spans(digests: DataFrame, scratch: Scratch) -> DataFrame:
    """Return a full-text span for each document that is byte-identical to an earlier one."""
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("count")
    )
    duplicate_groups = scratch.keep(groups.where("count > 1"))
    members = join_salted(
        digests,
        duplicate_groups.drop("count"),
        ["digest"],
        ["doc_id"],
        counts=duplicate_groups,
    )
    return scratch.keep(
        members.where("doc_id > first").selectExpr(
            "doc_id", "0 AS start", "size AS end"
        )
    )


def _match_segments(
    segments: pa.Table, n_processed: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans with an earlier match, then unresolved suffixes, for all but the first ``n_processed`` segments."""
    offsets, data = unpack_byte_array(segments["text"].combine_chunks())
    suffix_counts = np.diff(offsets) - width + 1
    segment_indices = np.repeat(np.arange(len(segments)), suffix_counts)
    positions = concat_ranges(offsets[:-1], suffix_counts)
    doc_ids = segments["doc_id"].to_numpy()[segment_indices]
    starts = concat_ranges(segments["start"].to_numpy(), suffix_counts).astype(np.int32)
    suffixes = sliding_window_view(data, width)[positions]
    match_lengths = longest_previous_factors(suffixes, doc_ids, width).astype(np.int32)

    matched = np.flatnonzero((match_lengths > 0) & (segment_indices >= n_processed))
    boundaries = np.flatnonzero(np.diff(positions[matched], prepend=-2, append=-2) != 1)
    first_idx = matched[boundaries[:-1]]
    last_idx = matched[boundaries[1:] - 1]
    spans = [
        doc_ids[first_idx],
        starts[first_idx],
        starts[last_idx] + match_lengths[last_idx],
        pa.nulls(len(first_idx), pa.binary()),
    ]
    yield pa.record_batch(spans, [*_SPAN, "text"])

    unresolved = np.flatnonzero(
        (match_lengths == 0)
        & (segment_indices >= n_processed)
        & segments["is_split"].to_numpy()[segment_indices]
    )
    if len(unresolved):
        texts = pa.array(
            [suffix.tobytes() for suffix in suffixes[unresolved]], pa.binary()
        )
        yield pa.record_batch(
            [
                doc_ids[unresolved],
                starts[unresolved],
                pa.nulls(len(unresolved), pa.int32()),
                texts,
            ],
            [*_SPAN, "text"],
        )


def _find_earlier_matches(
    segments: DataFrame, width: int, n_partitions: int
) -> DataFrame:
    """Find spans that match an earlier document. Rows with ``text`` set and a null ``end`` are unresolved suffixes."""

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in limit_batch_bytes(batches, _SORTED_BYTES):
            table = pa.Table.from_batches([*carryover, batch])
            yield from _match_segments(table, len(table) - len(batch), width)
            # The last bucket may continue in the next batch, so carry over the first occurrence of each of its texts.
            last_bucket = table.filter(pc.equal(table["bucket"], batch["bucket"][-1]))
            carryover = last_bucket.take(
                pc.index_in(
                    last_bucket["text"].unique(), last_bucket["text"].combine_chunks()
                )
            ).to_batches()

    sorted_segments = segments.repartition(n_partitions, "bucket").sortWithinPartitions(
        "bucket", "doc_id"
    )
    return sorted_segments.mapInArrow(
        match_partition, "doc_id bigint, start int, end int, text binary"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into ``removed_spans``. Assumes ends increase with starts."""
    window = Window.partitionBy("doc_id").orderBy("start")
    boundaries = spans.select(
        "doc_id",
        when(lag("end").over(window) >= col("start"), None)
        .otherwise(col("start"))
        .alias("start"),
        when(lead("start").over(window) <= col("end"), None)
        .otherwise(col("end"))
        .alias("end"),
    )
    boundaries_by_doc = boundaries.groupBy("doc_id").agg(
        *[sort_array(collect_list(name)).alias(name) for name in ("start", "end")]
    )
    return boundaries_by_doc.select(
        "doc_id", arrays_zip("start", "end").alias("removed_spans")
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text)]
        return b"".join(
            text[start:end] for start, end in zip(starts, ends, strict=True)
        )

    for batch in limit_batch_bytes(batches):
        cleaned_texts = map(
            strip_spans, batch["text"].to_pylist(), batch["removed_spans"].to_pylist()
        )
        yield batch.set_column(
            batch.schema.get_field_index("text"),
            "text",
            pa.array(cleaned_texts, pa.binary()),
        )


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    lane_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns doc_id, ``n_bytes``, ``n_removed``, the merged ``removed_spans`` (byte offsets, end exclusive), the
    remaining ``kept_bytes``, and their decoded ``text``, with U+FFFD where a removal split a character. Substrings are
    compared bytewise, never span documents, and are matched against the original input. Repeats within a document are
    kept unless they also occur in an earlier document. ``block_bytes`` and ``lane_rows`` do not affect results.

    Null text is treated as empty, and text shorter than ``min_bytes`` is always kept. Among identical texts, the
    smallest id is the original. Rows with a null id are dropped, and rows with the same id are deduplicated
    (``deduplicate_by_doc_id``). Text is never truncated. Extra columns are ignored, regardless of name.
    Empty input produces empty output.
    """
    if min_bytes < 8:
        raise ValueError("A passage has at least 8 bytes.")
    docs = deduplicate_by_doc_id(docs.select(col("doc_id").cast("long"), "text"))
    texts = docs.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("text")
    )
    eligible_texts = texts.where(length("text") >= min_bytes)
    with Scratch(docs.sparkSession) as scratch:
        digests = scratch.keep(
            project(
                eligible_texts,
                "doc_id",
                size="length(text)",
                digest="unhex(sha2(text, 256))",
            )
        )
        duplicate_spans = _find_exact_duplicate_spans(digests, scratch)
        total_bytes = digests.agg(F.sum("size")).first()[0] or 1
        n_partitions = max(
            get_task_count(docs.sparkSession), math.ceil(total_bytes / _TASK_BYTES)
        )
        unique_texts = join_lookup(
            eligible_texts, duplicate_spans.select("doc_id"), "doc_id", "left_anti"
        )
        segments = find_shared_segments(
            unique_texts,
            min_bytes,
            n_partitions,
            math.ceil(total_bytes / block_bytes),
            lane_rows,
        )
        first_pass = scratch.keep(
            _find_earlier_matches(segments, min_bytes, n_partitions)
        )
        span_dfs = [duplicate_spans, first_pass.where("text IS NULL")]
        unresolved = first_pass.where("text IS NOT NULL").drop("end")
        if not unresolved.isEmpty():
            rebucketed = unresolved.withColumns(
                {"bucket": xxhash64("text"), "is_split": lit(False)}
            )
            span_dfs.append(_find_earlier_matches(rebucketed, min_bytes, n_partitions))
        removed_spans = materialize(
            _merge_spans(union_by_name(df.select(*_SPAN) for df in span_dfs))
        )
    texts_with_spans = join_lookup(texts, removed_spans, "doc_id", "left").selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_bytes",
        "coalesce(removed_spans, array()) AS removed_spans",
        "text",
    )
    return texts_with_spans.mapInArrow(
        _remove_spans, texts_with_spans.schema
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(text) AS n_removed",
        "removed_spans",
        "text AS kept_bytes",
        "make_valid_utf8(string(text)) AS text",
    )
