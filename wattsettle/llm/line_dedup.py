"""Line deduplication: keep only the first occurrence of each window of consecutive lines in the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wattsettle.llm.corpus import deduplicate_by_doc_id
from wattsettle.llm.expressions import bind, positions
from wattsettle.operators.joins import join_lookup
from wattsettle.operators.skew import join_salted
from wattsettle.storage.scratch import Scratch, materialize

_WHITESPACE = " \t\x0b\x0c\r"


def _hash_line_windows(lines: Column, window_size: int) -> Column:
    """Return a 128-bit hash and the line span for each sliding window of ``window_size`` non-blank lines."""

    def hash_windows(non_blank_lines: Column) -> Column:
        def hash_window_at(index: Column) -> Column:
            texts = [
                non_blank_lines[index + offset]["text"] for offset in range(window_size)
            ]
            return struct(
                xxhash64(*texts).alias("hash_a"),
                xxhash64(lit(1), *texts).alias("hash_b"),
                non_blank_lines[index]["number"].alias("start"),
                (non_blank_lines[index + window_size - 1]["number"] + 1).alias("end"),
            )

        return transform(
            positions(size(non_blank_lines) - window_size + 1), hash_window_at
        )

    numbered_lines = transform(
        lines,
        lambda line, i: struct(
            btrim(line, lit(_WHITESPACE)).alias("text"), i.alias("number")
        ),
    )
    return bind(F.filter(numbered_lines, lambda line: line["text"] != ""), hash_windows)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted and contain no nested spans."""
    start_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > get(spans, i - 1)["end"])
    )
    end_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["end"] < get(spans, i + 1)["start"], lit(True)),
    )
    return zip_with(
        start_spans,
        end_spans,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _find_duplicate_spans(docs_df: DataFrame, window_size: int) -> DataFrame:
    """Return ``removed_spans`` for each document with duplicate windows. Only hashes and positions are shuffled."""
    hash_cols = ["hash_a", "hash_b"]
    position = struct("doc_id", "start")
    with Scratch(docs_df.sparkSession) as scratch:
        windows_df = scratch.keep(
            docs_df.select(
                "doc_id", inline(_hash_line_windows(split("text", "\n"), window_size))
            )
        )
        hash_counts_df = windows_df.groupBy(*hash_cols).agg(
            F.min(position).alias("first"), count("*").alias("count")
        )
        repeated_hashes_df = scratch.keep(hash_counts_df.where("count > 1"))
        occurrences_df = join_salted(
            windows_df,
            repeated_hashes_df.drop("count"),
            hash_cols,
            ["doc_id", "start"],
            counts=repeated_hashes_df,
        )
        duplicates_df = occurrences_df.where(position != col("first"))
        spans_df = duplicates_df.groupBy("doc_id").agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans")
        )
        return materialize(
            spans_df.select(
                "doc_id", bind(col("spans"), _merge_spans).alias("removed_spans")
            )
        )


def remove_repeated_lines(
    docs_df: DataFrame, window_size: int = 3, carried: tuple[str, ...] = ()
) -> DataFrame:
    """Remove from each document's ``text`` the lines of any window that occurs earlier in the corpus.

    A window is ``window_size`` consecutive lines, compared after trimming whitespace and skipping blank lines.
    Earlier means a smaller ``doc_id``, or an earlier line of the same document. The result has doc_id, the
    ``carried`` passthrough columns, text, n_lines, n_removed_lines and ``removed_spans``: the merged ranges of
    removed lines, 0-based and end-exclusive. Blank lines inside a range are removed too.

    A null text stays null and has zero lines. A text shorter than one window is unchanged, while a later
    duplicate of a longer text becomes empty. Rows with a null id are dropped, and the rest are deduplicated by id
    (``deduplicate_by_doc_id``). Texts are never truncated. Extra columns are ignored regardless of name. Empty
    input returns an empty result.
    """
    if window_size < 1:
        raise ValueError("A window has at least one line.")
    docs_df = deduplicate_by_doc_id(docs_df.select("doc_id", "text", *carried))
    docs_with_spans_df = join_lookup(
        docs_df, _find_duplicate_spans(docs_df, window_size), "doc_id", "left"
    )
    spans = coalesce("removed_spans", array())
    removed_indices = flatten(
        transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
    )

    def join_remaining_lines(lines: Column) -> Column:
        return array_join(
            transform(
                array_except(positions(size(lines)), removed_indices),
                lambda i: lines[i],
            ),
            "\n",
        )

    lines = split("text", "\n")
    return docs_with_spans_df.select(
        "doc_id",
        *carried,
        when(isnull("removed_spans"), col("text"))
        .otherwise(bind(lines, join_remaining_lines))
        .alias("text"),
        coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
        size(removed_indices).cast("long").alias("n_removed_lines"),
        spans.alias("removed_spans"),
    )


def get_original_texts(docs_df: DataFrame, originals_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the original ``text`` of documents that retain only some of their original lines."""

    def hash_lines(df: DataFrame, output_col: str) -> DataFrame:
        line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
        return df.select("doc_id", line_hashes.alias(output_col))

    originals_df = deduplicate_by_doc_id(originals_df.select("doc_id", "text"))
    joined_df = hash_lines(docs_df, "now").join(
        hash_lines(originals_df, "before"), "doc_id"
    )
    shortened_df = joined_df.where(
        "array_size(now) < array_size(before) AND array_size(array_except(now, before)) = 0"
    )
    return join_lookup(
        originals_df, materialize(shortened_df.select("doc_id")), "doc_id", "left_semi"
    )
