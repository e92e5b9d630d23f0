"""Top-k BM25 document retrieval in exact integer arithmetic.

The index is partitioned by document, so a common term has a short posting list in every shard instead of becoming a
hot key. Queries are processed in blocks of bounded size. For each block, Spark counts the query terms in every
document, aggregates corpus statistics, searches each task's shards (``range_max``), and merges the per-task top k.

Tasks run in waves of increasing size. Each wave uses the k-th best results so far as pruning thresholds, so the
larger the corpus, the more of each shard is skipped, and a wave emits only a small multiple of k documents per query.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from wattsettle.llm.batches import (
    TokenizedBatch,
    to_list_array,
    unpack_byte_array,
    split_offsets_by_size,
    unpack_list_array,
    map_texts,
    sanitize_texts_for_python,
)
from wattsettle.llm.corpus import deduplicate_by_doc_id
from wattsettle.llm.range_max import SHARD_DOCUMENTS, TopKResults, QueryBatch, Shard
from wattsettle.operators.ordered import with_sum_before
from wattsettle.operators.relational import union_by_name
from wattsettle.storage.scratch import Scratch, materialize

# Bytes of query text searched per block. This bounds the data sent to each task.
BLOCK_BYTES = 4 << 20

_SHARD_POSTINGS = 1 << 20
_QUERY_TERMS_PER_BATCH = 2048
# Target work per task (documents times query terms), sized to take a few seconds.
_WORK_PER_TASK = 1 << 26
_WAVE_GROWTH = 8
# Lowercases A-Z, maps non-alphanumeric ASCII to a space, and leaves all other bytes unchanged.
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    re.sub(rb"[^a-z0-9\x80-\xff]", b" ", bytes(range(256)).lower()), np.uint8
)


def _tokenize(texts: pa.Array) -> TokenizedBatch:
    offsets, data = unpack_byte_array(texts)
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(
        _BYTE_NORMALIZATION_TABLE[data]
    )
    return TokenizedBatch.between_blanks(
        pa.StringArray.from_buffers(len(texts), *buffers)
    )


@dataclass(frozen=True)
class _CorpusStats:
    """The number of ``documents`` with at least one term, their total token count (``terms``), and BM25's k1 and b."""

    documents: int
    terms: int
    k1_tenths: int
    b_percent: int

    def weight(self, doc_frequency: int) -> int:
        """Return the inverse document frequency (IDF), in thousandths, for a term's document frequency."""
        return math.floor(
            1000 * math.log((2 * self.documents + 2) / (2 * doc_frequency + 1))
        )

    def saturation(self, doc_length: int) -> int:
        """Return the term frequency, in thousandths, that gives half the maximum impact at this document length."""
        return self.k1_tenths * (
            100
            - self.b_percent
            + self.b_percent * doc_length * self.documents // self.terms
        )

    def shard(self, counted: pa.RecordBatch) -> Shard:
        """Build a shard of posting lists from ``_count_terms`` rows, with impact scores in millionths."""
        counted = counted.sort_by("doc_id")
        (offsets, term_ids), counts = unpack_list_array(
            counted["terms"]
        ), unpack_list_array(counted["counts"])[1].astype(np.int64)
        doc_indices = np.repeat(np.arange(len(counted)), np.diff(offsets))
        saturations = np.array(
            [
                self.saturation(doc_length)
                for doc_length in counted["length"].to_pylist()
            ]
        )
        return Shard(
            counted["doc_id"].to_numpy(),
            term_ids,
            doc_indices,
            10**9 * counts // (1000 * counts + saturations[doc_indices]),
        )


def _iter_query_blocks(
    queries_df: DataFrame, block_bytes: int, scratch: Scratch
) -> Iterator[pa.Table]:
    """Yield the queries (``item_id``, ``text``) in blocks of about ``block_bytes``."""
    deduplicated_df = (
        sanitize_texts_for_python(queries_df, "item_id")
        .groupBy("item_id")
        .agg(F.max("text").alias("text"))
    )
    indexed_df = scratch.keep(
        deduplicated_df.withColumn("place", monotonically_increasing_id())
    )
    # Add a fixed per-row overhead, since even an empty query uses memory.
    row_bytes = octet_length("text").cast("long") + 32
    if (indexed_df.agg(F.sum(row_bytes)).first()[0] or 0) <= block_bytes:
        yield indexed_df.toArrow()
        return
    cumulative_df = with_sum_before(
        indexed_df.withColumn("all", lit(0)), ["all"], "place", row_bytes, "before"
    )
    blocks_df = scratch.keep(
        cumulative_df.withColumn("block", expr(f"before div {block_bytes:d}"))
    )
    for (block_id,) in blocks_df.select("block").distinct().collect():
        yield blocks_df.where(col("block") == block_id).toArrow()


def _count_terms(docs_df: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's ``length`` in tokens, the vocabulary ``terms`` it contains, and their ``counts``."""

    def count_batch_terms(texts: pa.Array) -> list:
        tokens = _tokenize(texts)
        offsets, term_ids, counts = tokens.counted(
            pc.index_in(tokens.vocabulary, vocabulary).fill_null(-1).to_numpy()
        )
        return [
            tokens.lengths,
            *[
                to_list_array(offsets, values.astype(np.int32))
                for values in (term_ids, counts)
            ],
        ]

    return map_texts(
        docs_df, count_batch_terms, "length bigint, terms array<int>, counts array<int>"
    )


def _build_shards(
    batches: Iterable[pa.RecordBatch], corpus: _CorpusStats
) -> Iterator[Shard]:
    for batch in batches:
        for offset in range(0, len(batch), SHARD_DOCUMENTS):
            chunk = batch.slice(offset, SHARD_DOCUMENTS)
            for start, end in pairwise(
                split_offsets_by_size(
                    pc.list_value_length(chunk["terms"]).to_numpy(), _SHARD_POSTINGS
                )
            ):
                yield corpus.shard(chunk[start:end])


def _waves(counted: DataFrame, tasks: int) -> Iterator[DataFrame]:
    """Hash-partition documents by id into at least ``tasks`` tasks and yield them in waves, starting at one per core."""
    start = 0
    end = counted.sparkSession.sparkContext.defaultParallelism
    tasks = max(math.ceil(tasks / end), 1) * end
    while start < tasks:
        is_in_wave = pmod(xxhash64("doc_id"), tasks).between(start, end - 1)
        yield counted.where(is_in_wave).repartition(end - start, "doc_id")
        start, end = end, min(end * _WAVE_GROWTH, tasks)


def _search_block(
    counted: DataFrame,
    corpus: _CorpusStats,
    query_block: pa.Table,
    query_tokens: TokenizedBatch,
    k: int,
    id_type: str,
    scratch: Scratch,
) -> DataFrame:
    """Return the top ``k`` documents and their ``rank`` for each query in a block."""
    doc_frequencies = (
        counted.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    idf_weights = np.zeros(len(query_tokens.vocabulary), np.int64)
    idf_weights[doc_frequencies["term"].to_numpy()] = [
        corpus.weight(count) for count in doc_frequencies["count"].to_pylist()
    ]
    offsets, term_ids, term_counts = query_tokens.counted()
    has_terms = np.diff(offsets) > 0
    queries = QueryBatch(
        np.unique(offsets), term_ids, term_counts * idf_weights[term_ids]
    )
    item_ids = query_block["item_id"].combine_chunks().filter(has_terms)

    def search_partition(
        thresholds: list[np.ndarray], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # The task's top k carries over between shards, so later shards can prune more intervals without scoring them.
        top_k = TopKResults(len(item_ids), k)
        previous_cutoffs = TopKResults(len(item_ids), 1)
        for results in (top_k, previous_cutoffs):
            results.set_bars(*thresholds)
        for shard in _build_shards(batches, corpus):
            for start, end in pairwise(
                split_offsets_by_size(np.diff(queries.offsets), _QUERY_TERMS_PER_BATCH)
            ):
                shard.search(queries, np.arange(start, end), top_k)
        is_new = previous_cutoffs.would_admit(
            np.arange(len(item_ids))[:, None], top_k.scores, top_k.doc_ids
        )
        query_indices = np.nonzero(is_new)[0]
        columns = [
            query_indices,
            item_ids.take(query_indices),
            top_k.doc_ids[is_new],
            top_k.scores[is_new],
        ]
        yield pa.record_batch(columns, ["query", "item_id", "doc_id", "score"])

    schema = f"query bigint, item_id {id_type}, doc_id bigint, score bigint"
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "doc_id")
    )
    top_k_df, thresholds = None, [np.zeros(0, np.int64)] * 3
    for wave_df in _waves(
        counted.where("size(terms) > 0"),
        corpus.documents * len(term_ids) // _WORK_PER_TASK,
    ):
        if top_k_df is not None:
            kth_results = (
                top_k_df.where(col("rank") == k)
                .select("query", "score", "doc_id")
                .toArrow()
            )
            thresholds = [column.to_numpy() for column in kth_results.columns]
        hits_df = wave_df.mapInArrow(partial(search_partition, thresholds), schema)
        candidates_df = (
            hits_df if top_k_df is None else union_by_name([hits_df, top_k_df])
        )
        top_k_df = scratch.keep(
            candidates_df.withColumn("rank", rank).where(col("rank") <= k)
        )
    return top_k_df.select("item_id", "rank", "doc_id", "score")


def rank_documents(
    docs_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    k1_tenths: int = 8,
    b_percent: int = 75,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents for each query (item_id, text) as item_id, 1-based ``rank``, doc_id, ``score``.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The score is BM25 in
    billionths with k1 = ``k1_tenths`` / 10 and b = ``b_percent`` / 100; each term is weighted by its frequency in the
    query. Only positive scores are returned, so a query may get fewer rows or none. Ties are broken by doc_id.

    Null and empty documents and queries have no terms, and such documents are excluded from the corpus statistics.
    Texts are never truncated. Documents with a null id are dropped, and the rest are deduplicated by id
    (``deduplicate_by_doc_id``). Queries are deduplicated by id, including null, keeping the maximum text. Extra
    columns are ignored regardless of name. If either input is empty, the result is empty.
    """
    if k < 1 or k1_tenths < 1 or not 0 <= b_percent < 100:
        raise ValueError(
            "Both k and k1 must be positive, and b at least 0 and below 100 percent."
        )
    docs_df = deduplicate_by_doc_id(docs_df.select(col("doc_id").cast("long"), "text"))
    id_type = queries_df.schema["item_id"].dataType.simpleString()
    with Scratch(docs_df.sparkSession) as scratch:
        block_results = []
        for query_block in _iter_query_blocks(queries_df, block_bytes, scratch):
            query_tokens = _tokenize(query_block["text"].combine_chunks())
            term_counts_df = scratch.keep(
                _count_terms(docs_df, query_tokens.vocabulary)
            )
            corpus_stats = _CorpusStats(
                *term_counts_df.selectExpr(
                    "count_if(length > 0)", "sum(length)"
                ).first(),
                k1_tenths,
                b_percent,
            )
            block_results.append(
                _search_block(
                    term_counts_df,
                    corpus_stats,
                    query_block,
                    query_tokens,
                    k,
                    id_type,
                    scratch,
                )
            )
        return materialize(union_by_name(block_results))
