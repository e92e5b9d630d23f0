"""Benchmark decontamination with a positional inverted index, using only DataFrame operations.

The index is a table of postings: term, document and position. A phrase search begins with the rarest term:
subtracting its offset in the phrase from its positions gives all candidate starts. These candidates are intersected
with the postings of the second rarest term, and the few that remain are verified against all other terms.
The long posting lists of common words are therefore only shuffled for documents that are very likely to match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wattsettle.llm.corpus import deduplicate_by_doc_id
from wattsettle.llm.expressions import (
    ascii_lower,
    bind,
    count_covered_positions,
    positions,
)
from wattsettle.operators.joins import join_lookup
from wattsettle.operators.skew import join_salted
from wattsettle.storage.scratch import Scratch, materialize

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
# The matched words of a phrase are tracked in a bitmask that must fit in one long.
_MAX_WIDTH = 62
# Positions are bucketed into segments in the join key, so a text that repeats one word avoids a Cartesian product.
_SEGMENT_LENGTH = 32
_POSTING_COLUMNS = ["doc_id", "position"]

# Sentinel term appended to every document. Its position equals the document's word count.
END_TOKEN = ""


def _extract_raw_words() -> Column:
    return regexp_extract_all(coalesce("text", lit("")), lit(_WORD_PATTERN), 0)


def build_postings(docs: DataFrame) -> DataFrame:
    """Index every word and ``END_TOKEN`` as (``term``, ``doc_id``, ``position``). Materialize before searching."""
    tokens = deduplicate_by_doc_id(docs.select("doc_id", "text")).select(
        "doc_id",
        posexplode(array_append(_extract_raw_words(), END_TOKEN)).alias(
            "position", "word"
        ),
    )
    return tokens.select(ascii_lower(col("word")).alias("term"), "doc_id", "position")


def _prune_postings(
    postings: DataFrame, phrases: DataFrame, scratch: Scratch
) -> DataFrame:
    """Keep only the postings needed to search for ``phrases``, whose term counts are a proxy for corpus skew."""
    terms = phrases.select(explode(array_append("terms", END_TOKEN)).alias("term"))
    term_counts = scratch.keep(
        terms.union(phrases.sparkSession.range(1).select(lit(END_TOKEN)))
        .groupBy("term")
        .count()
    )
    return join_salted(
        postings,
        term_counts.select("term"),
        ["term"],
        _POSTING_COLUMNS,
        "left_semi",
        counts=term_counts,
    )


def extract_benchmark_phrases(benchmark: DataFrame, width: int) -> DataFrame:
    """Return ``item_id``, ``phrase_id`` and ``terms`` per n-gram of ``width`` words. A shorter item is one phrase."""
    if not 1 <= width <= _MAX_WIDTH:
        raise ValueError(f"A phrase has 1 to {_MAX_WIDTH} words.")

    def build_ngrams(terms: Column) -> Column:
        length = least(size(terms), lit(width))
        return transform(
            positions(size(terms) - length + 1),
            lambda start: transform(
                positions(length), lambda offset: terms[start + offset]
            ),
        )

    all_terms = transform(_extract_raw_words(), ascii_lower)
    phrases = benchmark.select(
        "item_id", explode(bind(all_terms, build_ngrams)).alias("terms")
    )
    return phrases.where(size("terms") > 0).select(
        "item_id", xxhash64("terms").alias("phrase_id"), "terms"
    )


def _rank_terms_by_rarity(
    postings: DataFrame, phrases: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each phrase's terms with their posting ``count`` and ``rarity`` rank, where 1 is the rarest.

    Phrases containing a term that is absent from the corpus are dropped.
    """
    unique_phrases = phrases.select("phrase_id", "terms").distinct()
    terms = unique_phrases.select(
        "phrase_id",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    terms = scratch.keep(terms)
    term_counts = scratch.keep(terms.groupBy("term").count())
    corpus_counts = scratch.keep(
        join_lookup(
            postings.groupBy("term").count(),
            term_counts.select("term"),
            "term",
            "left_semi",
        )
    )
    phrase_window = Window.partitionBy("phrase_id")
    ranked = join_salted(
        terms, corpus_counts, ["term"], ["phrase_id"], counts=term_counts
    ).withColumns(
        {
            "rarity": row_number().over(phrase_window.orderBy("count", "offset")),
            "known": count("*").over(phrase_window),
        }
    )
    return scratch.keep(ranked.where("known = length").drop("known"))


def _get_term_postings(
    ranked_terms: DataFrame, postings: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the postings for terms from ``_rank_terms_by_rarity``. Even many phrases have few distinct terms."""
    terms = scratch.keep(ranked_terms.select("term", "count").distinct())
    return join_salted(
        postings,
        terms.select("term"),
        ["term"],
        _POSTING_COLUMNS,
        "left_semi",
        counts=terms,
    )


def _find_candidate_starts(rarest: DataFrame, postings: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``phrase_id`` and the candidate ``start`` for each occurrence of a phrase's rarest term."""
    counts = rarest.select("term", "count").distinct()
    matches = join_salted(postings, rarest, ["term"], _POSTING_COLUMNS, counts=counts)
    return matches.selectExpr("doc_id", "phrase_id", "position - offset AS start")


def _intersect_postings(
    expected_terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Match ``expected_terms`` to ``postings`` within ``slop`` of the positions implied by each candidate start.

    Returns the candidates with at least one match. ``shifted`` holds one bitmask per shift from ``-slop`` to ``slop``,
    with a bit set for each term found at its expected position plus that shift.
    """
    expected_pos = col("start") + col("offset")
    segments = sequence(
        floor((expected_pos - slop) / _SEGMENT_LENGTH),
        floor((expected_pos + slop) / _SEGMENT_LENGTH),
    )
    expected_terms = expected_terms.withColumn("stretch", explode(segments))
    postings = postings.withColumn("stretch", floor(col("position") / _SEGMENT_LENGTH))
    shift = col("position") - expected_pos
    bit = expr("shiftleft(1L, offset)")
    matches = expected_terms.join(postings, ["doc_id", "term", "stretch"]).where(
        F.abs(shift) <= slop
    )
    masks = [
        bit_or(when(shift == delta, bit).otherwise(0))
        for delta in range(-slop, slop + 1)
    ]
    return matches.groupBy("doc_id", "phrase_id", "start", "length").agg(
        array(*masks).alias("shifted")
    )


def _find_ordered_matches(candidates: DataFrame, slop: int) -> DataFrame:
    """Find the starts of in-order matches near each candidate, with the minimum number of inserted words (``gaps``).

    The matched prefix is the run of lowest set bits in a mask. Each gap continues the run in the next shift's mask.
    """
    starts = candidates.withColumn("first", explode(lit(list(range(slop + 1))))).where(
        "shifted[first] & 1 = 1"
    )
    prefix_masks = f"""transform(sequence(1, {slop + 1}), masks -> aggregate(
        slice(shifted, first + 1, masks), 0L, (run, mask) -> (run | mask) & ~((run | mask) + 1)))"""
    gaps = f"int(array_position({prefix_masks}, shiftleft(1L, length) - 1)) - 1 AS gaps"
    matches = starts.selectExpr(
        "doc_id", "phrase_id", f"start + first - {slop} AS start", "length", gaps
    )
    return matches.where("gaps >= 0").distinct()


def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find every occurrence of ``phrases`` in materialized ``postings``.

    Returns ``doc_id``, ``phrase_id``, ``start``, ``end`` and ``exact``. The phrase's words must occur in order, with at
    most ``slop`` inserted words in total; an exact match has none. Each ``start`` has one row, with the earliest
    exclusive ``end``. Both are zero-based word positions.
    """
    if slop < 0:
        raise ValueError("The slop cannot be negative.")
    match_keys = ["doc_id", "phrase_id", "start"]
    with Scratch(postings.sparkSession) as scratch:
        ranked_terms = _rank_terms_by_rarity(postings, phrases, scratch)
        rarest, second_rarest = (
            scratch.keep(ranked_terms.where(f"rarity = least({rank}, length)"))
            for rank in (1, 2)
        )
        rare_postings = scratch.keep(
            _get_term_postings(ranked_terms.where("rarity <= 2"), postings, scratch)
        )
        expected_terms = join_salted(
            _find_candidate_starts(rarest, rare_postings),
            second_rarest,
            ["phrase_id"],
            match_keys,
            counts=rarest,
        )
        candidates = scratch.keep(
            _intersect_postings(expected_terms, rare_postings, slop).select(*match_keys)
        )
        candidate_postings = join_lookup(
            postings,
            scratch.keep(candidates.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        expected_terms = join_salted(
            candidates, ranked_terms.drop("count", "rarity"), ["phrase_id"], match_keys
        )
        matches = _find_ordered_matches(
            _intersect_postings(expected_terms, candidate_postings, slop), slop
        )
        return materialize(
            matches.selectExpr(
                *match_keys, "start + length + gaps AS end", "gaps = 0 AS exact"
            )
        )


def _aggregate_matches_by_document(matches: DataFrame, phrases: DataFrame) -> DataFrame:
    spans = matches.where("exact").select(
        "doc_id", struct("start", "end").alias("span")
    )
    matched_phrases = matches.select("doc_id", "phrase_id", "exact").distinct()
    items = join_salted(
        matched_phrases,
        phrases.select("phrase_id", "item_id"),
        ["phrase_id"],
        ["doc_id"],
    )
    return (
        spans.unionByName(items, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("span")).alias("hit_spans"),
            sort_array(collect_set(when(col("exact"), col("item_id")))).alias(
                "item_ids"
            ),
            sort_array(collect_set("item_id")).alias("near_item_ids"),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    slop: int = 2,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Report each document's overlap with the ``benchmark`` (item_id, text) and the items it matches.

    Matching ignores ASCII case and punctuation. ``hit_spans`` are the exact matches of the phrases from
    ``extract_benchmark_phrases``. They cover ``n_hit`` of the ``n_words``, and ``item_ids`` lists their source items.
    A document with hits is ``contaminated`` if they cover at least ``min_hit_percent`` of it. ``near_item_ids`` also
    includes items that match with up to ``slop`` inserted words; these are for review and do not count as hits.

    Null and empty texts have no words in either input. An item with a null id produces hits but is not listed,
    and duplicate items count once. Documents with a null id are dropped, and the rest are deduplicated by id
    (``deduplicate_by_doc_id``). Texts are never truncated. Extra columns are ignored regardless of their
    names. An empty benchmark flags no documents.
    """
    with Scratch(docs.sparkSession) as scratch:
        phrases = scratch.keep(extract_benchmark_phrases(benchmark, width).distinct())
        postings = scratch.keep(_prune_postings(build_postings(docs), phrases, scratch))
        doc_matches = materialize(
            _aggregate_matches_by_document(
                find_phrases(postings, phrases, slop), phrases
            )
        )
        doc_lengths = materialize(
            postings.where(col("term") == END_TOKEN).selectExpr(
                "doc_id", "bigint(position) AS n_words"
            )
        )
    non_null_arrays = {
        name: coalesce(name, array())
        for name in ("hit_spans", "item_ids", "near_item_ids")
    }
    report = join_lookup(doc_lengths, doc_matches, "doc_id", "left").withColumns(
        non_null_arrays
    )
    report = report.withColumn("n_hit", count_covered_positions(col("hit_spans")))
    return report.withColumn(
        "contaminated",
        expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent:d} * n_words"),
    )
