"""Fuzzy matching by edit distance, without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein

from wattsettle.operators.relational import extend, project, summarize


def _with_segment_hash(
    rows: DataFrame, text_col: str, num_segments: int, shift: str
) -> DataFrame:
    start, end = (
        f"({index}) * _length div {num_segments}"
        for index in ("_piece_no", "_piece_no + 1")
    )
    return extend(
        rows,
        _piece=f"xxhash64(_length, _piece_no, substr({text_col}, {start} + {shift} + 1, {end} - {start}))",
    )


def find_nearest_texts(
    texts: DataFrame, known_texts: DataFrame, key: Sequence[str], max_distance: int
) -> DataFrame:
    """Match each ``text`` to the nearest ``known_text`` and its ``value``, per ``key`` and within ``max_distance``.

    Ties are broken by the smallest known text, then the smallest value. If there is no match, ``known_text``,
    ``value`` and ``distance`` are null.

    Each known text is split into ``max_distance + 1`` segments, so any text within the threshold contains at least
    one segment unchanged, at one of a few offsets. Only pairs that share such a segment are compared, with no
    false negatives (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    num_segments = max_distance + 1
    offsets = range(-max_distance, max_distance + 1)
    probe_structs = ", ".join(
        f"struct({length_diff}, {segment_idx}, {shift})"
        for length_diff in offsets
        for segment_idx in range(num_segments)
        for shift in offsets
        if abs(shift) <= segment_idx
        and abs(length_diff - shift) <= max_distance - segment_idx
    )
    probes = texts.selectExpr(
        *key, "text", f"inline(array({probe_structs})) AS (_surplus, _piece_no, _shift)"
    )
    probes = _with_segment_hash(
        extend(probes, _length="length(text) - _surplus"),
        "text",
        num_segments,
        "_shift",
    )
    segments = extend(
        known_texts,
        _length="length(known_text)",
        _piece_no=f"explode(sequence(0, {max_distance}))",
    )
    index = project(
        _with_segment_hash(segments, "known_text", num_segments, "0"),
        *key,
        "_piece",
        "known_text",
        "value",
    )
    candidates = probes.join(index, [*key, "_piece"], "left")
    scored = extend(
        candidates, distance=levenshtein("text", "known_text", max_distance)
    )
    nearest_expr = (
        "min(struct(distance, known_text, value)) FILTER (WHERE distance >= 0)"
    )
    best_matches = summarize(scored, *key, "text", best=nearest_expr)
    return best_matches.select(
        *key, "text", "best.known_text", "best.value", "best.distance"
    )
