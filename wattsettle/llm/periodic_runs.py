"""Detect and collapse periodic runs: consecutively repeated word sequences, as in spam and looping generated text.

Runs never span documents, so processing is map-only and needs no shuffle.
"""

import re
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattsettle.llm.batches import (
    TokenizedBatch,
    to_list_array,
    map_texts,
    lengths_to_offsets,
)
from wattsettle.llm.maximal_pairs import find_periodic_runs

_WHITESPACE = " \t\n\v\f\r"
_WORD_WITH_LEADING_WHITESPACE = re.compile(f"[{_WHITESPACE}]*[^{_WHITESPACE}]+")
_RESULT_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, n_dropped bigint, text string"


def _filter_words(text: str, keep_mask: np.ndarray) -> str:
    stripped = text.rstrip(_WHITESPACE)
    return (
        "".join(
            compress(
                _WORD_WITH_LEADING_WHITESPACE.findall(stripped), keep_mask.tolist()
            )
        )
        + text[len(stripped) :]
    )


def collapse_periodic_runs(
    docs: DataFrame,
    min_words: int = 6,
    min_repeats: int = 4,
    passthrough_cols: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``passthrough_cols``, ``n_words``, ``runs`` and ``text`` with runs collapsed to one period.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal periodic sequence of at least
    ``min_words`` words whose ``length`` is at least ``min_repeats`` times its smallest ``period``. Runs may overlap or
    nest, and are sorted by ``start``, then period. Words past the first period of any run are removed along with their
    leading whitespace and counted in ``n_dropped``; the rest of the text is unchanged.

    Null text is treated as empty and has no runs. Ids are passed through, so rows with null ids and duplicate rows are
    preserved. Text is never truncated, and processing uses about 300 bytes of memory per word. Extra columns are
    ignored, regardless of name. Empty input produces empty output.
    """
    if min_repeats < 2:
        raise ValueError("A run has its period at least twice.")

    def collapse_batch(texts: pa.Array) -> list:
        words = TokenizedBatch.between_blanks(texts)
        doc_indices, starts, lengths, periods = find_periodic_runs(
            words, min_words, min_repeats
        )
        runs = pa.StructArray.from_arrays(
            [starts, lengths, periods], ["start", "length", "period"]
        )
        run_offsets = words.offsets[doc_indices] + starts
        mask_size = len(words.codes) + 1
        keep_mask = (
            np.cumsum(
                np.bincount(run_offsets + periods, None, mask_size)
                - np.bincount(run_offsets + lengths, None, mask_size)
            )
            == 0
        )
        n_dropped = np.diff(lengths_to_offsets(~keep_mask)[words.offsets])
        replacements = [
            _filter_words(
                texts[row].as_py(),
                keep_mask[words.offsets[row] : words.offsets[row + 1]],
            )
            for row in np.flatnonzero(n_dropped)
        ]
        collapsed = pc.replace_with_mask(
            texts, pa.array(n_dropped > 0), pa.array(replacements, texts.type)
        )
        return [
            words.lengths,
            to_list_array(
                np.searchsorted(doc_indices, np.arange(len(texts) + 1)), runs
            ),
            n_dropped,
            collapsed,
        ]

    return map_texts(docs, collapse_batch, _RESULT_SCHEMA, passthrough_cols)
