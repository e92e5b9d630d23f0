"""Personal data found by weak supervision, without any hand-labelled span.

Pattern, gazetteer and context labelers vote on candidate spans. Expectation-maximisation estimates from their
agreement over the whole corpus how reliable each is (Dawid and Skene, 1979), and with that how likely each span
is to be personal. A logistic classifier is trained on those probabilities and makes the final decision, as in data
programming (Ratner et al., 2016). Votes and traits have few combinations, so only their counts leave the executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from wattsettle.llm.batches import map_texts
from wattsettle.llm.logistic import fit_logistic, sigmoid
from wattsettle.llm.pii_candidates import (
    PII_KINDS,
    LABELERS,
    Candidate,
    find_candidates,
    is_certain,
    extract_span_features,
)

# Until the corpus shows otherwise a labeler is taken to be this reliable, as firmly as by so many votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20
# A labeler is written to be better than chance; without that bound the two classes could swap names.
_RELIABILITY_RANGE = (0.55, 0.99)
# However often a labeler is outvoted elsewhere, it is taken to be right at least this often where none opposes it.
_UNOPPOSED_PRECISION = 0.6
_SPANS_SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint, certain: boolean, probability: double>>"


def _find_candidates_by_text(texts: pa.Array) -> list[list[Candidate]]:
    """Only the texts that have a kind's trigger become Python strings and meet its full pattern."""
    found = [[] for _ in range(len(texts))]
    for name, kind in PII_KINDS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, kind.trigger)
        ).to_pylist():
            found[row] += find_candidates(texts[row].as_py(), name)
    return found


def _build_feature_vector(span: Candidate) -> list[int]:
    """The labelers' votes, followed by the span's traits."""
    return [*(labeler(span) for labeler in LABELERS), *extract_span_features(span)]


def _logit(probability: float | np.ndarray) -> float | np.ndarray:
    return np.log(probability / (1 - probability))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, known_positive: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """How often each labeler is right when it votes, and the probability that each row of votes is positive.

    A row of ``votes`` has 1, -1 or 0 per labeler and was seen ``counts`` times. ``prior`` is the probability of a
    span on which all abstain. Votes that no labeler opposes always outweigh it, however often they were seen.
    """
    prior_log_odds = _logit(prior)

    def probabilities(weights: np.ndarray) -> np.ndarray:
        return np.where(known_positive, 1.0, sigmoid(prior_log_odds + votes @ weights))

    # A lone vote could only be compared with itself, and each repeat of it would wear its labeler's estimate down.
    compared = counts * (known_positive | (np.count_nonzero(votes, axis=1) > 1))
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(500):
        positive = probabilities(_logit(reliabilities))
        right = (compared * positive) @ (votes > 0) + (compared * (1 - positive)) @ (
            votes < 0
        )
        estimate = (right + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            compared @ (votes != 0) + _PRIOR_VOTES
        )
        before = reliabilities
        reliabilities = estimate.clip(*_RELIABILITY_RANGE)
        if np.abs(reliabilities - before).max() < 1e-7:
            break
    least_weight = abs(prior_log_odds) + _logit(_UNOPPOSED_PRECISION)
    return reliabilities, probabilities(np.maximum(_logit(reliabilities), least_weight))


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights over a span's votes and traits, and the labeler ``reliabilities`` that they came from."""

    reliabilities: dict[str, float]
    intercept: float
    weights: np.ndarray

    def accepted(
        self, candidates: list[Candidate], threshold: float
    ) -> Iterator[tuple]:
        """All certain spans of one text, and from the likeliest down the others that overlap none taken so far."""
        taken = bytearray(max((span.end for span in candidates), default=0))
        rated = [
            (
                is_certain(span),
                float(
                    sigmoid(self.intercept + self.weights @ _build_feature_vector(span))
                ),
                span,
            )
            for span in candidates
        ]
        for certain, probability, span in sorted(
            rated, key=lambda rating: rating[:2], reverse=True
        ):
            if certain or (
                probability >= threshold and taken.find(1, span.start, span.end) < 0
            ):
                taken[span.start : span.end] = b"\x01" * (span.end - span.start)
                yield span.kind, span.start, span.end, certain, (
                    1.0 if certain else probability
                )


def train_span_classifier(docs: DataFrame, prior: float = 0.4) -> SpanClassifier:
    """Learn from the candidates in every ``text`` of ``docs``. Without any, only certain spans will be accepted."""

    def profiles(texts: pa.Array) -> list:
        return [
            [
                [
                    [int(is_certain(span)), *_build_feature_vector(span)]
                    for span in spans
                ]
                for spans in _find_candidates_by_text(texts)
            ]
        ]

    listed = map_texts(docs, profiles, "profiles array<array<tinyint>>", carried=())
    counted = sorted(
        listed.select(explode("profiles").alias("profile"))
        .groupBy("profile")
        .count()
        .collect()
    )
    # One imagined span without any vote gives the classifier its prior when the corpus has no others.
    blank = [0] * (1 + len(_build_feature_vector(Candidate("name", 0, 0, "", "", ""))))
    table = np.array([blank, *(row["profile"] for row in counted)])
    counts = np.array([1, *(row["count"] for row in counted)])
    certain, features = table[:, 0] == 1, table[:, 1:]
    reliabilities, positive = estimate_reliabilities(
        features[:, : len(LABELERS)], counts, certain, prior
    )
    # The classifier is asked only about the uncertain spans, so it learns from those. Each profile counts once:
    # weighted by its share of a large corpus, a rare one would be lost to the ridge penalty.
    intercept, weights = fit_logistic(
        features[~certain], positive[~certain], ridge=1e-4
    )
    named = {
        labeler.__name__: float(value)
        for labeler, value in zip(LABELERS, reliabilities, strict=True)
    }
    return SpanClassifier(named, intercept, weights)


def _redacted(text: str, spans: list[tuple]) -> str:
    parts, reach = [], 0
    for kind, start, end, *_ in spans:
        if start >= reach:
            parts += [text[reach:start], f"[{kind.upper()}]"]
        reach = max(reach, end)
    return "".join([*parts, text[reach:]])


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier,
    threshold: float = 0.5,
    redact: bool = False,
) -> DataFrame:
    """For each row: doc_id and the ``spans`` of personal data, by start and then in the order of ``KINDS``.

    A span has a kind, a start and an exclusive end in code points, and a probability. E-mail addresses, and IP
    addresses, card numbers and international phone numbers that pass their checks, are ``certain`` and always
    listed; the classifier adds the others. With ``redact``, ``redacted`` is the text with a tag for each span.

    Of overlapping spans that tie in probability, the one of the earlier kind wins, and then the one that starts first.
    A null text counts as empty and has no spans. Ids are only passed on, so null ids and repeated rows each get
    their row. Texts of any length are searched whole, in linear time. Further columns are ignored, whatever their
    names. No rows give no rows.
    """
    order = {kind: place for place, kind in enumerate(PII_KINDS)}

    def find(texts: pa.Array) -> list:
        found = [
            sorted(
                classifier.accepted(candidates, threshold),
                key=lambda span: (span[1], order[span[0]]),
            )
            for candidates in _find_candidates_by_text(texts)
        ]
        return (
            [found, list(map(_redacted, texts.to_pylist(), found))]
            if redact
            else [found]
        )

    return map_texts(
        docs, find, f"{_SPANS_SCHEMA}, redacted string" if redact else _SPANS_SCHEMA
    )
