"""Tests for PII detection: rule-based spans against reference regexes, and spans added by weak supervision."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.support import documents
from tests.support import collect_sorted_rows
from wattsettle.llm.corpus import read_corpus_table
from wattsettle.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    train_span_classifier,
)
from wattsettle.llm.queries import personal_data

# All names, addresses, numbers and keys below are synthetic test data.
SAMPLE_CARD_NUMBER = "4111 1111 1111 1111"
SAMPLE_SECRET_KEY = "0123456789abcdef0123456789abcdef01234567"


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 10 <= len(digits) <= 15),
}


def plain_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], list(map(int, re.findall("[0-9]", match[0]))))
    ]
    return sorted(spans, key=lambda span: span[1])


def run_pii_detection(spark, texts: list, ids: list | None = None) -> list[tuple]:
    docs_df = documents(spark, texts, ids)
    return collect_sorted_rows(
        find_personal_data(docs_df, train_span_classifier(docs_df), redact=True)
    )


def test_rule_based_spans_match_reference_regexes(spark):
    rng = random.Random(7)
    fragments = [
        SAMPLE_CARD_NUMBER,
        "a@b.c",
        "1.2.",
        "0255",
        "256",
        "+1 (555) ",
        "010-0100",
        "0000000",
        "😀",
        "٣",
        *"@._- +ax10",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    rule_based_spans = [
        [span[:3] for span in spans if span[3]]
        for _, spans, _ in run_pii_detection(spark, texts)
    ]
    assert rule_based_spans == list(map(plain_spans, texts))
    assert {span[0] for spans in rule_based_spans for span in spans} == set(
        REFERENCE_DETECTORS
    )


def test_weak_supervision_redacts_pii_and_preserves_other_text(spark):
    hex_string = "9f86d081884c7d659a2feaa0c55ad015"
    cases = {
        f'token = "{hex_string}"': 'token = "[SECRET]"',
        "Dear Maria Quintel, hello": "Dear [NAME], hello",
        "call (555) 010-0199 today": "call [LOCAL_PHONE] today",
        "ssn 123-45-6789": "ssn [NATIONAL_ID]",
        "to GB82 WEST 1234 5698 7654 32.": "to [IBAN].",
        f"é x@y.example {SAMPLE_CARD_NUMBER}": "é [EMAIL] [CARD]",
    }
    non_pii_texts = [
        f"commit {hex_string}",
        f"/files/{hex_string}/",
        "the General Public License",
        "order 4111111111111112",
        "Blue Sky",
    ]
    cases |= {text: text for text in non_pii_texts}
    assert [row[2] for row in run_pii_detection(spark, list(cases) * 5)] == list(
        cases.values()
    ) * 5


@pytest.mark.parametrize("copies", [5, 200, 100_000])
def test_detects_secret_regardless_of_frequency(spark, copies):
    result = run_pii_detection(
        spark,
        [f'token = "{SAMPLE_SECRET_KEY}"'] * copies
        + [f'commit = "{SAMPLE_SECRET_KEY}"', SAMPLE_SECRET_KEY],
    )
    assert [[span[:3] for span in spans] for _, spans, _ in result] == [
        [("secret", 9, 49)]
    ] * copies + [[], []]


def test_detects_single_secret_among_many_candidates(spark):
    non_pii_texts = ["Blue Sky, " * 1000] * 200
    assert [
        row[2]
        for row in run_pii_detection(
            spark, [f'token = "{SAMPLE_SECRET_KEY}"', *non_pii_texts]
        )
    ] == ['token = "[SECRET]"', *non_pii_texts]


def test_detects_secret_when_context_cue_is_outvoted_in_other_documents(spark):
    non_pii_texts = [f"/commit/key/{SAMPLE_SECRET_KEY}/"] * 2000
    assert [
        row[2]
        for row in run_pii_detection(
            spark, [f'token = "{SAMPLE_SECRET_KEY}"', *non_pii_texts]
        )
    ] == ['token = "[SECRET]"', *non_pii_texts]


@pytest.mark.parametrize("prior", [0.005, 0.1, 0.4, 0.8])
def test_unopposed_votes_outweigh_any_prior(prior):
    votes = np.array([[1, 0], [0, -1]])
    _, posteriors = estimate_reliabilities(
        votes, np.full(2, 10**9), np.zeros(2, bool), prior
    )
    assert posteriors[0] > 0.5 > posteriors[1]


def test_query_finds_all_secrets_in_large_corpus(spark, large_dir):
    docs_df = read_corpus_table(spark, large_dir, "documents").where(
        "contains(lower(text), 'token = ')"
    )
    expected = [
        (doc_id, f"secret:{match.start(1)}:{match.end(1)}")
        for doc_id, text in collect_sorted_rows(docs_df, "doc_id", "text")
        for match in re.finditer('token = "([0-9a-f]{40})"', text, re.IGNORECASE)
    ]
    spans_df = personal_data(spark, large_dir).selectExpr(
        "doc_id", "explode(split(spans, ',')) AS span"
    )
    assert len(expected) == 166
    assert collect_sorted_rows(spans_df.where("startswith(span, 'secret')")) == sorted(
        expected
    )


def test_learns_high_reliability_for_secret_labeling_functions(spark, large_dir):
    reliabilities = train_span_classifier(
        read_corpus_table(spark, large_dir, "documents")
    ).reliabilities
    assert reliabilities["cue_before"] > 0.95 and reliabilities["quoted_key"] > 0.95


def test_redacts_person_names_and_preserves_other_entities(spark):
    person_names = [
        "Olivia Thompson",
        "Zadie Okonkwo",
        "Ingrid Larsen",
        "Pablo Quiroga",
        "Tamsin Patel",
        "Nuria Benítez",
    ]
    other_names = [
        "Charles Bridge",
        "Annual Report",
        "Victoria Station",
        "Green Energy",
        "Hudson Bay",
        "Second Season",
    ]
    person_templates = [
        "Dear {}, hello",
        "then {} said so",
        "a letter from {}.",
        "{}, who left",
    ]
    other_templates = ["near the {}.", "file name {}", "see {} for more", "in this {}"]
    cases = [(template, name) for template in person_templates for name in person_names]
    texts = [template.format(name) for template, name in cases] + [
        template.format(name) for template in other_templates for name in other_names
    ]
    redacted = [row[2] for row in run_pii_detection(spark, texts)]
    true_positives = sum(
        text == template.format("[NAME]")
        for text, (template, _) in zip(redacted, cases, strict=False)
    )
    assert true_positives >= 0.9 * len(cases) and true_positives >= 0.9 * sum(
        "[NAME]" in text for text in redacted
    )
    assert {"near the Charles Bridge.", "file name Annual Report"} <= set(
        redacted
    ) and "Thompson" not in str(redacted)


def test_overlapping_spans_break_ties_by_earliest_start(spark):
    assert (
        run_pii_detection(spark, ["to Maria Laura Quintel."])[0][2]
        == "to [NAME] Quintel."
    )


def test_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(8)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = np.where(rng.random((20_000, 1)) < 0.4, 1, -1)
    votes = np.where(
        rng.random((20_000, 4)) < true_reliabilities, true_labels, -true_labels
    ) * (rng.random((20_000, 4)) < 0.8)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated, _ = estimate_reliabilities(
        patterns, counts, np.zeros(len(counts), bool), prior=0.4
    )
    assert estimated == pytest.approx(true_reliabilities, abs=0.02)


def test_handles_edge_case_rows_and_regex_backtracking_inputs(spark):
    pathological_text = (
        "a" * 500_000 + " @ " + "1" * 500_000 + ".1.1 " + "0" * 9000 + ".2.3.4 "
    )
    result = run_pii_detection(
        spark,
        [None, "", pathological_text, "a@b.example", "a@b.example"],
        [1, 2, 3, None, None],
    )
    assert [(doc_id, [span[0] for span in spans]) for doc_id, spans, _ in result] == [
        (None, ["email"]),
        (None, ["email"]),
        (1, []),
        (2, []),
        (3, ["ip"]),
    ]
    assert run_pii_detection(spark, []) == []


def test_query_counts_and_hashes_rule_based_spans(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    rows = personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        assert row.n_spans == row.spans.count(":") // 2
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("secret")
        ] == serialized_spans
