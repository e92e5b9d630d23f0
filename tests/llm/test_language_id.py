"""Test each signal's contribution to language identification, and accuracy on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from wattsettle.llm.corpus import is_held_out, read_corpus_table
from wattsettle.llm.language_id import (
    identify_languages,
    extract_language_signals,
    train_language_model,
)
from wattsettle.llm.queries import page_languages

# Both samples have the same number of letters, so their shared word is equally likely in either language.
ENGLISH = "the weather with which"
GERMAN = "und zwanzig jungs kaum"
EITHER = "motel"
INPUT_SCHEMA = "doc_id long, text string, declared string, host string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (f"{ENGLISH} {EITHER}", "en-GB"),
        (f"{GERMAN} {EITHER}", "DE"),
        (None, "en"),
        ("x", None),
        ("y", "?"),
    ]
    return train_language_model(
        with_conflicting_columns(create_df(spark, "text string, lang string", rows))
    )


def run_language_id(spark, model, rows, **kwargs):
    return identify_languages(
        with_conflicting_columns(create_df(spark, INPUT_SCHEMA, rows)), model, **kwargs
    )


def test_context_resolves_ambiguous_text_without_overriding_clear_text(
    spark, model, either_join
):
    background_rows = [(0, ENGLISH, None, f"www.site{n}.co.uk") for n in range(30)] + [
        (0, ENGLISH, None, "a.com")
    ] * 30
    background_rows += [(0, GERMAN, None, "news.zeitung.com")] * 20 + [
        (0, GERMAN, None, "de.a.com")
    ] * 20
    cases = {
        "host": (EITHER, None, "de.a.com", "de"),
        "another host of that domain": (EITHER, None, "a.com", "en"),
        "domain": (EITHER, None, "new.zeitung.com", "de"),
        "suffix": (EITHER, None, "unseen.at", "de"),
        "corpus": (EITHER, None, None, "en"),
        "markup": (EITHER, "de-AT", "unseen.org", "de"),
        "unknown tag": (EITHER, "xx", "unseen.net", "en"),
        "text": (f"{ENGLISH} " * 5, "de", "news.zeitung.com", "en"),
    }
    rows = background_rows + [
        (doc_id, *case[:3]) for doc_id, case in enumerate(cases.values(), 1)
    ]
    result = collect_sorted_rows(
        run_language_id(spark, model, rows).where("doc_id > 0"),
        "doc_id",
        "language",
        "probabilities",
    )
    assert dict(zip(cases, [row[1] for row in result], strict=True)) == {
        name: case[3] for name, case in cases.items()
    }
    assert [sum(row[2]) for row in result] == pytest.approx([1] * len(cases))


def test_handles_edge_case_rows(spark, model):
    texts = [None, "", " 123 ?! ", "совсем другой язык", GERMAN, f"{ENGLISH} " * 50_000]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)] + [
        (None, ENGLISH, "", "")
    ] * 2
    assert collect_sorted_rows(
        run_language_id(spark, model, rows, accepted=["en"]),
        "doc_id",
        "language",
        "kept",
    ) == [
        *[(None, "en", True)] * 2,
        *[(doc_id, "und", False) for doc_id in range(4)],
        (4, "de", False),
        (5, "en", True),
    ]


def test_tie_resolves_to_first_language(spark, model):
    assert collect_sorted_rows(
        run_language_id(spark, model, [(1, EITHER, None, None)]), "language"
    ) == [("de",)]


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert run_language_id(spark, model, []).isEmpty()
    untrained_model = train_language_model(
        create_df(spark, "text string, lang string", [])
    )
    assert collect_sorted_rows(
        run_language_id(spark, untrained_model, [(1, ENGLISH, "en", "a.uk")]),
        "language",
        "kept",
    ) == [("und", False)]


def test_extracts_visible_text_language_tag_and_host(spark):
    html = """<HTML xml:lang='fr-CA'><style>p{}</style><script>x="</p>"</script><!-- <b> -->a&amp;b < c<p>d<!-- open"""
    pages = [(1, "http://u@A.Example.:80/x", html), (2, None, None)]
    first, second = collect_sorted_rows(
        extract_language_signals(
            create_df(spark, "page_id long, url string, html string", pages)
        )
    )
    assert (first[1].split(), *first[2:]) == (
        ["a&b", "<", "c", "d"],
        "fr-CA",
        "a.example",
    )
    assert second == (2, None, None, "")


def test_decodes_html_entities(spark):
    html = f"&eacute;t&eacute; gr&#246;&#223;er &#x434;&#1072; &lt;p&gt; &unknown; &#{'9' * 5000};"
    (text,) = extract_language_signals(
        create_df(spark, "page_id long, url string, html string", [(1, "", html)])
    ).first()[1:2]
    assert text.split()[:5] == ["été", "größer", "да", "<p>", "&unknown;"]


def test_posteriors_match_reference_and_improve_single_word_accuracy_with_noisy_tags(
    spark, sample_dir
):
    docs = read_corpus_table(spark, sample_dir, "documents")
    rng = random.Random(3)
    model = train_language_model(docs)
    labels = []
    rows = []
    for doc_id, (text, lang) in enumerate(collect_sorted_rows(docs, "text", "lang")):
        if words := [word for word in text.split() if word.isalpha()]:
            tag, site = (
                lang if rng.random() < 0.7 else rng.choice(model.languages)
                for _ in range(2)
            )
            labels.append(lang)
            rows.append(
                (
                    doc_id,
                    rng.choice(words),
                    tag,
                    f"h{doc_id % 3}.{site}.{('com', 'fr')[doc_id % 2]}",
                )
            )
    likelihoods = np.exp(model.read(pa.array([row[1] for row in rows]))[1].to_pylist())
    votes = likelihoods / likelihoods.sum(axis=1, keepdims=True)
    n_languages = len(model.languages)
    tags = np.array([model.languages.index(row[2]) for row in rows])
    hosts = np.array([row[3] for row in rows])
    votes_by_tag = (
        np.array([votes[tags == tag].sum(axis=0) for tag in range(n_languages)])
        + 9 * np.eye(n_languages)
        + 1 / n_languages
    )
    expected = []
    for likelihood, doc_vote, tag, host in zip(
        likelihoods, votes, tags, hosts, strict=True
    ):
        prior = 0.1 * (votes.sum(axis=0) + 1) / (len(rows) + n_languages) + 0.9 * (
            np.array(model.languages) == host[-2:]
        )
        for level in (2, 1, 0):
            prior = (
                10 * prior / prior.sum()
                + votes[np.char.endswith(hosts, host.split(".", level)[-1])].sum(0)
                - doc_vote
            )
        joint = (
            likelihood
            * prior
            * (votes_by_tag[tag] / votes_by_tag[1:].sum(axis=0) if tag else 1)
        )
        expected.append(joint / joint.sum())
    actual = sorted(run_language_id(spark, model, rows).collect())
    assert np.array(
        [
            [row.probabilities[language] for language in model.languages]
            for row in actual
        ]
    ) == pytest.approx(np.array(expected), abs=1e-9)
    fused_accuracy, text_only_accuracy = (
        np.mean(np.array([row[column] for row in actual]) == labels)
        for column in ("language", "text_language")
    )
    assert fused_accuracy > text_only_accuracy + 0.03


def test_identifies_held_out_documents_from_text(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    held_out_df = docs.where(is_held_out()).selectExpr(
        "lang", "text", "'' AS declared", "source AS host"
    )
    model = train_language_model(docs.where(~is_held_out()))
    pairs = collect_sorted_rows(
        identify_languages(held_out_df, model, key="lang"), "lang", "language"
    )
    assert len(pairs) > 150 and sum(
        label == prediction for label, prediction in pairs
    ) >= 0.98 * len(pairs)


def test_detected_page_language_matches_declared_language(spark, small_dir):
    rows = page_languages(spark, small_dir).collect()
    assert len(rows) == read_corpus_table(spark, small_dir, "pages").count()
    assert sum(
        row.text_language == row.declared == row.language for row in rows
    ) >= 0.9 * len(rows)
