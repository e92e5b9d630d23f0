"""Near-duplicate classes against comparing all pairs, and the statistics of the signatures."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, generate_random_words
from tests.support import collect_sorted_rows
from wattsettle.llm import near_duplicates
from wattsettle.llm.batches import splitmix64_mix, lengths_to_offsets
from wattsettle.llm.corpus import read_corpus_table
from wattsettle.llm.queries import near_duplicate_classes
from wattsettle.llm.superminhash import compute_shingle_sets, compute_signatures
from wattsettle.llm.union_find import UnionFind, find_connected_components
from wattsettle.operators.relational import project
from wattsettle.storage.scratch import Scratch


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[at : at + 5]) for at in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_clusters(texts: dict) -> list[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text in sorted(texts.items())}
    holders = defaultdict(list)
    for doc_id, own in sets.items():
        for shingle in own:
            holders[shingle].append(doc_id)
    common = Counter(pair for ids in holders.values() for pair in combinations(ids, 2))
    label = {doc_id: doc_id for doc_id in sets}
    for (a, b), shared in common.items():
        if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((label[a], label[b]))
            label = {
                doc_id: low if old == high else old for doc_id, old in label.items()
            }
    return [
        (doc_id, len(sets[doc_id]), label[doc_id], doc_id == label[doc_id])
        for doc_id in sets
    ]


def make_borderline_texts() -> list[str]:
    """Families of edited copies around the threshold, a chain, and texts that share only a passage."""
    chance, texts = random.Random(5), []
    for family in range(3):
        for _ in range(30):
            words = generate_random_words(family, 120)
            for _ in range(chance.randrange(1, 5)):
                words[chance.randrange(0, 120, 8)] = chance.choice("xy")
            texts.append(words)
    texts += [
        generate_random_words(9, 400)[start : start + 100]
        for start in range(0, 300, 12)
    ]
    texts += [
        generate_random_words(10, 80) + generate_random_words(20 + number, 20)
        for number in range(30)
    ]
    texts += [
        generate_random_words(11, 80) + generate_random_words(60 + number, number)
        for number in range(12, 32)
    ]
    chance.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_classes_around_the_threshold(spark):
    texts = make_borderline_texts()
    assert collect_sorted_rows(
        near_duplicates.find_near_duplicates(documents(spark, texts))
    ) == reference_clusters(dict(enumerate(texts)))


def test_large_groups_of_copies_when_nothing_may_be_broadcast(spark, no_small_lookups):
    copied = " ".join(generate_random_words(99, 100))
    texts = [
        *make_borderline_texts(),
        *[copied] * 60,
        *[f"{copied} {number}" for number in range(60)],
    ]
    assert collect_sorted_rows(
        near_duplicates.find_near_duplicates(documents(spark, texts))
    ) == reference_clusters(dict(enumerate(texts)))


def test_small_tiles_find_every_link_of_one_large_bucket(spark):
    texts = make_borderline_texts()
    with Scratch(spark) as scratch:
        sets = scratch.keep(
            near_duplicates._compute_shingle_sets(documents(spark, texts), 5)
        )
        members = project(
            sets,
            "doc_id",
            bucket="0",
            head="-1",
            component="doc_id",
            n_shingles="size(shingles)",
        )
        links = near_duplicates._find_remaining_links(members, sets, 75, 900, scratch)
        assert collect_sorted_rows(find_connected_components(links)) == [
            (row[0], row[2])
            for row in reference_clusters(dict(enumerate(texts)))
            if not row[3]
        ]


def test_pages_of_one_template_are_not_tiled_against_each_other(spark):
    members = project(
        spark.range(5000),
        head="0",
        doc_id="id",
        component="id",
        n_shingles="100",
        is_loose="true",
    )
    with Scratch(spark) as scratch:
        assert near_duplicates._tiles(members, 1000, scratch).count() < 6000


def make_edited_pages(count: int) -> list[str]:
    """Pages of 400 words that each have 20 of their own, and so a similarity of about 0.62. Every 50th has a twin."""
    chance = random.Random(6)
    template = generate_random_words(0, 400)
    vocabulary = generate_random_words(1, 5000)
    pages = []
    for number in range(count):
        words = list(pages[-1] if number % 50 == 1 else template)
        for place in chance.sample(range(400), 2 if number % 50 == 1 else 20):
            words[place] = chance.choice(vocabulary)
        pages.append(words)
    return [" ".join(words) for words in pages]


def test_the_pairs_verified_in_one_family_of_edited_pages_grow_linearly(
    spark, monkeypatch
):
    work = Counter()

    def counting(step):
        def counted(*arguments):
            rows = step(*arguments)
            work[step.__name__] = rows.count()
            return rows

        return counted

    for name in ("_pairs_by_prefix", "_tiles"):
        monkeypatch.setattr(
            near_duplicates, name, counting(getattr(near_duplicates, name))
        )
    assert [
        row[0]
        for row in reference_clusters(dict(enumerate(make_edited_pages(150))))
        if not row[3]
    ] == [1, 51, 101]
    for count in (2000, 16_000):
        found = near_duplicates.find_near_duplicates(
            documents(spark, make_edited_pages(count))
        )
        assert collect_sorted_rows(
            found.where("NOT kept"), "doc_id", "component_id"
        ) == [(n, n - 1) for n in range(1, count, 50)]
        assert work["_pairs_by_prefix"] < count / 25 and work["_tiles"] < count / 25


def test_an_earlier_text_links_a_document_too(spark):
    first, second, third = (
        " ".join(generate_random_words(seed, 50)) for seed in range(3)
    )
    docs = documents(spark, [first, second, third, f"{second} more", "rest", None])
    earlier = documents(spark, [f"{first} more", f"{third} more", third], [1, 2, 4])
    assert collect_sorted_rows(near_duplicates.find_duplicate_ids(docs, earlier)) == [
        (1,),
        (3,),
        (4,),
    ]


def test_the_exact_threshold_and_odd_rows(spark):
    words = generate_random_words(1, 104)
    long = generate_random_words(2, 80_000)
    texts = [" ".join(part) for part in (words, words[:79], words[26:], long, long[5:])]
    texts += [
        None,
        "",
        " \n",
        " \n",
        "Two  words",
        "two\twords",
        "É x",
        "é x",
        "a\xa0b c d e f",
    ]
    ids = [-(2**63), *range(1, len(texts) - 1), 2**63 - 1]
    result = collect_sorted_rows(
        near_duplicates.find_near_duplicates(
            documents(spark, [*texts, texts[1], "x"], [*ids, 1, None])
        )
    )
    assert result == reference_clusters(dict(zip(ids, texts, strict=True)))
    assert [row[0] for row in result if not row[3]] == [1, 4, 10]


def test_no_documents(spark):
    assert near_duplicates.find_near_duplicates(documents(spark, [])).isEmpty()


def test_the_query(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    assert collect_sorted_rows(
        near_duplicate_classes(spark, sample_dir)
    ) == reference_clusters(texts)


def test_stopping_early_and_signing_in_parts_change_no_signature(monkeypatch):
    """An element alone runs through all ranks, and a set's signature is the minimum over its elements."""
    elements = splitmix64_mix(np.arange(1, 301, dtype=np.uint64))
    alone = compute_signatures(np.arange(301), elements, 64)
    assert (np.sort(alone >> np.uint64(32)) == np.arange(64)).all()
    monkeypatch.setattr("wattsettle.llm.superminhash._ELEMENTS_AT_ONCE", 200)
    together = compute_signatures(np.array([0, 3, 3, 300]), elements, 64)
    assert (together[0] == alone[:3].min(axis=0)).all() and (
        together[2] == alone[3:].min(axis=0)
    ).all()


def test_estimates_are_unbiased_and_vary_less_than_those_of_independent_hashes():
    elements = splitmix64_mix(np.arange(1, 80_001, dtype=np.uint64)).reshape(2000, 40)
    offsets = lengths_to_offsets([35] * 2000)
    left, right = (
        compute_signatures(offsets, part.ravel(), 144)
        for part in (elements[:, :35], elements[:, 5:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.003)
    assert estimates.var() < 0.65 * 0.75 * 0.25 / 144


def test_a_batch_of_only_empty_texts_has_no_shingles():
    offsets, values = compute_shingle_sets(pa.array(["", " "]), 5)
    assert offsets.tolist() == [0, 0, 0] and compute_signatures(
        offsets, values, 8
    ).shape == (2, 8)


def test_a_forest_names_each_set_by_its_smallest_member():
    forest = UnionFind()
    for node in range(5000, 0, -1):
        forest.union(node, node + 2)
    assert {forest.find(node) - node % 2 for node in range(1, 5003)} == {0, 2}


def test_forests_of_many_tasks_merge_into_whole_components(spark, monkeypatch):
    monkeypatch.setattr("wattsettle.llm.union_find._LINKS_PER_TASK", 50)
    monkeypatch.setattr("wattsettle.llm.union_find._MAX_NODES", 10)
    two_chains = (
        spark.range(200).selectExpr("id AS left", "id + 2 AS right").repartition(4)
    )
    assert collect_sorted_rows(find_connected_components(two_chains)) == [
        (node, node % 2) for node in range(2, 202)
    ]
