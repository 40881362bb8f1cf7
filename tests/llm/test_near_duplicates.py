"""Test that near-duplicate clusters match a brute-force reference without comparing all pairs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from crewledger.llm import near_duplicates
from crewledger.llm.near_duplicates import (
    LOCAL_LINKS_SETTING,
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from crewledger.llm.probminhash import Shingles, compute_signatures, probability_jaccard
from tests.llm.corpus import (
    WORDS,
    collect_column,
    make_documents,
    make_documents_with_ids,
    words,
)
from tests.support import LARGE_TABLE_SETTINGS, make_df, collect_sorted_rows, settings


def count_shingles(text: str) -> Counter:
    tokens = text.lower().split()
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def compute_reference_similarity(x: Counter, y: Counter) -> float:
    xs, ys = np.array([(x[j], y[j]) for j in x | y]).T
    return sum(1 / np.maximum(xs / x[i], ys / y[i]).sum() for i in x & y)


def cluster_brute_force(texts: list[str]) -> list[int]:
    counts, labels = list(map(count_shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        low, high = sorted((labels[i], labels[j]))
        if (
            low != high
            and compute_reference_similarity(counts[i], counts[j]) >= 0.8 - 1e-9
        ):
            labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(
    original: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    edited = list(original)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = rng.choice(WORDS)
    return edited


def make_overlapping_texts() -> list[str]:
    """Generate near-duplicate chains around the similarity threshold and texts sharing a passage."""
    rng = random.Random(4)
    texts = [words(90, seed) for seed in range(3)]
    for _ in range(90):
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(0, 3), rng))
    texts += [
        words(50, 9) + words(rng.randint(1, 25), 100 + seed) for seed in range(30)
    ]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def make_weighted_pair(seed: int) -> list[str]:
    rng = random.Random(seed)
    phrases = [" ".join(words(7, phrase_seed)) for phrase_seed in range(3)]
    return [" ".join(rng.choices(phrases, k=rng.randint(1, 9))) for _ in range(2)]


@pytest.mark.parametrize("seed", range(8))
def test_exact_and_estimated_similarity_match_reference(seed):
    pair = make_weighted_pair(seed)
    shingles = Shingles.of(pa.array(pair), 5)
    expected = compute_reference_similarity(*map(count_shingles, pair))
    assert probability_jaccard(
        shingles.of_text(0), shingles.of_text(1)
    ) == pytest.approx(expected)
    left_signature, right_signature = compute_signatures(shingles, 4096)
    assert np.mean(left_signature == right_signature) == pytest.approx(
        expected, abs=0.03
    )


def test_signatures_are_independent_of_batching():
    texts = ["", "two words", " ".join(words(3000, 1)), *make_weighted_pair(0)]
    batched = compute_signatures(Shingles.of(pa.array(texts), 5), 64)
    unbatched = [
        compute_signatures(Shingles.of(pa.array([text]), 5), 64)[0] for text in texts
    ]
    assert np.array_equal(batched, unbatched)


@pytest.mark.parametrize(
    "session", [{}, {**LARGE_TABLE_SETTINGS, LOCAL_LINKS_SETTING: "0"}]
)
def test_clusters_match_brute_force(spark, session):
    texts = make_overlapping_texts()
    expected = cluster_brute_force(texts)
    with settings(spark, session):
        result = (
            near_duplicate_classes(make_documents(spark, texts))
            .toArrow()
            .sort_by("doc_id")
        )
    assert 10 < len(set(expected)) < 100
    assert result["class_id"].to_pylist() == expected
    assert result["class_size"].to_pylist() == [
        expected.count(label) for label in expected
    ]


@pytest.mark.parametrize("links_per_task", ["40", "1000"])
def test_connected_components_merge_chains_and_stars_across_tasks(
    spark, links_per_task
):
    chain = [(n, n + 1) for n in range(99)]
    star = [(n, 150) for n in range(100, 200)]
    pairs = [*chain, *star, *star[:5], (200, 201)]
    edges = make_df(spark, pairs, node="bigint", other="bigint").repartition(5)
    with settings(spark, {LOCAL_LINKS_SETTING: links_per_task}):
        result = collect_sorted_rows(near_duplicates._components(edges))
    assert sorted(node for node, _ in result) == list(range(202))
    assert all(component // 100 == node // 100 for node, component in result)
    assert len({component for _, component in result}) == 3


def test_tiled_comparison_finds_edges_missed_by_both_pivots(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_MEMBERS_PER_TILE", 4)
    shared_passage = words(60, 1)
    texts = [
        " ".join(words(12, 10 + n // 2) + shared_passage + [str(n)]) for n in range(24)
    ]
    result = near_duplicate_classes(
        make_documents(spark, texts), SimilarityConfig(bands=3, rows=1)
    )
    assert (
        collect_column(result, "class_id")
        == cluster_brute_force(texts)
        == [n - n % 2 for n in range(24)]
    )


def test_large_groups_require_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []

    def count_pairs(docs, function, schema, *inputs):
        if schema.startswith("similarity"):
            pair_counts.append(docs.count())
        return map_texts(docs, function, schema, *inputs)

    map_texts = near_duplicates.map_texts
    monkeypatch.setattr(near_duplicates, "map_texts", count_pairs)
    rng = random.Random(5)
    original = words(200, 1)
    passage = words(80, 2)
    edited_texts = [
        apply_random_edits(original, rng.randint(0, 2), rng) for _ in range(1000)
    ]
    overlapping_texts = [passage + words(25, 10 + seed) for seed in range(1000)]
    result = near_duplicate_classes(
        make_documents(spark, map(" ".join, edited_texts + overlapping_texts))
    )
    assert collect_column(result, "class_id") == [0] * 1000 + list(range(1000, 2000))
    assert sum(pair_counts) < 10 * 2000


def test_handles_short_blank_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Hi there"),
        (5, "hi  THERE"),
        (6, "hi"),
    ]
    rows += [(6, "hi"), (6, "same id, other text"), (None, "hi there"), (None, "no id")]
    docs = make_documents_with_ids(spark, rows)
    assert collect_sorted_rows(near_duplicate_classes(docs)) == [
        (None, None, 1),
        (None, 4, 3),
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 3),
        (5, 4, 3),
        (6, 6, 1),
        (6, 6, 2),
        (6, 6, 2),
    ]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (None, "no id"),
        (1, None),
        (4, "Hi there"),
        (6, "hi"),
        (6, "same id, other text"),
    ]
