"""Test that context tree scores match a pure-Python reference and distributions sum to one."""

import math
import random
from collections import Counter
from functools import cache
from pathlib import Path

import pytest

from crewledger.llm import language_model
from crewledger.llm.language_model import fit_language_model, score_documents
from crewledger.operators.joins import BROADCAST_BYTES_SETTING, KeyedTable
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    collect_column,
    make_documents,
    make_documents_with_ids,
)
from tests.support import collect_sorted_rows, settings

SETTINGS = {"max_context": 3, "min_count": 3, "smoothing": 5.0, "min_divergence": 2.0}


def tokens(text: str | None) -> tuple:
    return (*(text or "").encode().lower().split(), None)


class ReferenceContextTree:
    def __init__(self, texts: list[str]):
        self.counts = Counter(
            sequence[start:end]
            for sequence in map(tokens, texts)
            for start in range(len(sequence))
            for end in range(
                start + 1, min(start + SETTINGS["max_context"] + 1, len(sequence)) + 1
            )
        )
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.denominator = (
            sum(len(tokens(text)) for text in texts) + len(self.vocabulary) + 1
        )
        self.listed, self.probability = cache(self.listed), cache(self.probability)
        contexts = [
            ngram
            for ngram in self.counts
            if self.listed(ngram) and self.diverges(ngram)
        ]
        self.retained = {
            ngram[start:] for ngram in contexts for start in range(len(ngram) + 1)
        }

    def listed(self, context: tuple) -> list:
        return [
            w
            for w in self.vocabulary
            if self.counts[*context, w] >= SETTINGS["min_count"]
        ]

    def probability(self, context: tuple, word) -> float:
        count = self.counts[*context, word]
        smoothing = SETTINGS["smoothing"]
        if not context:
            return (count + 1) / self.denominator
        backoff_prob = self.probability(context[1:], word)
        if word in self.listed(context):
            return (count + smoothing * backoff_prob) / (
                self.counts[context] + smoothing
            )
        residual_mass = 1 - sum(
            self.probability(context, w) for w in self.listed(context)
        )
        backoff_residual_mass = 1 - sum(
            self.probability(context[1:], w) for w in self.listed(context)
        )
        return backoff_prob * residual_mass / backoff_residual_mass

    def diverges(self, context: tuple) -> bool:
        outcomes = [*self.vocabulary, "unseen"]
        context_probs = [self.probability(context, word) for word in outcomes]
        backoff_probs = [self.probability(context[1:], word) for word in outcomes]
        assert sum(context_probs) == pytest.approx(1)
        kl_divergence = sum(
            p * math.log(p / q) for p, q in zip(context_probs, backoff_probs)
        )
        threshold = SETTINGS["min_divergence"] * len(self.listed(context))
        return self.counts[context] * kl_divergence > threshold

    def score(self, text: str | None) -> float:
        sequence, log_prob = tokens(text), 0.0
        for i, word in enumerate(sequence):
            histories = [sequence[start:i] for start in range(max(i - 3, 0), i + 1)]
            state = next(history for history in histories if history in self.retained)
            log_prob += math.log10(self.probability(state, word))
        return log_prob


def patterned(seed: int) -> str:
    """Mix random words with phrases in which a word depends on the previous one to three words."""
    rng = random.Random(seed)
    phrases = [
        "New York",
        "a x y one",
        "b x y two",
        "a z three",
        "b z four",
        "p",
        "q",
        "r",
    ]
    parts = [
        rng.choice(phrases if rng.random() < 0.9 else WORDS[:150]) for _ in range(30)
    ]
    return " ".join(parts)


def test_matches_reference_context_tree(any_size):
    train_texts = [patterned(seed) for seed in range(40)] + EDGE_CASE_TEXTS
    texts = (
        train_texts[-15:]
        + [patterned(seed) for seed in range(100, 110)]
        + ["unseen " * 50]
    )
    reference = ReferenceContextTree(train_texts)
    model = fit_language_model(make_documents(any_size, train_texts), **SETTINGS)
    scores = collect_column(
        score_documents(make_documents(any_size, texts), model), "score"
    )

    assert scores == pytest.approx([reference.score(text) for text in texts])
    assert (b"a", b"x", b"y") in reference.retained and (
        b"p",
        b"q",
        b"r",
    ) not in reference.retained
    assert (
        sum(states.count() for states in model.tree.states)
        == len(reference.retained) - 1
    )


def test_word_order_affects_context_score_but_not_unigram_score(spark):
    model = fit_language_model(make_documents(spark, map(patterned, range(200))))
    held_out = patterned(999)
    scored = score_documents(
        make_documents(spark, [held_out, " ".join(held_out.split()[::-1])]), model
    )
    (forward_score, reversed_score), base_scores = collect_column(
        scored, "score"
    ), collect_column(scored, "base_score")
    assert base_scores[0] == pytest.approx(base_scores[1])
    assert reversed_score < base_scores[0] < forward_score < 0


def test_prunes_rare_ngrams_but_counts_their_words(spark):
    docs = make_documents(spark, [" ".join(WORDS[:500]), "the " * 500])
    model = fit_language_model(docs, min_count=101)
    assert [level.count() for level in model.tree.levels] == [1, 1, 1, 1]
    assert collect_column(score_documents(docs, model), "n_known") == [501, 501]


def test_learns_passage_seen_eight_times_in_nine_million_tokens(spark):
    passage = " ".join(WORDS[:30])
    filler = spark.range(900).selectExpr("id AS doc_id", "repeat('a ', 10000) AS text")
    model = fit_language_model(filler.union(make_documents(spark, [passage] * 8)))
    scored = score_documents(make_documents(spark, [passage]), model).first()
    word_prob = 9 / model.denominator
    eos_prob = 909 / model.denominator
    probabilities = [
        word_prob,
        *[
            (8 + 100 * unigram_prob) / 108
            for unigram_prob in [word_prob] * 29 + [eos_prob]
        ],
    ]
    assert model.train_tokens > 9_000_000
    assert scored.score == pytest.approx(sum(map(math.log10, probabilities)))


def test_scores_are_independent_of_broadcast_limit(spark):
    texts = [patterned(seed) for seed in range(50)]
    reference = ReferenceContextTree(texts[:40])
    with settings(spark, {BROADCAST_BYTES_SETTING: "2400"}):
        model = fit_language_model(make_documents(spark, texts[:40]), **SETTINGS)
        scores = collect_column(
            score_documents(make_documents(spark, texts), model), "score"
        )
    assert scores == pytest.approx([reference.score(text) for text in texts])


@pytest.fixture
def joined_keys(monkeypatch) -> list[int]:
    """Record the number of keys passed to each join during scoring."""
    key_counts = []

    class CountingKeyedTable(KeyedTable):
        def onto(self, df, how):
            key_counts.append(df.count())
            return super().onto(df, how)

    monkeypatch.setattr(language_model, "KeyedTable", CountingKeyedTable)
    return key_counts


def test_frequent_words_do_not_displace_ngrams_from_broadcast(spark, joined_keys):
    docs = make_documents(
        spark, [" ".join(WORDS[:49])] * 8 + ["seldom1 seldom2 seldom2"]
    )
    model = fit_language_model(docs, max_context=1, smoothing=1.0)
    with settings(spark, {BROADCAST_BYTES_SETTING: "1200"}):
        assert collect_column(score_documents(docs, model), "n_known") == [50] * 8 + [4]
    assert joined_keys == [3]


def test_joins_all_rare_keys_in_multiple_passes(spark, joined_keys, monkeypatch):
    monkeypatch.setattr(language_model, "_MIN_KEYS_PER_PASS", 3_000)
    texts = [patterned(seed) for seed in range(40)]
    reference = ReferenceContextTree(texts)
    docs = make_documents(spark, texts)
    model = fit_language_model(docs, **SETTINGS)
    with settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        scores = collect_column(score_documents(docs, model), "score")
    assert scores == pytest.approx([reference.score(text) for text in texts])
    assert max(joined_keys) < 0.6 * sum(joined_keys)


@pytest.mark.parametrize("keep_files, bytes_per_token", [(True, 8), (False, 0.1)])
def test_training_limits_shuffle_size_and_cleans_up_files(
    spark, keep_files, bytes_per_token
):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark.sparkContext._jsc.env().blockManager().diskBlockManager().localDirs()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(str(local_dir)).rglob("shuffle_*.data")
        }

    rng = random.Random(0)
    docs = make_documents(
        spark, [" ".join(rng.choices(WORDS[:1000], k=2000)) for _ in range(100)]
    )
    no_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"
    }
    existing_files = list_shuffle_files()
    with settings(spark, no_cleanup_conf if keep_files else {}):
        model = fit_language_model(docs)
    shuffle_bytes = sum(
        path.stat().st_size
        for path in list_shuffle_files() - existing_files
        if path.exists()
    )
    assert shuffle_bytes < bytes_per_token * model.train_tokens


def test_model_trained_on_empty_corpus_scores_every_row(spark):
    docs = make_documents_with_ids(spark, [(None, "a b"), (1, None), (1, None)])
    assert collect_sorted_rows(
        score_documents(docs, fit_language_model(make_documents(spark, [])))
    ) == [
        (None, 3, 0, 0.0, 0.0),
        (1, 1, 0, 0.0, 0.0),
        (1, 1, 0, 0.0, 0.0),
    ]
