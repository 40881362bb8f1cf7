"""Tests for the quality classifier: gradients, training and full-text scoring."""

import numpy as np
import pyarrow as pa
import pytest

from crewledger.llm.convnet import FILTER_WIDTH, Chunks, ConvNet, sigmoid
from crewledger.llm.quality_classifier import fit_quality_model, score_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column, make_documents, prose
from tests.support import make_df


def junk(count: int, seed: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    text = prose(count, seed)
    return text.upper().replace(" ", "!! ") if seed % 2 else text.replace(" ", " ### ")


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id="bigint", label="int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (prose if doc_id % 3 else junk)(20 + doc_id, doc_id) for doc_id in range(90)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)]
    )
    return fit_quality_model(make_documents(spark, texts), labels_df, steps=200)


@pytest.mark.parametrize("length", [0, 1, 5, 95, 96, 97, 188, 189, 250])
def test_chunks_contain_every_filter_window_exactly_once(length):
    text = bytes(range(length))
    chunks = Chunks.of(pa.array([b"before", text, b"after"]))
    text_chunks = chunks.symbols[chunks.offsets[1] : chunks.offsets[2]]
    windows = np.lib.stride_tricks.sliding_window_view(
        text_chunks, FILTER_WIDTH, axis=1
    )
    unpadded_windows = windows[(windows < 256).all(axis=2)]
    assert len(text_chunks) >= 1
    assert unpadded_windows[:, 0].tolist() == list(range(length - FILTER_WIDTH + 1))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ConvNet(*[rng.normal(0, 0.2, w.shape) for w in ConvNet.untrained(rng)])
    chunks = Chunks.of(pa.array([prose(60, 1), junk(30, 2), ""]))
    labels = np.array([1, 0, 1])

    def compute_loss(weights) -> float:
        scores = sigmoid(ConvNet(*weights).logits(chunks))
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for i, gradient in enumerate(network.gradients(chunks, labels)):
        step = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = [*network[:i], network[i] + step, *network[i + 1 :]]
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_classifies_unseen_texts(spark, model):
    texts = [
        make_text(40, seed) for seed in range(1000, 1020) for make_text in (prose, junk)
    ]
    scores = collect_column(score_quality(make_documents(spark, texts), model), "score")
    assert min(scores[0::2]) > 0.9 and max(scores[1::2]) < 0.1


def test_end_of_long_text_affects_score(spark, model):
    prefix = prose(3000, 5)
    texts = [prefix, f"{prefix} {junk(30_000, 6)}"]
    clean_score, corrupted_score = collect_column(
        score_quality(make_documents(spark, texts), model), "score"
    )
    assert clean_score > 0.9 and corrupted_score < 0.1


def test_learns_to_detect_single_corrupted_chunk_in_long_text(spark):
    clean = [prose(1000, seed) for seed in range(30)]
    # Inject synthetic corruption.
    corrupted = [f"{text[:10]} ### $$$ ### {text[10:]}" for text in clean]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 20)) for doc_id in range(40)]
    )
    fitted_model = fit_quality_model(
        make_documents(spark, clean[:20] + corrupted[:20]), labels_df, steps=100
    )
    scores = collect_column(
        score_quality(make_documents(spark, clean[20:] + corrupted[20:]), fitted_model),
        "score",
    )
    assert min(scores[:10]) - max(scores[10:]) > 0.5


def test_score_is_independent_of_other_rows(spark, model):
    batch_scores = collect_column(
        score_quality(make_documents(spark, EDGE_CASE_TEXTS), model), "score"
    )
    single_row_scores = [
        sigmoid(model.logits(Chunks.of(pa.array([t], pa.string()))))[0]
        for t in EDGE_CASE_TEXTS
    ]
    assert batch_scores == pytest.approx(single_row_scores, abs=1e-12)
    assert batch_scores[0] == batch_scores[1]


def test_training_ignores_invalid_labels_duplicates_and_row_order(spark):
    docs_df = make_documents(spark, [prose(30, 1), junk(30, 2), None])
    clean_labels = [(0, 1), (1, 0), (2, 0)]
    dirty_labels = [*clean_labels[::-1], (0, 1), (0, None), (None, 1), (77, 0)]
    expected = fit_quality_model(docs_df, make_labels_df(spark, clean_labels), steps=5)
    actual = fit_quality_model(
        docs_df.union(docs_df), make_labels_df(spark, dirty_labels), steps=5, max_rows=3
    )
    assert all(map(np.array_equal, expected, actual))


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = make_documents(spark, ["some text", None])
    model = fit_quality_model(docs_df, make_labels_df(spark, []))
    assert collect_column(score_quality(docs_df, model), "score") == [0.5, 0.5]
