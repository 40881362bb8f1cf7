"""Secret detection and redaction using regex rules and a character-level convolutional network."""

import math
import string
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    least,
    left,
    lit,
    make_valid_utf8,
    pmod,
    right,
    xxhash64,
)

from crewledger.functions.columns import all_not_null
from crewledger.llm.convnet import Chunks, ConvNet, sigmoid
from crewledger.llm.frames import map_texts
from crewledger.llm.secret_patterns import (
    CANDIDATE_PATTERNS,
    CONTEXT_CHARS,
    RULES,
    extract_with_context,
)
from crewledger.llm.sharded_training import train_in_shards
from crewledger.sources.scratch import materialize

_SET_HIGH_BIT = bytes(byte | 0x80 for byte in range(256))
_FOLDS = 4
_MASK_RATE = 0.1
_CONTEXT_COLUMNS = ("before", "value", "after")

# Histogram bin widths. A probability of 0.5 falls exactly on a bin edge.
_LOGIT_BIN, _PROBABILITY_BIN = 2**-8, 2**-16


class Finding(NamedTuple):
    """A span in code points, end exclusive. An assignment's secret begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    probability: float


_FINDINGS_SCHEMA = "findings array<struct<kind string, start int, end int, value_start int, probability double>>"
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        zip(
            Finding._fields,
            [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.float64()],
        )
    )
)


class SecretModel(NamedTuple):
    """A network with its Platt scaling coefficients and decision threshold.

    ``recall`` is the cross-validated, end-to-end recall over all labelled secrets, so a secret
    that is never extracted as a candidate counts as a false negative.
    """

    network: ConvNet
    slope: float = 1.0
    intercept: float = 0.0
    threshold: float = math.inf
    recall: float = math.nan

    def probabilities(self, candidates: Iterable[tuple[str, str, str]]) -> np.ndarray:
        """Return the probability that each ``(before, value, after)`` candidate is a secret."""
        return sigmoid(
            self.slope * self.network.logits(_encode_candidates(candidates))
            + self.intercept
        )


class _Histogram(NamedTuple):
    """The minimum score, label, count and total weight of each bin, by descending score."""

    lowest: np.ndarray
    labels: np.ndarray
    counts: np.ndarray
    weights: np.ndarray


def fit_secret_model(
    findings: DataFrame,
    *,
    min_recall: float = 0.99,
    rows_per_shape: int = 1_000,
    steps: int = 1_200,
) -> SecretModel:
    """Fit a model to ``findings`` with columns ``before``, ``value``, ``after`` and ``label``.

    Every distinct finding is used in full for both training and calibration, and none is collected
    to the driver. A network is overconfident on its training data, so calibration uses out-of-fold
    scores: each fold is scored by a separate network trained on the other folds.

    The threshold is 0.5, or lower if needed for an end-to-end scan to reach ``min_recall`` with
    both the fold models and the final network. If too few secrets are extracted as candidates for
    that, ``min_recall`` applies only to those that are, and the model's ``recall`` reflects the
    shortfall.

    Findings with the same label and the same character classes in their value have their total
    weight capped at ``rows_per_shape``, so that common values such as dates do not outweigh a rare
    key format. ``min_recall`` applies to both weighted and unweighted recall.

    Null contexts are treated as empty, and rows without a value or a label of 0 or 1 are ignored.
    Unless both labels occur, the model reports nothing. If all examples of a label fall in one
    fold, that fold is scored by the final network, and ``recall`` may be overestimated.
    """
    fold = pmod(xxhash64(*_CONTEXT_COLUMNS), _FOLDS)
    examples = _weight_findings(findings, rows_per_shape).withColumn("fold", fold)
    network, fold_models = _train_with_fold_models(examples, steps)

    logits = _build_score_histogram(
        examples,
        fold_models,
        lambda batch, net: net.logits(_encode_candidates(batch)),
        _LOGIT_BIN,
    )
    if set(logits.labels) != {0, 1}:
        return SecretModel(network)
    coefficients = _calibrate(logits.lowest, logits.labels, logits.weights)

    def score_in_text(batch: list[tuple[str, str, str]], net: ConvNet) -> np.ndarray:
        return _probabilities_in_text(batch, SecretModel(net, *coefficients))

    secrets = examples.filter(col("label") == 1)
    out_of_fold = _build_score_histogram(
        secrets, fold_models, score_in_text, _PROBABILITY_BIN
    )
    in_sample = _build_score_histogram(
        secrets, [network] * _FOLDS, score_in_text, _PROBABILITY_BIN
    )
    threshold = min(
        _select_threshold(bins.lowest, sizes, min_recall)
        for bins in (out_of_fold, in_sample)
        for sizes in (bins.counts, bins.weights)
    )
    recall = np.average(out_of_fold.lowest >= threshold, weights=out_of_fold.counts)
    return SecretModel(network, *coefficients, threshold, float(recall))


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``findings`` column of the secrets in ``text``, sorted by start, then ``RULES`` order.

    Every rule match is reported. The network scores every candidate: any value after a cue such as
    ``pwd=`` or ``the password is``, and any sequence of eight or more key characters with a digit
    or an inner capital. Candidates that meet the threshold and are not contained in another match
    are reported with kind ``model``. Null texts have no findings. No shuffle is required.
    """
    return map_texts(
        docs,
        lambda texts: [pa.array(_scan_texts(texts, model), _FINDINGS_TYPE)],
        _FINDINGS_SCHEMA,
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each value that ``find_secrets`` reports in ``text``. Nulls are preserved."""

    def redact(texts: pa.Array) -> Sequence[pa.Array]:
        pairs = zip(
            texts.cast(pa.large_binary()).to_pylist(), _scan_texts(texts, model)
        )
        redacted = [
            _redact(text, findings, placeholder) if findings else text
            for text, findings in pairs
        ]
        return [pa.array(redacted, pa.binary()).view(pa.string())]

    return map_texts(docs, redact, "text string")


def _scan_texts(texts: pa.Array, model: SecretModel) -> list[list[Finding]]:
    return [
        _merge_findings(
            rule_findings,
            [
                finding
                for finding in candidates
                if finding.probability >= model.threshold
            ],
        )
        for rule_findings, candidates in _score_candidates(texts, model)
    ]


def _score_candidates(
    texts: pa.Array, model: SecretModel
) -> Iterable[tuple[list[Finding], list[Finding]]]:
    """Return the rule matches and all scored candidates for each text."""
    rule_findings: list[list[Finding]] = [[] for _ in range(len(texts))]
    for rule in RULES:
        for row, match in rule.matches(texts):
            rule_findings[row].append(
                Finding(rule.kind, *match.span(), match.start("value"), 1.0)
            )

    model_findings: list[list[Finding]] = [[] for _ in range(len(texts))]
    candidates = [
        (pattern.kind, *hit)
        for pattern in CANDIDATE_PATTERNS
        for hit in pattern.matches(texts)
    ]
    probabilities = model.probabilities(
        extract_with_context(match) for *_, match in candidates
    )
    for (kind, row, match), probability in zip(candidates, probabilities.tolist()):
        start, end = match.span("value")
        model_findings[row].append(Finding(kind, start, end, start, probability))
    return zip(rule_findings, model_findings)


def _merge_findings(
    rule_findings: list[Finding], model_findings: list[Finding]
) -> list[Finding]:
    rule_findings.sort(key=lambda finding: finding.start)
    starts = [finding.start for finding in rule_findings]
    max_ends = list(
        accumulate((finding.end for finding in rule_findings), max, initial=0)
    )
    accepted, last_end = [], 0
    for candidate in sorted(
        model_findings, key=lambda finding: (finding.start, -finding.end)
    ):
        if candidate.end > max(
            last_end, max_ends[bisect_right(starts, candidate.start)]
        ):
            accepted.append(candidate)
            last_end = candidate.end
    return sorted(rule_findings + accepted, key=lambda finding: finding.start)


def _probabilities_in_text(
    secrets: list[tuple[str, str, str]], model: SecretModel
) -> np.ndarray:
    """Return the highest probability of any span covering each secret, or -1 if there is none.

    A span need not cover the secret's leading or trailing punctuation.
    """
    texts = pa.array(["".join(secret) for secret in secrets], pa.string())
    max_probabilities = []
    for (before, value, _), (rule_findings, candidates) in zip(
        secrets, _score_candidates(texts, model)
    ):
        stripped = value.strip(string.punctuation) or value
        start = len(before) + value.index(stripped)
        covering = [
            span
            for span in rule_findings + candidates
            if span.start <= start <= span.end - len(stripped)
        ]
        max_probabilities.append(
            max((span.probability for span in covering), default=-1.0)
        )
    return np.array(max_probabilities)


def _redact(raw: bytes, findings: list[Finding], placeholder: str) -> bytes:
    text = raw.decode(errors="replace")
    parts, last_end = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in findings
    ):
        if start >= last_end:
            parts += [text[last_end:start], placeholder]
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]]).encode()


def _encode_candidates(candidates: Iterable[tuple[str, str, str]]) -> Chunks:
    """Encode one byte per character. The high bit distinguishes the value from its context."""
    encoded = [
        before[-CONTEXT_CHARS:].encode("ascii", "replace")
        + value.encode("ascii", "replace").translate(_SET_HIGH_BIT)
        + after[:CONTEXT_CHARS].encode("ascii", "replace")
        for before, value, after in candidates
    ]
    return Chunks.of(pa.array(encoded, pa.large_binary()))


def _mask_random_chars(batch: Chunks, random: np.random.Generator) -> Chunks:
    """Mask random characters at each training step so the network does not memorise values."""
    is_masked = random.random(batch.symbols.shape) < _MASK_RATE
    return batch._replace(
        symbols=np.where(is_masked, batch.symbols & ~0x7F, batch.symbols)
    )


def _rows_to_candidates(rows: pa.StructArray) -> list[tuple[str, str, str]]:
    return list(zip(*[rows.field(name).to_pylist() for name in _CONTEXT_COLUMNS]))


def _weight_findings(findings: DataFrame, rows_per_shape: int) -> DataFrame:
    """Truncate contexts to ``CONTEXT_CHARS``, deduplicate findings and add a ``weight`` column."""
    labelled = findings.filter(all_not_null("value", "label")).fillna(
        "", ["before", "after"]
    )
    normalized = labelled.select(
        right(make_valid_utf8("before"), lit(CONTEXT_CHARS)).alias("before"),
        make_valid_utf8("value").alias("value"),
        left(make_valid_utf8("after"), lit(CONTEXT_CHARS)).alias("after"),
        col("label").cast("int"),
    )
    char_classes = ("[a-f]", "[g-z]", "[A-Z]", "[0-9]", "[.]", "[-]", "[_/+]")
    shape = xxhash64(
        "label", *[col("value").rlike(char_class) for char_class in char_classes]
    )
    deduplicated = normalized.filter(col("label").isin(0, 1)).distinct()
    examples = materialize(deduplicated.withColumn("shape", shape))
    weight = least(rows_per_shape / count("*"), lit(1.0))
    weights = materialize(examples.groupBy("shape").agg(weight.alias("weight")))
    return examples.join(broadcast(weights), "shape").drop("shape")


def _train_with_fold_models(
    examples: DataFrame, steps: int
) -> tuple[ConvNet, list[ConvNet]]:
    """Train a final network on all examples, and one per fold with that fold held out.

    A fold falls back to the final network if it is empty or the other folds lack either label.
    """

    def train(train_df: DataFrame) -> ConvNet:
        return train_in_shards(
            train_df,
            lambda rows: _encode_candidates(_rows_to_candidates(rows)),
            steps,
            _mask_random_chars,
        )

    fold_labels = examples.select("fold", "label").distinct().collect()
    inheritable = inheritable_thread_target(examples.sparkSession)
    with ThreadPoolExecutor(_FOLDS + 1) as pool:
        final_future = pool.submit(inheritable(train), examples)
        fold_futures = {
            fold: pool.submit(inheritable(train), examples.filter(col("fold") != fold))
            for fold in {row.fold for row in fold_labels}
            if {row.label for row in fold_labels if row.fold != fold} == {0, 1}
        }
    return final_future.result(), [
        fold_futures.get(fold, final_future).result() for fold in range(_FOLDS)
    ]


def _build_score_histogram(
    examples: DataFrame,
    fold_models: list[ConvNet],
    score_fn: Callable[[list[tuple[str, str, str]], ConvNet], np.ndarray],
    bin_width: float,
) -> _Histogram:
    """Score each example on the executors with its fold's model and collect a histogram.

    Scores are bounded, so the number of bins collected is bounded too.
    """

    def score_rows(
        value: pa.Array, before: pa.Array, after: pa.Array, folds: pa.Array
    ) -> Sequence[np.ndarray]:
        rows = pa.StructArray.from_arrays([before, value, after], _CONTEXT_COLUMNS)
        scores = np.empty(len(rows))
        for fold in folds.unique().to_pylist():
            is_in_fold = folds.to_numpy() == fold
            scores[is_in_fold] = score_fn(
                _rows_to_candidates(rows.filter(is_in_fold)), fold_models[fold]
            )
        return [scores]

    scored = map_texts(
        examples, score_rows, "score double", ["value", "before", "after", "fold"]
    )
    bins = scored.groupBy(
        floor(col("score") / bin_width), col("label").alias("labels")
    ).agg(
        F.min("score").alias("lowest"),
        count("*").alias("counts"),
        F.sum("weight").alias("weights"),
    )
    table = bins.toArrow().sort_by([("lowest", "descending"), ("labels", "ascending")])
    return _Histogram(*[table[name].to_numpy() for name in _Histogram._fields])


def _select_threshold(
    probabilities: np.ndarray, sizes: np.ndarray, min_recall: float
) -> float:
    """Return the bin edge, at most 0.5, to use as the threshold for ``min_recall``.

    Expects bins of secrets by descending probability, with -1 for secrets no scan can detect.
    """
    is_detectable = probabilities >= 0
    total = sizes.sum()
    detectable = sizes[is_detectable].sum()
    denominator = total if detectable >= min_recall * total else detectable
    is_needed = is_detectable & (np.cumsum(sizes) - sizes < min_recall * denominator)
    return float(
        probabilities[is_needed].min(initial=0.5) // _PROBABILITY_BIN * _PROBABILITY_BIN
    )


def _calibrate(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept with Newton's method.

    Soft targets keep the coefficients finite when the classes are perfectly separable.
    """
    positives = weights @ labels
    negatives = weights @ (1 - labels)
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(60):
        fitted = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (weights * fitted * (1 - fitted)) @ inputs + 1e-3 * np.eye(
            2
        )
        coefficients -= 0.5 * np.linalg.solve(
            hessian, inputs.T @ (weights * (fitted - targets))
        )
    return float(coefficients[0]), float(coefficients[1])
