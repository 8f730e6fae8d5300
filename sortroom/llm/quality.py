"""Score document quality with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its emission score is linear in its own features and those of the
adjacent lines, and learned transition weights link consecutive labels (Lafferty, McCallum and
Pereira, 2001). A document's score is the expected fraction of its characters in good lines.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from sortroom.llm.batches import map_texts
from sortroom.llm.columns import unique_column_name
from sortroom.llm.line_features import FEATURE_COLUMNS, LineFeatureExtractor
from sortroom.llm.training import minimize, sigmoid, sample_training_data

BAD, GOOD, HIDDEN = 0, 1, -1
THRESHOLD = 0.5
MAX_TRAINING_DOCS = 4_000
MAX_TRAINING_BYTES = 12 << 20

# A document's line feature matrix and its per-line labels.
LabelledSequence = tuple[np.ndarray, np.ndarray]

_NUM_FEATURES = len(FEATURE_COLUMNS) - 1
_L2_PENALTY = 1.0
_TRAINING_STEPS = 60
_MAX_EMISSION_SCORE = 100.0


@dataclass(frozen=True)
class QualityModel:
    """CRF parameters. ``weights`` has one row each for the previous, current and next line's standardised features."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def evidence(self, lines: LineBatch) -> np.ndarray:
        """Return each line's emission score: its log odds of being good, before applying transitions."""
        inputs = lines.with_neighbours((lines.features - self.center) / self.scale)
        return (inputs * self.weights.ravel()).sum(axis=1) + self.bias


class LineBatch:
    """The concatenated line features of a batch of documents."""

    def __init__(self, tables: list[np.ndarray]) -> None:
        rows = np.concatenate([np.zeros((0, len(FEATURE_COLUMNS))), *tables])
        self.counts = np.array([len(table) for table in tables], np.intp)
        self.lengths = rows[:, 0]
        self.features = rows[:, 1:]
        self.document = np.repeat(np.arange(len(tables)), self.counts)
        self.before = (
            np.arange(len(rows)) - (np.cumsum(self.counts) - self.counts)[self.document]
        )
        self.after = self.counts[self.document] - 1 - self.before

    def with_neighbours(self, values: np.ndarray) -> np.ndarray:
        previous = np.roll(values, 1, axis=0) * (self.before > 0)[:, None]
        following = np.roll(values, -1, axis=0) * (self.after > 0)[:, None]
        return np.hstack([previous, values, following])

    def totals(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.document, values, minlength=len(self.counts))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> QualityModel:
    """Train on document-level labels (``label`` is 1 for good), using a bounded sample from ``sample_training_data``.

    A label applies only to a document's longest lines, covering half of its characters. The other
    lines are latent and marginalised out, so a bad page may have a good footer. To provide examples
    of label transitions, each bad document's labelled lines are also spliced into a good one's.
    With no labels, the model gives every line a probability of 0.5.
    """

    def make_extractor() -> Callable[[list[bytes]], list[bytes]]:
        extract_features = LineFeatureExtractor()
        return lambda texts: [table.tobytes() for table in extract_features(texts)]

    sample = sample_training_data(docs, labels, max_docs, max_bytes)
    rows = sorted(
        sample.select(
            "text_hash",
            "label",
            map_texts("text", make_extractor, "binary").alias("table"),
        ).collect()
    )
    tables = [
        np.frombuffer(row.table, np.float32).reshape(-1, len(FEATURE_COLUMNS))
        for row in rows
    ]
    labelled = ((table, row.label) for table, row in zip(tables, rows) if len(table))
    sequences = [
        (table, np.where(_longest_lines_mask(table[:, 0]), label, HIDDEN))
        for table, label in labelled
    ]
    return fit_crf(sequences + _splice_sequences(sequences))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``line_scores``, the probability that each non-blank line is good.

    All rows are preserved, including duplicates, and there is no shuffle. Only ``text`` is used, without
    truncation. Null, empty or blank texts score 0. Existing columns with either name are overwritten.
    """

    def make_scorer() -> Callable[[list[bytes]], list[dict]]:
        extract_features = LineFeatureExtractor()
        return lambda texts: _scores(LineBatch(extract_features(texts)), model)

    temp_col = unique_column_name(docs, "judged")
    scored = docs.withColumn(
        temp_col,
        map_texts("text", make_scorer, "score double, line_scores array<float>"),
    )
    return scored.withColumns(
        {field: col(temp_col)[field] for field in ("score", "line_scores")}
    ).drop(temp_col)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the input rows whose ``score_quality`` score is at least ``threshold``, unchanged."""
    packed = docs.select("text", struct("*").alias("document"))
    return (
        score_quality(packed, model)
        .where(col("score") >= threshold)
        .select("document.*")
    )


def fit_crf(sequences: list[LabelledSequence]) -> QualityModel:
    """Maximise the likelihood of the observed line labels, with L2 regularisation."""
    lines = LineBatch([table for table, _ in sequences])
    if not sequences:
        return QualityModel(
            np.zeros(_NUM_FEATURES),
            np.ones(_NUM_FEATURES),
            np.zeros((3, _NUM_FEATURES)),
            0.0,
            np.zeros((2, 2)),
        )
    center = lines.features.mean(axis=0)
    scale = np.maximum(lines.features.std(axis=0), 0.1)
    inputs = np.column_stack(
        [
            lines.with_neighbours((lines.features - center) / scale),
            np.ones(len(lines.lengths)),
        ]
    )
    labels = np.concatenate([labels for _, labels in sequences])
    allowed = np.array([labels != GOOD, labels != BAD])

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        emission_scores = inputs @ parameters[:-4]
        transitions = parameters[-4:].reshape(2, 2)
        unconstrained = forward_backward(lines, emission_scores, transitions)
        constrained = forward_backward(lines, emission_scores, transitions, allowed)
        gradient = np.concatenate(
            [
                (unconstrained.good - constrained.good) @ inputs,
                (unconstrained.moves - constrained.moves).ravel(),
            ]
        )
        penalty = _L2_PENALTY / 2 * parameters @ parameters
        return (
            unconstrained.log_total - constrained.log_total + penalty,
            gradient + _L2_PENALTY * parameters,
        )

    solution = minimize(objective, np.zeros(inputs.shape[1] + 4), _TRAINING_STEPS)
    return QualityModel(
        center,
        scale,
        solution[:-5].reshape(3, _NUM_FEATURES),
        float(solution[-5]),
        solution[-4:].reshape(2, 2),
    )


@dataclass(frozen=True)
class Posterior:
    """Each line's marginal probability of being good, the expected transition counts, and the log partition function."""

    good: np.ndarray
    moves: np.ndarray
    log_total: float


def forward_backward(
    lines: LineBatch,
    emission_scores: np.ndarray,
    transitions: np.ndarray,
    allowed: np.ndarray | bool = True,
) -> Posterior:
    """Compute the posterior over each document's label sequences, constrained by the mask ``allowed[label, line]``."""
    emission_scores = np.clip(
        emission_scores, -_MAX_EMISSION_SCORE, _MAX_EMISSION_SCORE
    )
    emissions = sigmoid(np.array([-emission_scores, emission_scores])) * allowed
    # potentials[a, b, t] is the weight of label b at line t after label a. First lines have no incoming transition.
    potentials = (
        np.where(lines.before > 0, np.exp(transitions)[:, :, None], 1.0) * emissions
    )
    forward = _prefix_products(potentials, lines.before).sum(axis=0)
    next_potentials = np.where(lines.after > 0, np.roll(potentials, -1, axis=2), 1.0)
    backward = _prefix_products(
        next_potentials.transpose(1, 0, 2)[:, :, ::-1], lines.after[::-1]
    ).sum(axis=0)[:, ::-1]

    forward_pairs = np.roll(forward, 1, axis=1)[:, None, :] * potentials
    pair_marginals = forward_pairs * backward
    pair_marginals /= pair_marginals.sum(axis=(0, 1))
    log_partition = (
        np.log(forward_pairs.sum(axis=(0, 1))).sum()
        + np.logaddexp(0, emission_scores).sum()
    )
    return Posterior(
        pair_marginals[:, GOOD].sum(axis=0),
        (pair_marginals * (lines.before > 0)).sum(axis=2),
        float(log_partition),
    )


def _prefix_products(matrices: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the cumulative product of each document's 2 x 2 matrices at every line, normalised to sum to one.

    The stride doubles on each pass, so a document with a million lines takes twenty passes.
    """
    products = matrices / matrices.sum(axis=(0, 1))
    stride = 1
    while len(ends := np.flatnonzero(positions >= stride)):
        left = products.take(ends - stride, axis=2)
        right = products.take(ends, axis=2)
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, ends] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products


def _longest_lines_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the longest lines that cover half of a document, including ties."""
    sorted_lengths = -np.sort(-lengths)
    cumulative = np.cumsum(sorted_lengths, dtype=float)
    return lengths >= sorted_lengths[np.searchsorted(cumulative, cumulative[-1] / 2)]


def _splice_sequences(sequences: list[LabelledSequence]) -> list[LabelledSequence]:
    bad_tables, good_tables = (
        [table[labels == label] for table, labels in sequences if label in labels]
        for label in (BAD, GOOD)
    )
    spliced = []
    for bad_lines, good_lines in zip(bad_tables, good_tables):
        prefix, suffix = np.array_split(good_lines, 2)
        labels = np.repeat(
            [GOOD, BAD, GOOD], [len(prefix), len(bad_lines), len(suffix)]
        )
        spliced.append((np.vstack([prefix, bad_lines, suffix]), labels))
    return spliced


def _scores(lines: LineBatch, model: QualityModel) -> list[dict]:
    good_probs = forward_backward(lines, model.evidence(lines), model.transitions).good
    doc_scores = (
        lines.totals(good_probs * lines.lengths)
        / np.maximum(lines.totals(lines.lengths), 1)
    ).round(9)
    line_scores_by_doc = np.split(
        good_probs.astype(np.float32), np.cumsum(lines.counts)[:-1]
    )
    return [
        {"score": score, "line_scores": line_scores}
        for score, line_scores in zip(doc_scores, line_scores_by_doc)
    ]
