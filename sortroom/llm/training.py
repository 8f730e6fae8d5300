"""Shared classifier training utilities: bounded sampling of labelled texts and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from sortroom.llm.batches import map_texts
from sortroom.llm.columns import empty_if_null
from sortroom.llm.shingles import shingles
from sortroom.operators.sizing import create_local_dataframe, repartition_if_small
from sortroom.storage import staged

_SHINGLE_WORDS, _COMPARED_SHINGLES = 3, 12
_LBFGS_HISTORY_SIZE = 12


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_docs`` texts totalling at most ``max_bytes``, as ``text_hash``, ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label``; values other than 0 and 1 are ignored. Texts are never truncated
    and are selected in hash order, so the sample is deterministic. Exact duplicates are kept once, or dropped
    entirely if their labels conflict. Near duplicates are also deduplicated to avoid overfitting to repeated text.
    """
    texts_df = docs.select("doc_id", empty_if_null("text").alias("text")).withColumn(
        "text_hash", xxhash64("text")
    )
    valid_labels_df = labels.select(
        "doc_id", col("label").cast("int").alias("label")
    ).where("label IN (0, 1)")
    candidates_df = (
        texts_df.select("doc_id", "text_hash", octet_length("text").alias("bytes"))
        .join(valid_labels_df, "doc_id")
        .groupBy("text_hash", "bytes")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("label").alias("label"),
            F.max("label").alias("other"),
        )
        .where("label = other")
    )
    selected_rows, remaining_bytes = [], max_bytes
    for row in candidates_df.orderBy("text_hash").limit(max_docs).collect():
        if row.bytes <= remaining_bytes:
            selected_rows.append(row.asDict())
            remaining_bytes -= row.bytes
    keys_df = create_local_dataframe(
        docs.sparkSession,
        selected_rows,
        candidates_df.select("doc_id", "text_hash", "label").schema,
    )
    sample_df = texts_df.join(broadcast(keys_df), ["doc_id", "text_hash"]).select(
        "text_hash", "text", "label"
    )
    return _drop_near_duplicates(
        repartition_if_small(staged(sample_df.distinct(), "sample"))
    )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. ``objective`` must return its value and gradient."""
    x, history = x0, deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(x)
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(30):
            new_value, new_gradient = objective(x + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        if not value - new_value > 1e-7 * max(abs(value), 1):
            break
        if step @ (gradient_delta := new_gradient - gradient) > 1e-12:
            history.append((step, gradient_delta))
        x = x + step
        value = new_value
        gradient = new_gradient
    return x


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Drop a text if more than half of its bottom-k sketch appears in earlier sketches, in ``text_hash`` order."""

    def compute_sketches(texts: list[bytes]) -> list[np.ndarray]:
        return [
            shingles(text, _SHINGLE_WORDS)[:_COMPARED_SHINGLES].view(np.int64)
            for text in texts
        ]

    sketches_df = sample_df.select(
        "text_hash", map_texts("text", lambda: compute_sketches, "array<bigint>")
    )
    seen_shingles, unique_rows = set(), []
    for text_hash, sketch in sorted(sketches_df.collect()):
        if 2 * len(seen_shingles.intersection(sketch)) <= len(sketch):
            unique_rows.append({"text_hash": text_hash})
        seen_shingles.update(sketch)
    return sample_df.join(
        broadcast(
            create_local_dataframe(
                sample_df.sparkSession, unique_rows, "text_hash bigint"
            )
        ),
        "text_hash",
    )


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
