"""Score toxicity with a linear classifier on naive Bayes-weighted character n-grams.

Each feature indicates the presence of a within-word n-gram, scaled by the log ratio of its frequency
in toxic and non-toxic texts. Logistic regression is fitted on these features (Wang and Manning,
"Baselines and bigrams", 2012). N-grams are robust to misspelling and inflection, and need no word list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, try_divide

from sortroom.llm.batches import (
    chunk_texts,
    to_code_points,
    decode_utf8,
    map_texts,
    encode_utf8,
)
from sortroom.llm.training import minimize, sigmoid, sample_training_data

NGRAM_LENGTHS = range(3, 9)
THRESHOLD = 0.3
MAX_FEATURES = 4_000
MAX_TRAINING_DOCS = 20_000
MAX_TRAINING_BYTES = 48 << 20

_SMOOTHING = 1.0
# Chi-square critical value for p = 1e-5.
_MIN_CHI_SQUARE = 19.5
_L2_PENALTY = 4.0
_TRAINING_STEPS = 200

_HASH_BITS = 40
_FILTER_BITS = 20
_ROLLING_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BMP_SIZE = 0x10000
_COUNT_BUFFER_SIZE = 4_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the selected n-grams, with their log-count ratios and regression weights."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float


class NgramHasher:
    """Hashes the character n-grams of lowercased words, each padded with a space on both sides."""

    def __init__(self, wanted: np.ndarray | None = None) -> None:
        chars = (chr(code_point) for code_point in range(_BMP_SIZE))
        self._folded = np.array(
            [ord(char.lower()[0]) * char.isalnum() for char in chars], np.uint64
        )
        self._wanted = wanted
        if wanted is not None:
            self._may_be_wanted = np.zeros(1 << _FILTER_BITS, bool)
            self._may_be_wanted[wanted >> (_HASH_BITS - _FILTER_BITS)] = True

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text index, n-gram hash) pairs as two arrays, restricted to ``wanted`` if given."""
        padded = [f" {decode_utf8(text)} " for text in texts]
        ends = np.cumsum([len(text) for text in padded])
        symbols = self._folded.take(to_code_points("".join(padded)), mode="clip")
        keys = [
            np.searchsorted(ends, offsets, "right") << _HASH_BITS | ngrams
            for offsets, ngrams in self._ngrams(symbols)
        ]
        keys = np.sort(np.concatenate(keys))
        keys = keys[np.diff(keys, prepend=-1) != 0]
        return keys >> _HASH_BITS, keys & ((1 << _HASH_BITS) - 1)

    def _ngrams(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        is_alnum = symbols > 0
        rolling_hashes = (symbols + 1) * _ROLLING_HASH_MULTIPLIER
        in_one_word = np.ones(len(symbols), bool)
        for length in range(2, NGRAM_LENGTHS.stop):
            rolling_hashes = (
                rolling_hashes[:-1] + symbols[length - 1 :]
            ) * _ROLLING_HASH_MULTIPLIER
            in_one_word = in_one_word[:-1] & (is_alnum[length - 2 : -1] | (length == 2))
            if length in NGRAM_LENGTHS:
                mask = in_one_word
                if self._wanted is not None:
                    mask = (
                        mask
                        & self._may_be_wanted[
                            (rolling_hashes >> (64 - _FILTER_BITS)).view(np.int64)
                        ]
                    )
                offsets = np.flatnonzero(mask)
                ngrams = (rolling_hashes[offsets] >> (64 - _HASH_BITS)).view(np.int64)
                is_selected = (
                    slice(None) if self._wanted is None else self._is_wanted(ngrams)
                )
                yield offsets[is_selected], ngrams[is_selected]

    def _is_wanted(self, ngrams: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._wanted, ngrams) < np.searchsorted(
            self._wanted, ngrams, "right"
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_bytes: int = MAX_TRAINING_BYTES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit a model on whole documents sampled by ``sample_training_data``. A ``label`` of 1 means toxic.

    Spark counts the n-grams and selects up to ``max_features`` that are significantly more frequent in
    toxic texts, since benign text around an insult does not make it less toxic. Only n-gram presence is
    collected to the driver for the regression. With no toxic labels, no text is predicted toxic.
    """
    sample_df = sample_training_data(docs, labels, max_docs, max_bytes)
    toxic_total, non_toxic_total = sample_df.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    top_ngrams_df = (
        sample_df.select(encode_utf8("text").alias("text"), "label")
        .mapInArrow(_count_ngrams, "ngram bigint, toxic bigint, other bigint")
        .groupBy("ngram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .withColumn("chi_square", _signed_chi_square(toxic_total, non_toxic_total))
        .where(col("chi_square") >= _MIN_CHI_SQUARE)
        .orderBy(desc("chi_square"), "ngram")
        .limit(max_features)
    )
    ngram_counts = np.array(
        sorted(top_ngrams_df.select("ngram", "toxic", "other").collect()), np.int64
    ).reshape(-1, 3)
    ngrams = ngram_counts[:, 0].copy()
    ratios = log_count_ratios(
        ngram_counts[:, 1], ngram_counts[:, 2], toxic_total, non_toxic_total
    )

    def build_extractor() -> Callable[[list[bytes]], list[bytes]]:
        hasher = NgramHasher(ngrams)

        def extract_features(texts: list[bytes]) -> list[bytes]:
            doc_indices, hashes = hasher(texts)
            feature_ids = np.searchsorted(ngrams, hashes).astype(np.int32)
            return [
                ids.tobytes()
                for ids in np.split(
                    feature_ids, np.searchsorted(doc_indices, np.arange(1, len(texts)))
                )
            ]

        return extract_features

    rows = sorted(
        sample_df.select(
            "text_hash",
            "label",
            map_texts("text", build_extractor, "binary").alias("features"),
        ).collect()
    )
    doc_features = [np.frombuffer(row.features, np.int32) for row in rows]
    return ToxicityModel(
        ngrams,
        ratios,
        *_fit_logistic_regression(
            doc_features, np.array([row.label for row in rows]), ratios
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that ``text`` is toxic.

    All rows are preserved, including duplicates, with no shuffle. The score depends only on the full text.
    Null or empty text scores the same as text with no selected n-grams. An existing ``score`` is overwritten.
    """

    def build_scorer() -> Callable[[list[bytes]], np.ndarray]:
        hasher = NgramHasher(model.ngrams)
        coefficients = model.ratios * model.weights

        def score_texts(texts: list[bytes]) -> np.ndarray:
            doc_indices, hashes = hasher(texts)
            return sigmoid(
                np.bincount(
                    doc_indices,
                    coefficients[np.searchsorted(model.ngrams, hashes)],
                    len(texts),
                )
                + model.bias
            )

        return score_texts

    return docs.withColumn("score", map_texts("text", build_scorer, "double"))


def log_count_ratios(
    toxic_counts: np.ndarray,
    non_toxic_counts: np.ndarray,
    toxic_total: int,
    non_toxic_total: int,
) -> np.ndarray:
    """Return the log ratio of each n-gram's smoothed relative document frequency in toxic and non-toxic texts."""

    def smoothed_frequency(count: np.ndarray, docs: int) -> np.ndarray:
        return (count + _SMOOTHING) / (docs + 2 * _SMOOTHING)

    return np.log(
        smoothed_frequency(toxic_counts, toxic_total)
        / smoothed_frequency(non_toxic_counts, non_toxic_total)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and non-toxic texts containing each n-gram, pre-aggregating before the shuffle."""

    def aggregate_counts(key_arrays: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
        return pa.record_batch(
            {
                "ngram": keys >> 1,
                "toxic": counts * (keys & 1),
                "other": counts * (~keys & 1),
            }
        )

    hasher, buffer = NgramHasher(), []
    for batch in batches:
        labels = batch["label"].to_numpy()
        for chunk in chunk_texts(batch["text"]):
            doc_indices, ngrams = hasher(chunk)
            buffer.append(ngrams << 1 | labels[doc_indices])
            labels = labels[len(chunk) :]
            if sum(map(len, buffer)) >= _COUNT_BUFFER_SIZE:
                yield aggregate_counts(buffer)
                buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _signed_chi_square(toxic_total: int, non_toxic_total: int) -> Column:
    """Return Pearson's chi-square for n-gram presence versus label, negated if the n-gram is rarer in toxic texts."""
    num_docs = float(toxic_total + non_toxic_total)
    doc_freq = col("toxic") + col("other")
    excess = col("toxic") * float(non_toxic_total) - col("other") * float(toxic_total)
    return try_divide(
        num_docs * excess * F.abs(excess),
        doc_freq * (num_docs - doc_freq) * toxic_total * non_toxic_total,
    )


def _fit_logistic_regression(
    doc_features: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression, adding an empty text as a non-toxic example."""
    labels = np.append(labels, 0)
    feature_ids = np.concatenate([*doc_features, np.zeros(0, np.int32)])
    doc_indices = np.repeat(
        np.arange(len(doc_features), dtype=np.int32), [len(ids) for ids in doc_features]
    )
    penalties = np.append(np.full(len(ratios), _L2_PENALTY), 0.01)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (
            np.bincount(
                doc_indices, (ratios * parameters[:-1])[feature_ids], len(labels)
            )
            + parameters[-1]
        )
        errors = sigmoid(logits) - labels
        gradient = np.append(
            np.bincount(feature_ids, errors[doc_indices], len(ratios)) * ratios,
            errors.sum(),
        )
        loss = (np.logaddexp(0, logits) - labels * logits).sum()
        return loss + penalties @ parameters**2 / 2, gradient + penalties * parameters

    solution = minimize(objective, np.zeros(len(penalties)), _TRAINING_STEPS)
    return solution[:-1], float(solution[-1])
