"""Locality-sensitive document fingerprints for edit distance, using Order MinHash.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance"
(2019). Each k-mer is tagged with its occurrence number, so repeats are distinct. Each fingerprint slot
selects the lowest-ranked k-mers under its own hash function and records them in text order, so
reordered texts get different fingerprints even when they contain the same k-mers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, length, lit, regexp_extract_all, zip_with

from sortroom.llm.batches import (
    to_code_points,
    decode_utf8,
    map_texts,
    permutation_multipliers,
    splitmix64,
)

_DIGITS_PER_SLOT = 8
_KMERS_PER_BLOCK = 4096
_ROLLING_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class OrderMinHash:
    """Computes ``slots`` hashes, each over ``picks`` k-mers of ``kmer_length`` code points in text order."""

    kmer_length: int = 6
    picks: int = 2
    slots: int = 64

    def __post_init__(self) -> None:
        if min(self.kmer_length, self.picks, self.slots) < 1:
            raise ValueError("kmer_length, picks and slots must be positive")

    def of_texts(self, texts: list[bytes]) -> list[str]:
        multipliers = permutation_multipliers(self.slots)
        return [
            self._of_kmers(self._kmers(decode_utf8(text)), multipliers)
            for text in texts
        ]

    def _kmers(self, text: str) -> np.ndarray:
        """Return the 32-bit hash of the k-mer at each position. A text shorter than k counts as one k-mer."""
        symbols = to_code_points(text).astype(np.uint64) + 1
        num_kmers = max(len(symbols) - self.kmer_length + 1, 1)
        hashes = np.zeros(num_kmers, np.uint64)
        for offset in range(min(self.kmer_length, len(symbols))):
            hashes += symbols[offset : offset + num_kmers]
            hashes *= _ROLLING_HASH_MULTIPLIER
        return hashes >> 32

    def _of_kmers(self, kmers: np.ndarray, multipliers: np.ndarray) -> str:
        positions, occurrence_hashes = _hash_kmer_occurrences(kmers)
        selected_positions = np.sort(
            positions[_min_hash_indexes(occurrence_hashes, multipliers, self.picks)],
            axis=1,
        )
        slot_hashes = multipliers[:, 0].astype(np.uint64) << 32
        for column in kmers[selected_positions].T:
            slot_hashes = splitmix64(slot_hashes ^ column)
        return slot_hashes.astype(">u4").tobytes().hex()


def fingerprint(text: Column | str, scheme: OrderMinHash = OrderMinHash()) -> Column:
    """Return the fingerprint of the full text, with eight hex digits per slot. Null is treated as empty."""
    return map_texts(text, lambda: scheme.of_texts, "string")


def with_fingerprints(
    docs: DataFrame, scheme: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, without a shuffle.

    All rows are kept, including duplicates, and equal texts get equal fingerprints. Null is treated as
    empty, long texts are not truncated, and an existing ``fingerprint`` column is replaced.
    """
    return docs.withColumn("fingerprint", fingerprint("text", scheme))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots in two fingerprints, from 0 to 1, or null if either is null."""
    slots = [
        regexp_extract_all(side, lit(f".{{{_DIGITS_PER_SLOT}}}"), 0)
        for side in (left, right)
    ]
    num_matches = array_size(
        F.filter(zip_with(*slots, lambda a, b: a == b), lambda is_match: is_match)
    )
    return num_matches * _DIGITS_PER_SLOT / length(left)


def _hash_kmer_occurrences(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all positions and, for each, the hash of its (k-mer, occurrence number) pair."""
    indexes = np.arange(len(kmers), dtype=np.uint64)
    sorted_keys = np.sort(kmers << 32 | indexes)
    positions = sorted_keys & 0xFFFFFFFF
    sorted_keys ^= positions
    run_starts = indexes.copy()
    run_starts[1:] *= sorted_keys[1:] != sorted_keys[:-1]
    occurrence_numbers = indexes - np.maximum.accumulate(run_starts)
    return positions, splitmix64(sorted_keys | occurrence_numbers).astype(np.uint32)


def _min_hash_indexes(
    hashes: np.ndarray, multipliers: np.ndarray, k: int
) -> np.ndarray:
    """Return the indexes of the ``k`` smallest hashes per permutation. Blocks keep the rank matrix small."""
    starts = range(0, len(hashes), _KMERS_PER_BLOCK)
    block_candidates = [
        start
        + _bottom_k_columns(multipliers * hashes[start : start + _KMERS_PER_BLOCK], k)
        for start in starts
    ]
    if len(block_candidates) == 1:
        return block_candidates[0]
    candidates = np.hstack(block_candidates)
    return np.take_along_axis(
        candidates, _bottom_k_columns(multipliers * hashes[candidates], k), axis=1
    )


def _bottom_k_columns(ranks: np.ndarray, k: int) -> np.ndarray:
    rows = np.arange(len(ranks))
    columns = np.empty((len(ranks), min(k, ranks.shape[1])), np.intp)
    for column in columns.T:
        column[:] = ranks.argmin(axis=1)
        ranks[rows, column] = 0xFFFFFFFF
    return columns
