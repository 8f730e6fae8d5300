"""Word shingling, MinHash sketches and exact Jaccard comparison of shingle sets."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from sortroom.llm.batches import permutation_multipliers, splitmix64

SKETCH_LENGTH = 256

_SHINGLES_PER_BLOCK = 1024


def shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``shingle_size``-word shingles. Shorter texts yield one."""
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    num_shingles = max(len(words) - shingle_size + 1, 1)
    hashes = word_hashes[:num_shingles].copy()
    for offset in range(1, min(shingle_size, len(words))):
        hashes *= 0x9E3779B97F4A7C15
        hashes += word_hashes[offset : offset + num_shingles]
    hashes = splitmix64(hashes)
    hashes.sort()
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def to_sketch_matrix(sketches: pa.Array) -> np.ndarray:
    """Convert binary sketches to a uint8 matrix with one row per sketch."""
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
        -1, SKETCH_LENGTH
    )


@dataclass(frozen=True)
class Shingling:
    """Links texts whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``."""

    words: int
    threshold: Fraction

    def shingles(self, text: bytes) -> np.ndarray:
        return shingles(text, self.words)

    def sketches(self, texts: list[bytes]) -> list[dict]:
        """Return each text's shingle count, shingle set digest and MinHash sketch (one byte per permutation)."""
        multipliers = permutation_multipliers(SKETCH_LENGTH).T
        records = []
        for shingles in map(self.shingles, texts):
            hashes32 = shingles.astype(np.uint32)[:, None]
            min_hashes = np.full(SKETCH_LENGTH, 0xFFFFFFFF, np.uint32)
            for start in range(0, len(hashes32), _SHINGLES_PER_BLOCK):
                np.minimum(
                    min_hashes,
                    (hashes32[start : start + _SHINGLES_PER_BLOCK] * multipliers).min(
                        axis=0
                    ),
                    out=min_hashes,
                )
            sketch = min_hashes.astype(np.uint8).tobytes()
            records.append(
                {
                    "n_shingles": len(shingles),
                    "digest": xxh3_128_digest(shingles),
                    "sketch": sketch,
                }
            )
        return records

    def are_linked(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Check each pair of texts against the threshold. Consecutive identical right texts are shingled once."""
        linked = []
        previous_right = None
        right_shingles = None
        for left, right in zip(left_texts, right_texts):
            if (right := right.as_py()) != previous_right:
                previous_right = right
                right_shingles = self.shingles(right)
            left_shingles = self.shingles(left.as_py())
            overlap = len(
                np.intersect1d(left_shingles, right_shingles, assume_unique=True)
            )
            linked.append(
                self._reaches_threshold(
                    overlap, len(left_shingles) + len(right_shingles)
                )
            )
        return pa.array(linked, pa.bool_())

    def links_in_tile(self, tile: pa.Table) -> pa.Table:
        """Find similarity edges between a tile's query texts (``is_guest``) and its other texts.

        Pairs already in the same connected component, through a shared ``label`` or an edge found
        here, are skipped, so a tile yields fewer edges than it has texts.
        """
        shingle_sets = [self.shingles(text.as_py()) for text in tile["text"]]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        shingle_sets, in_query = np.split(shingle_ids, np.cumsum(sizes)[:-1]), np.zeros(
            len(unique_shingles), bool
        )
        labels = tile["label"].to_numpy().copy()
        is_query = tile["is_guest"].to_numpy()

        edges = []
        for query in np.flatnonzero(is_query):
            passes_size_filter = self._reaches_threshold(
                np.minimum(sizes, sizes[query]), sizes + sizes[query]
            )
            candidates = np.flatnonzero(
                ~is_query & (labels != labels[query]) & passes_size_filter
            )
            if not len(candidates):
                continue
            in_query[shingle_sets[query]] = True
            hits = in_query[
                np.concatenate([shingle_sets[candidate] for candidate in candidates])
            ]
            in_query[shingle_sets[query]] = False
            overlaps = np.add.reduceat(
                hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
            )
            matched_labels = np.unique(
                labels[
                    candidates[
                        self._reaches_threshold(
                            overlaps, sizes[candidates] + sizes[query]
                        )
                    ]
                ]
            )
            edges += [(labels[query], label) for label in matched_labels]
            labels[np.isin(labels, matched_labels)] = labels[query]
        return pa.table(dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T)))

    def _reaches_threshold(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )
