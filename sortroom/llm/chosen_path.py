"""Random trees for the chosen-path similarity join.

See Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each node samples
a few MinHash sketch positions and, for each one, partitions its documents into children by their
token at that position. With 1 / threshold positions on average, a pair at the threshold shares one
child per shared node in expectation, while less similar pairs are quickly separated.

A node is identified by the hash of its path, which also seeds its sampling. Each document can
therefore descend several levels independently, and a shuffle is needed only to compute node sizes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

from sortroom.llm.batches import splitmix64
from sortroom.llm.shingles import SKETCH_LENGTH, to_sketch_matrix

_FIRST_LEVELS, _LATER_LEVELS = 6, 4
# After the first levels, a pair at the threshold shares more than one child in expectation, so its
# survival probability has a lower bound regardless of tree depth.
_LATER_BRANCHING_FACTOR = 1.15
_MAX_LEVELS_PER_ROUND = 25
# Fraction of the false negative budget reserved for pairs whose sketches underestimate their similarity.
_SKETCH_FALSE_NEGATIVE_RATE = 0.001
_BATCH_ROWS = 512


@dataclass(frozen=True)
class BranchingRound:
    """A round of ``levels`` tree levels in which each node samples ``branching`` positions on average."""

    levels: int
    branching: float

    def apply(self, members: DataFrame) -> DataFrame:
        """Expand rows with a ``sketch`` and a list of ``nodes`` into one row per descendant ``node`` reached."""
        passthrough_fields = [
            field
            for field in members.schema.toNullable()
            if field.name not in ("sketch", "nodes")
        ]
        passthrough_cols = [field.name for field in passthrough_fields]

        def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _BATCH_ROWS):
                    rows = batch.slice(start, _BATCH_ROWS)
                    sketches = to_sketch_matrix(rows["sketch"])
                    row_indexes = np.repeat(
                        np.arange(len(rows)), rows["nodes"].value_lengths().to_numpy()
                    )
                    row_indexes, nodes = self.walk(
                        sketches,
                        row_indexes,
                        rows["nodes"].flatten().to_numpy().view(np.uint64),
                    )
                    yield rows.select(passthrough_cols).take(row_indexes).append_column(
                        "node", pa.array(nodes.view(np.int64))
                    )

        return members.mapInArrow(
            descend, StructType(passthrough_fields).add("node", LongType())
        )

    def walk(
        self, sketches: np.ndarray, row_indexes: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (sketch row index, node) pairs into the pairs reached after descending ``levels`` levels."""
        for _ in range(self.levels):
            seeds = splitmix64(nodes)
            counts = (self.branching + (seeds >> 32) / 2**32).astype(np.intp)
            row_indexes = np.repeat(row_indexes, counts)
            offsets = np.repeat(np.cumsum(counts) - counts, counts)
            branch_hashes = splitmix64(
                np.repeat(seeds, counts)
                + (np.arange(len(row_indexes)) - offsets).view(np.uint64)
            )
            nodes = (
                branch_hashes
                ^ sketches[row_indexes, (branch_hashes >> 32) % SKETCH_LENGTH]
            )
        return row_indexes, splitmix64(nodes)

    def survival(self, match_rate: np.ndarray, survival_prob: np.ndarray) -> np.ndarray:
        """Return the probability that a pair sharing a node shares a leaf, given ``survival_prob`` after this round."""
        frac_part, int_part = math.modf(self.branching)
        for _ in range(self.levels):
            miss_prob = 1 - match_rate * survival_prob
            survival_prob = 1 - miss_prob**int_part * (
                1 - frac_part + frac_part * miss_prob
            )
        return survival_prob


@dataclass(frozen=True)
class ChosenPathForest:
    """Independent trees in which a pair at ``threshold`` shares a leaf with probability at least ``recall``."""

    threshold: float
    recall: float

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")

    @property
    def first(self) -> BranchingRound:
        return BranchingRound(_FIRST_LEVELS, 1 / self.threshold)

    @property
    def later(self) -> BranchingRound:
        return BranchingRound(_LATER_LEVELS, _LATER_BRANCHING_FACTOR / self.threshold)

    @property
    def inseparable_share(self) -> float:
        """Fraction of its ancestor's documents above which a node's texts are considered too similar to split."""
        return (0.9 * self.threshold) ** _LATER_LEVELS

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching sketch tokens, which a pair at the threshold reaches with high probability."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()),
                (1 - self.recall) * _SKETCH_FALSE_NEGATIVE_RATE,
            )
        )

    def trees(self) -> int:
        """Return the number of trees needed for the target recall, given that all trees use the same sketch."""
        match_counts = np.arange(SKETCH_LENGTH + 1)
        match_probs = self._agreement_chances()
        survival_prob = (match_counts >= self.least_agreement).astype(float)
        for branching_round in [self.later] * _MAX_LEVELS_PER_ROUND + [self.first]:
            survival_prob = branching_round.survival(
                match_counts / SKETCH_LENGTH, survival_prob
            )
        for num_trees in range(1, 10_000):
            if match_probs @ (1 - survival_prob) ** num_trees <= 1 - self.recall:
                return num_trees
        raise ValueError(
            f"{SKETCH_LENGTH} tokens cannot give a recall of {self.recall} at {self.threshold}"
        )

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching sketch tokens for a pair at the threshold."""
        match_counts = np.arange(SKETCH_LENGTH + 1)
        coefficients = np.array(
            [float(math.comb(SKETCH_LENGTH, count)) for count in match_counts]
        )
        return (
            coefficients
            * self.threshold**match_counts
            * (1 - self.threshold) ** (SKETCH_LENGTH - match_counts)
        )
