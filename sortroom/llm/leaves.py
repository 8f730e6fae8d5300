"""Brute-force step of the chosen-path join: compare all pairs of sketches within each leaf.

Pairs are materialized only within a task. The output maps each probe document to the blocks of
documents it must be verified against using its full set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from sortroom.llm.shingles import to_sketch_matrix


def find_candidate_probes(
    leaves: DataFrame, chunk_size: int, least_agreement: int
) -> DataFrame:
    """Return distinct probes: a ``doc``, its ``label`` and ``load``, and a ``block`` containing a candidate match.

    ``leaves`` has one row per member of a ``node``, with these four columns, its ``sketch``, and the node's
    ``size``, most common label (``major``) and count of members with that label (``alike``). Two members
    with different labels produce a probe if their sketches match in at least ``least_agreement`` tokens.
    """

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_probes(batch, least_agreement)
            for batch in _rebatch_by_tile(batches)
            if len(batch)
        )

    tiles = (
        _assign_tiles(leaves, chunk_size)
        .repartition("tile")
        .sortWithinPartitions("tile", "is_right", "is_major")
    )
    return tiles.mapInArrow(
        compare_sketches, "doc bigint, label bigint, load double, block bigint"
    ).distinct()


def _assign_tiles(leaves: DataFrame, chunk_size: int) -> DataFrame:
    """Assign members to tiles: one tile for a small leaf, or one per (left, right) chunk pair for a large leaf.

    Members with the most common label go in the last chunks, which are never paired with each other.
    Chunks consist of whole blocks, to avoid emitting the same probe from every chunk of a leaf.
    """
    is_major = col("label") == col("major")
    chunk = col("piece")
    other_chunk = col("other")
    num_major_chunks = ceil(col("alike") / chunk_size)
    num_minor_chunks = ceil((col("size") - col("alike")) / chunk_size)
    last_chunk = when(
        col("size") > chunk_size, num_minor_chunks + num_major_chunks - 1
    ).otherwise(0)
    block_hash = xxhash64("node", "block")
    assigned_chunk = when(
        is_major, last_chunk - pmod(block_hash, num_major_chunks)
    ).otherwise(pmod(block_hash, num_minor_chunks))
    last_paired_chunk = when(is_major, num_minor_chunks - 1).otherwise(last_chunk)
    return (
        leaves.withColumn("piece", assigned_chunk)
        .withColumn("other", explode(sequence(lit(0), last_paired_chunk)))
        .select(
            xxhash64(
                "node", least(chunk, other_chunk), greatest(chunk, other_chunk)
            ).alias("tile"),
            (chunk <= other_chunk).alias("is_left"),
            (chunk >= other_chunk).alias("is_right"),
            is_major.alias("is_major"),
            *("doc", "label", "load", "block", "sketch"),
        )
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield rows.slice(0, last_tile_start)
        pending = [rows.slice(last_tile_start)]
    yield from pending


def _build_probes(batch: pa.RecordBatch, least_agreement: int) -> pa.RecordBatch:
    """Build probes for candidate pairs, targeting the member with the most common label, or else the lower block id."""
    sketches = to_sketch_matrix(batch["sketch"])
    docs, labels, blocks = (
        batch[name].to_numpy() for name in ("doc", "label", "block")
    )
    is_major = _get_bool_array(batch, "is_major")
    doc_rows = _first_occurrence_indexes(docs)
    block_rows = _first_occurrence_indexes(blocks)

    pair_keys = [np.zeros(0, np.intp)]
    for left, right in _iter_tile_pairs(batch):
        labels_differ = labels[left] != labels[right]
        left = left[labels_differ]
        right = right[labels_differ]
        is_candidate = (sketches[left] == sketches[right]).sum(
            axis=1, dtype=np.uint16
        ) >= least_agreement
        left = left[is_candidate]
        right = right[is_candidate]
        probe_rows, target_rows = np.where(
            is_major[right] | (blocks[right] <= blocks[left]),
            (left, right),
            (right, left),
        )
        pair_keys.append(doc_rows[probe_rows] * len(batch) + block_rows[target_rows])
    probe_rows, target_rows = np.divmod(
        np.unique(np.concatenate(pair_keys)), len(batch)
    )
    return (
        batch.select(["doc", "label", "load"])
        .take(probe_rows)
        .append_column("block", batch["block"].take(target_rows))
    )


def _iter_tile_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indexes of (left, right) pairs within each tile, in order of increasing row distance."""
    tiles = batch["tile"].to_numpy()
    is_right = _get_bool_array(batch, "is_right")
    tile_ends = np.searchsorted(tiles, tiles, "right")
    left = np.flatnonzero(
        _get_bool_array(batch, "is_left") & ~_get_bool_array(batch, "is_major")
    )
    distance = 1
    while len(left := left[left + distance < tile_ends[left]]):
        paired_left = left[is_right[left + distance]]
        yield paired_left, paired_left + distance
        distance += 1


def _first_occurrence_indexes(values: np.ndarray) -> np.ndarray:
    _, first_indexes, inverse = np.unique(
        values, return_index=True, return_inverse=True
    )
    return first_indexes[inverse]


def _get_bool_array(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)
