"""Helpers for applying Python functions to whole texts as Arrow UDFs with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import sortroom
from sortroom.llm.columns import empty_if_null

# Small enough for the arrays built from one chunk to fit in the CPU cache.
CHUNK_BYTES = 256 << 10

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sortroom)


def map_texts(
    text: Column | str,
    make_batch_fn: Callable[[], Callable[[list[bytes]], Sequence]],
    data_type: str,
) -> Column:
    """Map each text to a value using a batch function that ``make_batch_fn`` builds once per task.

    The batch function receives chunks of complete UTF-8 encoded texts, with nulls passed as empty texts.
    """
    result_type = DataType.fromDDL(data_type)
    arrow_type, batch_fn = to_arrow_type(result_type), None

    def apply(batch: pa.Array) -> pa.Array:
        nonlocal batch_fn
        if batch_fn is None:
            batch_fn = make_batch_fn()
        return pa.concat_arrays(
            [pa.array(batch_fn(chunk), arrow_type) for chunk in chunk_texts(batch)]
        )

    return arrow_udf(apply, result_type)(encode_utf8(text))


def encode_utf8(text: Column | str) -> Column:
    return empty_if_null(text).cast("binary")


def chunk_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Group consecutive texts into chunks of about ``CHUNK_BYTES``, without splitting any text."""
    chunk, size_bytes = [], 0
    for text in texts:
        chunk.append(text.as_py())
        size_bytes += len(chunk[-1])
        if size_bytes >= CHUNK_BYTES:
            yield chunk
            chunk, size_bytes = [], 0
    if chunk:
        yield chunk


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def decode_utf8(text: bytes) -> str:
    return text.decode(errors="replace")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 output function."""
    values = values + 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def permutation_multipliers(count: int) -> np.ndarray:
    """Return a column vector of odd multipliers, each defining a permutation of well-mixed 32-bit hashes."""
    return (splitmix64(np.arange(count, dtype=np.uint64)).astype(np.uint32) | 1)[
        :, None
    ]
