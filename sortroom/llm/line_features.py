"""Language-agnostic line features that distinguish prose from menus, all-caps text, symbols and repetition."""

from __future__ import annotations

import unicodedata
from collections import Counter

import numpy as np

from sortroom.llm.batches import to_code_points, decode_utf8

LOWER, UPPER, DIGIT, STOP, PAUSE, EXCLAMATION, SYMBOL, SPACE = range(8)
# Feature matrix columns: the line length in code points, followed by the line's features.
FEATURE_COLUMNS = (
    "length",
    *("lower", "upper", "digits", "stops", "pauses", "exclamations", "symbols"),
    *("short_words", "letterless_words", "repeated_words", "repeated_pairs"),
    *("log_length", "log_word_length", "ends_sentence", "starts_upper", "log_copies"),
)

_MAX_SHORT_WORD_LENGTH = 3
_BMP_SIZE = 0x10000


class LineFeatureExtractor:
    """Converts each text to a matrix with one row of ``FEATURE_COLUMNS`` per non-blank line."""

    def __init__(self) -> None:
        self._classes = np.array(
            [*(_classify_character(chr(code)) for code in range(_BMP_SIZE)), SYMBOL],
            np.uint8,
        )

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        documents = [
            [line for line in map(str.strip, decode_utf8(text).split("\n")) if line]
            for text in texts
        ]
        lines = [line for document in documents for line in document]
        features = np.zeros((0, len(FEATURE_COLUMNS)), np.float32)
        if lines:
            line_frequencies = [
                counts[line]
                for document in documents
                for counts in [Counter(document)]
                for line in document
            ]
            features = np.column_stack(
                [*self._measure(lines), np.log(line_frequencies)]
            ).astype(np.float32)
        return np.split(
            features, np.cumsum([len(document) for document in documents])[:-1]
        )

    def _measure(self, lines: list[str]) -> list[np.ndarray]:
        code_points = to_code_points("\n".join(lines) + "\n")
        char_classes = self._classes.take(code_points, mode="clip")
        lengths = np.array([len(line) for line in lines])
        line_starts = np.cumsum(lengths + 1) - lengths - 1
        hist_index = (
            np.repeat(np.arange(len(lines)) * (SPACE + 1), lengths + 1) + char_classes
        )
        class_counts = (
            np.bincount(hist_index, minlength=len(lines) * (SPACE + 1))
            .reshape(len(lines), -1)[:, :SPACE]
            .T
        )

        word_starts, word_ends = (
            np.flatnonzero(np.diff(char_classes != SPACE, prepend=False))
            .reshape(-1, 2)
            .T
        )
        first_word_indexes = np.searchsorted(word_starts, line_starts)
        word_counts = np.diff(first_word_indexes, append=len(word_starts))
        has_letter = np.minimum.reduceat(char_classes, word_starts) <= UPPER
        is_short = has_letter & (word_ends - word_starts <= _MAX_SHORT_WORD_LENGTH)
        line_indexes = np.repeat(np.arange(len(lines), dtype=np.uint64), word_counts)
        hashes = _hash_words(code_points * (char_classes != SPACE), word_starts)

        ratios = [
            *(class_counts / lengths),
            *(
                np.add.reduceat(flag, first_word_indexes, dtype=np.int64) / word_counts
                for flag in (is_short, ~has_letter)
            ),
            _count_repeats(hashes, line_indexes, len(lines)) / word_counts,
            _count_repeats(*_hash_bigrams(hashes, line_indexes), len(lines))
            / word_counts,
        ]
        return [
            lengths,
            *np.sqrt(ratios),
            np.log(lengths),
            np.log(class_counts.sum(axis=0) / word_counts),
            char_classes[line_starts + lengths - 1] == STOP,
            char_classes[line_starts] == UPPER,
        ]


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    if character.isalpha() or unicodedata.category(character).startswith("M"):
        return UPPER if character.isupper() else LOWER
    if character.isdigit():
        return DIGIT
    for punctuation, char_class in (
        (".?…。？।", STOP),
        (",;:'\"()-–—‘’“”«»¿¡、，", PAUSE),
        ("!！", EXCLAMATION),
    ):
        if character in punctuation:
            return char_class
    return SYMBOL


def _hash_words(code_points: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Hash each word by summing its character bigram hashes. Whitespace must be encoded as 0."""
    mixed = (
        (code_points + np.roll(code_points, 1) * np.uint32(0x10FFFF))
        * (code_points > 0)
        * np.uint32(0x9E3779B1)
    )
    return np.add.reduceat(mixed ^ (mixed >> 15), word_starts, dtype=np.uint32)


def _hash_bigrams(
    hashes: np.ndarray, line_indexes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_same_line = line_indexes[1:] == line_indexes[:-1]
    return (hashes[:-1] * np.uint32(0x9E3779B1) + hashes[1:])[
        is_same_line
    ], line_indexes[1:][is_same_line]


def _count_repeats(
    hashes: np.ndarray, line_indexes: np.ndarray, num_lines: int
) -> np.ndarray:
    """Count the duplicate hashes in each line, excluding first occurrences."""
    keys = np.sort(line_indexes << 32 | hashes)
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> 32).astype(np.intp), minlength=num_lines
    )
