"""Compute unigram tokenizer token counts without materialising the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word, and the Viterbi recurrence stores
only the best score and its piece count at each position, so no backpointers or token lists are
needed. Tie-breaking and unknown character handling follow SentencePiece's unigram encoder
(Kudo, 2018).
"""

from __future__ import annotations

import math
import os
import re
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from sortroom.llm.batches import decode_utf8, map_texts

MODEL_FILE = "piece_bpe_32k.model"

# SentencePiece's whitespace marker, and its penalty for unknown characters relative to the lowest piece score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 40
# Rank-based scores are quantised to this step, so sums are exact and rounding errors cannot break ties.
_SCORE_STEP = 1 / 16


@dataclass(frozen=True)
class UnigramVocabulary:
    """Log probabilities per piece, plus the serialised model used to normalise text before segmentation."""

    scores: dict[str, float]
    byte_fallback: bool
    model: bytes

    @classmethod
    def load(cls, path: str | None = None) -> UnigramVocabulary:
        """Load a SentencePiece model, by default ``MODEL_FILE`` in ``$TOKENIZER_DIR``.

        Unigram model scores are used unchanged. A BPE model has only merge ranks, which are converted
        to probabilities using Zipf's law. The resulting counts are those of a unigram tokenizer with
        the same pieces, so they only approximate the BPE counts.
        """
        model = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
        ).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            scores = _zipf_scores(list(scores))
        return cls(scores, any(processor.is_byte(i) for i in ids), model)


def with_token_counts(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the best segmentation of ``text``, excluding BOS and EOS.

    All rows are preserved, including duplicates, with no shuffle. Null or empty text counts as 0, long
    text is not truncated, and an existing ``n_tokens`` column is overwritten. Ties between
    segmentations are broken in favour of the longer final piece.
    """
    return docs.withColumn(
        "n_tokens",
        map_texts("text", lambda: PieceCounter(vocabulary).of_texts, "bigint"),
    )


class PieceCounter(dict):
    """A bounded cache of piece counts per word, computed on lookup."""

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        self._scores = vocabulary.scores
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._alphabet = frozenset(piece for piece in self._scores if len(piece) == 1)
        self._normalize = SentencePieceProcessor(model_proto=vocabulary.model).normalize
        self._automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        # Words can be segmented independently unless a piece crosses a word boundary.
        spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._scores
        )
        self._words = re.compile(
            ".+" if spans_words else f"{SPACE_MARKER}*[^{SPACE_MARKER}]*", re.DOTALL
        ).findall

    def of_texts(self, texts: list[bytes]) -> list[int]:
        return [
            sum(map(self.__getitem__, self._words(self._normalize(decode_utf8(text)))))
            for text in texts
        ]

    def __missing__(self, word: str) -> int:
        count = (
            self._viterbi(word)
            if self._alphabet.issuperset(word)
            else self._viterbi_with_unknowns(word)
        )
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                self.clear()
            self[word] = count
        return count

    def _viterbi(self, word: str) -> int:
        """Count the pieces in the best segmentation of ``word``.

        Matches are ordered by end position, then longest first, so the strict comparison keeps the longer on ties.
        """
        # Both lists are indexed by a prefix's last character, so the empty prefix is at index -1.
        scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        for end, (length, piece_score) in self._automaton.iter(word):
            if (score := scores[end - length] + piece_score) > scores[end]:
                scores[end], counts[end] = score, counts[end - length] + 1
        return counts[len(word) - 1]

    def _viterbi_with_unknowns(self, word: str) -> int:
        """Count pieces like ``_viterbi``, but allow standalone out-of-vocabulary characters at a penalty."""
        scores, counts = [0.0], [0]
        matches = self._automaton.iter(word)
        sentinel = (-1, (0, 0.0))
        end, (length, piece_score) = next(matches, sentinel)
        prev_is_unknown = False
        for i, character in enumerate(word):
            best_score, count = -math.inf, 0
            while end == i:
                if (score := scores[-length] + piece_score) > best_score:
                    best_score, count = score, counts[-length] + 1
                end, (length, piece_score) = next(matches, sentinel)
            is_unknown = (
                character not in self._scores
                and scores[-1] + self._unknown_score > best_score
            )
            if is_unknown:
                # With byte fallback, each byte is a token; otherwise consecutive unknown characters form one token.
                added_tokens = (
                    len(character.encode())
                    if self._byte_fallback
                    else int(not prev_is_unknown)
                )
                best_score = scores[-1] + self._unknown_score
                count = counts[-1] + added_tokens
            prev_is_unknown = is_unknown
            scores.append(best_score)
            counts.append(count)
        return counts[-1]


def _zipf_scores(pieces: list[str]) -> dict[str, float]:
    total = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return {
        piece: round(-math.log(rank * total) / _SCORE_STEP) * _SCORE_STEP
        for rank, piece in enumerate(pieces, 1)
    }
