"""Test count-only Viterbi decoding against a reference unigram tokenizer."""

import random
from dataclasses import replace

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from sortroom.llm.queries import unigram_token_counts
from sortroom.llm.token_counts import (
    SPACE_MARKER,
    PieceCounter,
    UnigramVocabulary,
    with_token_counts,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    create_documents_df,
    read_column_by_id,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.load()


def make_reference_token_counter(vocabulary):
    """Return a function that tokenizes an entire text and counts its tokens."""
    special_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    model = Unigram(
        [*((piece, 0.0) for piece in special_tokens), *vocabulary.scores.items()],
        0,
        vocabulary.byte_fallback,
    )
    normalize = SentencePieceProcessor(model_proto=vocabulary.model).normalize
    return lambda text: len(model.tokenize(normalize(text or "")))


def test_counts_match_unigram_tokenizer_and_approximate_bpe(
    spark, sample_dir, vocabulary
):
    texts = read_column_by_id(sample_dir("sf0.001"), "documents", "text")
    count_tokens = make_reference_token_counter(vocabulary)
    expected = {doc_id: count_tokens(text) for doc_id, text in texts.items()}
    assert_rows_equal(
        unigram_token_counts(spark, sample_dir("sf0.001")), expected.items()
    )
    bpe_token_ids = SentencePieceProcessor(model_proto=vocabulary.model).encode(
        list(texts.values())
    )
    assert sum(expected.values()) == pytest.approx(
        sum(map(len, bpe_token_ids)), rel=0.03
    )


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("seed", range(6))
def test_counts_match_reference_with_ties_and_unknown_characters(
    vocabulary, seed, byte_fallback
):
    rng = random.Random(seed)
    alphabet = "abé" + SPACE_MARKER * (seed % 2)
    pieces = {
        rng.choice(["", SPACE_MARKER])
        + "".join(rng.choices(alphabet, k=rng.randint(1, 4)))
        for _ in range(40)
    } - {"é"}
    # Make scores proportional to piece length so that most segmentations tie.
    scores = {
        piece: -float(len(piece) + (rng.random() < 0.2))
        for piece in sorted(pieces | {SPACE_MARKER})
    }
    tied_vocabulary = replace(vocabulary, scores=scores, byte_fallback=byte_fallback)
    texts = ["".join(rng.choices("aaabbé😀 ", k=length % 40)) for length in range(300)]
    assert PieceCounter(tied_vocabulary).of_texts(
        [text.encode() for text in texts]
    ) == list(map(make_reference_token_counter(tied_vocabulary), texts))


def test_counts_tokens_in_edge_case_rows(spark, vocabulary):
    input_rows = [*EDGE_CASE_ROWS, (20, "z" * 100_000)]
    rows = with_token_counts(
        with_conflicting_columns(create_documents_df(spark, input_rows)), vocabulary
    ).collect()
    count_tokens = make_reference_token_counter(vocabulary)
    assert [row.n_tokens for row in rows] == [
        count_tokens(text) for _, text in input_rows
    ] and rows[0].n_tokens == 0
    assert_input_columns_preserved(rows)
    assert with_token_counts(create_documents_df(spark, []), vocabulary).collect() == []
