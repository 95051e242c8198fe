"""Tests for byte-level BPE: token id parity with tiktoken and round-trip decoding to bytes."""

import os
import random

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from tests.builders import evaluate_rule
from tests.llm.brute_force import sha256
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, read_stored_rows
from tillroll.llm import byte_bpe, queries

SINGLE_BYTE_RANKS = {bytes([value]): value for value in range(256)}


def load_vocabulary(name: str = queries.VOCABULARY_FILE) -> dict[bytes, int]:
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def make_reference_encoder(
    ranks: dict[bytes, int], pattern: str = byte_bpe.SPLIT_PATTERN
):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize(
    "name", [queries.VOCABULARY_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(0)
    parts = [
        *" \n\t\r\x0b\x1c\x85\xa0\u2009\u3000\ufeff\x00'",
        "  ",
        "'s",
        "'LL",
        "the",
        "é",
        "▁",
        "½",
        "1",
        "😀",
        "Ā",
    ]
    texts = ["".join(rng.choices(parts, k=20)) for _ in range(2000)] + [
        "<|endoftext|> <unk>",
        " " * 3000 + "a",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    ranks = load_vocabulary(name)
    model = byte_bpe.serialize_model(ranks)
    encode = make_reference_encoder(ranks)
    encoded_df = byte_bpe.encode(documents(spark, rows), model)
    actual = encoded_df.select(
        "doc_id", "token_ids", byte_bpe.decode("token_ids", model)
    ).collect()
    assert to_multiset(actual) == to_multiset(
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    )


def test_pre_tokenization_matches_tiktoken_across_code_points(spark):
    # These merges apply only if a character is in the same pre-token as the preceding letter, digit or punctuation.
    ranks = SINGLE_BYTE_RANKS | {
        bytes([lead, b]): 256 * (n + 1) + b
        for n, lead in enumerate(b"a1!")
        for b in range(256)
    }
    chars = list(
        map(chr, [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE1000)])
    )
    texts = [
        "".join(f"a{c}\n1{c}\n!{c}\n" for c in chars[i : i + 500])
        for i in range(0, len(chars), 500)
    ]
    encoded_df = byte_bpe.encode(
        documents(spark, enumerate(texts)), byte_bpe.serialize_model(ranks)
    )
    actual = (
        encoded_df.select("doc_id", "token_ids")
        .toArrow()
        .sort_by("doc_id")["token_ids"]
        .to_numpy()
    )
    encode = make_reference_encoder(ranks)
    assert [
        hex(ord(text[1]))
        for text, ids in zip(texts, actual, strict=True)
        if ids.tolist() != encode(text)
    ] == []


def test_token_unreachable_by_merges_only_matches_whole_pre_token(spark):
    ranks = SINGLE_BYTE_RANKS | {b"abc": 256, b"c ": 257}
    pattern = r"[^,]+|,"
    encoded_df = byte_bpe.encode(
        documents(spark, [(1, "abc,abc abc")]), byte_bpe.serialize_model(ranks), pattern
    )
    assert (
        encoded_df.first().token_ids
        == make_reference_encoder(ranks, pattern)("abc,abc abc")
        == [256, 44, 97, 98, 257, 97, 98, 99]
    )


def test_model_scores_pieces_by_negative_rank():
    processor = SentencePieceProcessor(
        model_proto=byte_bpe.serialize_model(load_vocabulary())
    )
    assert [processor.get_score(rank) for rank in (0, 300, 50255)] == [0, -300, -50255]


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, SINGLE_BYTE_RANKS | {b"ab": 300}], ids=["missing bytes", "gap"]
)
def test_rejects_invalid_vocabulary(ranks):
    with pytest.raises(ValueError, match="Ranks must"):
        byte_bpe.serialize_model(ranks)


def test_unknown_ids_decode_to_null(spark):
    decoded = byte_bpe.decode("value", byte_bpe.serialize_model(SINGLE_BYTE_RANKS))
    id_sequences = [[104, 255], [], None, [256], [-1], [104, None]]
    assert evaluate_rule(spark, decoded, id_sequences, "array<int>") == [
        b"h\xff",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_input_produces_no_tokens(spark):
    assert (
        byte_bpe.encode(
            documents(spark, []), byte_bpe.serialize_model(SINGLE_BYTE_RANKS)
        ).collect()
        == []
    )


def test_query_matches_tiktoken(spark, data_root):
    encode = make_reference_encoder(load_vocabulary())
    docs = read_stored_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    expected = [
        (key, len(ids := encode(text)), sha256(" ".join(map(str, ids))), sha256(text))
        for key, text in docs
    ]
    assert to_multiset(
        queries.token_round_trip(spark, str(data_root / "sf0.01")).collect()
    ) == to_multiset(expected)
