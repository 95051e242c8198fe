"""Byte-level BPE using a SentencePiece model built directly from a ranked vocabulary.

SentencePiece merges characters, so each byte is mapped to one character. Each token becomes a piece whose score
is its negative rank, so SentencePiece applies merges in rank order. No normalisation or training is performed.
"""

import base64
import struct
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, pre_tokenizers

from tillroll.llm.arrays import to_list_array
from tillroll.llm.tasks import add_text_columns

# GPT-2 pre-tokenization pattern: contractions, then letters, digits or symbols after an optional space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each task clears its pre-token cache once the estimated size exceeds this limit.
CACHE_BYTES = 48 << 20

# Characters missing from Arrow's Unicode tables. The regex module treats some as letters that tokenizer libraries
# do not recognise yet, so text containing any of them is split with the slower engine from the tokenizers package.
_UNASSIGNED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"

# Map bytes to the letters U+0100 to U+01FF, none of which has a special meaning in SentencePiece.
_BYTE_TO_CHAR = {value: 0x100 + value for value in range(256)}
_CHAR_TO_BYTE = {code_point: value for value, code_point in _BYTE_TO_CHAR.items()}


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a local ``.tiktoken`` file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize a vocabulary in the SentencePiece ``.model`` format, using the ranks as piece ids.

    Ranks must be contiguous from 0 and cover all 256 single bytes. The ``<unk>`` piece is appended last;
    SentencePiece requires it, but it is never emitted.
    """
    if sorted(ranks.values()) != list(range(len(ranks))) or any(
        bytes([value]) not in ranks for value in range(256)
    ):
        raise ValueError("Ranks must count up from 0 and include all 256 single bytes")
    # Field numbers and enum values from SentencePiece's ModelProto.
    pieces, trainer_spec, normalizer_spec = 1, 2, 3
    piece, score, piece_type, unknown = 1, 2, 3, 2
    model_type, bpe = 3, 2
    name = 1
    add_dummy_prefix = 3
    remove_extra_whitespaces = 4
    escape_whitespaces = 5

    entries = [
        {piece: _to_piece(token), score: -float(ranks[token])}
        for token in sorted(ranks, key=ranks.get)
    ]
    entries.append({piece: "<unk>", piece_type: unknown})
    identity_normalizer = {
        name: "identity",
        add_dummy_prefix: 0,
        remove_extra_whitespaces: 0,
        escape_whitespaces: 0,
    }
    settings = _encode_protobuf_message(
        {trainer_spec: {model_type: bpe}, normalizer_spec: identity_normalizer}
    )
    return (
        b"".join(_encode_protobuf_message({pieces: entry}) for entry in entries)
        + settings
    )


def encode(
    docs: DataFrame, model: bytes, split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add a ``token_ids`` column, without special tokens. Null or empty text produces an empty array."""
    encoder = _Encoder(model, split_pattern)
    return add_text_columns(
        docs, lambda texts: {"token_ids": encoder.encode(texts)}, "token_ids array<int>"
    )


def decode(token_ids: Column | str, model: bytes) -> Column:
    """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""
    processor = SentencePieceProcessor(model_proto=model)
    vocab = pa.array(
        map(_to_bytes, processor.id_to_piece(list(range(processor.unk_id())))),
        pa.binary(),
    )

    @arrow_udf("binary")
    def decoded(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocab))), ids, None
        )
        joined = pc.binary_join(
            to_list_array(
                vocab.take(valid_ids), id_lists.value_lengths().fill_null(0).to_numpy()
            ),
            b"",
        )
        return pc.if_else(id_lists.is_valid(), joined, None)

    return decoded(token_ids)


class _Encoder(dict):
    """Encoder that caches each pre-token's ids as packed bytes and calls SentencePiece only on a cache miss."""

    def __init__(self, model: bytes, split_pattern: str):
        self._model = model
        self._split_pattern = split_pattern
        self._processor = SentencePieceProcessor(model_proto=model)
        self._unknown = self._processor.unk_id()
        self._fast_splitter = regex.compile(split_pattern)
        self._exact_splitter = pre_tokenizers.Split(
            Regex(split_pattern), "removed", invert=True
        )
        self._held_bytes = 0

    def __reduce__(self):
        return type(self), (self._model, self._split_pattern)

    def __missing__(self, pre_token: str) -> bytes:
        piece = _to_piece(pre_token.encode())
        # A pre-token in the vocabulary encodes to a single token, even if no sequence of merges produces it.
        piece_id = self._processor.piece_to_id(piece)
        ids = self._processor.encode(piece) if piece_id == self._unknown else [piece_id]
        packed = self[pre_token] = struct.pack(f"<{len(ids)}i", *ids)
        self._held_bytes += 150 + len(piece) + len(packed)
        return packed

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._held_bytes > CACHE_BYTES:
            self.clear()
            self._held_bytes = 0
        has_unassigned_char = pc.match_substring_regex(
            texts, _UNASSIGNED_CHAR_PATTERN
        ).to_pylist()
        packed = [
            b"".join(map(self.__getitem__, pre_tokens))
            for pre_tokens in map(self._split, texts.to_pylist(), has_unassigned_char)
        ]
        return to_list_array(
            np.frombuffer(b"".join(packed), "<i4"),
            np.array([len(ids) // 4 for ids in packed]),
        )

    def _split(self, text: str, has_unassigned_char: bool) -> list[str]:
        if has_unassigned_char:
            return [
                pre_token
                for pre_token, _ in self._exact_splitter.pre_tokenize_str(text)
            ]
        return self._fast_splitter.findall(text, concurrent=False)


def _to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _to_bytes(piece: str) -> bytes:
    return piece.translate(_CHAR_TO_BYTE).encode("latin-1")


def _encode_protobuf_message(
    fields: Mapping[int, int | float | str | Mapping],
) -> bytes:
    """Encode a mapping of field numbers to values in the Protocol Buffers wire format."""
    buffer = bytearray()
    for field_number, value in fields.items():
        if isinstance(value, int):
            buffer += _encode_varint(field_number << 3) + _encode_varint(value)
        elif isinstance(value, float):
            buffer += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            payload = (
                value.encode()
                if isinstance(value, str)
                else _encode_protobuf_message(value)
            )
            buffer += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return bytes(buffer)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
