"""Byte-level BPE using a SentencePiece model serialised directly from a rank file.

Each byte maps to one character, and each token to a piece of those characters, scored by its negated
rank. With normalisation off, SentencePiece then merges the lowest-ranked pair first, as byte-level BPE does.
"""

import base64
import os
import struct
from collections.abc import Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.columns import text_or_empty
from airshed.llm.frames import add_result_columns
from airshed.llm.words import SLICE_BYTES, slice_batches, split_by_weight

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenisation pattern used to build the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16, which tiktoken does not classify as letters or digits.
NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
NEWER_CHARACTER = "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", NEWER_CODE_POINTS) + "]"

BYTE_TO_CHARACTER = {byte: 0x100 + byte for byte in range(256)}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}
MAX_RANK = (
    2**24
)  # Scores are 32-bit floats, which represent integers exactly up to this value.
MAX_MODEL_BYTES = 64 * 2**20
CACHE_BYTES = 48 * 2**20
CACHE_ENTRY_BYTES = 150


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, by default the multilingual one in ``$TOKENIZER_DIR``."""
    lines = (
        Path(path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], RANK_FILE))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def _to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_CHARACTER)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field of a Protocol Buffers message."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a byte-level vocabulary as a SentencePiece model. Field numbers follow its ``ModelProto``."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    if len(set(ranks.values())) < len(ranks) or not all(
        0 <= rank <= MAX_RANK for rank in ranks.values()
    ):
        raise ValueError(f"Ranks must be different numbers from 0 to {MAX_RANK}.")
    unk_piece = _encode_field(1, b"<unk>") + _encode_field(3, 2)
    pieces = [
        _encode_field(1, _to_piece(token).encode()) + _encode_field(2, -float(rank))
        for token, rank in ranks.items()
        if token
    ]
    trainer_spec = _encode_field(3, 2)
    # No dummy prefix, and whitespace is neither trimmed nor escaped.
    normalizer_spec = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    model = (
        b"".join(_encode_field(1, piece) for piece in [unk_piece, *pieces])
        + _encode_field(2, trainer_spec)
        + _encode_field(3, normalizer_spec)
    )
    if len(model) > MAX_MODEL_BYTES:
        raise ValueError(f"A model of {len(model)} bytes is too large to broadcast.")
    return model


class _Codec:
    """Per-task BPE encoder and decoder with a bounded cache of encoded pre-tokens."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pattern = regex.compile(pattern)
        self.cache, self.cache_bytes = {}, 0
        piece_ids = list(range(1, len(self.model)))
        self.rank_of_piece_id = (
            np.array([1, *self.model.get_score(piece_ids)], np.int32) * -1
        )
        self.rank_of_piece = dict(
            zip(self.model.id_to_piece(piece_ids), self.rank_of_piece_id[1:].tolist())
        )
        tokens = [None] * (self.rank_of_piece_id.max() + 1)
        for piece, rank in self.rank_of_piece.items():
            tokens[rank] = piece.translate(CHARACTER_TO_BYTE).encode("latin-1")
        self.tokens = pa.array(tokens, pa.binary())

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        masked_texts = pc.replace_substring_regex(
            texts, NEWER_CHARACTER, "\N{REPLACEMENT CHARACTER}"
        )
        for text, masked in zip(texts.to_pylist(), masked_texts.to_pylist()):
            if text == masked:
                yield self.pattern.findall(text)
            else:
                yield [
                    text[match.start() : match.end()]
                    for match in self.pattern.finditer(masked)
                ]

    def _learn(self, pre_tokens: list[str]) -> None:
        pieces = [_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        encoded = self.model.encode(pieces, num_threads=1)
        packed_ranks = self.rank_of_piece_id[
            np.fromiter(chain.from_iterable(encoded), np.int64)
        ].tobytes()
        end = 0
        for pre_token, piece, piece_ids in zip(pre_tokens, pieces, encoded):
            start, end = end, end + 4 * len(piece_ids)
            # A pre-token in the vocabulary encodes as a single token, even if no merge sequence produces it.
            rank = self.rank_of_piece.get(piece)
            self.cache[pre_token] = (
                packed_ranks[start:end] if rank is None else struct.pack("=i", rank)
            )
        self.cache_bytes += 2 * len(packed_ranks) + CACHE_ENTRY_BYTES * len(pieces)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self.cache_bytes > CACHE_BYTES:
            self.cache, self.cache_bytes = {}, 0
        split_texts = list(self._split(texts))
        self._learn(list(set().union(*split_texts).difference(self.cache)))
        encoded = [
            b"".join(map(self.cache.__getitem__, pre_tokens))
            for pre_tokens in split_texts
        ]
        offsets = np.cumsum([0, *map(len, encoded)]) // 4
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.frombuffer(b"".join(encoded), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))),
            flat_ids,
            None,
        )
        offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_numpy()]).astype(
            np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.tokens.take(valid_ids), mask=ids.is_null()
            ),
            b"",
        )


def encode(
    docs_df: DataFrame,
    model: bytes,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, encoding each match of ``pattern`` separately, without special tokens.

    With ``round_trip``, the same pass also adds ``decoded``, the bytes decoded from the ids. Every row
    is encoded independently, regardless of its id or length. Null or empty text has no tokens, and
    invalid UTF-8 bytes are treated as U+FFFD.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(broadcast_model.value, pattern)
        for texts in slice_batches(batches):
            ids = codec.encode(texts)
            decoded = (
                codec.decode(ids) if round_trip else pa.nulls(len(ids), pa.binary())
            )
            yield pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    def build_result_columns(encoded: Column) -> dict[str, Column]:
        token_columns = {
            "token_ids": encoded["token_ids"],
            "n_tokens": F.size(encoded["token_ids"]).cast("long"),
        }
        return token_columns | ({"decoded": encoded["decoded"]} if round_trip else {})

    return add_result_columns(
        docs_df, encode_texts(F.make_valid_utf8(text_or_empty())), build_result_columns
    )


def decode(df: DataFrame, model: bytes) -> DataFrame:
    """Decode ``token_ids`` into bytes as ``decoded``, which is null for a null array or any null or unknown id."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(broadcast_model.value)
        for ids in batches:
            for batch_slice in split_by_weight(
                ids.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield codec.decode(ids[batch_slice])

    return df.withColumn("decoded", decode_ids("token_ids"))
