import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from airshed.llm import bpe, queries
from tests.llm.support import EDGE_CASE_ROWS, make_documents, table
from tests.support import collect_sorted_tuples

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark):
    rng, ranks = random.Random(0), bpe.read_ranks()
    alphabet = [
        *map(chr, range(0x250)),
        *"  \n\n'sd▁\u2003\u2028\u3000\ufeff\u180e中文😀٣",
    ]
    texts = ["".join(rng.choices(alphabet, k=300)) for _ in range(100)]
    texts += [
        "<unk> <s> <|endoftext|> ▁",
        "it's  we'll\t\n\n end  ",
        "a" * 20_000,
        " " * 3000,
        "ab" * 500 + "1" * 999,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    model = bpe.serialise_model(ranks)
    encode = build_reference_encoder(ranks)
    actual = bpe.decode(bpe.encode(make_documents(spark, rows), model), model).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.token_ids == encode(row.text or "")
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids),
            (row.text or "").encode(),
        )


def test_pretokenisation_matches_tiktoken_across_code_points():
    # These merges reveal whether the apostrophe or digit is in the same pre-token as the preceding character.
    ranks = (
        BYTE_RANKS
        | {b"'s": 256}
        | {bytes([byte]) + b"1": 257 + byte for byte in range(256)}
    )
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"{char}'s{char}1 " for char in characters[start::64])
        for start in range(64)
    ]
    encoded = bpe._Codec(bpe.serialise_model(ranks)).encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(build_reference_encoder(ranks), texts))


def test_supports_rank_gaps_and_tokens_unreachable_by_merges(spark):
    ranks = BYTE_RANKS | {b"bc": 300, b"ab": 310, b"xyz": 400}
    encoded = bpe.encode(
        make_documents(spark, enumerate(["abc", "xyz", "xyzx"])),
        bpe.serialise_model(ranks),
    )
    expected = [[97, 300], [400], [120, 121, 122, 120]]
    assert [
        ids for _, ids in collect_sorted_tuples(encoded, "doc_id", "token_ids")
    ] == expected
    assert list(map(build_reference_encoder(ranks), ["abc", "xyz", "xyzx"])) == expected


def test_unknown_and_null_ids_decode_to_null(spark):
    token_id_lists = [[104, 105], [], None, [104, None], [-1], [256], [999]]
    df = table(
        spark, enumerate(token_id_lists), row=pa.int64(), token_ids=pa.list_(pa.int32())
    )
    decoded = bpe.decode(df, bpe.serialise_model(BYTE_RANKS | {b"ab": 300}))
    assert [value for _, value in collect_sorted_tuples(decoded, "row", "decoded")] == [
        b"hi",
        b"",
        *[None] * 5,
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.serialise_model({b"a": 0})


def test_round_trip_job_matches_tiktoken(spark, sample):
    encode = build_reference_encoder(bpe.read_ranks())
    expected = []
    for row in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        ids = encode(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_tuples(queries.token_round_trip(spark, sample)) == sorted(
        expected
    )
