"""Compare the SentencePiece model built from BPE ranks with tiktoken."""

import os
import random
import struct
import unicodedata
from collections import Counter

import pytest
import tiktoken
from pyspark.errors import PythonException

from tests.llm.corpus import EDGE_CASE_ROWS, documents, sha256, count_row_occurrences
from tests.support import read_rows
from tillbook.llm.tokenizer import (
    RANK_FILE,
    SPLIT_PATTERN,
    ByteLevelBpe,
    read_ranks,
    token_round_trips,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def _load_ranks(file_name: str = RANK_FILE) -> dict[bytes, int]:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], file_name))


def _expected_round_trips(rows: list[tuple], ranks: dict[bytes, int]) -> list[tuple]:
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = (
        (doc_id, encoding.encode_ordinary(text or ""), text or "")
        for doc_id, text in rows
    )
    return [
        (doc_id, struct.pack(f"<{len(ids)}I", *ids), text.encode())
        for doc_id, ids, text in encoded
    ]


@pytest.mark.parametrize("rank_file", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, rank_file):
    rng = random.Random(1)
    parts = [
        "'s",
        "'LL",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\x85",
        "\x1f",
        "aa",
        "12",
        "é",
        "😀",
    ]
    parts += ["▁", "<unk>", "<|endoftext|>"]
    rows = [(n, "".join(rng.choices(parts, k=40))) for n in range(300)] + EDGE_CASE_ROWS
    ranks = _load_ranks(rank_file)
    assert count_row_occurrences(
        ByteLevelBpe(ranks).round_trip(documents(spark, rows))
    ) == Counter(_expected_round_trips(rows, ranks))


def test_unicode_character_classes_match_tiktoken(spark):
    chars = [
        chr(code_point)
        for code_point in range(0x34000)
        if unicodedata.category(chr(code_point)) != "Cs"
    ]
    samples = [f"a{char}'s 1{char}'s " for char in chars]
    rows = [
        (start, "".join(samples[start : start + 256]))
        for start in range(0, len(chars), 256)
    ]
    actual = count_row_occurrences(
        ByteLevelBpe(_load_ranks()).round_trip(documents(spark, rows))
    )
    assert [
        hex(ord(chars[row[0]]))
        for row in _expected_round_trips(rows, _load_ranks())
        if row not in actual
    ] == []


def test_handles_rank_gaps_and_token_unreachable_by_merges(spark):
    tokenizer = ByteLevelBpe(
        {**SINGLE_BYTE_RANKS, b"bc": 300, b"ab": 301, b"aa": 302, b"xyz": 400}
    )
    rows = [(1, "abc"), (2, "aaa"), (3, "xyz"), (4, "xyzx"), (5, None)]
    encoded = tokenizer.encode(documents(spark, rows))
    ids = [
        list(memoryview(row.token_ids).cast("I")) for row in sorted(encoded.collect())
    ]
    assert ids == [[97, 300], [302, 97], [400], [120, 121, 122, 120], []]
    assert sorted(tokenizer.decode(encoded).collect()) == [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ]


def test_rejects_unknown_token_id_and_incomplete_byte_vocabulary(spark):
    with pytest.raises(ValueError, match="lacks a token"):
        ByteLevelBpe({b"a": 0})
    with pytest.raises(PythonException, match="no token"):
        ByteLevelBpe(SINGLE_BYTE_RANKS).decode(
            spark.sql("SELECT 1 AS doc_id, X'FFFF0000' AS token_ids")
        ).collect()


def test_handles_empty_table(spark):
    assert (
        ByteLevelBpe(SINGLE_BYTE_RANKS).round_trip(documents(spark, [])).collect() == []
    )


def test_token_round_trips_matches_tiktoken(spark, sample_dir):
    result = token_round_trips(spark, sample_dir)
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    digests = (
        (doc_id, len(ids) // 4, sha256(ids), sha256(text))
        for doc_id, ids, text in _expected_round_trips(rows, _load_ranks())
    )
    columns = "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string"
    assert result.schema.simpleString() == f"struct<{columns}>"
    assert count_row_occurrences(result) == Counter(digests)
