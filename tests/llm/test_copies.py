"""Tests for exact deduplication using content-defined chunking."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_reference_sql,
    documents,
    random_words,
    sha256,
    count_row_occurrences,
    words_of,
)
from tillbook.llm.copies import (
    chunk_by_content,
    drop_exact_duplicates,
    exact_copies,
    find_exact_duplicates,
)


def _brute_force_duplicates(rows: list[tuple]) -> Counter:
    ids_by_content = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        ids_by_content["".join(words_of(text))].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, sha256(content))
        for content, ids in ids_by_content.items()
        for rank, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize(
    "data", [b"", b"a" * 16_384, random.Random(1).randbytes(200_000)], ids=len
)
def test_chunks_respect_size_bounds_and_reconstruct_input(data):
    chunks = chunk_by_content(data, 1024)
    assert b"".join(chunks) == data
    assert (
        all(256 <= len(chunk) <= 4096 for chunk in chunks[:-1])
        and len(chunks[-1]) <= 4096
    )


def test_insertion_changes_only_adjacent_chunks():
    data = random.Random(2).randbytes(200_000)
    before, after = (
        set(chunk_by_content(content, 1024)) for content in (data, b"new" + data)
    )
    assert len(before) > 100 and len(after - before) <= 2


@pytest.mark.parametrize("chunk_bytes, fingerprint_bits", [(2048, 64), (64, 1)])
def test_groups_are_exact_despite_fingerprint_collisions(
    spark, many_tasks, chunk_bytes, fingerprint_bits
):
    rng = random.Random(3)
    texts = [random_words(rng, rng.choice([1, 2, 900])) for _ in range(30)]
    texts += [words[:-1] + ["changed"] for words in texts] + [
        ["AB"],
        ["ab"],
        ["a", "b"],
        ["a\xa0b"],
    ]
    whitespace_variants = (
        rng.choice([" ", "\t", "\r\n", ""]).join(rng.choice(texts)) for _ in range(300)
    )
    rows = [*enumerate(whitespace_variants), *EDGE_CASE_ROWS]
    assert count_row_occurrences(
        find_exact_duplicates(documents(spark, rows), chunk_bytes, fingerprint_bits)
    ) == _brute_force_duplicates(rows)


def test_dedup_keeps_one_row_by_longest_text_then_smallest_id(spark):
    rows = [
        (1, "a b"),
        (3, "a  b"),
        (2, "a\t\tb"),
        (None, "ab  "),
        (7, "c", "fr"),
        (7, "c", "de"),
        (7, "d"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    actual = sorted(deduplicated_df.select("doc_id", "text", "lang").collect())
    assert actual == [(2, "a\t\tb", None), (7, "c", "de"), (7, "d", None)]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    result = exact_copies(spark, sample_dir)
    columns = (
        "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string"
    )
    assert result.schema.simpleString() == f"struct<{columns}>"
    assert count_row_occurrences(result) == run_reference_sql(
        "exact_copies", sample_dir
    )
