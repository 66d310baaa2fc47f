"""Tests for passage deduplication against a brute-force sliding-window count."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_reference_sql,
    documents,
    random_words,
    count_row_occurrences,
    words_of,
)
from tests.support import get_physical_plan
from tillbook.llm.passages import (
    DIFFERENCE_COVERS,
    remove_repeated_passages,
    repeated_passages,
)


def _brute_force_passage_dedup(rows: list[tuple], window: int) -> Counter:
    words_per_doc = [words_of(text) for _, text in rows]
    ngrams_per_doc = [
        [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_per_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    result = Counter()
    for (doc_id, _), words, ngrams in zip(rows, words_per_doc, ngrams_per_doc):
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result[doc_id, deduplicated_text, len(words), len(removed_positions)] += 1
    return result


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_full_window_passages_but_not_shorter_ones_at_every_alignment(
    spark, many_tasks
):
    rng, rows, expected = random.Random(1), [], {}
    for length in (35, 34):
        for offsets in ((left, right) for left in range(21) for right in range(21)):
            passage = random_words(rng, length)
            for offset in offsets:
                padding = [
                    f"own{len(rows)}-{position}"
                    for position in range(offset + offset % 2)
                ]
                expected[len(rows)] = [(offset, offset + 35)] if length == 35 else []
                rows.append(
                    (len(rows), " ".join(padding[:offset] + passage + padding[offset:]))
                )
    result = remove_repeated_passages(documents(spark, rows), shard_bytes=20_000)
    assert {
        row.doc_id: list(map(tuple, row.removed)) for row in result.collect()
    } == expected
    assert "ReusedExchange" in get_physical_plan(result)


@pytest.mark.parametrize("window", [1, 12, 35])
def test_handles_overlapping_repeats_and_edge_cases(spark, window):
    rng = random.Random(window)
    phrases = [random_words(rng, rng.randrange(1, 30), vocabulary=3) for _ in range(12)]
    texts = (
        "\n ".join(sum(rng.choices(phrases, k=rng.randrange(6)), []))
        for _ in range(120)
    )
    duplicate_text = " ".join(random_words(rng, 40))
    rows = [
        *enumerate(texts),
        (500, "la " * 36),
        (501, "lo " * 35),
        (502, duplicate_text),
        (502, duplicate_text),
        *EDGE_CASE_ROWS,
    ]
    result = remove_repeated_passages(documents(spark, rows), window)
    assert count_row_occurrences(result.drop("removed")) == _brute_force_passage_dedup(
        rows, window
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_corpus_with_no_full_window(spark, rows):
    assert count_row_occurrences(
        remove_repeated_passages(documents(spark, rows)).drop("removed")
    ) == _brute_force_passage_dedup(rows, 35)


def test_query_matches_reference_sql(spark, data_root):
    result = repeated_passages(spark, f"{data_root}/sf0.001")
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string>"
    )
    assert count_row_occurrences(result) == run_reference_sql(
        "repeated_passages", f"{data_root}/sf0.001"
    )
