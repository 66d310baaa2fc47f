"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    expected_groups,
    random_words,
    shingle_set,
    find_similar_set_pairs,
    count_row_occurrences,
)
from tests.support import read_rows
from tillbook.llm.jaccard import JaccardJoin, near_copy_groups


def _generate_near_duplicates(
    seed: int, n_originals: int = 3, count: int = 300
) -> list[tuple]:
    """Generate edited and truncated copies of a few texts, with many pairs just above and below any threshold."""
    rng, rows = random.Random(seed), []
    common_prefix = random_words(rng, 40)
    originals = [
        common_prefix + random_words(rng, 15 + 30 * index)
        for index in range(n_originals)
    ]
    for doc_id in range(count):
        words = list(rng.choice(originals))[rng.choice([0, 0, 0, 3, 9, 14]) :]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(
                ["edit", "EDIT", "Édit", f"own{doc_id}"]
            )
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.mark.parametrize(
    "words, threshold, block_tokens", [(4, "0.85", 5_000), (2, "0.5", 20_000)]
)
def test_finds_each_similar_pair_exactly_once(spark, words, threshold, block_tokens):
    rows = _generate_near_duplicates(seed=words)
    canonical_ids = {
        shingle_set(text, words): doc_id for doc_id, text in reversed(rows)
    }
    expected_pairs = find_similar_set_pairs(set(canonical_ids), threshold)
    pairs_df, members_df = JaccardJoin(words, float(threshold), block_tokens).pairs(
        documents(spark, rows)
    )
    assert len(expected_pairs) > 300
    assert count_row_occurrences(pairs_df) == Counter(
        (*sorted([canonical_ids[a], canonical_ids[b]]), len(a & b), len(a | b))
        for a, b in expected_pairs
    )
    assert count_row_occurrences(members_df) == Counter(
        (doc_id, canonical_ids[shingle_set(text, words)]) for doc_id, text in rows
    )


def test_groups_handle_transitive_chains_dense_clusters_and_edge_cases(
    spark, many_tasks
):
    words = random_words(random.Random(5), 400)
    chain_rows = [
        (1000 - step, " ".join(words[8 * step : 8 * step + 100])) for step in range(30)
    ]
    short_rows = [
        (2000, "Two words"),
        (2001, "two\tWORDS"),
        (None, "two words"),
        (2002, "words two"),
        (2003, "two"),
    ]
    rows = _generate_near_duplicates(seed=6) + chain_rows + short_rows + EDGE_CASE_ROWS
    groups_df = JaccardJoin(block_tokens=5_000).groups(documents(spark, rows))
    assert count_row_occurrences(groups_df) == expected_groups(rows, 5, "0.8")


def test_threshold_is_inclusive_and_dedup_keeps_one_document_per_group(spark):
    words = random_words(random.Random(7), 23)
    other_words = random_words(random.Random(8), 23)
    texts = [words, words[:20], other_words, other_words[:19], [], [" "]]
    docs = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    deduplicated_df = JaccardJoin(4, 0.85).drop_near_copies(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 3, 4, 5]


def test_large_near_duplicate_cluster_skips_cross_block_comparisons(spark, monkeypatch):
    words = random_words(random.Random(9), 200)
    cross_block_counts = []
    original_across_blocks = JaccardJoin._across_blocks
    rows = [
        (n, " ".join(words[: n % 200] + [f"own{n}"] + words[n % 200 + 1 :]))
        for n in range(1500)
    ]

    def instrumented_across_blocks(join, blocks_df, materialize_temp):
        cross_block_df = original_across_blocks(join, blocks_df, materialize_temp)
        cross_block_counts.append(cross_block_df.count())
        return cross_block_df

    monkeypatch.setattr(JaccardJoin, "_across_blocks", instrumented_across_blocks)
    groups_df = JaccardJoin(block_tokens=50_000).groups(documents(spark, rows))
    assert count_row_occurrences(groups_df.select("component_id")) == {(0,): 1500}
    assert cross_block_counts == [0]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    result = near_copy_groups(spark, sample_dir)
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint>"
    )
    assert count_row_occurrences(result) == expected_groups(rows, 4, "0.85")
