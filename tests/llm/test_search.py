"""Compare MaxScore search with brute-force scoring."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import run_reference_sql, table, count_row_occurrences
from tillbook.llm.search import InvertedIndexShard, nearest_embeddings, quantise, top_k


@pytest.mark.parametrize(
    "low, high, density", [(-1, 2, 1.0), (-90, 90, 1.0), (0, 50, 0.1), (-50, 0, 0.3)]
)
def test_shard_returns_exact_top_k_with_ties_and_negative_scores(low, high, density):
    rng = np.random.default_rng(1)
    vectors = rng.integers(low, high, (400, 24)) * (rng.random((400, 24)) < density)
    ids = rng.permutation(400)
    shard = InvertedIndexShard(ids, vectors)
    for query_id, query in [
        *zip(ids[:60], vectors),
        *zip(ids[:60], -vectors),
        (0, 0 * vectors[0]),
    ]:
        expected = sorted(
            (-score, vec_id)
            for vec_id, score in zip(ids, vectors @ query)
            if vec_id != query_id
        )[:5]
        result_ids, scores = shard.search(query, 5, query_id)
        assert list(zip(-scores, result_ids)) == expected


def test_search_avoids_full_scan_of_long_low_impact_posting_lists():
    rng = np.random.default_rng(2)
    common = rng.integers(1, 3, (5000, 20))
    rare = rng.integers(50, 99, (5000, 20)) * (rng.random((5000, 20)) < 0.01)
    shard = InvertedIndexShard(np.arange(5000), np.hstack((common, rare)))
    shard.search(np.ones(40, int), 5)
    assert shard.postings_read < common.size / 20


def test_top_k_merges_blocks_and_shards_and_excludes_invalid_vectors(spark, many_tasks):
    rng = np.random.default_rng(3)
    valid = [(n, (rng.integers(-3, 4, 6) / 256 + 0.001).tolist()) for n in range(200)]
    valid += [(7, valid[7][1]), (300, []), (310, [0.5]), (321, [-0.5] * 9)]
    invalid = [
        (330, None),
        (340, [1.0, None]),
        (350, [math.nan]),
        (360, [-math.inf]),
        (370, [1e30]),
        (None, [9.0]),
    ]
    vectors = quantise(table(spark, "embeddings", valid + invalid))
    quantised = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid
    ]
    expected = Counter()
    for query_id, query in (row for row in quantised if row[0] % 10 == 0):
        scored = (
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in quantised
            if vec_id != query_id
        )
        expected.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:5], 1)
        )
    assert (
        count_row_occurrences(
            top_k(vectors.filter("vec_id % 10 = 0"), vectors, shard_values=90)
        )
        == expected
    )


@pytest.mark.parametrize(
    "count, expected", [(0, []), (1, []), (2, [(0, 1, 1, -256), (1, 1, 0, -256)])]
)
def test_fewer_candidates_than_k(spark, count, expected):
    vectors = quantise(table(spark, "embeddings", [(0, [1.0]), (1, [-0.001])][:count]))
    assert sorted(top_k(vectors, vectors).collect()) == expected


def test_nearest_embeddings_matches_reference_sql(spark, large_dir):
    result = nearest_embeddings(spark, large_dir)
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    assert count_row_occurrences(result) == run_reference_sql(
        "nearest_embeddings", large_dir
    )
