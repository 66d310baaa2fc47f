"""Duplicate rows (same ID and text) are distributed across tasks and still counted individually."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import documents, random_words, count_row_occurrences
from tillbook.llm.documents import explode_repeats
from tillbook.llm.passages import remove_repeated_passages
from tillbook.llm.shards import ShardedCorpus


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows, a third of which have the same text and a null ID."""
    rng = random.Random(1)
    hot_text, *texts = (" ".join(random_words(rng, 40)) for _ in range(2001))
    return [*enumerate(texts), *[(None, hot_text)] * 1000]


def test_duplicate_rows_do_not_skew_shards(spark, rows):
    shards = ShardedCorpus(documents(spark, rows), shard_bytes=50_000)
    sizes = [
        row.size
        for row in shards.apply(
            lambda shard: pa.table({"size": [len(shard)]}), "size long"
        ).collect()
    ]
    assert sum(sizes) == len(rows) and max(sizes) < 250


def test_duplicates_are_detected_across_shards(spark, rows):
    result = remove_repeated_passages(documents(spark, rows), shard_bytes=50_000)
    expected = Counter((doc_id, 40 if doc_id is None else 0) for doc_id, _ in rows)
    assert count_row_occurrences(result.select("doc_id", "n_removed")) == expected


def test_explode_repeats_distributes_hot_key_across_tasks(spark):
    counts = {"once": 1, "a block": 10, "one more": 11, "hot": 2000}
    counts_df = spark.createDataFrame(list(counts.items()), "key string, rows long")
    exploded = (
        explode_repeats(counts_df, per_block=10)
        .select("key", "repeat", spark_partition_id().alias("task"))
        .collect()
    )
    expected = [
        (key, repeat) for key, count in counts.items() for repeat in range(1, count + 1)
    ]
    assert sorted((row.key, row.repeat) for row in exploded) == sorted(expected)
    assert max(Counter(row.task for row in exploded).values()) < 500
