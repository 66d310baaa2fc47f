"""Tests for the skew-handling operators: correctness against brute force and task balance with a hot key."""

import random
from itertools import groupby
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.types import IntegerType, LongType

from tests.support import make_df, get_physical_plan, values
from tillbook.operators import joins
from tillbook.operators.components import find_component_roots
from tillbook.operators.dedup import first_per_key
from tillbook.operators.joins import lookup, salted_join, tiled_join
from tillbook.reports.standard import top_products_net
from tillbook.schemas import TEXT, schema_of
from tillbook.sources import scratch
from tillbook.sources.files import exists
from tillbook.sources.tables import DEFAULT_RUN_DATE, read_batch

ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    return spark.range(0, ROWS, 1, 16).withColumn(
        "key", expr("if(id % 3 = 0, 0, id % 3000)")
    )


def max_partition_rows(df) -> int:
    """Return the row count of the largest partition."""
    partition_ids = [
        partition_id for (partition_id,) in values(df.select(spark_partition_id()))
    ]
    return max(len(list(group)) for _, group in groupby(partition_ids))


def test_lookup_splits_skewed_partition(skewed, many_tasks, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    joined = lookup(skewed, skewed.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == ROWS
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined)


def test_first_per_key_limits_rows_before_shuffle(skewed):
    _, _, before_shuffle = get_physical_plan(
        first_per_key(skewed, ["key"], ["id"])
    ).partition("Exchange")
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize(
    "join",
    [
        lambda left, right: tiled_join(left, right, ["key"], "a", "b"),
        lambda left, right: salted_join(
            left.drop("blocks"), right.drop("blocks"), ["key"], "a"
        ),
    ],
    ids=["tiled", "salted"],
)
def test_many_to_many_join_distributes_hot_key_across_tasks(spark, monkeypatch, join):
    monkeypatch.setattr(joins, "ROWS_PER_BLOCK", 10)

    def make_join_input(id_col: str):
        schema = schema_of(**{id_col: LongType()}, key=TEXT, blocks=IntegerType())
        return make_df(
            spark, schema, [{id_col: i, "key": "hot", "blocks": 20} for i in range(200)]
        )

    joined = join(make_join_input("a"), make_join_input("b"))
    assert values(joined, "a", "b") == [(a, b) for a in range(200) for b in range(200)]
    assert max_partition_rows(joined) < 200 * 200 / 3


def test_finds_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 600)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    edges_df = make_df(
        spark,
        schema_of(a=LongType(), b=LongType()),
        [{"a": a, "b": b} for a, b in edges],
    )
    star_nodes = [*range(301, 600), 999]
    expected = [
        (2, 1),
        *((node, 100) for node in range(101, 200)),
        *((node, 300) for node in star_nodes),
    ]
    assert values(find_component_roots(edges_df), "node", "root") == expected


def test_scans_prune_columns_and_push_down_filters(spark, sample_dir):
    expected_read_schema = (
        "ReadSchema: struct<product_code:string,net_revenue:decimal(14,2)>"
    )
    assert expected_read_schema in get_physical_plan(
        top_products_net(spark, sample_dir)
    )
    batch = read_batch(spark, sample_dir, "pending_sales", DEFAULT_RUN_DATE)
    assert "EqualTo(run_date,2024-01-15)" in get_physical_plan(batch)


def test_scratch_cleanup_removes_tables_but_preserves_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch.short_lived(spark) as materialize_temp:
        (path,) = materialize_temp(spark.range(0, 3, 1, 1)).inputFiles()
        assert urlparse(path).path.startswith(urlparse(checkpoint_dir).path)
    assert not exists(spark, path) and exists(spark, checkpoint_dir)


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    cluster_conf = {"spark.master": "yarn"}
    monkeypatch.setattr(spark.conf, "get", cluster_conf.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "rows")


def test_rolling_materializer_keeps_only_latest_table(spark):
    materialize_latest = scratch.make_rolling_materializer()
    first = materialize_latest(spark.range(3))
    first_file = first.inputFiles()[0]
    second = materialize_latest(first.selectExpr("id + 1 AS id"))
    assert values(second) == [(1,), (2,), (3,)] and not exists(spark, first_file)
