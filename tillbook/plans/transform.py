"""Transform unified feed lines into curated sales, returns, rejected lines and product names."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from tillbook.concurrency import concurrently
from tillbook.operators.cleaning import clean_lines, add_raw_fields
from tillbook.operators.constraints import SALE_CONSTRAINTS, TableConstraints
from tillbook.operators.dedup import deduplicate_lines
from tillbook.operators.joins import lookup
from tillbook.operators.naming import derive_canonical_names
from tillbook.operators.revenue import value_returns, value_sales
from tillbook.operators.routing import (
    REASON_INVALID_QUANTITY,
    REJECTED,
    RETURN,
    SALE,
    filter_by_route,
    route_lines,
)
from tillbook.operators.sieves import (
    build_duplicate_key_filter,
    split_by_bloom_filter,
    sparse_lookup,
)
from tillbook.schemas import (
    BUSINESS_KEY,
    CURATED_AMOUNT,
    DEFAULT_PRIORITY,
    STORAGE_KEY,
    UNKNOWN,
)
from tillbook.sources.feeds import FEEDS, Feed
from tillbook.sources.scratch import (
    Materializer,
    new_scratch_path,
    short_lived,
    write_dataset,
)
from tillbook.sources.tables import unify_feeds


@dataclass(frozen=True)
class CuratedDatasets:
    """The four outputs of the transform job. Each is written to a directory of the same name."""

    sales: DataFrame
    returns: DataFrame
    rejected: DataFrame
    products: DataFrame

    @classmethod
    def paths(cls, output_dir: str) -> list[str]:
        """Return the paths of the four datasets under `output_dir`."""
        return [f"{output_dir}/{field.name}" for field in fields(cls)]


def route_feeds(
    lines: DataFrame,
    priority_source: str = DEFAULT_PRIORITY,
    feeds: Iterable[Feed] = FEEDS,
) -> DataFrame:
    """Clean, deduplicate and route unified lines. Invalid lines take part in deduplication like any other."""
    return route_lines(
        deduplicate_lines(clean_lines(lines, feeds=feeds), priority_source)
    )


def _materialize_routed_lines(
    lines: DataFrame,
    priority_source: str,
    feeds: Iterable[Feed],
    materialize: Materializer,
) -> DataFrame:
    """Materialize the same rows as `route_feeds`, shuffling only the lines that may have a duplicate key."""
    cleaned = clean_lines(lines, feeds=feeds).fillna(UNKNOWN, "source_dataset")
    routed = materialize(route_lines(cleaned))
    possible_duplicates, unique_lines = split_by_bloom_filter(
        routed,
        materialize(build_duplicate_key_filter(routed, BUSINESS_KEY)),
        BUSINESS_KEY,
    )
    return unique_lines.unionByName(
        materialize(deduplicate_lines(possible_duplicates, priority_source))
    )


def _valued_returns(routed: DataFrame) -> DataFrame:
    return value_returns(
        filter_by_route(routed, RETURN).withColumn(
            "quantity_returned", F.abs("quantity")
        )
    )


def _round_amounts(df: DataFrame, *amount_columns: str) -> DataFrame:
    return df.withColumns(
        {name: col(name).cast(CURATED_AMOUNT) for name in amount_columns}
    )


def curated_returns(routed: DataFrame) -> DataFrame:
    """Select the returns from routed lines, adding `quantity_returned` and `return_value`."""
    return _round_amounts(_valued_returns(routed), "return_value")


def curated_sales(
    routed: DataFrame, join_fn: Callable[..., DataFrame] = lookup
) -> DataFrame:
    """Select the valid sales from routed lines, adding their UTC day and their gross and net revenue."""
    sales_with_revenue = value_sales(
        filter_by_route(routed, SALE), _valued_returns(routed), join_fn
    )
    return _round_amounts(sales_with_revenue, "gross_revenue", "net_revenue")


def storable_sales(
    lines: DataFrame, priority_source: str = DEFAULT_PRIORITY
) -> DataFrame:
    """Return the sales that loading unified `lines` would store, without writing anything."""
    return SALE_CONSTRAINTS.storable(
        SALE_CONSTRAINTS.check(curated_sales(route_feeds(lines, priority_source)))
    )


def _keep_raw_for_violations(df: DataFrame, constraints: TableConstraints) -> DataFrame:
    raw = when(isnotnull("broken_rule"), col("raw"))
    return constraints.check(df).withColumn("raw", raw).drop("broken_rule")


def curate(
    lines: DataFrame,
    output_dir: str,
    priority_source: str = DEFAULT_PRIORITY,
    feeds: Iterable[Feed] = FEEDS,
) -> CuratedDatasets:
    """Overwrite the four curated datasets in `output_dir` from the unified lines of `feeds`, and read them back.

    Lines are cleaned and deduplicated once for the three line outputs. Those that may violate a warehouse
    constraint keep their raw text for the reject log. `rejected` also includes lines with no parseable quantity.
    """
    spark = lines.sparkSession
    sales_path, returns_path, rejected_path, products_path = CuratedDatasets.paths(
        output_dir
    )
    with short_lived(spark) as materialize:
        routed, products = concurrently(
            spark,
            [
                lambda: _materialize_routed_lines(
                    add_raw_fields(lines), priority_source, feeds, materialize
                ),
                lambda: write_dataset(derive_canonical_names(lines), products_path),
            ],
        )
        sales_with_revenue = curated_sales(routed, sparse_lookup)
        sales, returns, rejected = concurrently(
            spark,
            [
                lambda: write_dataset(
                    _keep_raw_for_violations(sales_with_revenue, SALE_CONSTRAINTS),
                    sales_path,
                    "zstd",
                ),
                lambda: write_dataset(curated_returns(routed), returns_path),
                lambda: write_dataset(filter_by_route(routed, REJECTED), rejected_path),
            ],
        )
    return CuratedDatasets(sales, returns, rejected, products)


def clean_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed line with a normalised product code, typed numbers, a UTC timestamp and a customer id."""
    return clean_lines(unify_feeds(spark, data_dir))


def dedup_by_source_priority(
    spark: SparkSession, data_dir: str, priority_source: str = DEFAULT_PRIORITY
) -> DataFrame:
    """Deduplicate both feeds' cleaned lines by invoice, product and timestamp, preferring the priority source."""
    return deduplicate_lines(clean_feed_lines(spark, data_dir), priority_source)


def canonical_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most frequent description in the feeds."""
    return derive_canonical_names(unify_feeds(spark, data_dir))


def transform_feeds(
    spark: SparkSession, data_dir: str, priority_source: str = DEFAULT_PRIORITY
) -> DataFrame:
    """Curate both feeds, and return every deduplicated line that has a quantity, with its route and amounts."""
    curated = curate(
        unify_feeds(spark, data_dir),
        new_scratch_path(spark, "curated"),
        priority_source,
    )
    rejected_sales = curated.rejected.filter(col("reason") != REASON_INVALID_QUANTITY)
    return (
        curated.sales.withColumn("route", lit(SALE))
        .unionByName(
            curated.returns.withColumn("route", lit(RETURN)), allowMissingColumns=True
        )
        .unionByName(
            rejected_sales.withColumn("route", lit(REJECTED)), allowMissingColumns=True
        )
        .select(
            "route",
            *STORAGE_KEY,
            "description",
            "quantity",
            "unit_price",
            "customer_id",
            "country",
            "gross_revenue",
            "net_revenue",
            "return_value",
            "reason",
        )
    )
