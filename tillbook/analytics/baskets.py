"""Market basket analysis: frequent itemsets and association rules.

Counts are exact without enumerating every combination in a basket. Candidates are generated only from
frequent itemsets. An itemset's oversized invoices are only probed for existing candidates, and other
large invoices are split across tasks with a tiled join.
"""

import math
import sys
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    stack,
    struct,
    when,
    zeroifnull,
)

from tillbook.concurrency import concurrently
from tillbook.functions.numbers import share
from tillbook.operators.joins import salt_bucket_count, lookup, tiled_join
from tillbook.schemas import INVOICE_KEY
from tillbook.sources.scratch import Materializer, materialize, short_lived
from tillbook.sources.tables import read_table

MIN_INVOICES = 5


@dataclass(frozen=True)
class Baskets:
    """The products on each invoice, encoded with numeric ids for cheap joins and comparisons.

    `items` has (invoice, size, product), `invoices` has (invoice, size), and `products` has (product,
    product_code, support). Product ids increase with support, the number of invoices containing the product.
    """

    items: DataFrame
    invoices: DataFrame
    products: DataFrame

    @classmethod
    def of(cls, sales: DataFrame) -> "Baskets":
        """Build a basket for each invoice in `sales`, ignoring quantities."""
        lines = materialize(sales.select(*INVOICE_KEY, "product_code").distinct())
        invoice_sizes = lines.groupBy(*INVOICE_KEY).agg(count("*").alias("size"))
        support_counts = lines.groupBy("product_code").agg(count("*").alias("support"))
        sorted_by_support = support_counts.orderBy("support", "product_code")
        invoices, products = concurrently(
            sales.sparkSession,
            [
                lambda: materialize(
                    invoice_sizes.withColumn("invoice", monotonically_increasing_id())
                ),
                lambda: materialize(
                    sorted_by_support.withColumn(
                        "product", monotonically_increasing_id()
                    )
                ),
            ],
        )
        lines_with_ids = lookup(
            lookup(lines, products, ["product_code"]), invoices, INVOICE_KEY
        )
        items = materialize(lines_with_ids.select("invoice", "size", "product"))
        return cls(items, invoices.select("invoice", "size"), products)


def _invoice_size_cutoffs(
    occurrences: DataFrame, item_cols: list[str], min_invoices: int
) -> DataFrame:
    """Return extendable itemsets with their invoice size `cutoff` and the count at or above it (`aside`).

    An invoice is excluded from the self-join if it is larger than all the itemset's smaller invoices combined,
    since probing it for candidates is then cheaper than generating its pairs. Fewer than `min_invoices` are
    excluded, so every frequent extension still appears in at least one remaining invoice.
    """
    size = col("size")
    invoice_count = col("count")
    size_window = Window.partitionBy(*item_cols).orderBy(size)
    preceding_size_total = F.sum(size * invoice_count).over(
        size_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    count_at_or_above = F.sum(invoice_count).over(
        size_window.rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        occurrences.groupBy(*item_cols, size)
        .count()
        .withColumn(
            "aside",
            when(
                (size > preceding_size_total) & (count_at_or_above < min_invoices),
                count_at_or_above,
            ),
        )
        .groupBy(*item_cols)
        .agg(
            F.sum(invoice_count).alias("support"),
            F.min(when(col("aside") > 0, size).otherwise(sys.maxsize)).alias("cutoff"),
            zeroifnull(F.max("aside")).alias("aside"),
        )
        .filter(col("support") >= min_invoices)
        .drop("support")
    )


def _extend_itemsets(
    occurrences: DataFrame,
    item_cols: list[str],
    min_invoices: int,
    materialize_temp: Materializer,
    is_last_level: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent k-itemsets over `item_cols` and their occurrences, given (k-1)-itemset `occurrences`."""
    *prefix_cols, last_col, new_col = item_cols
    group_keys = ["invoice", *prefix_cols]
    parent_cols = [*prefix_cols, last_col]
    group_sizes = (
        occurrences.groupBy(*group_keys)
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    with_sizes = materialize_temp(lookup(occurrences, group_sizes, group_keys, "inner"))
    with_cutoffs = lookup(
        with_sizes,
        materialize_temp(_invoice_size_cutoffs(with_sizes, parent_cols, min_invoices)),
        parent_cols,
        "inner",
    )

    # Of a candidate's two parent itemsets, the one with the lower cutoff covers all invoices the self-join skips.
    probe_plan = struct("cutoff", "aside", col(last_col).alias("asker")).alias("plan")
    left = with_cutoffs.filter("size < cutoff").select(
        *group_keys,
        last_col,
        probe_plan,
        salt_bucket_count(col("size")).alias("blocks"),
    )
    right = left.withColumnsRenamed({last_col: new_col, "plan": "other_plan"})
    pairs = tiled_join(left, right, group_keys, last_col, new_col).filter(
        col(last_col) < col(new_col)
    )
    pairs = pairs.withColumn("plan", least("plan", "other_plan")).select(
        "invoice", *item_cols, "plan.aside", "plan.asker"
    )
    pairs = pairs if is_last_level else materialize_temp(pairs)
    pair_counts = pairs.groupBy(*item_cols, "aside", "asker").count()
    candidates = materialize_temp(
        pair_counts.filter(col("count") + col("aside") >= min_invoices)
    )

    oversized = with_cutoffs.filter("size >= cutoff").select(
        *group_keys, col(last_col).alias("asker")
    )
    other_item = when(col("asker") == col(last_col), col(new_col)).otherwise(
        col(last_col)
    )
    probes = lookup(
        candidates.filter("aside > 0"), oversized, [*prefix_cols, "asker"], "inner"
    )
    invoice_items = with_sizes.select(*group_keys, col(last_col).alias("other"))
    probe_matches = lookup(
        probes.withColumn("other", other_item),
        invoice_items,
        [*group_keys, "other"],
        "left_semi",
    )
    probed_occurrences = materialize_temp(probe_matches.select("invoice", *item_cols))

    partial_counts = candidates.select(*item_cols, "count").union(
        probed_occurrences.select(*item_cols, lit(1))
    )
    support_counts = partial_counts.groupBy(*item_cols).agg(
        F.sum("count").alias("invoice_count")
    )
    itemsets = materialize(support_counts.filter(col("invoice_count") >= min_invoices))
    return itemsets, lookup(
        probed_occurrences.union(pairs.select("invoice", *item_cols)),
        itemsets,
        item_cols,
        "left_semi",
    )


def find_frequent_itemsets(
    baskets: Baskets, min_invoices: int, max_size: int
) -> list[DataFrame]:
    """Return itemsets (item_1, item_2, ...) with support >= `min_invoices`, for each size from 2 to `max_size`.

    Candidates combine two frequent itemsets on the same invoice that differ only in their last item. Items are
    ordered by ascending support, so a product on most invoices is never the shared prefix of many candidates.
    """
    frequent_products = baskets.products.filter(col("support") >= min_invoices)
    items = lookup(
        baskets.items.filter(col("size") > 1),
        frequent_products,
        ["product"],
        "left_semi",
    )
    occurrences = items.select("invoice", col("product").alias("item_1"))
    levels = []
    with short_lived(items.sparkSession) as materialize_temp:
        for size in range(2, max_size + 1):
            item_cols = [f"item_{position}" for position in range(1, size + 1)]
            itemsets, occurrences = _extend_itemsets(
                materialize_temp(occurrences),
                item_cols,
                min_invoices,
                materialize_temp,
                size == max_size,
            )
            levels.append(itemsets)
    return levels


def compute_association_rules(
    sales: DataFrame, min_invoices: int = MIN_INVOICES
) -> DataFrame:
    """Compute confidence and lift in both directions for product pairs on at least `min_invoices` invoices."""
    baskets = Baskets.of(sales)
    (pairs,) = find_frequent_itemsets(baskets, min_invoices, 2)
    both_directions = stack(lit(2), "item_1", "item_2", "item_2", "item_1").alias(
        "product", "other"
    )
    rules = pairs.select(both_directions, col("invoice_count").alias("together"))
    consequents = baskets.products.withColumnsRenamed(
        {"product": "other", "product_code": "other_code", "support": "other_support"}
    )
    confidence = share("together", "support")
    lift = confidence / share("other_support", lit(baskets.invoices.count()))
    return lookup(
        lookup(rules, baskets.products, ["product"]), consequents, ["other"]
    ).select(
        "product_code",
        "other_code",
        "together",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def find_bundle_candidates(
    sales: DataFrame,
    max_size: int = 4,
    min_invoices: int = MIN_INVOICES,
    support_divisor: int = 10_000,
) -> DataFrame:
    """Find sets of 2 to `max_size` codes on at least `min_invoices` invoices and 1/`support_divisor` of all invoices."""
    baskets = Baskets.of(sales)
    min_support = max(
        min_invoices, math.ceil(baskets.invoices.count() / support_divisor)
    )
    itemsets = (
        level.select(
            array(*level.drop("invoice_count").columns).alias("members"),
            "invoice_count",
        )
        for level in find_frequent_itemsets(baskets, min_support, max_size)
    )
    exploded_itemsets = reduce(DataFrame.unionByName, itemsets).withColumn(
        "product", explode("members")
    )
    return (
        lookup(exploded_itemsets, baskets.products, ["product"])
        .groupBy("members", "invoice_count")
        .agg(sort_array(collect_list("product_code")).alias("product_codes"))
        .select("product_codes", F.size("members").alias("set_size"), "invoice_count")
    )


def basket_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought together on at least five invoices, with confidence and lift."""
    return compute_association_rules(read_table(spark, data_dir, "dw_sales"))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of up to four products as bundle candidates."""
    return find_bundle_candidates(read_table(spark, data_dir, "dw_sales"))
