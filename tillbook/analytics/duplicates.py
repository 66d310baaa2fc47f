"""Detect duplicate products listed under different codes."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillbook.functions.text import distinct_words, normalise
from tillbook.operators.components import find_component_roots
from tillbook.operators.joins import (
    salt_bucket_count,
    lookup,
    repartition_by_keys,
    tiled_join,
)
from tillbook.plans.transform import clean_feed_lines
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table


def _min_word_overlap(overlap_ratio: Fraction) -> Column:
    """Return a name's word count multiplied by `overlap_ratio`, rounded up."""
    return expr(
        f"int((size(words) * {overlap_ratio.numerator} + {overlap_ratio.denominator - 1}) div {overlap_ratio.denominator})"
    )


def _sort_words_by_frequency(names: DataFrame) -> DataFrame:
    """Sort each name's `words` by ascending document frequency."""
    name_words = names.select("name_id", explode("words").alias("word"))
    word_counts = name_words.groupBy("word").count()
    sorted_words = sort_array(collect_list(struct("count", "word")))["word"]
    return (
        lookup(name_words, word_counts, ["word"])
        .groupBy("name_id")
        .agg(sorted_words.alias("words"))
    )


def _find_similar_names(names: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs of distinct word sets with Jaccard similarity of at least `threshold`, using prefix filtering.

    If two sets must share n words, their two rarest shared words lie within the first (size - n + 2) words
    of each. Comparing only sets that share two prefix words therefore misses no pairs. The smaller set of
    a pair needs a higher overlap ratio, which shortens its prefix further.
    """

    def prefix_length(overlap_ratio: Fraction) -> Column:
        return size("words") - _min_word_overlap(overlap_ratio) + 2

    prefix_words = F.slice("words", 1, prefix_length(threshold))
    signatures = materialize(
        _sort_words_by_frequency(names)
        .select("*", posexplode(prefix_words).alias("first_place", "first"))
        .select("*", posexplode(prefix_words).alias("second_place", "second"))
        .filter(col("first_place") < col("second_place"))
        .select(
            xxhash64("first", "second").alias("signature"),
            struct(size("words").alias("size"), "name_id", "words").alias("name"),
            (
                col("second_place") < prefix_length(2 * threshold / (1 + threshold))
            ).alias("as_smaller"),
        )
    )
    shared_signatures = signatures.groupBy("signature").count().filter(col("count") > 1)
    bucket_counts = shared_signatures.select(
        "signature", salt_bucket_count(col("count")).alias("blocks")
    )
    candidates = lookup(signatures, bucket_counts, ["signature"], "inner")
    smaller = candidates.filter("as_smaller").select(
        "signature", "blocks", col("name").alias("a")
    )
    larger = candidates.select("signature", "blocks", col("name").alias("b"))
    return (
        tiled_join(smaller, larger, ["signature"], "a.name_id", "b.name_id")
        .filter(col("a") < col("b"))
        .select(
            col("a.name_id").alias("name_a"),
            col("b.name_id").alias("name_b"),
            size(array_intersect("a.words", "b.words")).alias("shared_words"),
            size(array_union("a.words", "b.words")).alias("all_words"),
        )
        .filter(
            col("shared_words") * threshold.denominator
            >= col("all_words") * threshold.numerator
        )
        .distinct()
    )


def find_similar_product_pairs(
    products: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all product pairs whose names have Jaccard similarity >= `threshold`, which must be in (0.5, 1].

    Names are deduplicated by word set before comparison, and only matches are expanded to product codes.
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError("the threshold must be above a half and at most 1")
    tokenised = products.select(
        "product_code", sort_array(distinct_words("canonical_name")).alias("words")
    )
    names = materialize(
        tokenised.filter(size("words") > 0)
        .groupBy("words")
        .agg(F.min("product_code").alias("name_id"), count("*").alias("copies"))
    )
    bucket_count = salt_bucket_count(col("copies"))
    salted_codes = lookup(tokenised, names, ["words"], "inner").select(
        "name_id",
        pmod(xxhash64("product_code"), bucket_count).cast("int").alias("block"),
        "product_code",
    )
    duplicate_names = names.filter(col("copies") > 1)
    exact_matches = duplicate_names.select(
        "name_id", "name_id", size("words"), size("words")
    )
    matches = _find_similar_names(names, threshold).union(exact_matches)
    name_buckets = names.select("name_id", explode(sequence(lit(0), bucket_count - 1)))
    for side in "ab":
        join_keys = [f"name_{side}", f"block_{side}"]
        salted_matches = matches.join(name_buckets.toDF(*join_keys), f"name_{side}")
        matches = repartition_by_keys(salted_matches, *join_keys).join(
            salted_codes.toDF(*join_keys, f"code_{side}"), join_keys
        )
    return matches.filter(
        (col("name_a") != col("name_b")) | (col("code_a") < col("code_b"))
    ).select(
        least("code_a", "code_b").alias("code_a"),
        greatest("code_a", "code_b").alias("code_b"),
        "shared_words",
        "all_words",
    )


def group_linked_codes(lines: DataFrame) -> DataFrame:
    """Group the product codes in cleaned sale lines into connected components linked by shared descriptions.

    Each code is linked to the smallest code with the same description, which avoids generating all pairs.
    """
    sale_lines = lines.filter((col("quantity") > 0) & (col("product_code") != ""))
    code_descriptions = materialize(
        sale_lines.select(
            "product_code", normalise("description").alias("description")
        ).distinct()
    )
    non_empty_descriptions = code_descriptions.filter(col("description") != "")
    hubs = non_empty_descriptions.groupBy("description").agg(
        F.min("product_code").alias("hub")
    )
    roots = find_component_roots(
        lookup(non_empty_descriptions, hubs, ["description"]).select(
            "product_code", "hub"
        )
    )
    family_members = (
        code_descriptions.select("product_code")
        .distinct()
        .join(roots.withColumnRenamed("node", "product_code"), "product_code", "left")
        .select("product_code", coalesce("root", "product_code").alias("family_code"))
    )
    family_sizes = roots.groupBy(col("root").alias("family_code")).agg(
        (count("*") + 1).alias("family_size")
    )
    return lookup(family_members, family_sizes, ["family_code"]).fillna(
        1, "family_size"
    )


def relisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog products listed under different codes with near-duplicate names."""
    return find_similar_product_pairs(read_table(spark, data_dir, "dw_products"))


def product_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return families of product codes linked directly or transitively by shared sale descriptions."""
    return group_linked_codes(clean_feed_lines(spark, data_dir))
