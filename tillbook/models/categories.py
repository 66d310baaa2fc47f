"""Suggest product categories from the words in product names, using naive Bayes.

The model consists only of counts, so a labelled product can be scored without leakage by subtracting its own
contribution. This gives leave-one-out predictions from a single fit.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    log1p,
    nullif,
    regexp_extract_all,
    struct,
    upper,
)

from tillbook.operators.joins import lookup, repartition_by_keys
from tillbook.schemas import NO_CATEGORY
from tillbook.sources.scratch import materialize, new_scratch_path, write_dataset
from tillbook.sources.tables import read_table

# Pseudo-count added for each word, distributed across categories in proportion to their priors.
SMOOTHING = 2.0


def _category_scores(products: DataFrame) -> DataFrame:
    """Compute the `prior` and log `evidence` of each product's candidate categories.

    Candidates are the categories that share a word with the product, plus the two largest. Two are needed so
    that the largest is still included after the product's own label is left out.
    """
    words = array_distinct(
        regexp_extract_all(upper("canonical_name"), lit(r"[\p{L}\p{N}]+"), 0)
    )
    product_words = products.select(
        "product_code", "known_category", explode(words).alias("word")
    )
    is_labelled = isnotnull("known_category")
    label = col("known_category").alias("category")
    category_sizes = materialize(
        products.filter(is_labelled).groupBy(label).agg(count("*").alias("members"))
    )
    word_counts = (
        product_words.filter(is_labelled)
        .groupBy("word", label)
        .agg(count("*").alias("seen"))
    )

    top_categories = [
        row.category
        for row in category_sizes.orderBy(desc("members"), "category").take(2)
    ]
    fallback = products.select(
        "product_code",
        "known_category",
        explode(lit(top_categories).cast("array<string>")).alias("category"),
    )
    word_matches = lookup(
        repartition_by_keys(product_words, "product_code"),
        word_counts,
        ["word"],
        "inner",
    )
    own_label_count = col("category").eqNullSafe(col("known_category")).cast("int")
    other_label_count = category_sizes.agg(
        F.sum("members")
    ).scalar() - is_labelled.cast("int")
    leave_one_out_count = coalesce(col("seen") - own_label_count, lit(0))
    return (
        lookup(
            word_matches.unionByName(fallback, allowMissingColumns=True),
            category_sizes,
            ["category"],
        )
        .filter(col("members") > own_label_count)
        .withColumn("prior", (col("members") - own_label_count) / other_label_count)
        .groupBy("product_code", "category", "prior")
        .agg(
            F.sum(log1p(leave_one_out_count / (SMOOTHING * col("prior")))).alias(
                "evidence"
            )
        )
    )


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each product's known category, the category predicted from its name, and a confidence in [0, 1]."""
    known_category = nullif("category", lit(NO_CATEGORY)).alias("known_category")
    products = products.select("product_code", "canonical_name", known_category)
    max_evidence = F.max("evidence").over(Window.partitionBy("product_code"))
    unscored_weight = greatest(1 - F.sum("prior"), lit(0.0)) * exp(-F.max("evidence"))
    predictions = (
        _category_scores(products)
        .withColumn("weight", col("prior") * exp(col("evidence") - max_evidence))
        .groupBy("product_code")
        .agg(
            F.min(struct(-F.round("weight", 12), "category"))["category"].alias(
                "predicted_category"
            ),
            (F.max("weight") / (F.sum("weight") + unscored_weight)).alias("confidence"),
        )
    )
    return products.drop("canonical_name").join(predictions, "product_code", "left")


def write_category_suggestions(products: DataFrame, path: str) -> DataFrame:
    """Write predictions for uncategorised products to `path` and return the predictions for all products."""
    predictions = materialize(predict_categories(products))
    write_dataset(
        predictions.filter(col("known_category").isNull()).drop("known_category"), path
    )
    return predictions


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest categories for uncategorised products without modifying the catalog."""
    return write_category_suggestions(
        read_table(spark, data_dir, "dw_products"),
        new_scratch_path(spark, "suggestions"),
    )
