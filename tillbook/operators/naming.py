"""Derive canonical product names from invoice line descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from tillbook.functions.text import normalise
from tillbook.operators.dedup import first_per_key


def extract_descriptions(lines: DataFrame) -> DataFrame:
    """Return the normalised code and description of unified lines where neither is null. Blanks are kept."""
    return lines.dropna(subset=["product_code", "description"]).select(
        normalise("product_code").alias("product_code"),
        normalise("description").alias("description"),
    )


def count_descriptions(lines: DataFrame) -> DataFrame:
    """Count lines per product and description, including duplicates, returns and invalid lines."""
    return (
        extract_descriptions(lines)
        .groupBy("product_code", "description")
        .agg(count("*").alias("votes"))
    )


def select_most_frequent_descriptions(description_counts: DataFrame) -> DataFrame:
    """Select each product's top description from `count_descriptions`, breaking ties in ascending order."""
    most_frequent = first_per_key(
        description_counts, ["product_code"], [desc("votes"), "description"]
    )
    return most_frequent.select(
        "product_code", col("description").alias("canonical_description")
    )


def derive_canonical_names(lines: DataFrame) -> DataFrame:
    """Return each product's most frequent description in the unified lines."""
    return select_most_frequent_descriptions(count_descriptions(lines))
