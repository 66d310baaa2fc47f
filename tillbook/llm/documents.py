"""Corpus table schemas and the document model shared by all operators.

A document is a row with a `doc_id` and a `text`. Both are nullable, and IDs or entire rows may be duplicated.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    xxhash64,
)

from tillbook.operators.joins import repartition_by_keys
from tillbook.sources.tables import table_path

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}
REPEATS_PER_BLOCK = 1 << 16


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read one of the `CORPUS_TABLES` from `data_dir`, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def sanitise_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitised `text`, to avoid name collisions with an operator's own columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitise_text().alias("text")
    )


def document_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate IDs. Rows with equal ID and text share it."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitise_text()).alias("text_hash"),
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's `key`, with its columns nested in a `row` struct to avoid name collisions."""
    return docs.select(document_key().alias("key"), struct("*").alias("row"))


def explode_repeats(df: DataFrame, per_block: int = REPEATS_PER_BLOCK) -> DataFrame:
    """Explode each `key` into as many rows as its `rows` count, numbered from 1 in `repeat`.

    Rows are generated in blocks, which are repartitioned to spread a hot key across tasks.
    """
    blocks = df.withColumn("first", explode(sequence(lit(1), "rows", lit(per_block))))
    repeat_numbers = sequence("first", least(col("first") + (per_block - 1), "rows"))
    return (
        repartition_by_keys(blocks, "key", "first")
        .withColumn("repeat", explode(repeat_numbers))
        .drop("first")
    )


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all columns, per `key` in `selected_keys`. The keys must be distinct."""
    tiebreaker = col("row").withField("text", col("row.text").isNull()).cast("string")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    deduplicated = (
        to_keyed_rows(docs).withColumn("place", row_number).filter(col("place") == 1)
    )
    return deduplicated.join(selected_keys.select("key"), "key").select("row.*")
