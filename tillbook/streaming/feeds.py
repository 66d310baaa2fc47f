"""Streaming jobs on both raw feeds: deduplication by business key and canonical product descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType

from tillbook.functions.dates import month_of
from tillbook.operators.cleaning import clean_lines
from tillbook.operators.dedup import deduplicate_lines, priority_order
from tillbook.operators.joins import semi_join
from tillbook.operators.naming import extract_descriptions
from tillbook.schemas import (
    BUSINESS_KEY,
    CLEAN_LINES,
    DEFAULT_PRIORITY,
    TEXT,
    extend_schema,
    schema_of,
)
from tillbook.sources.feeds import DAILY, HISTORY, union_feeds
from tillbook.sources.scratch import new_scratch_path, short_lived
from tillbook.streaming.job import StreamJob
from tillbook.streaming.replay import replay
from tillbook.streaming.sinks import KeyedTable

_LINES = extend_schema(CLEAN_LINES, month=DateType())
_NAMES = schema_of(
    product_code=TEXT,
    canonical_description=TEXT,
    votes=LongType(),
    total_votes=LongType(),
)


class FeedDedup(StreamJob):
    """Maintains the highest-priority line per business key in `lines`, regardless of how late it arrives.

    The sink table ranks each key's lines by priority, which avoids copying every line into Spark's state store.
    """

    def __init__(
        self, spark: SparkSession, folder: str, priority_source: str = DEFAULT_PRIORITY
    ):
        super().__init__(spark, folder)
        self.priority_source = priority_source
        order = priority_order(CLEAN_LINES.names, priority_source)
        self.current = KeyedTable(
            spark, f"{folder}/lines", _LINES, BUSINESS_KEY, "month", order
        )

    def writers(self, daily: DataFrame, history: DataFrame) -> list[DataStreamWriter]:
        return [
            self._each_batch(
                "lines",
                clean_lines(union_feeds({DAILY: daily, HISTORY: history})),
                self._merge,
            )
        ]

    def read(self) -> DataFrame:
        return self.current.read().drop("month")

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated = deduplicate_lines(batch_df, self.priority_source)
        self.current.put(deduplicated.withColumn("month", month_of()), batch_id)


class CanonicalNameTracker(StreamJob):
    """Maintains each product's most frequent description in `names`. Counts are held in Spark's state store."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.current = KeyedTable(spark, f"{folder}/names", _NAMES, ["product_code"])

    def writers(self, daily: DataFrame, history: DataFrame) -> list[DataStreamWriter]:
        # Emit an extra null description per line, so the count of the null group is the product's total.
        description = explode(array("description", lit(None))).alias(
            "canonical_description"
        )
        votes = extract_descriptions(
            union_feeds({DAILY: daily, HISTORY: history})
        ).select("product_code", description)
        counts = votes.groupBy("product_code", "canonical_description").count()
        return [self._each_batch("votes", counts, self._merge, mode="update")]

    def read(self) -> DataFrame:
        return self.current.read()

    def _merge(self, counts: DataFrame, batch_id: int) -> None:
        """Upsert the most frequent description of each product in the batch.

        Counts only increase, so the only candidates are the stored description and those whose counts just changed.
        """
        is_total = col("canonical_description").isNull()
        vote_counts = counts.select(
            "product_code",
            "canonical_description",
            when(is_total, 0).otherwise(col("count")).alias("votes"),
            when(is_total, col("count")).alias("total_votes"),
        )
        most_frequent = F.min(struct(-col("votes"), "canonical_description"))
        with short_lived(self.spark) as materialize:
            updates = materialize(vote_counts)
            existing_names = self.current.find(
                lambda df: semi_join(df, updates, ["product_code"]), batch_id
            )
            names = (
                existing_names.unionByName(updates)
                .groupBy("product_code")
                .agg(
                    most_frequent["canonical_description"].alias(
                        "canonical_description"
                    ),
                    F.max("votes").alias("votes"),
                    F.max("total_votes").alias("total_votes"),
                )
            )
            self.current.put(names, batch_id)


def stream_dedup_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds as streams and return the highest-priority line per business key."""
    return replay(
        FeedDedup(spark, new_scratch_path(spark, "dedup")),
        data_dir,
        "daily_feed",
        "history_feed",
    )


def stream_canonical_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds as streams and return each product's most frequent description with its vote counts."""
    return replay(
        CanonicalNameTracker(spark, new_scratch_path(spark, "names")),
        data_dir,
        "daily_feed",
        "history_feed",
    )
