"""Base class and shared helpers for streaming jobs.

Lines can arrive weeks late and none may be dropped, so jobs set no watermark and state never expires.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillbook.concurrency import concurrently
from tillbook.streaming.sinks import KeyedTable

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = Lock()


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Override the shuffle partition count for queries started in the block; Spark has no per-query option."""
    with _QUERY_START_LOCK:
        previous_value = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(_SHUFFLE_PARTITIONS, partitions or previous_value)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, previous_value)


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType, **options
) -> DataFrame:
    """Read Parquet files arriving anywhere under `input_dir` as a stream with the given schema."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(input_dir)
    )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints under `folder` and resumes from them on restart.

    The state partition count is fixed at first start by `partitions`, defaulting to the session's shuffle partitions.
    Every micro-batch commits each state partition, so a count far above the cluster's core count slows the job down.
    """

    # Number of micro-batches between compactions of the job's keyed tables.
    compact_every = 32
    # The job's current-state table with one row per key, if it has one.
    current: KeyedTable | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, *streams: DataFrame) -> list[DataStreamWriter]:
        """Build the job's stream writers without starting them."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def keyed_tables(self) -> list[KeyedTable]:
        """Return the tables that need periodic compaction."""
        return [self.current] if self.current else []

    def start(
        self,
        *streams: DataFrame,
        trigger_interval: str = "1 minute",
        partitions: int | None = None,
    ) -> list[StreamingQuery]:
        """Start the job in the background, triggering a micro-batch every `trigger_interval`."""
        return self._launch(streams, partitions, processingTime=trigger_interval)

    def catch_up(
        self, *streams: DataFrame, compact: bool = False, partitions: int | None = None
    ) -> None:
        """Process all new data since the last run, then stop. If `compact` is set, also compact the keyed tables."""
        queries = self._launch(streams, partitions, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        if compact:
            concurrently(self.spark, [table.compact for table in self.keyed_tables()])

    def _launch(
        self, streams: Sequence[DataFrame], partitions: int | None, **trigger
    ) -> list[StreamingQuery]:
        for table in self.keyed_tables():
            table.recover()
        writers = self.writers(*streams)
        with _override_shuffle_partitions(self.spark, partitions):
            return [writer.trigger(**trigger).start() for writer in writers]

    def _each_batch(
        self,
        name: str,
        df: DataFrame,
        batch_handler: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> DataStreamWriter:
        """Build a `foreachBatch` writer that passes each micro-batch of `df` and its ID to `batch_handler`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > 0 and batch_id % self.compact_every == 0:
                for table in self.keyed_tables():
                    table.compact(before_batch=batch_id)
            batch_handler(batch_df, batch_id)

        checkpoint_dir = f"{self.folder}/progress/{name}"
        return (
            df.writeStream.outputMode(mode)
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(process_batch)
        )
