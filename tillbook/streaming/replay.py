"""Replay stored tables through a streaming job to backfill it with historical data."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.concurrency import concurrently
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import read_table, table_path
from tillbook.streaming.job import StreamJob
from tillbook.warehouse.layout import MIN_ROWS_PER_FILE

# With typical file sizes, this limits each state store to a few gigabytes.
FILES_PER_STATE_PARTITION = 16
FILES_PER_BATCH = 256


def _batch_size(file_count: int, batches: int) -> int:
    """Return the number of files per batch, rounded up unless that would leave the last batch empty."""
    size = math.ceil(file_count / batches)
    return size if size * (batches - 1) < file_count else max(1, size - 1)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batches: int, files_per_batch: int
) -> DataFrame:
    """Read a table from `data_dir` as a stream of at least `batches` micro-batches, in no particular order.

    Each batch has at most `files_per_batch` whole files. A table with too few files is first copied into smaller ones.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    if len(df.inputFiles()) < batches:
        path = new_scratch_path(spark, "replay")
        rows_per_batch = df.count() / batches
        task_count = min(
            spark.sparkContext.defaultParallelism,
            1 + rows_per_batch // MIN_ROWS_PER_FILE,
        )
        df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / task_count)
        ).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    files_per_batch = min(files_per_batch, _batch_size(len(df.inputFiles()), batches))
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay(
    job: StreamJob,
    data_dir: str,
    *tables: str,
    batches: int = 3,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Run `job` to completion on the named tables, one per input stream, and return its result.

    Each micro-batch reads at most `files_per_batch` files per table, so large tables take more than `batches` batches.
    """
    spark = job.spark
    create_stream = partial(
        stream_table, spark, data_dir, batches=batches, files_per_batch=files_per_batch
    )
    streams = concurrently(spark, [partial(create_stream, name) for name in tables])
    file_count = sum(
        len(read_table(spark, data_dir, name).inputFiles()) for name in tables
    )
    partitions = max(
        spark.sparkContext.defaultParallelism, file_count // FILES_PER_STATE_PARTITION
    )
    job.catch_up(*streams, compact=True, partitions=partitions)
    return job.read()
