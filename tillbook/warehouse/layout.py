"""Distribute a table's rows across evenly sized files, regardless of partition skew."""

import math
from collections.abc import Collection, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, pmod, xxhash64

# At about 25 bytes per stored row, a full file is a little over 100 MB.
MAX_ROWS_PER_FILE = 5_000_000
# Small tables get smaller files, down to this size, so that the write uses all cores.
MIN_ROWS_PER_FILE = 50_000
# A Parquet page is the smallest unit that a scan can skip within a file.
ROWS_PER_PAGE = 1_000
# Limit the number of date ranges in a scan predicate to keep it cheap to evaluate.
MAX_SPANS = 32


def covering_date_ranges(days: Collection[date]) -> list[tuple[date, date]]:
    """Return up to `MAX_SPANS` inclusive (start, end) ranges covering `days`, split at the largest gaps."""
    sorted_days = sorted(days)
    gaps = [
        (start, end)
        for start, end in zip(sorted_days, sorted_days[1:])
        if (end - start).days > 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_SPANS - 1]
    bounds = sorted(
        [sorted_days[0], sorted_days[-1], *(day for gap in largest_gaps for day in gap)]
    )
    return list(zip(bounds[::2], bounds[1::2]))


def can_write_without_shuffle(spark: SparkSession, row_count: int) -> bool:
    """Return whether `row_count` rows of one partition are enough to avoid small files without a shuffle."""
    return row_count >= MIN_ROWS_PER_FILE * spark.sparkContext.defaultParallelism


def repartition_for_write(
    df: DataFrame, partition: Column, key: Sequence[str]
) -> DataFrame:
    """Repartition `df` so that each task holds one output file of one table partition.

    Rows are counted first to determine the number of files per partition. Each partition's rows are then
    salted across its files by hashing their unique `key`.
    """
    partition_hash = xxhash64(partition).alias("tag")
    sizes = (
        df.groupBy(partition.alias("value"), partition_hash)
        .agg(count("*").alias("rows"))
        .collect()
    )
    if not sizes:
        return df
    rows_per_core = (
        sum(size.rows for size in sizes)
        // df.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_file = max(MIN_ROWS_PER_FILE, min(MAX_ROWS_PER_FILE, rows_per_core))
    file_counts = [math.ceil(size.rows / rows_per_file) for size in sizes]
    map_entries = ", ".join(
        f"{size.tag}L, named_struct('first_file', {first_file}, 'files', {file_count})"
        for size, first_file, file_count in zip(
            sizes, accumulate(file_counts, initial=0), file_counts
        )
    )
    file_range = expr(f"map({map_entries})")[partition_hash]
    file_index = file_range["first_file"] + pmod(F.hash(*key), file_range["files"])
    return df.repartitionById(sum(file_counts), file_index)
