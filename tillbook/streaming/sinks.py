"""Sink tables for streaming jobs. Writes are idempotent because Spark retries a batch after a failure."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, lit
from pyspark.sql.types import BooleanType, LongType, StructType

from tillbook.operators.dedup import first_per_key
from tillbook.schemas import extend_schema
from tillbook.warehouse.table import Table


class AppendOnlyTable:
    """An append-only Parquet table, partitioned by batch id so that a retry overwrites its own output.

    With `split_by`, the output is also partitioned by that column, in a single pass over the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        split_by: str | None = None,
    ):
        self.table = Table(
            spark, path, extend_schema(schema, batch_id=LongType()), key=[]
        ).create()
        self.folders = [split_by, "batch_id"] if split_by else ["batch_id"]

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""
        batch_df = df.withColumn("batch_id", lit(batch_id)).select(
            *self.table.schema.names
        )
        writer = batch_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*self.folders).parquet(self.table.path)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch, or all batches if `batch_id` is None."""
        df = self.table.read()
        return (
            df if batch_id is None else df.filter(col("batch_id") == batch_id)
        ).drop("batch_id")


class KeyedTable:
    """A merge-on-read table with one current row per key. Update cost scales with batch size, not table size.

    Parquet files are immutable and late rows touch many partitions, so a batch only appends to a change log
    at `<path>_changes`. `read` applies the log to the base table, and `compact` periodically merges it in.

    The key must determine the partition. A key's current row is its latest version, or its first by `order_by`.
    With `partitioned_changes`, a batch writes more files, but `find` can also prune change log partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition_column: str | None = None,
        order_by: Sequence[Column] = (),
        partitioned_changes: bool = False,
    ):
        self.table = Table(spark, path, schema, key, partition_column).create()
        change_schema = extend_schema(
            schema, removed=BooleanType(), batch_id=LongType()
        )
        change_partition = partition_column if partitioned_changes else None
        self.changes = Table(
            spark, f"{path}_changes", change_schema, key, change_partition
        ).create()
        self.order = [*order_by, desc("batch_id"), asc("removed")]

    def put(
        self, df: DataFrame, batch_id: int, removing: DataFrame | None = None
    ) -> None:
        """Delete the stored rows in `removing` and upsert `df`."""
        changes_df = self._versioned(df, batch_id, removed=False)
        if removing is not None:
            changes_df = changes_df.unionByName(
                self._versioned(removing, batch_id, removed=True)
            )
        self.changes.append(changes_df)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        changes_df = self.changes.read()
        partitions = self.table.partitions_of(changes_df)
        unchanged_df = self.table.read().filter(~self.table.is_in(partitions))
        if not partitions:
            return unchanged_df
        return unchanged_df.unionByName(
            self._current(self._versions(self.table.read(partitions), changes_df))
        )

    def find(
        self, filter_fn: Callable[[DataFrame], DataFrame], before_batch: int
    ) -> DataFrame:
        """Return the rows selected by `filter_fn`, as they were before the first attempt of `before_batch`.

        `filter_fn` must only filter on values that are the same in all versions of a key.
        """
        prior_changes_df = self.changes.read().filter(col("batch_id") < before_batch)
        return self._current(
            filter_fn(self._versions(self.table.read(), prior_changes_df))
        )

    def compact(self, before_batch: int | None = None) -> None:
        """Merge the change log into the base table, excluding batches that Spark may still retry."""
        is_committed = (
            lit(True) if before_batch is None else col("batch_id") < before_batch
        )
        changes_df = self.changes.read().filter(is_committed)
        if partitions := self.table.partitions_of(changes_df):
            self.table.replace(
                self._current(self._versions(self.table.read(partitions), changes_df)),
                partitions,
            )
            self.changes.replace(self.changes.read().filter(~is_committed), partitions)

    def recover(self) -> None:
        """Complete an interrupted compaction."""
        self.table.recover()
        self.changes.recover()

    def _versioned(self, df: DataFrame, batch_id: int, removed: bool) -> DataFrame:
        version_columns = lit(removed).alias("removed"), lit(batch_id).alias("batch_id")
        return df.select(*self.table.schema.names, *version_columns)

    def _versions(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return changes_df.unionByName(
            self._versioned(base_df, batch_id=-1, removed=False)
        )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        deduplicated_df = first_per_key(versions_df, self.table.key, self.order)
        return deduplicated_df.filter(~col("removed")).select(*self.table.schema.names)
