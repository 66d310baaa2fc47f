"""A Parquet table with crash-safe file replacement."""

import json
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index, to_date
from pyspark.sql.types import DateType, StructType

from tillbook.schemas import extend_schema
from tillbook.sources import files
from tillbook.warehouse.layout import (
    ROWS_PER_PAGE,
    repartition_for_write,
    covering_date_ranges,
)

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class IncompleteWriteError(RuntimeError):
    """A write to a table was interrupted. Rerun the job or call `Table.recover` to complete it."""


class Table:
    """A plain Parquet directory with a declared schema and key, optionally partitioned by a date or number.

    A change stages its files once, in their final layout, under `_journal` next to the table, and writes a
    manifest of added and superseded files. Publishing only moves files; if it is interrupted, `recover`
    completes it from the manifest. Superseded files are archived in the journal. Only one job may write to
    a table at a time.

    With a `time_column`, files are sorted by it and also store its date as `_day`. This lets `read_located`
    skip other days using Parquet statistics, since Spark can't push down filters on a TIMESTAMP_NTZ column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition_column: str | None = None,
        time_column: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.partition_column = partition_column
        self.time_column = time_column
        parent, separator, self.name = self.path.rpartition("/")
        self.journal = f"{parent}{separator}_journal/{self.name}"

    def exists(self) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, self.path)

    def create(self, df: DataFrame | None = None) -> "Table":
        """Atomically create the table if it doesn't exist, either empty or populated from `df`."""
        if self.exists():
            return self
        staging_dir = f"{self.journal}/drafts/{uuid4().hex}"
        if df is not None:
            self._write(
                repartition_for_write(self._typed(df), self._partition, self.key),
                staging_dir,
            )
        if not files.has_data(self.spark, staging_dir):
            self._write_no_rows(staging_dir)
        files.move(self.spark, staging_dir, self.path)
        return self

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = self._scan(self.path).selectExpr(*self.schema.names)
        return df if partitions is None else df.filter(self.is_in(partitions))

    def read_located(self, days: Collection[date] = ()) -> DataFrame:
        """Read rows with their relative file path in `file`. Given `days`, other days may be skipped."""
        df = self._scan(self.path)
        if days:
            predicates = (
                f"_day BETWEEN DATE'{start}' AND DATE'{end}'"
                for start, end in covering_date_ranges(days)
            )
            df = df.filter(" OR ".join(["_day IS NULL", *predicates]))
        relative_path = substring_index(
            "_metadata.file_path", "/", -1 - len(self._partitioning)
        )
        return df.select(*self.schema.names, relative_path.alias("file"))

    def read_files(self, relative_paths: Collection[str]) -> DataFrame:
        """Read the files at `relative_paths`, as returned by `read_located`."""
        return self._scan(
            *(f"{self.path}/{path}" for path in relative_paths)
        ).selectExpr(*self.schema.names)

    def is_in(self, partitions: Collection) -> Column:
        """Return a predicate for whether a row belongs to one of `partitions`. It is never null."""
        column = self._partition
        is_listed = column.isNotNull() & column.isin(
            [value for value in partitions if value is not None]
        )
        return is_listed | column.isNull() if None in partitions else is_listed

    def partitions_of(self, df: DataFrame) -> set:
        """Return the distinct partition values in `df`."""
        return {row[0] for row in df.select(self._partition).distinct().collect()}

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by partition column, letting Spark split or coalesce tasks to an even size."""
        return self._typed(df).hint("rebalance", *self._partitioning)

    def append(self, df: DataFrame) -> None:
        """Append `df` without checking existing rows."""
        self._write(self.laid_out(df) if self.partition_column else df, self.path)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection = (),
        idempotency_key: str | None = None,
    ) -> None:
        """Overwrite the partitions present in `df`, or the whole table if it is unpartitioned.

        Listed `partitions` that receive no rows are emptied; all others are unchanged. `df` may be derived
        from the table itself. An `idempotency_key` is committed with the change, for `has_applied`.
        """
        change_dir, added = self._stage(self.laid_out(df))
        partition_dirs = {
            *map(self._folder_of, partitions),
            *(path[: path.rfind("/") + 1] for path in added),
        }
        self._commit(change_dir, added, self._files_in(partition_dirs), idempotency_key)

    def replace_files(self, relative_paths: Collection[str], df: DataFrame) -> None:
        """Replace the files at `relative_paths` with `df`, writing it without a shuffle."""
        self._commit(*self._stage(df), relative_paths)

    def clear(self, partitions: Collection) -> None:
        """Delete all rows in `partitions`."""
        if superseded := self._files_in(map(self._folder_of, partitions)):
            self._commit(self._new_change(), [], superseded)

    def has_applied(self, idempotency_key: str) -> bool:
        """Return whether a change with this key was applied, so additive updates can be retried safely."""
        return files.exists(self.spark, self._label_path(idempotency_key))

    def recover(self) -> "Table":
        """Complete any interrupted commit left by an earlier writer."""
        for change_dir in self._unfinished_changes():
            self._publish(change_dir)
            files.write_text_atomic(self.spark, f"{change_dir}/recovered")
        return self

    def _unfinished_changes(self) -> list[str]:
        changes_root = f"{self.journal}/changes"
        change_dirs = [
            f"{changes_root}/{name}"
            for name in files.list_names(self.spark, changes_root)
        ]
        staged_dirs = [
            path for path in change_dirs if files.exists(self.spark, f"{path}/intent")
        ]
        return [
            path
            for path in staged_dirs
            if not files.exists(self.spark, f"{path}/recovered")
        ]

    def _new_change(self) -> str:
        return f"{self.journal}/changes/{uuid4().hex}"

    def _stage(self, df: DataFrame) -> tuple[str, list[str]]:
        change_dir = self._new_change()
        self._write(df, f"{change_dir}/rows")
        return change_dir, list(files.list_data_files(self.spark, f"{change_dir}/rows"))

    def _commit(
        self,
        change_dir: str,
        added: list[str],
        removed: Collection[str],
        idempotency_key: str | None = None,
    ) -> None:
        # An empty table keeps one zero-row file at its root so that any reader can infer the schema.
        superseded = {
            *removed,
            *self._files_in([""] if added and self.partition_column else []),
        }
        if not added and all(
            path in superseded for path in files.list_data_files(self.spark, self.path)
        ):
            self._write_no_rows(f"{change_dir}/rows")
            added = list(files.list_data_files(self.spark, f"{change_dir}/rows"))
        manifest = {
            "added": added,
            "superseded": sorted(superseded),
            "label": idempotency_key,
        }
        files.write_text_atomic(
            self.spark, f"{change_dir}/intent", json.dumps(manifest)
        )
        self._publish(change_dir)
        file_system, change_path = files.hadoop_path(self.spark, change_dir)
        file_system.delete(change_path, True)

    def _publish(self, change_dir: str) -> None:
        manifest = json.loads(files.read_text_file(self.spark, f"{change_dir}/intent"))
        archive_dir = f"{self.journal}/superseded/{change_dir.rpartition('/')[2]}"
        files.move_all(self.spark, manifest["superseded"], self.path, archive_dir)
        files.move_all(self.spark, manifest["added"], f"{change_dir}/rows", self.path)
        if manifest["label"] is not None and not self.has_applied(manifest["label"]):
            files.write_text_atomic(self.spark, self._label_path(manifest["label"]))

    def _files_in(self, subdirs: Iterable[str]) -> list[str]:
        listings = (
            (subdir, files.list_names(self.spark, f"{self.path}/{subdir}"))
            for subdir in subdirs
        )
        return [
            subdir + name
            for subdir, names in listings
            for name in names
            if name.endswith(".parquet")
        ]

    def _write(self, df: DataFrame, path: str) -> None:
        output_df = self._typed(df)
        if self.time_column:
            sorted_df = output_df.sortWithinPartitions(
                *self._partitioning, self.time_column
            )
            output_df = sorted_df.withColumn("_day", to_date(self.time_column))
        options = (
            {"parquet.page.row.count.limit": ROWS_PER_PAGE} if self.time_column else {}
        )
        output_df.write.mode("append").options(**options).partitionBy(
            *self._partitioning
        ).parquet(path)

    def _write_no_rows(self, path: str) -> None:
        null_exprs = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        )
        self.spark.range(0).selectExpr(*null_exprs).limit(0).write.mode(
            "append"
        ).parquet(path)

    def _scan(self, *paths: str) -> DataFrame:
        if self._unfinished_changes():
            raise IncompleteWriteError(self.path)
        schema = (
            extend_schema(self.schema, _day=DateType())
            if self.time_column
            else self.schema
        )
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        cast_exprs = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        )
        return df.selectExpr(*cast_exprs)

    @property
    def _partitioning(self) -> list[str]:
        return [self.partition_column] if self.partition_column else []

    @property
    def _partition(self) -> Column:
        """The partition expression. An unpartitioned table is treated as a single partition."""
        return col(self.partition_column) if self.partition_column else lit("all")

    def _folder_of(self, value) -> str:
        if not self.partition_column:
            return ""
        return f"{self.partition_column}={_NULL_PARTITION if value is None else value}/"

    def _label_path(self, idempotency_key: str) -> str:
        return f"{self.journal}/applied/{quote(idempotency_key, safe='')}"
