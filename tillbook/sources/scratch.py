"""Working folders and intermediate tables in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import is_local
from tillbook.sources.files import hadoop_path

# Writes a DataFrame to storage and reads it back, e.g. `materialize` or the function yielded by `short_lived`.
Materializer = Callable[..., DataFrame]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors and survives executor loss."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    return f"{root.rstrip('/')}/tillbook-{label}-{uuid4().hex}"


def write_dataset(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Overwrite the Parquet dataset at `path` and return a DataFrame that reads from it."""
    rows.write.mode("overwrite").parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _materialize_until_exit(rows: DataFrame, path: str) -> DataFrame:
    materialized = write_dataset(rows, path)
    file_system, jvm_path = hadoop_path(rows.sparkSession, path)
    file_system.deleteOnExit(jvm_path)
    return materialized


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a scratch table that is deleted when the application exits.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics, so
    the result is broadcast only if it is actually small.
    """
    return _materialize_until_exit(rows, new_scratch_path(rows.sparkSession, "rows"))


def make_rolling_materializer() -> Materializer:
    """Return a materializer for iterative algorithms that deletes each table once the next one is written."""
    paths = []

    def materialize_step(rows: DataFrame) -> DataFrame:
        paths.append(new_scratch_path(rows.sparkSession, "rows"))
        materialized = _materialize_until_exit(rows, paths[-1])
        if len(paths) > 1:
            file_system, jvm_path = hadoop_path(rows.sparkSession, paths.pop(0))
            file_system.delete(jvm_path, True)
        return materialized

    return materialize_step


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer whose tables are bound to the `spark` session and deleted when the block exits."""
    scratch_dir = new_scratch_path(spark, "rows")

    def materialize_temp(
        rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        path = f"{scratch_dir}/{uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield materialize_temp
    finally:
        file_system, jvm_path = hadoop_path(spark, scratch_dir)
        file_system.delete(jvm_path, True)
