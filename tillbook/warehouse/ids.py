"""Generate surrogate keys without a database sequence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from tillbook.sources import files
from tillbook.sources.scratch import Materializer
from tillbook.warehouse.table import Table

# The low 33 bits of `monotonically_increasing_id` hold the row's position within its partition.
_POSITION_MASK = 2**33 - 1


def _reserve_ids(table: Table, id_column: str, count: int) -> int:
    """Reserve `count` consecutive ids that the table has never used and return the first.

    Each reservation records a high-water mark, so only the first load scans the table for its maximum id.
    """
    ids_dir = f"{table.journal}/ids"
    high_water_marks = [
        int(name) for name in files.list_names(table.spark, ids_dir) if name.isdigit()
    ]
    if not high_water_marks:
        (max_id,) = table.read().agg(F.max(id_column)).first()
        high_water_marks = [0, max_id or 0]
    files.write_text_atomic(table.spark, f"{ids_dir}/{max(high_water_marks) + count}")
    return max(high_water_marks) + 1


def with_new_ids(df: DataFrame, table: Table, materialize: Materializer) -> DataFrame:
    """Assign each row an unused id in the key column of `table`.

    Ids are interleaved across tasks, which needs no sort and, unlike hashing, can't produce collisions.
    The rows are materialized first, so a retried task can't assign an id twice.
    """
    (id_column,) = table.key
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    indexed_df = materialize(
        df.withColumns({"_task": spark_partition_id(), "_position": position})
    )
    num_tasks, max_rows = (
        1 + (idx or 0)
        for idx in indexed_df.agg(F.max("_task"), F.max("_position")).first()
    )
    new_id = (
        _reserve_ids(table, id_column, num_tasks * max_rows)
        + col("_position") * num_tasks
        + col("_task")
    )
    return indexed_df.withColumn(id_column, new_id).drop("_task", "_position")
