"""The audit log of rejected rows."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.operators.cleaning import raw_payload
from tillbook.schemas import TIME
from tillbook.sources.scratch import short_lived
from tillbook.warehouse.ids import with_new_ids
from tillbook.warehouse.store import Warehouse


def build_reject_entries(
    rejected_df: DataFrame, reason_column: str = "reason"
) -> DataFrame:
    """Select each reject's source, reason and raw JSON payload. Requires `add_raw_fields` before cleaning."""
    reason = col(reason_column).alias("reason")
    return rejected_df.select(
        "source_dataset", reason, raw_payload().alias("raw_payload")
    )


def log_rejects(warehouse: Warehouse, entries_df: DataFrame, run_date: date) -> None:
    """Overwrite the reject log's `run_date` partition with `entries_df`, adding the current UTC timestamp."""
    table = warehouse.rejects.recover()
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    audit_columns = {
        "rejected_at": lit(now.isoformat()).cast(TIME),
        "process_date": lit(run_date),
    }
    with short_lived(warehouse.spark) as materialize:
        table.replace(
            with_new_ids(entries_df, table, materialize).withColumns(audit_columns),
            [run_date],
        )
