"""Backfill missed runs."""

from datetime import date
from functools import partial
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.concurrency import concurrently
from tillbook.plans.progress import Progress
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import read_tables
from tillbook.warehouse.facts import load_several_runs, prepare_returns
from tillbook.warehouse.store import RETURNS, SALES, Warehouse, create_working_copy


def backfill(
    warehouse: Warehouse,
    sales: DataFrame,
    returns: DataFrame,
    progress: Progress,
    until: date = date.max,
    runs_per_load: int = 7,
) -> None:
    """Load pending sales and returns for every `run_date` up to and including `until`, oldest first.

    Rewriting the files affected by corrections dominates a load's cost, so `runs_per_load` consecutive
    runs are batched into one rewrite. Each completed date is recorded, and a restart resumes from the first
    incomplete one. A late-arriving date therefore causes all later dates to be reloaded after it.
    A date that was withdrawn after being loaded counts as incomplete.
    """

    def get_step_name(run_date: date) -> str:
        withdrawal_count = warehouse.times_withdrawn(run_date)
        return (
            f"{run_date}-after-withdrawal-{withdrawal_count}"
            if withdrawal_count
            else str(run_date)
        )

    pending = {SALES: sales, RETURNS: prepare_returns(returns, col("run_date"))}
    date_rows = (
        sales.select("run_date").union(returns.select("run_date")).distinct().collect()
    )
    run_dates = sorted(row.run_date for row in date_rows if row.run_date <= until)
    remaining = list(
        dropwhile(lambda run_date: progress.is_done(get_step_name(run_date)), run_dates)
    )
    while remaining:
        # Extend the batch to cover all later completed runs, so an interruption can't leave their rows
        # overwritten by older data.
        done_positions = [
            i
            for i, day in enumerate(remaining, start=1)
            if progress.is_done(get_step_name(day))
        ]
        batch_size = max([runs_per_load, *done_positions])
        batch_dates, remaining = remaining[:batch_size], remaining[batch_size:]
        loads = [
            partial(load_several_runs, warehouse, fact, df, batch_dates)
            for fact, df in pending.items()
        ]
        progress.retries.attempt(partial(concurrently, warehouse.spark, loads))
        for run_date in batch_dates:
            progress.mark_done(get_step_name(run_date))


def backfill_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending runs in date order and return both fact tables."""
    warehouse = create_working_copy(spark, data_dir, "sales", "returns")
    sales, returns = read_tables(spark, data_dir, "pending_sales", "pending_returns")
    backfill(
        warehouse, sales, returns, Progress(spark, new_scratch_path(spark, "backfill"))
    )
    return warehouse.read_facts()
