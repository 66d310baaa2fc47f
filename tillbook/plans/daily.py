"""Daily ETL job: extract the feeds, transform them and load the warehouse. Resumable and idempotent."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.concurrency import concurrently
from tillbook.operators.constraints import filter_violations
from tillbook.plans.extract import (
    read_delivered_records,
    read_staged,
    stage_feed,
    staged_path,
)
from tillbook.plans.progress import Progress, RetryPolicy
from tillbook.plans.transform import CuratedDatasets, curate
from tillbook.reports.runs import run_totals
from tillbook.schemas import (
    DAILY_SOURCE,
    DEFAULT_PRIORITY,
    DEFAULT_REJECT_TABLE,
    HISTORY_SOURCE,
)
from tillbook.sources import files
from tillbook.sources.feeds import FEEDS, Feed, union_feeds
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import DEFAULT_RUN_DATE, read_feeds
from tillbook.warehouse.catalog import upsert_products
from tillbook.warehouse.facts import (
    last_per_key,
    prepare_returns,
    storable_rows,
    upsert_facts,
)
from tillbook.warehouse.rejects import build_reject_entries, log_rejects
from tillbook.warehouse.store import RETURNS, SALES, Warehouse, create_working_copy

# Steps within a phase are independent and run concurrently.
PHASES = (("extract",), ("transform",), ("catalog",), ("sales", "returns", "rejects"))
STEPS = tuple(step for phase in PHASES for step in phase)


def _input_fingerprint(df: DataFrame) -> str:
    """Fingerprint the input files of `df`, or its query plan if it has none."""
    uris = df.inputFiles()
    return (
        files.fingerprint_files(df.sparkSession, uris)
        if uris
        else str(df.semanticHash())
    )


@dataclass(frozen=True)
class DailyRun:
    """A single daily run. Staged data, curated data and step progress are stored under `work_dir`.

    `inputs` maps each feed to its CSV records, from `parse_deliveries` or `read_export`. With
    `already_staged`, it holds tables with the feeds' own column names instead, and extraction is skipped.
    """

    spark: SparkSession
    run_date: date
    inputs: Mapping[Feed, DataFrame]
    work_dir: str
    warehouse_dir: str
    priority_source: str = DEFAULT_PRIORITY
    reject_table: str = DEFAULT_REJECT_TABLE
    already_staged: bool = False
    retries: RetryPolicy = RetryPolicy()

    def execute(self, stop_after: str = STEPS[-1], resume: bool = True) -> Warehouse:
        """Run the steps up to and including `stop_after`, and return the warehouse.

        If the previous attempt had the same settings and input files and didn't finish, its completed steps
        are skipped, unless `resume` is False, their outputs are incomplete or the run was withdrawn.
        Rerunning a completed run repeats every step, picking up new deliveries without creating duplicates.
        """
        progress = self._progress(resume)
        if not self._outputs_are_whole(progress):
            progress = self._progress(resume=False)
        actions = {
            "extract": self._extract,
            "transform": self._transform,
            "catalog": self._load_catalog,
            "sales": self._load_sales,
            "returns": self._load_returns,
            "rejects": self._log_rejects,
        }
        selected_steps = STEPS[: STEPS.index(stop_after) + 1]
        self._warehouse.create()
        for phase in PHASES:
            tasks = [
                partial(progress.run, step, actions[step])
                for step in phase
                if step in selected_steps
            ]
            concurrently(self.spark, tasks)
        if selected_steps == STEPS:
            progress.close()
        return self._warehouse

    def _extract(self) -> None:
        if not self.already_staged:
            tasks = [
                partial(stage_feed, df, feed, self._staging_dir)
                for feed, df in self.inputs.items()
            ]
            concurrently(self.spark, tasks)

    def _transform(self) -> None:
        if self.already_staged:
            staged = self.inputs
        else:
            staged = {
                feed: read_staged(self.spark, self._staging_dir, feed)
                for feed in self.inputs
            }
        curate(
            union_feeds(staged),
            self._curated_dir,
            self.priority_source,
            feeds=self.inputs.keys(),
        )

    def _load_catalog(self) -> None:
        upsert_products(self._warehouse, self._curated("products"), self.run_date)

    def _load_sales(self) -> None:
        # The transform step has already deduplicated sales by key.
        sales = storable_rows(self._checked_sales(), SALES, self.run_date)
        upsert_facts(self._warehouse.sales, SALES, sales, [self.run_date])

    def _load_returns(self) -> None:
        # Deduplicate again: filling in a return's date can create a duplicate key.
        returns = last_per_key(
            storable_rows(self._checked_returns(), RETURNS, self.run_date)
        )
        upsert_facts(self._warehouse.returns, RETURNS, returns, [self.run_date])

    def _log_rejects(self) -> None:
        """Log lines that failed validation, and those that passed it but violate a table constraint."""
        entries = build_reject_entries(self._curated("rejected"))
        for checked_df in (self._checked_sales(), self._checked_returns()):
            entries = entries.unionByName(
                build_reject_entries(filter_violations(checked_df), "broken_rule")
            )
        log_rejects(self._warehouse, entries, self.run_date)

    def _checked_sales(self) -> DataFrame:
        return SALES.rules.check(self._curated("sales"))

    def _checked_returns(self) -> DataFrame:
        return RETURNS.rules.check(
            prepare_returns(self._curated("returns"), self.run_date)
        )

    def _curated(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._curated_dir}/{name}")

    def _progress(self, resume: bool) -> Progress:
        fingerprints = (
            f"{feed!r} at {_input_fingerprint(df)}" for feed, df in self.inputs.items()
        )
        settings = {
            "run_date": self.run_date.isoformat(),
            "feeds": ", ".join(sorted(fingerprints)),
            "withdrawals": str(self._warehouse.times_withdrawn(self.run_date)),
            "warehouse": self.warehouse_dir,
            "priority_source": self.priority_source,
            "reject_table": self.reject_table,
        }
        return Progress.of_run(
            self.spark, f"{self.work_dir}/progress", settings, self.retries, resume
        )

    def _outputs_are_whole(self, progress: Progress) -> bool:
        """Return True if every completed output that the remaining steps read has a `_SUCCESS` marker."""
        if progress.is_done("transform"):
            required_paths = CuratedDatasets.paths(self._curated_dir)
        elif progress.is_done("extract") and not self.already_staged:
            required_paths = [
                staged_path(self._staging_dir, feed) for feed in self.inputs
            ]
        else:
            required_paths = []
        return all(
            files.exists(self.spark, f"{path}/_SUCCESS") for path in required_paths
        )

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.warehouse_dir, self.reject_table)

    @property
    def _staging_dir(self) -> str:
        return f"{self.work_dir}/staging"

    @property
    def _curated_dir(self) -> str:
        return f"{self.work_dir}/curated"


def _copied_warehouse_dir(spark: SparkSession, data_dir: str) -> str:
    return create_working_copy(
        spark, data_dir, "sales", "returns", "products", "rejects"
    ).root


def daily_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the full daily job on the delivered CSV files and return both fact tables."""
    records = {feed: read_delivered_records(spark, data_dir, feed) for feed in FEEDS}
    work_dir = new_scratch_path(spark, "work")
    warehouse_dir = _copied_warehouse_dir(spark, data_dir)
    return (
        DailyRun(spark, run_date, records, work_dir, warehouse_dir)
        .execute()
        .read_facts()
    )


def resume_daily_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Stop a run after the sales load, resume it to completion and return both fact tables."""
    work_dir = new_scratch_path(spark, "work")
    warehouse_dir = _copied_warehouse_dir(spark, data_dir)
    run = DailyRun(
        spark,
        run_date,
        read_feeds(spark, data_dir),
        work_dir,
        warehouse_dir,
        already_staged=True,
    )
    run.execute(stop_after="sales")
    return run.execute().read_facts()


def rerun_with_other_priority(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Load an empty warehouse with two daily runs using different priority sources, and return run totals.

    The storage key includes the source, so a line present in both feeds is stored once per source.
    """
    dirs = new_scratch_path(spark, "work"), new_scratch_path(spark, "warehouse")
    feeds = read_feeds(spark, data_dir)
    first_run = DailyRun(
        spark,
        run_date,
        feeds,
        *dirs,
        priority_source=HISTORY_SOURCE,
        already_staged=True,
    )
    first_run.execute()
    second_run = replace(
        first_run, run_date=run_date + timedelta(days=1), priority_source=DAILY_SOURCE
    )
    return run_totals(second_run.execute().read_facts())
