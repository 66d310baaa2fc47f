"""Load the warehouse incrementally from newly delivered files, instead of reprocessing all files each day.

The job's state holds the deduplicated line for each business key and the count of each description. A run
merges new lines into this state, and recomputes revenue only for the products and days whose deduplicated
lines changed. A late-arriving line can therefore replace a stored one, and a late-arriving return corrects
the net revenue of stored sales.
"""

import json
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, struct, trunc
from pyspark.sql.types import DateType, LongType

from tillbook.concurrency import concurrently
from tillbook.functions.dates import day_of
from tillbook.operators.cleaning import REWRITTEN_FIELDS, clean_lines, add_raw_fields
from tillbook.operators.constraints import filter_violations
from tillbook.operators.dedup import deduplicate_lines
from tillbook.operators.joins import lookup, semi_join
from tillbook.operators.naming import (
    count_descriptions,
    select_most_frequent_descriptions,
)
from tillbook.operators.routing import REJECTED, filter_by_route, route_lines
from tillbook.plans.transform import curated_returns, curated_sales
from tillbook.schemas import (
    BUSINESS_KEY,
    CLEAN_LINES,
    DEFAULT_PRIORITY,
    STORAGE_KEY,
    extend_schema,
    schema_of,
    text_schema,
)
from tillbook.sources import files
from tillbook.sources.deliveries import parse_deliveries, usable_records
from tillbook.sources.feeds import FEEDS, Feed
from tillbook.sources.scratch import Materializer, new_scratch_path, short_lived
from tillbook.sources.tables import read_table
from tillbook.streaming.sinks import AppendOnlyTable, KeyedTable
from tillbook.warehouse.catalog import upsert_products
from tillbook.warehouse.facts import (
    last_per_key,
    prepare_returns,
    storable_rows,
    upsert_facts,
)
from tillbook.warehouse.rejects import build_reject_entries, log_rejects
from tillbook.warehouse.store import RETURNS, SALES, FactSpec, Warehouse

RUN_DATES = (date(2023, 10, 1), date(2024, 1, 1), date(2024, 1, 14), date(2024, 1, 15))
COMPACT_EVERY = 32

_PRODUCT_DAY_KEY = ["product_code", "day"]
_DESCRIPTION_KEY = ["product_code", "description"]
_LINES = extend_schema(CLEAN_LINES, raw=text_schema(*REWRITTEN_FIELDS))
# The `day` of an undated line is the date of the first run that ingested its key, and its `month` is null.
_DEDUPLICATED_LINES = extend_schema(
    _LINES, day=DateType(), month=DateType(), won_in=LongType()
)
_REJECTED_LINES = extend_schema(
    text_schema("source_dataset", "reason", "raw_payload"), run_date=DateType()
)


class IncrementalLoad:
    """Loads `warehouse` incrementally, storing its state under `work_dir`.

    The state tracks ingested files, deduplicated lines and description counts. `parser` converts a run's
    deliveries to records. For files of any size on disk, pass `parse_from_disk`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        work_dir: str,
        priority_source: str = DEFAULT_PRIORITY,
        feeds: Sequence[Feed] = FEEDS,
        parser: Callable[[DataFrame, Sequence[Feed]], DataFrame] = parse_deliveries,
    ):
        self.spark = spark = warehouse.spark
        self.warehouse = warehouse.create()
        self.priority_source = priority_source
        self.feeds = feeds
        self.parse = parser
        self.runs = f"{work_dir}/runs"
        self.taken = AppendOnlyTable(
            spark, f"{work_dir}/taken", schema_of(file_id=LongType())
        )
        self.refused = AppendOnlyTable(
            spark, f"{work_dir}/refused", _REJECTED_LINES, split_by="run_date"
        )
        self.winners = KeyedTable(
            spark, f"{work_dir}/winners", _DEDUPLICATED_LINES, BUSINESS_KEY, "month"
        )
        self.votes = KeyedTable(
            spark,
            f"{work_dir}/votes",
            extend_schema(text_schema(*_DESCRIPTION_KEY), votes=LongType()),
            _DESCRIPTION_KEY,
        )

    def run(self, deliveries: DataFrame, run_date: date) -> None:
        """Resume any interrupted run, then ingest the `deliveries` whose `file_id` is new.

        A row's `process_date` becomes `run_date` only if the run inserts it or changes one of its values.
        """
        run_id = sum(
            name.endswith(".begun") for name in files.list_names(self.spark, self.runs)
        )
        if run_id:
            previous_settings = json.loads(
                files.read_text_file(self.spark, f"{self.runs}/{run_id - 1}.begun")
            )
            if previous_settings["priority_source"] != self.priority_source:
                raise ValueError(
                    f"the stored lines won under the priority of {previous_settings['priority_source']}"
                )
            if not files.exists(self.spark, f"{self.runs}/{run_id - 1}.done"):
                self._finish(
                    deliveries,
                    run_id - 1,
                    date.fromisoformat(previous_settings["run_date"]),
                )
        ingested_files = self.taken.table.read().filter(col("batch_id") < run_id)
        self.taken.put(
            deliveries.select("file_id").join(ingested_files, "file_id", "left_anti"),
            run_id,
        )
        if not self.taken.read(run_id).isEmpty():
            settings = {
                "run_date": run_date.isoformat(),
                "priority_source": self.priority_source,
            }
            files.write_text_atomic(
                self.spark, f"{self.runs}/{run_id}.begun", json.dumps(settings)
            )
            self._finish(deliveries, run_id, run_date)

    def _finish(self, deliveries: DataFrame, run_id: int, run_date: date) -> None:
        """Complete a run. Each step is idempotent: it starts from the pre-run state or diffs against stored rows."""
        run_files = self.taken.read(run_id)
        if not run_files.join(deliveries, "file_id", "left_anti").isEmpty():
            raise FileNotFoundError(
                f"files of the unfinished run of {run_date} are no longer delivered"
            )
        records = usable_records(
            self.parse(deliveries.join(run_files, "file_id", "left_semi"), self.feeds)
        )
        with short_lived(self.spark) as materialize:
            lines = materialize(records.drop("file_id"))
            steps = (self._update_catalog, self._update_facts)
            concurrently(
                self.spark,
                [partial(step, lines, run_id, run_date, materialize) for step in steps],
            )
        files.write_text_atomic(self.spark, f"{self.runs}/{run_id}.done")
        if run_id % COMPACT_EVERY == 0:
            concurrently(self.spark, [self.winners.compact, self.votes.compact])

    def _update_catalog(
        self, lines: DataFrame, run_id: int, run_date: date, materialize: Materializer
    ) -> None:
        self.votes.recover()
        new_counts = materialize(count_descriptions(lines))
        previous_counts = self.votes.find(
            lambda df: semi_join(df, new_counts, ["product_code"]), run_id
        )
        combined_counts = previous_counts.unionByName(
            new_counts.withColumn("is_new", lit(True)), allowMissingColumns=True
        )
        totals = materialize(
            combined_counts.groupBy(*_DESCRIPTION_KEY).agg(
                F.sum("votes").alias("votes"), F.max("is_new").alias("is_new")
            )
        )
        self.votes.put(totals.filter("is_new"), run_id)
        upsert_products(
            self.warehouse, select_most_frequent_descriptions(totals), run_date
        )

    def _winners_sharing(
        self, keys_df: DataFrame, join_keys: list[str], before_run: int
    ) -> DataFrame:
        """Return the deduplicated lines that match `keys_df` on `join_keys`.

        Only the month partitions of `keys_df` and the partition of undated lines are read.
        """
        months = self.winners.table.partitions_of(
            keys_df.withColumn("month", trunc("day", "month"))
        )
        partition_filter = self.winners.table.is_in({*months, None})
        return self.winners.find(
            lambda df: semi_join(df.filter(partition_filter), keys_df, join_keys),
            before_run,
        )

    def _new_winners(
        self, lines: DataFrame, run_id: int, run_date: date, materialize: Materializer
    ) -> DataFrame:
        """Return the deduplicated `lines` that add a business key or replace the stored line for one."""
        cleaned = clean_lines(add_raw_fields(lines), feeds=self.feeds).select(
            *_LINES.names
        )
        incoming = materialize(deduplicate_lines(cleaned, self.priority_source))
        existing = materialize(
            self._winners_sharing(
                incoming.withColumn("day", day_of()), BUSINESS_KEY, run_id
            )
        )
        deduplicated = deduplicate_lines(
            incoming.unionByName(existing.select(*_LINES.names)), self.priority_source
        )
        line_struct = struct(*_LINES.names)
        joined = lookup(
            deduplicated,
            existing.select(*BUSINESS_KEY, "day", line_struct.alias("earlier")),
            BUSINESS_KEY,
        )
        return joined.filter(~line_struct.eqNullSafe(col("earlier"))).select(
            *_LINES.names,
            coalesce(day_of(), "day", lit(run_date)).alias("day"),
            trunc(day_of(), "month").alias("month"),
            lit(run_id).alias("won_in"),
        )

    def _update_facts(
        self, lines: DataFrame, run_id: int, run_date: date, materialize: Materializer
    ) -> None:
        self.winners.recover()
        changed_lines = materialize(
            self._new_winners(lines, run_id, run_date, materialize)
        )
        self.winners.put(changed_lines, run_id)
        routed = materialize(
            route_lines(
                self._winners_sharing(changed_lines, _PRODUCT_DAY_KEY, run_id + 1)
            )
        )
        sales = materialize(SALES.rules.check(curated_sales(routed)))
        returns = RETURNS.rules.check(
            prepare_returns(curated_returns(routed), col("day"))
        )
        (affected_days,) = changed_lines.agg(collect_set("day")).first()

        def merge_fact_changes(fact: FactSpec, checked: DataFrame) -> None:
            table = self.warehouse.table_of(fact).recover()
            compare_columns = [
                name
                for name in table.schema.names
                if name not in (fact.id, "process_date")
            ]
            expected = materialize(
                last_per_key(storable_rows(checked, fact, run_date)).select(
                    *compare_columns
                )
            )
            affected_day_rows = table.read_located(affected_days).withColumn(
                "day", day_of()
            )
            stored = materialize(
                semi_join(affected_day_rows, changed_lines, _PRODUCT_DAY_KEY).select(
                    *compare_columns
                )
            )
            upserts = lookup(expected, stored, compare_columns, "left_anti").withColumn(
                "removed", lit(False)
            )
            deletes = lookup(stored, expected, STORAGE_KEY, "left_anti").withColumn(
                "removed", lit(True)
            )
            upsert_facts(
                table,
                fact,
                upserts.union(deletes).withColumn("process_date", lit(run_date)),
            )

        def log_rejected_lines() -> None:
            is_new = col("won_in") == run_id
            entries = build_reject_entries(
                filter_by_route(routed.filter(is_new), REJECTED)
            )
            for checked in (sales, returns):
                entries = entries.unionByName(
                    build_reject_entries(
                        filter_violations(checked.filter(is_new)), "broken_rule"
                    )
                )
            self.refused.put(entries.withColumn("run_date", lit(run_date)), run_id)
            log_rejects(
                self.warehouse,
                self.refused.read().filter(col("run_date") == run_date),
                run_date,
            )

        if affected_days:
            concurrently(
                self.spark,
                [
                    partial(merge_fact_changes, SALES, sales),
                    partial(merge_fact_changes, RETURNS, returns),
                    log_rejected_lines,
                ],
            )


def load_new_deliveries(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Run one incremental load of newly delivered files per run date, and return both fact tables."""
    deliveries = read_table(spark, data_dir, "feed_files")
    job = IncrementalLoad(
        Warehouse(spark, new_scratch_path(spark, "warehouse")),
        new_scratch_path(spark, "work"),
    )
    for run_date in run_dates[:-1]:
        job.run(deliveries.filter(col("delivered_on") <= run_date), run_date)
    job.run(deliveries, run_dates[-1])
    return job.warehouse.read_facts()
