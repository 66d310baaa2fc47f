"""Read CSV files of any size from disk, using each file's own header and splitting files across tasks.

Spark splits a file into byte ranges at line feeds, but a quoted line feed does not terminate a record, and a
range alone does not reveal whether it starts inside quotes. Each range is therefore summarized for both
starting states. A file's summaries, one row per range, then resolve the actual states, and only the lines of
multiline records are reassembled. Ranges are subdivided to a bounded number of lines and the task count scales
with input size, so a task sorts no more lines for a large export than for a small one.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillbook.operators.joins import repartition_by_keys
from tillbook.sources.deliveries import (
    ENCODING,
    QUOTED_PATTERN,
    parse_records,
    split_fields,
    with_header_layout,
)
from tillbook.sources.feeds import FEEDS, Feed

# Must be a power of two so that a bitmask yields the first line number of a range.
LINES_PER_RANGE = 1 << 13
BYTES_PER_TASK = 16 << 20

_RANGE_KEY = ["file_id", "range_start", "range_line"]
_FIELD_PATTERN = rf'(?:{QUOTED_PATTERN}|(?!"))[^,]*+'
_COMPLETE_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_WILDCARD_PATTERN = re.compile(r"[\\*?\[\]{}]")


def _read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read lines and flag whether each ends inside quotes, for both starting states (`if_outside`, `if_inside`)."""
    line = col("line")
    has_quote = line.contains('"')
    return (
        spark.read.text(path, lineSep="\n")
        .select(
            xxhash64("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("range_start"),
            monotonically_increasing_id().alias("line_no"),
            decode(col("value").cast("binary"), ENCODING).alias("line"),
        )
        .withColumn("range_line", col("line_no").bitwiseAND(-LINES_PER_RANGE))
        .withColumn("if_outside", has_quote & ~line.rlike(_COMPLETE_RECORD_PATTERN))
        .withColumn(
            "if_inside",
            ~has_quote | ~concat(lit('"'), line).rlike(_COMPLETE_RECORD_PATTERN),
        )
    )


def _task_count(spark: SparkSession, path: str | list[str]) -> int:
    (total_bytes,) = (
        spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()
    )
    return 1 + (total_bytes or 0) // BYTES_PER_TASK


def _propagate_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Make `if_outside` and `if_inside` relative to the start of the window partition instead of each segment.

    A segment either resets, toggles or preserves the quote state, so only toggles since the last reset matter.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    if_outside = col("if_outside")
    if_inside = col("if_inside")
    flipped = col("flipped")
    reset_state = last(
        when(if_outside == if_inside, if_outside != flipped), ignorenulls=True
    ).over(running_window)
    return (
        segments.withColumn(
            "flipped", count_if(if_outside & ~if_inside).over(running_window) % 2 == 1
        )
        .withColumn("forced", reset_state)
        .withColumn("if_outside", coalesce("forced", lit(False)) != flipped)
        .withColumn("if_inside", coalesce("forced", lit(True)) != flipped)
    )


def _line_position() -> Column:
    return struct("range_start", "line_no")


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _compute_range_start_states(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return each range's initial quote state (`inside`), preceding record start (`begun`) and file header.

    `unclosed` is the position of the file's last record if that record has an unterminated quote.
    """
    is_non_empty = ~col("line").isin("", "\r")
    summaries = lines.groupBy(*_RANGE_KEY).agg(
        *(
            max_by(column, "line_no").alias(column)
            for column in ("if_outside", "if_inside")
        ),
        F.max(when(col("begins_if_outside"), _line_position())).alias(
            "last_if_outside"
        ),
        F.max(when(col("begins_if_inside"), _line_position())).alias("last_if_inside"),
        F.min(
            when(is_non_empty, struct(_line_position().alias("place"), "line"))
        ).alias("first"),
    )
    window = Window.partitionBy("file_id").orderBy("range_start", "range_line")
    file_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_start = when(col("inside"), col("last_if_inside")).otherwise(
        col("last_if_outside")
    )
    states = (
        _propagate_quote_state(summaries, window)
        .withColumn("inside", lag("if_outside", default=False).over(window))
        .select(
            *_RANGE_KEY,
            "inside",
            F.max(last_start)
            .over(window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("begun"),
            when(
                last("if_outside").over(file_window),
                F.max(last_start).over(file_window),
            ).alias("unclosed"),
            F.min("first").over(file_window).alias("header"),
        )
    )
    return with_header_layout(
        states,
        split_fields(_strip_carriage_return(col("header.line"))),
        lit(list(feed.headers)),
    )


def read_export(spark: SparkSession, path: str | list[str], feed: Feed) -> DataFrame:
    """Read CSV records from the files, directories or globs at `path`, with the same schema as `parse_deliveries`.

    A file's first non-empty line is its header. Quoted line breaks are preserved exactly. An unterminated
    quote is treated as a literal, so it cannot consume the rest of the file.
    """
    window = Window.partitionBy(*_RANGE_KEY).orderBy("line_no")
    repartitioned = repartition_by_keys(
        _read_lines(spark, path), *_RANGE_KEY, min_tasks=_task_count(spark, path)
    )
    lines = (
        _propagate_quote_state(repartitioned, window)
        .withColumn("begins_if_outside", ~lag("if_outside", default=False).over(window))
        .withColumn("begins_if_inside", ~lag("if_inside", default=True).over(window))
    )

    def resolve_flag(prefix: str) -> Column:
        return when(col("inside"), col(f"{prefix}if_inside")).otherwise(
            col(f"{prefix}if_outside")
        )

    starts_record = resolve_flag("begins_")
    ends_in_quotes = resolve_flag("")
    last_start = F.max(when(starts_record, _line_position())).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    data_lines = (
        lines.join(_compute_range_start_states(lines, feed).hint("merge"), _RANGE_KEY)
        .withColumn("record_place", coalesce(last_start, "begun"))
        .filter(col("record_place") != col("header.place"))
    )
    is_single_line = starts_record & ~ends_in_quotes | col("record_place").eqNullSafe(
        col("unclosed")
    )
    layout = ["file_id", "width", "positions"]
    parts = sort_array(collect_list(struct("range_start", "line_no", "line")))["line"]
    multiline = (
        data_lines.filter(~is_single_line)
        .groupBy(*layout, "record_place")
        .agg(array_join(parts, "\n").alias("line"))
    )
    combined = (
        data_lines.filter(is_single_line)
        .select(*layout, "line")
        .unionByName(multiline.drop("record_place"))
    )
    records = combined.withColumns(
        {
            "record": _strip_carriage_return(col("line")),
            "source_dataset": lit(feed.source),
        }
    )
    return parse_records(records.filter(col("record") != ""))


def parse_from_disk(deliveries: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Parse `read_deliveries` output like `parse_deliveries`, supporting files too large for one column value.

    `content` is never loaded. Only file names are collected to the driver, as Spark needs them to plan any file scan.
    """
    paths = {feed.source: [] for feed in feeds}
    for source, file_name in deliveries.select("source_dataset", "file_name").collect():
        paths[source].append(_WILDCARD_PATTERN.sub(r"\\\g<0>", file_name))
    records = (
        read_export(deliveries.sparkSession, paths[feed.source], feed) for feed in feeds
    )
    return reduce(DataFrame.unionByName, records)
