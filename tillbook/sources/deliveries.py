"""Parse delivered CSV files into records, using each file's own header.

Exporters reorder, add and drop columns between files, while Spark's CSV source applies one header to a
whole directory. Records and fields are therefore extracted with JVM regular expressions instead. Files
on disk, which may be too large for a single column value, are read by `tillbook.sources.exports`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    decode,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    to_date,
    transform,
    when,
    xxhash64,
)

from tillbook.functions.text import null_if_missing
from tillbook.schemas import LINE_FIELDS
from tillbook.sources.feeds import FEEDS, Feed

ENCODING = "ISO-8859-1"

USABLE = "usable"
OVERLONG = "overlong"

# Possessive quantifiers match without recursion, regardless of field length.
QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
# A quote opens a quoted field only at the start of the field; elsewhere, as in `7" plate`, it is a literal.
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){QUOTED_PATTERN}|"|\r(?!\n))++'
_FIELD_PATTERN = rf",((?:{QUOTED_PATTERN})?+[^,]*+)"


def _as_deliveries(files: DataFrame, feed: Feed) -> DataFrame:
    return files.select(
        xxhash64("path").alias("file_id"),
        col("path").alias("file_name"),
        lit(feed.source).alias("source_dataset"),
        to_date("modificationTime").alias("delivered_on"),
        "content",
    )


def read_deliveries(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read the files at `path`, which may be a directory or glob, as deliveries of `feed`, one row per file."""
    return _as_deliveries(spark.read.format("binaryFile").load(path), feed)


def read_delivery_stream(
    spark: SparkSession, input_dir: str, feed: Feed, **options
) -> DataFrame:
    """Read files arriving in `input_dir` as a stream of deliveries of `feed`."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return _as_deliveries(
        spark.readStream.load(input_dir, "binaryFile", schema, **options), feed
    )


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.rlike(rf"^{QUOTED_PATTERN}\z"), unescaped).otherwise(field)

    quoted_fields = regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN), 1)
    return when(record.contains('"'), transform(quoted_fields, unquote)).otherwise(
        split(record, ",")
    )


def with_header_layout(
    df: DataFrame, headers: Column, expected_headers: Column
) -> DataFrame:
    """Add `width`, the number of `headers`, and `positions`, the index of each expected header among them.

    Positions are 1-based, and 0 marks a column missing from the file.
    """
    positions = transform(
        expected_headers, lambda name: array_position("headings", name).cast("int")
    )
    layout = {"width": size("headings"), "positions": positions}
    return df.withColumn("headings", headers).withColumns(layout).drop("headings")


def decode_files(deliveries: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Add each file's decoded `text` and its header layout (see `with_header_layout`).

    Files whose source is not in `feeds` fall back to the last feed's expected headers.
    """
    expected_headers = lit(list(feeds[-1].headers))
    for feed in feeds[:-1]:
        matches_feed = col("source_dataset") == feed.source
        expected_headers = when(matches_feed, lit(list(feed.headers))).otherwise(
            expected_headers
        )
    decoded = deliveries.withColumn("text", decode("content", ENCODING))
    return with_header_layout(
        decoded,
        split_fields(regexp_extract("text", _RECORD_PATTERN, 0)),
        expected_headers,
    )


def parse_deliveries(deliveries: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Parse files into one row per data record, with the `parse_records` output schema and no shuffle.

    Headers and blank lines are skipped, and quoted line breaks do not terminate a record.
    """
    records = posexplode(regexp_extract_all("text", lit(_RECORD_PATTERN), 0)).alias(
        "record_no", "record"
    )
    numbered = decode_files(deliveries, feeds).select(
        "file_id", "source_dataset", "width", "positions", records
    )
    return parse_records(numbered.filter(col("record_no") > 0))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each `record` into string line fields using its file's header layout. Shared by all CSV readers.

    Missing-value markers, absent columns and missing trailing fields become null. `surplus` is the record's
    field count minus the header's. A record with too many fields cannot be mapped to columns, so its `status`
    is 'overlong' instead of 'usable', and `record` retains its raw text.
    """
    field_columns = {
        name: get("fields", col("positions")[i] - 1)
        for i, name in enumerate(LINE_FIELDS)
    }
    tokenized = records.withColumn("fields", split_fields(col("record")))
    parsed = tokenized.withColumns(
        {**field_columns, "surplus": size("fields") - col("width")}
    )
    is_overlong = col("surplus") > 0
    return parsed.select(
        "file_id",
        *(null_if_missing(name).alias(name) for name in LINE_FIELDS),
        "source_dataset",
        "surplus",
        when(is_overlong, col("record")).alias("record"),
        when(is_overlong, OVERLONG).otherwise(USABLE).alias("status"),
    )


def usable_records(records: DataFrame) -> DataFrame:
    """Return the file ID, line fields and source of records with no more fields than their header."""
    return records.filter(col("status") == USABLE).drop("surplus", "record", "status")
