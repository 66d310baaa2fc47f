"""Invoice timestamp helpers. All use timezone-naive timestamps, so the session time zone has no effect."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_seconds,
    when,
)

from tillbook.schemas import TIME

SHOP_TIMEZONE = "Europe/London"

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"\d\d?:\d\d(?::\d\d)?"


@dataclass(frozen=True)
class DateFormat:
    """A date regex, with an optional replacement string that reorders its groups to year-month-day."""

    pattern: str
    reordered: str | None = None

    def to_iso(self, text: Column) -> Column:
        """Convert `text` to year-first order, or null unless it matches this format plus a space and h:mm[:ss]."""
        iso = (
            regexp_replace(text, rf"\A{self.pattern}", self.reordered)
            if self.reordered
            else text
        )
        return when(text.rlike(rf"\A{self.pattern} {_TIME_PATTERN}\z"), iso)


YEAR_FIRST = DateFormat(rf"{_YEAR_PATTERN}-\d\d-\d\d")
DAY_FIRST = DateFormat(rf"(\d\d?)/(\d\d?)/({_YEAR_PATTERN})", "$3-$2-$1")
MONTH_FIRST = DateFormat(rf"(\d\d?)/(\d\d?)/({_YEAR_PATTERN})", "$3-$1-$2")
DOTTED = DateFormat(rf"(\d\d)\.(\d\d)\.({_YEAR_PATTERN})", "$3-$2-$1")
FEED_DATE_FORMATS = (YEAR_FIRST, DAY_FIRST)


def parse_local_timestamp(
    text: Column, formats: Sequence[DateFormat] = FEED_DATE_FORMATS
) -> Column:
    """Parse trimmed text with the first matching format. Return null for unmatched text or invalid timestamps."""
    return coalesce(*(date_format.to_iso(text) for date_format in formats)).try_cast(
        TIME
    )


def local_epoch_seconds(local_time: Column) -> Column:
    """Return the whole seconds of wall-clock time since 1970-01-01 00:00."""
    return (local_time - lit("1970-01-01").cast(TIME)).cast("bigint")


def _utc_offset_seconds(seconds: Column, timezone: str) -> Column:
    # Unlike `convert_timezone`, this resolves the time zone once per task rather than once per row.
    return seconds - unix_seconds(
        to_utc_timestamp(timestamp_seconds(seconds), timezone)
    )


def classify_dst_transition(
    local_time: Column, timezone: str = SHOP_TIMEZONE
) -> Column:
    """Return 'skipped' for a local time in a DST gap, 'repeated' for one in a DST overlap, otherwise null.

    Spark resolves these times with the pre-transition offset. A time is therefore affected if and only if
    advancing it by the size of the upcoming offset change reaches the new offset.
    """
    seconds = local_epoch_seconds(local_time)
    offset = _utc_offset_seconds(seconds, timezone)
    next_offset = _utc_offset_seconds(seconds + 24 * 3600, timezone)
    valid = (offset == next_offset) | (
        offset == _utc_offset_seconds(seconds + F.abs(next_offset - offset), timezone)
    )
    return when(~valid, when(next_offset > offset, "skipped").otherwise("repeated"))


def to_utc(local_time: Column, timezone: str = SHOP_TIMEZONE) -> Column:
    """Convert a local time in `timezone` to UTC, or null if a DST transition makes it ambiguous or nonexistent."""
    offset = _utc_offset_seconds(local_epoch_seconds(local_time), timezone).cast(
        "interval second"
    )
    return when(
        classify_dst_transition(local_time, timezone).isNull(), local_time - offset
    )


def day_of(column: str = "invoice_date_utc") -> Column:
    """Return the calendar date of a timestamp column."""
    return col(column).cast("date")


def month_of(column: str = "invoice_date_utc") -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return trunc(day_of(column), "month")
