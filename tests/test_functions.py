"""Tests of string, numeric and timestamp column expressions against their Python equivalents."""

import random
import sys
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, struct
from pyspark.sql.types import DecimalType

from tests.support import make_df, collect_dicts
from tillbook.functions.dates import (
    DOTTED,
    MONTH_FIRST,
    classify_dst_transition,
    parse_local_timestamp,
    to_utc,
)
from tillbook.functions.numbers import parse_number, rounded_ratio
from tillbook.functions.text import (
    WHITE_SPACE,
    distinct_words,
    has_text,
    normalise,
    null_if_missing,
)
from tillbook.schemas import TEXT, TIME, schema_of


def evaluate(spark, expression, inputs, data_type=TEXT) -> dict:
    """Evaluate `expression` with `inputs` as column `x` and return a mapping of input to result."""
    df = make_df(spark, schema_of(x=data_type), [{"x": value} for value in inputs])
    return {row["x"]: row["y"] for row in collect_dicts(df.withColumn("y", expression))}


def test_whitespace_matches_python_isspace():
    assert set(WHITE_SPACE) == {
        chr(codepoint)
        for codepoint in range(sys.maxunicode)
        if chr(codepoint).isspace()
    }


def test_normalise_matches_python_strip_and_upper(spark):
    rng = random.Random(0)
    texts = {
        "".join(rng.choices("aZ7éß~ \n\t\xa0\u3000\u200b", k=rng.randrange(6)))
        for _ in range(2_000)
    }
    assert evaluate(spark, normalise("x"), texts) == {
        text: text.strip().upper() for text in texts
    }
    assert evaluate(spark, has_text("x"), texts) == {
        text: bool(text.strip()) for text in texts
    }
    expected_words = {text: list(dict.fromkeys(text.upper().split())) for text in texts}
    assert evaluate(spark, distinct_words("x"), texts) == expected_words


def test_only_exact_missing_value_markers_become_null(spark):
    expected = {
        "": None,
        "NA": None,
        "#N/A N/A": None,
        None: None,
        " NA": " NA",
        "Null": "Null",
        " ": " ",
    }
    assert evaluate(spark, null_if_missing("x"), expected) == expected


def test_parse_number(spark):
    valid = {
        "+4": "4",
        "6.0": "6",
        "-.5": "-0.5",
        "5.": "5",
        "1e2": "100",
        "25E-1": "2.5",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "0.00000049": "0",
        "999999999999.999999": "999999999999.999999",
        "0" * 50 + "7": "7",
        "0." + "3" * 60: "0.333333",
        "1e-999999999": "0",
        "0e999999999": "0",
    }
    invalid = [
        "",
        ".",
        "1,200",
        "inf",
        "NaN",
        "1d",
        "0x10",
        "1 2",
        "\N{ARABIC-INDIC DIGIT ONE}",
        None,
    ]
    out_of_range = ["1e12", "999999999999.9999995", "1e999999999"]
    expected = {text: Decimal(value) for text, value in valid.items()}
    expected |= dict.fromkeys(invalid + out_of_range)
    assert evaluate(spark, parse_number(col("x")), expected) == expected


def test_rounded_ratio_avoids_double_rounding(spark):
    rng = random.Random(0)
    # The first ratio is just below a half-cent boundary; rounding to six places first would put it on the boundary.
    cents = [
        (100499999, 100000000),
        (1005, 1000),
        (-1005, 1000),
        (1005, -1000),
        (1, 0),
        (10**30, 3 * 10**20),
    ]
    cents += [
        (rng.randint(-(10**6), 10**6), rng.randint(-400, 400)) for _ in range(500)
    ]
    rows = [{"a": Decimal(f"{a}e-2"), "b": Decimal(f"{b}e-2")} for a, b in cents]
    amounts_df = make_df(
        spark, schema_of(a=DecimalType(38, 2), b=DecimalType(38, 2)), rows
    )
    for row in collect_dicts(
        amounts_df.withColumn("ratio", rounded_ratio(col("a"), col("b"), 2))
    ):
        if not row["b"]:
            assert row["ratio"] is None
            continue
        exact = Fraction(row["a"]) / Fraction(row["b"])
        assert row["ratio"] * 100 == int(abs(exact) * 100 + Fraction(1, 2)) * (
            -1 if exact < 0 else 1
        )


def test_parse_local_timestamp(spark):
    expected = {
        "5/7/2023 9:05": datetime(2023, 7, 5, 9, 5),
        "22/07/2023 12:29:59": datetime(2023, 7, 22, 12, 29, 59),
        "2023-07-22 0:00": datetime(2023, 7, 22),
        "29/02/2024 23:59": datetime(2024, 2, 29, 23, 59),
        # Falls in a DST gap in the session time zone, which must not affect parsing.
        "12/03/2023 02:30": datetime(2023, 3, 12, 2, 30),
    }
    expected |= dict.fromkeys(
        ["29/02/2023 10:00", "7/22/2023 10:00", "1/7/2023 24:00", "1/7/2023 9:05:60"]
    )
    expected |= dict.fromkeys(
        ["2023-7-1 09:05", "2023-07-01T09:05", "2023-07-01", "1/7/23 9:05", "soon"]
    )
    expected |= dict.fromkeys(
        ["1/7/0000 9:05", "1/7/2023  9:05", "1/7/2023 9:5", "22.07.2023 12:29", ""]
    )
    assert evaluate(spark, parse_local_timestamp(col("x")), expected) == expected


def test_parse_local_timestamp_with_custom_formats(spark):
    texts = ["22.07.2023 12:29", "7/22/2023 12:29"]
    parsed = evaluate(
        spark, parse_local_timestamp(col("x"), [DOTTED, MONTH_FIRST]), texts
    )
    assert parsed == dict.fromkeys(texts, datetime(2023, 7, 22, 12, 29))


@pytest.mark.parametrize(
    "zone", ["Europe/London", "America/New_York", "Australia/Lord_Howe"]
)
def test_utc_conversion_matches_zoneinfo_over_full_year(spark, zone):
    timestamps = [
        datetime(2023, 1, 1) + timedelta(minutes=15 * step) for step in range(365 * 96)
    ]

    def convert_with_zoneinfo(ts: datetime) -> dict:
        local = ts.replace(tzinfo=ZoneInfo(zone))
        offset_before = local.utcoffset()
        offset_after = local.replace(fold=1).utcoffset()
        if offset_before != offset_after:
            return {
                "utc": None,
                "change": "skipped" if offset_before < offset_after else "repeated",
            }
        return {
            "utc": local.astimezone(timezone.utc).replace(tzinfo=None),
            "change": None,
        }

    expr = struct(
        to_utc(col("x"), zone).alias("utc"),
        classify_dst_transition(col("x"), zone).alias("change"),
    )
    assert evaluate(spark, expr, timestamps, TIME) == {
        ts: convert_with_zoneinfo(ts) for ts in timestamps
    }
