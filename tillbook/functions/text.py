"""Text cleaning shared by all feeds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    col,
    expr,
    lit,
    split,
    upper,
    when,
)

# Strings that exporters write for missing values. Matching is exact: ' NA' and 'Null' are ordinary text.
MISSING_MARKERS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# All Unicode whitespace characters. Spark's built-in `trim` removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_if_missing(column: str) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return expr(f"CASE WHEN `{column}` NOT IN ({markers}) THEN `{column}` END")


def has_text(column: str) -> Column:
    """Check whether the column contains a non-whitespace character."""
    return col(column).rlike(f"[^{WHITE_SPACE}]")


def strip(column: str) -> Column:
    """Trim leading and trailing whitespace."""
    text = col(column)
    # Fast path: most values start and end with a visible ASCII character, and checking is cheaper than trimming.
    is_trimmed = text.rlike(r"(?s)\A[!-~].*+(?<=[!-~])")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def normalise(column: str) -> Column:
    """Trim and uppercase a code or description for comparison."""
    return upper(strip(column))


def distinct_words(column: str) -> Column:
    """Split the column on whitespace and return the distinct uppercased tokens."""
    return array_distinct(array_remove(split(upper(column), f"[{WHITE_SPACE}]+"), ""))
