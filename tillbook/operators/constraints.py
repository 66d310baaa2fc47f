"""Validate rows against the warehouse's types and constraints, which Parquet does not enforce."""

from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, length, lit, when
from pyspark.sql.types import DecimalType, IntegerType, StructField, StructType

from tillbook import schemas

# Maximum length, in characters, of each stored string column.
TEXT_LIMITS = {
    "invoice_no": 50,
    "product_code": 50,
    "country": 100,
    "customer_id": 50,
    "source_dataset": 50,
    "canonical_name": 255,
    "category": 100,
    "supplier_country": 100,
    "source": 50,
}


class ConstraintViolationError(ValueError):
    """Raised when a strict check finds rows that violate a table constraint."""


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def _min_nonzero_value(field: StructField) -> Decimal:
    """Return the smallest positive value that doesn't round to zero: half a unit, or half a cent."""
    scale = field.dataType.scale if isinstance(field.dataType, DecimalType) else 0
    return Decimal(5).scaleb(-scale - 1)


def _overflows(field: StructField) -> Column:
    """Flag values that would overflow the column's type once rounded. Comparing is cheaper than rounding."""
    value = col(field.name)
    rounding_margin = _min_nonzero_value(field)
    if isinstance(field.dataType, DecimalType):
        integer_digits = field.dataType.precision - field.dataType.scale
        return F.abs(value) >= 10**integer_digits - rounding_margin
    return (value >= 2**31 - rounding_margin) | (value <= -(2**31) - rounding_margin)


def _cast_to_storage_type(field: StructField) -> Column:
    # Casting to a decimal rounds, but casting to an integer truncates, so round first.
    value = (
        col(field.name)
        if isinstance(field.dataType, DecimalType)
        else F.round(field.name)
    )
    return value.try_cast(field.dataType)


@dataclass(frozen=True)
class TableConstraints:
    """A table's schema and the columns that must be non-null or positive."""

    schema: StructType
    required: tuple[str, ...]
    positive: tuple[str, ...] = ()

    def check(self, batch: DataFrame, strict: bool = False) -> DataFrame:
        """Add `broken_rule`: the first violation among 'missing', 'too_long', 'out_of_range' and 'not_positive'.

        Numeric checks account for rounding, so a price of 0.001 is not positive. With `strict`, any
        violation raises `ConstraintViolationError` immediately.
        """
        text_columns = [
            name
            for name in batch.columns
            if name in TEXT_LIMITS and name in self.schema.names
        ]
        positive_fields = [self.schema[name] for name in self.positive]
        checked_df = batch.withColumn(
            "broken_rule",
            when(_any(isnull(name) for name in self.required), "missing")
            .when(
                _any(length(name) > TEXT_LIMITS[name] for name in text_columns),
                "too_long",
            )
            .when(
                _any(_overflows(field) for field in self._numbers_in(batch)),
                "out_of_range",
            )
            .when(
                _any(
                    col(field.name) < _min_nonzero_value(field)
                    for field in positive_fields
                ),
                "not_positive",
            ),
        )
        if strict and (
            counts := filter_violations(checked_df)
            .groupBy("broken_rule")
            .count()
            .collect()
        ):
            raise ConstraintViolationError(
                ", ".join(f"{rule}: {count} rows" for rule, count in sorted(counts))
            )
        return checked_df

    def storable(self, checked_df: DataFrame) -> DataFrame:
        """Return the valid rows, with numbers cast to their storage types and rounded half away from zero."""
        valid_df = checked_df.filter(col("broken_rule").isNull()).drop("broken_rule")
        return valid_df.withColumns(
            {
                field.name: _cast_to_storage_type(field)
                for field in self._numbers_in(valid_df)
            }
        )

    def _numbers_in(self, batch: DataFrame) -> list[StructField]:
        numeric_fields = (
            field
            for field in self.schema
            if isinstance(field.dataType, (IntegerType, DecimalType))
        )
        return [field for field in numeric_fields if field.name in batch.columns]


def filter_violations(checked_df: DataFrame) -> DataFrame:
    """Return the checked rows that violate a constraint."""
    return checked_df.filter(col("broken_rule").isNotNull())


SALE_CONSTRAINTS = TableConstraints(
    schemas.SALES,
    required=(
        "invoice_no",
        "product_code",
        "quantity",
        "unit_price",
        "gross_revenue",
        "invoice_date_utc",
    ),
    positive=("quantity", "unit_price"),
)
RETURN_CONSTRAINTS = TableConstraints(
    schemas.RETURNS,
    required=("invoice_no", "product_code", "quantity_returned", "invoice_date_utc"),
    positive=("quantity_returned",),
)
PRODUCT_CONSTRAINTS = TableConstraints(schemas.PRODUCTS, required=("product_code",))
REJECT_CONSTRAINTS = TableConstraints(schemas.REJECTS, required=("reason",))
