"""Classify cleaned lines as sales, returns or rejects."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

SALE = "sale"
RETURN = "return"
REJECTED = "rejected"

# Rejection reasons as stored in the reject log, in evaluation order.
REASON_INVALID_QUANTITY = "invalid quantity"
REASON_INVALID_PRICE = "unit_price <= 0 en venta"
REASON_INVALID_DATE = "fecha invalida o no convertible a UTC"
REASON_MISSING_CODE = "product_code vacio"


def route_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `route` and, for rejected lines, the first applicable `reason`.

    Only the quantity distinguishes sales from returns; the invoice number prefix is ignored. Returns
    are not validated, and a sale with a null price is accepted.
    """
    is_return = col("quantity") <= 0
    reason = (
        when(col("quantity").isNull(), REASON_INVALID_QUANTITY)
        .when(is_return, None)
        .when(col("unit_price") <= 0, REASON_INVALID_PRICE)
        .when(col("invoice_date_utc").isNull(), REASON_INVALID_DATE)
        .when(
            col("product_code").isNull() | (col("product_code") == ""),
            REASON_MISSING_CODE,
        )
    )
    route = (
        when(col("reason").isNotNull(), REJECTED)
        .when(is_return, RETURN)
        .otherwise(SALE)
    )
    return lines.withColumn("reason", reason).withColumn("route", route)


def filter_by_route(routed_lines: DataFrame, route: str) -> DataFrame:
    """Return the lines assigned to `route`. Only rejects keep the `reason` column."""
    filtered = routed_lines.filter(col("route") == route).drop("route")
    return filtered if route == REJECTED else filtered.drop("reason")
