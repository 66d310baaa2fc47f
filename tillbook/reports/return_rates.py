"""Return rates (returned value over gross revenue) per product and per category.

The standard reports define these totals over a many-to-many join of sales and returns on product, whose fan-out
inflates both. True and fan-out totals are both derived from per-product aggregates, so that join is never run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from tillbook.functions.numbers import rounded_ratio
from tillbook.operators.joins import lookup, with_category
from tillbook.operators.ordered import rows_ahead
from tillbook.schemas import TOTAL
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_tables


def sales_by_product(sales: DataFrame) -> DataFrame:
    """Aggregate sales into `sale_count`, `gross` and `net` per product."""
    return sales.groupBy("product_code").agg(
        count("*").alias("sale_count"),
        F.sum("gross_revenue").alias("gross"),
        F.sum("net_revenue").alias("net"),
    )


def with_return_totals(product_sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Add each sold product's `return_count` and `returned` value. Returns of unsold products are ignored."""
    product_returns = returns.groupBy("product_code").agg(
        count("*").alias("return_count"), F.sum("return_value").alias("returned")
    )
    return product_sales.join(product_returns, "product_code", "left").fillna(
        0, ["return_count", "returned"]
    )


def uninflated_amounts(product_totals: DataFrame) -> DataFrame:
    """Select each product's gross revenue and returned value, without join fan-out."""
    return product_totals.select(
        "product_code",
        col("gross").alias("revenue_bruto"),
        col("returned").alias("valor_devuelto"),
    )


def fanout_amounts(product_totals: DataFrame) -> DataFrame:
    """Compute product amounts with join fan-out: a sale counts once per return, and a return once per sale."""
    return product_totals.select(
        "product_code",
        (col("gross") * greatest("return_count", lit(1))).alias("revenue_bruto"),
        (col("returned") * col("sale_count")).alias("valor_devuelto"),
    )


def rates_by_product(amounts: DataFrame) -> DataFrame:
    """Compute the return rate, to four decimal places, of each product with positive revenue."""
    rate = rounded_ratio(col("valor_devuelto"), col("revenue_bruto"), 4)
    return amounts.filter(col("revenue_bruto") > 0).withColumn("tasa_devolucion", rate)


def rates_by_category(amounts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute amounts and return percentage per category. Uncatalogued products get a null category."""
    return (
        with_category(amounts, products)
        .groupBy("category")
        .agg(
            F.sum("revenue_bruto").alias("revenue_bruto"),
            F.sum("valor_devuelto").alias("valor_devuelto"),
        )
        .withColumn(
            "pct_devolucion",
            rounded_ratio(col("valor_devuelto") * 100, col("revenue_bruto"), 2),
        )
    )


def category_returns_uninflated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gross revenue, returned value and return percentage per category, without join fan-out."""
    sales, returns, products = read_tables(
        spark, data_dir, "dw_sales", "dw_returns", "dw_products"
    )
    rates = rates_by_category(
        uninflated_amounts(with_return_totals(sales_by_product(sales), returns)),
        products,
    )
    return rates.withColumns(
        {name: col(name).cast(TOTAL) for name in ("revenue_bruto", "valor_devuelto")}
    )


def product_returns_uninflated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sold products by return rate, without join fan-out. Ties share a rank."""
    sales, returns, products = read_tables(
        spark, data_dir, "dw_sales", "dw_returns", "dw_products"
    )
    rates = materialize(
        rates_by_product(
            uninflated_amounts(with_return_totals(sales_by_product(sales), returns))
        )
    )
    rank_offsets = rows_ahead(rates, "tasa_devolucion", "ahead", descending=True)
    return lookup(
        with_category(rates, products), rank_offsets, ["tasa_devolucion"]
    ).select(
        "product_code",
        "category",
        "revenue_bruto",
        "valor_devuelto",
        "tasa_devolucion",
        (col("ahead") + 1).alias("rank_no"),
    )
