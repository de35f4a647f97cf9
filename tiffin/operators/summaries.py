"""Orders reduced to few rows that many figures can be computed from.

A report with a dozen figures would otherwise read all orders a dozen times.
The figures in ``analytics`` and ``restaurants`` take a summary in place of the
orders, as long as it keeps the columns they group by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNTS = ("final_amount", "item_count")
MEASURES = ("delivery_time_min", "rating_given")


def summarize_orders(orders: DataFrame, *keys: str | Column) -> DataFrame:
    """One row per combination of ``keys``.

    ``orders`` counts the orders behind a row. Amounts and measures are summed
    under their own names; ``<measure>_n`` counts the orders that have one.
    """
    return orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), *[F.sum(x).alias(x) for x in (*AMOUNTS, *MEASURES)],
        *[F.count(x).alias(f"{x}_n") for x in MEASURES])


def order_count(orders: DataFrame, where: Column | None = None) -> Column:
    """How many orders there are (``where`` holds), behind order rows or rows of a summary."""
    n = F.col("orders") if "orders" in orders.columns else F.lit(1)
    counted = n if where is None else F.when(where, n)
    return F.coalesce(F.sum(counted), F.lit(0)).cast("bigint")


def mean_measure(orders: DataFrame, name: str) -> Column:
    """Mean of a measure over order rows or rows of a summary."""
    if f"{name}_n" in orders.columns:
        return F.try_divide(F.sum(name), F.sum(f"{name}_n"))
    return F.avg(name)
