"""What each restaurant charged for each dish, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ("restaurant_id", "item_id")


def price_history(items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per restaurant, dish and unbroken period with the same price.

    The price of a day is that of its last line by order id, then line id; a
    day without a line keeps the price before it. ``valid_to`` is the day
    before the next period, null for the last one. Lines are reduced to one
    price a day before they are sorted, so a bestseller's rows never meet in
    one task.
    """
    daily = (items.select("order_id", "order_item_id", "item_id", "unit_price")
             .join(orders.select("order_id", "restaurant_id", "order_date"), "order_id")
             .groupBy(*KEY, "order_date")
             .agg(F.max_by("unit_price", F.struct("order_id", "order_item_id")).alias("price")))
    days = Window.partitionBy(*KEY).orderBy("order_date")
    changes = (daily.withColumn("_before", F.lag("price").over(days))
               .withColumn("_first", F.row_number().over(days) == 1)
               .where(F.col("_first") | ~F.col("price").eqNullSafe(F.col("_before"))))
    return changes.select(*KEY, F.col("order_date").alias("valid_from"),
                          F.date_sub(F.lead("order_date").over(days), 1).alias("valid_to"), "price")


def prices_on(history: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add ``price`` to rows with ``restaurant_id``, ``item_id`` and ``date``; null before the
    first known price."""
    periods = history.select(*[F.col(x).alias(f"_{x}") for x in history.columns])
    same = [F.col(x) == F.col(f"_{x}") for x in KEY]
    return (wanted.join(periods, [*same, F.col("date") >= F.col("_valid_from"),
                                  F.col("_valid_to").isNull()
                                  | (F.col("date") <= F.col("_valid_to"))], "left")
            .select(*wanted.columns, F.col("_price").alias("price")))
