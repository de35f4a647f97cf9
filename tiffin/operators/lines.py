"""The dish-line base of the analytics: stored lines joined to orders and dishes.

Stored order lines may hold exact repeated rows; a repeat is counted once.
Lines are shuffled and sorted by order, where repeats lie side by side and the
first of them is kept. A join or a grouping on ``order_id`` reuses both, and no
task has to hold a table of all the lines it has seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import calendar
from tiffin.operators.dealing import deal_rows

LINE_COLUMNS = ("order_item_id", "order_id", "item_id", "quantity", "unit_price", "line_total")


def distinct_lines(items: DataFrame) -> DataFrame:
    """Stored lines with exact repeated rows counted once.

    Large tables are dealt into parts by their number of lines, so that a task's
    share doesn't grow with them. Lines are counted for this when called.
    """
    lines = deal_rows(items.select(*LINE_COLUMNS), items.count(), "order_id")
    # Equal rows share their rank, and only the first of them has it as its number.
    order = Window.partitionBy("order_id").orderBy(*[c for c in LINE_COLUMNS if c != "order_id"])
    return (lines.withColumn("_first", F.row_number().over(order) == F.rank().over(order))
            .where("_first").drop("_first"))


def star_lines(items: DataFrame, orders: DataFrame, dishes: DataFrame | None,
               order_columns: Sequence[str] = (), dish_columns: Sequence[str] = ()
               ) -> DataFrame:
    """Distinct stored lines with the requested order and dish columns.

    Lines whose order is missing are left out, and so are lines whose dish is
    missing when ``dishes`` is given.
    """
    joined = distinct_lines(items).join(orders.select("order_id", *order_columns), "order_id")
    if dishes is not None:
        joined = joined.join(dishes.select("item_id", *dish_columns), "item_id")
    return joined


def enrich_lines(items: DataFrame, orders: DataFrame, dishes: DataFrame) -> DataFrame:
    """Lines with dish name, category and flag, order keys, date, season,
    and the English month and weekday names of the order date."""
    lines = star_lines(items, orders, dishes,
                       ("restaurant_id", "customer_id", "order_date", "veg_season_tag"),
                       ("item_name", "category", "veg_flag"))
    return lines.select(
        "order_item_id", "order_id", "item_id", "quantity", "line_total", "item_name",
        "category", "veg_flag", "restaurant_id", "customer_id", "order_date",
        "veg_season_tag",
        calendar.month_name(F.col("order_date")).alias("month_name"),
        calendar.weekday_name(F.col("order_date")).alias("weekday"),
    )
