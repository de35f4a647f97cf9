"""Top-k rankings of dishes and restaurants, and catalogue paging.

Every ranking ends its sort with a unique key so that ties are reproducible.
Per-group top-k runs over already aggregated rows (group x dish), and Spark
pushes the rank limit below the window (``InferWindowGroupLimit``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k inside each group by ``order``."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank"
          ) -> DataFrame:
    """The first k rows by ``order``, numbered from 1.

    The limit runs as a distributed take-ordered (per-partition top-k, then a
    merge of k rows per partition); only those k rows are numbered.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def dish_units(lines: DataFrame) -> DataFrame:
    """Units per month name, weekday, season tag, veg flag and dish.

    Every dish ranking here groups a subset of these columns, so they can all
    run on this aggregate (bounded by 12 x 7 x tags x flags x dishes) instead
    of on the lines.
    """
    return lines.groupBy("month_name", "weekday", "veg_season_tag", "veg_flag", "item_name") \
        .agg(F.sum("quantity").alias("quantity"))


def _units_per_dish(lines: DataFrame, *group_cols: str) -> DataFrame:
    return lines.groupBy(*group_cols, "item_name").agg(
        F.sum("quantity").cast("bigint").alias("quantity"))


def _by_units() -> tuple[Column, Column]:
    return F.desc("quantity"), F.asc("item_name")


def top_items(lines: DataFrame, k: int = 10) -> DataFrame:
    """Best-selling dishes by units."""
    return top_k(_units_per_dish(lines), _by_units(), k).select("rank", "item_name", "quantity")


def top_items_by_month(lines: DataFrame, k: int = 5) -> DataFrame:
    """Best-selling dishes per month name, years pooled."""
    return top_k_per_group(_units_per_dish(lines, "month_name"), ["month_name"], _by_units(),
                           k).select("month_name", "rank", "item_name", "quantity")


def top_items_by_weekday(lines: DataFrame, k: int = 3) -> DataFrame:
    """Best-selling dishes per weekday name."""
    return top_k_per_group(_units_per_dish(lines, "weekday"), ["weekday"], _by_units(),
                           k).select("weekday", "rank", "item_name", "quantity")


def top_veg_season_items(lines: DataFrame, k: int = 10) -> DataFrame:
    """Best-selling 'Veg' dishes among orders placed in a fasting season."""
    in_season = (F.col("veg_flag") == "Veg") & F.col("veg_season_tag").isNotNull() & (
        F.col("veg_season_tag") != "Regular")
    return top_items(lines.filter(in_season), k)


def busiest_restaurants(orders: DataFrame, restaurants: DataFrame, k: int = 10) -> DataFrame:
    """Known restaurants with the most orders."""
    per = orders.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("orders"))
    known = per.join(restaurants.select("restaurant_id", "restaurant_name"), "restaurant_id")
    return top_k(known, (F.desc("orders"), F.asc("restaurant_id")), k).select(
        "rank", "restaurant_id", "restaurant_name", "orders")


def list_restaurants(restaurants: DataFrame, ids: Sequence[int] | None = None) -> DataFrame:
    """Restaurant directory by id, a null rating shown as 0.0."""
    df = restaurants if ids is None else restaurants.filter(
        F.col("restaurant_id").isin(list(ids)))
    return df.select("restaurant_id", "restaurant_name", "city", "primary_cuisine",
                     F.coalesce(F.col("avg_rating"), F.lit(0.0)).alias("avg_rating"),
                     "current_offer").orderBy("restaurant_id")


def page_items(items: DataFrame, offset: int | None = 100, limit: int | None = 50
               ) -> DataFrame:
    """One page of the catalogue in item_id order; 0 or None disables offset or limit."""
    df = items.orderBy("item_id")
    if offset:
        df = df.offset(offset)
    if limit:
        df = df.limit(limit)
    return df
