"""Per-restaurant analytics, computed for every restaurant in one pass.

Facts are first aggregated to (restaurant, customer) or (restaurant, dish)
grain, so the orders of a restaurant holding a large share of them are spread
over its customers or collapsed before the shuffle; the small per-restaurant
results are then joined to the dimension and zero-filled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions import calendar
from tiffin.functions.rounding import mean_of, share_pct
from tiffin.operators.dealing import deal_rows
from tiffin.operators.ranking import top_k_per_group
from tiffin.operators.summaries import order_count


def _restrict(df: DataFrame, ids: Sequence[int] | None) -> DataFrame:
    return df if ids is None else df.filter(F.col("restaurant_id").isin(list(ids)))


def restaurant_kpis(orders: DataFrame, lines: DataFrame, restaurants: DataFrame,
                    ids: Sequence[int] | None = None) -> DataFrame:
    """Performance figures for every restaurant, with defaults without orders.

    ``lines`` carries restaurant_id, veg_flag and quantity (see
    ``lines.star_lines``). ``repeat_customers`` counts distinct customers;
    ``returning_customers`` those with two or more orders. ``veg_order_pct``
    is the 'Veg' share of units (100.0 without units); ``veg_orders_share``
    the share of vegetarian orders.
    """
    orders = _restrict(orders, ids)
    pair = ("restaurant_id", "customer_id")
    per_customer = deal_rows(orders, orders.count(), *pair).groupBy(*pair).agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("item_count").alias("_items"),
        F.sum("rating_given").alias("_rating_sum"),
        F.count("rating_given").alias("_rating_n"),
        F.sum("delivery_time_min").alias("_delivery_sum"),
        F.count("delivery_time_min").alias("_delivery_n"),
        F.count_if(F.col("is_veg_order") == 1).alias("_veg"))
    per_restaurant = per_customer.groupBy("restaurant_id").agg(
        F.sum("_orders").alias("_orders"),
        F.sum("_items").alias("_items"),
        F.sum("_rating_sum").alias("_rating_sum"),
        F.sum("_rating_n").alias("_rating_n"),
        F.sum("_delivery_sum").alias("_delivery_sum"),
        F.sum("_delivery_n").alias("_delivery_n"),
        F.sum("_veg").alias("_veg"),
        F.count("customer_id").alias("_customers"),
        F.count_if(F.col("customer_id").isNotNull() & (F.col("_orders") >= 2))
        .alias("_returning"))
    units = _restrict(lines, ids).groupBy("restaurant_id").agg(
        F.sum(F.when(F.col("veg_flag") == "Veg", F.col("quantity")).otherwise(0))
        .alias("_veg_units"),
        F.sum("quantity").alias("_units"))
    base = _restrict(restaurants, ids).select("restaurant_id")
    joined = base.join(per_restaurant, "restaurant_id", "left").join(units, "restaurant_id",
                                                                     "left")
    zero = F.lit(0.0)
    return joined.select(
        "restaurant_id",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(mean_of(F.col("_items"), F.col("_orders"), 2), zero)
        .alias("avg_items_per_order"),
        F.coalesce(mean_of(F.col("_rating_sum"), F.col("_rating_n"), 2), zero)
        .alias("avg_rating_given"),
        F.coalesce(mean_of(F.col("_delivery_sum"), F.col("_delivery_n"), 1), zero)
        .alias("avg_delivery_time"),
        F.coalesce(F.col("_customers"), F.lit(0)).cast("bigint").alias("repeat_customers"),
        F.coalesce(F.col("_returning"), F.lit(0)).cast("bigint").alias("returning_customers"),
        F.when(F.coalesce(F.col("_units"), F.lit(0)) == 0, F.lit(100.0))
        .otherwise(share_pct(F.col("_veg_units"), F.col("_units"))).alias("veg_order_pct"),
        F.coalesce(share_pct(F.col("_veg"), F.col("_orders")), zero).alias("veg_orders_share"),
    )


def restaurant_veg_split(lines: DataFrame, ids: Sequence[int] | None = None) -> DataFrame:
    """Units per restaurant and dish veg flag."""
    return (_restrict(lines, ids).groupBy("restaurant_id", "veg_flag")
            .agg(F.sum("quantity").cast("bigint").alias("units")))


def _zero_filled(counts: DataFrame, restaurants: DataFrame, key: str, values: list[str],
                 ids: Sequence[int] | None) -> DataFrame:
    # Each restaurant row is expanded to one row per expected value (a fixed
    # list), then the counts are attached; no restaurant pairs are formed.
    grid = _restrict(restaurants, ids).select(
        "restaurant_id", F.explode(F.array(*[F.lit(v) for v in values])).alias(key))
    return (grid.join(counts, ["restaurant_id", key], "left")
            .select("restaurant_id", key,
                    F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders")))


def demand_by_time_slot(orders: DataFrame, restaurants: DataFrame,
                        ids: Sequence[int] | None = None) -> DataFrame:
    """Orders per restaurant in each of the four slots, zero-filled."""
    counts = (_restrict(orders, ids).filter(F.col("order_time_slot").isin(calendar.TIME_SLOTS))
              .groupBy("restaurant_id", F.col("order_time_slot").alias("time_slot"))
              .agg(order_count(orders).alias("orders")))
    return _zero_filled(counts, restaurants, "time_slot", calendar.TIME_SLOTS, ids)


def demand_by_weekday(orders: DataFrame, restaurants: DataFrame,
                      start: dt.date = dt.date(2024, 1, 1), end: dt.date = dt.date(2025, 12, 31),
                      ids: Sequence[int] | None = None) -> DataFrame:
    """Orders per restaurant per weekday, counting only dates in the calendar."""
    in_calendar = F.col("order_date").between(F.lit(start), F.lit(end))
    counts = (_restrict(orders, ids).filter(in_calendar)
              .groupBy("restaurant_id",
                       calendar.weekday_name(F.col("order_date")).alias("weekday"))
              .agg(order_count(orders).alias("orders")))
    return _zero_filled(counts, restaurants, "weekday", calendar.WEEKDAYS, ids)


def monthly_veg_split(lines: DataFrame, ids: Sequence[int] | None = None) -> DataFrame:
    """Units per restaurant, 'yyyy-MM' month and dish veg flag."""
    return (_restrict(lines, ids)
            .groupBy("restaurant_id", calendar.month_year(F.col("order_date")).alias("month_year"),
                     "veg_flag")
            .agg(F.sum("quantity").cast("bigint").alias("units")))


def monthly_orders(orders: DataFrame, ids: Sequence[int] | None = None) -> DataFrame:
    """Orders per restaurant and 'yyyy-MM' month; months without orders are absent."""
    return (_restrict(orders, ids)
            .groupBy("restaurant_id",
                     calendar.month_year(F.col("order_date")).alias("month_year"))
            .agg(order_count(orders).alias("orders")))


def restaurant_season_veg(orders: DataFrame, ids: Sequence[int] | None = None) -> DataFrame:
    """Vegetarian share of each restaurant's orders per season tag (null its own group)."""
    out = (_restrict(orders, ids).groupBy("restaurant_id", "veg_season_tag")
           .agg(order_count(orders).alias("orders"),
                order_count(orders, F.col("is_veg_order") == 1).alias("_veg")))
    return out.select("restaurant_id", "veg_season_tag", "orders",
                      share_pct(F.col("_veg"), F.col("orders")).alias("veg_pct"))


def restaurant_top_items(lines: DataFrame, k: int = 8, ids: Sequence[int] | None = None
                         ) -> DataFrame:
    """Each restaurant's best-selling dishes by units."""
    units = (_restrict(lines, ids).groupBy("restaurant_id", "item_name")
             .agg(F.sum("quantity").cast("bigint").alias("units")))
    return top_k_per_group(units, ["restaurant_id"], (F.desc("units"), F.asc("item_name")),
                           k).select("restaurant_id", "rank", "item_name", "units")


def serving_restaurants(lines: DataFrame, restaurants: DataFrame, k: int = 4) -> DataFrame:
    """Per dish, the restaurants that served it in the most lines.

    ``lines`` carries item_id and restaurant_id. Ties go to the higher
    rating with unknown ratings first, then the smaller restaurant id.
    """
    counts = lines.groupBy("item_id", "restaurant_id").agg(
        F.count(F.lit(1)).alias("times_ordered"))
    attrs = restaurants.select("restaurant_id", "restaurant_name", "city", "avg_rating",
                               "current_offer")
    ranked = top_k_per_group(counts.join(attrs, "restaurant_id"), ["item_id"],
                             (F.desc("times_ordered"), F.desc_nulls_first("avg_rating"),
                              F.asc("restaurant_id")), k)
    return ranked.select("item_id", "rank", "restaurant_id", "restaurant_name", "city",
                         F.coalesce(F.col("avg_rating"), F.lit(0.0)).alias("avg_rating"),
                         "current_offer", F.col("times_ordered").cast("bigint"))
