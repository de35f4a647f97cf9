"""One nested analytics record per restaurant.

Dish lines are aggregated once to restaurant x month x dish and that
aggregate is materialised; the veg split, monthly veg split, top dishes and
the unit-based KPI all derive from it instead of re-joining the lines per
figure. Every per-restaurant array is bounded by months x flags or by k.

The figures are stacked and grouped once per restaurant. Joined one by one,
each would need its own sorting and grouping memory in the same task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions import calendar
from tiffin.operators import lines as line_ops
from tiffin.operators import restaurants as r
from tiffin.operators.dealing import deal_rows
from tiffin.operators.summaries import summarize_orders
from tiffin.session import checkpoint_dir
from tiffin.sources.tables import Star

KPI_FIELDS = ("total_orders", "avg_items_per_order", "avg_rating_given", "avg_delivery_time",
              "repeat_customers", "returning_customers", "veg_order_pct", "veg_orders_share")


def _figure(df: DataFrame, name: str, fields: Sequence[str],
            sort_fields: Sequence[Column] = ()) -> DataFrame:
    """A struct of ``fields`` per row, after the ``sort_fields`` of its array if there are any."""
    value = F.struct(*fields)
    if sort_fields:
        value = F.struct(F.struct(*sort_fields).alias("k"), value.alias("v"))
    return df.select("restaurant_id", value.alias(name))


def _sorted_array(name: str) -> Column:
    return F.transform(F.array_sort(F.collect_list(name)), lambda e: e["v"]).alias(name)


def restaurant_dashboard(star: Star, ids: Sequence[int] | None = None, top_k: int = 8
                         ) -> DataFrame:
    """Attributes, KPI struct, slot and weekday demand maps, and five arrays per restaurant."""
    base_lines = line_ops.star_lines(star.fact_order_items, star.fact_orders,
                                     star.dim_food_item, ("restaurant_id", "order_date"),
                                     ("item_name", "veg_flag"))
    if ids is not None:
        base_lines = base_lines.filter(F.col("restaurant_id").isin(list(ids)))
    # Four figures derive from this aggregate. Column pruning makes their
    # plans differ, so Spark would not reuse the shuffle; materialise it once
    # (it is bounded by restaurants x months x dishes, far below the lines).
    checkpoint_dir(star.fact_orders.sparkSession)
    dish_keys = ("restaurant_id", "month_year", "item_name", "veg_flag")
    dated = base_lines.withColumn("month_year", calendar.month_year(F.col("order_date")))
    n_lines = star.fact_order_items.count()
    per_month_dish = (deal_rows(dated.select(*dish_keys, "quantity"), n_lines, *dish_keys)
                      .groupBy(*dish_keys).agg(F.sum("quantity").alias("quantity")))
    # A restaurant has few rows by then; side by side, they combine well before later shuffles.
    per_month_dish = deal_rows(per_month_dish, n_lines, "restaurant_id").checkpoint(eager=True)
    orders = star.fact_orders
    if ids is not None:
        orders = orders.filter(F.col("restaurant_id").isin(list(ids)))
    # Demand by slot, weekday, month and season comes from one summary by day.
    keys = ("restaurant_id", "order_date", "order_time_slot", "veg_season_tag", "is_veg_order")
    n_orders = orders.count()
    per_day = summarize_orders(deal_rows(orders, n_orders, *keys), *keys).select(*keys, "orders")
    per_day = deal_rows(per_day, n_orders, "restaurant_id").checkpoint()
    dims = star.dim_restaurant

    monthly_veg = per_month_dish.groupBy("restaurant_id", "month_year", "veg_flag").agg(
        F.sum("quantity").cast("bigint").alias("units"))

    # Checkpointed rows have to be dealt again, else all dishes would go to the usual few parts.
    dishes = deal_rows(per_month_dish, n_lines, "restaurant_id")

    figures = (
        _figure(r.restaurant_kpis(orders, per_month_dish, dims, ids), "kpis", KPI_FIELDS),
        _figure(r.demand_by_time_slot(per_day, dims, ids), "by_slot", ["time_slot", "orders"]),
        _figure(r.demand_by_weekday(per_day, dims, ids=ids), "by_weekday", ["weekday", "orders"]),
        _figure(r.restaurant_veg_split(per_month_dish, ids), "veg_split", ["veg_flag", "units"],
                [F.col("veg_flag")]),
        _figure(monthly_veg, "monthly_veg", ["month_year", "veg_flag", "units"],
                [F.col("month_year"), F.col("veg_flag")]),
        _figure(r.monthly_orders(per_day, ids), "monthly", ["month_year", "orders"],
                [F.col("month_year")]),
        _figure(r.restaurant_season_veg(per_day, ids), "season_veg",
                ["veg_season_tag", "veg_pct"],
                [F.col("veg_season_tag").isNull(), F.col("veg_season_tag")]),
        _figure(r.restaurant_top_items(dishes, top_k, ids), "top_items",
                ["item_name", "units"], [F.col("rank")]))
    arrays = ("veg_split", "monthly_veg", "monthly", "season_veg", "top_items")
    found = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), figures).groupBy(
        "restaurant_id").agg(
            F.any_value("kpis", True).alias("kpis"),
            *[F.map_from_entries(F.collect_list(name)).alias(name)
              for name in ("by_slot", "by_weekday")],
            *[_sorted_array(name) for name in arrays])

    attrs = (dims if ids is None else dims.filter(F.col("restaurant_id").isin(list(ids))))
    return attrs.join(found, "restaurant_id", "left").select(
        "restaurant_id", "restaurant_name", "city", "primary_cuisine",
        F.coalesce(F.col("avg_rating"), F.lit(0.0)).alias("avg_rating"), "current_offer",
        "kpis", "by_slot", "by_weekday",
        *[F.coalesce(F.col(name), F.array().cast(found.schema[name].dataType)).alias(name)
          for name in arrays])
