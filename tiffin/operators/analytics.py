"""Platform-wide figures over the stored star.

Joins to a dimension happen after the facts are aggregated to the
dimension's key, so a hot restaurant or customer is collapsed by map-side
partial aggregation before any row is shuffled to a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import calendar
from tiffin.functions.rounding import mean_of, round_even, share_pct
from tiffin.operators.lines import star_lines
from tiffin.operators.summaries import mean_measure, order_count

REGULAR = "Regular"


def _veg_trend(orders: DataFrame, key: Column) -> DataFrame:
    out = orders.groupBy(key).agg(
        order_count(orders).alias("total_orders"),
        order_count(orders, F.col("is_veg_order") == 1).alias("veg_orders"))
    return out.withColumn("veg_pct", share_pct(F.col("veg_orders"), F.col("total_orders")))


def platform_kpis(orders: DataFrame, customers: DataFrame, restaurants: DataFrame
                  ) -> DataFrame:
    """One row of headline figures.

    Customer and restaurant totals are dimension row counts, whether or not
    they ordered.
    """
    n_customers = customers.select(F.count(F.lit(1))).scalar()
    n_restaurants = restaurants.select(F.count(F.lit(1))).scalar()
    facts = orders.agg(
        order_count(orders).alias("total_orders"),
        F.sum("final_amount").alias("_revenue"),
        order_count(orders, F.col("is_veg_order") == 1).alias("_veg"),
        mean_measure(orders, "delivery_time_min").alias("_delivery"),
        mean_measure(orders, "rating_given").alias("_rating"),
    )
    return facts.select(
        "total_orders",
        n_customers.alias("total_customers"),
        n_restaurants.alias("total_restaurants"),
        F.col("_revenue").cast("decimal(28,2)").alias("total_revenue"),
        mean_of(F.col("_revenue"), F.col("total_orders"), 2).alias("avg_order_value"),
        share_pct(F.col("_veg"), F.col("total_orders")).alias("overall_veg_pct"),
        round_even(F.col("_delivery"), 1).alias("avg_delivery_time"),
        round_even(F.col("_rating"), 2).alias("avg_rating"),
    )


def monthly_veg_trend(orders: DataFrame) -> DataFrame:
    """Vegetarian share of orders per 'yyyy-MM' month."""
    return _veg_trend(orders, calendar.month_year(F.col("order_date")).alias("month_year"))


def season_veg_trend(orders: DataFrame) -> DataFrame:
    """Vegetarian share of orders per season tag, a null tag read as 'Regular'."""
    return _veg_trend(orders, F.coalesce(F.col("veg_season_tag"), F.lit(REGULAR))
                      .alias("veg_season_tag"))


def season_bucket(tag) -> F.Column:
    return F.when(F.coalesce(tag, F.lit(REGULAR)) == REGULAR, F.lit(REGULAR)) \
        .otherwise(F.lit("Veg Season"))


def diet_season_trend(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Vegetarian share per customer diet profile and Regular / Veg Season bucket."""
    per_customer = (orders.groupBy("customer_id",
                                   season_bucket(F.col("veg_season_tag")).alias("season_bucket"))
                    .agg(order_count(orders).alias("_orders"),
                         order_count(orders, F.col("is_veg_order") == 1).alias("_veg")))
    joined = per_customer.join(customers.select("customer_id", "diet_profile"), "customer_id")
    out = joined.groupBy("diet_profile", "season_bucket").agg(
        F.sum("_orders").alias("total_orders"), F.sum("_veg").alias("veg_orders"))
    return out.withColumn("veg_pct", share_pct(F.col("veg_orders"), F.col("total_orders")))


def discount_impact(orders: DataFrame) -> DataFrame:
    """Orders with and without a discount: count, mean final amount, mean lines."""
    out = orders.groupBy((F.col("discount_pct") > 0).alias("has_discount")).agg(
        order_count(orders).alias("orders"),
        F.sum("final_amount").alias("_final"),
        F.sum("item_count").alias("_items"))
    return out.select("has_discount", "orders",
                      mean_of(F.col("_final"), F.col("orders"), 2).alias("avg_order_value"),
                      mean_of(F.col("_items"), F.col("orders"), 2).alias("avg_items"))


def _revenue_per(orders: DataFrame, key: str) -> DataFrame:
    return orders.groupBy(key).agg(F.sum("final_amount").alias("_revenue"),
                                   order_count(orders).alias("_orders"))


def revenue_by_cuisine(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Revenue per restaurant primary cuisine, largest first."""
    per = _revenue_per(orders, "restaurant_id").join(
        restaurants.select("restaurant_id", "primary_cuisine"), "restaurant_id")
    return (per.groupBy("primary_cuisine")
            .agg(F.sum("_revenue").cast("decimal(28,2)").alias("final_amount"))
            .orderBy(F.desc("final_amount"), "primary_cuisine"))


def revenue_by_city(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per customer city (the customer's, not the restaurant's), largest first."""
    per = _revenue_per(orders, "customer_id").join(
        customers.select("customer_id", "city"), "customer_id")
    return (per.groupBy("city")
            .agg(F.sum("_revenue").cast("decimal(28,2)").alias("final_amount"))
            .orderBy(F.desc("final_amount"), "city"))


def orders_by_time_slot(orders: DataFrame) -> DataFrame:
    """Orders per stored slot value, unexpected and null slots included."""
    return (orders.groupBy(F.col("order_time_slot").alias("time_slot"))
            .agg(order_count(orders).alias("orders")))


def catalog_diet_mix(items: DataFrame) -> DataFrame:
    """Catalogue dishes per veg flag."""
    return (items.groupBy("veg_flag").agg(F.count(F.lit(1)).alias("dishes"))
            .orderBy(F.desc("dishes"), "veg_flag"))


def sales_report(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Orders and revenue per known restaurant with orders, by revenue."""
    per = _revenue_per(orders, "restaurant_id")
    return (per.join(restaurants.select("restaurant_id", "restaurant_name", "city",
                                        "avg_rating"), "restaurant_id")
            .select("restaurant_id", "restaurant_name", "city", "avg_rating",
                    F.col("_orders").alias("orders"),
                    F.col("_revenue").cast("decimal(28,2)").alias("revenue"))
            .orderBy(F.desc("revenue"), "restaurant_id"))


LOAD_STATUS = "CLEANED_DEDUPLICATED"


def denormalize_orders(orders: DataFrame, customers: DataFrame, restaurants: DataFrame,
                       how: str = "left") -> DataFrame:
    """One flat row per order with customer and restaurant attributes.

    Left joins (the default) keep orders whose customer or restaurant is
    unknown; ``how="inner"`` keeps only fully matched orders.
    """
    c = customers.select("customer_id", "customer_name", F.col("city").alias("customer_city"))
    r = restaurants.select("restaurant_id", "restaurant_name",
                           F.col("city").alias("restaurant_city"), "primary_cuisine")
    return (orders.join(c, "customer_id", how).join(r, "restaurant_id", how)
            .select("order_id", "customer_name", "customer_city", "restaurant_name",
                    "restaurant_city", "primary_cuisine", "order_date", "order_time_slot",
                    "veg_season_tag", "is_veg_order", "item_count", "gross_amount",
                    "discount_pct", "discount_amount", "delivery_fee", "final_amount",
                    "delivery_time_min", "rating_given",
                    F.lit(LOAD_STATUS).alias("etl_status")))


LATE_MINUTES = 45


def delivery_performance(orders: DataFrame, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Delivery time, rating and late share per restaurant and stored day slot.

    One row per (restaurant_id, time_slot) with orders and a non-null slot.
    avg_delivery_time (1 dp) and avg_rating (2 dp) average the non-null
    values; late_share is the percentage (1 dp) of orders with a delivery time
    that took longer than ``late_minutes``, among orders with one.
    """
    per = (orders.filter(F.col("order_time_slot").isNotNull())
           .groupBy("restaurant_id", F.col("order_time_slot").alias("time_slot"))
           .agg(F.count(F.lit(1)).alias("orders"),
                F.sum("delivery_time_min").alias("_dsum"),
                F.count("delivery_time_min").alias("_dn"),
                F.sum("rating_given").alias("_rsum"),
                F.count("rating_given").alias("_rn"),
                F.count_if(F.col("delivery_time_min") > late_minutes).alias("_late")))
    return per.select("restaurant_id", "time_slot", "orders",
                      mean_of(F.col("_dsum"), F.col("_dn"), 1).alias("avg_delivery_time"),
                      mean_of(F.col("_rsum"), F.col("_rn"), 2).alias("avg_rating"),
                      share_pct(F.col("_late"), F.col("_dn")).alias("late_share"))


def customer_retention(orders: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Monthly cohort retention, optionally per diet profile.

    A customer's cohort is the 'yyyy-MM' month of their first order. For each
    cohort and each month offset since it (0 = the first month), customers
    counts the cohort's customers who ordered in that month; retention_pct =
    customers / cohort_size x 100 (1 dp). Orders are first reduced to distinct
    (customer, month) pairs, so a heavy customer adds one row per month. With
    ``customers``, cohorts are split by diet profile (customers missing from
    that table are left out).
    """
    months = (orders.filter(F.col("customer_id").isNotNull())
              .select("customer_id", F.trunc("order_date", "month").alias("month"))
              .distinct())
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    keys = ["cohort"]
    if customers is not None:
        first = first.join(customers.select("customer_id", "diet_profile"), "customer_id")
        keys = ["diet_profile", "cohort"]
    active = (months.join(first, "customer_id")
              .select(*keys, F.months_between("month", "cohort").cast("int")
                      .alias("months_since"))
              .groupBy(*keys, "months_since").agg(F.count(F.lit(1)).alias("customers")))
    # Every customer is active in their first month, so the cohort size is the
    # month-0 count; the window spans one cohort's month offsets only.
    cohort = Window.partitionBy(*keys)
    sized = active.withColumn("cohort_size", F.max(
        F.when(F.col("months_since") == 0, F.col("customers"))).over(cohort))
    return (sized
            .select(*[k for k in keys if k != "cohort"],
                    calendar.month_year(F.col("cohort")).alias("cohort_month"),
                    F.col("months_since").cast("int"), "customers", "cohort_size",
                    share_pct(F.col("customers"), F.col("cohort_size")).alias("retention_pct")))


def combo_performance(items: DataFrame, orders: DataFrame, dishes: DataFrame) -> DataFrame:
    """Orders, units and revenue of every combo group and substitute group of the catalogue.

    Null and blank texts are no groups; others are compared as they are. Groups
    never ordered show zeros.
    """
    named = F.trim("group_name") != ""
    groups = dishes.select("item_id", F.inline(F.array(
        *[F.struct(F.lit(kind).alias("group_type"), F.col(f"{kind}_group").alias("group_name"))
          for kind in ("combo", "substitute")]))).filter(named).distinct()
    keys = ["group_type", "group_name"]
    per_order = star_lines(items, orders, groups, dish_columns=keys).groupBy(*keys, "order_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
    sold = per_order.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"))
    return (groups.select(*keys).distinct().join(sold, keys, "left")
            .select(*keys, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                             for c in ("orders", "units")],
                    F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue")))
