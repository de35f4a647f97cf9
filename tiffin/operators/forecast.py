"""Forecasts: units for coming fasting weeks, and customers who will order again."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.operators.lines import star_lines
from tiffin.operators.seasons import season_days

DIETS = ("Veg", "Non-Veg")


def fasting_stock_forecast(items: DataFrame, orders: DataFrame, dishes: DataFrame,
                           restaurants: DataFrame, seasons: DataFrame,
                           first: dt.date = dt.date(2025, 9, 17),
                           last: dt.date = dt.date(2025, 10, 17),
                           since: dt.date = dt.date(2024, 1, 1), support: int = 50) -> DataFrame:
    """Expected vegetarian and other units of every restaurant from ``first`` to ``last``.

    Only orders dated from ``since`` to the day before ``first`` are learned from:

    * how demand for a diet on fasting days compares with other days, over all
      restaurants;
    * what the restaurant sold, where its split by diet is drawn towards that of
      its cuisine as strongly as ``support`` units would.

    A restaurant's units per ordinary day, times the ordinary days of the period
    and its fasting days by their factor, give ``forecast_units``; it is 0 without
    earlier orders. ``actual_units`` are those sold in the period, for comparison.
    """
    fasting = season_days(seasons).select(F.col("date").alias("order_date"),
                                          F.lit(True).alias("_fasting"))
    before = F.col("order_date") < F.lit(first)
    is_veg = F.coalesce(F.col("veg_flag") == "Veg", F.lit(False))
    lines = star_lines(items, orders.where(F.col("order_date").between(since, last)), dishes,
                       ("restaurant_id", "order_date"), ("veg_flag",))

    def units(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("quantity"))), F.lit(0))

    # At most one row per day of the seasons.
    sold = (lines.join(F.broadcast(fasting), "order_date", "left")
            .groupBy("restaurant_id", F.when(is_veg, "Veg").otherwise("Non-Veg").alias("diet"))
            .agg(units(before & F.col("_fasting").isNotNull()).alias("fasting_units"),
                 units(before & F.col("_fasting").isNull()).alias("other_units"),
                 units(~before).alias("actual_units")))
    every = restaurants.select("restaurant_id", "primary_cuisine", F.explode(F.array(
        *[F.lit(x) for x in DIETS])).alias("diet"))
    # Read several times below; two rows per restaurant.
    table = every.join(sold, ["restaurant_id", "diet"], "left").na.fill(
        0, ["fasting_units", "other_units", "actual_units"]).withColumn(
        "units", F.col("fasting_units") + F.col("other_units"))

    days = (items.sparkSession.range(1).select(F.explode(F.sequence(F.lit(since), F.lit(last)))
                                               .alias("order_date"))
            .join(F.broadcast(fasting), "order_date", "left")
            .agg(*[F.count_if(when & F.col("_fasting").isNotNull() if fast
                              else when & F.col("_fasting").isNull()).alias(name)
                   for name, when, fast in (("fasting_before", before, True),
                                            ("other_before", before, False),
                                            ("fasting_ahead", ~before, True),
                                            ("other_ahead", ~before, False))]).first())
    # Units per fasting day for one per other day; 1 where the past can't tell.
    factor = F.coalesce(F.try_divide(F.sum("fasting_units") * days.other_before,
                                     F.sum("other_units") * days.fasting_before), F.lit(1.0))
    factors = table.groupBy("diet").agg(factor.alias("factor"))
    cuisines = table.groupBy("primary_cuisine", "diet").agg(F.sum("units").alias("_cuisine"))
    whole = table.groupBy("primary_cuisine").agg(F.sum("units").alias("_whole"))
    totals = table.groupBy("restaurant_id").agg(F.sum("units").alias("total"))
    usual = F.coalesce(F.try_divide(F.col("_cuisine"), F.col("_whole")), F.lit(0.0))
    smoothed = (F.col("total") * (F.col("units") + support * usual)
                / (F.col("total") + F.lit(support)))
    ahead = days.other_ahead + days.fasting_ahead * F.col("factor")
    past = days.other_before + days.fasting_before * F.col("factor")
    return (table.join(factors, "diet").join(totals, "restaurant_id")
            .join(cuisines, ["primary_cuisine", "diet"]).join(whole, "primary_cuisine")
            .select("restaurant_id", "diet",
                    F.coalesce(F.try_divide(smoothed * ahead, past), F.lit(0.0)).cast("double")
                    .alias("forecast_units"), F.col("actual_units").cast("bigint")))


def customer_return_forecast(orders: DataFrame, first: dt.date = dt.date(2025, 10, 1),
                             last: dt.date = dt.date(2025, 10, 30)) -> DataFrame:
    """Chance that each customer with earlier orders orders again from ``first`` to ``last``.

    Only orders dated before ``first`` are learned from. Customers order at random
    times, each at a rate of their own, and these rates follow a gamma
    distribution. Its shape comes from the mean and variance of the orders per
    customer, so one who ordered once is drawn towards the usual rate and one
    who ordered often keeps their own. Without any spread all have the same rate.
    ``returned`` tells who did order in the period, for comparison.
    """
    day = F.col("order_date")
    customers = (orders.where(F.col("customer_id").isNotNull() & (day <= F.lit(last)))
                 .groupBy("customer_id")
                 .agg(F.count_if(day < F.lit(first)).alias("n"), F.min("order_date").alias("since"),
                      F.max((day >= F.lit(first)).cast("int")).alias("returned"))
                 .where("n > 0"))
    usual = customers.agg(F.avg("n").alias("mean"), F.var_pop("n").alias("spread"),
                          F.min("since").alias("since")).first()
    if usual.mean is None:
        return customers.select("customer_id", F.lit(0.0).alias("return_probability"), "returned")
    known, ahead = (first - usual.since).days, (last - first).days + 1
    excess = max(usual.spread - usual.mean, 1e-6 * usual.mean)
    shape = usual.mean ** 2 / excess
    stays_away = -(shape + F.col("n")) * math.log1p(ahead / (known + shape / usual.mean * known))
    return customers.select("customer_id", (-F.expm1(stays_away)).alias("return_probability"),
                            "returned")
