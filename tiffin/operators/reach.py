"""Distinct customers of restaurants in any period, from figures stored per day.

Distinct counts of days can't be added up, as a customer may come back. Each
day therefore keeps a HyperLogLog sketch of its customers; sketches of several
days merge into that of the whole period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.sources.store import APPEND, REPLACE, TableStore

# 2**16 registers: a standard error of 0.4 %, and small sets are kept as they are.
SKETCH_BITS = 16
PERIODS = ("month", "quarter", "year")


def daily_reach(orders: DataFrame) -> DataFrame:
    """Orders and a sketch of the customers per restaurant and day."""
    return orders.groupBy("restaurant_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))


def add_days(orders: DataFrame, target: str) -> DataFrame:
    """Store the figures of days after the last stored one; all stored figures."""
    store = TableStore(orders.sparkSession, target)
    known = store.read("daily_reach")
    if known is not None:
        last = known.agg(F.max("order_date")).first()[0]
        if last is not None:
            orders = orders.where(F.col("order_date") > F.lit(last))
    store.publish({"daily_reach": daily_reach(orders)}, REPLACE if known is None else APPEND)
    return store.read("daily_reach")


def _merged(days: DataFrame, *keys: str) -> DataFrame:
    customers: Column = F.hll_union_agg("customers")
    return days.groupBy(*keys).agg(F.sum("orders").alias("orders"), customers.alias("customers"))


def reach_between(days: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Orders and estimated customers per restaurant from one day to another, both included."""
    return _merged(days.where(F.col("order_date").between(first, last)), "restaurant_id").select(
        "restaurant_id", "orders", F.hll_sketch_estimate("customers").cast("double")
        .alias("customers"))


def reach_by_period(days: DataFrame) -> DataFrame:
    """Orders and estimated customers per restaurant and calendar month, quarter and year.

    Days are merged into months once; quarters and years are merged from these.
    """
    months = _merged(days.withColumn("month", F.to_date(F.trunc("order_date", "month"))),
                     "restaurant_id", "month")
    starts = F.explode(F.array(*[F.struct(
        F.lit(x).alias("period"), F.to_date(F.date_trunc(x, "month")).alias("start_date"))
        for x in PERIODS]))
    return (_merged(months.withColumn("_in", starts).select("*", "_in.*"),
                    "restaurant_id", "period", "start_date")
            .select("restaurant_id", "period", "start_date", "orders",
                    F.hll_sketch_estimate("customers").cast("double").alias("customers")))
