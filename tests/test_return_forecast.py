"""Chance that customers order again: better than a constant, blind to later orders."""

import datetime as dt

from pyspark.sql import functions as F

from tiffin.operators.forecast import customer_return_forecast
from tiffin.sources.tables import read_table


def test_forecast_beats_a_constant_and_ignores_later_orders(spark, sf001):
    orders = read_table(spark, sf001, "fact_orders")
    found = customer_return_forecast(orders).cache()
    chance = found.agg(F.avg("returned")).first()[0]
    error = found.agg(F.avg((F.col("return_probability") - F.col("returned")) ** 2)).first()[0]
    assert found.count() >= 1000 and error <= 0.85 * chance * (1 - chance)
    earlier = customer_return_forecast(orders.where("order_date < '2025-10-01'"))
    assert earlier.agg(F.max("returned")).first()[0] == 0
    assert ({(r[0], r[1]) for r in earlier.collect()} == {(r[0], r[1]) for r in found.collect()})


def test_few_orders(spark):
    schema = "customer_id long, order_date date"
    # Made-up orders: nobody has more orders than anybody else.
    alike = spark.createDataFrame([(1, dt.date(2025, 9, 1)), (2, dt.date(2025, 9, 21)),
                                   (2, dt.date(2025, 10, 30)), (3, dt.date(2025, 10, 2)),
                                   (None, dt.date(2025, 9, 1))], schema)
    rows = {r.customer_id: r for r in customer_return_forecast(alike).collect()}
    assert {k: r.returned for k, r in rows.items()} == {1: 0, 2: 1}
    # One order in 30 days each, so the chance of another within 30 is 1 - 1/e.
    assert all(abs(r.return_probability - 0.632) < 0.001 for r in rows.values())
    assert customer_return_forecast(spark.createDataFrame([], schema)).count() == 0
