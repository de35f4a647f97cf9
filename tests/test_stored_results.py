"""Suggestions from stored rules, reach from daily figures, price periods and the forecast."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from tests.helpers import d
from tiffin.operators import baskets, forecast, prices, reach
from tiffin.plans import jobs, refresh, suggest
from tiffin.sources.tables import read_star, read_table


def test_suggestions_by_hand(spark):
    rules = spark.createDataFrame(
        [("a", "b", 0.5, 2.0), ("a", "c", 0.4, 3.0), ("d", "c", 0.9, 3.0), ("a", "e", 0.1, 2.0),
         ("a", "f", 0.1, 1.5), ("b", "a", 0.5, 2.0)],
        "antecedent string, consequent string, confidence double, lift double")
    carts = spark.createDataFrame([(1, ["a"]), (2, ["a", "b"]), (3, ["a", "d"]), (4, ["x"])],
                                  "order_id long, items array<string>")
    found = sorted(tuple(r)[:4] for r in suggest.checkout_suggestions(carts, rules).collect())
    assert found == [(1, 1, "c", "a"), (1, 2, "b", "a"), (1, 3, "e", "a"), (2, 1, "c", "a"),
                     (2, 2, "e", "a"), (2, 3, "f", "a"), (3, 1, "c", "a"), (3, 2, "b", "a"),
                     (3, 3, "e", "a")]


def test_further_carts_use_the_stored_rules(spark, sf001, scratch, monkeypatch):
    first = jobs.checkout_suggestions(spark, sf001, f"{scratch}/rules").collect()
    assert suggest.stored_pair_rules(spark, f"{scratch}/rules").where("updated_at IS NULL").count() == 0
    monkeypatch.setattr(baskets, "pair_rules", None)
    again = jobs.checkout_suggestions(spark, sf001, f"{scratch}/rules").collect()
    assert first and sorted(first) == sorted(again)


def test_recommendations_use_refreshed_rules(spark, sf001, scratch, monkeypatch):
    mined = jobs.recommend(spark, sf001).collect()
    refresh.refresh_analytics(read_star(spark, sf001), f"{scratch}/results")
    monkeypatch.setattr(baskets, "mine_rules", None)
    stored = jobs.recommend(spark, sf001, results=f"{scratch}/results").collect()
    assert stored == mined and any(r.pairs_well_with for r in stored)


def test_prices_on_any_day(spark):
    history = spark.createDataFrame(
        [(1, 7, d("2025-01-01"), d("2025-01-09"), 10), (1, 7, d("2025-01-10"), None, 12)],
        "restaurant_id long, item_id long, valid_from date, valid_to date, price int")
    days = ["2024-12-31", "2025-01-01", "2025-01-09", "2025-01-10", "2026-01-01"]
    wanted = spark.createDataFrame([(1, 7, d(x)) for x in days],
                                   "restaurant_id long, item_id long, date date")
    found = prices.prices_on(history, wanted).orderBy("date").collect()
    assert [r.price for r in found] == [None, 10, 10, 12, 12]


def test_reach_is_close_and_grows_by_days(spark, sf001, scratch):
    orders = read_table(spark, sf001, "fact_orders")
    target = f"{scratch}/reach"
    reach.add_days(orders.where("order_date < '2025-03-01'"), target)
    days = reach.add_days(orders, target)
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in orders.select("restaurant_id", "order_date", "customer_id").collect():
        day = r.order_date
        for period, month in (("month", day.month), ("quarter", (day.month - 1) // 3 * 3 + 1),
                              ("year", 1)):
            key = (r.restaurant_id, period, dt.date(day.year, month, 1))
            exact[key].add(r.customer_id)
            counts[key] += 1
    found = {tuple(r)[:3]: r for r in reach.reach_by_period(days).collect()}
    assert found.keys() == exact.keys()
    for key, row in found.items():
        assert row.orders == counts[key]
        assert abs(row.customers - len(exact[key])) <= 0.03 * len(exact[key])
    first, last = dt.date(2025, 2, 10), dt.date(2025, 3, 20)
    some = orders.where(F.col("order_date").between(first, last)).groupBy("restaurant_id").agg(
        F.countDistinct("customer_id").alias("n")).collect()
    near = {r.restaurant_id: r.customers for r in reach.reach_between(days, first, last).collect()}
    assert near.keys() == {r.restaurant_id for r in some}
    assert all(abs(near[r.restaurant_id] - r.n) <= 0.03 * r.n for r in some)


def test_forecast_beats_the_plain_rate_and_ignores_what_follows(spark):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    names = ("fact_order_items", "fact_orders", "dim_food_item", "dim_restaurant", "seasons")
    items, orders, *rest = (read_table(spark, folder, x) for x in names)
    found = forecast.fasting_stock_forecast(items, orders, *rest).collect()
    sold = {(r[0], r[1]): r[2] for r in items.dropDuplicates().join(
        orders.where("order_date BETWEEN '2024-01-01' AND '2025-09-16'"), "order_id").join(
        rest[0], "item_id").groupBy("restaurant_id", F.expr("IF(veg_flag = 'Veg', 'Veg', 'Non-Veg')"))
        .agg(F.sum("quantity")).collect()}
    plain = sum((sold.get((r[0], r.diet), 0) / 625 * 31 - r.actual_units) ** 2 for r in found)
    assert sum((r.forecast_units - r.actual_units) ** 2 for r in found) <= 0.6 * plain
    assert len(found) == 2 * rest[1].count() and all(r.forecast_units >= 0 for r in found)
    later = forecast.fasting_stock_forecast(
        items, orders.where("order_date < '2025-09-17' OR order_id % 2 = 0"), *rest).collect()
    assert {tuple(r)[:3] for r in later} == {tuple(r)[:3] for r in found}


def test_forecast_without_orders(spark, sf001):
    items, orders, *rest = (read_table(spark, sf001, x) for x in (
        "fact_order_items", "fact_orders", "dim_food_item", "dim_restaurant", "seasons"))
    found = forecast.fasting_stock_forecast(items.limit(0), orders, *rest).collect()
    assert found and all(r.forecast_units == 0 and r.actual_units == 0 for r in found)
