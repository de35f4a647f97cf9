"""Per-restaurant figures, defaults and whole-platform invariants."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tiffin.operators import analytics, lines, restaurants
from tiffin.plans import dashboard, jobs
from tiffin.sources.tables import read_star
from tests.helpers import table

REST = [(1, "Busy", "K (A)", "Curry", None, 10, 100, "offer"),
        (2, "Quiet", "K (B)", "Bakery", 4.5, 10, 100, None)]


def _order(oid, rid, slot, date, veg=1, cid=1):
    return (oid, cid, rid, date, slot, "Regular", veg, 1, Decimal("10.00"), Decimal("0.00"),
            Decimal("0.00"), Decimal("30.00"), Decimal("40.00"), 30.0, None)


def test_restaurant_without_orders_gets_defaults(spark):
    dims = table(spark, "dim_restaurant", REST)
    orders = table(spark, "fact_orders", [
        _order(1, 1, "Morning", dt.date(2024, 1, 1)),
        _order(2, 1, "Late Night", dt.date(2023, 12, 1)),
        _order(3, 1, None, dt.date(2025, 1, 6), veg=0, cid=2),
        _order(4, 1, "Morning", dt.date(2024, 1, 2))])
    empty_lines = spark.createDataFrame([], "restaurant_id long, veg_flag string, quantity int")
    kpis = {r.restaurant_id: r for r in
            restaurants.restaurant_kpis(orders, empty_lines, dims).collect()}
    q = kpis[2]
    assert (q.total_orders, q.avg_items_per_order, q.avg_rating_given, q.avg_delivery_time,
            q.repeat_customers, q.returning_customers, q.veg_order_pct, q.veg_orders_share) == (
        0, 0.0, 0.0, 0.0, 0, 0, 100.0, 0.0)
    b = kpis[1]
    assert (b.total_orders, b.repeat_customers, b.returning_customers, b.veg_orders_share) == (
        4, 2, 1, 75.0)
    slots = {(r.restaurant_id, r.time_slot): r.orders for r in
             restaurants.demand_by_time_slot(orders, dims).collect()}
    assert len(slots) == 8 and slots[(1, "Morning")] == 2 and slots[(2, "Night")] == 0
    days = {(r.restaurant_id, r.weekday): r.orders for r in
            restaurants.demand_by_weekday(orders, dims).collect()}
    # The 2023 order is outside the calendar and not counted.
    assert len(days) == 14 and sum(days.values()) == 3 and days[(1, "Monday")] == 2


def test_dashboard_row_for_restaurant_without_orders(spark, sf001):
    star = read_star(spark, sf001)
    dash = dashboard.restaurant_dashboard(star)
    quiet_ids = [r.restaurant_id for r in star.dim_restaurant.join(
        star.fact_orders, "restaurant_id", "left_anti").collect()]
    assert dash.count() == star.dim_restaurant.count()
    if quiet_ids:
        row = dash.filter(F.col("restaurant_id") == quiet_ids[0]).collect()[0]
        assert row.kpis.total_orders == 0 and row.kpis.veg_order_pct == 100.0
        assert row.monthly == [] and row.top_items == [] and len(row.by_weekday) == 7
    busiest = dash.orderBy(F.desc("kpis.total_orders")).first()
    assert set(busiest.by_slot) == {"Morning", "Afternoon", "Evening", "Night"}
    assert len(busiest.top_items) == 8


def test_breakdowns_add_up(spark, sf001):
    orders = read_star(spark, sf001).fact_orders
    total = orders.count()
    for df, col in ((analytics.monthly_veg_trend(orders), "total_orders"),
                    (analytics.season_veg_trend(orders), "total_orders"),
                    (analytics.discount_impact(orders), "orders"),
                    (analytics.orders_by_time_slot(orders), "orders")):
        assert df.agg(F.sum(col)).first()[0] == total


def test_results_do_not_depend_on_partitioning(spark, sf001):
    a = jobs.top_items_by_month(spark, sf001).collect()
    star = read_star(spark, sf001)
    shuffled = lines.enrich_lines(star.fact_order_items.repartition(13),
                                  star.fact_orders.repartition(3), star.dim_food_item)
    from tiffin.operators import ranking
    b = ranking.top_items_by_month(shuffled).collect()
    assert sorted(a) == sorted(b)
