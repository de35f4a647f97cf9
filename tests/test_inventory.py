"""Smaller operators: raw readers, normalisation, keep-first, required fields, exports."""

import pytest
from pyspark.sql import functions as F

from tiffin.operators import analytics
from tiffin.sources import jdbc
from tiffin.sources.tables import read_star
from tests.helpers import table


def test_denormalize_inner_drops_unknown_keys(spark, sf001):
    star = read_star(spark, sf001)
    left = analytics.denormalize_orders(star.fact_orders, star.dim_customer, star.dim_restaurant)
    inner = analytics.denormalize_orders(star.fact_orders, star.dim_customer,
                                         star.dim_restaurant, how="inner")
    assert left.count() == star.fact_orders.count()
    assert inner.count() == left.filter(F.col("customer_name").isNotNull()
                                        & F.col("restaurant_name").isNotNull()).count()


def test_partitioned_database_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        jdbc.read_database(spark, "jdbc:none", "t", partition_column="id")


def test_combo_performance(spark):
    dishes = spark.createDataFrame(
        [(1, "c1", None), (2, "c1", "s1"), (3, "", "  "), (4, "c2", None), (5, " c1", "c1")],
        "item_id long, combo_group string, substitute_group string")
    orders = spark.createDataFrame([(10,), (11,)], "order_id long")
    lines = spark.createDataFrame(
        [(1, 10, 1, 2), (2, 10, 2, 1), (2, 10, 2, 1), (3, 11, 1, 1), (4, 11, 3, 5), (5, 99, 4, 1)],
        "order_item_id long, order_id long, item_id long, quantity int").selectExpr(
        "*", "CAST(10 AS DECIMAL(18,2)) AS unit_price",
        "CAST(10 * quantity AS DECIMAL(18,2)) AS line_total")
    found = analytics.combo_performance(lines, orders, dishes)
    assert found.columns == ["group_type", "group_name", "orders", "units", "revenue"]
    assert {(*tuple(r)[:4], str(r.revenue)) for r in found.collect()} == {
        ("combo", "c1", 2, 4, "40.00"), ("combo", "c2", 0, 0, "0.00"),
        ("combo", " c1", 0, 0, "0.00"), ("substitute", "s1", 1, 1, "10.00"),
        ("substitute", "c1", 0, 0, "0.00")}
