"""Boundary cases with hand-written expected values."""

import dataclasses
import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tiffin.functions import text
from tiffin.operators import baskets
from tiffin.sources import csv_io
from tiffin.sources.store import TableStore
from tiffin.sources.tables import read_raw_inputs


def test_thousands_are_exact_and_line_breaks_are_no_digits(spark):
    rows = [("32.3K+ ratings",), ("64.1K",), ("2.5K+ ratings",)]
    df = spark.createDataFrame(rows, "s string")
    assert [r[0] for r in df.select(text.parse_rating_count(F.col("s"))).collect()] == [
        32300, 64100, 2500]
    broken = spark.createDataFrame([("300\n",), ("300",)], "s string")
    assert [r[0] for r in broken.select(text.parse_cost(F.col("s"))).collect()] == [350, 300]


def test_exported_line_breaks_read_back(spark, scratch):
    names = ["two\nlines", "a\\nb", "\\", "c\r\nd", None, ""]
    rows = [(k, n) for k, n in enumerate(names)]
    full = spark.createDataFrame(rows, "customer_id long, customer_name string").selectExpr(
        "customer_id", "customer_name", "CAST(NULL AS INT) age", "CAST(NULL AS STRING) gender",
        "CAST(NULL AS STRING) city", "CAST(NULL AS STRING) diet_profile",
        "CAST(NULL AS DATE) signup_date")
    _, folder = csv_io.export_tables(spark, {"dim_customer": full}, scratch)
    back = csv_io.read_exported(spark, folder, "dim_customer").orderBy("customer_id").collect()
    assert [r.customer_name for r in back] == names


def test_commit_time_does_not_depend_on_the_machine_zone(spark, scratch, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Kolkata")
    time.tzset()
    try:
        before = dt.datetime.now(dt.timezone.utc).timestamp()
        TableStore(spark, f"{scratch}/s").publish({"t": spark.range(1)})
        commits = spark.read.json(f"{scratch}/s/commits/*")
        column = next(c for c in commits.columns if "at" in c and c != "path")
        written = commits.select(F.unix_timestamp(F.to_timestamp(column))).first()[0]
        assert abs(written - before) < 120
    finally:
        monkeypatch.delenv("TZ")
        time.tzset()


def test_large_order_gives_pairs_only(spark):
    rows = [(0, [f"d{k:02}" for k in range(40)])] + [(k, ["d00", "d01"]) for k in range(1, 10)]
    found = baskets.pair_rules(spark.createDataFrame(rows, "order_id long, items array<string>"),
                               min_support=0.1, min_confidence=0.0, min_lift=0.0)
    assert found.count() == 40 * 39
    best = found.where("antecedent = 'd00' AND consequent = 'd01'").first()
    assert (best.basket_count, best.support, best.confidence, best.lift) == (10, 1.0, 1.0, 1.0)


@pytest.fixture(scope="module")
def raw(spark):
    return read_raw_inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
