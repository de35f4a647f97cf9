"""Boundary cases of listing parsing, flags, slots and pricing."""

from decimal import Decimal

from pyspark.sql import functions as F

from tiffin.functions import calendar
from tests.helpers import  table


def test_time_slots(spark):
    texts = ["04:59", "05:00", "11:00", "16:00", "21:00", "25:00", "noon", None, "", "7:05:00",
             " 9 :30", "1.5:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(calendar.slot_of_clock_text(F.col("t")).alias("s")).collect()]
    assert got == ["Night", "Morning", "Afternoon", "Evening", "Night", "Night", "Evening",
                   "Evening", "Evening", "Morning", "Morning", "Evening"]
