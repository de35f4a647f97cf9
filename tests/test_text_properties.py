"""Property tests: the column parsers agree with a plain reading of their rules."""

import string
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tiffin.functions import text
from tiffin.operators import order_log

PIECES = st.sampled_from(["1", "2.5", "0", "12", ",", "+", "K", " ratings", " ", "x", ".", "-",
                          "Too Few", "1,200", "NEW", "--"])
TEXTS = st.one_of(st.none(), st.lists(PIECES, max_size=5).map("".join))


INT_MAX = 2**31 - 1


def fits_int(value: int) -> bool:
    return -INT_MAX - 1 <= value <= INT_MAX


def rating_count_rule(s):
    """The rating-count rule, for a 32-bit INT column."""
    if s is None:
        return 500
    t = s.replace("+", "").replace(",", "").replace(" ratings", "").strip(" ")
    if "K" in t:
        rest = t.replace("K", "").strip(" ")
        try:
            value = int(Decimal(rest) * 1000) if rest and all(
                c in string.digits + ".-" for c in rest) else None
        except InvalidOperation:
            value = None
        return value if value is not None and fits_int(value) else 1000
    body = t[1:] if t.startswith("-") else t
    if body.isdigit() and body.isascii() and fits_int(int(t)):
        return int(t)
    return 500


def rating_rule(s):
    if s is None:
        return 4.2
    t = s.replace(".", "", 1)
    if t and t.isascii() and t.isdigit() and float(s) > 0:
        return float(s)
    return 4.2


def cost_rule(s):
    ok = s is not None and s.isascii() and s.isdigit() and fits_int(int(s))
    return int(s) if ok else 350


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_listing_parsers(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(text.parse_rating_count(F.col("s")).alias("c"),
                    text.parse_rating(F.col("s")).alias("r"),
                    text.parse_cost(F.col("s")).alias("k")).collect()
    for v, row in zip(values, got):
        assert row.c == rating_count_rule(v), v
        assert row.r == rating_rule(v), v
        assert row.k == cost_rule(v), v


DISH = st.sampled_from(["Idli", "masala dosa", "  Vada ", '"Tea"', "", " ", '""', "A,B"])


@settings(max_examples=25, deadline=None)
@given(st.lists(DISH, min_size=0, max_size=6))
def test_explode_pieces_rule(spark, parts):
    raw = ",".join(parts)
    df = spark.createDataFrame([("O1", "n", "2025-01-01", raw, "1")],
                               "order_id string, customer_name string, order_timestamp string, "
                               "items_array_str string, order_amount string")
    got = [(r.item_sequence, r.raw_dish_name) for r in
           order_log.explode_item_list(df).orderBy("item_sequence").collect()]
    kept = [p for p in raw.split(",") if p.replace(" ", "").replace('"', "") != ""]
    assert got == list(enumerate(kept, start=1))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789:+- ", max_size=14)),
                min_size=1, max_size=40))
def test_clock_slot_rule(spark, values):
    from tiffin.functions import calendar

    def rule(t):
        if t is None:
            return "Evening"
        head = t.split(":")[0].replace(" ", "")
        body = head[1:] if head[:1] in "+-" else head
        if not (body.isdigit() and body.isascii()):
            return "Evening"
        hour = int(head)
        return ("Morning" if 5 <= hour < 11 else "Afternoon" if 11 <= hour < 16
                else "Evening" if 16 <= hour < 21 else "Night")

    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.s for r in df.select(calendar.slot_of_clock_text(F.col("t")).alias("s")).collect()]
    assert got == [rule(v) for v in values]
