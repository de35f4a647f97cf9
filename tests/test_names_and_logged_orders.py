"""Misspelt restaurant names, and logged orders added to a star."""

import random

import pytest

from tests.helpers import  line, money, table
from tiffin.operators.name_matches import close_forms, correct_names, restaurant_name_matches
from tiffin.plans.logged_orders import load_logged_orders
from tiffin.sources.store import TableStore


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_close_pairs_match_brute_force(spark):
    draw = random.Random(3)
    known = list({"".join(draw.choices("ab c", k=draw.randint(0, 9))) for _ in range(120)})
    texts = list({"".join(draw.choices("abdc", k=draw.randint(0, 9))) for _ in range(120)})
    found = close_forms(spark.createDataFrame([(x,) for x in texts], "form string"),
                        spark.createDataFrame([(x,) for x in known], "known_form string"))
    assert sorted(map(tuple, found.collect())) == sorted(
        (x, y, edits(x, y)) for x in texts for y in known if edits(x, y) <= 2)


def test_names_are_matched_and_corrected(spark):
    partners = table(spark, "partners", [(4, "Spice Hut"), (9, "Curry House"), (11, "Bay A"),
                                         (12, "Bay B")])
    listings = spark.createDataFrame([("Tea Stall", 1)], "restaurant string, src_order long")
    # Made-up misspellings: one letter lost, case and blanks, two equally near names, none near.
    texts = ["Spice Hut", "Spce Hut", "  spice  HUT", "Tea Stal", "Bay C", "Somewhere Else"]
    lines = table(spark, "order_lines", [line(k, "C", x, "Dosa", src=k)
                                         for k, x in enumerate([*texts, "Spce Hut"])])
    matches = restaurant_name_matches(lines, partners, listings)
    assert {tuple(r) for r in matches.collect()} == {
        ("Spce Hut", "spice hut", 1, 4, 2), ("  spice  HUT", "spice hut", 0, 4, 1),
        ("Tea Stal", "tea stall", 1, None, 1), ("Bay C", None, None, None, 1),
        ("Somewhere Else", None, None, None, 1)}
    corrected = correct_names(lines, matches, partners)
    assert corrected.columns == lines.columns
    assert [r.restaurant for r in corrected.orderBy("src_order").collect()] == [
        "Spice Hut", "Spice Hut", "Spice Hut", "Tea Stal", "Bay C", "Somewhere Else", "Spice Hut"]


@pytest.fixture()
def dishes(spark):
    return table(spark, "dim_food_item", [
        (1, "Dosa", "South", "Veg", money("250.00"), None, None),
        (2, "Egg Roll", "Snacks", "Egg", money("200.00"), None, None)])
