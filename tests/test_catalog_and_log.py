"""Catalogue lookups, recommendations and the text order log."""

import datetime as dt
from decimal import Decimal

from tiffin.operators import catalog, order_log, ranking
from tests.helpers import SEASONS_2025, table

ITEMS = [
    (1, "Chicken Biryani", "Biryani", "Non-Veg", Decimal("250.00"), None, None),
    (2, "Egg Biryani", "Biryani", "Egg", Decimal("200.00"), None, None),
    (5, "Gulab Jamun", "Desserts", "Veg", Decimal("60.00"), None, None),
    (6, "Paneer Butter Masala", "Curry", "Veg", Decimal("220.00"), None, None),
    (7, "100% Juice_Mix", "Juices", "Veg", Decimal("90.00"), None, None),
    (8, "Plain Naan", None, "Veg", Decimal("30.00"), None, None),
]


def test_resolve_prices(spark):
    items = table(spark, "dim_food_item", ITEMS)
    got = {r.item_id: r.price for r in catalog.resolve_item_prices(items).collect()}
    assert got[1] == 310.0 and got[2] == 190.0 and got[5] == 115.0 and got[6] == 210.0
    over = {r.item_id: r.price for r in
            catalog.resolve_item_prices(items, {"Gulab Jamun": 55}).collect()}
    assert over[5] == 55.0 and over[1] == 310.0


def test_search_is_literal_and_case_free(spark):
    items = table(spark, "dim_food_item", ITEMS)
    assert {r.item_id for r in catalog.search_items(items, "  BIRYANI ").collect()} == {1, 2}
    assert {r.item_id for r in catalog.search_items(items, "100%").collect()} == {7}
    # As wildcards these would match "100% Juice_Mix"; as literal text they do not.
    assert catalog.search_items(items, "0%j").count() == 0
    assert catalog.search_items(items, "_uice").count() == 0
    assert catalog.search_items(items, "   ").count() == len(ITEMS)
    assert catalog.search_items(items, None).count() == len(ITEMS)


def test_diet_and_mood_fallback(spark):
    items = table(spark, "dim_food_item", ITEMS)
    assert catalog.filter_diet(items, "veg").count() == 0
    assert catalog.filter_diet(items, "all").count() == len(ITEMS)
    veg = catalog.filter_diet(items, "Veg")
    assert {r.item_id for r in catalog.filter_mood(veg, "Sweet Craving").collect()} == {5, 7}
    # Nothing in the mood's categories: the input comes back unchanged.
    egg = catalog.filter_diet(items, "Egg")
    assert {r.item_id for r in catalog.filter_mood(egg, "Sweet Craving").collect()} == {2}
    assert catalog.filter_mood(veg, "Happy").count() == veg.count()
    assert catalog.filter_mood(veg, None).count() == veg.count()


def test_mood_tags_in_order(spark):
    items = table(spark, "dim_food_item", ITEMS)
    got = {r.item_id: r.moods for r in catalog.tag_moods(items).collect()}
    assert got[1] == ["Comfort Food", "Spicy Adventure", "Celebrating"]
    assert got[5] == ["Light & Fresh", "Sweet Craving", "Celebrating"]
    assert got[8] == []


def test_paging(spark):
    items = table(spark, "dim_food_item", ITEMS)
    assert [r.item_id for r in ranking.page_items(items, 2, 2).collect()] == [5, 6]
    assert ranking.page_items(items, 0, 0).count() == len(ITEMS)
    assert [r.item_id for r in ranking.page_items(items, 4, None).collect()] == [7, 8]


# Made-up order-log rows for the tests.
LOG = [
    ("ORD1", " Asha ", "2025-08-04 19:15", 'A, b ,C', "Rs. 450"),
    ("ORD2", "Ravi", "04/08/2025 07:05", '"paneer btr masala",', "1,250.00"),
    ("ORD3", "Ravi", "2025-04-01", 'gulab jamun', "99.5"),
    ("ORD4", None, "N/A", "x", "10"),
    (None, "Zed", "2025-01-01 10:00:00", "x", "10"),
    ("ORD5", "Zed", "2025-01-01T10:00:00", ", ,", "10"),
    ("ORD6", "Zed", "2025-01-01 10:00:00", "x", "-"),
    ("ORD1", " Asha ", "2025-08-04 19:15", 'A, b ,C', "Rs. 450"),
]


def test_explode_numbering(spark):
    log = table(spark, "order_log", LOG)
    got = [(r.item_sequence, r.raw_dish_name) for r in
           order_log.explode_item_list(log.filter("order_id = 'ORD1'")).collect()]
    assert sorted(got) == [(1, "A"), (1, "A"), (2, " b "), (2, " b "), (3, "C"), (3, "C")]
    assert order_log.explode_item_list(log.filter("order_id = 'ORD5'")).count() == 0


def test_validation_reasons_and_types(spark):
    log = table(spark, "order_log", LOG)
    valid, quarantine = order_log.filter_valid_log_rows(log)
    reasons = {r.order_id: r.reason for r in quarantine.collect()}
    assert reasons == {"ORD4": "unreadable_timestamp", None: "missing_order_id",
                       "ORD5": "no_dishes", "ORD6": "unreadable_amount"}
    rows = {r.order_id: r for r in valid.collect()}
    assert rows["ORD1"].customer_name == "Asha"
    assert rows["ORD1"].order_amount == Decimal("450.00")
    assert rows["ORD2"].order_amount == Decimal("1250.00")
    assert rows["ORD2"].order_ts == dt.datetime(2025, 8, 4, 7, 5)
    assert rows["ORD3"].order_ts == dt.datetime(2025, 4, 1, 0, 0)
    assert valid.count() == 4 and order_log.dedupe_order_log(log).count() == 7


def test_time_parts_example(spark):
    log = table(spark, "order_log", LOG)
    got = {r.order_id: r for r in order_log.extract_time_parts(log).collect()}
    r = got["ORD1"]
    assert (r.weekday, r.month_name, r.hour, r.meal_slot, r.year) == (
        "Monday", "August", 19, "Evening", 2025)
    assert got["ORD3"].meal_slot == "Night" and got["ORD3"].hour == 0


def test_sanitize_and_fasting_tags(spark):
    log = table(spark, "order_log", LOG)
    aliases = table(spark, "dish_aliases", [("paneer btr masala", "Paneer Butter Masala")])
    items = table(spark, "dim_food_item", ITEMS)
    seasons = table(spark, "seasons", SEASONS_2025)
    clean = order_log.sanitize_item_names(order_log.explode_item_list(log), aliases, items)
    got = {(r.order_id, r.item_sequence): r for r in clean.collect()}
    assert got[("ORD2", 1)].clean_dish_name == "Paneer Butter Masala"
    assert got[("ORD2", 1)].veg_flag == "Veg" and got[("ORD2", 1)].matched
    assert got[("ORD3", 1)].clean_dish_name == "Gulab Jamun" and got[("ORD3", 1)].matched
    assert got[("ORD1", 2)].clean_dish_name == "B" and not got[("ORD1", 2)].matched
    valid, _ = order_log.filter_valid_log_rows(log)
    tagged = {(r.order_id, r.item_sequence): r for r in
              order_log.tag_fasting_eligibility(valid, aliases, items, seasons).collect()}
    assert tagged[("ORD3", 1)].veg_season_tag == "Chaitra Navratri"
    assert tagged[("ORD3", 1)].is_fasting_eligible and tagged[("ORD3", 1)].is_veg_order == 1
    assert tagged[("ORD2", 1)].veg_season_tag == "Shravan"
    assert tagged[("ORD1", 1)].is_veg_order == 0 and not tagged[("ORD1", 1)].is_fasting_eligible


def test_log_amount_check_statuses(spark):
    # Made-up log rows: exact amount, above, below, and one unknown dish.
    log = table(spark, "order_log", [
        ("A1", "x", "2025-01-01 10:00", "Gulab Jamun, Plain Naan", "90.00"),
        ("A2", "x", "2025-01-01 10:00", "gulab jamun", "70"),
        ("A3", "x", "2025-01-01 10:00", "Gulab Jamun", "Rs. 50"),
        ("A4", "x", "2025-01-01 10:00", "Mystery Dish, Gulab Jamun", "100"),
        ("A4", "x", "2025-01-01 10:00", "Mystery Dish, Gulab Jamun", "100"),
    ])
    aliases = table(spark, "dish_aliases", [])
    items = table(spark, "dim_food_item", ITEMS)
    got = {r.order_id: (r.dishes, r.priced_dishes, str(r.catalog_total), str(r.difference),
                        r.status)
           for r in order_log.log_amount_check(log, aliases, items).collect()}
    assert got == {"A1": (2, 2, "90.00", "0.00", "equal"),
                   "A2": (1, 1, "60.00", "10.00", "above"),
                   "A3": (1, 1, "60.00", "-10.00", "below"),
                   "A4": (2, 1, "60.00", "40.00", "unpriced_dish")}
