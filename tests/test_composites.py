"""Composite records agree with the queries they are assembled from."""

import itertools
import json
from fractions import Fraction

from tiffin.operators import catalog
from tiffin.plans import jobs, recommend
from tiffin.sources.tables import read_star


def test_dashboard_parts_match_component_queries(spark, sf001):
    dash = {r.restaurant_id: r for r in jobs.restaurant_dashboard(spark, sf001).collect()}
    kpis = {r.restaurant_id: r for r in jobs.restaurant_kpis(spark, sf001).collect()}
    for rid, row in dash.items():
        want = kpis[rid].asDict()
        want.pop("restaurant_id")
        assert row.kpis.asDict() == want
    slots = {}
    for r in jobs.demand_by_time_slot(spark, sf001).collect():
        slots.setdefault(r.restaurant_id, {})[r.time_slot] = r.orders
    days = {}
    for r in jobs.demand_by_weekday(spark, sf001).collect():
        days.setdefault(r.restaurant_id, {})[r.weekday] = r.orders
    top = {}
    for r in jobs.restaurant_top_items(spark, sf001).orderBy("restaurant_id", "rank").collect():
        top.setdefault(r.restaurant_id, []).append((r.item_name, r.units))
    monthly = {}
    for r in jobs.monthly_orders(spark, sf001).orderBy("restaurant_id", "month_year").collect():
        monthly.setdefault(r.restaurant_id, []).append((r.month_year, r.orders))
    split = {}
    for r in jobs.monthly_veg_split(spark, sf001).orderBy(
            "restaurant_id", "month_year", "veg_flag").collect():
        split.setdefault(r.restaurant_id, []).append((r.month_year, r.veg_flag, r.units))
    for rid, row in dash.items():
        assert row.by_slot == slots[rid] and row.by_weekday == days[rid]
        assert [(x.item_name, x.units) for x in row.top_items] == top.get(rid, [])
        assert [(x.month_year, x.orders) for x in row.monthly] == monthly.get(rid, [])
        assert [(x.month_year, x.veg_flag, x.units) for x in row.monthly_veg] == split.get(rid, [])
        tags = [x.veg_season_tag for x in row.season_veg]
        assert tags == sorted([t for t in tags if t is not None]) + [t for t in tags if t is None]


def test_recommend_parts_match_component_queries(spark, sf001):
    star = read_star(spark, sf001)
    pairings = recommend.default_pairings(star)
    rec = recommend.recommend(star, pairings).collect()
    assert 0 < len(rec) <= 50 and [r.item_id for r in rec] == sorted(r.item_id for r in rec)
    prices = {r.item_id: (r.price, r.catalog_price) for r in
              catalog.resolve_item_prices(star.dim_food_item).collect()}
    moods = {r.item_id: r.moods for r in catalog.tag_moods(star.dim_food_item).collect()}
    served = {}
    for r in jobs.serving_restaurants(spark, sf001).orderBy("item_id", "rank").collect():
        served.setdefault(r.item_id, []).append(r.restaurant_id)
    pairs = {r.dish: (r.pairs_well_with, r.pairing_confidence) for r in pairings.collect()}
    for r in rec:
        assert r.veg_flag == "Veg" and "Comfort Food" in r.moods
        assert (r.price, r.catalog_price) == prices[r.item_id]
        assert r.moods == moods[r.item_id]
        assert [x.restaurant_id for x in r.restaurants] == served.get(r.item_id, [])
        assert (r.pairs_well_with, r.pairing_confidence) == pairs.get(r.item_name, (None, None))


def test_mining_summary_parts(spark, sf001):
    row = jobs.mining_summary(spark, sf001).first()
    rules = jobs.top_rules(spark, sf001).orderBy("rank").limit(15).collect()
    assert [tuple(x) for x in row.top_rules] == [tuple(x) for x in rules]
    assert [x.has_discount for x in row.discount_impact] == [False, True]
    trend = {r.veg_season_tag: tuple(r) for r in jobs.season_veg_trend(spark, sf001).collect()}
    assert {x.veg_season_tag: tuple(x) for x in row.season_trend} == trend
    labels = [x.segment for x in row.segments]
    order = ["Loyal High-Spenders", "Steady Regulars", "New / Occasional", "At Risk / Churning"]
    assert labels == [s for s in order if s in labels]


def test_bundle_sections_match_queries(spark, sf001):
    doc = json.loads(jobs.dashboard_bundle(spark, sf001).first().bundle)
    assert set(doc) == {"kpis", "monthly_veg_trend", "season_veg_trend", "diet_season_trend",
                        "discount_impact", "revenue_by_cuisine", "revenue_by_city",
                        "orders_by_time_slot", "top_items", "top_veg_season_items",
                        "market_basket_rules", "top_items_by_month", "top_items_by_weekday",
                        "segment_summary"}
    kpi = jobs.platform_kpis(spark, sf001).first().asDict()
    assert doc["kpis"]["total_orders"] == kpi["total_orders"]
    assert abs(doc["kpis"]["total_revenue"] - float(kpi["total_revenue"])) < 1e-6
    slots = {r.time_slot: r.orders for r in jobs.orders_by_time_slot(spark, sf001).collect()}
    assert {x["time_slot"]: x["orders"] for x in doc["orders_by_time_slot"]} == slots
    assert len(doc["market_basket_rules"]) == jobs.top_rules(spark, sf001).count()
    months = {(r.month_name, r.rank): r.item_name for r in
              jobs.top_items_by_month(spark, sf001).collect()}
    leaders = {(x["month_name"], x["rank"]): x["item_name"] for x in doc["top_items_by_month"]}
    assert leaders == months


def test_frequent_itemsets_match_brute_force_on_tables(spark, sf001):
    all_baskets = [set(r.items) for r in jobs._all_dish_baskets(spark, sf001).collect()]
    counts = {}
    for b in all_baskets:
        for k in range(1, len(b) + 1):
            for sub in itertools.combinations(sorted(b), k):
                counts[sub] = counts.get(sub, 0) + 1
    want = {k: v for k, v in counts.items() if Fraction(v, len(all_baskets)) >= Fraction(1, 100)}
    got = {tuple(r.items): r.basket_count for r in jobs.frequent_itemsets(spark, sf001).collect()}
    assert got == want
