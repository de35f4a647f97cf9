"""Dish recommendations by search text, diet and mood.

The dish page is chosen first (search, diet, mood, then paging in item_id
order); only its dishes are then looked up among the order lines, through a
semi join against the page's ids (at most ``limit`` rows, so broadcasting
them is bounded). The best pairing comes from the association rules mined
over all baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators import baskets, catalog, lines, ranking, restaurants
from tiffin.sources import schemas
from tiffin.sources.store import TableStore
from tiffin.sources.tables import Star

RESTAURANT_FIELDS = ("restaurant_id", "restaurant_name", "city", "avg_rating", "current_offer")


def recommend(star: Star, pairings: DataFrame, search: str | None = None,
              diet: str | None = "Veg", mood: str | None = "Comfort Food", offset: int = 0,
              limit: int | None = 50, serving_k: int = 4) -> DataFrame:
    """One row per recommended dish with display price, moods, top serving
    restaurants (empty when none) and best pairing (null when none).

    ``pairings`` is the output of ``baskets.best_pairings``.
    """
    dishes = catalog.filter_mood(catalog.filter_diet(
        catalog.search_items(star.dim_food_item, search), diet), mood)
    page = ranking.page_items(dishes, offset, limit)
    page_ids = page.select("item_id")
    served_lines = lines.star_lines(star.fact_order_items.join(page_ids, "item_id", "left_semi"),
                                    star.fact_orders, None, ("restaurant_id",))
    served = restaurants.serving_restaurants(served_lines, star.dim_restaurant, serving_k)
    per_dish = served.groupBy("item_id").agg(F.array_sort(F.collect_list(
        F.struct("rank", *RESTAURANT_FIELDS))).alias("_ranked"))
    prices = catalog.resolve_item_prices(page).select("item_id", "price", "catalog_price")
    pair = pairings.select(F.col("dish").alias("item_name"), "pairs_well_with",
                           "pairing_confidence")
    return (page.select("item_id", "item_name", "category", "veg_flag")
            .join(prices, "item_id")
            .join(per_dish, "item_id", "left")
            .join(pair, "item_name", "left")
            .select("item_id", "item_name", "category", "veg_flag", "price", "catalog_price",
                    catalog.moods_of(F.col("category")).alias("moods"),
                    F.coalesce(F.transform("_ranked", lambda r: F.struct(
                        *[r[f].alias(f) for f in RESTAURANT_FIELDS])),
                        F.array().cast("array<struct<restaurant_id:bigint,"
                                       "restaurant_name:string,city:string,"
                                       "avg_rating:double,current_offer:string>>"))
                    .alias("restaurants"),
                    "pairs_well_with", "pairing_confidence")
            .orderBy("item_id"))


def default_pairings(star: Star) -> DataFrame:
    """Best pairings from association rules over every basket at default thresholds."""
    all_baskets = baskets.build_baskets(star.fact_order_items, star.dim_food_item, top_n=None)
    return baskets.best_pairings(baskets.mine_rules(all_baskets))


def stored_pairings(spark: SparkSession, target: str) -> DataFrame | None:
    """Best pairings from the rules stored at ``target``, or None when there are none."""
    rules = TableStore(spark, target).read("rules", schemas.RULES)
    return None if rules is None else baskets.best_pairings(rules)
