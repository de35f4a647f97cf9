"""Dish catalogue lookups behind recommendations: prices, search, diet, mood."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Moods and the dish categories that suit each, in display order.
MOODS: dict[str, tuple[str, ...]] = {
    "Comfort Food": ("South Indian", "North Indian", "Indian", "Biryani", "Curry", "Beverages",
                     "General"),
    "Light & Fresh": ("South Indian", "Juices", "Beverages", "Snacks", "Salad", "Desserts"),
    "Spicy Adventure": ("Biryani", "North Indian", "Arabian", "Chinese", "Punjabi", "Chettinad",
                        "Indian"),
    "Sweet Craving": ("Bakery", "Desserts", "Juices", "Beverages", "Sweets"),
    "Quick Bite": ("Fast Food", "Juices", "Snacks", "Chinese", "Beverages", "South Indian",
                   "Bakery"),
    "Celebrating": ("Biryani", "North Indian", "Arabian", "Bakery", "Desserts", "Chinese",
                    "Indian"),
}

# Display price by exact category: (price for Non-Veg dishes, price for any other flag).
CATEGORY_PRICES: dict[str, tuple[int, int]] = {
    "Biryani": (310, 190),
    "Curry": (260, 210),
    "Starter": (220, 160),
    "Bread": (45, 45),
    "Chinese": (180, 180),
    "South Indian": (85, 85),
    "Dessert": (75, 75),
}

# Fallback display price: base + (item_id x step mod spread).
FALLBACK_BASE, FALLBACK_STEP, FALLBACK_SPREAD = 90, 37, 160


def _category_price(category: Column, veg_flag: Column) -> Column:
    expr = None
    for name, (non_veg, other) in CATEGORY_PRICES.items():
        value = F.when(veg_flag == "Non-Veg", F.lit(non_veg)).otherwise(F.lit(other))
        expr = (F.when(category == name, value) if expr is None
                else expr.when(category == name, value))
    return expr


def resolve_item_prices(items: DataFrame, overrides: Mapping[str, float] | None = None
                        ) -> DataFrame:
    """Display price per dish: name override, else category rule, else an id-based
    fallback; ``catalog_price`` is the stored price."""
    fallback = F.lit(FALLBACK_BASE) + F.pmod(F.col("item_id") * FALLBACK_STEP,
                                             F.lit(FALLBACK_SPREAD))
    price = F.coalesce(_category_price(F.col("category"), F.col("veg_flag")), fallback)
    if overrides:
        table = F.create_map(*[x for name, value in overrides.items()
                               for x in (F.lit(name), F.lit(float(value)))])
        price = F.coalesce(F.try_element_at(table, F.col("item_name")), price)
    return items.select("item_id", "item_name", price.cast("double").alias("price"),
                        F.col("price").alias("catalog_price"))


def search_items(items: DataFrame, text: str | None = " Biryani ") -> DataFrame:
    """Dishes whose name or category contains ``text`` (trimmed, any case, literal)."""
    needle = (text or "").strip().lower()
    if not needle:
        return items
    hit = (F.coalesce(F.lower(F.col("item_name")).contains(needle), F.lit(False))
           | F.coalesce(F.lower(F.col("category")).contains(needle), F.lit(False)))
    return items.filter(hit)


def filter_diet(items: DataFrame, diet: str | None = "Veg") -> DataFrame:
    """Dishes whose veg flag equals ``diet`` exactly; '', None or 'all' keeps all."""
    if diet is None or diet == "" or diet == "all":
        return items
    return items.filter(F.col("veg_flag") == F.lit(diet))


def filter_mood(items: DataFrame, mood: str | None = "Sweet Craving") -> DataFrame:
    """Dishes in the mood's categories, or the input unchanged when none is
    (or the mood is unknown).

    Whether any dish matches is an EXISTS subquery evaluated once, not a
    join of every row against a one-row flag.
    """
    if mood not in MOODS:
        return items
    in_mood = F.col("category").isin(list(MOODS[mood]))
    any_match = items.filter(in_mood).select(F.lit(1)).exists()
    return items.filter(F.coalesce(in_mood, F.lit(False)) | ~any_match)


def mood_table() -> Column:
    """The moods as an array of (mood, categories) structs, in display order."""
    return F.array(*[F.struct(F.lit(name).alias("mood"),
                              F.array(*[F.lit(c) for c in cats]).alias("categories"))
                     for name, cats in MOODS.items()])


def moods_of(category: Column) -> Column:
    """Names of the moods whose category list holds ``category``; empty when none."""
    matching = F.filter(mood_table(), lambda m: F.coalesce(
        F.array_contains(m["categories"], category), F.lit(False)))
    return F.transform(matching, lambda m: m["mood"])


def tag_moods(items: DataFrame) -> DataFrame:
    """Every dish with the list of moods that suit its category."""
    return items.select("item_id", "item_name", "category",
                        moods_of(F.col("category")).alias("moods"))
