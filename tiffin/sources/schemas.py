"""Declared schemas of every table the jobs read or write.

Nothing is inferred: readers apply these DDL strings, and writers produce
exactly these columns and types. Money is DECIMAL(18,2) so that sums do not
depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw layer, as the loader receives it.
ORDER_LINES = (
    "order_id BIGINT, customer_id STRING, restaurant STRING, item STRING, cuisine STRING, "
    "price DECIMAL(18,2), quantity INT, veg_or_non_veg STRING, order_date DATE, "
    "order_time STRING, delivery_time_min DOUBLE, rating_given DOUBLE, src_order BIGINT"
)
LISTINGS = (
    "restaurant STRING, rating STRING, rating_count STRING, cost STRING, cuisine STRING, "
    "subcity STRING, src_order BIGINT"
)
PARTNERS = "position BIGINT, restaurant STRING"
OFFERS = "slot INT, offer_text STRING"
SEASONS = "priority INT, start_date DATE, end_date DATE, veg_season_tag STRING"
ORDER_LOG = (
    "order_id STRING, customer_name STRING, order_timestamp STRING, "
    "items_array_str STRING, order_amount STRING"
)
DISH_ALIASES = "alias STRING, item_name STRING"

# Warehouse star.
DIM_CUSTOMER = (
    "customer_id BIGINT, customer_name STRING, age INT, gender STRING, city STRING, "
    "diet_profile STRING, signup_date DATE"
)
DIM_RESTAURANT = (
    "restaurant_id BIGINT, restaurant_name STRING, city STRING, primary_cuisine STRING, "
    "avg_rating DOUBLE, total_ratings INT, cost_for_two INT, current_offer STRING"
)
DIM_FOOD_ITEM = (
    "item_id BIGINT, item_name STRING, category STRING, veg_flag STRING, "
    "price DECIMAL(18,2), combo_group STRING, substitute_group STRING"
)
DIM_TIME = (
    "date DATE, day_of_week STRING, is_weekend BOOLEAN, month INT, month_name STRING, "
    "year INT, veg_season_tag STRING"
)
FACT_ORDERS = (
    "order_id BIGINT, customer_id BIGINT, restaurant_id BIGINT, order_date DATE, "
    "order_time_slot STRING, veg_season_tag STRING, is_veg_order INT, item_count INT, "
    "gross_amount DECIMAL(18,2), discount_pct DECIMAL(5,2), discount_amount DECIMAL(18,2), "
    "delivery_fee DECIMAL(18,2), final_amount DECIMAL(18,2), delivery_time_min DOUBLE, "
    "rating_given DOUBLE"
)
FACT_ORDER_ITEMS = (
    "order_item_id BIGINT, order_id BIGINT, item_id BIGINT, quantity INT, "
    "unit_price DECIMAL(18,2), line_total DECIMAL(18,2)"
)

# Mined results kept between runs.
RULES = (
    "antecedents ARRAY<STRING>, consequents ARRAY<STRING>, basket_count BIGINT, "
    "support DOUBLE, confidence DOUBLE, lift DOUBLE, updated_at TIMESTAMP"
)
SEGMENTS = (
    "customer_id BIGINT, customer_name STRING, diet_profile STRING, city STRING, "
    "recency INT, frequency BIGINT, monetary DECIMAL(28,2), cluster INT, segment STRING, "
    "updated_at TIMESTAMP"
)

TABLES: dict[str, str] = {
    "order_lines": ORDER_LINES,
    "listings": LISTINGS,
    "partners": PARTNERS,
    "offers": OFFERS,
    "seasons": SEASONS,
    "order_log": ORDER_LOG,
    "dish_aliases": DISH_ALIASES,
    "dim_customer": DIM_CUSTOMER,
    "dim_restaurant": DIM_RESTAURANT,
    "dim_food_item": DIM_FOOD_ITEM,
    "dim_time": DIM_TIME,
    "fact_orders": FACT_ORDERS,
    "fact_order_items": FACT_ORDER_ITEMS,
    "rules": RULES,
    "segments": SEGMENTS,
}

# The five stored star tables that loads, reloads and exports move around,
# dimensions before facts.
STAR_TABLES = ("dim_customer", "dim_restaurant", "dim_food_item", "fact_orders",
               "fact_order_items")

# Primary key of each star table.
PRIMARY_KEYS = {
    "dim_customer": "customer_id",
    "dim_restaurant": "restaurant_id",
    "dim_food_item": "item_id",
    "dim_time": "date",
    "fact_orders": "order_id",
    "fact_order_items": "order_item_id",
}


def struct_of(name: str) -> StructType:
    """The StructType of a named table."""
    return StructType.fromDDL(TABLES[name])


def columns_of(name: str) -> list[str]:
    return [f.name for f in struct_of(name).fields]
