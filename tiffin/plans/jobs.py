"""One entry point per named query: ``job(spark, folder) -> DataFrame``.

Each job reads the tables it needs from a data folder (one
``<table>.parquet`` per table) and runs the operators with their default
parameters. Jobs return a DataFrame and never bring data rows to the driver.
Mining jobs fit their models when called; jobs whose purpose includes an
output (a CSV or JSON file, a stored table) write it into a new folder under
the shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators import (analytics, baskets, catalog, cleaning, forecast, lines, menus,
                              order_log, prices, ranking, reach, restaurants, segments, warehouse)
from tiffin.plans import dashboard, etl, exports, loads, logged_orders, refresh, reports, suggest
from tiffin.plans import recommend as recommend_plan
from tiffin.session import checkpoint_dir
from tiffin.sources.tables import read_raw_inputs, read_star, read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _computed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The result kept in the shared checkpoint folder, for jobs that write and return it."""
    checkpoint_dir(spark)
    return df.checkpoint()


# ---------------------------------------------------------------- raw -> star

def partner_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines of partner restaurants, matched by exact name."""
    return cleaning.partner_lines(_t(spark, folder, "order_lines"), _t(spark, folder, "partners"))


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned listing per restaurant: rating, rating count, cost, main cuisine."""
    return cleaning.clean_listings(_t(spark, folder, "listings"))


def build_dim_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    """Restaurant dimension: one row per partner with listing attributes and an offer."""
    return warehouse.build_dim_restaurant(_t(spark, folder, "partners"),
                                          _t(spark, folder, "listings"),
                                          _t(spark, folder, "offers"))


def classify_diet_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Diet profile per source customer from the veg share of their lines."""
    return warehouse.classify_diet_profile(partner_lines(spark, folder))


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: dense ids in source-id order, pseudonymous names, diet."""
    return warehouse.build_dim_customer(partner_lines(spark, folder))


def build_dim_food_item(spark: SparkSession, folder: str) -> DataFrame:
    """Dish catalogue: one row per distinct dish text, ids in order of first line."""
    return warehouse.build_dim_food_item(partner_lines(spark, folder))


def build_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Daily 2024-2025 calendar with names, weekend flag and season tag."""
    return warehouse.build_dim_time(_t(spark, folder, "seasons"))


def build_fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line fact: one priced row per partner line, numbered by order and position."""
    plines = partner_lines(spark, folder)
    return warehouse.build_fact_order_items(plines, warehouse.build_dim_food_item(plines))


def build_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact: one priced row per partner order with slot, season and veg flag."""
    plines = partner_lines(spark, folder)
    return warehouse.build_fact_orders(plines, _t(spark, folder, "seasons"),
                                       warehouse.build_dim_customer(plines),
                                       _t(spark, folder, "partners"))


def validate_star(spark: SparkSession, folder: str) -> DataFrame:
    """Violating rows per primary-key, foreign-key and null-key constraint of the star."""
    return warehouse.validate_star({name: _t(spark, folder, name) for name in (
        "dim_customer", "dim_restaurant", "dim_food_item", "fact_orders", "fact_order_items")})


def tag_egg_dishes(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue with dishes named after an egg keyword re-flagged as Egg.

    The catalogue is stored, re-flagged and the stored table replaced by a
    new version; the stored result is returned.
    """
    target = _work_folder(spark, "tag_egg_dishes")
    loads.reload_star({"dim_food_item": _t(spark, folder, "dim_food_item")}, target)
    return loads.retag_stored_dishes(target, spark)


# ------------------------------------------------------------ platform figures

def platform_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline platform figures in one row."""
    return analytics.platform_kpis(_t(spark, folder, "fact_orders"),
                                   _t(spark, folder, "dim_customer"),
                                   _t(spark, folder, "dim_restaurant"))


def monthly_veg_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Vegetarian share of orders per month."""
    return analytics.monthly_veg_trend(_t(spark, folder, "fact_orders"))


def season_veg_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Vegetarian share of orders per fasting season tag."""
    return analytics.season_veg_trend(_t(spark, folder, "fact_orders"))


def diet_season_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Vegetarian share per diet profile, regular days against fasting seasons."""
    return analytics.diet_season_trend(_t(spark, folder, "fact_orders"),
                                       _t(spark, folder, "dim_customer"))


def discount_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with and without a discount compared."""
    return analytics.discount_impact(_t(spark, folder, "fact_orders"))


def revenue_by_cuisine(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per restaurant primary cuisine."""
    return analytics.revenue_by_cuisine(_t(spark, folder, "fact_orders"),
                                        _t(spark, folder, "dim_restaurant"))


def revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per customer city."""
    return analytics.revenue_by_city(_t(spark, folder, "fact_orders"),
                                     _t(spark, folder, "dim_customer"))


def orders_by_time_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per stored time slot value."""
    return analytics.orders_by_time_slot(_t(spark, folder, "fact_orders"))


def catalog_diet_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue dishes per veg flag."""
    return analytics.catalog_diet_mix(_t(spark, folder, "dim_food_item"))


def combo_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue of every combo and substitute group."""
    return analytics.combo_performance(_t(spark, folder, "fact_order_items"),
                                       _t(spark, folder, "fact_orders"),
                                       _t(spark, folder, "dim_food_item"))


def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per known restaurant with orders, also written as CSV."""
    report = _computed(spark, analytics.sales_report(_t(spark, folder, "fact_orders"),
                                                     _t(spark, folder, "dim_restaurant")))
    exports.export_sales_report(report, _work_folder(spark, "sales_report"))
    return report


def denormalize_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per order with customer and restaurant attributes, also
    written as CSV sorted by order id."""
    flat = _computed(spark, analytics.denormalize_orders(_t(spark, folder, "fact_orders"),
                                                         _t(spark, folder, "dim_customer"),
                                                         _t(spark, folder, "dim_restaurant")))
    exports.export_denormalized_orders(flat, _work_folder(spark, "denormalize_orders"))
    return flat


# ------------------------------------------------------------------ dish lines

def enrich_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order lines with their order and dish attributes and date names."""
    return lines.enrich_lines(_t(spark, folder, "fact_order_items"),
                              _t(spark, folder, "fact_orders"),
                              _t(spark, folder, "dim_food_item"))


def top_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling dishes by units."""
    return ranking.top_items(enrich_lines(spark, folder))


def top_items_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Five best-selling dishes per month name, years pooled."""
    return ranking.top_items_by_month(enrich_lines(spark, folder))


def top_items_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Three best-selling dishes per weekday."""
    return ranking.top_items_by_weekday(enrich_lines(spark, folder))


def top_veg_season_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling Veg dishes ordered in fasting seasons."""
    return ranking.top_veg_season_items(enrich_lines(spark, folder))


def page_items(spark: SparkSession, folder: str, offset: int = 100, limit: int = 50) -> DataFrame:
    """One page of the catalogue (offset 100, limit 50) in item_id order."""
    return ranking.page_items(_t(spark, folder, "dim_food_item"), offset, limit)


def busiest_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """The ten known restaurants with the most orders."""
    return ranking.busiest_restaurants(_t(spark, folder, "fact_orders"),
                                       _t(spark, folder, "dim_restaurant"))


def list_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Restaurant directory with cuisine, rating and offer."""
    return ranking.list_restaurants(_t(spark, folder, "dim_restaurant"))


# ------------------------------------------------------------- per restaurant

def _restaurant_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines.star_lines(_t(spark, folder, "fact_order_items"),
                            _t(spark, folder, "fact_orders"),
                            _t(spark, folder, "dim_food_item"),
                            ("restaurant_id", "order_date"), ("item_name", "veg_flag"))


def restaurant_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per-restaurant performance figures with defaults for restaurants without orders."""
    return restaurants.restaurant_kpis(_t(spark, folder, "fact_orders"),
                                       _restaurant_lines(spark, folder),
                                       _t(spark, folder, "dim_restaurant"))


def restaurant_veg_split(spark: SparkSession, folder: str) -> DataFrame:
    """Units per restaurant and dish veg flag."""
    return restaurants.restaurant_veg_split(_restaurant_lines(spark, folder))


def demand_by_time_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per restaurant in each of the four day slots, zero-filled."""
    return restaurants.demand_by_time_slot(_t(spark, folder, "fact_orders"),
                                           _t(spark, folder, "dim_restaurant"))


def demand_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per restaurant per weekday inside the calendar, zero-filled."""
    return restaurants.demand_by_weekday(_t(spark, folder, "fact_orders"),
                                         _t(spark, folder, "dim_restaurant"))


def monthly_veg_split(spark: SparkSession, folder: str) -> DataFrame:
    """Units per restaurant, month and dish veg flag."""
    return restaurants.monthly_veg_split(_restaurant_lines(spark, folder))


def monthly_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per restaurant and month."""
    return restaurants.monthly_orders(_t(spark, folder, "fact_orders"))


def restaurant_season_veg(spark: SparkSession, folder: str) -> DataFrame:
    """Vegetarian share of each restaurant's orders per season tag."""
    return restaurants.restaurant_season_veg(_t(spark, folder, "fact_orders"))


def restaurant_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each restaurant's eight best-selling dishes."""
    return restaurants.restaurant_top_items(_restaurant_lines(spark, folder))


def serving_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Per dish, the four restaurants that served it most often."""
    served = lines.star_lines(_t(spark, folder, "fact_order_items"),
                              _t(spark, folder, "fact_orders"), None, ("restaurant_id",))
    return restaurants.serving_restaurants(served, _t(spark, folder, "dim_restaurant"))


# ---------------------------------------------------------------------- mining

def build_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """One basket of sorted dish names per order, over the 300 most-ordered dishes."""
    return baskets.build_baskets(_t(spark, folder, "fact_order_items"),
                                 _t(spark, folder, "dim_food_item"))


def _all_dish_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.build_baskets(_t(spark, folder, "fact_order_items"),
                                 _t(spark, folder, "dim_food_item"), top_n=None)


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Dish sets in at least 1% of baskets, any size."""
    return baskets.frequent_itemsets(_all_dish_baskets(spark, folder))


def pair_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Directed one-dish rules above the offline support, confidence and lift floors."""
    return baskets.pair_rules(build_baskets(spark, folder))


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """All multi-dish association rules from 1%-frequent sets with lift of at least 1."""
    return baskets.mine_rules(_all_dish_baskets(spark, folder))


def top_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The forty strongest pair rules by lift, rounded for display."""
    return baskets.top_rules(pair_rules(spark, folder))


def best_pairings(spark: SparkSession, folder: str) -> DataFrame:
    """Per single-dish antecedent, its highest-lift companion and confidence."""
    return baskets.best_pairings(association_rules(spark, folder))


def checkout_suggestions(spark: SparkSession, folder: str, results: str = "") -> DataFrame:
    """Up to three further dishes for every basket, from stored pair rules.

    ``results`` names a store that holds mined rules; without one, rules are
    mined from the baskets and stored first.
    """
    carts = build_baskets(spark, folder)
    rules = suggest.stored_pair_rules(spark, results) if results else None
    if rules is None:
        rules = suggest.store_pair_rules(baskets.pair_rules(carts), results or _work_folder(
            spark, "checkout_suggestions"))
    return suggest.checkout_suggestions(carts, rules)


# ------------------------------------------------------------------- segments

def rfm_features(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per ordering customer."""
    return segments.rfm_features(_t(spark, folder, "fact_orders"))


def standardize_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Population z-scores of the RFM features."""
    return segments.standardize_rfm(rfm_features(spark, folder))


def cluster_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers in four k-means groups on the scaled RFM features."""
    return segments.cluster_customers(standardize_rfm(spark, folder))


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Mean RFM per cluster with its value score."""
    rfm = rfm_features(spark, folder)
    return segments.cluster_profiles(rfm, segments.cluster_customers(
        segments.standardize_rfm(rfm)))


def label_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment label per cluster by descending value score."""
    return segments.label_segments(cluster_profiles(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Known ordering customers with RFM values, cluster and segment.

    The segments are stored with their update time; the stored rows are
    returned, so every reader sees the same learned clustering.
    """
    stored = loads.store_segments(segments.customer_segments(
        _t(spark, folder, "fact_orders"), _t(spark, folder, "dim_customer")),
        _work_folder(spark, "customer_segments"))
    return stored.drop("updated_at")


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and mean RFM per segment label."""
    return segments.segment_summary(customer_segments(spark, folder))


# ------------------------------------------------------------------ catalogue

def resolve_item_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Display price per dish next to the stored price."""
    return catalog.resolve_item_prices(_t(spark, folder, "dim_food_item"))


def search_items(spark: SparkSession, folder: str, text: str = " Biryani ") -> DataFrame:
    """Dishes whose name or category contains ``text`` (trimmed, any case)."""
    return catalog.search_items(_t(spark, folder, "dim_food_item"), text)


def filter_diet(spark: SparkSession, folder: str, diet: str = "Veg") -> DataFrame:
    """Dishes flagged Veg, or with another given flag."""
    return catalog.filter_diet(_t(spark, folder, "dim_food_item"), diet)


def filter_mood(spark: SparkSession, folder: str) -> DataFrame:
    """Egg dishes narrowed to the Sweet Craving categories, or all when none match."""
    return catalog.filter_mood(catalog.filter_diet(_t(spark, folder, "dim_food_item"), "Egg"))


def tag_moods(spark: SparkSession, folder: str) -> DataFrame:
    """Every dish with the moods that suit its category."""
    return catalog.tag_moods(_t(spark, folder, "dim_food_item"))


# ------------------------------------------------------------------ order log

def explode_item_list(spark: SparkSession, folder: str) -> DataFrame:
    """One numbered row per raw dish text of each logged order."""
    return order_log.explode_item_list(_t(spark, folder, "order_log"))


def sanitize_item_names(spark: SparkSession, folder: str) -> DataFrame:
    """Logged dish texts cleaned and mapped to catalogue dishes."""
    return order_log.sanitize_item_names(
        explode_item_list(spark, folder), _t(spark, folder, "dish_aliases"),
        _t(spark, folder, "dim_food_item")).select(
        "order_id", "item_sequence", "raw_dish_name", "clean_dish_name", "category",
        "veg_flag", "matched")


def dedupe_order_log(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order-log records."""
    return order_log.dedupe_order_log(_t(spark, folder, "order_log"))


def filter_valid_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order-log rows with a usable id, time, dish list and amount."""
    return order_log.filter_valid_log_rows(_t(spark, folder, "order_log"))[0]


def extract_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Date, names, hour and meal slot of each readable log timestamp."""
    return order_log.extract_time_parts(_t(spark, folder, "order_log"))


def tag_fasting_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned log dish lines with season, fasting eligibility and veg-order flag."""
    valid = order_log.filter_valid_log_rows(_t(spark, folder, "order_log"))[0]
    return order_log.tag_fasting_eligibility(
        valid, _t(spark, folder, "dish_aliases"), _t(spark, folder, "dim_food_item"),
        _t(spark, folder, "seasons")).select(
        "order_id", "item_sequence", "clean_dish_name", "veg_flag", "order_date",
        "veg_season_tag", "is_fasting_eligible", "is_veg_order")


def reprice_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders repriced from gross amount and season, flagging stored differences."""
    return warehouse.reprice_orders(_t(spark, folder, "fact_orders"))


def spread_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Orders re-dated evenly over 2025 in id order, with season tags."""
    return warehouse.spread_order_dates(_t(spark, folder, "fact_orders"),
                                        _t(spark, folder, "seasons"))


# ------------------------------------------------------------ composed reports

def recommend(spark: SparkSession, folder: str, search: str = "", diet: str = "Veg",
              mood: str = "Comfort Food", offset: int = 0, limit: int = 50,
              results: str = "") -> DataFrame:
    """Recommended dishes of a diet and mood with price, moods, restaurants and pairing.

    ``results`` names a store filled by ``refresh.refresh_analytics``, whose rules
    then give the pairings; without one they are mined anew.
    """
    star = read_star(spark, folder)
    pairings = recommend_plan.stored_pairings(spark, results) if results else None
    return recommend_plan.recommend(
        star, recommend_plan.default_pairings(star) if pairings is None else pairings, search,
        diet, mood, offset, limit)


def restaurant_dashboard(spark: SparkSession, folder: str,
                         restaurant: int | None = None) -> DataFrame:
    """One nested analytics record per restaurant, or that of one restaurant id."""
    return dashboard.restaurant_dashboard(read_star(spark, folder),
                                          None if restaurant is None else [restaurant])


def mining_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Top rules, segments, discount impact and seasonal trend in one row."""
    return reports.mining_summary(read_star(spark, folder))


def mining_report(spark: SparkSession, folder: str) -> DataFrame:
    """Top pair rules with a suggested merchandising action, written with the
    segment summary as two CSV downloads."""
    rules, summary = (_computed(spark, x) for x in reports.mining_report(read_star(spark, folder)))
    exports.export_mining_report(rules, summary, _work_folder(spark, "mining_report"))
    return rules


def dashboard_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """The fourteen platform sections as one JSON document, written as one file."""
    path = _work_folder(spark, "dashboard_bundle")
    exports.write_json_document(reports.dashboard_bundle(read_star(spark, folder)), path)
    return spark.read.text(path).select(F.col("value").alias("bundle"))


# ------------------------------------------------------- loads and publishing

def _work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's outputs, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tiffin-jobs/{job}/{uuid.uuid4().hex}"


def star_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Loads and publishes the six star tables; returns the written order fact."""
    load = etl.star_etl(read_raw_inputs(spark, folder), _work_folder(spark, "star_etl"))
    if load.error is not None:
        raise load.error
    return load.fact_orders()


def etl_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Status, rows and wall time of every stage of a star load."""
    return etl.star_etl(read_raw_inputs(spark, folder), _work_folder(spark, "etl_audit")).audit


def order_log_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Staged dish lines of the whole text-log flow, published with its quarantine."""
    return etl.order_log_etl(_t(spark, folder, "order_log"), _t(spark, folder, "dish_aliases"),
                             _t(spark, folder, "dim_food_item"), _t(spark, folder, "seasons"),
                             _work_folder(spark, "order_log_etl")).staged_lines()


def log_orders_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact after logged orders with known dishes were added to it."""
    target = _work_folder(spark, "log_orders_to_star")
    loads.load_star_if_empty({x: _t(spark, folder, x) for x in ("fact_orders", "fact_order_items")},
                             target)
    return logged_orders.load_logged_orders(
        *[_t(spark, folder, x) for x in ("order_log", "dish_aliases", "dim_food_item", "seasons")],
        target)


def load_star_if_empty(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the star into an empty target; returns the target order fact."""
    return loads.load_star_if_empty(read_star(spark, folder).as_dict(),
                                    _work_folder(spark, "load_star_if_empty"))


def reload_star(spark: SparkSession, folder: str) -> DataFrame:
    """Full replacement of the target star; returns the target order fact."""
    return loads.reload_star(read_star(spark, folder).as_dict(),
                             _work_folder(spark, "reload_star"))


def append_star(spark: SparkSession, folder: str) -> DataFrame:
    """Idempotent append of the star into a target; returns the target order lines."""
    return loads.append_star(read_star(spark, folder).as_dict(),
                             _work_folder(spark, "append_star"))


def export_star(spark: SparkSession, folder: str) -> DataFrame:
    """Headered CSV export of the star; rows written per table."""
    return loads.export_star(read_star(spark, folder).as_dict(),
                             _work_folder(spark, "export_star"))[0]


def refresh_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Re-mined rules and segments published with their update time; returns the rules."""
    return refresh.refresh_analytics(read_star(spark, folder),
                                     _work_folder(spark, "refresh_analytics"))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Price periods of every dish at every restaurant."""
    return prices.price_history(_t(spark, folder, "fact_order_items"),
                                _t(spark, folder, "fact_orders"))


def distinct_customers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Different customers per restaurant and month, quarter and year, from stored daily figures."""
    return reach.reach_by_period(reach.add_days(
        _t(spark, folder, "fact_orders"), _work_folder(spark, "distinct_customers_by_period")))


def fasting_stock_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected vegetarian and other units per restaurant in the fasting weeks of autumn 2025."""
    return forecast.fasting_stock_forecast(
        *[_t(spark, folder, x) for x in ("fact_order_items", "fact_orders", "dim_food_item",
                                         "dim_restaurant", "seasons")])


def customer_return_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each customer orders again in October 2025, from earlier orders alone."""
    return forecast.customer_return_forecast(_t(spark, folder, "fact_orders"))


def menu_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Five dishes that each restaurant never sold and that sell best at its peers."""
    sold = lines.star_lines(_t(spark, folder, "fact_order_items"), _t(spark, folder, "fact_orders"),
                            _t(spark, folder, "dim_food_item"), ("restaurant_id",),
                            ("item_name", "veg_flag"))
    return menus.menu_gaps(sold, _t(spark, folder, "dim_restaurant"))


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery time, rating and late share per restaurant and day slot."""
    return analytics.delivery_performance(_t(spark, folder, "fact_orders"))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohort retention of customers by first-order month."""
    return analytics.customer_retention(_t(spark, folder, "fact_orders"))


def customer_retention_by_diet(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohort retention split by the customers' diet profile."""
    return analytics.customer_retention(_t(spark, folder, "fact_orders"),
                                        _t(spark, folder, "dim_customer"))


def log_amount_check(spark: SparkSession, folder: str) -> DataFrame:
    """Logged order amounts reconciled with the list prices of their dishes."""
    return order_log.log_amount_check(_t(spark, folder, "order_log"),
                                      _t(spark, folder, "dish_aliases"),
                                      _t(spark, folder, "dim_food_item"))
