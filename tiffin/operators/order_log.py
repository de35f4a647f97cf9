"""Cleaning of the older text order log into typed, tagged dish lines.

Every field of the log is text. The steps are: remove repeated records,
keep rows with a usable id, timestamp, dish list and amount (the rest go to
quarantine with the first failed check as reason), split the dish lists
into numbered pieces, clean the dish names against spelling aliases and the
catalogue, and tag season, fasting eligibility and all-vegetarian orders.
All parsing is column expressions; lookups are joins against the alias
table (a fixed configuration table, broadcast) and the catalogue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions import calendar, text
from tiffin.operators.seasons import REGULAR, tag_season

LOG_COLUMNS = ("order_id", "customer_name", "order_timestamp", "items_array_str",
               "order_amount")

# Readable timestamp layouts, tried in order after trimming spaces.
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm",
                     "dd/MM/yyyy HH:mm", "yyyy-MM-dd")

# Quarantine reasons, in the order the checks run.
REASON_ORDER_ID = "missing_order_id"
REASON_TIMESTAMP = "unreadable_timestamp"
REASON_ITEMS = "no_dishes"
REASON_AMOUNT = "unreadable_amount"


def parse_log_timestamp(text: Column) -> Column:
    """The first readable layout of the trimmed text, else null."""
    trimmed = F.trim(text)
    return F.coalesce(*[F.try_to_timestamp(trimmed, F.lit(fmt)) for fmt in TIMESTAMP_FORMATS])


def parse_amount(text: Column) -> Column:
    """Amounts such as '450.00', 'Rs. 450' or '1,250.00' as DECIMAL(18,2), else null."""
    body = F.trim(F.regexp_replace(F.trim(text), r"^Rs\.", ""))
    readable = body.rlike(r"^([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?\z")
    return F.when(readable, F.replace(body, F.lit(","), F.lit("")).try_cast("decimal(18,2)"))


def dish_pieces(items_text: Column) -> Column:
    """The comma-separated pieces that hold something besides spaces and quotes."""
    return F.filter(F.split(items_text, ","),
                    lambda p: F.regexp_replace(p, r'[ "]', "") != F.lit(""))


def dedupe_order_log(log: DataFrame) -> DataFrame:
    """One copy of each distinct record, compared on all five fields (nulls equal)."""
    return log.select(*LOG_COLUMNS).distinct()


def _checked(log: DataFrame) -> DataFrame:
    ts = parse_log_timestamp(F.col("order_timestamp"))
    amount = parse_amount(F.col("order_amount"))
    has_dish = F.coalesce(F.size(dish_pieces(F.col("items_array_str"))) > 0, F.lit(False))
    reason = (F.when(F.col("order_id").isNull() | (F.trim(F.col("order_id")) == ""),
                     F.lit(REASON_ORDER_ID))
              .when(ts.isNull(), F.lit(REASON_TIMESTAMP))
              .when(~has_dish, F.lit(REASON_ITEMS))
              .when(amount.isNull(), F.lit(REASON_AMOUNT)))
    return log.select(*LOG_COLUMNS, ts.alias("_ts"), amount.alias("_amount"),
                      reason.alias("reason"))


def filter_valid_log_rows(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the log into typed valid rows and quarantined rows with a reason.

    Valid rows: order_id, customer_name (trimmed), order_ts, items_array_str,
    order_amount. Quarantined rows keep the five raw fields plus ``reason``.
    """
    checked = _checked(log)
    valid = checked.filter(F.col("reason").isNull()).select(
        "order_id", F.trim(F.col("customer_name")).alias("customer_name"),
        F.col("_ts").alias("order_ts"), "items_array_str",
        F.col("_amount").alias("order_amount"))
    quarantine = checked.filter(F.col("reason").isNotNull()).select(*LOG_COLUMNS, "reason")
    return valid, quarantine


def explode_item_list(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One numbered row per non-empty dish piece of each log row.

    ``item_sequence`` counts the remaining pieces from 1 in text order and
    ``raw_dish_name`` is the piece unchanged. Extra ``keep`` columns ride along.
    """
    return log.select("order_id", *keep,
                      F.posexplode(dish_pieces(F.col("items_array_str")))
                      .alias("_pos", "raw_dish_name")) \
        .select("order_id", (F.col("_pos") + 1).cast("int").alias("item_sequence"),
                "raw_dish_name", *keep)


def sanitize_item_names(lines: DataFrame, aliases: DataFrame, items: DataFrame) -> DataFrame:
    """Clean raw dish texts and map them to catalogue dishes.

    t = text without double quotes, trimmed, lower-cased. A spelling alias
    wins, then a catalogue dish whose lower-cased name is t; otherwise the
    words of t are capitalised and ``matched`` is false. Category and flag
    come from the catalogue dish of the clean name.
    """
    key = F.lower(F.trim(F.replace(F.col("raw_dish_name"), F.lit('"'), F.lit(""))))
    alias_map = aliases.select(F.col("alias").alias("_t"),
                               F.col("item_name").alias("_alias_name"))
    by_lower = (items.groupBy(F.lower(F.col("item_name")).alias("_t"))
                .agg(F.min("item_name").alias("_catalog_name")))
    dish_attrs = items.select(F.col("item_name").alias("clean_dish_name"), "category",
                              "veg_flag")
    joined = (lines.withColumn("_t", key)
              .join(alias_map, "_t", "left")
              .join(by_lower, "_t", "left")
              .withColumn("clean_dish_name",
                          F.coalesce(F.col("_alias_name"), F.col("_catalog_name"),
                                     text.capitalize_words(F.col("_t"))))
              .withColumn("matched", F.col("_alias_name").isNotNull()
                          | F.col("_catalog_name").isNotNull())
              .join(dish_attrs, "clean_dish_name", "left"))
    return joined.drop("_t", "_alias_name", "_catalog_name")


def extract_time_parts(log: DataFrame, ts_col: str = "order_timestamp") -> DataFrame:
    """Date, year, month name, weekday, hour and meal slot of each readable timestamp."""
    parsed = log.select("order_id", parse_log_timestamp(F.col(ts_col)).alias("order_ts")) \
        .filter(F.col("order_ts").isNotNull())
    return with_time_parts(parsed)


def with_time_parts(df: DataFrame) -> DataFrame:
    ts = F.col("order_ts")
    return df.select(
        "order_id", "order_ts", F.to_date(ts).alias("order_date"),
        F.year(ts).alias("year"), calendar.month_name(ts).alias("month_name"),
        calendar.weekday_name(ts).alias("weekday"), F.hour(ts).alias("hour"),
        calendar.slot_of_hour(F.hour(ts), None).alias("meal_slot"))


def tag_fasting_eligibility(valid: DataFrame, aliases: DataFrame, items: DataFrame,
                            seasons: DataFrame,
                            keep: Sequence[str] = ()) -> DataFrame:
    """Dish lines of valid log rows with season, fasting eligibility and veg-order flag.

    A line suits fasting when its dish is 'Veg' and the date is in a season.
    The order is all-vegetarian when every line of the row is 'Veg'. The lines
    of a row depend only on its dish-list text, so each distinct list is split
    and cleaned once and then joined to the rows that hold it.
    """
    lists = valid.select("items_array_str", F.lit(None).cast("string").alias("order_id")).distinct()
    clean = sanitize_item_names(explode_item_list(lists, keep=("items_array_str",)), aliases,
                                items).drop("order_id")
    is_veg = F.coalesce(F.col("veg_flag") == "Veg", F.lit(False))
    parts = [c for c in clean.columns if c != "items_array_str"]
    per_list = clean.groupBy("items_array_str").agg(
        F.collect_list(F.struct(*parts)).alias("_dishes"),
        F.bool_and(is_veg).cast("int").alias("is_veg_order"))
    rows = tag_season(valid.select("order_id", "order_ts", "items_array_str", *keep)
                      .withColumn("order_date", F.to_date("order_ts")), "order_date", seasons)
    return (rows.join(per_list, "items_array_str").select("*", F.inline("_dishes"))
            .drop("_dishes")
            .withColumn("is_fasting_eligible",
                        is_veg & (F.col("veg_season_tag") != F.lit(REGULAR))))


def order_log_lines(log: DataFrame, aliases: DataFrame, items: DataFrame, seasons: DataFrame
                    ) -> tuple[DataFrame, DataFrame]:
    """The whole text-log flow: staged dish lines of distinct valid rows, and quarantine."""
    valid, quarantine = filter_valid_log_rows(dedupe_order_log(log))
    tagged = tag_fasting_eligibility(valid, aliases, items, seasons, keep=("order_amount",))
    staged = tagged.select(
        "order_id", "item_sequence", "clean_dish_name", "category", "veg_flag", "order_ts",
        "order_date", calendar.slot_of_hour(F.hour("order_ts"), None).alias("meal_slot"),
        "veg_season_tag", "is_fasting_eligible", "is_veg_order", "order_amount")
    return staged, quarantine


def log_amount_check(log: DataFrame, aliases: DataFrame, items: DataFrame) -> DataFrame:
    """Reconcile each distinct valid log row's amount with its dishes' list prices.

    One row per distinct valid log row: order_id, order_ts, order_amount,
    dishes (its lines), priced_dishes (lines whose clean name is a catalogue
    dish), catalog_total (sum of those list prices), difference =
    order_amount - catalog_total, and status: 'unpriced_dish' when a line has
    no catalogue price, else 'equal', 'above' or 'below'. The lines of a row
    depend only on its dish-list text, so totals are computed once per
    distinct text and joined back.
    """
    valid, _ = filter_valid_log_rows(dedupe_order_log(log))
    lists = valid.select("items_array_str").distinct()
    lines = sanitize_item_names(explode_item_list(
        lists.withColumn("order_id", F.lit(None).cast("string")), keep=("items_array_str",)),
        aliases, items)
    prices = items.select(F.col("item_name").alias("clean_dish_name"),
                          F.col("price").alias("_list_price"))
    totals = (lines.join(prices, "clean_dish_name", "left").groupBy("items_array_str")
              .agg(F.count(F.lit(1)).alias("dishes"),
                   F.count("_list_price").alias("priced_dishes"),
                   F.sum("_list_price").alias("_total")))
    joined = valid.join(totals, "items_array_str")
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(18,2)")
    difference = (F.col("order_amount") - total).cast("decimal(18,2)")
    status = (F.when(F.col("priced_dishes") < F.col("dishes"), F.lit("unpriced_dish"))
              .when(difference == 0, F.lit("equal"))
              .when(difference > 0, F.lit("above"))
              .otherwise(F.lit("below")))
    return joined.select("order_id", "order_ts", "order_amount",
                         F.col("dishes").cast("bigint"), F.col("priced_dishes").cast("bigint"),
                         total.alias("catalog_total"), difference.alias("difference"),
                         status.alias("status"))
