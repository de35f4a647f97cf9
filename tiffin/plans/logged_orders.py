"""Load orders of the text log into a star, so that both sources feed the same analytics."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions import calendar, pricing
from tiffin.operators import order_log
from tiffin.operators.ids import assign_dense_ids
from tiffin.session import checkpoint_dir
from tiffin.sources import schemas
from tiffin.sources.store import APPEND, REPLACE, TableStore

ORDER_NUMBER = r"^ORD([0-9]{1,18})\z"

# Why a valid log row isn't loaded, in the order of the checks.
NO_NUMBER = "no_order_number"
SHARED_NUMBER = "number_of_several_rows"
KNOWN_ORDER = "order_already_in_star"
UNKNOWN_DISH = "dish_not_in_catalogue"


def load_logged_orders(log: DataFrame, aliases: DataFrame, dishes: DataFrame, seasons: DataFrame,
                       target: str) -> DataFrame:
    """Add the logged orders whose dishes are all known to the star stored at ``target``.

    The digits of a log id become the order id. A row is set aside with a
    reason if it fails the log's own checks, has no such id, shares it with
    another row, is in the star already, or names a dish that the catalogue
    lacks. Amounts follow from catalogue prices; customer, restaurant, delivery
    time and rating stay null, as the log doesn't tell them. Orders, their lines
    and the rows set aside are published together, and loading the log again
    adds nothing. Returns the order fact afterwards.
    """
    spark = log.sparkSession
    store = TableStore(spark, target)
    stored = store.read("fact_orders", schemas.FACT_ORDERS)
    items = store.read("fact_order_items", schemas.FACT_ORDER_ITEMS)
    valid, invalid = order_log.filter_valid_log_rows(order_log.dedupe_order_log(log))
    numbered = valid.withColumn("number", F.when(
        F.col("order_id").rlike(ORDER_NUMBER),
        F.regexp_extract("order_id", ORDER_NUMBER, 1)).cast("bigint"))
    # Few numbers are shared, so rows are joined to these rather than counted in windows.
    shared = (numbered.groupBy("number").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
              .select("number", F.lit(True).alias("_shared")))
    known = stored.select(F.col("order_id").alias("number"), F.lit(True).alias("_known"))
    base = f"{checkpoint_dir(spark)}/logged-orders-{uuid.uuid4().hex}"

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    checked = kept(numbered.join(shared, "number", "left").join(known, "number", "left").withColumn(
        "reason", F.when(F.col("number").isNull(), NO_NUMBER).when(F.col("_shared"), SHARED_NUMBER)
        .when(F.col("_known"), KNOWN_ORDER)).drop("_shared", "_known"), "checked")
    prices = dishes.select(F.col("item_name").alias("clean_dish_name"), "item_id", "price")
    lines = kept(order_log.tag_fasting_eligibility(
        checked.where("reason IS NULL").drop("reason"), aliases, dishes, seasons, keep=("number",))
        .join(prices, "clean_dish_name", "left")
        .select("number", "item_sequence", "item_id", "price", "order_date", "order_ts",
                "veg_season_tag", "is_veg_order"), "lines")

    def one(name: str) -> Column:
        return F.min(name).alias(name)

    per_order = lines.groupBy(F.col("number").alias("order_id")).agg(
        *[one(x) for x in ("order_date", "order_ts", "veg_season_tag", "is_veg_order")],
        F.count(F.lit(1)).alias("dishes"), F.count("item_id").alias("known_dishes"),
        F.sum("price").cast("decimal(18,2)").alias("gross_amount"))
    complete = per_order.where("dishes = known_dishes")
    values = {"order_time_slot": calendar.slot_of_hour(F.hour("order_ts"), None),
              "item_count": F.col("dishes"),
              **pricing.priced(F.col("gross_amount"), F.col("veg_season_tag"))}
    fields = schemas.struct_of("fact_orders").fields
    new_orders = complete.select(*[
        values.get(f.name, F.col(f.name) if f.name in complete.columns else F.lit(None))
        .cast(f.dataType).alias(f.name) for f in fields])
    last = items.agg(F.coalesce(F.max("order_item_id"), F.lit(0))).first()[0]
    new_lines = assign_dense_ids(
        lines.withColumnRenamed("number", "order_id").join(complete.select("order_id"), "order_id",
                                                           "left_semi"),
        ["order_id", "item_sequence"], "order_item_id", start=last + 1).select(
        "order_item_id", "order_id", "item_id", F.lit(1).alias("quantity"),
        F.col("price").alias("unit_price"), F.col("price").alias("line_total"))
    unknown = per_order.where("dishes > known_dishes").select(F.col("order_id").alias("number"))
    set_aside = invalid.select("order_id", "items_array_str", "reason").unionByName(
        checked.where("reason IS NOT NULL").select("order_id", "items_array_str", "reason")
    ).unionByName(checked.where("reason IS NULL").join(unknown, "number", "left_semi").select(
        "order_id", "items_array_str", F.lit(UNKNOWN_DISH).alias("reason")))
    store.publish({"fact_orders": new_orders, "fact_order_items": new_lines,
                   "logged_orders_set_aside": set_aside},
                  modes={"fact_orders": APPEND, "fact_order_items": APPEND,
                         "logged_orders_set_aside": REPLACE})
    return store.read("fact_orders", schemas.FACT_ORDERS)
