"""Regular load of newly exported order lines into a star that already exists.

Each batch of lines is added to what earlier batches left:

* customers, dishes and order lines are appended; the ids given earlier stay,
  new ones continue in the order of the first line;
* an order row holds all that further lines need (its first line's facts, and
  counts and sums), so a later line is added to the row, and older lines are
  never read again;
* orders are kept in parts by order number, and only parts with changed orders
  are rewritten.

All tables of a batch become visible in one commit together with the position
up to which lines are loaded. A run that stops before it leaves nothing
behind, and lines at or before that position are skipped, so a batch can be
loaded again without harm. Batches must come in the order of ``src_order``.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions import pricing, text
from tiffin.operators import warehouse
from tiffin.operators.cleaning import partner_lines, pseudonymize_customers
from tiffin.operators.ids import assign_dense_ids
from tiffin.sources import schemas
from tiffin.sources.store import APPEND, REPLACE, TableStore

# Neighbouring order numbers share a part, and a batch mostly holds recent ones.
ORDERS_PER_PART = 1_000_000
MOST_PARTS = 4096

PROGRESS = "last_src_order BIGINT, customers BIGINT, dishes BIGINT, lines BIGINT"
CUSTOMERS = "customer_id BIGINT, source_id STRING, customer_name STRING, city STRING"
DIETS = "customer_id BIGINT, veg_lines BIGINT, other_lines BIGINT"
ITEMS = schemas.FACT_ORDER_ITEMS + ", src_order BIGINT"


@dataclass
class Progress:
    """Position of the last loaded line, and how many ids of each kind are taken."""

    last_src_order: int | None = None
    customers: int = 0
    dishes: int = 0
    lines: int = 0


def _part(order_id: Column, orders_per_part: int) -> Column:
    return F.pmod(F.floor(order_id / F.lit(orders_per_part)), F.lit(MOST_PARTS)).cast("int")


class GrowingStar:
    """A star in a ``TableStore`` that batches of order lines are added to."""

    def __init__(self, spark: SparkSession, target: str, orders_per_part: int = ORDERS_PER_PART
                 ) -> None:
        self.store = TableStore(spark, target)
        self.orders_per_part = orders_per_part

    def _stored(self, name: str, schema: str) -> DataFrame:
        found = self.store.read(name, schema)
        return self.store.spark.createDataFrame([], schema) if found is None else found

    def progress(self) -> Progress:
        row = self._stored("progress", PROGRESS).first()
        return Progress(*row) if row else Progress()

    def fact_orders(self) -> DataFrame:
        return self.store.read_parts("fact_orders", schemas.FACT_ORDERS)

    def fact_order_items(self) -> DataFrame:
        return self._stored("fact_order_items", ITEMS)

    def dim_food_item(self) -> DataFrame:
        return self._stored("dim_food_item", schemas.DIM_FOOD_ITEM)

    def dim_customer(self) -> DataFrame:
        """Customers with the diet profile that all their lines so far give."""
        lines = self._stored("customer_lines", DIETS).groupBy("customer_id").agg(
            F.sum("veg_lines").alias("veg"), F.sum("other_lines").alias("other"))
        return self._stored("dim_customer", CUSTOMERS).join(lines, "customer_id").select(
            "customer_id", "source_id", "customer_name", F.lit(None).cast("int").alias("age"),
            F.lit(None).cast("string").alias("gender"), "city",
            warehouse.diet_of(F.col("veg"), F.col("other")).alias("diet_profile"),
            F.lit(None).cast("date").alias("signup_date"))

    def add(self, lines: DataFrame, partners: DataFrame, seasons: DataFrame) -> int:
        """Load the lines of a batch that are not loaded yet; how many partner lines that were."""
        with self.store.one_version():
            return self._add(lines, partners, seasons)

    def _add(self, lines: DataFrame, partners: DataFrame, seasons: DataFrame) -> int:
        store, done = self.store, self.progress()
        if done.last_src_order is not None:
            lines = lines.where(F.col("src_order") > done.last_src_order)
        last = lines.agg(F.max("src_order")).first()[0]
        if last is None:
            return 0
        run = store.new_run()
        path, count = store.write(run, "batch", partner_lines(lines, partners))
        new = store.spark.read.schema(lines.schema).parquet(path)
        records = []

        def append(name: str, df: DataFrame, schema: str) -> tuple[DataFrame, int]:
            path, rows = store.write(run, name, df)
            records.append((name, APPEND if store.exists(name) else REPLACE, path, rows))
            return store.spark.read.schema(schema).parquet(path), rows

        known = self._stored("dim_customer", CUSTOMERS)
        per_customer = new.where("customer_id IS NOT NULL").groupBy(
            F.col("customer_id").alias("source_id")).agg(
            F.min("src_order").alias("_first"),
            F.count_if(text.is_veg_text(F.col("veg_or_non_veg"))).alias("veg_lines"),
            F.count(F.lit(1)).alias("_lines"))
        ided = assign_dense_ids(per_customer.join(known, "source_id", "left_anti"), ["_first"],
                                "customer_id", start=done.customers + 1)
        named = pseudonymize_customers(ided, warehouse.FIRST_NAMES, warehouse.LAST_NAMES)
        added, n_customers = append("dim_customer", named.select(
            "customer_id", "source_id", "customer_name",
            F.lit(warehouse.DEFAULT_CITY).alias("city")), CUSTOMERS)
        customers = known.unionByName(added)
        append("customer_lines", per_customer.join(customers, "source_id").select(
            "customer_id", "veg_lines", (F.col("_lines") - F.col("veg_lines")).alias(
                "other_lines")), DIETS)

        dishes = self.dim_food_item()
        unknown = new.join(dishes.select(F.col("item_name").alias("item")), "item", "left_anti")
        added, n_dishes = append("dim_food_item", warehouse.build_dim_food_item(
            unknown, done.dishes + 1), schemas.DIM_FOOD_ITEM)
        append("fact_order_items", warehouse.build_fact_order_items(
            new, dishes.unionByName(added), done.lines + 1), ITEMS)

        records += self._changed_orders(run, warehouse.build_fact_orders(
            new, seasons, customers, partners), new)
        after = Progress(last, done.customers + n_customers, done.dishes + n_dishes,
                         done.lines + count)
        path, rows = store.write(run, "progress",
                                 store.spark.createDataFrame([astuple(after)], PROGRESS))
        store.commit(run, [*records, ("progress", REPLACE, path, rows)])
        return count

    def _changed_orders(self, run: str, new: DataFrame, lines: DataFrame) -> list[tuple]:
        """Add new lines' orders to the stored ones and rewrite the parts that hold them."""
        part = _part(F.col("order_id"), self.orders_per_part)
        # At most MOST_PARTS numbers.
        parts = {r[0] for r in lines.select(part).distinct().collect()}
        old = self.store.read_parts("fact_orders", schemas.FACT_ORDERS, parts)
        pairs = old.select("order_id", F.struct(*old.columns).alias("old")).join(
            new.select("order_id", F.struct(*old.columns).alias("new")), "order_id", "full")
        # What the first line says stays; the rest is added up.
        first = F.coalesce("old", "new")
        merged = pairs.select(*[first[x].alias(x) for x in old.columns], "old", "new")
        both = F.col("old").isNotNull() & F.col("new").isNotNull()
        gross = (F.col("old.gross_amount") + F.col("new.gross_amount")).cast("decimal(18,2)")
        changed = {"is_veg_order": F.least("old.is_veg_order", "new.is_veg_order"),
                   "item_count": F.col("old.item_count") + F.col("new.item_count"),
                   "gross_amount": gross, **pricing.priced(gross, F.col("veg_season_tag"))}
        merged = merged.select(*[
            F.when(both, changed[x]).otherwise(F.col(x)).alias(x) if x in changed else F.col(x)
            for x in old.columns])
        return self.store.write_parts(run, "fact_orders", merged.withColumn("part", part), "part")
