"""Dish suggestions at checkout from pair rules that were mined and stored before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.sources.store import TableStore

PAIR_RULES = ("antecedent STRING, consequent STRING, basket_count BIGINT, support DOUBLE, "
              "confidence DOUBLE, lift DOUBLE, updated_at TIMESTAMP")


def store_pair_rules(rules: DataFrame, target: str) -> DataFrame:
    """Publish pair rules (see ``baskets.pair_rules``) with their update time; the stored rows."""
    spark = rules.sparkSession
    TableStore(spark, target).publish(
        {"pair_rules": rules.withColumn("updated_at", F.current_timestamp())})
    return stored_pair_rules(spark, target)


def stored_pair_rules(spark: SparkSession, target: str) -> DataFrame | None:
    """The stored pair rules, or None when none were published."""
    return TableStore(spark, target).read("pair_rules", PAIR_RULES)


def checkout_suggestions(carts: DataFrame, rules: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` further dishes for every cart.

    ``carts`` has ``order_id`` and ``items`` (dish names). A dish is suggested
    when a rule leads to it from a dish in the cart, and it isn't there yet.
    The rule with the highest lift counts (ties by antecedent), and dishes are
    ranked by it (ties by name). A cart without such a dish has no row.

    Carts come grouped by order and stay where they are: the rules are joined
    to them, and grouping and ranking need no further shuffle.
    """
    in_cart = F.array_contains("items", F.col("consequent"))
    led_to = (carts.select("order_id", "items",
                           F.explode(F.array_distinct("items")).alias("antecedent"))
              .join(rules.select("antecedent", "consequent", "confidence", "lift"), "antecedent")
              .where(~in_cart))
    best = led_to.groupBy("order_id", "consequent").agg(F.min_by(
        F.struct("antecedent", "confidence", "lift"),
        F.struct((-F.col("lift")).alias("low"), "antecedent")).alias("rule"))
    order = Window.partitionBy("order_id").orderBy(F.desc("rule.lift"), "consequent")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("order_id", "rank", F.col("consequent").alias("dish"),
                    F.col("rule.antecedent").alias("because_of"), "rule.confidence", "rule.lift"))
