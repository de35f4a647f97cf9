"""Market-basket mining: baskets, frequent dish sets and association rules.

A basket is the sorted set of dish names of one order, kept as an array
column (never a dense order x dish matrix). Frequent sets come from MLlib's
parallel FP-Growth, which mines conditional trees per item group on the
executors instead of enumerating candidate pairs per basket. Thresholds are
compared exactly as ratios of integer counts, so a support of exactly
``min_support`` is kept no matter how the float parameter rounds.

With N baskets and c(S) the number of baskets containing every dish of S:
support = c(X u Y) / N, confidence = c(X u Y) / c(X), lift = confidence x N / c(Y).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.rounding import round_even
from tiffin.operators.lines import distinct_lines
from tiffin.operators.ranking import top_k
from tiffin.session import checkpoint_dir


def build_baskets(items: DataFrame, dishes: DataFrame, top_n: int | None = 300) -> DataFrame:
    """One basket per order: sorted distinct dish names with positive quantity.

    Only the ``top_n`` dish names by number of lines are kept (None keeps
    all); orders left with no kept dish have no basket.
    """
    lines = distinct_lines(items).join(dishes.select("item_id", "item_name"), "item_id")
    if top_n is not None:
        per_dish = lines.groupBy("item_name").agg(F.count(F.lit(1)).alias("_lines"))
        kept = top_k(per_dish, (F.desc("_lines"), F.asc("item_name")), top_n).select(
            "item_name")
        # At most top_n names, so the broadcast is bounded by the parameter.
        lines = lines.join(F.broadcast(kept), "item_name", "left_semi")
    per_order_dish = (lines.groupBy("order_id", "item_name")
                      .agg(F.sum("quantity").alias("_units"))
                      .filter(F.col("_units") > 0))
    return per_order_dish.groupBy("order_id").agg(
        F.array_sort(F.collect_list("item_name")).alias("items"))


def _ratio(value: float) -> Fraction:
    # The decimal text of the parameter, so 0.01 means exactly 1/100.
    return Fraction(repr(float(value)))


def _at_least(count: Column, total: Column, threshold: float) -> Column:
    """Exact test count / total >= threshold, in integer arithmetic."""
    r = _ratio(threshold)
    return (count.cast("decimal(38,0)") * F.lit(r.denominator)
            >= total.cast("decimal(38,0)") * F.lit(r.numerator))


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.01,
                      max_len: int | None = None, num_partitions: int | None = None
                      ) -> DataFrame:
    """Dish sets contained in at least ``min_support`` x N baskets, any size.

    Returns ``items`` (sorted), ``basket_count`` and ``support``.
    """
    return mine_itemsets(baskets, min_support, max_len, num_partitions)[0]


def mine_itemsets(baskets: DataFrame, min_support: float = 0.01, max_len: int | None = None,
                  num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """Frequent sets (as ``frequent_itemsets``) and the number of baskets N."""
    checkpoint_dir(baskets.sparkSession)
    # FP-Growth passes over its input several times: keep the baskets while
    # mining, then keep the (much smaller) mined sets in the shared checkpoint
    # folder so later joins read them instead of mining again.
    items = baskets.select("items").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = items.count()
        # Mine slightly below the threshold so the float product inside
        # FP-Growth can never drop a set that meets it exactly; the exact
        # filter follows.
        loose = max(0.0, float(min_support) * (1 - 1e-9))
        fp = FPGrowth(itemsCol="items", minSupport=loose, minConfidence=0.0)
        if num_partitions:
            fp = fp.setNumPartitions(num_partitions)
        sets = fp.fit(items).freqItemsets.select(F.array_sort("items").alias("items"),
                                                  F.col("freq").alias("basket_count"))
        if max_len is not None:
            sets = sets.filter(F.size("items") <= max_len)
        sets = (sets.filter(_at_least(F.col("basket_count"), F.lit(n), min_support))
                .withColumn("support", F.col("basket_count").cast("double") / F.lit(float(n)))
                .checkpoint(eager=True))
    finally:
        items.unpersist()
    return sets, n


def _lift(c_union: Column, n: Column, c_left: Column, c_right: Column) -> Column:
    # One division of two products of counts (exact below 2**53), so equal
    # ratios give equal doubles and rank as ties.
    return ((c_union.cast("double") * n.cast("double"))
            / (c_left.cast("double") * c_right.cast("double")))


def _wide(count: Column) -> Column:
    return count.cast("decimal(20,0)")


def pair_rules(baskets: DataFrame, min_support: float = 0.0001, min_confidence: float = 0.05,
               min_lift: float = 1.05) -> DataFrame:
    """Directed one-dish-to-one-dish rules A -> B meeting all three thresholds."""
    # Baskets, single dishes and pairs are counted in turn; build the baskets once.
    checkpoint_dir(baskets.sparkSession)
    baskets = baskets.select("items").checkpoint()
    n_baskets = baskets.count()
    n = F.lit(n_baskets)
    dishes = F.array_distinct("items")
    singles = (baskets.select(F.explode(dishes).alias("_dish")).groupBy("_dish")
               .agg(F.count(F.lit(1)).alias("_c"))
               .filter(_at_least(F.col("_c"), n, min_support)))
    # Every basket lists its own pairs once, in both directions; they are
    # counted before they are shuffled.
    both = F.flatten(F.transform(dishes, lambda x: F.transform(
        F.filter(dishes, lambda y: y != x),
        lambda y: F.struct(x.alias("antecedent"), y.alias("consequent")))))
    directed = (baskets.select(F.explode(both).alias("_pair"))
                .groupBy("_pair.antecedent", "_pair.consequent")
                .agg(F.count(F.lit(1)).alias("basket_count"))
                .filter(_at_least(F.col("basket_count"), n, min_support)))
    a = singles.select(F.col("_dish").alias("antecedent"), F.col("_c").alias("_ca"))
    b = singles.select(F.col("_dish").alias("consequent"), F.col("_c").alias("_cb"))
    rules = directed.join(a, "antecedent").join(b, "consequent")
    c_ab, c_a, c_b = F.col("basket_count"), F.col("_ca"), F.col("_cb")
    kept = rules.filter(_at_least(c_ab, c_a, min_confidence)
                        & _at_least(_wide(c_ab) * _wide(n), _wide(c_a) * _wide(c_b), min_lift))
    return kept.select(
        "antecedent", "consequent", "basket_count",
        (c_ab.cast("double") / n.cast("double")).alias("support"),
        (c_ab.cast("double") / c_a.cast("double")).alias("confidence"),
        _lift(c_ab, n, c_a, c_b).alias("lift"))


def association_rules(itemsets: DataFrame, n_baskets: Column, min_lift: float = 1.0,
                      max_len: int | None = None) -> DataFrame:
    """Every split X -> Y of every frequent set of two or more dishes.

    Either side may hold several dishes; rules with lift below ``min_lift``
    are dropped and there is no confidence floor. ``itemsets`` must hold every
    subset of each listed set (true for frequent sets).
    """
    multi = itemsets.filter(F.size("items") >= 2)
    if max_len is not None:
        multi = multi.filter(F.size("items") <= max_len)
    n_splits = F.expr("(CAST(1 AS BIGINT) << size(items)) - 2")
    splits = multi.select("items", "basket_count",
                          F.explode(F.sequence(F.lit(1).cast("bigint"), n_splits)).alias("_mask"))

    def side(bit: int) -> Column:
        # Dish i of the sorted set goes left when bit i of the split mask is set.
        return F.expr(f"filter(items, (x, i) -> ((_mask >> i) & 1) = {bit})")

    rules = splits.select(side(1).alias("antecedents"), side(0).alias("consequents"),
                          "basket_count")
    lookup_x = itemsets.select(F.col("items").alias("antecedents"),
                               F.col("basket_count").alias("_cx"))
    lookup_y = itemsets.select(F.col("items").alias("consequents"),
                               F.col("basket_count").alias("_cy"))
    joined = rules.join(lookup_x, "antecedents").join(lookup_y, "consequents")
    c_s, c_x, c_y = F.col("basket_count"), F.col("_cx"), F.col("_cy")
    kept = joined.filter(_at_least(_wide(c_s) * _wide(n_baskets), _wide(c_x) * _wide(c_y),
                                   min_lift))
    return kept.select(
        "antecedents", "consequents", "basket_count",
        (c_s.cast("double") / n_baskets.cast("double")).alias("support"),
        (c_s.cast("double") / c_x.cast("double")).alias("confidence"),
        _lift(c_s, n_baskets, c_x, c_y).alias("lift"))


def mine_rules(baskets: DataFrame, min_support: float = 0.01, min_lift: float = 1.0,
               max_len: int | None = None) -> DataFrame:
    """Frequent sets then all association rules over the same baskets."""
    sets, n = mine_itemsets(baskets, min_support, max_len)
    return association_rules(sets, F.lit(n), min_lift, max_len)


def dish_list_text(items: Column) -> Column:
    """A dish list as display text: sorted names joined with ', '."""
    return F.array_join(F.array_sort(items), ", ")


def top_rules(rules: DataFrame, k: int = 40, digits: int = 3) -> DataFrame:
    """The strongest pair rules by lift, rounded for display, dish lists as text."""
    best = top_k(rules, (F.desc("lift"), F.asc("antecedent"), F.asc("consequent")), k)
    return best.select(
        "rank",
        F.col("antecedent").alias("antecedents"),
        F.col("consequent").alias("consequents"),
        round_even(F.col("support"), digits).alias("support"),
        round_even(F.col("confidence"), digits).alias("confidence"),
        round_even(F.col("lift"), digits).alias("lift"))


def best_pairings(rules: DataFrame) -> DataFrame:
    """Per single-dish antecedent, its highest-lift rule (ties by consequent text).

    A grouped ``min_by`` over (-lift, consequent text) picks the rule, so the
    choice is map-side combined even for a dish with very many rules.
    """
    single = rules.filter(F.size("antecedents") == 1).select(
        F.col("antecedents")[0].alias("dish"),
        dish_list_text(F.col("consequents")).alias("pairs_well_with"),
        "confidence", "lift")
    best = single.groupBy("dish").agg(F.min_by(
        F.struct("pairs_well_with", "confidence", "lift"),
        F.struct((-F.col("lift")).alias("neg_lift"), F.col("pairs_well_with"))).alias("r"))
    return best.select("dish", F.col("r.pairs_well_with").alias("pairs_well_with"),
                       round_even(F.col("r.confidence") * 100, 1).alias("pairing_confidence"),
                       F.col("r.lift").alias("lift"))
