"""Dense ids, baskets, frequent sets and rules against brute-force answers."""

import itertools
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from tiffin.operators import baskets
from tiffin.operators.ids import assign_dense_ids
from tests.helpers import table


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_dense_ids_follow_sort_order(spark, parts):
    rng = random.Random(parts)
    keys = [(rng.randint(0, 50), i) for i in range(500)]
    rng.shuffle(keys)
    df = spark.createDataFrame(keys, "a long, b long").repartition(parts)
    numbered = assign_dense_ids(df, ["a", "b"], "n", num_partitions=parts)
    got = sorted((r.a, r.b, r.n) for r in numbered.collect())
    assert [n for _, _, n in got] == list(range(1, 501))


def _baskets(spark, sets):
    return spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)],
                                 "order_id long, items array<string>")


def _brute_counts(sets):
    counts = {}
    for s in sets:
        for k in range(1, len(s) + 1):
            for sub in itertools.combinations(sorted(s), k):
                counts[sub] = counts.get(sub, 0) + 1
    return counts


def test_pair_rule_example(spark):
    b = _baskets(spark, [{"a", "b"}, {"a", "b"}, {"a"}, {"c"}])
    rules = {(r.antecedent, r.consequent): r for r in baskets.pair_rules(b).collect()}
    ab = rules[("a", "b")]
    assert ab.basket_count == 2 and ab.support == 0.5
    assert ab.confidence == pytest.approx(2 / 3) and ab.lift == pytest.approx(4 / 3)
    assert ("b", "a") in rules and rules[("b", "a")].lift == ab.lift


def test_baskets_top_n_drops_orders(spark):
    items = table(spark, "fact_order_items", [
        (1, 1, 1, 1, Decimal("1.00"), Decimal("1.00")),
        (2, 1, 2, 1, Decimal("1.00"), Decimal("1.00")),
        (3, 2, 1, 1, Decimal("1.00"), Decimal("1.00")),
        (4, 2, 2, 1, Decimal("1.00"), Decimal("1.00")),
        (5, 3, 1, 1, Decimal("1.00"), Decimal("1.00")),
        (6, 4, 3, 1, Decimal("1.00"), Decimal("1.00")),
        (6, 4, 3, 1, Decimal("1.00"), Decimal("1.00")),  # an exact repeat counts once
        (7, 5, 3, 0, Decimal("1.00"), Decimal("0.00")),  # zero quantity: not in the basket
    ])
    dishes = table(spark, "dim_food_item", [
        (1, "a", "x", "Veg", Decimal("1.00"), None, None),
        (2, "b", "x", "Veg", Decimal("1.00"), None, None),
        (3, "c", "x", "Veg", Decimal("1.00"), None, None)])
    all_b = {r.order_id: r.items for r in baskets.build_baskets(items, dishes, None).collect()}
    assert all_b == {1: ["a", "b"], 2: ["a", "b"], 3: ["a"], 4: ["c"]}
    top2 = baskets.build_baskets(items, dishes, top_n=2)
    assert {r.order_id: r.items for r in top2.collect()} == {1: ["a", "b"], 2: ["a", "b"],
                                                             3: ["a"]}
    # N drops to 3, lift of a -> b to 1, so no rule passes the 1.05 lift floor.
    assert baskets.pair_rules(top2).count() == 0


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(7)
    dishes = [f"d{i}" for i in range(8)]
    sets = [set(rng.sample(dishes, rng.randint(1, 5))) for _ in range(200)]
    got = {tuple(r.items): r.basket_count
           for r in baskets.frequent_itemsets(_baskets(spark, sets), 0.05).collect()}
    want = {k: v for k, v in _brute_counts(sets).items()
            if Fraction(v, len(sets)) >= Fraction(1, 20)}
    assert got == want


def test_support_threshold_is_inclusive(spark):
    # 3 of 300 baskets hold {x, y}: support exactly 0.01.
    sets = [{"x", "y"}] * 3 + [{"z"}] * 297
    got = {tuple(r.items) for r in baskets.frequent_itemsets(_baskets(spark, sets), 0.01).collect()}
    assert ("x", "y") in got


def _brute_rules(sets, min_support, min_lift):
    n = len(sets)
    counts = _brute_counts(sets)
    out = {}
    for s, c in counts.items():
        if len(s) < 2 or Fraction(c, n) < Fraction(str(min_support)):
            continue
        for k in range(1, len(s)):
            for x in itertools.combinations(s, k):
                y = tuple(i for i in s if i not in x)
                lift = Fraction(c * n, counts[x] * counts[y])
                if lift >= Fraction(str(min_lift)):
                    out[(x, y)] = (c, float(Fraction(c, counts[x])), float(lift))
    return out


def test_association_rule_example(spark):
    b = _baskets(spark, [{"a", "b", "c"}, {"a", "b", "c"}, {"a", "b"}, {"d"}])
    rules = baskets.mine_rules(b, min_support=0.5, min_lift=1.0)
    assert rules.count() == 12


def test_association_rules_match_brute_force(spark):
    rng = random.Random(11)
    dishes = [f"d{i}" for i in range(7)]
    sets = [set(rng.sample(dishes, rng.randint(1, 4))) for _ in range(150)]
    got = {(tuple(r.antecedents), tuple(r.consequents)): (r.basket_count, r.confidence, r.lift)
           for r in baskets.mine_rules(_baskets(spark, sets), 0.04, 1.0).collect()}
    want = _brute_rules(sets, 0.04, 1.0)
    assert got.keys() == want.keys()
    for key, (c, conf, lift) in want.items():
        assert got[key][0] == c
        assert got[key][1] == pytest.approx(conf) and got[key][2] == pytest.approx(lift)


def test_best_pairing_ties_and_commas(spark):
    rules = spark.createDataFrame([
        (["Dosa, Masala"], ["Tea"], 5, 0.1, 0.5, 2.0),
        (["Dosa, Masala"], ["Coffee"], 5, 0.1, 0.25, 2.0),
        (["Dosa, Masala"], ["Vada"], 5, 0.1, 0.9, 1.5),
        (["Idli", "Vada"], ["Tea"], 5, 0.1, 0.9, 9.0),
    ], "antecedents array<string>, consequents array<string>, basket_count long, "
       "support double, confidence double, lift double")
    got = baskets.best_pairings(rules).collect()
    assert len(got) == 1
    assert (got[0].dish, got[0].pairs_well_with, got[0].pairing_confidence) == (
        "Dosa, Masala", "Coffee", 25.0)


def test_top_rules_rank_and_round(spark):
    rules = spark.createDataFrame([
        ("a", "b", 1, 0.12345, 0.5, 3.0), ("b", "a", 1, 0.12345, 0.25, 3.0),
        ("c", "d", 1, 0.1, 0.1, 1.23456)],
        "antecedent string, consequent string, basket_count long, support double, "
        "confidence double, lift double")
    got = [(r.rank, r.antecedents, r.support, r.lift)
           for r in baskets.top_rules(rules, 2).orderBy("rank").collect()]
    assert got == [(1, "a", 0.123, 3.0), (2, "b", 0.123, 3.0)]
