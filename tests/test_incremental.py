"""Batches of order lines added to an existing star."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import SEASONS_2025, line, table
from tiffin.plans import incremental
from tiffin.plans.incremental import GrowingStar

# Made-up lines: orders 1 and 2 get late lines, order 3 is no partner's, customer B is first
# seen on a later line than C, and one order has no customer.
LINES = [
    line(1, "C", "Spice", "Dosa", src=1, price="350.00"),
    line(2, "C", "Spice", "Idli", src=2),
    line(3, "X", "Other", "Soup", src=3),
    line(4, None, "Spice", "Vada", src=4, price=None),
    line(1, "B", "Spice", "Egg Roll", flag="Non-veg", src=5, price="100.00"),
    line(5, "B", "Hut", "Dosa", src=6, date="2025-09-25"),
    line(2, "A", "Hut", "Idli", src=7, quantity=4),
    line(5, "B", "Hut", "Dosa", src=8, date="2025-09-25"),
    line(6, "A", "Hut", "Vada", src=9),
]


def inputs(spark):
    return (table(spark, "order_lines", LINES),
            table(spark, "partners", [(7, "Spice"), (2, "Hut")]),
            table(spark, "seasons", SEASONS_2025))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def loaded(spark, scratch, cuts, orders_per_part=2):
    lines, partners, seasons = inputs(spark)
    star = GrowingStar(spark, f"{scratch}/star", orders_per_part)
    for low, high in zip([0, *cuts], [*cuts, 99], strict=True):
        star.add(lines.where(F.col("src_order").between(low + 1, high)), partners, seasons)
    return star


def test_values_of_a_corrected_order(spark, scratch):
    star = loaded(spark, scratch, [4])
    found = {r.order_id: r for r in star.fact_orders().collect()}
    assert sorted(found) == [1, 2, 4, 5, 6]
    assert {k: r.customer_id for k, r in found.items()} == {1: 1, 2: 1, 4: None, 5: 2, 6: 3}
    first = found[1]
    assert (first.item_count, first.is_veg_order, str(first.gross_amount), str(first.discount_pct),
            str(first.final_amount)) == (2, 0, "450.00", "10.00", "405.00")
    assert found[2].restaurant_id == 7 and str(found[2].gross_amount) == "500.00"


def test_repeated_batch_changes_nothing(spark, scratch):
    star = loaded(spark, scratch, [4])
    before, version = rows(star.fact_orders()), star.store.latest_version()
    lines, partners, seasons = inputs(spark)
    assert star.add(lines.where("src_order > 4"), partners, seasons) == 0
    assert star.add(lines.limit(0), partners, seasons) == 0
    assert rows(star.fact_orders()) == before and star.store.latest_version() == version


def test_stopped_batch_leaves_nothing_and_can_be_repeated(spark, scratch, monkeypatch):
    expected = rows(loaded(spark, f"{scratch}/whole", [4]).fact_orders())
    lines, partners, seasons = inputs(spark)
    star = GrowingStar(spark, f"{scratch}/star", 2)
    star.add(lines.where("src_order <= 4"), partners, seasons)
    before = rows(star.fact_orders())

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(incremental.TableStore, "commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            star.add(lines.where("src_order > 4"), partners, seasons)
    assert rows(star.fact_orders()) == before
    assert star.dim_food_item().count() == 3
    star.add(lines.where("src_order > 4"), partners, seasons)
    assert rows(star.fact_orders()) == expected


def test_only_touched_parts_are_rewritten(spark, scratch):
    star = loaded(spark, scratch, [8])
    parts = star.store.part_paths("fact_orders")
    runs = {k: path.split("/data/")[1].split("/")[0] for k, path in parts.items()}
    assert sorted(runs) == [0, 1, 2, 3] and runs[3] not in {runs[0], runs[1], runs[2]}
