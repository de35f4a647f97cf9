"""Running order totals: a stop and restart gives the uninterrupted result."""

from decimal import Decimal

from tiffin.streaming.order_totals import (compact_order_totals, order_totals, read_order_totals,
                                           run_until_caught_up)
from tests.helpers import line, table


def test_restart_counts_each_line_once(spark, scratch):
    # Made-up order lines arriving in three files; order 1 gets a late line.
    waves = [
        [line(1, "C", "P", "Idli", quantity=2, price="10.00", src=0),
         line(2, "C", "P", "Dosa", price=None, src=1),
         line(3, "C", "Other", "Vada", src=2)],
        [line(2, "C", "P", "Dosa", price=None, src=3)],
        [line(1, "C", "P", "Tea", quantity=1, price="5.50", src=10, date="2025-02-01")],
    ]
    partners = table(spark, "partners", [(1, "P")])
    landing, ckpt, out = f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/out"
    table(spark, "order_lines", waves[0]).coalesce(1).write.parquet(f"{landing}/w1")
    run_until_caught_up(spark, f"{landing}/*", partners, ckpt, out)
    # Restarting with nothing new must not count anything twice.
    run_until_caught_up(spark, f"{landing}/*", partners, ckpt, out)
    assert compact_order_totals(spark, out) >= 0
    table(spark, "order_lines", waves[1]).coalesce(1).write.parquet(f"{landing}/w2")
    table(spark, "order_lines", waves[2]).coalesce(1).write.parquet(f"{landing}/w3")
    run_until_caught_up(spark, f"{landing}/*", partners, ckpt, out, max_files_per_trigger=1)
    got = {r.order_id: r for r in read_order_totals(spark, out).collect()}
    everything = table(spark, "order_lines", [r for w in waves for r in w])
    want = {r.order_id: r for r in order_totals(everything, partners).collect()}
    assert got == want
    # A snapshot taken now reads the same as the batches it summarises.
    compact_order_totals(spark, out)
    assert {r.order_id: r for r in read_order_totals(spark, out).collect()} == want
    assert (got[1].lines, got[1].units, got[1].gross_amount, got[1].last_src_order) == (
        2, 3, Decimal("25.50"), 10)
    assert got[2].gross_amount == Decimal("300.00") and 3 not in got
