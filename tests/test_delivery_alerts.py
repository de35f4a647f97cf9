"""Late-delivery alerts: any cut into batches gives the same result."""

import pytest

from tests.helpers import d, line, table
from tiffin.streaming.delivery_alerts import (catch_up_delivery_alerts, read_delivery_alerts,
                                              too_late_lines)


def timed(order, restaurant, date, minutes, src):
    row = list(line(order, "C", restaurant, "Idli", date=date, src=src))
    row[10] = minutes
    return tuple(row)


# Made-up order lines in the order of their arrival.
LINES = [
    timed(1, "P", "2025-01-01", 50.0, 0),
    timed(2, "P", "2025-01-01", 20.0, 1),
    timed(2, "P", "2025-01-01", 20.0, 1),
    timed(3, "P", "2025-01-01", None, 2),
    timed(9, "Other", "2025-03-02", 90.0, 3),
    timed(3, "P", "2025-01-01", 46.0, 4),     # 60 days after the latest day: still counts
    timed(10, "Other", "2025-03-03", None, 5),
    timed(4, "P", "2025-01-01", 99.0, 6),     # 61 days: too late
    timed(5, "P", "2025-01-02", 45.0, 7),
    timed(6, "P", "2025-05-01", 80.0, 8),
    timed(7, "P", "2024-12-01", 80.0, 9),     # too late, and the first line of its day
]


@pytest.mark.parametrize("cuts", [[11], [4, 5, 11], [1, 3, 6, 7, 9, 10, 11]])
def test_alerts_do_not_depend_on_batches(spark, scratch, cuts):
    partners = table(spark, "partners", [(1, "P"), (2, "P")])
    landing, output = f"{scratch}/landing", f"{scratch}/out"
    for k, (a, b) in enumerate(zip([0, *cuts], cuts)):
        table(spark, "order_lines", LINES[a:b]).coalesce(1).write.parquet(f"{landing}/w{k}")
        catch_up_delivery_alerts(spark, f"{landing}/*", partners, f"{scratch}/state", output)
    got = {tuple(r) for r in read_delivery_alerts(spark, output).collect()}
    assert got == {("P", d("2025-01-01"), 3, 2, True), ("P", d("2025-01-02"), 1, 0, False),
                   ("P", d("2025-05-01"), 1, 1, False)}
    late = too_late_lines(table(spark, "order_lines", LINES), output)
    assert sorted(r.order_id for r in late.collect()) == [4, 7]


def test_no_lines_give_no_alerts(spark, scratch):
    assert read_delivery_alerts(spark, f"{scratch}/out").count() == 0
