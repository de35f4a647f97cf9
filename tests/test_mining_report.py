"""The mining report and its two CSV files, from made-up orders with known rules."""

import csv
import glob

from tests.helpers import d, money, table
from tiffin.plans import jobs


def written(pattern: str) -> list[dict]:
    rows = []
    for path in glob.glob(pattern, recursive=True):
        with open(path, newline="", encoding="utf-8") as f:
            rows += csv.DictReader(f)
    return rows


def test_report_rows_and_files(spark, scratch, monkeypatch):
    # Tea and Bun always come together, Dosa and Chutney in three of four orders.
    carts = [(1, 2)] * 4 + [(3, 4)] * 3 + [(3,), (5,), (5,), (5,), (5,)]
    tables = {
        "dim_food_item": [(k, x, "c", "Veg", money("10"), None, None) for k, x in enumerate(
            ("Tea", "Bun", "Dosa", "Chutney", "Soup"), 1)],
        "fact_order_items": [(10 * k + i, k, i, 1, money("10"), money("10"))
                             for k, cart in enumerate(carts) for i in cart],
        "fact_orders": [(k, k % 6, 1, d("2025-01-01").replace(day=k + 1), "Night", "Regular", 1, 1,
                         money("10"), money("0"), money("0"), money("0"), money(str(10 * k)), None,
                         None) for k in range(len(carts))],
        "dim_customer": [(k, f"n{k}", None, None, "x", "Flexitarian", None) for k in range(6)],
        "dim_restaurant": [(1, "r", "x", "c", None, 1, 1, None)]}
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(f"{scratch}/{name}.parquet")
    monkeypatch.setattr(jobs, "_work_folder", lambda *_: f"{scratch}/out")
    rules = [(r.rank, r.antecedents, r.consequents, r.confidence, r.lift, r.action)
             for r in jobs.mining_report(spark, scratch).orderBy("rank").collect()]
    assert rules == [(1, "Bun", "Tea", 1.0, 3.0, "Offer as a combo"),
                     (2, "Chutney", "Dosa", 1.0, 3.0, "Offer as a combo"),
                     (3, "Dosa", "Chutney", 0.75, 3.0, "Offer as a combo"),
                     (4, "Tea", "Bun", 1.0, 3.0, "Offer as a combo")]
    assert [(int(r["rank"]), r["antecedents"], r["action"]) for r in sorted(
        written(f"{scratch}/out/rules/**/*.csv"), key=lambda r: int(r["rank"]))] == [
        (x[0], x[1], x[5]) for x in rules]
    assert sum(int(r["customers"]) for r in written(f"{scratch}/out/segments/**/*.csv")) == 6
