"""File outputs of the reports: sorted CSV exports and the dashboard document.

Each writer takes a new folder and never replaces an existing one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tiffin.sources.csv_io import write_csv


def export_sales_report(report: DataFrame, path: str) -> int:
    """Headered CSV of the sales report, by revenue descending then restaurant id."""
    return write_csv(report.orderBy(F.desc("revenue"), F.asc("restaurant_id")), path)


def export_denormalized_orders(orders: DataFrame, path: str) -> int:
    """Headered CSV of the flat order export, sorted by order id."""
    return write_csv(orders, path, order_by=["order_id"])


def export_mining_report(rules: DataFrame, summary: DataFrame, path: str) -> dict[str, int]:
    """The rules-with-actions and the segment summary as two CSV folders."""
    return {"rules": write_csv(rules, f"{path}/rules", order_by=["rank"]),
            "segments": write_csv(summary, f"{path}/segments")}


def write_json_document(bundle: DataFrame, path: str, column: str = "bundle") -> int:
    """Write a one-row document column as a single JSON text file."""
    obs = Observation(f"doc_{uuid.uuid4().hex[:8]}")
    (bundle.select(column).observe(obs, F.count(F.lit(1)).alias("rows"))
     .coalesce(1).write.text(path))
    return int(obs.get["rows"])
