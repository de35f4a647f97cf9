"""Small helpers for building test tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tiffin.sources import schemas


def table(spark, name: str, rows: list[tuple]):
    """A DataFrame with the declared schema of ``name``."""
    return spark.createDataFrame(rows, schemas.TABLES[name])


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(text: str) -> Decimal:
    return Decimal(text)


def line(order_id, customer, restaurant, item, flag="Veg", quantity=1, price="100.00",
         date="2025-01-10", time="12:00", src=0, cuisine="Curry"):
    """One raw order line (made-up values for tests)."""
    return (order_id, customer, restaurant, item, cuisine,
            None if price is None else Decimal(price), quantity, flag, d(date), time, None, None,
            src)


# 2025 fasting seasons as configured for the platform (priority, start, end, tag).
SEASONS_2025 = [
    (1, d("2025-03-30"), d("2025-04-07"), "Chaitra Navratri"),
    (2, d("2025-07-25"), d("2025-08-23"), "Shravan"),
    (3, d("2025-09-22"), d("2025-10-01"), "Sharad Navratri"),
    (4, d("2025-09-17"), d("2025-10-17"), "Purattasi"),
]
