"""Rows of large tables dealt to tasks by their number."""

from __future__ import annotations

from pyspark.sql import DataFrame

# About so many rows are grouped or sorted by one task.
ROWS_AT_ONCE = 250_000


def deal_rows(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Rows shuffled by ``keys`` for a grouping, join or window on them.

    Large tables (``count`` rows) are dealt into parts by their number of rows, so
    that a task's share doesn't grow with them; small ones are left as they are.
    """
    parts = -(-count // ROWS_AT_ONCE)
    spark = rows.sparkSession
    if parts <= spark.sparkContext.defaultParallelism:
        return rows
    # Fewer parts than usual would be shuffled once more by a join.
    return rows.repartition(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)
