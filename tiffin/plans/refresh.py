"""Scheduled refresh of the mined results: basket rules and customer segments.

Rules are mined over every line and segments over every ordering customer.
A result replaces the stored one only when it was computed without error and,
for rules, holds at least one rule; otherwise the stored version stays. New
results are written first and committed together, so readers switch at once.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tiffin.operators import baskets, segments
from tiffin.sources import schemas
from tiffin.sources.store import REPLACE, TableStore, rows_observed
from tiffin.sources.tables import Star

_log = logging.getLogger(__name__)


def refresh_analytics(star: Star, target: str, min_support: float = 0.01,
                      min_lift: float = 1.0) -> DataFrame:
    """Re-mine rules and recompute segments; returns the stored rules afterwards."""
    spark = star.fact_orders.sparkSession
    store = TableStore(spark, target)
    started = dt.datetime.now(dt.timezone.utc)
    stamp = F.lit(started).cast("timestamp")
    run = f"{started:%Y%m%dT%H%M%S}-refresh-{uuid.uuid4().hex[:12]}"
    written = []

    try:
        all_baskets = baskets.build_baskets(star.fact_order_items, star.dim_food_item,
                                            top_n=None)
        rules = baskets.mine_rules(all_baskets, min_support, min_lift).withColumn(
            "updated_at", stamp).select(*schemas.columns_of("rules"))
        written.append(_stage(store, run, "rules", rules))
    except Exception:
        _log.exception("Mining rules failed; the stored rules stay")
    try:
        segs = segments.customer_segments(star.fact_orders, star.dim_customer).withColumn(
            "updated_at", stamp).select(*schemas.columns_of("segments"))
        written.append(_stage(store, run, "segments", segs))
    except Exception:
        _log.exception("Clustering customers failed; the stored segments stay")
    kept = [w for w in written if w[0] == "segments" or w[3] > 0]
    if kept:
        store.commit(run, kept)
    current = store.read("rules", schemas.RULES)
    return current if current is not None else spark.createDataFrame([], schemas.RULES)


def _stage(store: TableStore, run: str, name: str, df: DataFrame):
    obs = Observation(f"{name}_{run}")
    path = f"{store.root}/data/{run}/{name}"
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return name, REPLACE, path, rows_observed(obs)
