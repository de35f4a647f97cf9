"""Report bundles: mining summary, mining report and the platform dashboard document.

Each section is its own aggregate collected into one array by a scalar
subquery, so the one-row bundle is assembled without joining sections
against each other. Sections are small by construction (top-k lists,
per-month, per-season, per-segment rows).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators import analytics, baskets, lines, ranking, segments
from tiffin.operators.summaries import summarize_orders
from tiffin.session import checkpoint_dir
from tiffin.sources.tables import Star


def _section(df: DataFrame, fields: Sequence[str], order: Sequence[Column] = ()) -> Column:
    """The rows of ``df`` as an array of structs, ordered by ``order`` when given."""
    value = F.struct(*[F.col(f) for f in fields])
    if not order:
        return df.select(F.collect_list(value)).scalar()
    keyed = F.struct(F.struct(*order).alias("k"), value.alias("v"))
    return df.select(F.transform(F.array_sort(F.collect_list(keyed)),
                                 lambda e: e["v"])).scalar()


def _one_row(spark: SparkSession, sections: Mapping[str, Column]) -> DataFrame:
    return spark.range(1).select(*[col.alias(name) for name, col in sections.items()])


def mining_summary(star: Star, segment_rows: DataFrame | None = None,
                   k_rules: int = 15) -> DataFrame:
    """Top rules, segment summary, discount impact and seasonal trend in one row.

    ``segment_rows`` is a ``customer_segments`` result; it is computed when not given.
    """
    spark = star.fact_orders.sparkSession
    rules = baskets.top_rules(baskets.pair_rules(baskets.build_baskets(
        star.fact_order_items, star.dim_food_item)), k_rules)
    if segment_rows is None:
        segment_rows = segments.customer_segments(star.fact_orders, star.dim_customer)
    summary = segments.segment_summary(segment_rows)
    label_pos = F.array_position(F.array(*[F.lit(x) for x in segments.SEGMENT_LABELS]),
                                 F.col("segment"))
    return _one_row(spark, {
        "top_rules": _section(rules, ["rank", "antecedents", "consequents", "support",
                                      "confidence", "lift"], [F.col("rank")]),
        "segments": _section(summary, ["segment", "customers", "avg_recency", "avg_frequency",
                                       "avg_monetary"], [label_pos, F.col("segment")]),
        "discount_impact": _section(analytics.discount_impact(star.fact_orders),
                                    ["has_discount", "orders", "avg_order_value", "avg_items"],
                                    [F.col("has_discount")]),
        "season_trend": _section(analytics.season_veg_trend(star.fact_orders),
                                 ["veg_season_tag", "total_orders", "veg_orders", "veg_pct"],
                                 [F.col("veg_season_tag")]),
    })


def suggest_action(lift: Column, confidence: Column) -> Column:
    """Merchandising suggestion for a rule from its strength."""
    return (F.when((lift >= 2.0) & (confidence >= 0.3), F.lit("Offer as a combo"))
            .when(lift >= 1.5, F.lit("Cross-sell on the dish page"))
            .otherwise(F.lit("Show as a related dish")))


def mining_report(star: Star, segment_rows: DataFrame | None = None, k_rules: int = 40,
                  actions: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Top pair rules, each with a suggested action, and the segment summary.

    ``actions`` (antecedents, consequents, action) overrides the suggestion
    for chosen rules.
    """
    rules = baskets.top_rules(baskets.pair_rules(baskets.build_baskets(
        star.fact_order_items, star.dim_food_item)), k_rules)
    report = rules.withColumn("action", suggest_action(F.col("lift"), F.col("confidence")))
    if actions is not None:
        report = (report.join(actions.withColumnRenamed("action", "_chosen"),
                              ["antecedents", "consequents"], "left")
                  .withColumn("action", F.coalesce(F.col("_chosen"), F.col("action")))
                  .drop("_chosen"))
    if segment_rows is None:
        segment_rows = segments.customer_segments(star.fact_orders, star.dim_customer)
    return report.orderBy("rank"), segments.segment_summary(segment_rows)


def dashboard_bundle(star: Star, segment_rows: DataFrame | None = None) -> DataFrame:
    """One JSON document (column ``bundle``) with the fourteen platform sections."""
    spark = star.fact_orders.sparkSession
    o, c, rs, d, i = (star.fact_orders, star.dim_customer, star.dim_restaurant,
                      star.dim_food_item, star.fact_order_items)
    # The four dish rankings share one small aggregate, materialised once.
    checkpoint_dir(spark)
    enriched = ranking.dish_units(lines.enrich_lines(i, o, d)).checkpoint(eager=True)
    # So do the figures on orders: one summary by restaurant and month, one by customer.
    per_month = summarize_orders(
        o, "restaurant_id", F.trunc("order_date", "month").alias("order_date"), "order_time_slot",
        "veg_season_tag", "is_veg_order", "discount_pct").checkpoint()
    per_customer = summarize_orders(o, "customer_id", "veg_season_tag", "is_veg_order").select(
        "customer_id", "veg_season_tag", "is_veg_order", "orders", "final_amount").checkpoint()
    if segment_rows is None:
        segment_rows = segments.customer_segments(o, c)
    parts: dict[str, DataFrame] = {
        "monthly_veg_trend": analytics.monthly_veg_trend(per_month),
        "season_veg_trend": analytics.season_veg_trend(per_month),
        "diet_season_trend": analytics.diet_season_trend(per_customer, c),
        "discount_impact": analytics.discount_impact(per_month),
        "revenue_by_cuisine": analytics.revenue_by_cuisine(per_month, rs),
        "revenue_by_city": analytics.revenue_by_city(per_customer, c),
        "orders_by_time_slot": analytics.orders_by_time_slot(per_month),
        "top_items": ranking.top_items(enriched),
        "top_veg_season_items": ranking.top_veg_season_items(enriched),
        "market_basket_rules": baskets.top_rules(baskets.pair_rules(
            baskets.build_baskets(i, d))),
        "top_items_by_month": ranking.top_items_by_month(enriched),
        "top_items_by_weekday": ranking.top_items_by_weekday(enriched),
        "segment_summary": segments.segment_summary(segment_rows),
    }
    kpis = analytics.platform_kpis(per_month, c, rs)
    sections: dict[str, Column] = {
        "kpis": kpis.select(F.struct(*[F.col(f) for f in kpis.columns])).scalar()}
    for name, df in parts.items():
        sections[name] = _section(df, df.columns)
    doc = _one_row(spark, sections)
    return doc.select(F.to_json(F.struct(*[F.col(n) for n in sections]),
                                {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
                                 "dateFormat": "yyyy-MM-dd",
                                 "ignoreNullFields": "false"}).alias("bundle"))
