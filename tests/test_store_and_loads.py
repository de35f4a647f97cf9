"""Versioned publishing, loads, export round trips, CSV ingest and the ETL."""

import os
from tiffin.sources import csv_io
from tiffin.sources.store import TableStore
from tiffin.sources.tables import read_star
from tests.helpers import table


def test_store_versions_and_appends(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    assert store.read("t") is None
    store.publish({"t": spark.createDataFrame([(1,), (2,)], "x int")})
    store.publish({"t": spark.createDataFrame([(3,)], "x int")}, mode="append")
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2, 3]
    store.publish({"t": spark.createDataFrame([(9,)], "x int")})
    assert [r.x for r in store.read("t").collect()] == [9]
    assert store.latest_version() == 3


def test_uncommitted_writes_are_invisible(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.publish({"t": spark.createDataFrame([(1,)], "x int")})
    # A run that wrote its data but stopped before committing.
    spark.createDataFrame([(5,)], "x int").write.parquet(f"{scratch}/store/data/stopped/t")
    assert [r.x for r in TableStore(spark, f"{scratch}/store").read("t").collect()] == [1]


def test_csv_ingest_positions_and_quarantine(spark, scratch):
    # Made-up raw export files for the test; the second holds a malformed record.
    os.makedirs(f"{scratch}/in")
    header = ("order_id,customer_id,restaurant,item,cuisine,price,quantity,veg_or_non_veg,"
              "order_date,order_time,delivery_time_min,rating_given\n")
    with open(f"{scratch}/in/part-1.csv", "w") as f:
        f.write(header + '1,CU1,"Cafe, Main",Idli,,50.00,2,Veg,2025-01-01,10:00,,\n'
                         '1,CU1,"Cafe, Main","Say ""cheese""",,,1,,2025-01-01,10:00,30.5,4\n')
    with open(f"{scratch}/in/part-2.csv", "w") as f:
        f.write(header + "2,CU2,R,Dosa,Tiffin,abc,1,Veg,2025-01-02,,,\n"
                         "3,CU3,R,Vada,Tiffin,20.00,1,Veg,2025-01-03,,,\n")
    rows, quarantine = csv_io.ingest_order_line_files(spark, f"{scratch}/in")
    got = sorted(rows.collect(), key=lambda r: r.src_order)
    assert [(r.order_id, r.item) for r in got] == [(1, "Idli"), (1, 'Say "cheese"'), (3, "Vada")]
    assert [r.src_order for r in got] == [1, 2, 4]
    assert got[0].restaurant == "Cafe, Main" and got[0].cuisine is None
    assert got[1].price is None and got[1].delivery_time_min == 30.5
    bad = quarantine.collect()
    assert len(bad) == 1 and bad[0].src_order == 3 and "abc" in bad[0].raw_record


def test_report_files(spark, sf001, scratch):
    from tiffin.plans import exports, jobs
    n = exports.export_sales_report(jobs.sales_report(spark, sf001), f"{scratch}/sales")
    back = spark.read.option("header", "true").csv(f"{scratch}/sales").collect()
    assert len(back) == n
    revenue = [float(r.revenue) for r in back]
    assert revenue == sorted(revenue, reverse=True)
    doc = jobs.dashboard_bundle(spark, sf001)
    assert exports.write_json_document(doc, f"{scratch}/bundle") == 1
    import glob
    import json
    files = [f for f in glob.glob(f"{scratch}/bundle/part-*") if not f.endswith(".crc")]
    assert len(files) == 1
    parsed = json.loads(open(files[0]).read())
    assert len(parsed) == 14 and parsed["kpis"]["total_orders"] > 0


def test_audit_counts_equal_the_stage_queries(spark, sf001):
    from tiffin.plans import jobs
    audit = {r.stage: r.rows for r in jobs.etl_audit(spark, sf001).collect()}
    assert audit["read_order_lines"] == jobs._t(spark, sf001, "order_lines").count()
    for stage in ("partner_lines", "clean_listings"):
        assert audit[stage] == getattr(jobs, stage)(spark, sf001).count()
    for stage in ("dim_restaurant", "dim_customer", "dim_food_item", "dim_time",
                  "fact_order_items", "fact_orders"):
        assert audit[stage] == getattr(jobs, "build_" + stage)(spark, sf001).count()


def test_refresh_keeps_rules_when_none_are_found(spark, sf001, scratch):
    from tiffin.plans import refresh
    star = read_star(spark, sf001)
    target = f"{scratch}/results"
    first = refresh.refresh_analytics(star, target).collect()
    assert first and all(r.updated_at is not None for r in first)
    # A support no dish set reaches: mining finds nothing, the stored rules stay.
    again = refresh.refresh_analytics(star, target, min_support=1.0).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))
    store = TableStore(spark, target)
    assert store.read("segments").count() > 0
