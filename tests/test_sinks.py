"""Writers and readers: warehouse load, dashboard refresh and CSV exports."""

from __future__ import annotations

import csv
import os

from channelwise.plans import load, metrics, warehouse
from channelwise.sources.csv_export import read_order_exports
from tests.helpers import rows_of


def test_warehouse_load_is_rerunnable(spark, small_dir, scratch_dir):
    root = os.path.join(scratch_dir, "wh")
    first = dict(warehouse.run_warehouse_load(spark, small_dir, root, namespace="cw_test"))
    orders_before = rows_of(spark.read.parquet(os.path.join(root, "orders")).drop("order_month"))
    second = dict(warehouse.run_warehouse_load(spark, small_dir, root, namespace="cw_test"))
    assert first == second
    staged = spark.read.parquet(os.path.join(small_dir, "staging_orders.parquet")).count()
    log = spark.read.parquet(os.path.join(root, "data_quality_log"))
    copies = log.filter("source_table = 'staging_orders' AND issue_type = 'exact_duplicate'").count() // 2
    assert staged == first["orders"] + first["orders_rejected"] + copies
    assert rows_of(spark.read.parquet(os.path.join(root, "orders")).drop("order_month")) == orders_before
    assert orders_before == rows_of(load.orders_load(spark, small_dir))
    assert log.count() == 2 * first["data_quality_log"]
    assert log.select("log_id").distinct().count() == log.count()
    assert first["channels"] == 4
    months = [d for d in os.listdir(os.path.join(root, "orders")) if d.startswith("order_month=")]
    assert months and all(len(d) == len("order_month=2026-01") for d in months)
    assert spark.sql("SELECT count(*) FROM cw_test.orders").first()[0] == first["orders"]


def test_dashboard_refresh_writes_extracts_and_views(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "dash")
    warehouse.run_dashboard_refresh(spark, small_dir, out)
    assert sorted(os.listdir(out)) == ["channel_scorecard", "daily_roas", "issue_breakdown", "kpi_totals", "monthly_revenue"]
    assert rows_of(spark.read.parquet(os.path.join(out, "channel_scorecard"))) == rows_of(metrics.channel_scorecard(spark, small_dir))
    assert rows_of(spark.table("daily_revenue")) == rows_of(metrics.daily_revenue(spark, small_dir))
    assert spark.table("daily_spend").count() > 0


def test_csv_exports_keep_exact_text(spark, scratch_dir):
    # Invented export lines, made up for this test.
    lines = [
        ["TXN1", "CUST1", "01/05/2026 09:05", " Google Ads ", "12.30", 'Lamp, "Brass"'],
        ["", "", "", "\tEmail", "", ""],
        ["TXN3", "CUST3 ", "1/5/2026 9:05", "Meta Ads", "$1,234.50", "Café Crème  "],
    ]
    with open(os.path.join(scratch_dir, "orders_20260501_s00.csv"), "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, lineterminator="\n")
        w.writerow(["Transaction ID", "Customer ID", "Order Timestamp", "Channel", "Revenue", "Product"])
        w.writerows(lines)
    with open(os.path.join(scratch_dir, "orders_20260502_s00.csv"), "w", encoding="utf-8") as fh:
        fh.write("Transaction ID,Customer ID,Order Timestamp,Channel,Revenue,Product\n")
    got = read_order_exports(spark, scratch_dir).orderBy("export_file", "line_no").collect()
    assert [tuple(r) for r in got] == [("orders_20260501_s00.csv", i + 2, *l) for i, l in enumerate(lines)]


def test_csv_line_numbers_span_file_splits(spark, scratch_dir):
    name = "orders_20260503_s00.csv"
    with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as fh:
        fh.write("Transaction ID,Customer ID,Order Timestamp,Channel,Revenue,Product\n")
        for i in range(20000):
            fh.write(f"TXN{i},CUST{i},01/05/2026 09:05,Email,{i}.00,Product {i}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = read_order_exports(spark, scratch_dir).select("line_no", "transaction_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20000
    assert all(r.transaction_id == f"TXN{r.line_no - 2}" for r in rows)
