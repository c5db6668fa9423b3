"""The QA track on invented order lines with hand-written issues, and its report on the test tables."""

from __future__ import annotations

import datetime as dt
import os

from channelwise.config import DEFAULT_AS_OF
from channelwise.plans import qa, schema_check
from tests.helpers import staged

# Invented order lines: id, customer, time, channel, revenue, product.
LINES = [
    (" TXN1", "CUST1", "01/05/2026 10:00", "google ads", "10.00", "Lamp"),
    ("TXN1", "CUST2", "2026-05-01 10:00", "TikTok", "$1,000.50", "Sofa"),
    ("TXN2", "", "03/05/2026 09:30", " Email ", "N/A", "Rug"),
    ("txn2", "CUST4", "01/01/2099 00:00", None, "-5", "Rug"),
    (None, "CUST5", "31/02/2026 08:00", "Organic", "0.00", None),
]


def test_row_rules_on_invented_lines(spark):
    frame = staged(spark, "staging_orders", LINES)
    found = qa.row_issues(qa.working_frame(frame), qa.ROW_RULES + qa.MISSING_RULES, DEFAULT_AS_OF)
    assert sorted((r.rule, r.line_no, r.issue) for r in found.collect()) == sorted([
        ("qa_unparseable_timestamp", 3, "transaction_id TXN1: unparseable order_timestamp '2026-05-01 10:00'"),
        ("qa_unparseable_timestamp", 6, "transaction_id None: unparseable order_timestamp '31/02/2026 08:00'"),
        ("qa_unparseable_revenue", 4, "transaction_id TXN2: unparseable revenue 'N/A'"),
        ("qa_non_positive_revenue", 5, "transaction_id txn2: non-positive revenue -5.0"),
        ("qa_non_positive_revenue", 6, "transaction_id None: non-positive revenue 0.0"),
        ("qa_unexpected_channel", 3, "transaction_id TXN1: unexpected channel 'Tiktok'"),
        ("qa_unexpected_channel", 5, "transaction_id txn2: unexpected channel 'None'"),
        ("qa_future_dated", 5, "transaction_id txn2: future-dated order 2099-01-01 00:00:00"),
        ("qa_missing_critical", 4, "transaction_id TXN2: missing customer_id"),
        ("qa_missing_critical", 4, "transaction_id TXN2: missing revenue_clean"),
        ("qa_missing_critical", 5, "transaction_id txn2: missing channel"),
    ])


def test_repeated_ids_on_invented_lines(spark):
    frame = staged(spark, "staging_orders", LINES)
    assert [r.issue for r in qa.duplicate_raw_keys_frame(frame).collect()] == ["Duplicate transaction_id 'TXN2' appears 2 times"]
    clean = sorted(r.issue for r in qa.duplicate_clean_keys_frame(qa.working_frame(frame)).collect())
    assert clean == ["Duplicate transaction_id 'TXN1' in cleaned data"]


def test_revenue_outlier_names_mean_and_deviation(spark):
    frame = staged(spark, "staging_orders", [(f"T{i}", "C", "01/05/2026 10:00", "Email", "10" if i else "1010", "Lamp") for i in range(25)])
    found = qa.row_issues(qa.working_frame(frame), [r for r in qa.ROW_RULES if r.name == "qa_revenue_outlier"], DEFAULT_AS_OF)
    assert [r.issue for r in found.collect()] == ["transaction_id T0: revenue outlier 1010.0 (mean=50.00, std=200.00)"]


def test_positions_are_one_to_n(spark, small_dir):
    positions = sorted(r.position for r in qa.qa_report(spark, small_dir).collect())
    assert positions == list(range(1, len(positions) + 1))


def test_schema_messages_on_all_text_staging(spark, small_dir):
    msgs = [r.issue for r in qa.qa_report(spark, small_dir).orderBy("position").collect()][:7]
    assert msgs == [
        "transaction_id: expected nullable='NO', found 'YES'",
        "customer_id: expected nullable='NO', found 'YES'",
        "order_timestamp: expected type 'datetime', found 'varchar'",
        "order_timestamp: expected nullable='NO', found 'YES'",
        "channel: expected nullable='NO', found 'YES'",
        "revenue: expected type 'decimal', found 'varchar'",
        "revenue: expected nullable='NO', found 'YES'",
    ]


def test_missing_and_unexpected_columns(spark, small_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "staging_orders.parquet"))
    altered = rows.drop("product").withColumn("coupon", rows.revenue)
    described = schema_check.describe_frame(spark, altered)
    contract = spark.read.parquet(os.path.join(small_dir, "schema_contract.parquet"))
    missing = [tuple(r) for r in schema_check.missing_columns_frame(described, contract).collect()]
    unexpected = [tuple(r) for r in schema_check.unexpected_columns_frame(described, contract).collect()]
    assert missing == [("schema", "Missing column: product", 6)]
    assert unexpected == [("schema", "Unexpected column found: coupon", 9)]
    found = {r.rule: r["count"] for r in qa.all_issues(altered, described, contract).groupBy("rule").count().collect()}
    whole = {r.rule: r["count"] for r in qa.issues(spark, small_dir).groupBy("rule").count().collect()}
    row_rules = {"qa_duplicate_raw_keys", "qa_unparseable_revenue", "qa_revenue_outlier", "qa_missing_critical"}  # none judges the product
    assert {rule: found[rule] for rule in row_rules} == {rule: whole[rule] for rule in row_rules}


def test_rules_on_absent_columns_raise_nothing(spark, small_dir, scratch_dir):
    """A stored export without some columns: one schema issue for each, and no row issues from them."""
    rows = spark.read.parquet(os.path.join(small_dir, "staging_orders.parquet"))
    spark.read.parquet(os.path.join(small_dir, "schema_contract.parquet")).write.parquet(f"{scratch_dir}/schema_contract.parquet")
    rows.drop("product", "revenue", "transaction_id").write.parquet(f"{scratch_dir}/staging_orders.parquet")
    found = {(r.rule, r.k1): r["count"] for r in qa.issues(spark, scratch_dir).groupBy("rule", "k1").count().collect()}
    whole = {(r.rule, r.k1): r["count"] for r in qa.issues(spark, small_dir).groupBy("rule", "k1").count().collect()}
    judged = {"qa_unparseable_timestamp", "qa_unexpected_channel", "qa_future_dated", "qa_missing_critical"}
    assert {k: n for k, n in found.items() if k[0] in judged} == {k: n for k, n in whole.items() if k[0] in judged and k != ("qa_missing_critical", 3)}
    assert sum(n for (rule, _), n in found.items() if rule == "qa_missing_columns") == 3
    assert not {rule for rule, _ in found} - judged - {"qa_missing_columns", "qa_type_mismatch", "qa_nullability_mismatch"}
    assert qa.qa_revenue_outlier(spark, scratch_dir).count() == qa.qa_duplicate_clean_keys(spark, scratch_dir).count() == 0


def test_stage_summary_counts_total_even_when_empty(spark, small_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "staging_orders.parquet")).limit(0)
    contract = spark.read.parquet(os.path.join(small_dir, "schema_contract.parquet"))
    described = schema_check.describe_frame(spark, rows, required={"transaction_id", "customer_id", "order_timestamp", "channel", "revenue"})
    issues = qa.all_issues(rows, described, contract)
    rows = {r.stage: r.issues for r in qa.stage_summary_frame(issues).collect()}
    assert rows == {"total": 2, "schema": 2}


def test_order_flags_sorted_and_per_line(spark, small_dir):
    flags = qa.order_issue_flags(spark, small_dir).collect()
    keys = [(r.export_file, r.line_no) for r in flags]
    assert len(keys) == len(set(keys))
    assert all(r.rules == sorted(set(r.rules)) and r.rules for r in flags)


def test_qa_job_writes_report_and_prints_summary(spark, small_dir, scratch_dir, capsys):
    path, _ = qa.run_qa_report(spark, small_dir, scratch_dir, run_at=dt.datetime(2026, 7, 1, 9, 0, 0))
    printed = capsys.readouterr().out.splitlines()
    total = qa.qa_report(spark, small_dir).count()
    assert printed[0] == f"Total issues flagged: {total}"
    back = spark.read.option("header", True).option("escape", '"').csv(path)
    assert back.count() == total
    counts = [int(line.split()[-1]) for line in printed[1:-1]]
    assert counts == sorted(counts, reverse=True) and sum(counts) == total


def test_numbering_blocks_do_not_change_the_order(spark, small_dir):
    issues = qa.issues(spark, small_dir)
    whole = [(r.stage, r.issue) for r in qa.report_frame(issues).orderBy("position").collect()]
    blocked = [(r.stage, r.issue) for r in qa.report_frame(issues, lines_per_block=7).orderBy("position").collect()]
    assert blocked == whole
