"""Reports on exports, finance, campaigns, alerts and customers, on made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from channelwise.functions.parse import parse_date
from channelwise.plans import audits, reports
from channelwise.plans.load import load_alerts, load_orders, load_spend
from tests.helpers import channels, rows_of, staged


def _order(tid, when="01/05/2026 09:05", revenue="10.00", customer="CUST0000000001", channel="Google Ads"):
    return (tid, customer, when, channel, revenue, "Lamp")


def test_file_lateness_counts_replayed_lines_once(spark):
    at = dt.datetime(2026, 5, 3, 1, 30, 59)
    cells = ("Google Ads", "Spring", "1", "1")
    rows = staged(spark, "staging_spend", [
        ("spend_20260502_a.csv", 2, at, "02/05/2026", *cells),
        ("spend_20260502_a.csv", 2, at + dt.timedelta(hours=1), "02/05/2026", *cells),
        ("spend_20260502_a.csv", 3, at, "30/04/2026", *cells),
        ("spend_20260502_a.csv", 4, at, "soon", *cells),
        ("spend_20260231_a.csv", 2, at, "30/04/2026", *cells),
        ("spend_20260504_a.csv", 2, at, "04/05/2026", *cells),
    ])
    found = reports.file_lateness_frame(rows, "staging_spend", parse_date("spend_date")).drop("source_table", "loaded_at")
    assert rows_of(found) == rows_of([
        ("spend_20260231_a.csv", None, None, 1, None, 0),
        ("spend_20260502_a.csv", dt.date(2026, 5, 2), 1530, 3, 1, 1),
        ("spend_20260504_a.csv", dt.date(2026, 5, 4), -1350, 1, 0, 0),
    ])


def test_every_staged_row_has_one_outcome(spark):
    rows = staged(spark, "staging_orders", [
        _order("T1"), _order("T1"), _order("t1"), _order("T2", revenue=""), _order("T3", revenue="5"), _order("T3", revenue="x"),
        _order("T4", when="never", revenue="7"), _order("T5", channel="Radio", revenue="2"),
    ])
    assert rows_of(reports.revenue_reconciliation_frame(rows, channels(spark))) == rows_of([
        ("2026-05", "Google Ads", "loaded", 2, D(10), 1),
        ("2026-05", "Google Ads", "copy", 2, D(20), 0),
        ("2026-05", "Google Ads", "conflict", 2, D(5), 1),
        ("unknown", "Google Ads", "rejected", 1, D(7), 0),
        ("2026-05", "unknown", "rejected", 1, D(2), 0),
    ])


def _spend(spark, *rows):
    return load_spend(staged(spark, "staging_spend", list(rows)), channels(spark)).loaded


def test_campaign_days_are_running_missing_or_paused(spark):
    spend = _spend(
        spark, ("01/05/2026", "Google Ads", "Spring", "4", "3"), ("01/05/2026", "Google Ads", "Spring", "0", "0"),
        ("02/05/2026", "Google Ads", "Spring", "0", "0"), ("05/05/2026", "google_ads", "Spring", "1", "1"),
        ("05/05/2019", "Google Ads", "Spring", "9", "9"), ("05/05/2026", "Meta Ads", "Spring", "2", "1"))
    assert rows_of(reports.campaign_spend_frame(spend, channels(spark))) == rows_of([
        ("Google Ads", "Spring", dt.date(2026, 5, 1), dt.date(2026, 5, 5), 2, 1, D(5), D(4)),
        ("Meta Ads", "Spring", dt.date(2026, 5, 5), dt.date(2026, 5, 5), 0, 0, D(2), D(1)),
    ])


def test_alerts_are_compared_with_both_periods(spark):
    dim = channels(spark)
    orders = load_orders(staged(spark, "staging_orders", [
        _order("T1", "10/05/2026 23:59", "30"), _order("T2", "04/05/2026 00:00", ""), _order("T3", "03/05/2026 23:59", "8"), _order("T4", "26/04/2026 23:59", "99")]), dim).loaded
    spend = _spend(spark, ("10/05/2026", "Google Ads", "Spring", "10", "10"), ("27/04/2026", "Google Ads", "Spring", "4", "4"))
    alerts = load_alerts(staged(spark, "staging_alerts", [
        ("10/05/2026", "Google Ads", "roas", "No", "3", "1"), ("10/05/2026", "Google Ads", "CPA", "No", "1", "2"),
        ("10/05/2026", "Google Ads", "CTR", "No", "1", "2"), ("10/05/2026", "Email", "ROAS", "No", "1", "2")]), dim).loaded
    found = reports.alerts_recheck_frame(alerts, orders, spend, dim).select("channel_name", "metric", "actual_current", "actual_comparison", "agrees")
    assert rows_of(found) == rows_of([
        ("Google Ads", "roas", D(3), D(2), True), ("Google Ads", "CPA", D(5), D(4), False),
        ("Google Ads", "CTR", None, None, None), ("Email", "ROAS", None, None, None)])


def test_payback_follows_each_cohort(spark):
    dim = channels(spark)
    orders = load_orders(staged(spark, "staging_orders", [
        _order("T1", "01/05/2026 10:00", "10"), _order("T2", "01/06/2026 10:00", "30", customer=" CUST0000000001 ", channel="Email"),
        _order("T3", "02/05/2026 10:00", "", customer=""), _order("T4", "03/05/2026 10:00", "6", customer=""),
        _order("T5", "03/05/2026 10:00", "4", customer=reports.GUEST_ID, channel="Email"), _order("T6", "02/07/2026 10:00", "99")]), dim).loaded
    spend = _spend(spark, ("20/05/2026", "Google Ads", "Spring", "32", "32"))
    assert rows_of(reports.customer_payback_frame(orders, spend, dim)) == rows_of([
        ("2026-05", "Google Ads", 0, 3, 3, D(16), D(16), D(32), D("0.5")),
        ("2026-05", "Google Ads", 1, 3, 1, D(30), D(46), D(32), D("1.44")),
        ("2026-05", "Email", 0, 1, 1, D(4), D(4), D(0), None),
    ])


def test_spend_audits_find_only_the_bad_rows(spark, scratch_dir):
    staged(spark, "staging_spend", [
        ("31/12/2019", "Google Ads", "old", "1", "1"), ("01/01/2020", "Google Ads", "first", "1", "1"),
        ("01/07/2026", "Google Ads", "today", "1", "1"), ("02/07/2026", "Google Ads", "ahead", "1", "2"),
    ]).write.parquet(f"{scratch_dir}/staging_spend.parquet")
    channels(spark).write.parquet(f"{scratch_dir}/channels.parquet")
    assert sorted(r.campaign_name for r in audits.spend_out_of_range(spark, scratch_dir).collect()) == ["ahead", "old"]
    assert [r.campaign_name for r in audits.net_exceeds_raw(spark, scratch_dir).collect()] == ["ahead"]
