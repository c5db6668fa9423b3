"""Warehouse loads on small hand-made exports, including odd rows."""

from __future__ import annotations

import datetime as dt
import decimal

from channelwise.plans.load import load_alerts, load_orders, load_spend, typed_orders_frame
from channelwise.plans.metrics import channel_roas_frame, daily_revenue_frame, daily_roas_frame, daily_spend_frame
from tests.helpers import channels, staged

D = decimal.Decimal
ORDER = ("TXN1", "CUST0000000001", "01/05/2026 09:05", "Google Ads", "10.00", "Lamp")


def _order(**kw):
    cols = ["transaction_id", "customer_id", "order_timestamp", "channel", "revenue", "product"]
    base = dict(zip(cols, ORDER))
    base.update(kw)
    return tuple(base[c] for c in cols)


def test_conflicting_versions_are_all_quarantined(spark):
    rows = staged(spark, "staging_orders", [ORDER, _order(revenue="11.00"), _order(transaction_id="txn1", product="Replacement"), _order(transaction_id="TXN2")])
    result = load_orders(rows, channels(spark))
    assert [r.transaction_id for r in result.loaded.collect()] == ["TXN2"]
    rejected = result.rejected.collect()
    assert len(rejected) == 3 and all(r.reasons == ["conflicting_transaction_id"] for r in rejected)


def test_copies_differing_in_case_keep_the_first_row(spark):
    rows = staged(spark, "staging_orders", [("b.csv", 5) + _order(channel="EMAIL"), ("a.csv", 9) + _order(channel="Email")])
    typed = typed_orders_frame(rows, channels(spark)).collect()
    assert [(r.export_file, r.line_no, r.channel_id) for r in typed] == [("a.csv", 9, 3)]


def test_order_cells_that_reject_and_that_load(spark):
    rows = staged(
        spark,
        "staging_orders",
        [
            _order(transaction_id="T1", channel="google_ads"),
            _order(transaction_id="T2", revenue="$1,234.50"),
            _order(transaction_id="T3", revenue=""),
            _order(transaction_id="T4", revenue="1.005"),
            _order(transaction_id="T5", revenue="100000000"),
            _order(transaction_id="T6", customer_id=None),
            _order(transaction_id="T7", order_timestamp="31/02/2026 09:05"),
            _order(transaction_id="T8", product="  Lamp\t"),
            _order(transaction_id="T9", product=None),
            _order(transaction_id="T10-TOO-LONG-FOR-THE-KEY"),
            _order(transaction_id="T11", revenue="   "),
            _order(transaction_id="T12", channel=" ORGANIC "),
        ],
    )
    result = load_orders(rows, channels(spark))
    loaded = {r.transaction_id: r for r in result.loaded.collect()}
    rejected = {r.transaction_id: r.reasons for r in result.rejected.collect()}
    assert rejected == {
        "T1": ["unknown_channel"],
        "T2": ["bad_revenue"],
        "T5": ["bad_revenue"],
        "T6": ["missing_customer_id"],
        "T7": ["bad_order_timestamp"],
        "T9": ["missing_product"],
        "T10-TOO-LONG-FOR-THE-KEY": ["transaction_id_too_long"],
    }
    assert loaded["T3"].revenue is None and loaded["T11"].revenue is None
    assert loaded["T4"].revenue == D("1.01")
    assert loaded["T8"].product == "Lamp\t"
    assert loaded["T12"].channel_id == 4


def test_spend_channels_and_amounts(spark):
    rows = staged(
        spark,
        "staging_spend",
        [
            ("01/05/2026", "google_ads", "Brand | A #1", "10.00", "8.00"),
            ("2026-05-01", "META ADS", "Brand | A #2", "0.00", "5.00"),
            ("01/05/2026", "Email", "Brand | A #3", "1.00", "1.00"),
            ("01/05/2026", "Google Ads", "Brand | A #4", "-1.00", "1.00"),
            ("31/04/2026", "Google Ads", "Brand | A #5", "1.00", "1.00"),
            ("01/05/2026", "Google Ads", None, "1.00", "n/a"),
        ],
    )
    result = load_spend(rows, channels(spark))
    loaded = sorted((r.campaign_name, r.channel_id, r.raw_spend) for r in result.loaded.collect())
    assert loaded == [("Brand | A #1", 1, D("10.00")), ("Brand | A #2", 2, D("0.00"))]
    reasons = sorted(tuple(r.reasons) for r in result.rejected.collect())
    assert reasons == [
        ("bad_spend_date",),
        ("channel_not_paid_or_unknown",),
        ("missing_campaign_name", "bad_net_spend"),
        ("negative_raw_spend",),
    ]


def test_alert_dates_in_both_formats_and_flags(spark):
    rows = staged(
        spark,
        "staging_alerts",
        [
            ("2026-05-01", "Meta Ads", "ROAS", " yes ", "1.50", "2"),
            ("01/05/2026", "meta ads", "CPA", "Y", "3.00", "1"),
            ("01/05/2026", "TikTok", "CPA", None, "3.00", "1"),
            ("01/05/2026", "Google Ads", "CTR", "No", "3%", "1"),
        ],
    )
    result = load_alerts(rows, channels(spark))
    loaded = sorted((r.alert_date, r.channel_id, r.metric, r.old_alert) for r in result.loaded.collect())
    assert loaded == [(dt.date(2026, 5, 1), 2, "CPA", 0), (dt.date(2026, 5, 1), 2, "ROAS", 1)]
    assert sorted(tuple(r.reasons) for r in result.rejected.collect()) == [("bad_current_period_value",), ("unknown_channel",)]


def test_metrics_count_each_amount_once(spark):
    ch = channels(spark)
    orders = load_orders(
        staged(spark, "staging_orders", [_order(transaction_id="A", revenue="2.01"), _order(transaction_id="B", revenue="")]), ch
    ).loaded
    spend = load_spend(
        staged(
            spark,
            "staging_spend",
            [("01/05/2026", "Google Ads", f"C{i}", "1.00", v) for i, v in enumerate(["1.00", "0.50", "0.50"])],
        ),
        ch,
    ).loaded
    roas = daily_roas_frame(daily_revenue_frame(orders, ch), daily_spend_frame(spend, ch)).collect()
    assert [(r.total_revenue, r.total_net_spend, r.roas) for r in roas] == [(D("2.01"), D("2.00"), D("1.01"))]
    daily = daily_revenue_frame(orders, ch).collect()
    assert [(r.total_revenue, r.order_count) for r in daily] == [(D("2.01"), 2)]
    by_channel = {r.channel_name: r for r in channel_roas_frame(orders, spend, ch).collect()}
    assert by_channel["Email"].total_revenue == 0 and by_channel["Email"].overall_roas is None
    assert by_channel["Google Ads"].overall_roas == D("1.01")


def test_day_without_revenue_has_null_total_and_ratio(spark):
    ch = channels(spark)
    orders = load_orders(staged(spark, "staging_orders", [_order(revenue="")]), ch).loaded
    spend = load_spend(staged(spark, "staging_spend", [("01/05/2026", "Google Ads", "C", "1.00", "0.00")]), ch).loaded
    roas = daily_roas_frame(daily_revenue_frame(orders, ch), daily_spend_frame(spend, ch)).collect()
    assert [(r.total_revenue, r.roas) for r in roas] == [(None, None)]


def test_fail_mode_raises_instead_of_quarantining(spark):
    import pytest

    from channelwise.plans.load import LoadRejected

    ch = channels(spark)
    clean = staged(spark, "staging_orders", [ORDER])
    assert load_orders(clean, ch, on_error="fail").loaded.count() == 1
    bad = staged(spark, "staging_orders", [ORDER, _order(transaction_id="T2", channel="TikTok")])
    with pytest.raises(LoadRejected, match="unknown_channel"):
        load_orders(bad, ch, on_error="fail")


def test_seeded_channel_dimension(spark):
    import pytest

    from channelwise.plans.load import seed_channels

    assert [tuple(r) for r in seed_channels(spark).collect()] == [(1, "Google Ads"), (2, "Meta Ads"), (3, "Email"), (4, "Organic")]
    with pytest.raises(ValueError):
        seed_channels(spark, ("Email", "Email"))
