"""The fit of revenue on spend against a general least-squares solver, on made-up days."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from channelwise.plans import metrics
from channelwise.plans.spend_response import spend_response, spend_response_frame

FIRST = dt.date(2026, 3, 4)


def test_slope_and_error_equal_a_full_fit(spark):
    rnd = random.Random(5)
    spend = {i: rnd.uniform(50, 90) for i in range(40) if i not in (7, 20)}  # two days without spend count as 0
    revenue = {i: 900 + 40 * (i % 7) + 3 * i + 2.5 * spend.get(i, 0) + rnd.gauss(0, 20) for i in range(-3, 44) if i != 11}
    day = lambda i: FIRST + dt.timedelta(days=i)
    spent = [(day(i), "Google Ads", x) for i, x in spend.items()] + [(dt.date(2019, 5, 1), "Google Ads", 5.0), (dt.date(2099, 5, 1), "Google Ads", 5.0)]
    spent += [(day(i), "Meta Ads", float(i * i)) for i in range(9)]  # too few days
    spent += [(day(i), "Email", 10.1 * (i % 7) + 0.3 * i) for i in range(30)]  # fixed by weekday and trend
    earned = [(day(i), name, y) for i, y in revenue.items() for name in ("Google Ads", "Email")]
    found = spend_response_frame(
        spark.createDataFrame(earned, "order_date date, channel_name string, total_revenue double"),
        spark.createDataFrame(spent, "spend_date date, channel_name string, total_net_spend double"),
    )
    got = {r.channel_name: tuple(r)[1:] for r in found.collect()}
    x = np.array([[*(float(i % 7 == k) for k in range(7)), i, spend.get(i, 0)] for i in range(40)])
    y = np.array([revenue.get(i, 0) for i in range(40)])
    fit = np.linalg.lstsq(x, y, rcond=None)[0]
    error = np.sqrt(((y - x @ fit) ** 2).sum() / 31 * np.linalg.inv(x.T @ x)[8, 8])
    assert got["Google Ads"] == (40, pytest.approx(fit[8]), pytest.approx(error))
    assert got["Meta Ads"] == (9, None, None) and got["Email"] == (30, None, None)


def test_days_span_the_loaded_spend_of_each_channel(spark, small_dir):
    spans: dict[str, list[dt.date]] = {}
    for r in metrics.daily_spend(spark, small_dir).collect():
        if dt.date(2020, 1, 1) <= r.spend_date <= dt.date(2026, 7, 1):
            spans.setdefault(r.channel_name, []).append(r.spend_date)
    found = {r.channel_name: r.days for r in spend_response(spark, small_dir).collect()}
    assert found == {name: (max(days) - min(days)).days + 1 for name, days in spans.items()} and found
