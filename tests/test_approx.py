"""Approximate metrics against exact answers computed from the same rows."""

from __future__ import annotations

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from channelwise.plans import load, metrics
from channelwise.sources.staging import read_channels


def test_distinct_customers_within_five_percent(spark, mid_dir):
    approx = {(r.channel_name, r.month): r.customers for r in metrics.approx_channel_customers(spark, mid_dir).collect()}
    named = load.orders_load(spark, mid_dir).join(read_channels(spark, mid_dir), "channel_id")
    exact = {
        (r.channel_name, r.month): r.n
        for r in named.groupBy("channel_name", F.date_format("order_timestamp", "yyyy-MM").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_revenue_percentiles_within_one_percent_of_rank(spark, mid_dir):
    rows = metrics.approx_revenue_percentiles(spark, mid_dir).collect()
    named = load.orders_load(spark, mid_dir).join(read_channels(spark, mid_dir), "channel_id")
    values = defaultdict(list)
    for r in named.filter(F.col("revenue").isNotNull()).select("channel_name", "revenue").collect():
        values[r.channel_name].append(float(r.revenue))
    assert {r.channel_name for r in rows} == set(values)
    for r in rows:
        v = sorted(values[r.channel_name])
        n = len(v)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(v, got), bisect.bisect_right(v, got)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
