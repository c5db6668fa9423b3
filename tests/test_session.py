"""Session helpers: sizing settings and size-checked broadcasts."""

from __future__ import annotations

from channelwise.session import bounded_broadcast, estimated_bytes, materialized, sizing_conf
from channelwise.sources import staging


def test_sizing_scales_partitions_with_input():
    tb = 1024**4
    big = sizing_conf(100 * tb, cores=8000)
    small = sizing_conf(10 * 1024**2, cores=8)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * tb // (256 * 1024**2)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_broadcast_only_when_small(spark, small_dir):
    dim = spark.read.parquet(f"{small_dir}/channels.parquet")
    assert estimated_bytes(dim) < 10_000
    hinted = bounded_broadcast(dim)
    assert "broadcast" in hinted._jdf.queryExecution().logical().toString().lower()
    fact = spark.read.parquet(f"{small_dir}/staging_orders.parquet")
    plain = bounded_broadcast(fact, max_bytes=1024)
    assert "broadcast" not in plain._jdf.queryExecution().logical().toString().lower()


def test_spread_parts_grow_with_the_input(spark, small_dir, monkeypatch):
    monkeypatch.setattr(staging, "SPREAD_BYTES", 8 * 1024)
    stored = estimated_bytes(spark.read.parquet(f"{small_dir}/staging_orders.parquet"))
    assert staging.read_staging_orders(spark, small_dir).rdd.getNumPartitions() >= stored // (8 * 1024) > 4


def test_intermediates_are_stored_in_columns(spark):
    df = spark.range(100).selectExpr("id", "'same text' AS t")
    kept = materialized(df)
    assert kept.inputFiles() and all(f.endswith(".parquet") for f in kept.inputFiles())
    assert sorted(kept.collect()) == sorted(df.collect())
