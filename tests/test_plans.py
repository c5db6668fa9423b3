"""Physical plan shapes: pruning, broadcasts of dimensions, no Python in hot paths."""

from __future__ import annotations

from channelwise.plans import audits, load, metrics, qa


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_core_jobs(spark, small_dir):
    for job in (load.orders_load, metrics.daily_roas, qa.qa_report, qa.order_issue_flags, audits.revenue_outliers):
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_channel_dimension_is_broadcast(spark, small_dir):
    plan = _plan(metrics.daily_revenue(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_dimension_stays_broadcast_without_automatic_threshold(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(load.orders_load(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(load.orders_load(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "staging_orders" in line]
    assert scans and all("loaded_at" not in s for s in scans)


def test_missing_order_days_read_the_orders_once(spark, small_dir):
    plan = _plan(metrics.missing_order_days(spark, small_dir)).split("Initial Plan")[0]
    assert plan.count("explode(sequence(") == 1 and "LeftAnti" not in plan


def test_loaded_orders_move_once_and_without_raw_text(spark, small_dir):
    """Copies are removed in the only shuffle of order rows; key conflicts come as a broadcast, and texts stay behind."""
    plan = _plan(load.orders_load(spark, small_dir)).split("Initial Plan")[0]
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "ENSURE_REQUIREMENTS" in line]
    assert len(moves) == 2 and sum("hashpartitioning(content#" in line for line in moves) == 1  # the other one holds channel names
    assert "SortMergeJoin" not in plan
