"""Jobs that write: the warehouse load and the dashboard refresh.

``warehouse_load`` runs the whole warehouse track: it seeds the channel
dimension, appends this run's quality-log entries, loads the three facts
(replacing their previous content, laid out by month) and writes the three
quarantines.  It is re-runnable: a second run over the same exports leaves
the facts unchanged and appends the log again.

``dashboard_refresh`` writes the five dashboard extracts and registers the
daily revenue and daily spend views by name.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from channelwise.config import DEFAULT_AS_OF
from channelwise.functions.parse import ntz_literal
from channelwise.plans import metrics, qa
from channelwise.plans.load import LoadResult, alerts_result, load_alerts, load_orders, load_spend, orders_result, spend_result, stored_once
from channelwise.plans.quality_log import LOG_COLUMNS, order_log_entries, spend_log_entries
from channelwise.sources.sinks import (
    append_log,
    next_id_base,
    ensure_namespace,
    register_table,
    register_views,
    warehouse_root,
    write_by_month,
    write_table,
)
from channelwise.sources.staging import (
    read_channels,
    read_staging_alerts,
    read_staging_orders,
    read_staging_spend,
)

NAMESPACE = "channelwise"

WRITTEN_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def run_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
    namespace: str = NAMESPACE,
    on_error: str = "quarantine",
) -> list[tuple[str, int]]:
    """Load the warehouse from the staged exports; returns rows written per table.

    With ``on_error="fail"`` every load is validated before anything is
    written, and a load with a rejected row raises instead.
    """
    root = (root or warehouse_root(spark, namespace)).rstrip("/")
    ensure_namespace(spark, namespace, root)
    channels = read_channels(spark, data_dir)
    staged_orders = read_staging_orders(spark, data_dir)
    staged_spend = read_staging_spend(spark, data_dir)
    staged_alerts = read_staging_alerts(spark, data_dir)

    written: list[tuple[str, int]] = []

    def put(name: str, rows: int, partitioned: bool = False) -> None:
        written.append((name, rows))
        register_table(spark, namespace, name, f"{root}/{name}", partitioned)

    orders = load_orders(staged_orders, channels, on_error, keep=stored_once)
    spend = load_spend(staged_spend, channels, on_error, keep=stored_once)
    alerts = load_alerts(staged_alerts, channels, on_error, keep=stored_once)

    put("channels", write_table(channels, f"{root}/channels"))
    log_path = f"{root}/data_quality_log"
    first_log_id = next_id_base(spark, log_path, "log_id")
    entries = order_log_entries(staged_orders).unionByName(spend_log_entries(staged_spend))
    log_rows = append_log(spark, entries.withColumn("logged_at", ntz_literal(as_of)), log_path)
    put("orders", write_by_month(orders.loaded, f"{root}/orders", "order_timestamp", ["channel_id"], "order_month"), True)
    put("spend", write_by_month(spend.loaded, f"{root}/spend", "spend_date", ["channel_id"], "spend_month"), True)
    put("alerts", write_by_month(alerts.loaded, f"{root}/alerts", "alert_date", ["channel_id", "metric"], "alert_month"), True)
    put("orders_rejected", write_table(orders.rejected, f"{root}/orders_rejected"))
    put("spend_rejected", write_table(spend.rejected, f"{root}/spend_rejected"))
    put("alerts_rejected", write_table(alerts.rejected, f"{root}/alerts_rejected"))
    written.append(("data_quality_log", log_rows))
    register_table(spark, namespace, "data_quality_log", log_path)
    write_table(spark.createDataFrame([(first_log_id, log_rows)], "first_log_id long, log_rows long"), f"{root}/last_load")
    return written


def last_log_entries(spark: SparkSession, root: str) -> DataFrame:
    """The quality-log entries that the last warehouse load under ``root`` appended."""
    first, n = spark.read.parquet(f"{root}/last_load").first()
    log_id = F.col("log_id")
    return spark.read.parquet(f"{root}/data_quality_log").filter((log_id >= first) & (log_id < first + n))


def warehouse_load(
    spark: SparkSession, data_dir: str, root: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the warehouse track and report rows written per table."""
    written = run_warehouse_load(spark, data_dir, root, as_of)
    return spark.createDataFrame(written, WRITTEN_SCHEMA)


def _publish(spark: SparkSession, result: LoadResult, fact: str, root: str | None) -> DataFrame:
    """Write a load's fact and quarantine, replacing their content; returns the stored fact."""
    root = (root or warehouse_root(spark, NAMESPACE)).rstrip("/")
    write_table(result.loaded, f"{root}/{fact}_table")
    write_table(result.rejected, f"{root}/{fact}_table_rejected")
    return spark.read.schema(result.loaded.schema).parquet(f"{root}/{fact}_table")


def _log(spark: SparkSession, entries: DataFrame, root: str | None, as_of: dt.datetime) -> DataFrame:
    """Append entries to the quality log; returns those of this run as stored."""
    path = f"{(root or warehouse_root(spark, NAMESPACE)).rstrip('/')}/data_quality_log"
    first = next_id_base(spark, path, "log_id")
    append_log(spark, entries.withColumn("logged_at", ntz_literal(as_of)), path)
    return spark.read.parquet(path).filter(F.col("log_id") >= first).select(LOG_COLUMNS)


def orders_table(spark: SparkSession, data_dir: str, root: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load the orders table and its quarantine, log the defects of the staged orders, and return the table.

    A rerun replaces the table with the same rows and adds its log entries.
    """
    _log(spark, order_log_entries(read_staging_orders(spark, data_dir)), root, as_of)
    return _publish(spark, orders_result(spark, data_dir, keep=stored_once), "orders", root)


def spend_table(spark: SparkSession, data_dir: str, root: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load the spend table and its quarantine, log the defects of the staged spend, and return the table."""
    _log(spark, spend_log_entries(read_staging_spend(spark, data_dir)), root, as_of)
    return _publish(spark, spend_result(spark, data_dir, keep=stored_once), "spend", root)


def alerts_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the alerts table and its quarantine, and return the table."""
    return _publish(spark, alerts_result(spark, data_dir, keep=stored_once), "alerts", root)


def quality_log_append(spark: SparkSession, data_dir: str, root: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Append the defects of staged orders and spend to the quality log, and return the entries of this run."""
    entries = order_log_entries(read_staging_orders(spark, data_dir)).unionByName(spend_log_entries(read_staging_spend(spark, data_dir)))
    return _log(spark, entries, root, as_of)


def issue_report(spark: SparkSession, data_dir: str, root: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write the flagged-issues report, print its totals, and return its numbered rows."""
    return qa.run_qa_report(spark, data_dir, f"{(root or warehouse_root(spark, NAMESPACE)).rstrip('/')}/reports", as_of)[1]


def run_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> str:
    """Write the dashboard extracts; returns the folder holding them.

    The loaded facts feed four extracts, so they are persisted once for the
    duration of the refresh instead of being rebuilt per extract.
    """
    out = (out_dir or f"{warehouse_root(spark, NAMESPACE)}/dashboard").rstrip("/")
    channels = read_channels(spark, data_dir)
    orders = load_orders(read_staging_orders(spark, data_dir), channels).loaded.persist(
        StorageLevel.MEMORY_AND_DISK
    )
    spend = load_spend(read_staging_spend(spark, data_dir), channels).loaded.persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        daily_rev = metrics.daily_revenue_frame(orders, channels)
        daily_sp = metrics.daily_spend_frame(spend, channels)
        register_views({"daily_revenue": daily_rev, "daily_spend": daily_sp})
        scorecard = metrics.channel_scorecard_frame(orders, spend, channels)
        write_table(scorecard, f"{out}/channel_scorecard")
        write_table(metrics.kpi_totals_frame(scorecard), f"{out}/kpi_totals")
        write_table(metrics.daily_roas_frame(daily_rev, daily_sp), f"{out}/daily_roas")
        write_table(metrics.monthly_revenue_frame(daily_rev), f"{out}/monthly_revenue")
        write_table(qa.issue_breakdown_frame(qa.issues(spark, data_dir, as_of)), f"{out}/issue_breakdown")
    finally:
        orders.unpersist()
        spend.unpersist()
    return out


def dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the dashboard extracts and return the channel scorecard."""
    out = run_dashboard_refresh(spark, data_dir, out_dir)
    return spark.read.parquet(f"{out}/channel_scorecard")
