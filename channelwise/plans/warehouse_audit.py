"""The audit of a finished warehouse load, run before dashboards are refreshed.

Everything is read from the stored tables of the last load, so nothing is loaded
or deduplicated again.  Audits of typed rows need only the quarantine: a row with
a key conflict, an unknown channel or a negative amount never reaches a fact.
What each audit finds is kept as a table of its own for people to read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelwise.config import DEFAULT_AS_OF, EARLIEST_VALID
from channelwise.functions.parse import ntz_literal
from channelwise.plans import audits
from channelwise.plans.load import channel_lookup, typed_orders_frame, typed_spend_frame
from channelwise.plans.quality_log import quality_log_summary_frame
from channelwise.plans.warehouse import last_log_entries
from channelwise.sources.sinks import write_table
from channelwise.sources.staging import read_staged

AUDIT_SCHEMA = "audit string, item string, item_count bigint"


def _null_profile(orders: DataFrame, rejected: DataFrame) -> DataFrame:
    """Missing customers, products and revenues over accepted and rejected survivors."""
    both = audits.null_profile_frame(orders).unionByName(audits.null_profile_frame(rejected))
    return both.agg(*[F.sum(c).alias(c) for c in both.columns])


def audit_frames(spark: SparkSession, data_dir: str, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The rows that each audit finds in the warehouse under ``root``, by the audit's name.

    ``data_dir`` holds the staged exports of that load; only their rows are counted.
    """
    names = ("orders", "spend", "alerts", "channels", "orders_rejected", "spend_rejected")
    orders, spend, alerts, channels, bad_orders, bad_spend = (spark.read.parquet(f"{root}/{n}") for n in names)
    typed_orders, typed_spend = typed_orders_frame(bad_orders, channels), typed_spend_frame(bad_spend, channels)
    loaded = {"orders": orders, "spend": spend, "alerts": alerts}
    counted = [pair for n, df in loaded.items() for pair in ((f"staging_{n}", read_staged(spark, data_dir, f"staging_{n}")), (n, df))]
    order_columns = ["transaction_id", "customer_id", "order_timestamp", "channel_id", "revenue", "product"]
    spend_columns = ["spend_date", "channel_id", "campaign_name", "raw_spend", "net_spend"]
    return {
        "row_count_reconciliation": audits.row_count_reconciliation_frame(counted),
        "loaded_duplicate_keys": audits.loaded_duplicate_keys_frame(typed_orders),
        "orders_null_profile": _null_profile(orders, typed_orders),
        "orders_out_of_range": audits.out_of_range_frame(orders, "order_timestamp", ntz_literal(EARLIEST_VALID), ntz_literal(as_of)),
        "spend_out_of_range": audits.out_of_range_frame(spend, "spend_date", F.lit(EARLIEST_VALID.date()), F.lit(as_of.date())),
        "negative_revenue_orders": orders.filter("revenue < 0"),
        "negative_spend_rows": typed_spend.filter("raw_spend < 0 or net_spend < 0"),
        "unknown_order_channels": audits.unknown_labels_frame(bad_orders, channel_lookup(channels)),
        "unknown_alert_metrics": audits.unknown_metrics_frame(alerts, order_cols=["alert_id"]),
        "duplicate_order_rows": audits.duplicate_rows_frame(typed_orders, order_columns),
        "duplicate_spend_rows": audits.duplicate_rows_frame(spend, spend_columns),
        "orphan_orders": audits.orphans_frame(typed_orders, channels),
        "orphan_spend": audits.orphans_frame(typed_spend, channels),
        "revenue_outliers": audits.revenue_outliers_frame(orders),
        "zero_spend_count": audits.zero_spend_count_frame(spend),
        "net_exceeds_raw": spend.filter("net_spend > raw_spend"),
        "quality_log_summary": quality_log_summary_frame(last_log_entries(spark, root)),
    }


def _items(audit: str, found: DataFrame, n_rows: int) -> list[tuple[str, str, int]]:
    """The figures of one audit; those that report counts have a handful of rows, the others only their number."""
    if audit in ("row_count_reconciliation", "quality_log_summary"):
        return [(audit, name, n) for name, n in found.collect()]
    if audit in ("orders_null_profile", "zero_spend_count"):
        return [(audit, name, n) for name, n in found.first().asDict().items()]
    return [(audit, "findings", n_rows)]


def audit_warehouse(spark: SparkSession, data_dir: str, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Audit the last load under ``root``: ``audit, item, item_count``.

    The rows behind each figure are written to ``<root>/audits/<audit>``, replacing
    those of the audit before; loaded tables stay as they are.
    """
    root = root.rstrip("/")
    items = []
    for audit, found in audit_frames(spark, data_dir, root, as_of).items():
        path = f"{root}/audits/{audit}"
        n_rows = write_table(found, path)
        items += _items(audit, spark.read.schema(found.schema).parquet(path), n_rows)
    return spark.createDataFrame(items, AUDIT_SCHEMA)
