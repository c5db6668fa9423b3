"""Warehouse loads: staged exports to typed facts plus a quarantine.

Each fact goes through the same layers:

* **typed** — copy groups collapsed to their first row, text parsed, the
  channel resolved against the dimension; a failed parse gives NULL and
  nothing is rejected (the layer audits inspect);
* **loaded** and **rejected** — the typed rows split by the load
  constraints; a rejected row keeps its raw text and the list of reasons.

The channel dimension is joined as a size-checked broadcast, so the large
fact is never shuffled by channel (only a handful of values).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelwise.config import (
    ALERT_COLUMNS,
    CHANNELS,
    MAX_CAMPAIGN_LEN,
    MAX_ID_LEN,
    MAX_METRIC_LEN,
    MAX_PRODUCT_LEN,
    ORDER_COLUMNS,
    PAID_CHANNELS,
    SOURCE_ORDER,
    SPEND_COLUMNS,
)
from channelwise.functions.parse import (
    is_blank,
    parse_date,
    parse_decimal,
    parse_dmy_hm,
    yes_flag,
)
from channelwise.functions.text import canonical_key, fold_case, trim_spaces
from channelwise.operators.constraints import (
    REASONS,
    Check,
    conflicting_keys,
    failed,
    passed,
    too_long,
    flag_keys,
    repeated_keys,
    with_reasons,
)
from channelwise.operators.copies import content_digest, copy_survivors, first_of_groups
from channelwise.session import bounded_broadcast, materialized
from channelwise.sources.staging import (
    read_channels,
    read_staging_alerts,
    read_staging_orders,
    read_staging_spend,
)

ORDERS_FACT = ["transaction_id", "customer_id", "order_timestamp", "channel_id", "revenue", "product"]
SPEND_FACT = ["spend_id", "spend_date", "channel_id", "campaign_name", "raw_spend", "net_spend"]
ALERTS_FACT = [
    "alert_id",
    "alert_date",
    "channel_id",
    "metric",
    "old_alert",
    "current_period_value",
    "comparison_period_value",
]


#: What a load does with its checked rows before it splits them; jobs that write both parts store them here, so they are computed once.
Keep = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LoadResult:
    """Rows a load accepts and the rows it sets aside with their reasons."""

    loaded: DataFrame
    rejected: DataFrame
    # Accepted rows before projection to the fact: source position and raw ids kept.
    accepted: DataFrame


def as_planned(checked: DataFrame) -> DataFrame:
    """Leaves checked rows as a plan, for callers that read only one part of a load."""
    return checked


def without_loaded_text(checked: DataFrame) -> DataFrame:
    """Checked rows as jobs store them: only rejected rows keep their raw text, since the fact has no use for it."""
    texts = {f"raw_{c}" for c in (*ORDER_COLUMNS, *SPEND_COLUMNS, *ALERT_COLUMNS)}
    refused = F.size(REASONS) > 0
    return checked.select(*[F.when(refused, F.col(c)).alias(c) if c in texts else F.col(c) for c in checked.columns])


def stored_once(checked: DataFrame) -> DataFrame:
    """Writes checked rows to the checkpoint folder, for callers that read both parts of a load."""
    return materialized(without_loaded_text(checked))


class LoadRejected(ValueError):
    """Raised by a load in ``fail`` mode when any row breaks a constraint."""


def enforce(result: LoadResult, on_error: str = "quarantine") -> LoadResult:
    """Apply the error policy of a load.

    ``quarantine`` (the default) keeps going and sets bad rows aside;
    ``fail`` raises when any row was rejected, naming the first few with
    their reasons, so nothing is written from a load that is not clean.
    """
    if on_error == "quarantine":
        return result
    if on_error != "fail":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    sample = result.rejected.limit(5).collect()
    if sample:
        detail = "; ".join(f"{r.export_file}:{r.line_no} {list(r.reasons)}" for r in sample)
        raise LoadRejected(f"rows break load constraints: {detail}")
    return result


def seed_channels(spark: SparkSession, names: tuple[str, ...] = CHANNELS) -> DataFrame:
    """The channel dimension built from names: ids 1..n in the given order."""
    if len(set(names)) != len(names) or any(not n for n in names):
        raise ValueError("channel names must be unique and not empty")
    return spark.createDataFrame(
        [(i, n) for i, n in enumerate(names, start=1)], "channel_id int, channel_name string"
    )


def channel_lookup(channels: DataFrame, allowed: tuple[str, ...] | None = None) -> DataFrame:
    """``(__channel_key, channel_id)``: upper-cased names to ids, broadcast if small."""
    dim = channels
    if allowed is not None:
        dim = dim.filter(F.col("channel_name").isin(*allowed))
    keyed = dim.groupBy(fold_case("channel_name").alias("__channel_key")).agg(
        F.min("channel_id").alias("channel_id")
    )
    return bounded_broadcast(keyed)


def resolve_channel(
    df: DataFrame, lookup: DataFrame, label: str = "channel", underscores_as_spaces: bool = False
) -> DataFrame:
    """Left-join the channel id for each row's label; NULL when unknown."""
    key = canonical_key(F.col(label), underscores_as_spaces)
    return df.join(lookup, key == F.col("__channel_key"), "left").drop("__channel_key")


# --------------------------------------------------------------------------- orders


# Order columns whose raw text a load changes; ids are kept as they stand.
_PARSED_ORDER_COLUMNS = ("order_timestamp", "channel", "revenue", "product")


def _typed_orders_detail(rows: DataFrame, channels: DataFrame, *kept: str) -> DataFrame:
    """Order rows parsed, beside their raw text, their ``content`` in short and the columns ``kept``."""
    resolved = resolve_channel(rows, channel_lookup(channels))
    return resolved.select(
        *kept,
        *SOURCE_ORDER,
        content_digest(ORDER_COLUMNS).alias("content"),
        *[F.col(c).alias(f"raw_{c}") for c in _PARSED_ORDER_COLUMNS],
        F.col("transaction_id"),
        F.col("customer_id"),
        parse_dmy_hm("order_timestamp").alias("order_timestamp"),
        F.col("channel_id"),
        F.when(is_blank("revenue"), F.lit(None)).otherwise(parse_decimal("revenue")).alias("revenue"),
        is_blank("revenue").alias("revenue_blank"),
        trim_spaces("product").alias("product"),
    )


def typed_orders_frame(staged: DataFrame, channels: DataFrame) -> DataFrame:
    """Copy-group survivors of staged orders, parsed, nothing rejected.

    Rows are parsed before copies are removed: a typed row is about half as large
    as its text, and columns that the caller does not read are not moved at all.
    """
    typed = _typed_orders_detail(staged, channels).select("content", *SOURCE_ORDER, *ORDERS_FACT)
    return first_of_groups(typed, F.col("content")).drop("content")


def checked_orders(staged: DataFrame, channels: DataFrame, copies: bool = True) -> DataFrame:
    """Order survivors, parsed, each with the load checks it fails; rejected ones with their raw text.

    A survivor is rejected for a bad timestamp, a non-blank revenue that is
    not a plain decimal below 10^8, an unknown channel, a missing or
    over-long id, customer or product, or a transaction id another survivor
    shares (compared ignoring case); every version of such an id is rejected.
    Without ``copies``, the staged rows are survivors already.
    """
    rows = staged.select(*SOURCE_ORDER, *ORDER_COLUMNS)
    transaction = F.col("transaction_id")
    if copies:
        # Stored first, so that their size is known: when few ids conflict, no row is moved to find them.
        conflicts = bounded_broadcast(materialized(conflicting_keys(rows, transaction, ORDER_COLUMNS)))
    else:
        conflicts = repeated_keys(rows, transaction)
    flagged = flag_keys(rows, transaction, conflicts, "key_conflict", SOURCE_ORDER)
    typed = _typed_orders_detail(flagged, channels, "key_conflict")
    checks = [
        Check("bad_order_timestamp", F.col("order_timestamp").isNull()),
        Check("bad_revenue", ~F.col("revenue_blank") & F.col("revenue").isNull()),
        Check("unknown_channel", F.col("channel_id").isNull()),
        Check("missing_transaction_id", F.col("transaction_id").isNull()),
        Check("transaction_id_too_long", too_long(F.col("transaction_id"), MAX_ID_LEN)),
        Check("missing_customer_id", F.col("customer_id").isNull()),
        Check("customer_id_too_long", too_long(F.col("customer_id"), MAX_ID_LEN)),
        Check("missing_product", F.col("product").isNull()),
        Check("product_too_long", too_long(F.col("product"), MAX_PRODUCT_LEN)),
        Check("conflicting_transaction_id", F.col("key_conflict")),
    ]
    # Copies go last: by then most rows have shed their raw text, and all columns that the caller does not read.
    checked = without_loaded_text(with_reasons(typed, checks)).drop("key_conflict", "revenue_blank")
    if copies:
        checked = first_of_groups(checked, F.col("content"))
    return checked.drop("content").withColumns({f"raw_{c}": F.col(c) for c in ("transaction_id", "customer_id")})


def load_orders(
    staged: DataFrame, channels: DataFrame, on_error: str = "quarantine", keep: Keep = as_planned, copies: bool = True
) -> LoadResult:
    """Split order survivors into the orders fact and the quarantine (rules: ``checked_orders``)."""
    checked = keep(checked_orders(staged, channels, copies))
    accepted = passed(checked)
    loaded = accepted.select(*ORDERS_FACT)
    rejected = failed(checked).select(
        "export_file",
        "line_no",
        *[F.col(f"raw_{c}").alias(c) for c in ORDER_COLUMNS],
        REASONS,
    )
    return enforce(LoadResult(loaded, rejected, accepted), on_error)


# --------------------------------------------------------------------------- spend


def _typed_spend_detail(staged: DataFrame, channels: DataFrame, copies: bool = True) -> DataFrame:
    survivors = staged.select(*SOURCE_ORDER, *SPEND_COLUMNS)
    if copies:
        survivors = copy_survivors(survivors, SPEND_COLUMNS)
    lookup = channel_lookup(channels, PAID_CHANNELS)
    resolved = resolve_channel(survivors, lookup, underscores_as_spaces=True)
    return resolved.select(
        "export_file",
        "line_no",
        *[F.col(c).alias(f"raw_{c}") for c in SPEND_COLUMNS],
        parse_date("spend_date").alias("spend_date"),
        F.col("channel_id"),
        trim_spaces("campaign_name").alias("campaign_name"),
        parse_decimal("raw_spend").alias("raw_spend"),
        parse_decimal("net_spend").alias("net_spend"),
    )


def typed_spend_frame(staged: DataFrame, channels: DataFrame) -> DataFrame:
    """Copy-group survivors of staged spend, parsed, nothing rejected."""
    return _typed_spend_detail(staged, channels).select(
        "export_file", "line_no", "spend_date", "channel_id", "campaign_name", "raw_spend", "net_spend"
    )


def load_spend(
    staged: DataFrame, channels: DataFrame, on_error: str = "quarantine", keep: Keep = as_planned, copies: bool = True
) -> LoadResult:
    """Split spend survivors into the spend fact (paid channels) and the quarantine.

    Without ``copies``, the staged rows are survivors already.
    """
    typed = _typed_spend_detail(staged, channels, copies)
    checks = [
        Check("bad_spend_date", F.col("spend_date").isNull()),
        Check("channel_not_paid_or_unknown", F.col("channel_id").isNull()),
        Check("missing_campaign_name", F.col("campaign_name").isNull()),
        Check("campaign_name_too_long", too_long(F.col("campaign_name"), MAX_CAMPAIGN_LEN)),
        Check("bad_raw_spend", F.col("raw_spend").isNull()),
        Check("bad_net_spend", F.col("net_spend").isNull()),
        Check("negative_raw_spend", F.col("raw_spend") < 0),
        Check("negative_net_spend", F.col("net_spend") < 0),
    ]
    checked = keep(with_reasons(typed, checks))
    accepted = passed(checked).withColumn("spend_id", F.monotonically_increasing_id())
    loaded = accepted.select(*SPEND_FACT)
    rejected = failed(checked).select(
        "export_file", "line_no", *[F.col(f"raw_{c}").alias(c) for c in SPEND_COLUMNS], REASONS
    )
    return enforce(LoadResult(loaded, rejected, accepted), on_error)


# --------------------------------------------------------------------------- alerts


def typed_alerts_frame(staged: DataFrame, channels: DataFrame) -> DataFrame:
    """Every staged alert row parsed (alerts are not deduplicated)."""
    rows = staged.select(*SOURCE_ORDER, *ALERT_COLUMNS)
    resolved = resolve_channel(rows, channel_lookup(channels))
    return resolved.select(
        "export_file",
        "line_no",
        *[F.col(c).alias(f"raw_{c}") for c in ALERT_COLUMNS],
        parse_date("alert_date").alias("alert_date"),
        F.col("channel_id"),
        trim_spaces("metric").alias("metric"),
        yes_flag("old_alert").alias("old_alert"),
        parse_decimal("current_period_value").alias("current_period_value"),
        parse_decimal("comparison_period_value").alias("comparison_period_value"),
    )


def load_alerts(staged: DataFrame, channels: DataFrame, on_error: str = "quarantine", keep: Keep = as_planned) -> LoadResult:
    """Split staged alerts into the alerts fact and the quarantine."""
    typed = typed_alerts_frame(staged, channels)
    checks = [
        Check("bad_alert_date", F.col("alert_date").isNull()),
        Check("unknown_channel", F.col("channel_id").isNull()),
        Check("missing_metric", F.col("metric").isNull()),
        Check("metric_too_long", too_long(F.col("metric"), MAX_METRIC_LEN)),
        Check("bad_current_period_value", F.col("current_period_value").isNull()),
        Check("bad_comparison_period_value", F.col("comparison_period_value").isNull()),
    ]
    checked = keep(with_reasons(typed, checks))
    accepted = passed(checked).withColumn("alert_id", F.monotonically_increasing_id())
    loaded = accepted.select(*ALERTS_FACT)
    rejected = failed(checked).select(
        "export_file", "line_no", *[F.col(f"raw_{c}").alias(c) for c in ALERT_COLUMNS], REASONS
    )
    return enforce(LoadResult(loaded, rejected, accepted), on_error)


# --------------------------------------------------------------------------- jobs


def orders_result(spark: SparkSession, data_dir: str, keep: Keep = as_planned) -> LoadResult:
    return load_orders(read_staging_orders(spark, data_dir), read_channels(spark, data_dir), keep=keep)


def spend_result(spark: SparkSession, data_dir: str, keep: Keep = as_planned) -> LoadResult:
    return load_spend(read_staging_spend(spark, data_dir), read_channels(spark, data_dir), keep=keep)


def alerts_result(spark: SparkSession, data_dir: str, keep: Keep = as_planned) -> LoadResult:
    return load_alerts(read_staging_alerts(spark, data_dir), read_channels(spark, data_dir), keep=keep)


def orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean orders fact: one row per accepted copy-group survivor."""
    return orders_result(spark, data_dir).loaded


def orders_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order survivors the load rejects: raw text, source position and reasons."""
    return orders_result(spark, data_dir).rejected


def spend_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spend fact for the paid channels."""
    return spend_result(spark, data_dir).loaded


def spend_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend survivors the load rejects, unknown and unpaid channels included."""
    return spend_result(spark, data_dir).rejected


def alerts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts fact: every staged alert row that parses and resolves."""
    return alerts_result(spark, data_dir).loaded


def alerts_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged alert rows the load rejects, with reasons; repeats each counted."""
    return alerts_result(spark, data_dir).rejected


def typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, parsed orders with nothing rejected (the audit layer)."""
    return typed_orders_frame(read_staging_orders(spark, data_dir), read_channels(spark, data_dir))


def typed_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, parsed spend with nothing rejected (the audit layer)."""
    return typed_spend_frame(read_staging_spend(spark, data_dir), read_channels(spark, data_dir))
