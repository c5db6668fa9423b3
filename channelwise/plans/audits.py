"""Post-load audits: checks an analyst runs on the warehouse after a load.

Audits that the load constraints would make trivially empty run on the
*typed* layer (deduplicated and parsed, nothing rejected), where they can
still find something; the rest run on the loaded facts.  Each audit is a
filter, an aggregation or an anti join; none collects data to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelwise.config import (
    DEFAULT_AS_OF,
    EARLIEST_VALID,
    KNOWN_METRICS,
    OUTLIER_K,
    PAID_CHANNELS,
)
from channelwise.functions.parse import ntz_literal
from channelwise.functions.text import canonical_key, fold_case
from channelwise.plans.load import (
    alerts_result,
    channel_lookup,
    orders_result,
    spend_result,
    typed_orders_frame,
    typed_spend_frame,
)
from channelwise.session import bounded_broadcast
from channelwise.sources.staging import (
    read_channels,
    read_staging_alerts,
    read_staging_orders,
    read_staging_spend,
)


def first_spelling(df: DataFrame, label: str, order_cols=("export_file", "line_no")) -> DataFrame:
    """One row per label compared ignoring case, spelled as on its first row."""
    return df.groupBy(fold_case(F.col(label)).alias("__label")).agg(
        F.min(F.struct(*[F.col(c) for c in order_cols], F.col(label).alias("__spelling"))).alias(
            "__first"
        ),
        F.count(F.lit(1)).alias("n"),
    )


# --------------------------------------------------------------------------- frames


def row_count_reconciliation_frame(pairs: list[tuple[str, DataFrame]]) -> DataFrame:
    """``(tbl, row_count)`` for each named table, in the given order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("tbl"), "row_count", F.lit(i).alias("__i")
        )
        for i, (name, df) in enumerate(pairs)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("__i").drop("__i")


def loaded_duplicate_keys_frame(typed_orders: DataFrame) -> DataFrame:
    """Transaction ids (ignoring case) on two or more survivors, first spelling kept."""
    keyed = typed_orders.filter(F.col("transaction_id").isNotNull())
    grouped = first_spelling(keyed, "transaction_id")
    return grouped.filter(F.col("n") > 1).select(
        F.col("__first.__spelling").alias("transaction_id"), F.col("n").cast("bigint").alias("n")
    )


def null_profile_frame(typed_orders: DataFrame) -> DataFrame:
    """Counts of NULL customer, product and revenue among survivors."""
    return typed_orders.agg(
        F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
        F.count_if(F.col("product").isNull()).alias("null_product"),
        F.count_if(F.col("revenue").isNull()).alias("null_revenue"),
    )


def out_of_range_frame(df: DataFrame, col: str, lo: Column, hi: Column) -> DataFrame:
    """Rows whose ``col`` lies before ``lo`` or after ``hi`` (bounds are in range)."""
    return df.filter((F.col(col) < lo) | (F.col(col) > hi))


def unknown_labels_frame(staged: DataFrame, lookup: DataFrame, label: str = "channel") -> DataFrame:
    """Distinct (ignoring case) non-NULL labels that resolve to no channel."""
    keyed = staged.filter(F.col(label).isNotNull()).join(
        lookup, canonical_key(F.col(label)) == F.col("__channel_key"), "left_anti"
    )
    return first_spelling(keyed, label).select(F.col("__first.__spelling").alias(label))


def unknown_metrics_frame(accepted_alerts: DataFrame, known=KNOWN_METRICS, order_cols=("export_file", "line_no")) -> DataFrame:
    """Distinct (ignoring case) loaded alert metrics outside the known list."""
    known_upper = [m.upper() for m in known]
    unknown = accepted_alerts.filter(~fold_case(F.col("metric")).isin(*known_upper))
    return first_spelling(unknown, "metric", order_cols).select(F.col("__first.__spelling").alias("metric"))


def duplicate_rows_frame(df: DataFrame, cols: list[str]) -> DataFrame:
    """Groups of rows equal in ``cols`` (NULL equal to NULL) with their size."""
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def orphans_frame(typed: DataFrame, channels: DataFrame) -> DataFrame:
    """Survivors whose channel id is NULL or not in the channel dimension."""
    dim = bounded_broadcast(channels.select("channel_id"))
    return typed.join(dim, "channel_id", "left_anti").select("export_file", "line_no", "channel_id")


def revenue_outliers_frame(orders: DataFrame, k: float = OUTLIER_K) -> DataFrame:
    """Orders with revenue above mean + k population standard deviations.

    The two statistics come from one global aggregation, evaluated as a
    scalar subquery and broadcast to the filter.
    """
    rev = F.col("revenue").cast("double")
    threshold = orders.select(
        (F.avg(rev) + F.lit(k) * F.stddev_pop(rev)).alias("t")
    ).scalar()
    return orders.filter(rev > threshold)


def zero_spend_count_frame(spend: DataFrame) -> DataFrame:
    return spend.agg(F.count_if(F.col("raw_spend") == 0).alias("zero_spend_rows"))


def channel_label_map_frame(
    orders: DataFrame, spend: DataFrame, alerts: DataFrame, channels: DataFrame
) -> DataFrame:
    """Every raw channel label per export with the channel each track maps it to."""
    names = channels.select(fold_case("channel_name").alias("__k"), "channel_name")
    paid = names.filter(F.col("channel_name").isin(*PAID_CHANNELS))
    parts = []
    for table, df, dim, underscores in (
        ("staging_orders", orders, names, False),
        ("staging_spend", spend, paid, True),
        ("staging_alerts", alerts, names, False),
    ):
        counted = (
            df.filter(F.col("channel").isNotNull())
            .groupBy(F.col("channel").alias("raw_label"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        mapped = counted.join(
            bounded_broadcast(dim),
            canonical_key(F.col("raw_label"), underscores) == F.col("__k"),
            "left",
        )
        parts.append(
            mapped.select(
                F.lit(table).alias("source_table"),
                "raw_label",
                F.col("channel_name").alias("canonical_name"),
                "rows",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def nonstandard_spend_labels_frame(staged_spend: DataFrame, paid=PAID_CHANNELS) -> DataFrame:
    """Spend rows whose channel label is not spelled canonically, per label."""
    key = canonical_key(F.col("channel"), underscores_as_spaces=True)
    canonical = F.lit(None).cast("string")
    for name in reversed(paid):
        canonical = F.when(key == F.lit(name.upper()), F.lit(name)).otherwise(canonical)
    labelled = staged_spend.select(F.col("channel").alias("raw_label"), canonical.alias("canonical"))
    return (
        labelled.filter(~F.col("raw_label").eqNullSafe(F.col("canonical")))
        .groupBy("raw_label", "canonical")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# --------------------------------------------------------------------------- jobs


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged versus loaded row counts for orders, spend and alerts."""
    return row_count_reconciliation_frame(
        [
            ("staging_orders", read_staging_orders(spark, data_dir)),
            ("orders", orders_result(spark, data_dir).loaded),
            ("staging_spend", read_staging_spend(spark, data_dir)),
            ("spend", spend_result(spark, data_dir).loaded),
            ("staging_alerts", read_staging_alerts(spark, data_dir)),
            ("alerts", alerts_result(spark, data_dir).loaded),
        ]
    )


def _typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_orders_frame(read_staging_orders(spark, data_dir), read_channels(spark, data_dir))


def _typed_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_spend_frame(read_staging_spend(spark, data_dir), read_channels(spark, data_dir))


def loaded_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids shared by several survivors: key conflicts before constraints."""
    return loaded_duplicate_keys_frame(_typed_orders(spark, data_dir))


def orders_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing customer, product and revenue counts among typed orders."""
    return null_profile_frame(_typed_orders(spark, data_dir))


def orders_out_of_range(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Loaded orders dated before 2020 or after the run time."""
    orders = orders_result(spark, data_dir).loaded
    return out_of_range_frame(
        orders, "order_timestamp", ntz_literal(EARLIEST_VALID), ntz_literal(as_of)
    )


def spend_out_of_range(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Loaded spend rows dated before 2020 or after the run date."""
    spend = spend_result(spark, data_dir).loaded
    return out_of_range_frame(
        spend, "spend_date", F.lit(EARLIEST_VALID.date()), F.lit(as_of.date())
    )


def negative_revenue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded orders with negative revenue (zero passes)."""
    return orders_result(spark, data_dir).loaded.filter(F.col("revenue") < 0)


def negative_spend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed spend survivors with a negative raw or net amount."""
    return _typed_spend(spark, data_dir).filter((F.col("raw_spend") < 0) | (F.col("net_spend") < 0))


def unknown_order_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order channel labels that resolve to none of the channels."""
    return unknown_labels_frame(
        read_staging_orders(spark, data_dir), channel_lookup(read_channels(spark, data_dir))
    )


def unknown_alert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of loaded alerts outside the known list."""
    return unknown_metrics_frame(alerts_result(spark, data_dir).accepted)


def duplicate_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order survivors equal in all six typed columns."""
    cols = ["transaction_id", "customer_id", "order_timestamp", "channel_id", "revenue", "product"]
    return duplicate_rows_frame(_typed_orders(spark, data_dir), cols)


def duplicate_spend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded spend rows equal in all five typed columns."""
    cols = ["spend_date", "channel_id", "campaign_name", "raw_spend", "net_spend"]
    return duplicate_rows_frame(spend_result(spark, data_dir).loaded, cols)


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders whose channel is missing from the dimension."""
    return orphans_frame(_typed_orders(spark, data_dir), read_channels(spark, data_dir))


def orphan_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed spend whose channel is missing from the paid channels."""
    return orphans_frame(_typed_spend(spark, data_dir), read_channels(spark, data_dir))


def revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded orders above mean + 3 population standard deviations of revenue."""
    return revenue_outliers_frame(orders_result(spark, data_dir).loaded)


def zero_spend_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of loaded spend rows with zero raw spend."""
    return zero_spend_count_frame(spend_result(spark, data_dir).loaded)


def net_exceeds_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded spend rows whose net spend exceeds raw spend."""
    return spend_result(spark, data_dir).loaded.filter(F.col("net_spend") > F.col("raw_spend"))


def channel_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw channel labels of the three exports with their canonical channel."""
    return channel_label_map_frame(
        read_staging_orders(spark, data_dir),
        read_staging_spend(spark, data_dir),
        read_staging_alerts(spark, data_dir),
        read_channels(spark, data_dir),
    )


def nonstandard_spend_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged spend rows whose channel is not spelled canonically."""
    return nonstandard_spend_labels_frame(read_staging_spend(spark, data_dir))
