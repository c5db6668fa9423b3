"""Channel performance metrics from the loaded facts.

Every metric aggregates each fact on its own first and only then joins the
small aggregates (days x channels, months x channels, channels): joining
orders to spend row by row would multiply both sums.  The aggregations have
few distinct keys, so Spark's map-side partial aggregation shrinks each fact
to a handful of rows per task before anything is shuffled.

Ratios are rounded half up to two places and are NULL where the divisor is
zero or missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelwise.config import DEFAULT_AS_OF, EARLIEST_VALID, PAID_CHANNELS, UNPAID_CHANNELS
from channelwise.plans.load import alerts_result, orders_result, spend_result
from channelwise.session import bounded_broadcast
from channelwise.sources.staging import read_channels

MONEY = "decimal(20,2)"


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half up to 2 places; NULL on a 0 or NULL divisor."""
    return F.round(F.try_divide(numerator, F.nullif(denominator, F.lit(0))), 2).cast(MONEY)


def _named(fact: DataFrame, channels: DataFrame) -> DataFrame:
    dim = bounded_broadcast(channels.select("channel_id", "channel_name"))
    return fact.join(dim, "channel_id", "inner")


def month_of(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


# --------------------------------------------------------------------------- frames


def daily_revenue_frame(orders: DataFrame, channels: DataFrame) -> DataFrame:
    """Per order date and channel: revenue (NULL if all orders lack it) and order count."""
    return (
        _named(orders, channels)
        .groupBy(F.to_date("order_timestamp").alias("order_date"), "channel_name")
        .agg(
            F.sum("revenue").cast(MONEY).alias("total_revenue"),
            F.count(F.lit(1)).alias("order_count"),
        )
    )


def daily_spend_frame(spend: DataFrame, channels: DataFrame) -> DataFrame:
    """Per spend date and channel: raw and net spend summed over campaigns."""
    return (
        _named(spend, channels)
        .groupBy("spend_date", "channel_name")
        .agg(
            F.sum("raw_spend").cast(MONEY).alias("total_raw_spend"),
            F.sum("net_spend").cast(MONEY).alias("total_net_spend"),
        )
    )


def daily_roas_frame(daily_revenue: DataFrame, daily_spend: DataFrame) -> DataFrame:
    """Revenue over net spend on the days and channels that have both."""
    r = daily_revenue.alias("r")
    s = daily_spend.alias("s")
    joined = r.join(
        s,
        (F.col("r.order_date") == F.col("s.spend_date"))
        & (F.col("r.channel_name") == F.col("s.channel_name")),
        "inner",
    )
    return joined.select(
        F.col("r.order_date").alias("order_date"),
        F.col("r.channel_name").alias("channel_name"),
        F.col("r.total_revenue").alias("total_revenue"),
        F.col("s.total_net_spend").alias("total_net_spend"),
        ratio(F.col("r.total_revenue"), F.col("s.total_net_spend")).alias("roas"),
    )


def monthly_revenue_frame(daily_revenue: DataFrame) -> DataFrame:
    """Daily revenue rolled up to yyyy-MM months per channel."""
    return daily_revenue.groupBy("channel_name", month_of(F.col("order_date")).alias("month")).agg(
        F.sum("total_revenue").cast(MONEY).alias("monthly_revenue")
    )


def _per_channel(orders: DataFrame, spend: DataFrame, channels: DataFrame) -> DataFrame:
    o = orders.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    s = spend.groupBy("channel_id").agg(F.sum("net_spend").alias("spend"))
    dim = channels.select("channel_id", "channel_name")
    return dim.join(o, "channel_id", "left").join(s, "channel_id", "left")


def channel_roas_frame(orders: DataFrame, spend: DataFrame, channels: DataFrame) -> DataFrame:
    """All-time revenue, net spend and ROAS for every channel in the dimension."""
    t = _per_channel(orders, spend, channels)
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY)
    return t.select(
        "channel_name",
        revenue.alias("total_revenue"),
        F.coalesce(F.col("spend"), F.lit(0)).cast(MONEY).alias("total_spend"),
        ratio(revenue, F.col("spend")).alias("overall_roas"),
    )


def channel_scorecard_frame(orders: DataFrame, spend: DataFrame, channels: DataFrame) -> DataFrame:
    """Orders, revenue, net spend, cost per acquisition and ROAS per channel."""
    t = _per_channel(orders, spend, channels)
    orders_n = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY)
    spend_sum = F.coalesce(F.col("spend"), F.lit(0)).cast(MONEY)
    return t.select(
        "channel_name",
        orders_n.alias("orders"),
        revenue.alias("revenue"),
        spend_sum.alias("spend"),
        F.when(spend_sum != 0, ratio(spend_sum, orders_n)).cast(MONEY).alias("cpa"),
        ratio(revenue, spend_sum).alias("roas"),
    )


def kpi_totals_frame(scorecard: DataFrame, unpaid: tuple[str, ...] = UNPAID_CHANNELS) -> DataFrame:
    """Headline totals over the scorecard; ROAS includes unpaid channels' revenue."""
    spend = F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY)
    revenue = F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY)
    return scorecard.agg(
        spend.alias("spend"),
        revenue.alias("revenue"),
        ratio(revenue, spend).alias("roas"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(
            F.sum(F.when(F.col("channel_name").isin(*unpaid), F.col("orders"))), F.lit(0)
        )
        .cast("bigint")
        .alias("unpaid_orders"),
    )


def alerts_with_revenue_frame(
    alerts: DataFrame, channels: DataFrame, daily_revenue: DataFrame
) -> DataFrame:
    """Each loaded alert with its channel's revenue on the alert day (NULL if none)."""
    named = _named(alerts, channels)
    r = daily_revenue.select(
        F.col("order_date").alias("__day"),
        F.col("channel_name").alias("__channel"),
        F.col("total_revenue").alias("revenue_that_day"),
    )
    joined = named.join(
        r,
        (F.col("alert_date") == F.col("__day")) & (F.col("channel_name") == F.col("__channel")),
        "left",
    )
    return joined.select(
        "alert_date",
        "channel_name",
        "metric",
        "current_period_value",
        "comparison_period_value",
        "revenue_that_day",
    )


def monthly_channel_roas_frame(
    orders: DataFrame, spend: DataFrame, channels: DataFrame
) -> DataFrame:
    """Monthly revenue, net spend and ROAS per channel, months with either side."""
    o = (
        _named(orders, channels)
        .groupBy("channel_name", month_of(F.col("order_timestamp")).alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .select("channel_name", "month", "revenue", F.lit(None).cast(MONEY).alias("net_spend"))
    )
    s = (
        _named(spend, channels)
        .groupBy("channel_name", month_of(F.col("spend_date")).alias("month"))
        .agg(F.sum("net_spend").alias("net_spend"))
        .select("channel_name", "month", F.lit(None).cast(MONEY).alias("revenue"), "net_spend")
    )
    both = o.unionByName(s).groupBy("channel_name", "month").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("net_spend"), F.lit(0)).cast(MONEY).alias("net_spend"),
    )
    return both.select(
        "channel_name", "month", "revenue", "net_spend", ratio(F.col("revenue"), F.col("net_spend")).alias("roas")
    )


def missing_spend_days_frame(
    orders: DataFrame, spend: DataFrame, channels: DataFrame, paid: tuple[str, ...] | None = None
) -> DataFrame:
    """Paid-channel days with orders but no spend (``no_spend``) or the reverse."""
    paid = paid or PAID_CHANNELS
    dim = channels.filter(F.col("channel_name").isin(*paid))
    o = (
        _named(orders, dim)
        .select(F.to_date("order_timestamp").alias("day"), "channel_name")
        .distinct()
        .withColumn("__side", F.lit(1))
    )
    s = (
        _named(spend, dim)
        .select(F.col("spend_date").alias("day"), "channel_name")
        .distinct()
        .withColumn("__side", F.lit(2))
    )
    sides = o.unionByName(s).groupBy("day", "channel_name").agg(F.sum("__side").alias("__sides"))
    return sides.filter(F.col("__sides") != 3).select(
        "day",
        "channel_name",
        F.when(F.col("__sides") == 1, F.lit("no_spend")).otherwise(F.lit("no_orders")).alias("side"),
    )


def missing_order_days_frame(
    orders: DataFrame, channels: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Per channel, days inside its order-date span (within the plausible range) without orders.

    The accepted orders are reduced to their days (a few thousand a channel at
    most) in one pass; each gap between two of them is expanded into its days.
    """
    days = (
        _named(orders, channels)
        .select(F.to_date("order_timestamp").alias("day"), "channel_name")
        .filter(F.col("day").between(F.lit(first_day), F.lit(last_day)))
        .distinct()
    )
    following = F.lead("day").over(Window.partitionBy("channel_name").orderBy("day"))
    gaps = days.withColumn("next", following).filter(F.datediff("next", "day") > 1)
    return gaps.select("channel_name", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))).alias("day"))


def approx_channel_customers_frame(
    orders: DataFrame, channels: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct customers per channel and month (HyperLogLog++)."""
    return (
        _named(orders, channels)
        .groupBy("channel_name", month_of(F.col("order_timestamp")).alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"))
    )


def approx_revenue_percentiles_frame(
    orders: DataFrame, channels: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, p90 and p99 order value per channel (rank error ~1/accuracy)."""
    with_revenue = _named(orders, channels).filter(F.col("revenue").isNotNull())
    q = F.percentile_approx(
        F.col("revenue").cast("double"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        with_revenue.groupBy("channel_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select(
            "channel_name",
            "n",
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p90"),
            F.col("__q")[2].alias("p99"),
        )
    )


# --------------------------------------------------------------------------- jobs


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_result(spark, data_dir).loaded


def _spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_result(spark, data_dir).loaded


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and order count per channel from the loaded orders."""
    return daily_revenue_frame(_orders(spark, data_dir), read_channels(spark, data_dir))


def daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily raw and net spend per paid channel."""
    return daily_spend_frame(_spend(spark, data_dir), read_channels(spark, data_dir))


def daily_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily return on ad spend on days with both revenue and spend."""
    channels = read_channels(spark, data_dir)
    return daily_roas_frame(
        daily_revenue_frame(_orders(spark, data_dir), channels),
        daily_spend_frame(_spend(spark, data_dir), channels),
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per channel."""
    return monthly_revenue_frame(daily_revenue(spark, data_dir))


def channel_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time revenue, net spend and ROAS for every channel."""
    return channel_roas_frame(
        _orders(spark, data_dir), _spend(spark, data_dir), read_channels(spark, data_dir)
    )


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue, spend, CPA and ROAS per channel."""
    return channel_scorecard_frame(
        _orders(spark, data_dir), _spend(spark, data_dir), read_channels(spark, data_dir)
    )


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals: spend, revenue, ROAS, orders and unpaid-channel orders."""
    return kpi_totals_frame(channel_scorecard(spark, data_dir))


def alerts_with_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded alerts with that day's channel revenue."""
    channels = read_channels(spark, data_dir)
    return alerts_with_revenue_frame(
        alerts_result(spark, data_dir).loaded,
        channels,
        daily_revenue_frame(_orders(spark, data_dir), channels),
    )


def monthly_channel_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, net spend and ROAS per channel."""
    return monthly_channel_roas_frame(
        _orders(spark, data_dir), _spend(spark, data_dir), read_channels(spark, data_dir)
    )


def missing_spend_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid-channel days with orders but no spend or spend but no orders."""
    return missing_spend_days_frame(
        _orders(spark, data_dir), _spend(spark, data_dir), read_channels(spark, data_dir)
    )


def missing_order_days(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Per channel, days without accepted orders between its first and last order day."""
    return missing_order_days_frame(
        _orders(spark, data_dir), read_channels(spark, data_dir), EARLIEST_VALID.date(), as_of.date()
    )


def approx_channel_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per channel and month."""
    return approx_channel_customers_frame(_orders(spark, data_dir), read_channels(spark, data_dir))


def approx_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 order value per channel."""
    return approx_revenue_percentiles_frame(
        _orders(spark, data_dir), read_channels(spark, data_dir)
    )
