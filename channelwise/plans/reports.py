"""Reports for marketing and finance on exports, campaigns, alerts and customers.

Facts are reduced to days or months first; joins and windows then run on these
small aggregates, so no report moves whole facts more than once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from channelwise.config import DEFAULT_AS_OF, EARLIEST_VALID
from channelwise.functions.parse import is_blank, ntz_literal, parse_date, parse_decimal, parse_dmy_hm
from channelwise.functions.text import fold_case, trim_spaces
from channelwise.plans.load import (
    alerts_result,
    channel_lookup,
    checked_orders,
    orders_result,
    resolve_channel,
    spend_result,
)
from channelwise.plans.metrics import MONEY, month_of, ratio
from channelwise.session import bounded_broadcast
from channelwise.sources.staging import (
    read_channels,
    read_staging_alerts,
    read_staging_orders,
    read_staging_spend,
)

UNKNOWN = "unknown"
#: Account that the shop books orders without a login on.
GUEST_ID = "CUST0000000000"


def _channel_names(channels: DataFrame) -> DataFrame:
    return bounded_broadcast(channels.select("channel_id", "channel_name"))


# --------------------------------------------------------------------------- export files


def file_lateness_frame(staged: DataFrame, table: str, day: Column) -> DataFrame:
    """Per export file: delay from the date in its name to its load, and lines that describe earlier days.

    ``day`` reads a line's day.  Lines written twice count once.  The file date
    stands between the first two underscores of the name as ``yyyyMMdd``; other
    names have none, and then neither a delay nor earlier lines.
    """
    digits = F.regexp_extract("export_file", r"^[^_]*_([0-9]{8})_", 1)
    file_date = F.concat_ws("-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)).try_cast("date")
    lines = staged.groupBy("export_file", "line_no").agg(F.min("loaded_at").alias("loaded_at"), F.min(day).alias("day"))
    lines = lines.withColumn("file_date", file_date)
    files = lines.groupBy("export_file", "file_date").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("day") < F.col("file_date")).alias("earlier"),
        F.count_if(F.col("day").isNull()).alias("undated_lines"),
    )
    days = F.datediff(F.to_date("loaded_at"), "file_date").cast("bigint")
    return files.select(
        F.lit(table).alias("source_table"),
        "export_file",
        "file_date",
        "loaded_at",
        (days * 1440 + F.hour("loaded_at") * 60 + F.minute("loaded_at")).alias("delay_minutes"),
        "line_count",
        F.when(F.col("file_date").isNotNull(), F.col("earlier")).alias("earlier_lines"),
        "undated_lines",
    )


def export_file_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each export file of the three staged tables was loaded."""
    orders = file_lateness_frame(
        read_staging_orders(spark, data_dir), "staging_orders", F.to_date(parse_dmy_hm("order_timestamp"))
    )
    spend = file_lateness_frame(read_staging_spend(spark, data_dir), "staging_spend", parse_date("spend_date"))
    alerts = file_lateness_frame(read_staging_alerts(spark, data_dir), "staging_alerts", parse_date("alert_date"))
    return orders.unionByName(spend).unionByName(alerts)


# --------------------------------------------------------------------------- finance


def revenue_reconciliation_frame(staged: DataFrame, channels: DataFrame) -> DataFrame:
    """Staged rows and revenue per month, channel and outcome: loaded, conflict, rejected or copy.

    Copies are what a month and channel has beyond its survivors, so they need
    no pass of their own over the staged rows.
    """
    reasons = F.col("reasons")
    outcome = (
        F.when(F.size(reasons) == 0, "loaded")
        .when(F.array_contains(reasons, "conflicting_transaction_id"), "conflict")
        .otherwise("rejected")
    )
    survivors = checked_orders(staged, channels).select(
        outcome.alias("outcome"), "order_timestamp", "channel_id", "revenue"
    )
    everything = resolve_channel(staged.select("order_timestamp", "channel", "revenue"), channel_lookup(channels)).select(
        F.lit("staged").alias("outcome"),
        parse_dmy_hm("order_timestamp").alias("order_timestamp"),
        "channel_id",
        F.when(~is_blank("revenue"), parse_decimal("revenue")).alias("revenue"),
    )
    cells = (
        everything.unionByName(survivors)
        .groupBy(F.coalesce(month_of(F.col("order_timestamp")), F.lit(UNKNOWN)).alias("month"), "channel_id", "outcome")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("amount"),
            F.count_if(F.col("revenue").isNull()).alias("missing"),
        )
    )
    sign = F.when(F.col("outcome") == "staged", 1).otherwise(-1)
    entries = F.array(
        F.struct(F.lit("copy").alias("outcome"), sign.alias("sign")),
        F.struct(F.col("outcome").alias("outcome"), F.lit(1).alias("sign")),
    )
    named = cells.join(_channel_names(channels), "channel_id", "left")
    return (
        named.select("month", F.coalesce("channel_name", F.lit(UNKNOWN)).alias("channel_name"), "n", "amount", "missing",
                     F.explode(entries).alias("e"))
        .filter(F.col("e.outcome") != "staged")
        .groupBy("month", "channel_name", F.col("e.outcome").alias("outcome"))
        .agg(
            F.sum(F.col("n") * F.col("e.sign")).alias("row_count"),
            F.sum(F.col("amount") * F.col("e.sign")).cast(MONEY).alias("revenue"),
            F.sum(F.col("missing") * F.col("e.sign")).alias("without_amount"),
        )
        .filter("row_count > 0")
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the revenue of the raw order exports comes down to the loaded revenue."""
    return revenue_reconciliation_frame(read_staging_orders(spark, data_dir), read_channels(spark, data_dir))


# --------------------------------------------------------------------------- campaigns


def campaign_spend_frame(spend: DataFrame, channels: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per campaign: first and last day, days without rows, days with zero spend, and spend sums."""
    valid = spend.filter(F.col("spend_date").between(F.lit(EARLIEST_VALID.date()), F.lit(as_of.date())))
    days = valid.groupBy("channel_id", "campaign_name", "spend_date").agg(
        F.sum("raw_spend").alias("raw"), F.sum("net_spend").alias("net")
    )
    campaigns = days.groupBy("channel_id", "campaign_name").agg(
        F.min("spend_date").alias("first_day"),
        F.max("spend_date").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("raw") == 0).alias("paused_days"),
        F.sum("raw").cast(MONEY).alias("raw_spend"),
        F.sum("net").cast(MONEY).alias("net_spend"),
    )
    return campaigns.join(_channel_names(channels), "channel_id").select(
        "channel_name",
        "campaign_name",
        "first_day",
        "last_day",
        (F.datediff("last_day", "first_day") + 1 - F.col("days")).cast("bigint").alias("missing_days"),
        "paused_days",
        "raw_spend",
        "net_spend",
    )


def campaign_spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, running time, missing days and paused days of each campaign."""
    return campaign_spend_frame(spend_result(spark, data_dir).loaded, read_channels(spark, data_dir))


# --------------------------------------------------------------------------- alerts


def alerts_recheck_frame(
    alerts: DataFrame, orders: DataFrame, spend: DataFrame, channels: DataFrame, days: int = 7
) -> DataFrame:
    """Each alert with the ROAS or CPA that orders and spend give for its two periods.

    The current period is the ``days`` days that end with the alert's date; the
    comparison period is as long and ends where the current one starts.
    """
    daily = (
        orders.select(F.to_date("order_timestamp").alias("day"), "channel_id", "revenue", F.lit(1).alias("orders"), F.lit(None).cast("decimal(10,2)").alias("spend"))
        .unionByName(spend.select(F.col("spend_date").alias("day"), "channel_id", F.lit(None).cast("decimal(10,2)").alias("revenue"), F.lit(0).alias("orders"), F.col("net_spend").alias("spend")))
        .groupBy("day", "channel_id")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("revenue", "orders", "spend")])
    )
    back = F.explode(F.sequence(F.lit(0), F.lit(2 * days - 1))).alias("back")
    asked = alerts.select("alert_date", "channel_id").distinct().select("alert_date", "channel_id", back)
    asked = asked.withColumn("day", F.date_sub("alert_date", F.col("back")))

    def total(column: str, current: bool) -> Column:
        inside = F.col("back") < days if current else F.col("back") >= days
        return F.coalesce(F.sum(F.when(inside, F.col(column))), F.lit(0)).alias(f"{column}_{'now' if current else 'then'}")

    periods = asked.join(daily, ["day", "channel_id"]).groupBy("alert_date", "channel_id").agg(
        *[total(c, current) for c in ("revenue", "orders", "spend") for current in (True, False)]
    )

    def actual(period: str) -> Column:
        revenue, count, cost = (F.col(f"{c}_{period}") for c in ("revenue", "orders", "spend"))
        metric = fold_case("metric")
        return F.when(cost != 0, F.when(metric == "ROAS", ratio(revenue, cost)).when(metric == "CPA", ratio(cost, count))).cast(MONEY)

    stated = F.col("current_period_value") - F.col("comparison_period_value")
    found = F.col("actual_current") - F.col("actual_comparison")
    return (
        alerts.join(periods, ["alert_date", "channel_id"], "left")
        .join(_channel_names(channels), "channel_id")
        .withColumns({"actual_current": actual("now"), "actual_comparison": actual("then")})
        .select("alert_date", "channel_name", "metric", "current_period_value", "comparison_period_value",
                "actual_current", "actual_comparison", (F.signum(found) == F.signum(stated)).alias("agrees"))
    )


def alerts_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which loaded alerts the orders and spend behind them bear out."""
    return alerts_recheck_frame(
        alerts_result(spark, data_dir).loaded,
        orders_result(spark, data_dir).loaded,
        spend_result(spark, data_dir).loaded,
        read_channels(spark, data_dir),
    )


# --------------------------------------------------------------------------- customers


def customer_payback_frame(
    orders: DataFrame, spend: DataFrame, channels: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Revenue of the customers that each channel won in a month, by months since, against that month's spend.

    Orders of guests and orders without customer id are a customer each.
    """
    customer = trim_spaces("customer_id")
    single = customer.isin("", GUEST_ID)
    stamp = F.col("order_timestamp")
    valid = orders.filter(stamp.between(ntz_literal(EARLIEST_VALID), ntz_literal(as_of)))
    # One row per customer and month before the window, so a customer with very many orders stays small.
    months = valid.groupBy(
        single.alias("single"),
        F.when(single, F.col("transaction_id")).otherwise(customer).alias("customer"),
        (F.year(stamp) * 12 + F.month(stamp)).alias("month"),
    ).agg(F.min(F.struct("order_timestamp", "transaction_id", "channel_id")).alias("first"), F.sum("revenue").alias("revenue"))
    won = F.min("first").over(Window.partitionBy("single", "customer"))
    months = months.withColumn("won", won)
    won_at = F.col("won.order_timestamp")
    cohorts = months.groupBy(
        month_of(won_at).alias("cohort_month"),
        F.col("won.channel_id").alias("channel_id"),
        (F.col("month") - F.year(won_at) * 12 - F.month(won_at)).alias("month_no"),
    ).agg(F.count(F.lit(1)).alias("active_customers"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"))
    so_far = Window.partitionBy("cohort_month", "channel_id").orderBy("month_no")
    costs = spend.groupBy(month_of(F.col("spend_date")).alias("cohort_month"), "channel_id").agg(F.sum("net_spend").alias("cost"))
    return (
        cohorts.withColumns({
            "new_customers": F.first("active_customers").over(so_far),  # all of a cohort order in month 0
            "revenue_to_date": F.sum("revenue").over(so_far).cast(MONEY),
        })
        .join(costs, ["cohort_month", "channel_id"], "left")
        .join(_channel_names(channels), "channel_id")
        .withColumn("ad_spend", F.coalesce("cost", F.lit(0)).cast(MONEY))
        .select("cohort_month", "channel_name", "month_no", "new_customers", "active_customers", "revenue",
                "revenue_to_date", "ad_spend", ratio(F.col("revenue_to_date"), F.col("ad_spend")).alias("payback"))
    )


def customer_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the customers won in a month pay back its ad spend, per channel."""
    return customer_payback_frame(
        orders_result(spark, data_dir).loaded, spend_result(spark, data_dir).loaded, read_channels(spark, data_dir)
    )
