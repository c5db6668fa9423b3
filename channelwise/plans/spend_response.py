"""Extra revenue per further unit of ad spend, by a least-squares fit over the days of each paid channel.

The facts are reduced to one row per channel and day first.  The weekday levels and
the trend are then taken out of both revenue and spend; the slope between what is
left equals that of the whole fit, so no matrix is solved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelwise.config import DEFAULT_AS_OF, EARLIEST_VALID
from channelwise.plans.load import orders_result, spend_result
from channelwise.plans.metrics import daily_revenue_frame, daily_spend_frame
from channelwise.sources.staging import read_channels

#: Seven weekday levels, the trend and the slope.
FITTED = 9
#: Spend whose unexplained share of squares is below this is fixed by weekday and trend alone.
ROUNDING = 1e-20


def _calendar(daily_revenue: DataFrame, daily_spend: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``channel_name, day, t, x, y``: every day from a channel's first to its last spend, with its number, spend and revenue."""
    spend = daily_spend.filter(F.col("spend_date").between(F.lit(EARLIEST_VALID.date()), F.lit(as_of.date())))
    spans = spend.groupBy("channel_name").agg(F.min("spend_date").alias("first"), F.max("spend_date").alias("last"))
    days = spans.select("channel_name", "first", F.explode(F.sequence("first", "last")).alias("day"))
    spent = spend.select("channel_name", F.col("spend_date").alias("day"), F.col("total_net_spend").cast("double").alias("x"))
    earned = daily_revenue.select("channel_name", F.col("order_date").alias("day"), F.col("total_revenue").cast("double").alias("y"))
    joined = days.join(spent, ["channel_name", "day"], "left").join(earned, ["channel_name", "day"], "left").fillna(0.0, ["x", "y"])
    return joined.select("channel_name", "day", F.datediff("day", "first").cast("double").alias("t"), "x", "y")


def spend_response_frame(daily_revenue: DataFrame, daily_spend: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``channel_name, days, extra_revenue, std_error``; both figures are NULL where the days do not determine them."""
    channel = Window.partitionBy("channel_name")
    weekday = Window.partitionBy("channel_name", F.dayofweek("day"))

    def without_trend(c: str) -> Column:
        slope = F.try_divide(F.sum(F.col("t") * F.col(c)).over(channel), F.sum(F.col("t") * F.col("t")).over(channel))
        return F.col(c) - slope * F.col("t")

    days = _calendar(daily_revenue, daily_spend, as_of).withColumn("squares", F.col("x") * F.col("x"))
    days = days.withColumns({c: F.col(c) - F.avg(c).over(weekday) for c in ("t", "x", "y")})
    days = days.withColumns({c: without_trend(c) for c in ("x", "y")})
    slope = F.try_divide(F.sum(F.col("x") * F.col("y")).over(channel), F.sum(F.col("x") * F.col("x")).over(channel))
    days = days.withColumn("slope", slope).withColumn("rest", F.col("y") - F.col("slope") * F.col("x"))
    fits = days.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("days"),
        F.first("slope").alias("slope"),
        F.sum("squares").alias("squares"),
        F.sum(F.col("x") * F.col("x")).alias("free"),
        F.sum(F.col("rest") * F.col("rest")).alias("rest"),
    )
    known = (F.col("days") > FITTED) & (F.col("free") > ROUNDING * F.col("squares"))
    error = F.sqrt(F.try_divide(F.try_divide("rest", F.col("days") - FITTED), F.col("free")))
    return fits.select("channel_name", "days", F.when(known, F.col("slope")).alias("extra_revenue"), F.when(known, error).alias("std_error"))


def spend_response(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """What a further unit of net spend brings on the same day, per paid channel."""
    channels = read_channels(spark, data_dir)
    revenue = daily_revenue_frame(orders_result(spark, data_dir).loaded, channels)
    return spend_response_frame(revenue, daily_spend_frame(spend_result(spark, data_dir).loaded, channels), as_of)
