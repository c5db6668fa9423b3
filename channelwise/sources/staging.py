"""Readers for the raw marketing exports and the small lookup tables.

Staged exports keep every business column as text, exactly as it stood in
the CSV cell, plus three lineage columns (file, line, load time).  They are
always read with an explicit schema, never inferred, so a type drift in an
export fails loudly at the scan instead of silently changing a rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from channelwise.config import ALERT_COLUMNS, ORDER_COLUMNS, SPEND_COLUMNS
from channelwise.session import estimated_bytes

LINEAGE_FIELDS = [
    T.StructField("export_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
]


def staged_schema(business_columns: tuple[str, ...]) -> T.StructType:
    """Lineage columns followed by all-text business columns."""
    return T.StructType(LINEAGE_FIELDS + [T.StructField(c, T.StringType()) for c in business_columns])


STAGING_SCHEMAS = {
    "staging_orders": staged_schema(ORDER_COLUMNS),
    "staging_spend": staged_schema(SPEND_COLUMNS),
    "staging_alerts": staged_schema(ALERT_COLUMNS),
}

CHANNELS_SCHEMA = T.StructType(
    [T.StructField("channel_id", T.IntegerType()), T.StructField("channel_name", T.StringType())]
)

SCHEMA_CONTRACT_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("is_nullable", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
    ]
)

# Stored bytes of an export in each part when a scan is redistributed.
SPREAD_BYTES = 8 * 1024 * 1024


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer input splits than the cluster has cores.

    A large export written as one Parquet row group is read by a single task,
    which would then also parse and pre-aggregate every row.  Such a scan is
    redistributed by a hash of the source position (deterministic on retry,
    unlike round-robin, and without round-robin's per-task sort); a scan with
    enough splits (the normal case on a cluster) is returned unchanged,
    without an extra shuffle.  The number of parts grows with the input, so
    that no task has to sort more than about ``SPREAD_BYTES`` of stored rows.
    """
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        parts = max(target, (estimated_bytes(df) or 0) // SPREAD_BYTES)
        return df.repartition(parts, "export_file", "line_no")
    return df


def read_staged(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A staged export table (``staging_orders``, ``staging_spend``, ``staging_alerts``)."""
    return spread(spark, spark.read.schema(STAGING_SCHEMAS[name]).parquet(table_path(base, name)))


def read_staging_orders(spark: SparkSession, base: str) -> DataFrame:
    return read_staged(spark, base, "staging_orders")


def read_staging_spend(spark: SparkSession, base: str) -> DataFrame:
    return read_staged(spark, base, "staging_spend")


def read_staging_alerts(spark: SparkSession, base: str) -> DataFrame:
    return read_staged(spark, base, "staging_alerts")


def read_channels(spark: SparkSession, base: str) -> DataFrame:
    """The channel dimension: ``channel_id`` and its canonical ``channel_name``."""
    return spark.read.schema(CHANNELS_SCHEMA).parquet(table_path(base, "channels"))


def read_schema_contract(spark: SparkSession, base: str) -> DataFrame:
    """The expected schema of staged orders: one row per contract column."""
    return spark.read.schema(SCHEMA_CONTRACT_SCHEMA).parquet(table_path(base, "schema_contract"))


def read_stored(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table with the schema it was stored with (used by the schema check)."""
    return spark.read.parquet(table_path(base, name))
