"""Parallel reads of staged and loaded tables from a relational database.

Spark's JDBC source splits a read into ``num_partitions`` range queries on a
numeric column, so a large table is pulled by many executors at once instead
of through one connection.  Staged exports have such a column: ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` over JDBC in ``num_partitions`` parallel range scans.

    Bounds only shape the ranges; rows outside them are still read (by the
    first and last partition).
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )


def read_staged_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    max_line: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A staged export table split on ``line_no`` into parallel reads."""
    return read_jdbc_table(spark, url, table, "line_no", 2, max_line, num_partitions, properties)
