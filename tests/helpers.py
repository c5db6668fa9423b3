"""Helpers for building small staged tables and comparing results."""

from __future__ import annotations

import decimal

from pyspark.sql import DataFrame, SparkSession

from channelwise.sources.staging import STAGING_SCHEMAS

CHANNEL_ROWS = [(1, "Google Ads"), (2, "Meta Ads"), (3, "Email"), (4, "Organic")]


def channels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CHANNEL_ROWS, "channel_id int, channel_name string")


def staged(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    """A staged table from business-column tuples; lineage is filled in.

    Row i gets export_file f"{table}_a.csv", line i + 2 and a fixed load time,
    unless the tuple already starts with (export_file, line_no).
    """
    import datetime as dt

    schema = STAGING_SCHEMAS[table]
    n_business = len(schema.fields) - 3
    full = []
    for i, r in enumerate(rows):
        if len(r) == n_business:
            full.append((f"{table}_a.csv", i + 2, dt.datetime(2026, 1, 2, 3, 0)) + tuple(r))
        elif len(r) == n_business + 2:
            full.append((r[0], r[1], dt.datetime(2026, 1, 2, 3, 0)) + tuple(r[2:]))
        else:
            full.append(tuple(r))
    return spark.createDataFrame(full, schema)


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df_or_rows) -> list[tuple]:
    rows = df_or_rows.collect() if isinstance(df_or_rows, DataFrame) else df_or_rows
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, repr(x)) for x in t))
