"""Tables that grow by parts: equal to full loads whatever the runs and stops, and cheap to keep."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from channelwise.plans import load
from channelwise.sources.staging import read_channels, read_staging_alerts, read_staging_orders
from channelwise.streaming.alerts import AlertTables, start_alerts_stream
from tests.helpers import rows_of


# Orders and spend made up for the tests: file, line, load time, then the exported columns.
def _order(file, line, day_loaded, tid, time, revenue, channel="Email"):
    return (file, line, dt.datetime(2026, 1, day_loaded), tid, "CUST1", time, channel, revenue, "Lamp")


FIRST = [_order("a", 2, 3, "T1", "01/01/2026 10:00", "10.00"), _order("a", 3, 3, "T2", "02/01/2026 10:00", "20.00"), _order("a", 4, 3, "T3", "03/01/2026 10:00", "")]
CONFLICT = _order("b", 2, 4, "t1", "03/01/2026 09:00", "11.00")
SPENT = [("s", 2, dt.datetime(2026, 1, 3), "02/01/2026", "Meta Ads", "Sale", "8.00", "7.00")]


class Stop(Exception):
    """Stands for a job that ends at this point."""


def test_alert_lines_count_once_however_late_their_copies(spark, small_dir, scratch_dir):
    rows, dim = read_staging_alerts(spark, small_dir), read_channels(spark, small_dir)
    landing, out, checkpoint = (os.path.join(scratch_dir, d) for d in ("landing", "out", "checkpoint"))
    unique = rows.dropDuplicates(["export_file", "line_no"])
    names = [r[0] for r in rows.select("export_file").distinct().orderBy("export_file").collect()]
    early, late = rows.filter(F.col("export_file").isin(names[::2])), rows.filter(F.col("export_file").isin(names[1::2]))
    for step in (early, late, early.unionByName(late.limit(5))):  # the last step brings only copies
        step.repartition(3).write.mode("append").parquet(landing)
        start_alerts_stream(spark, landing, dim, out, checkpoint, files_per_trigger=2).awaitTermination()
    tables, expected = AlertTables(spark, out), load.load_alerts(unique, dim)
    assert rows_of(tables.table().drop("alert_id")) == rows_of(expected.loaded.drop("alert_id"))
    assert tables.table().select("alert_id").distinct().count() == expected.loaded.count()
    assert rows_of(tables.table("rejected")) == rows_of(expected.rejected)
