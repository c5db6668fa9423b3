"""The alert load as a stream: every line of every export counts once, however late a copy arrives.

Alerts have no key, and equal alerts on different lines each keep their row.  So the
stream remembers the lines it took, by export file and line number.  A batch reads
only the remembered lines of its own files, and writes only its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelwise.config import ALERT_COLUMNS
from channelwise.operators.numbering import with_dense_ids
from channelwise.plans.load import load_alerts
from channelwise.session import bounded_broadcast, materialized
from channelwise.streaming.loads import landing_stream, run_stream
from channelwise.streaming.parts import Parts, Runs

ALERTS = ("alert_id bigint, alert_date date, channel_id int, metric string, old_alert tinyint, "
          "current_period_value decimal(10,2), comparison_period_value decimal(10,2)")
LINE = "export_file string, line_no bigint"


class AlertTables:
    """The alerts table, its quarantine and the lines taken, as the stream keeps them under ``root``."""

    def __init__(self, spark: SparkSession, root: str, merge_every: int = 100):
        root, texts = root.rstrip("/"), ", ".join(f"{c} string" for c in ALERT_COLUMNS)
        self.runs = Runs(spark, root)
        self.lines = Parts(spark, f"{root}/lines", LINE, merge_every=merge_every)
        self.loaded = Parts(spark, f"{root}/alerts", ALERTS, merge_every=merge_every)
        self.rejected = Parts(spark, f"{root}/alerts_rejected", f"{LINE}, {texts}, reasons array<string>", merge_every=merge_every)

    def add(self, version: int, batch: DataFrame, channels: DataFrame) -> None:
        """Load the lines of ``batch`` that are new, as run ``version``."""
        if self.runs.latest() >= version:
            return  # a batch handed over again after it was committed
        before = version - 1
        own_files = bounded_broadcast(batch.select("export_file").distinct())
        seen = self.lines.rows(before).join(own_files, "export_file", "left_semi").select("export_file", "line_no")
        fresh = materialized(batch.dropDuplicates(["export_file", "line_no"]).join(seen, ["export_file", "line_no"], "left_anti"))
        result = load_alerts(fresh, channels)
        next_id = self.loaded.rows(before).agg(F.coalesce(F.max("alert_id") + 1, F.lit(0))).first()[0]
        self.loaded.write(version, with_dense_ids(result.loaded.drop("alert_id"), "alert_id", next_id))
        self.rejected.write(version, result.rejected)
        self.lines.write(version, fresh)
        self.runs.commit(version)

    def table(self, name: str = "loaded") -> DataFrame:
        """The ``loaded`` or ``rejected`` alerts as of the last committed batch."""
        return getattr(self, name).read(self.runs.latest()).drop("version")


def start_alerts_stream(
    spark: SparkSession,
    landing: str,
    channels: DataFrame,
    out: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the alerts of new export files to the tables under ``out`` (``AlertTables`` reads them)."""
    tables = AlertTables(spark, out)
    stream = landing_stream(spark, landing, "staging_alerts", files_per_trigger)
    return run_stream(stream, lambda batch, batch_id: tables.add(batch_id, batch, channels), checkpoint, available_now)
