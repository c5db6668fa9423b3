"""Reader for headed CSV order exports as all-text rows.

Exports carry display labels in their header (``Transaction ID``, ...), so
columns are bound by position, never by label, and the schema is fixed, never
inferred.  Every field keeps its exact text, surrounding spaces and tabs
included; an empty field reads as ``''``.

Each row also gets its file name and line number (the header is line 1).
Spark's CSV reader has no line numbers, so files are scanned as text: every
file block (a split of at most ``spark.sql.files.maxPartitionBytes``) numbers
its own lines, and a small per-file table of block line counts gives each
block its starting line.  Lines are then parsed with ``from_csv``.  Fields
must not contain line breaks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelwise.config import ORDER_COLUMNS

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def numbered_lines(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """``(export_file, line_no, value)`` for every line of the files in ``folder``."""
    lines = (
        spark.read.option("pathGlobFilter", glob)
        .text(folder)
        .select(
            F.col("_metadata.file_name").alias("export_file"),
            F.col("_metadata.file_block_start").alias("__block"),
            F.monotonically_increasing_id().alias("__seq"),
            "value",
        )
    )
    in_block = Window.partitionBy("export_file", "__block").orderBy("__seq")
    ranked = lines.withColumn("__i", F.row_number().over(in_block))
    sizes = ranked.groupBy("export_file", "__block").agg(F.max("__i").alias("__n"))
    earlier = Window.partitionBy("export_file").orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        "export_file", "__block", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset")
    )
    return ranked.join(offsets, ["export_file", "__block"]).select(
        "export_file",
        (F.col("__offset") + F.col("__i")).cast("bigint").alias("line_no"),
        "value",
    )


def read_order_exports(
    spark: SparkSession, folder: str, columns: Sequence[str] = ORDER_COLUMNS, glob: str = "*.csv"
) -> DataFrame:
    """Headed CSV exports in ``folder`` as all-text rows with file and line."""
    schema = ", ".join(f"`c{i}` STRING" for i in range(len(columns)))
    data = numbered_lines(spark, folder, glob).filter(F.col("line_no") > 1)
    parsed = data.select("export_file", "line_no", F.from_csv("value", schema, CSV_OPTIONS).alias("__f"))
    return parsed.select(
        "export_file",
        "line_no",
        *[F.coalesce(F.col(f"__f.c{i}"), F.lit("")).alias(c) for i, c in enumerate(columns)],
    )
