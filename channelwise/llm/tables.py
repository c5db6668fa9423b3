"""Reading corpus tables, bounded samples and the shared work folder."""

from __future__ import annotations

import uuid
import weakref

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelwise.session import shared_dir
from channelwise.sources.storage import remove

#: Paths of this many files, some 20 MB, are sent to every executor; more are joined by a shuffle.
MAX_FILES = 100_000
#: Whether Spark deletes the shuffle files of a query when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Bytes of rows that Spark hands to a Python step at once, and the bound used for whole texts.
BATCH, TEXT_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", 2 << 20

_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The corpus table ``name`` under the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def in_small_batches(documents: DataFrame) -> DataFrame:
    """``documents`` as they are, in a session that hands their texts to Python by a bounded number of bytes.

    Spark's own batches have 10,000 rows, whatever their length, and are held
    several times over: by the executor and by its Python workers, on both ways.
    A bound that the session has already is kept.
    """
    conf = documents.sparkSession.conf
    if conf.get(BATCH, None) is None:
        conf.set(BATCH, str(TEXT_BATCH))
    return documents


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a row: crc32 of its id as text, modulo ``folds`` (a NULL id falls in no fold: -1)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(-1))


def bounded_sample(rows: DataFrame, stratum: str, key: str, per_stratum: int) -> DataFrame:
    """About ``per_stratum`` rows of each value of ``stratum``, or all where there are fewer.

    Rows are taken by a hash of ``key``, so reruns take the same rows and no
    group is sorted or gathered.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(stratum).count().collect()}
    share = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.lit(False)
    for value, n in sizes.items():
        wanted = wanted | (F.col(stratum).eqNullSafe(F.lit(value)) & (share < F.lit(per_stratum / n)))
    return rows.filter(wanted)


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name on the storage that all executors share."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage, so a lost executor costs a read and not a recomputation,
    and gives the planner the exact size of the result.  Once it is written,
    nothing reads the shuffle files behind it, so Spark may delete them at once.
    """
    path = work_folder(df.sparkSession, purpose)
    conf, before = df.sparkSession.conf, df.sparkSession.conf.get(CLEANUP, None)
    conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(CLEANUP) if before is None else conf.set(CLEANUP, before)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[back] = path
    return back


def discard(*frames: DataFrame) -> None:
    """Delete tables that ``stored`` made, once every result that reads them is stored itself."""
    for df in frames:
        if path := _folders.pop(df, None):
            remove(df.sparkSession, path)


def with_place(rows: DataFrame, file: str, row: str) -> DataFrame:
    """``rows`` with the path of the file that holds each (``file``) and its number there (``row``).

    Rows read straight from Parquet have both already; others are stored first.
    """
    try:
        return rows.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(row))
    except AnalysisException:
        return with_place(stored(rows, "placed-rows"), file, row)


def with_position(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with column ``name``: a number of its own for each row, in the order of files and of rows within them."""
    placed = with_place(rows, "__path", "__place")
    paths = sorted(path for (path,) in placed.select("__path").distinct().collect())  # as many as the driver lists for the scan anyway
    numbers = rows.sparkSession.createDataFrame([(path, i << 40) for i, path in enumerate(paths)], "__path string, __first long")
    placed = placed.join(F.broadcast(numbers) if len(paths) <= MAX_FILES else numbers, "__path")
    return placed.select(*[F.col(f"`{c}`") for c in rows.columns], (F.col("__first") + F.col("__place")).alias(name))
