"""Load constraints as data: every failed check becomes a named reason.

A warehouse insert would abort on the first bad row.  Here each row carries
the list of checks it fails, rows with an empty list load, and the rest go to
a quarantine with their reasons, so one bad export line never blocks a load
and every problem is reported at once.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelwise.functions.text import fold_case
from channelwise.operators.copies import content_text

REASONS = "reasons"
# Rows with a blank key are joined in this many shares.
BLANK_SHARES = 1000


@dataclass(frozen=True)
class Check:
    """A named failure condition: the row fails the check when ``fails`` is true."""

    reason: str
    fails: Column


def with_reasons(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add ``reasons``: the names of the checks each row fails, in check order.

    The list is put together only for rows that fail a check, as few do.
    """
    fails = [F.coalesce(c.fails, F.lit(False)) for c in checks]
    named = F.array_compact(F.array(*[F.when(f, F.lit(c.reason)) for f, c in zip(fails, checks)]))
    return df.withColumn(REASONS, F.when(functools.reduce(Column.__or__, fails), named).otherwise(F.array().cast("array<string>")))


def passed(df: DataFrame) -> DataFrame:
    return df.filter(F.size(REASONS) == 0)


def failed(df: DataFrame) -> DataFrame:
    return df.filter(F.size(REASONS) > 0)


def too_long(c: Column, limit: int) -> Column:
    return F.char_length(c) > limit


def flag_keys(df: DataFrame, key: Column, keys: DataFrame, flag: str, place: Sequence[str]) -> DataFrame:
    """Add boolean ``flag``: the row's ``key`` (folded case) is in ``keys.__key``.

    ``keys`` is usually small (conflicts are rare); adaptive execution then
    broadcasts it at run time and otherwise keeps a shuffle join.  Exports
    without ids may leave most keys NULL or empty: such rows are dealt over
    ``BLANK_SHARES`` shares by the columns ``place``, which tell rows apart, so
    they never meet in one task.
    """
    folded = fold_case(key)
    blank = F.coalesce(folded == "", F.lit(True))
    share = F.when(blank, F.pmod(F.xxhash64(*place), F.lit(BLANK_SHARES))).otherwise(F.lit(0).cast("long"))
    shares = F.when(F.col("__key") == "", F.sequence(F.lit(0), F.lit(BLANK_SHARES - 1))).otherwise(F.array(F.lit(0))).cast("array<bigint>")
    marked = keys.select("__key", F.explode(shares).alias("__share"), F.lit(True).alias(flag))
    joined = df.join(marked, (folded == F.col("__key")) & (share == F.col("__share")), "left").drop("__key", "__share")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def repeated_keys(df: DataFrame, key: Column) -> DataFrame:
    """Keys (folded case) on two or more rows of ``df``; NULL keys excluded.

    Returns one column ``__key``.  The count is a plain aggregate, combined
    map-side, so a hot key costs one partial count per task.
    """
    return (
        df.select(fold_case(key).alias("__key"))
        .filter(F.col("__key").isNotNull())
        .groupBy("__key")
        .agg(F.count(F.lit(1)).alias("__n"))
        .filter(F.col("__n") > 1)
        .select("__key")
    )


def conflicting_keys(df: DataFrame, key: Column, content_cols: Sequence[str]) -> DataFrame:
    """Keys (folded case) that rows of different content share; copies of a row are no conflict, NULL keys excluded.

    Gives what ``repeated_keys`` finds among the survivors of copy groups, without
    computing them: one aggregate of a key and two numbers a row, combined map-side.
    Contents of one key are told apart by a 64-bit hash.
    """
    return (
        df.select(fold_case(key).alias("__key"), F.xxhash64(content_text(content_cols)).alias("__content"))
        .filter(F.col("__key").isNotNull())
        .groupBy("__key")
        .agg(F.min("__content").alias("__least"), F.max("__content").alias("__most"))
        .filter(F.col("__least") != F.col("__most"))
        .select("__key")
    )
