"""Column expressions on texts, words and arrays, all run by Spark itself."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Runs of ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column, separators: str = SPACE) -> Column:
    """The runs between ``separators``; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row, however often a nested lambda reads it."""
    return F.transform(F.array(value), body)[0]


def runs(items: Column, length: int, of: Callable[[list[Column]], Column]) -> Column:
    """``of`` the items of every run of ``length`` neighbours, in order; NULL where there are fewer."""

    def each(x: Column) -> Column:
        last = F.size(x) - length
        found = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: of([x[i + j] for j in range(length)]))
        return F.when(last >= 0, found)

    return let(items, each)


def covered(ranges: Column) -> Column:
    """How many places the ranges cover that are structs of ``start`` and ``stop``, sorted by ``start``."""
    first = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def add(a: Column, r: Column) -> Column:
        fresh = F.greatest(r["stop"] - F.greatest(a["end"], r["start"]), F.lit(0))
        return F.struct((a["n"] + fresh).cast("int").alias("n"), F.greatest(a["end"], r["stop"]).cast("int").alias("end"))

    return F.aggregate(ranges, first, add)["n"]
