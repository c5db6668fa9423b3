"""Copy groups: rows of an export that repeat the same content.

A copy group is the set of staged rows equal in a list of content columns,
text compared ignoring letter case and NULL equal to NULL.  Its survivor is
the first row in source order (export file, line).  Rows replayed from a file
written twice share a source position and are identical, so ties between
them never change the result.

Neither operator lets one group land whole in a task: survivors use a
window group limit that Spark applies map-side before the shuffle, and extra
copies are counted by aggregation first, so a group holding a large share of
all rows (a replayed batch, a runaway retry) is reduced before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelwise.config import SOURCE_ORDER
from channelwise.functions.text import fold_case
from channelwise.operators.expand import expand_counts


def content_text(content_cols: Sequence[str]) -> Column:
    """A row's content as one text, letter case ignored; a NULL differs from every text.

    Each text goes in with its length, so no two contents give the same result.
    """
    parts = []
    for name in content_cols:
        text = fold_case(F.col(name).cast("string"))
        parts.append(F.coalesce(F.concat(F.char_length(text), F.lit("="), text), F.lit("-")))
    return F.concat(*parts)


def content_digest(content_cols: Sequence[str]) -> Column:
    """A 16-byte digest of a row's content, letter case ignored.

    Grouping by it moves and sorts 16 bytes a row in place of a folded copy of every column.
    """
    return F.unhex(F.md5(content_text(content_cols)))


def copy_survivors(
    df: DataFrame,
    content_cols: Sequence[str],
    order_cols: Sequence[str] = SOURCE_ORDER,
) -> DataFrame:
    """One row per copy group: its first row in source order, all columns kept.

    Written as ``row_number() = 1`` over the group, which Spark plans as a
    group limit applied on both sides of the shuffle: each task keeps only
    the first row of every group it holds before anything moves, so a huge
    group shrinks to one row per task first.
    """
    return first_of_groups(df, content_digest(content_cols), order_cols)


def first_of_groups(df: DataFrame, group: Column, order_cols: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """The first row of each group (see ``copy_survivors``), for rows that no longer hold their content."""
    first = Window.partitionBy(group).orderBy(*[F.col(c) for c in order_cols])
    return (
        df.withColumn("__copy_rank", F.row_number().over(first))
        .filter(F.col("__copy_rank") == 1)
        .drop("__copy_rank")
    )


def extra_copies(
    df: DataFrame,
    content_cols: Sequence[str],
    identifier: Column,
    order_cols: Sequence[str] = SOURCE_ORDER,
) -> DataFrame:
    """One row per staged row that is not the first of its copy group.

    Returns a single column ``row_identifier`` computed by ``identifier`` on
    that row.  Rows are first counted per (group, identifier), which bounds
    the later per-group step by the number of spellings a group has, not by
    its size; the counts are then expanded back into rows across tasks.
    """
    by_ident = df.groupBy(content_digest(content_cols).alias("__content"), identifier.alias("row_identifier")).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.min(F.struct(*[F.col(c) for c in order_cols])).alias("__first_pos"),
    )
    group = Window.partitionBy("__content")
    marked = by_ident.withColumn(
        "__extra",
        F.col("__rows")
        - F.when(F.col("__first_pos") == F.min("__first_pos").over(group), F.lit(1)).otherwise(
            F.lit(0)
        ),
    ).filter(F.col("__extra") > 0)
    return expand_counts(marked.select("row_identifier", "__extra"), "__extra").select(
        "row_identifier"
    )

