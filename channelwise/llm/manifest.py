"""A hash tree over a dataset: one root that stands for every row, and a proof for each row.

The rows of each language, in order of id, are the leaves of a tree; every eight
neighbours become one parent, and the roots of the languages are the leaves of a
last tree.  A parent is the SHA-256 of its children's hexadecimal digests, end to
end, and keeps a copy of its hash state from just before each child.  To see what
a changed row does to the root, each parent on its way up resumes the state that
it kept for that child, and reads only the new digest and the siblings to the right.

Spark deals the leaves in blocks of 4,096.  A task holds one block and, for the
levels above it, the few digests beside the block's own way up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelwise.llm import tables
from channelwise.session import bounded_broadcast

FAN = 8
#: Levels of a block, which has 8 ** 4 = 4,096 leaves.
LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_WAY = "array<struct<left: string, right: string>>"


def leaf(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its value, or ``-`` where it is NULL."""

    def framed(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


class Block:
    """The nodes under one parent, ``levels`` high, or as high as it takes to reach a single node."""

    def __init__(self, digests: Sequence[str], levels: int | None = None):
        self.levels: list[list[tuple]] = []
        row = [d.encode() for d in digests]
        while len(row) > 1 if levels is None else len(self.levels) < levels:
            slots, parents = [], []
            for at in range(0, len(row), FAN):
                run, state = row[at : at + FAN], hashlib.sha256()
                for i, child in enumerate(run):
                    slots.append((state.copy(), b"".join(run[:i]), b"".join(run[i + 1 :])))
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append(slots)
            row = parents
        self.top = row[0].decode()

    def way(self, i: int) -> list[tuple]:
        """For each level above node ``i``: the parent's state before its child, and the siblings left and right."""
        return [slots[i // FAN**level] for level, slots in enumerate(self.levels)]


def fold(digest: str, way: Sequence[tuple]) -> str:
    """The digest at the top of ``way`` when the node at its foot has ``digest``."""
    for state, _, right in way:
        state = state.copy()
        state.update(digest.encode() + right)
        digest = state.hexdigest()
    return digest


def resumed(siblings: Sequence[dict]) -> list[tuple]:
    """A way up from stored siblings: each parent's state is rebuilt once and then copied for every row."""
    return [(hashlib.sha256(s["left"].encode()), s["left"].encode(), s["right"].encode()) for s in siblings]


def _height(size: int, levels: int) -> int | None:
    """Levels of a block in a tree of ``size`` nodes; None where one block holds the whole tree."""
    return levels if size > FAN**levels else None


def in_order(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """``rows``, stored, with ``pos``, their place in their tree by ``order``, and ``size``, the rows of that tree.

    Rows are dealt by ranges, so a tree of any size spreads over all tasks.
    """
    in_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    dealt = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    dealt = tables.stored(dealt.withColumn("part", F.spark_partition_id()).withColumn("row", in_task), "manifest-order")
    runs = dealt.groupBy(tree, "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(tree)
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(tree, "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return dealt.join(bounded_broadcast(runs), [tree, "part"]).select(*rows.columns, (F.col("row") + F.col("shift")).alias("pos"), "size")


def _blocks(nodes: DataFrame, levels: int):
    return nodes.withColumn("block", F.floor(F.col("pos") / FAN**levels)).groupBy("tree", "block")


def parents(nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``tree, pos, size, digest`` one block higher: the top of every block of ``nodes``."""

    def top(key: tuple, rows: pa.Table) -> pa.Table:
        rows, size = rows.sort_by("pos"), rows["size"][0].as_py()
        digest = Block(rows["digest"].to_pylist(), _height(size, levels)).top
        return pa.table({"tree": [key[0].as_py()], "pos": [key[1].as_py()], "size": [-(-size // FAN**levels)], "digest": [digest]})

    return _blocks(nodes.select("tree", "pos", "size", "digest"), levels).applyInArrow(top, "tree string, pos long, size long, digest string")


def ways(nodes: DataFrame, largest: int, levels: int = LEVELS) -> DataFrame:
    """``tree, pos, way, top``: the siblings on each node's way up its tree, and the tree's root.

    ``largest`` is the size of the largest tree; nodes are stored or cheap to read.
    """
    if largest <= 1:
        return nodes.select("tree", "pos", F.array().cast(_WAY).alias("way"), F.col("digest").alias("top"))

    def inside(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("pos")
        block = Block(rows["digest"].to_pylist(), _height(rows["size"][0].as_py(), levels))
        own = [[{"left": a.decode(), "right": z.decode()} for _, a, z in block.way(i)] for i in range(len(rows))]
        side = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": rows["tree"], "pos": rows["pos"], "above": pa.array([key[1].as_py()] * len(rows), pa.int64()), "own": pa.array(own, side)})

    own = _blocks(nodes.select("tree", "pos", "size", "digest"), levels).applyInArrow(inside, f"tree string, pos long, above long, own {_WAY}")
    higher = ways(tables.stored(parents(nodes, levels), "manifest-nodes"), -(-largest // FAN**levels), levels).withColumnRenamed("pos", "above")
    return own.join(higher, ["tree", "above"]).select("tree", "pos", F.concat("own", "way").alias("way"), "top")


def verify(documents: DataFrame, received: str = "text", fields: Sequence[str] = FIELDS, levels: int = LEVELS) -> DataFrame:
    """Each row's place in the hash tree, and whether its text as ``received`` still leads to the root.

    ``documents`` has the columns ``fields``, among them ``doc_id``, ``lang`` and
    ``text``, as they were recorded, and the text that arrived in column
    ``received``.  Returns ``doc_id, leaf, subroot, root, proof_sha256`` of the
    recorded rows, ``folded_root``, the root with this row as received, and
    ``verified``, whether both roots are equal.  ``proof_sha256`` is the digest of the
    row's siblings, level by level up to the root, from left to right.

    NULL languages form a tree of their own, the first.  Rows with equal or NULL ids
    each have a leaf; they stand in order of id, NULL first, then of their digest.  A
    single leaf is its tree's root.  Other columns are not read.
    """
    now = [received if f == "text" else f for f in fields]
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))  # keeps the order of languages, with NULL first
    leaves = documents.select("doc_id", tree.alias("tree"), leaf([F.col(f) for f in fields]).alias("digest"), leaf([F.col(f) for f in now]).alias("now"))
    leaves = in_order(tables.stored(leaves, "manifest-leaves"), "tree", ["doc_id", "digest"])

    tops = tables.stored(parents(leaves, levels), "manifest-nodes")
    largest = tops.agg(F.max("size")).first()[0] or 0
    in_tree = tables.stored(ways(tops, largest, levels), "manifest-ways")
    roots = in_tree.filter("pos = 0").select(F.lit("").alias("tree"), F.col("tree").alias("lang"), F.col("top").alias("digest"))
    roots = tables.stored(in_order(roots, "tree", ["lang"]), "manifest-roots")
    last = roots.join(ways(roots, roots.count(), levels), ["tree", "pos"]).select(F.col("lang").alias("tree"), F.col("way").alias("last"), F.col("top").alias("root"))
    above = in_tree.join(last, "tree").select("tree", F.col("pos").alias("block"), F.concat("way", "last").alias("way"), F.col("top").alias("subroot"), "root")

    def check(rows: pa.Table, way: pa.Table) -> pa.Table:
        rows, way = rows.sort_by("pos"), way.to_pylist()[0]
        digests = rows["digest"].to_pylist()
        block, rest = Block(digests, _height(rows["size"][0].as_py(), levels)), resumed(way["way"])
        proofs, folded = [], []
        for i, now in enumerate(rows["now"].to_pylist()):
            steps = [*block.way(i), *rest]
            proofs.append(hashlib.sha256(b"".join(left + right for _, left, right in steps)).hexdigest())
            folded.append(fold(now, steps))
        n = len(rows)
        return pa.table({"doc_id": rows["doc_id"], "leaf": digests, "subroot": [way["subroot"]] * n, "root": [way["root"]] * n,
                         "proof_sha256": proofs, "folded_root": folded, "verified": [f == way["root"] for f in folded]})

    columns = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    kind = documents.schema["doc_id"].dataType.simpleString()
    return _blocks(leaves, levels).cogroup(above.groupBy("tree", "block")).applyInArrow(check, f"doc_id {kind}, {columns}")

