"""Groups of near-equal texts by an exact similarity join on word shingles.

Two texts of similarity t or more share tokens among the first few of each
under any fixed order of all tokens.  Candidates must pass that test under two
orders, both of which put widespread shingles last; only then are whole
shingle sets compared.  Texts with equal sets are one member of the join.

The join runs twice.  First every text meets one pivot for each of its prefix
tokens, the text with the fewest rarer tokens; in a large group of copies that
links most members with few comparisons.  The second run compares only texts
that the first left in different groups, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelwise.llm import tables
from channelwise.llm.textbytes import NOT_SPACE, TextSlice, mix, slices
from channelwise.session import bounded_broadcast

CHUNK = 1 << 14
_ORDERS = (np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9E6C63D0876A9A47))


@dataclass(frozen=True)
class Rule:
    """Texts are linked when ``100 * shared >= percent * union`` of their sets of ``words``-word shingles."""

    words: int = 5
    percent: int = 80

    def least_shared(self, n: Column, m: Column) -> Column:
        """Smallest number of shared shingles that links sets of ``n`` and ``m``."""
        return F.ceil(self.percent * (n + m) / (100 + self.percent))

    def least_kept(self, n):
        """Shingles of a set of ``n`` that any linked set must share."""
        return -(-self.percent * n // 100)


def shingle_sets(part: TextSlice, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one without words none."""
    starts, ends, first = part.words(NOT_SPACE)
    h = part.hashes(starts, ends)
    rolled = np.zeros(max(0, len(h) - words + 1), np.uint64)
    for j in range(words):
        rolled = mix(rolled * np.uint64(0x100000001B3) + h[j : j + len(rolled)])
    out = []
    for a, b in zip(first, first[1:]):
        if b - a >= words:
            out.append(np.unique(rolled[a : b - words + 1]))
        else:
            short = np.uint64(b - a)
            for x in h[a:b]:
                short = mix(np.array([short * np.uint64(0x100000001B3) + x]))[0]
            out.append(np.array([short][: b - a], np.uint64))
    return out


def spread_levels(documents: DataFrame, words: int, counters: int) -> np.ndarray:
    """How widespread the shingles of each hash bucket are: 0 for the usual, more for each factor of 1.5.

    Every document counts.  The table has ``counters`` bytes whatever the size of
    the corpus.  It only orders tokens, so its rounding cannot change a result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(counters, np.uint32)
        with np.errstate(over="ignore"):
            for b in batches:
                for part in slices(b.column(0)):
                    sets = shingle_sets(part, words)
                    total += np.bincount((np.concatenate(sets) % np.uint64(counters)).astype(np.int64), minlength=counters).astype(np.uint32)
        parts = [(c // CHUNK, total[c : c + CHUNK]) for c in range(0, counters, CHUNK) if total[c : c + CHUNK].any()]
        small = [part.astype(np.min_scalar_type(part.max())).tobytes() for _, part in parts]
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in parts], pa.int64()), pa.array(small, pa.binary())], ["chunk", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        """Sum of tables whose numbers have as few bytes as their largest needs."""
        total = np.zeros(min(CHUNK, counters), np.uint64)
        for counts in rows["counts"]:
            total += np.frombuffer(counts, f"<u{len(counts) // len(total)}")
        return pd.DataFrame({"chunk": rows["chunk"][:1], "counts": [total.tobytes()]})

    # Up to 256 tasks are summed at once; more are summed in lots first.
    parts = tables.in_small_batches(documents).select("text").mapInArrow(count, "chunk long, counts binary").withColumn("lot", F.floor(F.spark_partition_id() / 256))
    parts = parts.groupBy("chunk", "lot").applyInPandas(add, "chunk long, counts binary").groupBy("chunk").applyInPandas(add, "chunk long, counts binary")
    counts = np.zeros(counters, np.uint64)
    for chunk, part in parts.collect():
        counts[chunk * CHUNK : (chunk + 1) * CHUNK] = np.frombuffer(part, "<u8")
    usual = max(1.0, counts.mean())
    return np.clip(np.log(np.maximum(counts, 1) / usual) / np.log(1.5), 0, 200).astype(np.uint8)


def text_prefixes(documents: DataFrame, rule: Rule, levels: np.ndarray) -> DataFrame:
    """``doc_id, n, set_key, first_a, first_b``: set size, hash of the set, and its first tokens under both orders."""
    shared = documents.sparkSession.sparkContext.broadcast(levels)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = shared.value
        for b in batches:
            sizes, keys, prefixes = [], [], ([], [])
            with np.errstate(over="ignore"):
                for part in slices(b.column(1)):
                    for s in shingle_sets(part, rule.words):
                        n = len(s)
                        sizes.append(n)
                        keys.append(int((mix(s).sum() ^ np.uint64(n)).astype(np.int64)) if n else 0)
                        late = levels[s % np.uint64(len(levels))].astype(np.uint64) << np.uint64(56)
                        length = n - rule.least_kept(n) + 1 if n else 0
                        for order, out in zip(_ORDERS, prefixes):
                            rank = late | (mix(s ^ order) >> np.uint64(8))
                            near = np.argpartition(rank, length - 1)[:length] if n > length else np.arange(n)
                            out.append(s[near[np.argsort(rank[near])]].view(np.int64))
            lists = [pa.ListArray.from_arrays(np.cumsum([0, *map(len, p)]).astype(np.int32), np.concatenate(p) if p else np.zeros(0, np.int64)) for p in prefixes]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), *lists], ["doc_id", "n", "set_key", "first_a", "first_b"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        first, "doc_id long, n long, set_key long, first_a array<long>, first_b array<long>")


def verified(pairs: DataFrame, prefixes: DataFrame, documents: DataFrame, rule: Rule) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are linked, stored, after the prefix test under both orders."""
    need = rule.least_shared(F.col("p.n"), F.col("q.n"))
    least = need + 1 - F.ceil(rule.percent * F.greatest("p.n", "q.n") / 100)
    close = pairs.join(prefixes.alias("p"), F.col("a") == F.col("p.doc_id")).join(prefixes.alias("q"), F.col("b") == F.col("q.doc_id"))
    for order in ("first_a", "first_b"):
        close = close.filter(F.size(F.array_intersect(F.col(f"p.{order}"), F.col(f"q.{order}"))) >= F.greatest(least, F.lit(1)))
    close = tables.stored(close.select("a", "b", need.alias("need")), "close-pairs")
    named = tables.stored(close.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "close-texts")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            with np.errstate(over="ignore"):
                found = [s.view(np.int64) for part in slices(b.column(1)) for s in shingle_sets(part, rule.words)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(bounded_broadcast(named), "id", "left_semi").mapInArrow(sets, "id long, shingles array<long>")
    both = close.join(texts.alias("x"), F.col("a") == F.col("x.id")).join(texts.alias("y"), F.col("b") == F.col("y.id"))
    linked = tables.stored(both.filter(F.size(F.array_intersect("x.shingles", "y.shingles")) >= F.col("need")).select("a", "b"), "linked-pairs")
    tables.discard(close, named)
    return linked


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` of every id in ``edges`` (columns ``a, b``): the smallest id that links reach.

    Each round gives an id the smallest label among its neighbours and then that
    label's own label, until nothing changes.
    """
    both = tables.stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    labels = tables.stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, F.col("id") == F.col("a")).select("id", F.col("component").alias("before"), F.least("component", "near").alias("next"))
        ahead = labels.select(F.col("id").alias("next"), F.col("component").alias("ahead"))
        new = tables.stored(step.join(ahead, "next").select("id", F.least("next", "ahead").alias("component"), "before"), "labels")
        tables.discard(labels)
        labels = new
        if new.filter("component != before").isEmpty():
            tables.discard(both)
            return labels.select("id", "component")


def group(documents: DataFrame, rule: Rule = Rule(), counters: int = 1 << 22) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    ``component_id`` is the smallest id that links reach, the document's own
    included.  NULL, empty and wordless texts have no shingles and stand alone.
    Upper-case A-Z equals lower case.  Rows with equal ids share a group.
    """
    prefixes = tables.stored(text_prefixes(documents, rule, spread_levels(documents, rule.words, counters)), "prefixes")
    classes = tables.stored(prefixes.filter("n > 0").groupBy("set_key", "n").agg(F.min("doc_id").alias("first_id")), "equal-sets")
    single = prefixes.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    single = tables.stored(single, "distinct-sets")

    tokens = single.select("doc_id", "n", F.posexplode("first_a").alias("at", "token"))
    of_token = Window.partitionBy("token")
    shared = tokens.withColumns({"pivot": F.min(F.struct("at", "doc_id", "n")).over(of_token), "texts": F.count("*").over(of_token)})
    shared = tables.stored(shared.filter("texts > 1").drop("texts"), "shared-tokens")

    def possible(x: str, y: str) -> Column:
        """Sizes and positions leave room for a link: what precedes the token is not shared."""
        n, m = F.col(f"{x}n"), F.col(f"{y}n")
        need = rule.least_shared(n, m)
        return (F.least(n, m) >= need) & (n - F.col(f"{x}at") >= need) & (m - F.col(f"{y}at") >= need)

    stars = shared.filter((F.col("doc_id") != F.col("pivot.doc_id")) & (F.least("n", "pivot.n") >= rule.least_shared(F.col("n"), F.col("pivot.n"))))
    stars = stars.select(F.least("doc_id", "pivot.doc_id").alias("a"), F.greatest("doc_id", "pivot.doc_id").alias("b")).distinct()
    links = verified(stars, single, documents, rule)
    labels = components(links)

    labelled = shared.join(labels, F.col("doc_id") == F.col("id"), "left").select("token", "at", "n", "doc_id", F.coalesce("component", "doc_id").alias("label"))
    open_tokens = labelled.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high").select("token")
    rest = tables.stored(labelled.join(open_tokens, "token"), "open-tokens")
    met = (F.col("x.label") != F.col("y.label")) & (F.col("x.doc_id") < F.col("y.doc_id")) & possible("x.", "y.")
    pairs = rest.alias("x").join(rest.alias("y"), (F.col("x.token") == F.col("y.token")) & met)
    pairs = pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    pairs = pairs.join(stars, ["a", "b"], "left_anti")
    more = verified(pairs, single, documents, rule)
    found = components(links.union(more))
    tables.discard(single, shared, rest, links, more)

    named = classes.join(found, F.col("first_id") == F.col("id"), "left").select("set_key", "n", F.coalesce("component", "first_id").alias("component"))
    return prefixes.select("doc_id", "set_key", "n").join(named, ["set_key", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def keep_first(documents: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """One document of each group, the one with the smallest id, with all columns as they are.

    Rows are told apart by a number of their own, so ids may repeat or be NULL;
    a NULL id comes after all others.
    """
    row = "_row"
    while row in documents.columns:
        row = f"_{row}"
    numbered = tables.with_position(documents, row)
    groups = group(numbered.select(F.col(row).alias("doc_id"), "text"), rule)
    later = tables.stored(groups.filter("doc_id != component_id").select(F.col("doc_id").alias(row), "component_id"), "near-copies")
    members = later.union(later.select("component_id", "component_id").distinct())
    members = tables.stored(numbered.select(row, "doc_id").join(bounded_broadcast(members), row), "group-members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("first")).select(f"first.{row}")
    dropped = tables.stored(members.select(row).join(first, row, "left_anti"), "dropped-copies")
    tables.discard(later, members)
    return numbered.join(bounded_broadcast(dropped), row, "left_anti").select(documents.columns)


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least nine tenths equal."""
    return group(tables.read(spark, base, "documents"), Rule(words=3, percent=90))
