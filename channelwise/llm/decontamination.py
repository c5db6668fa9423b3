"""Benchmark passages in documents, found by winnowing.

Both sides keep the smallest hash of k neighbouring words in every sliding
window.  Two texts that share a passage of window length keep a common
fingerprint in it, so documents without one are settled by a join on hashes.
Only around common fingerprints are whole windows compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelwise.llm import tables
from channelwise.llm.columns import LOWER, UPPER, covered, let, runs, words
from channelwise.session import bounded_broadcast

#: Words are runs of ASCII letters and digits and all characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 13
GRAM = 5


def plain_words(text: Column) -> Column:
    return words(F.translate(text, UPPER, LOWER), SEPARATORS)


def window_minima(found: Column, window: int) -> Column:
    """For every run of ``window`` words, the smallest hash of the k-grams inside it."""
    gram = min(GRAM, window)
    hashes = runs(found, gram, lambda w: F.xxhash64(*w))
    if window == gram:
        return hashes
    return runs(hashes, window - gram + 1, lambda h: F.least(*h))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, length, minimum, passage`` of every window; an item of fewer than 13 words is one window."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), plain_words(F.col("text")).alias("w"))
    rows = rows.filter(F.size("w") > 0).withColumn("length", F.least(F.size("w"), F.lit(WINDOW)))
    by_length = [
        rows.filter(F.col("length") == n).select(
            "item_id", "length", F.explode(F.arrays_zip(
                window_minima(F.col("w"), n).alias("minimum"), runs(F.col("w"), n, lambda w: F.concat_ws(" ", *w)).alias("passage"))).alias("x"))
        for n in range(1, WINDOW + 1)
    ]
    out = by_length[0]
    for more in by_length[1:]:
        out = out.union(more)
    return out.select("item_id", "length", "x.*")


def find_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Document words inside benchmark windows: ``doc_id, n_words, n_hit, items, n_items``.

    Every document has a row.  NULL and empty texts have no words and no hits,
    and items without words match nothing.  ``items`` holds the ids of the items
    with occurring windows, as text, distinct and sorted.
    """
    known = tables.stored(benchmark_windows(benchmark), "benchmark-windows")
    lengths = sorted(r[0] for r in known.select("length").distinct().collect())  # 13 values at most
    near = bounded_broadcast(tables.stored(_candidates(documents, known, lengths), "benchmark-candidates"))
    rows = documents.select("doc_id", plain_words(F.col("text")).alias("w")).join(near, F.col("doc_id") == F.col("of_doc"), "left")
    hits = F.when(F.col("near").isNull(), F.lit(None)).otherwise(_extend(F.col("w"), F.col("near"), lengths))
    found = rows.select("doc_id", F.size("w").cast("long").alias("n_words"), hits.alias("hits"))
    items = F.coalesce(F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"])))), F.array().cast("array<string>"))
    found = found.select("doc_id", "n_words", F.coalesce(covered(F.col("hits")), F.lit(0)).cast("long").alias("n_hit"), items.alias("items"))
    return found.withColumn("n_items", F.size("items").cast("long"))


def _candidates(documents: DataFrame, known: DataFrame, lengths: list[int]) -> DataFrame:
    """Documents that share a fingerprint with the benchmark, each with the benchmark windows of its fingerprints."""
    nothing = F.array().cast("array<bigint>")
    rows = documents.select("doc_id", plain_words(F.col("text")).alias("w"))
    prints = [F.array_distinct(F.coalesce(window_minima(F.col("w"), n), nothing)) for n in lengths]
    shared = rows.select("doc_id", F.explode(F.flatten(F.array(*prints)) if prints else nothing).alias("minimum"))
    shared = shared.join(bounded_broadcast(known.select("minimum").distinct()), "minimum", "left_semi").distinct()
    passages = known.groupBy("minimum", "length", "passage").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    window = F.struct("minimum", "length", "passage", "items")
    return shared.join(bounded_broadcast(passages), "minimum").groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_set(window).alias("near"))


def _extend(found: Column, near: Column, lengths: list[int]) -> Column:
    """The document's windows around common fingerprints that equal a benchmark window, word by word."""

    def of_length(n: int) -> Column:
        own = F.filter(near, lambda x: x["length"] == n)
        return F.coalesce(let(own, lambda own: let(F.transform(own, lambda x: x["minimum"]), lambda minima: let(
            window_minima(found, n), lambda m: let(found, lambda w: F.filter(F.flatten(F.transform(
                F.filter(F.sequence(F.lit(0), F.size(m) - 1), lambda i: F.array_contains(minima, m[i])),
                lambda i: let(F.concat_ws(" ", *[w[i + j] for j in range(n)]), lambda passage: F.transform(
                    F.filter(own, lambda x: x["passage"] == passage),
                    lambda x: F.struct(i.alias("start"), (i + n).alias("stop"), x["items"].alias("items")))))),
                lambda h: h.isNotNull()))))), F.array().cast("array<struct<start:int,stop:int,items:array<string>>>"))

    if not lengths:  # a benchmark without words
        return F.array().cast("array<struct<start:int,stop:int,items:array<string>>>")
    return F.array_sort(F.flatten(F.array(*[of_length(n) for n in lengths])))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the document's words stand in benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def keep_clean(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns as they are."""
    found = find_overlaps(documents, benchmark).filter(is_contaminated(F.col("n_hit"), F.col("n_words"))).select("doc_id").distinct()
    dirty = bounded_broadcast(tables.stored(found, "contaminated"))
    return documents.join(dirty, "doc_id", "left_anti").select(documents.columns)


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark overlap of every document; ``items_sha256`` digests the comma-joined item ids."""
    found = find_overlaps(tables.read(spark, base, "documents"), tables.read(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
