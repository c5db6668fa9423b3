"""Mixing sources to target weights by exact block quotas.

The documents of a source are hashed to blocks.  A source's target sets how many
of its blocks the mix draws; a splitting tree deals these quotas to output
shards, each split a multivariate hypergeometric draw, so every shard holds the
sources in near-equal shares and the totals stay exact.  A shard then takes the
next blocks of each source's permutation and is shuffled by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelwise.llm import tables
from channelwise.llm.columns import let
from channelwise.session import bounded_broadcast

#: Weights by position of the source's name, repeating.
WEIGHTS = (5, 2, 1)
#: The mix has this many words for each word of the documents.
VOLUME = 1.5
#: No source is read more often than this.
MOST_PASSES = 2
BLOCKS = 1024
SEED = 23


def _source_key(source: str) -> Column:
    """A text for each source, with one of its own for NULL."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _order(*what) -> Column:
    return F.xxhash64(F.lit(SEED), *what)


def _document_key() -> Column:
    """Hash of the document's id, or of its text where the id is NULL, so that such documents spread like others."""
    return F.when(F.col("doc_id").isNull(), _order("text")).otherwise(_order("doc_id"))


def _n_words() -> Column:
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _block() -> Column:
    return F.pmod(_document_key(), F.lit(BLOCKS)).cast("int")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source: ``src, name, source_size`` to ``src, source_size, target``.

    Every source gets words by weight up to its limit; what exceeds a limit is
    shared again by weight.  That ends where all sources below their limit have
    the same ratio of target to weight, which is found in one pass over the
    sources in the order in which they reach their limits.
    """
    by_name = Window.orderBy(F.col("name").asc_nulls_last())
    position = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))) + 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), position))
    rows = rows.withColumn("limit", F.col("source_size") * float(MOST_PASSES))
    everything = Window.partitionBy()
    reached = Window.orderBy(F.col("limit") / F.col("weight"), "src")
    rows = rows.withColumn("volume", F.sum("source_size").over(everything) * VOLUME)
    rows = rows.withColumn("ratio", (F.col("volume") - F.sum("limit").over(reached) + F.col("limit"))
                           / (F.sum("weight").over(everything) - F.sum("weight").over(reached) + F.col("weight")))
    free = F.when(F.col("limit") >= F.col("ratio") * F.col("weight"), F.col("ratio"))
    rows = rows.withColumn("ratio", F.first(free, ignorenulls=True).over(reached.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return rows.select("src", "source_size", F.least("limit", F.coalesce(F.col("ratio") * F.col("weight"), F.col("limit"))).alias("target"))


def block_plan(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each block: ``passes`` (full reads of the whole source), and the words that the last, partial read takes of it."""
    drawn = Window.partitionBy("src").orderBy(_order("src", "block"), "block")
    rows = sizes.join(targets, "src").withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    rest = F.round(F.col("target")).cast("long") - F.col("passes") * F.col("source_size")
    before = F.sum("block_size").over(drawn) - F.col("block_size")
    return rows.withColumn("part", F.greatest(F.lit(0), F.least("block_size", rest - before))).select(
        "src", "block", "block_size", "source_size", "target", F.col("passes").cast("int").alias("passes"), F.col("part").cast("long").alias("part"))


def split_quotas(quotas: Column, node: Column) -> Column:
    """Blocks of each source that go to the left half of a node: one multivariate hypergeometric draw.

    Blocks pass one by one, source by source, and each goes left with the chance
    of left places over blocks that remain.
    """
    total = F.aggregate(quotas, F.lit(0), lambda n, q: n + q["n"])
    start = F.struct(F.expr("cast(array() as array<int>)").alias("left"), total.alias("rest"), F.floor(total / 2).cast("int").alias("places"))

    def source(state: Column, q: Column) -> Column:
        before = F.struct(F.lit(0).alias("n"), state["rest"].alias("rest"), state["places"].alias("places"))

        def block(s: Column, i: Column) -> Column:
            chance = F.pmod(_order(node, q["src"], i), F.lit(1 << 30)) / float(1 << 30)
            goes = (chance * s["rest"] < s["places"]).cast("int")
            return F.struct((s["n"] + goes).alias("n"), (s["rest"] - 1).alias("rest"), (s["places"] - goes).alias("places"))

        numbers = F.when(q["n"] > 0, F.sequence(F.lit(1), q["n"])).otherwise(F.expr("cast(array() as array<int>)"))
        return let(F.aggregate(numbers, before, block), lambda s: F.struct(
            F.concat(state["left"], F.array(s["n"])).alias("left"), s["rest"].alias("rest"), s["places"].alias("places")))

    return F.aggregate(quotas, start, source)["left"]


def deal_blocks(plan: DataFrame, levels: int) -> DataFrame:
    """Output shard of each read of each block: ``src, block, shards`` (one entry for each read)."""
    reads = plan.select("src", "block", F.explode(F.sequence(F.lit(0), F.col("passes"))).alias("read"), "passes", "part")
    reads = reads.filter((F.col("read") < F.col("passes")) | (F.col("part") > 0))
    counts = reads.groupBy("src").agg(F.count("*").cast("int").alias("n"))
    nodes = counts.agg(F.sort_array(F.collect_list(F.struct("src", "n"))).alias("quotas")).select(F.lit(1).alias("node"), "quotas")
    for _ in range(levels):
        halves = let(split_quotas(F.col("quotas"), F.col("node")), lambda left: F.array(
            F.struct((F.col("node") * 2).alias("node"), F.transform("quotas", lambda q, i: F.struct(q["src"].alias("src"), left[i].alias("n"))).alias("quotas")),
            F.struct((F.col("node") * 2 + 1).alias("node"), F.transform("quotas", lambda q, i: F.struct(q["src"].alias("src"), (q["n"] - left[i]).alias("n"))).alias("quotas"))))
        nodes = nodes.select(F.explode(halves).alias("half")).select("half.*")
    quotas = nodes.select((F.col("node") - (1 << levels)).alias("shard"), F.explode("quotas").alias("q")).select("shard", "q.*")
    upto = F.sum("n").over(Window.partitionBy("src").orderBy("shard"))
    quotas = quotas.select("src", "shard", (upto - F.col("n")).alias("low"), upto.alias("high"))
    place = F.row_number().over(Window.partitionBy("src").orderBy("read", _order("src", "block", "read"), "block")) - 1
    dealt = reads.withColumn("place", place).alias("r").join(quotas.alias("q"), F.expr("r.src = q.src and r.place >= q.low and r.place < q.high"))
    return dealt.groupBy("r.src", "r.block").agg(F.sort_array(F.collect_list(F.struct("read", "shard"))).alias("shards"))


def plan_blocks(sized: DataFrame, levels: int) -> DataFrame:
    """What the mix reads of each block, and the output shard of each read; ``sized`` has ``src, name, block, size``."""
    blocks = sized.groupBy("src", "name", "block").agg(F.sum("size").alias("block_size"))
    sources = blocks.groupBy("src", "name").agg(F.sum("block_size").alias("source_size"))
    plan = tables.stored(block_plan(blocks.drop("name"), source_targets(sources)), "block-plan")
    return tables.stored(plan.join(deal_blocks(plan, levels), ["src", "block"], "left"), "block-shards")


def take(rows: DataFrame, plan: DataFrame, size: Column, *ties: str) -> DataFrame:
    """``rows`` (with ``doc_id, src, block``) and what the plan takes of each: ``size, source_size, target, taken, shards``.

    Every row is planned by itself, also where ids repeat or are NULL.  ``ties``
    order rows with equal id and size.
    """
    rows = rows.join(bounded_broadcast(plan), ["src", "block"])
    cut = (F.col("part") > 0) & (F.col("part") < F.col("block_size"))
    inside = Window.partitionBy("src", "block").orderBy(_order("doc_id", "size"), "doc_id", *ties).rowsBetween(Window.unboundedPreceding, 0)
    ends = rows.filter(cut).withColumn("size", size)
    ends = ends.withColumn("extra", F.greatest(F.lit(0), F.least(F.col("size"), F.col("part") - F.sum("size").over(inside) + F.col("size"))))
    whole = rows.filter(~cut).withColumn("size", size).withColumn("extra", F.when(F.col("part") > 0, F.col("size")).otherwise(0))
    kept = F.filter("shards", lambda s: (s["read"] < F.col("passes")) | (F.col("extra") > 0))
    return whole.unionByName(ends).withColumns({
        "taken": (F.col("passes") * F.col("size") + F.col("extra")).cast("long"),
        "shards": F.when(F.col("size") > 0, F.transform(kept, lambda s: s["shard"]))})


def _sized(documents: DataFrame, source: str) -> DataFrame:
    sized = documents.select("doc_id", F.col(source).cast("string").alias("name"), _source_key(source).alias("src"), _block().alias("block"), _n_words().alias("size"))
    return tables.stored(sized, "document-sizes")


def plan_mix(documents: DataFrame, source: str = "source", levels: int = 4) -> DataFrame:
    """What the mix takes of each document: ``doc_id, size, source_size, target, taken, shards``.

    ``size`` counts words (NULL texts have none).  ``taken`` counts repeats.
    Within the one block that a source's target ends in, documents are taken in
    hashed order and the last only in part, so each source meets its target to
    the word.  ``shards`` has the output shard of each read.  Documents without
    source form a source of their own.  Reruns give the same plan.
    """
    sized = _sized(documents, source)
    return take(sized, plan_blocks(sized, levels), F.col("size")).select("doc_id", "size", "source_size", "target", "taken", "shards")


def mix(documents: DataFrame, source: str = "source", levels: int = 4, task_words: int = 10_000_000) -> DataFrame:
    """The mixed documents, with their columns as they are: a document stands in the result once for each read.

    The one document of a source that its target cuts is taken whole when at
    least half of it is due.  Documents without words are left out.  Rows of a
    shard lie together, in hashed order.  The number of tasks follows the words of
    ``documents``: about ``task_words`` for each.
    """
    sized = _sized(documents, source)
    plan = plan_blocks(sized, levels)
    tasks_per_shard = max(1, -(-(sized.agg(F.sum("size")).first()[0] or 0) // (task_words << levels)))
    rows = documents.select(F.struct("*").alias("row"), "doc_id", "text", _source_key(source).alias("src"), _block().alias("block"), _document_key().alias("key"))
    rows = take(rows.withColumn("text_key", F.xxhash64("text")), plan, _n_words(), "text_key").filter(F.col("size") > 0)
    due = F.slice("shards", F.lit(1), F.floor(F.col("taken") / F.col("size") + 0.5).cast("int"))
    rows = rows.select("row", "key", F.posexplode(due).alias("read", "shard"))
    rows = rows.repartition((1 << levels) * tasks_per_shard, "shard", F.pmod("key", F.lit(tasks_per_shard)))
    return rows.sortWithinPartitions("shard", _order("key", "shard", "read")).select("row.*")


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """What a mix of all sources takes of each document."""
    return plan_mix(tables.read(spark, base, "documents"))
