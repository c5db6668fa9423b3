"""Quality rules from line frequencies across the documents of a host.

Lines that many different documents of one host share are navigation, notices
and other furniture.  They are removed, and a document that loses most of its
text that way is rejected.  Counts per text (words, symbols, repeated lines and
word runs) are reported beside the verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelwise.llm import tables
from channelwise.llm.columns import covered, let, runs, words

WINDOW = 5
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"


def repeated_words(found: Column) -> Column:
    """Words that lie in a run of five words found at least twice in the text."""
    keys = runs(found, WINDOW, lambda w: F.xxhash64(*w))

    def count(h: Column) -> Column:
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return let(placed, lambda s: let(
            F.array_sort(F.transform(
                F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda j: (
                    (s[F.greatest(j - 1, F.lit(0))]["h"] == s[j]["h"]) & (j > 0)
                    | (s[F.least(j + 1, F.size(s) - 1)]["h"] == s[j]["h"]) & (j < F.size(s) - 1))),
                lambda j: F.struct(s[j]["i"].alias("start"), (s[j]["i"] + WINDOW).alias("stop")))),
            covered))

    return F.coalesce(let(keys, lambda h: F.when(F.size(h) > F.size(F.array_distinct(h)), count(h)).otherwise(0)), F.lit(0))


def text_measures(documents: DataFrame, host: str = "source") -> DataFrame:
    """Per document: the counts of the base rules, its host, and hash and length of each distinct normalised line."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    rows = documents.select("doc_id", F.col(host).cast("string").alias("host"), text.alias("text"),
                            words(F.col("text")).alias("words"), lines.alias("lines"))
    normal = F.transform("lines", lambda line: F.xxhash64(F.lower(F.translate(line, BLANKS, ""))))
    return rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "host", F.xxhash64("text").alias("text_key"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.arrays_zip(normal.alias("line"), F.transform("lines", F.length).alias("chars")).alias("lines"))


def judge(documents: DataFrame, host: str = "source", most_documents: int = 20, least_share: float = 0.5, salts: int = 16) -> DataFrame:
    """Counts and verdict of every document.

    A line is removed when more than ``most_documents`` different texts of its
    host hold it; identical texts count once, so copies alone remove nothing.
    ``kept`` needs the base rules met and at least ``least_share`` of the
    characters left.  NULL and empty texts have no words and fail the base
    rules; documents without host form one host.  Case and white space do not tell
    lines apart.
    """
    measured = tables.stored(text_measures(documents, host), "line-measures")
    held = measured.select("row", "host", "text_key", F.explode("lines").alias("line")).select("row", "host", "text_key", "line.*")
    shared = held.select("host", "line", "text_key").distinct().groupBy("host", "line").count().filter(F.col("count") > most_documents)
    # Every frequent line goes to each salt, so that the documents that share one line are dealt to many tasks.
    frequent = shared.select("host", "line", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    salted = held.withColumn("salt", F.pmod("row", F.lit(salts)).cast("int"))
    same = F.expr("a.host <=> b.host and a.line = b.line and a.salt = b.salt")
    lost = salted.alias("a").join(frequent.alias("b"), same, "left_semi").groupBy("row").agg(F.sum("chars").alias("lost"))
    chars = F.aggregate("lines", F.lit(0).cast("long"), lambda n, line: n + line["chars"])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    left = chars - F.coalesce("lost", F.lit(0))
    return measured.join(lost, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (left >= least_share * chars)).alias("kept"), (chars - left).alias("removed_chars"))


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of every document, with its source as the host."""
    return judge(tables.read(spark, base, "documents"))
