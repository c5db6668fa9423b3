"""The corpus pipeline: from raw documents to token files, one stored stage after the other.

Every stage takes ``(spark, documents, folder of the corpus tables)`` and
returns the documents that it keeps, with their columns as they are; the last
returns the contents of the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelwise.llm import decontamination, language, mixing, similar_texts, tables, token_files


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.keep_identified(docs, language.learn(docs.filter(tables.fold("doc_id", 5) != 0)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-equal texts."""
    return similar_texts.keep_first(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.keep_clean(docs, tables.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source to its target."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files in the order in which the mix stored the documents, and list their contents."""
    return token_files.tokenized(docs.select("doc_id", "text"), token_files.default_tokenizer(), order=None)


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is stored before the next stage reads it."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), name)
    return docs
