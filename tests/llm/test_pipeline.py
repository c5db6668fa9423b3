"""The corpus pipeline end to end."""

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from channelwise.llm import tables


def test_stages_keep_columns_and_end_in_token_files(spark, small_dir):
    docs = tables.read(spark, small_dir, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = tables.stored(stage(spark, docs, small_dir), name)
        assert docs.columns == columns
        assert name == "mixing" or 0.7 * before < docs.count() <= before
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert ids.count() == docs.count()


def test_long_texts_reach_python_in_batches_of_few_bytes(spark):
    """Ten thousand rows of long text at once would be held several times over by an executor and its workers."""

    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["size"])

    docs = spark.range(0, 3000, 1, 1).select(F.repeat(F.col("id").cast("string"), 2000).alias("text"))
    found = [r["size"] for r in tables.in_small_batches(docs).mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 5 * tables.TEXT_BATCH and max(found) < 1.1 * tables.TEXT_BATCH
