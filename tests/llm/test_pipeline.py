import os

import corpus_pipeline
from propel.llm import byte_bpe, mixing, tables
from pyspark.sql import functions as F


def test_stages_keep_the_documents_columns_and_take_effect(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    extra = spark.createDataFrame([(-1, None, None, None, None), (-2, "12 34", None, "x", 5)], docs.schema)
    docs = docs.unionByName(extra)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, columns = docs.count(), docs.columns
        docs = tables.saved(stage(spark, docs, source), name)
        assert docs.columns == columns
        if name == "language":
            assert docs.count() == before - 2
        if name == "near_duplicates":
            assert docs.count() == docs.select("text").distinct().count() < before
        if name == "personal_data":
            assert docs.count() == before and docs.where("text rlike '[a-z]@[a-z]'").isEmpty()
    ids = corpus_pipeline.token_ids(spark, docs, source)
    ranks = byte_bpe.read_ranks(tables.rank_path())
    back = ids.select("doc_id", byte_bpe.decode(F.struct("ids", "starts"), ranks).cast("string").alias("text"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, docs.select("doc_id", "text").collect()))


def test_token_ids_keep_the_training_order_over_several_files(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merged)
    spark.conf.set(merged, "false")
    try:
        want = [r.doc_id for r in mixing.mixed(docs).collect()]
        written = tables.saved(corpus_pipeline.mixed_sources(spark, docs, source), "mixed")
        ids = tables.saved(corpus_pipeline.token_ids(spark, written, source), "ids")
    finally:
        spark.conf.set(merged, before)
    assert len(written.inputFiles()) > 2 and len(ids.inputFiles()) > 2
    assert [r.doc_id for r in ids.orderBy("position").collect()] == want
    in_files = [r.doc_id for f in sorted(ids.inputFiles()) for r in spark.read.parquet(f).coalesce(1).collect()]
    assert in_files == want


def test_empty_and_very_long_texts_pass_all_stages(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    long = " ".join(f"word{i % 977} of the story" for i in range(100_000)) + "."
    rows = [(1, long, "en", "a", 1), (2, "A short story of the sea and the wind.", "en", "a", 1), (3, "", None, None, 0)]
    for docs, count in ((spark.createDataFrame(rows, schema), 2), (spark.createDataFrame([], schema), 0)):
        docs = tables.saved(docs, "documents")
        for name, stage in corpus_pipeline.STAGES:
            docs = tables.saved(stage(spark, docs, ""), name)
        assert docs.select("doc_id").distinct().count() <= count and (count == 0 or docs.count() > 0)
