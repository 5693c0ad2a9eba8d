"""The corpus pipeline as a whole."""

from pyspark.sql import functions as F

import corpus_pipeline
from pacehouse.llm import pii, quality, secret_scan, token_counts, tokens, toxicity
from pacehouse.llm.common import read_table, stored


def test_each_stage_keeps_whole_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    given = set(docs.collect())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        if name == "quality_rules":
            clean = quality.clean_documents(docs).select("doc_id", "clean_text")
            given = set(docs.join(clean, "doc_id").withColumn("text", F.col("clean_text")).select(
                docs.columns).collect())
        docs = stored(kept, name)
        assert set(docs.collect()) <= given
    assert 0.5 * len(given) < docs.count() < len(given)


def test_pipeline_packs_what_is_left(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").isEmpty()
    assert packed.where("piece = 0").count() > 0


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic long")
    for found in (pii.find_personal_data(docs), quality.clean_documents(docs), secret_scan.find_secrets(docs),
                  token_counts.count_tokens(docs, tokens.vocabulary_path("word_bpe_49k.json")),
                  toxicity.score_toxicity(docs, toxicity.train(docs, labels))):
        assert found.columns[0] == "doc_id" and found.isEmpty()


def test_pipeline_without_documents(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
