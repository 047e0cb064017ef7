"""The corpus pipeline keeps the training order that the mix works out."""

from __future__ import annotations

import corpus_pipeline
from tessera.llm.mixing import plan_mix, word_count
from tessera.llm.queries import WEIGHTS
from pyspark.sql import functions as F


def test_tokens_come_back_in_training_order(spark, tmp_path):
    # Texts made up for the test: sources of different weight, long enough to be mixed several times.
    rows = [(i, f"word{i} " * (i % 40 + 1), "en", "abc"[i % 3], 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    mixed = corpus_pipeline.mix_sources(spark, docs.repartition(5), "")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")                        # so that the small table fills several files
    mixed.write.parquet(f"{tmp_path}/mix")
    spark.conf.set(setting, before)
    stored = spark.read.parquet(f"{tmp_path}/mix")
    assert len(stored.inputFiles()) > 1
    tokens = corpus_pipeline.tokenise(spark, stored, "").orderBy("part", "place").collect()
    first = {r.doc_id: r.position for r in plan_mix(docs, WEIGHTS, ["doc_id"], word_count(F.col("text")))
             .select("row.doc_id", "position").collect()}
    seen = list(dict.fromkeys(r.doc_id for r in tokens))
    positions = [first[i] for i in seen]
    assert len(seen) > 200 and positions == sorted(positions)


def test_documents_without_files_have_no_place(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert corpus_pipeline.tokenise(spark, docs, "").select("part", "place").first() == (None, None)


def test_toxicity_stage_keeps_columns_that_look_like_its_own(spark, tmp_path):
    # Made up for the test: documents with one word in common are labelled as toxic.
    rows = [(i, f"plain words {i} " + ("badword " * 5 if i % 4 == 0 else "kind things"), i / 7) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxicity_score double")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [r for r in rows if r[0] % 4]
