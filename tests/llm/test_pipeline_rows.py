"""Filters judge every row on its own, also without a doc_id or under a repeated one."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from sparkcheck import data_dir


def test_rows_are_judged_one_by_one(spark):
    good = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    good = corpus_pipeline.apply_rules(spark, good.where("lang = 'en' AND n_chars BETWEEN 500 AND 3000").limit(30), "").limit(6)
    text = [row.text for row in good.collect()]
    assert len(text) == 6
    rows = [(None, text[0]), (None, "one"), (7, text[1]), (7, "short"), (8, text[2]), (8, text[2]), (None, None), (9, "")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumn("number", F.lit("kept as it is"))
    got = corpus_pipeline.apply_rules(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((row.doc_id or 0, row.text) for row in got.collect()) == sorted([(0, text[0]), (7, text[1]), (8, text[2]), (8, text[2])])


def test_rows_with_ids_of_their_own_are_not_copied(spark, tmp_path):
    rows = [(i, f"made-up text number {i} " * 9, "en", "s", 200) for i in range(20)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    for step in (corpus_pipeline.apply_rules, corpus_pipeline.drop_near_duplicates):
        assert set(docs.inputFiles()) <= set(step(spark, docs, "").inputFiles())
