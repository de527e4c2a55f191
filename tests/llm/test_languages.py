"""Languages of held-out and odd texts."""

import os

from pyspark.sql import functions as F

from pulsekit.llm import languages
from sparkcheck import data_dir

DOCS = "doc_id long, text string, lang string, score string, letters string"


def test_held_out_documents_are_recognised(spark):
    got = languages.text_languages(spark, data_dir("sf0.01"))
    labels = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")).select("doc_id", "lang")
    rows = got.join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_odd_texts(spark):
    known = [(i, text, lang, "clash", "clash") for i, (text, lang) in enumerate([
        ("The weather is fine and the children play in the garden with their friends", "en"),
        ("Das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten", "de")] * 3)]
    odd = [None, "", "12 34 %", " \n", "the children and their friends", "DIE KINDER UND IHRE FREUNDE", "die Kinder spielen im Garten. " * 20_000, "x"]
    rows = known + [(100 + i, text, None, "", "") for i, text in enumerate(odd)] + [(None, "the garden", "en", "", "")] * 2 + [(200, "4 5", "xx", "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = languages.identify(spark, docs, F.col("doc_id") < 100).collect()
    assert len(got) == len(rows)
    by_id = {row.doc_id: row for row in got}
    assert [by_id[100 + i].lang_pred for i in range(7)] == ["und"] * 4 + ["en", "de", "de"]
    assert by_id[107].lang_pred in ("en", "de") and not by_id[107].certain
    assert by_id[106].certain and by_id[None].lang_pred == "en" and by_id[200].lang_pred == "und"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None, "", "")], DOCS)
    assert [(r.lang_pred, r.score) for r in languages.identify(spark, docs, F.lit(True)).collect()] == [("und", 0.0)]
    assert languages.identify(spark, docs.limit(0), F.lit(True)).collect() == []
