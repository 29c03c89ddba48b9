from pyspark.sql import functions as F

from envpanel.llm import language_id, queries
from tests.llm.rows import DOCS, ODD_TEXTS, documents


def test_held_out_accuracy(spark, small):
    found = queries.document_languages(spark, small)
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    held_out = found.where("held_out").join(docs, "doc_id").where("lang is not null")
    right, accepted = held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("accepted").cast("int"))).first()
    assert right > 0.95 and accepted > 0.95


def test_odd_texts(spark):
    labelled = spark.createDataFrame(
        [(1, "the house and the garden of the king", "en"), (2, "das Haus und der Garten des Königs", "de"), (3, None, "fr"), (4, "x", None)],
        "doc_id long, text string, lang string",
    )
    dictionaries = language_id.language_dictionaries(labelled)
    assert sorted(dictionaries) == ["de", "en"]
    texts = [*ODD_TEXTS, "½", "²  12", "the king and the garden", "und der König des Gartens", "12 -- 34"]
    rows = language_id.with_language(documents(spark, texts), dictionaries).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3
    assert [r.lang_pred for r in rows[-5:]] == ["und", "und", "en", "de", "und"]
    assert all(0 <= r.score <= 1 and (r.accepted or r.score < language_id.LEAST_SCORE) for r in rows)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], DOCS)
    assert language_id.language_dictionaries(empty) == {}
    assert {r.lang_pred for r in language_id.with_language(documents(spark, ["a b"]), {}).collect()} == {"und"}
    assert language_id.with_language(empty, {"en": b"the"}).count() == 0
