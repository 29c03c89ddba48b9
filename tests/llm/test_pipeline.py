import hashlib

from pyspark.sql import functions as F

import corpus_pipeline
from envpanel.session import read_table
from tests.llm.rows import documents


def test_each_stage_keeps_the_columns_and_most_documents(spark, small):
    docs = first = read_table(spark, small, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = corpus_pipeline.write_and_read(
            stage(spark, docs, small), corpus_pipeline.scratch_path(spark, f"test_{name}")
        )
        assert docs.columns == first.columns
        assert 0.7 * before < docs.count() <= before, name
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert encoded.count() == docs.count() and encoded.where("n_tokens = 0 or size(ids) != n_tokens").isEmpty()


def test_documents_without_an_id_are_kept(spark, small):
    docs = documents(spark, ["one two three four", "one two three four", "five six seven eight"])
    docs = docs.unionByName(documents(spark, ["nine ten eleven twelve"]).selectExpr("cast(null as long) doc_id", "text", "lang", "source", "score"))
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, small).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == [0, 2]
    assert [r.text for r in kept if r.doc_id is None] == ["nine ten eleven twelve"]


def test_ids_are_decoded_again(spark, small):
    row = corpus_pipeline.encode_documents(spark, documents(spark, ["plain words"]), small).first()
    assert row.decoded_sha256 == hashlib.sha256(b"plain words").hexdigest()


def test_one_of_fully_repeated_rows_stays(spark, small):
    docs = documents(spark, ["one two three four five", "six seven eight nine ten"])
    without_id = docs.withColumn("doc_id", F.lit(None).cast("long"))
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.union(docs).union(docs), small).collect()
    assert sorted(r.doc_id for r in kept) == [0, 1]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.limit(1).union(without_id).union(without_id), small).collect()
    assert sorted((r.doc_id is None, r.text) for r in kept) == [(False, "one two three four five"), (True, "six seven eight nine ten")]
