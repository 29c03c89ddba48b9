import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from envpanel.llm import queries, sentence_pieces, token_files, word_bpe
from tests.llm.rows import DOCS, ODD_TEXTS, documents


@pytest.fixture(scope="module")
def texts(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").where("doc_id % 7 = 0").select("text").collect()
    return ODD_TEXTS + [r.text for r in rows]


@pytest.fixture(scope="module")
def word_ids(texts):
    library = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.fixture(scope="module")
def definition():
    return word_bpe.read_definition(queries.tokenizer_file("word_bpe_49k.json"))


def test_counts_equal_the_library(spark, texts, word_ids, definition):
    counted = word_bpe.with_token_count(documents(spark, texts), definition, out="score")
    assert {r.doc_id: r.score for r in counted.collect()} == {i: len(ids) for i, ids in enumerate(word_ids)}
    assert word_bpe.with_token_count(spark.createDataFrame([], DOCS), definition).count() == 0


def test_files_give_back_every_id_and_place(spark, texts, word_ids, definition, tmp_path):
    shuffled = documents(spark, texts).repartition(5, "text")
    token_files.write_token_files(shuffled, definition, str(tmp_path / "ids"), end=2)
    back = token_files.read_token_files(spark, str(tmp_path / "ids"))
    rows = sorted(back.collect(), key=lambda r: r.doc_id)
    assert [r.ids for r in rows] == [ids + [2] for ids in word_ids]
    starts = np.cumsum([0] + [len(ids) + 1 for ids in word_ids])
    assert [r.start for r in rows] == starts[:-1].tolist()
    sums = {r.doc_id: r.ids_crc32 for r in token_files.with_ids_crc32(back).collect()}
    assert sums == {i: zlib.crc32(np.array(ids + [2], "<u4").tobytes()) for i, ids in enumerate(word_ids)}


def test_token_files_of_an_empty_table(spark, definition, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], DOCS), definition, str(tmp_path / "ids"), end=2)
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0


def test_pieces_equal_the_library_and_decode_back(spark, texts):
    path = queries.tokenizer_file("piece_bpe_32k.model")
    library, model = SentencePieceProcessor(model_file=path), sentence_pieces.read_model(path)
    encoded = sentence_pieces.with_piece_ids(documents(spark, texts), model)
    rows = sentence_pieces.with_decoded_text(encoded, model, out="source").orderBy("doc_id").collect()
    assert [r.ids for r in rows] == library.encode([t or "" for t in texts])
    assert [r.source for r in rows] == [library.decode(r.ids) for r in rows]


def test_a_large_batch_is_encoded_in_little_memory():
    bpe = sentence_pieces.PieceBpe(sentence_pieces.read_model(queries.tokenizer_file("piece_bpe_32k.model")))
    texts = pa.array([f"{i} " + "some words of a text " * 100 for i in range(2000)])
    tracemalloc.start()
    ids = bpe.encode(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids.to_pylist()[::499] == bpe.library.encode(texts.to_pylist()[::499])
    assert peak < 40_000_000


def test_a_difference_from_the_library_stops_the_job():
    bpe = sentence_pieces.PieceBpe(sentence_pieces.read_model(queries.tokenizer_file("piece_bpe_32k.model")))
    bpe.merge = lambda part: (5,)
    with pytest.raises(RuntimeError, match="the library"):
        bpe.checked(["▁word"])


def test_limit_flags_long_documents(spark, small):
    rows = queries.document_token_counts(spark, small)
    assert rows.where(F.col("over_limit") != (F.col("n_tokens") > 2048)).count() == 0
    assert rows.count() == spark.read.parquet(os.path.join(small, "documents.parquet")).count()
