"""Cleaning a document corpus for language-model training, in stages.

``STAGES`` lists the stages in order. Each takes the session, the documents
that the stage before kept and the folder of the tables, and returns what it
keeps. ``run`` applies them to the table ``documents``. Each result is written
as Parquet in the shared folder, so that a lost executor costs little work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.llm import decontamination, language_id, line_dedup, near_duplicates, sentence_pieces
from envpanel.llm.queries import tokenizer_file
from envpanel.session import read_table, scratch_path, write_and_read


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those that fit no language clearly better than the others."""
    dictionaries = language_id.language_dictionaries(docs)
    return language_id.with_language(docs, dictionaries).where("accepted").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that occur before, and documents of which no text is left."""
    cleaned = line_dedup.without_repeated_lines(docs)
    kept = cleaned.where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of fully repeated rows.

    Rows without an id are compared like others. They go by a number made from
    their columns, above the ids, so that a document with an id is preferred.
    """
    made = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(*docs.columns), 2)
    numbered = docs.withColumn("__row", F.coalesce(F.col("doc_id").cast("long"), made))
    groups = near_duplicates.near_duplicate_components(numbered, "__row")
    return numbered.join(groups.where("kept").select("__row"), "__row", "left_semi").select(docs.columns).distinct()


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    hits = decontamination.with_benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"))
    return hits.where("n_hit = 0").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with its id, language and source, and a digest of the text decoded from them."""
    model = sentence_pieces.read_model(tokenizer_file("piece_bpe_32k.model"))
    decoded = sentence_pieces.with_decoded_text(sentence_pieces.with_piece_ids(docs, model), model)
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    return decoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", digest)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_documents),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), scratch_path(spark, f"corpus_{name}"))
    return docs
