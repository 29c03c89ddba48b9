"""The text operators applied to whole tables, one function of ``(spark, base)`` for each.

``base`` is the folder of the Parquet tables. Tokenizer files are read from
the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.llm import (
    decontamination, fill_in_middle, language_id, line_dedup, merkle, near_duplicates, neighbours, passages,
    sentence_pieces, text_scores, token_files, warc, word_bpe,
)
from envpanel.session import read_table, scratch_path

#: Longest text, in tokens, that fits a training window.
TOKEN_LIMIT = 2048
#: Id that closes each document in token files.
END_TOKEN = 2


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _bucket(key: str, n: int) -> Column:
    """One of ``n`` buckets for each key, by the CRC-32 of its decimal text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % n


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learnt from a labelled part; the held-out rest measures accuracy."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    dictionaries = language_id.language_dictionaries(docs.where(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language_id.with_language(texts, dictionaries, drop_text=True)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the training window."""
    docs = read_table(spark, base, "documents")
    texts = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    definition = word_bpe.read_definition(tokenizer_file("word_bpe_49k.json"))
    counted = word_bpe.with_token_count(texts, definition, drop_text=True)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and a digest of those items' ids."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    hits = decontamination.with_benchmark_hits(docs, read_table(spark, base, "benchmark"), drop_text=True)
    return hits.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = sentence_pieces.read_model(tokenizer_file("piece_bpe_32k.model"))
    decoded = sentence_pieces.with_decoded_text(sentence_pieces.with_piece_ids(docs, model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write every document's token ids as ORC files, read them back and list each document's place and checksum."""
    docs = read_table(spark, base, "documents")
    path = scratch_path(spark, "token_files")
    definition = word_bpe.read_definition(tokenizer_file("word_bpe_49k.json"))
    token_files.write_token_files(docs, definition, path, END_TOKEN)
    return token_files.with_ids_crc32(token_files.read_token_files(spark, path))


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Write every page to web archives, make their records readable one by one, and read all of them back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(warc.page_records(read_table(spark, base, "pages")), f"{path}/streams")
    records = warc.read_records(warc.normalise_archives(spark, f"{path}/streams", f"{path}/members"))
    page = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    response = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.when(response, F.sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        F.when(~response, page("refers_to")).alias("refers_to"),
    )


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents linked by at least 80 % common two-word runs, and the one of each that is kept."""
    return near_duplicates.near_duplicate_components(read_table(spark, base, "documents"), size=2)


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without lines that occur before, the class of each line and the number dropped."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs)


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of 50 words or more that occur, nearly or exactly, in different documents."""
    return passages.repeated_passages(read_table(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest other vectors, by cosine, of every fiftieth one."""
    vectors = read_table(spark, base, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, 5)


def documents_for_infilling(spark: SparkSession, base: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training: its form, its parts and digests of input and output."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    cut = fill_in_middle.fill_in_middle(docs, drop_text=True)
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of every document under a language model that has not seen the held-out seventh."""
    docs = read_table(spark, base, "documents").select("doc_id", (_bucket("doc_id", 7) == 2).alias("held_out"), "text")
    return text_scores.with_log_probability(docs, ~F.col("held_out"))


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Hash tree over all documents, with a proof for each; a change of case in every third one must be noticed."""
    docs = read_table(spark, base, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaf = merkle.row_digest(*fields, F.col("text"))
    changed = F.when(_bucket("doc_id", 3) == 0, merkle.row_digest(*fields, lowered)).otherwise(leaf)
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), changed.alias("changed"))
    proven = merkle.with_proofs(leaves, "doc_id", "lang", "leaf", "changed").drop("lang", "changed")
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
