"""Token ids as ORC files in document order, with positions that a reader can seek.

The format run-length encodes integer columns. Row indexes and a Bloom filter
on the document id let a reader skip stripes, and large files are read stripe
by stripe in parallel.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envpanel.llm.arrow import add_columns
from envpanel.llm.word_bpe import loaded_bpe

STRIPE_BYTES = 64 << 20
INDEX_ROWS = 10_000


def write_token_files(docs: DataFrame, definition: str, path: str, end: int, key: str = "doc_id") -> None:
    """Encode whole texts and write them as ORC files in ascending order of ``key``.

    Columns: ``key``, ``n_tokens``, ``in_file`` (ids before this row in its
    file) and ``ids``, closed by the id ``end``. NULL and empty texts have the
    end id alone. NULL keys come first; rows with equal keys stay together in
    any order. Texts are put in order before they are encoded, so that each is
    encoded once.
    """
    ordered = docs.select(key, "text").repartitionByRange(key).sortWithinPartitions(key)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def start():
        bpe, written = loaded_bpe(shared.value), 0

        def encode(batch: pa.RecordBatch) -> list[pa.Array]:
            nonlocal written
            ids = bpe.encode(batch.column("text"), end)
            ends = ids.offsets.to_numpy().astype(np.int64)
            columns = [pa.array(np.diff(ends)), pa.array(written + ends[:-1]), ids]
            written += int(ends[-1])
            return columns

        return encode

    encoded = add_columns(ordered, {"n_tokens": "bigint", "in_file": "bigint", "ids": "array<int>"}, start, ["text"])
    (
        encoded.write.option("orc.bloom.filter.columns", key)
        .option("orc.bloom.filter.fpp", "0.01")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", str(INDEX_ROWS))
        .option("orc.stripe.size", str(STRIPE_BYTES))
        .option("compression", "zstd")
        .option("maxRecordsPerFile", "0")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Read the files back as ``key``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids of all rows before, over all files in their
    order. The totals by file, one short row for each, are broadcast.
    """
    rows = spark.read.orc(path).withColumn("file", F.col("_metadata.file_path"))
    files = rows.groupBy("file").agg(F.min(key).alias("first"), F.sum("n_tokens").alias("total"))
    order = Window.orderBy(F.asc_nulls_first("first"), "file")
    files = files.select("file", (F.sum("total").over(order) - F.col("total")).alias("before"))
    return rows.join(F.broadcast(files), "file").select(
        key, (F.col("before") + F.col("in_file")).alias("start"), "n_tokens", "ids"
    )


def with_ids_crc32(df: DataFrame, ids: str = "ids", out: str = "ids_crc32") -> DataFrame:
    """Replace ``ids`` by the CRC-32 of its values as little-endian unsigned 32-bit integers."""

    def checksums(batch: pa.RecordBatch) -> list[pa.Array]:
        column = batch.column(ids)
        values = np.asarray(column.values).astype("<u4")
        ends = column.offsets.to_numpy()
        return [pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())]

    return add_columns(df, {out: "bigint"}, lambda: checksums, drop=[ids])
