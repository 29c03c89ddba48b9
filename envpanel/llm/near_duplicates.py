"""Near-duplicate documents by MinHash with tensored banding.

Each document has two collections of small sketches. A table key combines one
sketch of either, so ``SKETCHES`` sketches on each side give its square of
tables for twice its hashing. Documents that share a key are compared on their
full sets of shingles. Documents with equal sets are one class from the start,
and one of them stands for all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpanel.llm.arrow import add_columns
from envpanel.llm.components import Comparison, components_in_buckets
from envpanel.session import scratch_path, write_and_read

SIMILARITY_PERCENT = 80
#: Jaccard distance of linked documents at most, with room for rounding.
REACH = 1 - SIMILARITY_PERCENT / 100 + 1e-9
#: Sketches in each of the two collections, and min-hashes in a sketch. Of pairs at 80 % similarity, all tables
#: together miss fewer than 1 in 2,500; unrelated documents, at 3 %, meet about once in ten million.
SKETCHES, SKETCH_HASHES = 12, 3
#: One bit for each of 64 times this many min-hashes. Sets at 80 % similarity differ in a tenth of the bits, and in
#: more than ``MOST_APART`` of them once in 10,000 times.
BIT_WORDS, MOST_APART = 32, 255

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, each to another one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: The spread value of each byte.
_MIXED_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), _PRIME)]))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each white-space separated word of a text, its ASCII letters in lower case."""
    words = text.encode().translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = np.frombuffer(b"".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(joined)) - np.repeat(starts, lengths)
    weight = _powers(int(lengths.max()))[place]
    return mixed(np.add.reduceat(_MIXED_BYTES[joined] * weight, starts) + lengths.astype(np.uint64))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order; of the whole text if it is shorter, none without a word."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = mixed(runs * _PRIME + words[i : i + len(runs)])
    return runs


def min_hashes(values: np.ndarray, first: int, count: int) -> np.ndarray:
    """Smallest value of a set under each of ``count`` hash functions, numbered from ``first``."""
    seeds = mixed(np.arange(first, first + count, dtype=np.uint64))
    rows = max(1, (1 << 20) // len(values))
    parts = [seeds[i : i + rows, None] for i in range(0, count, rows)]
    return np.concatenate([((values ^ part) * (part | np.uint64(1))).min(axis=1) for part in parts])


def _sketches(values: np.ndarray) -> np.ndarray:
    """Both collections of sketches of a set of shingles, one after the other."""
    combined = np.zeros(2 * SKETCHES, np.uint64)
    for column in min_hashes(values, 1, 2 * SKETCHES * SKETCH_HASHES).reshape(-1, SKETCH_HASHES).T:
        combined = mixed(combined * _PRIME + column)
    return combined


def _bits(values: np.ndarray) -> np.ndarray:
    """One bit of each of many min-hashes of a set, packed."""
    bits = mixed(min_hashes(values, 1001, 64 * BIT_WORDS)) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def _describe(text: str | None, size: int) -> tuple[int, int | None, int | None, list[int]]:
    """Size of a text's set of shingles, two hashes that identify the set, and its sketches."""
    values = np.unique(shingles(text, size))
    if not len(values):
        return 0, None, None, []
    one, two = (int(mixed(values ^ np.uint64(seed)).sum().view(np.int64)) for seed in (11, 13))
    return len(values), one, two, _sketches(values).view(np.int64).tolist()


def near_duplicate_components(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5) -> DataFrame:
    """One row for each document: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    A document's set holds its distinct runs of ``size`` words, or its whole
    sequence if it has fewer. Documents are linked if their sets overlap by at
    least ``SIMILARITY_PERCENT`` of their union. ``component_id`` is the smallest
    key that links lead to; the document with that key is kept. NULL texts and
    texts without a word are linked with nothing. Rows with equal keys count as
    linked; a NULL key stays a component of its own.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("node"), F.col(text).alias("text"))

    def describe(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [_describe(t, size) for t in batch.column("text").to_pylist()]
        return [pa.array(c, kind) for c, kind in zip(zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())))]

    columns = {"n_shingles": "bigint", "one": "bigint", "two": "bigint", "sketches": "array<bigint>"}
    described = write_and_read(add_columns(docs, columns, lambda: describe, ["text"]), scratch_path(spark, "sketches"))
    same = ["n_shingles", "one", "two"]
    classes = described.where("n_shingles > 0").groupBy(same).agg(F.min("node").alias("class"))
    classed = described.join(classes, same, "left")

    first, second = F.slice("sketches", 1, SKETCHES), F.slice("sketches", SKETCHES + 1, SKETCHES)
    keys = F.flatten(
        F.transform(first, lambda a, i: F.transform(second, lambda b, j: F.xxhash64(a, b, i * SKETCHES + j)))
    )
    members = classed.where("node = class").select(F.explode(keys).alias("key"), "node")

    def hashes(batch: pa.RecordBatch) -> list[pa.Array]:
        sets = [np.unique(shingles(t, size)) for t in batch.column("text").to_pylist()]
        kind = pa.list_(pa.int64())
        return [pa.array([v.view(np.int64) for v in column], kind) for column in (sets, map(_bits, sets))]

    def prepare(nodes: DataFrame) -> Comparison:
        columns = {"shingles": "array<bigint>", "sketch": "array<bigint>"}
        sets = add_columns(docs.join(nodes, "node", "left_semi"), columns, lambda: hashes, ["text"])
        sets = write_and_read(sets, scratch_path(spark, "shingles"))
        return Comparison(sets.select("node", "sketch"), BIT_WORDS, MOST_APART, REACH, lambda pairs: _measured(pairs, sets))

    components = components_in_buckets(members, prepare)

    labels = components.select(F.col("node").alias("class"), "component")
    component = F.coalesce("component", "class", "node")
    return (
        classed.drop("sketches").join(labels, "class", "left")
        .select(F.col("node").alias(key), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
    )


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Jaccard distance of the sets of ``a`` and ``b``, and whether it is small enough for a link."""
    of_a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    of_b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    both = pairs.join(of_b, "b").join(of_a, "a")
    both = both.select("a", "b", F.size("set_a").alias("n_a"), F.size("set_b").alias("n_b"), F.size(F.array_intersect("set_a", "set_b")).alias("n"))
    union = F.col("n_a") + F.col("n_b") - F.col("n")
    return both.select("a", "b", (100 * F.col("n") >= SIMILARITY_PERCENT * union).alias("linked"), (1 - F.col("n") / union).alias("distance"))
