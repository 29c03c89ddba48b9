"""Near-duplicate passages inside different documents, found by compact windows.

For a hash function, every stretch of a document has a smallest hash value
among its runs of words. A compact window is a place together with the widest
stretch in which its value is the smallest, a node of the Cartesian tree over
the values. Two passages that are alike have a stretch of words in common, and
the smallest value of that stretch has a window in both documents. So documents
whose windows have equal values and overlap far enough are compared.

The windows of one value are first compared with a leader's, and those that are
in no passage with the leader are then compared with all others of that value.
Passages that are tied to each other by a chain of found pairs are one class.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envpanel.llm.arrow import add_columns
from envpanel.llm.components import connected_components
from envpanel.llm.near_duplicates import mixed, shingles
from envpanel.session import scratch_path, write_and_read

SHINGLE_WORDS = 5
PASSAGE_WORDS = 50
SIMILARITY = 0.8

#: Shingles in the shortest passage, and how many of them the other passage must have for the wanted similarity.
_WIDTH = PASSAGE_WORDS - SHINGLE_WORDS + 1
_COMMON = int(np.ceil(2 * _WIDTH * SIMILARITY / (1 + SIMILARITY)))

#: A place where the common words are interrupted costs at least ``SHINGLE_WORDS - 1`` shingles, so the common ones of
#: a shortest passage form few stretches, and the longest has at least this many shingles.
_UNBROKEN = -(-_COMMON // ((_WIDTH - _COMMON) // (SHINGLE_WORDS - 1) + 1))
#: Windows are made over the hashes of runs of two shingles side by side, of which such a stretch has this many.
_REACH = _UNBROKEN - SHINGLE_WORDS

#: Longs in a bit set of the shingles around a mark.
BIT_WORDS = 16
#: Steps by which a shortest passage around a mark is moved: it holds at least one of the ``_PARTS`` stretches of
#: ``_PART`` shingles that begin a multiple of ``_STEP`` before the mark.
_STEP, _PARTS = 11, 4
_PART = _WIDTH - _STEP + 1


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the smallest value of some stretch of ``width`` values."""
    least, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        least, reach = np.minimum(least[: len(least) - step], least[step:]), reach + step
    starts = np.concatenate([[0], np.flatnonzero(np.diff(least)) + 1])
    return np.unique(starts + np.lib.stride_tricks.sliding_window_view(values, width)[starts].argmin(axis=1))


def compact_windows(values: np.ndarray, width: int = _REACH) -> list[tuple[int, int, int]]:
    """Place, first and last index of every compact window of at least ``width`` values.

    Only places that are smallest in some stretch of that width can have such a
    window, and the nearest smaller values on both sides are among them too.
    """
    if len(values) < width:
        return []
    places = _window_minima(values, width).tolist()
    heights = values[places].tolist()
    windows, stack = [], []
    for place, height in [*zip(places, heights), (len(values), -1)]:
        while stack and stack[-1][1] > height:
            top = stack.pop()[0]
            windows.append((top, stack[-1][0] + 1 if stack else 0, place - 1))
        stack.append((place, height))
    return [w for w in windows if w[2] - w[1] + 1 >= width]


def _marks(text: str | None) -> np.ndarray:
    """Value, place and reach to both sides, as columns, of the compact windows of a text that may have passages."""
    values = shingles(text, SHINGLE_WORDS)
    if len(values) < _WIDTH:
        return np.zeros((0, 4), np.int64)
    runs = (mixed(values[:-SHINGLE_WORDS] * np.uint64(3) + values[SHINGLE_WORDS:]) >> np.uint64(1)).view(np.int64)
    place, first, last = np.array(compact_windows(runs), np.int64).reshape(-1, 3).T
    return np.stack([runs[place], place, np.minimum(place - first, _REACH), np.minimum(last - place, _REACH)], axis=1)


def _lists(counts: list[int], columns: dict[str, pa.Array]) -> pa.Array:
    """Lists of structs, of the given lengths, from the fields of all."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def _with_marks(docs: DataFrame) -> DataFrame:
    """``node``, ``key``, ``place``, ``before`` and ``after`` of the compact windows of each document."""

    def describe(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [_marks(t) for t in batch.column("text").to_pylist()]
        key, *others = np.concatenate(found).T
        fields = {n: pa.array(c, pa.int32()) for n, c in zip(("place", "before", "after"), others)}
        return [_lists([len(f) for f in found], {"key": pa.array(key, pa.int64())} | fields)]

    kind = "array<struct<key:bigint,place:int,before:int,after:int>>"
    return add_columns(docs, {"marks": kind}, lambda: describe, ["text"]).select("node", F.inline("marks"))


def _overlap(before: Column, after: Column, other_before: Column, other_after: Column) -> Column:
    """Whether two windows, laid on each other at their places, have a long enough stretch in common."""
    return F.least(before, other_before) + F.least(after, other_after) + 1 >= _REACH


def _stretches(hit: np.ndarray) -> list[tuple[int, int]]:
    """First and last shingle of the stretches covered by windows of which enough shingles are hit."""
    if len(hit) < _WIDTH:
        return []
    total = np.concatenate([[0], np.cumsum(hit)])
    full = np.flatnonzero(total[_WIDTH:] - total[:-_WIDTH] >= _COMMON)
    if not len(full):
        return []
    cuts = np.flatnonzero(np.diff(full) > _WIDTH)
    return list(zip(full[np.r_[0, cuts + 1]].tolist(), (full[np.r_[cuts, len(full) - 1]] + _WIDTH - 1).tolist()))


def _bits_near(values: np.ndarray, place: int) -> np.ndarray:
    """Bit sets of the shingles near a mark: of all that another passage around it can have, then of each part.

    All bits of a part that the document has not got are set, so that no other place seems to hold it. A shingle that
    fills much of a part has more bits than may be missing, which other places have if they repeat it too.
    """
    few = _WIDTH - _COMMON
    reach = 2 * _WIDTH - _COMMON + SHINGLE_WORDS
    bits = np.zeros((1 + _PARTS, 64 * BIT_WORDS), np.uint8)
    spans = [(place - reach, place + reach), *((place - i * _STEP, place - i * _STEP + _PART) for i in range(_PARTS))]
    for number, (row, (start, end)) in enumerate(zip(bits, spans)):
        whole = number == 0 or 0 <= start and end <= len(values)
        found, times = np.unique(values[max(0, start) : end], return_counts=True)
        often = found[times > (few if number else 1)]
        every = np.concatenate([found, (often[:, None] + np.arange(1, few + 1, dtype=np.uint32)).ravel()])
        row[every % np.uint32(len(row)) if whole else slice(None)] = 1
    return np.packbits(bits).view(np.int64)


def _sides(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Hashes of the words on the left and on the right of marks, each with the marked words.

    The unbroken stretch around a mark that two passages have in common covers
    at least one of them. It is 0 where the document ends before.
    """
    more = _REACH // 2
    length, found = more + SHINGLE_WORDS + 1, np.zeros((len(places), 2), np.uint64)
    if len(values) >= length:
        runs = np.zeros(len(values) - length + 1, np.uint64)
        for i in range(length):
            runs = mixed(runs * np.uint64(3) + values[i : i + len(runs)])
        left, right = places >= more, places < len(runs)
        found[left, 0], found[right, 1] = runs[places[left] - more], mixed(runs[places[right]])
    return found.view(np.int64)


def common_passages(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Near-duplicate passages of two documents, by words: start and end in one, start and end in the other."""
    found = []
    for first, last in _stretches(np.isin(a, b)):
        for other in _stretches(np.isin(b, a[first : last + 1])):
            found.append((first, last + SHINGLE_WORDS, other[0], other[1] + SHINGLE_WORDS))
    return found


def _compared(pairs: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Passages that the documents ``a`` and ``b`` share, and those of the ``marks`` of ``b`` that lie in none of them."""
    both = pairs.join(runs.toDF("b", "runs_b"), "b").join(runs.toDF("a", "runs_a"), "a")
    names = ("start_a", "end_a", "start_b", "end_b")

    def compare(batch: pa.RecordBatch) -> list[pa.Array]:
        found, left = [], []
        for a, b, marks in zip(batch.column("runs_a"), batch.column("runs_b"), batch.column("marks")):
            passages = common_passages(a.values.to_numpy(), b.values.to_numpy())
            key, place = (marks.values.field(n).to_numpy() for n in ("key", "place"))
            inside = np.zeros(len(place), bool)
            for _, _, start, end in passages:
                inside |= (start <= place) & (place + 2 * SHINGLE_WORDS <= end)
            found.append(np.array(passages, np.int32).reshape(-1, 4))
            left.append(key[~inside])
        columns = {n: pa.array(c) for n, c in zip(names, np.concatenate(found).T)}
        apart = {"key": pa.array(np.concatenate(left), pa.int64())}
        return [_lists([len(f) for f in found], columns), _lists([len(k) for k in left], apart)]

    kinds = {"passages": f"array<struct<{','.join(f'{n}:int' for n in names)}>>", "apart": "array<struct<key:bigint>>"}
    compared = add_columns(both, kinds, lambda: compare, ["runs_a", "runs_b", "marks"])
    compared = write_and_read(compared, scratch_path(pairs.sparkSession, "passages"))
    return compared.select("a", "b", F.inline("passages")), compared.select(F.col("b").alias("node"), F.inline("apart"))


def _filed(members: DataFrame, apart: DataFrame, runs: DataFrame) -> DataFrame:
    """Members of the keys that some are ``apart`` at, filed under the words at the ``side`` of the mark, with bit sets."""
    apart = apart.select("key", "node", F.lit(True).alias("apart")).distinct()
    places = members.join(apart.select("key").distinct(), "key").join(apart, ["key", "node"], "left").fillna(False, ["apart"])
    places = places.groupBy("node").agg(F.collect_list(F.struct("key", "place", "apart")).alias("places"))
    near = pa.struct([("sides", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))])

    def describe(batch: pa.RecordBatch) -> list[pa.Array]:
        found = []
        for run, places in zip(batch.column("runs"), batch.column("places")):
            values, at = run.values.to_numpy().view(np.uint32), places.values.field("place").to_numpy()
            found.append([{"sides": s, "bits": _bits_near(values, p)} for s, p in zip(_sides(values, at), at.tolist())])
        return [pa.array(found, pa.list_(near))]

    described = add_columns(places.join(runs, "node"), {"near": "array<struct<sides:array<bigint>,bits:array<bigint>>>"}, lambda: describe, ["runs"])
    described = described.select("node", F.inline(F.arrays_zip("places", "near"))).select("node", "places.*", "near.*")
    described = write_and_read(described, scratch_path(runs.sparkSession, "marks"))
    sides = described.select("node", "apart", F.explode("sides").alias("side")).where("side != 0")
    open_sides = sides.groupBy("side").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.max("apart").alias("apart"))
    open_sides = open_sides.where("apart AND low < high").select("side")
    words = (F.col("bits")[i].alias(f"bits_{i}") for i in range((1 + _PARTS) * BIT_WORDS))
    filed = described.select("key", "node", "place", "apart", *words, F.explode("sides").alias("side")).join(open_sides, "side")
    return write_and_read(filed, scratch_path(runs.sparkSession, "marks"))


def _met(some: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs of some members and ``other`` ones of the same side, whose bits around the mark are named ``around``."""
    # The rows are few and their pairs many, so the number of tasks is set by hand.
    tasks = 4 * some.sparkSession.sparkContext.defaultParallelism
    around = (F.col(f"bits_{i}").alias(f"around_{i}") for i in range(BIT_WORDS))
    others = others.select("side", F.col("node").alias("other"), *around)
    return some.repartition(tasks, "side").join(others.repartition(tasks, "side"), "side").where("node != other")


def _missing(part: int) -> Column:
    """Shingles of one part around a mark that the other has not got, or of all around it."""
    lacks = (F.col(f"bits_{part * BIT_WORDS + i}").bitwiseAND(F.bitwise_not(F.col(f"around_{i}"))) for i in range(BIT_WORDS))
    return reduce(add, map(F.bit_count, lacks))


def _passages_apart(members: DataFrame, apart: DataFrame, runs: DataFrame) -> DataFrame:
    """Passages around the marks that are in none with their leader.

    Each is compared with the most similar of the members that are in a passage
    with the leader, and those that still are in none with all that are likely.
    """
    filed = _filed(members, apart, runs)
    alone = filed.where("apart")
    nearest = F.min(F.struct(_missing(0).alias("missing"), "other"))["other"].alias("a")
    best = _met(alone, filed.where("NOT apart")).groupBy("key", "node", "place").agg(nearest)
    tried = best.groupBy("a", F.col("node").alias("b")).agg(F.collect_list(F.struct("key", "place")).alias("marks"))
    tried = write_and_read(tried, scratch_path(runs.sparkSession, "pairs"))
    rows, left = _compared(tried, runs)
    settled = tried.select(F.col("b").alias("node"), F.inline("marks")).select("node", "key").distinct()
    settled = settled.join(left, ["node", "key"], "left_anti")
    likely = reduce(Column.__or__, (_missing(part) <= _WIDTH - _COMMON for part in range(1, _PARTS + 1)))
    pairs = _met(alone.join(settled, ["node", "key"], "left_anti"), filed).where(likely)
    pairs = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    none = F.array().cast("array<struct<key:bigint,place:int>>")
    return rows.union(_compared(pairs.withColumn("marks", none), runs)[0])


def _with_classes(rows: DataFrame) -> DataFrame:
    """Add ``class_id`` and ``class_start``: the first passage that a chain of pairs and overlaps leads to."""
    earlier = Window.partitionBy("node").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    sides = F.array(*(F.struct(F.col(s).alias("node"), F.col(f"start_{s}").alias("start"), F.col(f"end_{s}").alias("end")) for s in "ab"))
    spans = rows.select(F.inline(sides)).distinct()
    spans = spans.withColumn("begins", F.coalesce(F.col("start") > F.max("end").over(earlier) - 2 * SHINGLE_WORDS, F.lit(True)))
    so_far = Window.partitionBy("node").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    whole = F.max(F.when(F.col("begins"), F.col("start"))).over(so_far)
    spans = spans.select("node", "start", "end", F.struct("node", whole.alias("start")).alias("whole"))
    spans = write_and_read(spans, scratch_path(rows.sparkSession, "passages"))
    for side in "ab":
        rows = rows.join(spans.toDF(side, f"start_{side}", f"end_{side}", f"whole_{side}"), [side, f"start_{side}", f"end_{side}"])
    rows = write_and_read(rows, scratch_path(rows.sparkSession, "passages"))
    classes = connected_components(rows.select(F.col("whole_a").alias("a"), F.col("whole_b").alias("b")))
    rows = rows.join(classes.withColumnRenamed("node", "whole_a"), "whole_a")
    return rows.withColumns({"class_id": F.col("component.node"), "class_start": F.col("component.start")})


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of at least ``PASSAGE_WORDS`` words that two documents share, nearly or exactly.

    One row for each pair of passages: ``key``, ``start_word``, ``end_word``,
    ``other_id``, ``other_start`` and ``other_end``, ends not included, and the
    class of both as the document and first word of its first passage,
    ``class_id`` and ``class_start``. Passages that many documents share are
    not paired with every one of them, but all that pairs would tie together
    are in one class. NULL and short texts have none, nor have rows with a NULL
    key; rows with equal keys are not compared with each other.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("node"), F.col(text).alias("text"))
    marks = write_and_read(_with_marks(docs), scratch_path(spark, "windows"))
    ends = marks.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("n"))
    members = write_and_read(marks.join(ends.where("low < high").select("key", "n"), "key"), scratch_path(spark, "marks"))

    # The leader is the one that meets most others over all its windows: it is likely to be in a passage with them.
    ranked = members.join(members.groupBy("node").agg(F.sum("n").alias("met")), "node")
    leader = F.max_by(F.struct("node", "before", "after"), F.struct("met", "node")).alias("leader")
    led = members.join(ranked.groupBy("key").agg(leader), "key").where("node != leader.node")
    near = _overlap(F.col("before"), F.col("after"), F.col("leader.before"), F.col("leader.after"))
    led = led.select(F.col("leader.node").alias("a"), F.col("node").alias("b"), "key", "place", near.alias("near"))
    pairs = led.groupBy("a", "b").agg(F.collect_list(F.struct("key", "place")).alias("marks"), F.max("near").alias("near"))
    pairs = write_and_read(pairs, scratch_path(spark, "pairs"))

    def hashes(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [shingles(t, SHINGLE_WORDS).astype(np.uint32).view(np.int32) for t in batch.column("text").to_pylist()]
        return [pa.array(found, pa.list_(pa.int32()))]

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    runs = add_columns(docs.join(nodes, "node", "left_semi"), {"runs": "array<int>"}, lambda: hashes, ["text"])
    runs = write_and_read(runs, scratch_path(spark, "shingles"))
    rows, apart = _compared(pairs.where("near").drop("near"), runs)
    apart = apart.union(pairs.where("NOT near").select("b", F.inline("marks")).select("b", "key"))
    rows = _with_classes(rows.union(_passages_apart(members, apart, runs)).distinct())
    sides = (("a", "start_a", "end_a", "b", "start_b", "end_b"), ("b", "start_b", "end_b", "a", "start_a", "end_a"))
    columns = (key, "start_word", "end_word", "other_id", "other_start", "other_end")
    both_ways = F.array(*(F.struct(*(F.col(c).alias(n) for c, n in zip(side, columns))) for side in sides))
    return rows.select(F.inline(both_ways), "class_id", "class_start").distinct()
