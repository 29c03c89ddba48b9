"""Removing repeated and nearly repeated lines, with DataFrame functions only.

Two lines within ``EDITS`` edits of each other share at least one of the
``EDITS + 1`` segments that either is cut into, at almost the same place. So
each distinct line is filed under its own segments and under the pieces of it
that may be a segment of a line as long or a little shorter. Lines that meet
are verified by an automaton whose states are bits of one integer: one bit for
each number of edits and each diagonal of the band around the main one.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envpanel.llm.components import Comparison, components_in_buckets
from envpanel.session import scratch_path, write_and_read

EDITS = 2
#: Shorter lines are removed only if they are equal: two edits would change what they say.
LEAST_CHARS = 20

#: Longs in the sketch of a line.
PAIR_WORDS = 4

_BAND = 2 * EDITS + 1


def _segment_keys(line: Column, own: bool = False) -> Column:
    """Buckets of a line: for lines as long as it or up to ``EDITS`` shorter, each segment at each place it can be in.

    With ``own``, only those of its own segments. Like lines share one that is the shorter line's own.
    """
    found, parts = [], EDITS + 1
    for shorter in range(1 if own else EDITS + 1):
        length = F.length(line) - shorter
        for i in range(parts):
            start = F.floor(length * i / parts).cast("int")
            size = F.floor(length * (i + 1) / parts).cast("int") - start
            # At most i edits lie before the segment, or at most EDITS - i after it: its place moves by no more.
            for shift in [0] if own else range(max(-i, shorter - (EDITS - i)), min(i, shorter + EDITS - i) + 1):
                found.append(F.xxhash64(length, F.lit(i), F.substring(line, start + shift + 1, size)))
    return F.array(*found)


def within_edits(a: Column, b: Column) -> Column:
    """Whether at most ``EDITS`` insertions, deletions or replacements turn ``a`` into ``b``.

    A state is one integer with ``_BAND`` bits for each number of edits. A bit
    says that the part of ``a`` read so far matches a part of ``b`` that is up
    to ``EDITS`` characters shorter or longer. Each character of ``a`` moves all
    of them at once.
    """
    level = (1 << _BAND) - 1
    first = sum(1 << e * _BAND + EDITS + d for e in range(EDITS + 1) for d in range(e + 1))

    def moved(own: Column, other: Column, state: Column, place: Column) -> Column:
        letter = F.get(own, place)
        equal = reduce(
            add, (F.when(F.get(other, place + d) == letter, 1 << d + EDITS).otherwise(0) for d in range(-EDITS, EDITS + 1))
        )
        out, fewer, before = F.lit(0), None, None
        for e in range(EDITS + 1):
            old = F.shiftright(state, e * _BAND).bitwiseAND(F.lit(level))
            new = old.bitwiseAND(equal)
            if e:
                changed = before.bitwiseOR(F.shiftright(before, 1)).bitwiseOR(F.shiftleft(fewer, 1))
                new = new.bitwiseOR(changed).bitwiseAND(F.lit(level))
            out, fewer, before = out.bitwiseOR(F.shiftleft(new, e * _BAND)), new, old
        return out

    places = F.sequence(F.lit(0), F.length(a) - 1)
    # The letters are bound to a variable, so that they are not split off again at each step.
    letters = F.array(F.struct(F.split(a, "").alias("own"), F.split(b, "").alias("other")))
    read = F.transform(letters, lambda ab: F.aggregate(places, F.lit(first), lambda s, i: moved(ab["own"], ab["other"], s, i)))
    last = F.when(F.length(a) == 0, first).otherwise(read[0])
    ends = reduce(Column.bitwiseOR, (F.shiftright(last, e * _BAND) for e in range(EDITS + 1)))
    longer = F.length(b) - F.length(a)
    return (F.abs(longer) <= EDITS) & (F.call_function("shiftright", ends, longer + EDITS).bitwiseAND(F.lit(1)) == 1)


def _pair_parities(line: Column) -> Column:
    """``PAIR_WORDS`` longs that say which pairs of neighbouring letters, in classes, occur an odd number of times.

    An edit removes two pairs and adds two at most, so it changes at most four bits.
    """

    def parities(letters: Column) -> Column:
        pairs = F.transform(letters, lambda letter, i: F.pmod(F.hash(letter, F.get(letters, i + 1)), F.lit(64 * PAIR_WORDS)))
        bit = lambda pair, word: F.when(F.shiftright(pair, 6) == word, F.call_function("shiftleft", F.lit(1).cast("long"), pair % 64))
        fold = lambda bound, word: F.aggregate(
            bound, F.lit(0).cast("long"), lambda bits, pair: bits.bitwiseXOR(F.coalesce(bit(pair, word), F.lit(0).cast("long")))
        )
        return F.transform(F.array(pairs), lambda bound: F.array(*(fold(bound, word) for word in range(PAIR_WORDS))))[0]

    return F.transform(F.array(F.split(line, "")), parities)[0]


def _pairs_changed(a: str, b: str) -> Column:
    """Bits in which two sketches differ."""
    return reduce(add, (F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(PAIR_WORDS)))


def _line_classes(lines: DataFrame) -> DataFrame:
    """``node`` and ``component`` of distinct lines, by hash, that are within a few edits of others."""
    long = lines.where(F.length("line") >= LEAST_CHARS)
    members, homes = (long.select(F.explode(_segment_keys(F.col("line"), own)).alias("key"), "node") for own in (False, True))

    def prepare(nodes: DataFrame) -> Comparison:
        texts = long.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("line").alias("line"))
        texts = texts.select("node", "line", _pair_parities(F.col("line")).alias("sketch"))
        texts = write_and_read(texts, scratch_path(lines.sparkSession, "lines"))

        def measure(pairs: DataFrame) -> DataFrame:
            for side in "ba":
                pairs = pairs.join(texts.toDF(side, f"line_{side}", f"sketch_{side}"), side)
            # The automaton reads only lines whose sketches allow a link.
            linked = F.when(_pairs_changed("sketch_a", "sketch_b") <= 4 * EDITS, within_edits(F.col("line_a"), F.col("line_b")))
            linked = F.coalesce(linked, F.lit(False))
            return pairs.select("a", "b", linked.alias("linked"), F.lit(None).cast("double").alias("distance"))

        return Comparison(texts.select("node", "sketch"), PAIR_WORDS, 4 * EDITS, EDITS, measure)

    return components_in_buckets(members, prepare, homes)


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the first of all equal or nearly equal lines, and drop the others from ``text``.

    Lines are alike if they are equal or if both have ``LEAST_CHARS`` characters
    and lie within ``EDITS`` edits; chains of such lines are one class. The first
    is that of the smallest ``key``, then the smallest line number. Lines
    without a visible character are kept. Adds ``line_classes``, the class of
    each original line, and ``lines_dropped``. NULL texts stay NULL with no
    classes. A NULL key comes first; fully repeated rows are treated alike.
    Columns of these names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("line_classes", "lines_dropped", "__row")
    row = F.xxhash64(F.col(key), F.col(text))
    lines = docs.where(F.col(text).isNotNull()).select(
        row.alias("row"), F.col(key).alias("key"), F.posexplode(F.split(F.col(text), "\n")).alias("place", "line")
    ).withColumn("node", F.xxhash64("line"))
    classes = _line_classes(lines).withColumnRenamed("component", "class")
    placed = lines.select("row", "key", "place", "node", F.col("line").rlike(r"\S").alias("visible"))
    placed = placed.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node")).drop("node")
    placed = write_and_read(placed, scratch_path(spark, "line_places"))
    first = placed.where("visible").groupBy("class").agg(F.min(F.struct("key", "row", "place")).alias("first"))
    here = F.struct("key", "row", "place")
    kept = placed.join(first, "class", "left").withColumn("kept", ~F.col("visible") | here.eqNullSafe(F.col("first")))
    by_row = kept.groupBy(F.col("row").alias("__row")).agg(
        F.sort_array(F.collect_set(F.struct("place", "class", "kept"))).alias("__lines")
    )
    joined = docs.withColumn("__row", row).join(by_row, "__row", "left")
    chosen = F.filter(F.split(F.col(text), "\n"), lambda line, i: F.get("__lines", i)["kept"])
    dropped = F.size(F.filter("__lines", lambda line: ~line["kept"]))
    return joined.select(
        *(F.when(F.col("__lines").isNotNull(), F.array_join(chosen, "\n")).alias(c) if c == text else c for c in docs.columns),
        F.col("__lines.class").alias("line_classes"),
        F.when(F.col("__lines").isNotNull(), dropped).otherwise(0).alias("lines_dropped"),
    )
