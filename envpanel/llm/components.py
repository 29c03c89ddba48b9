"""Connected components of linked nodes, and links found inside buckets, as Spark joins.

Nothing here gathers a component or a bucket in one place: labels spread by
aggregates and joins, which Spark splits where a key is frequent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpanel.session import scratch_path, write_and_read


@dataclass
class Comparison:
    """How nodes that share a bucket are compared.

    ``sketches`` has ``node`` and ``sketch``, an array of ``words`` longs. Like
    nodes differ in at most ``most_apart`` of its bits. ``measure`` takes pairs
    ``a`` and ``b`` and adds ``linked`` and ``distance``. Distances obey the
    triangle inequality, linked nodes are at most ``reach`` apart, and NULL
    stands for a distance that is not known.
    """

    sketches: DataFrame
    words: int
    most_apart: int
    reach: float
    measure: Callable[[DataFrame], DataFrame]


def _stored(df: DataFrame, name: str) -> DataFrame:
    return write_and_read(df, scratch_path(df.sparkSession, name))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for nodes of the links ``a`` and ``b``.

    Alternates two steps until nothing changes: every node's larger neighbours
    are tied to its smallest one, then its smaller neighbours are. The number
    of steps grows with the logarithm of the longest chain. Links of a node to
    itself and links with a NULL are ignored; an empty table gives none.
    """
    edges = _stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        tied = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        roots = tied.groupBy("a").agg(F.min("b").alias("least"))
        lower = tied.join(roots, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = _stored(lower.union(roots).distinct(), "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _labelled(rows: DataFrame, components: DataFrame, node: str, label: str) -> DataFrame:
    """Add the component of ``node``; a node without links is its own."""
    known = components.select(F.col("node").alias(node), F.col("component").alias(label))
    return rows.join(known, node, "left").withColumn(label, F.coalesce(label, node))


def components_in_buckets(
    members: DataFrame, prepare: Callable[[DataFrame], Comparison], homes: DataFrame | None = None
) -> DataFrame:
    """Components of nodes that share a bucket and are found to be alike.

    ``members`` has ``key`` and ``node``; ``prepare`` takes the nodes that share
    a bucket with others. ``homes`` are those members of which any two like
    nodes share one, of either; buckets without one are left out. If it is not
    given, all members count. First each bucket's members are compared with its
    leader, the one that meets most others over all buckets. That joins groups
    of copies without comparing the copies with each other. Then nodes with a
    common leader that are still in different components are compared with each
    other, unless their distances from the leader or their sketches rule a link
    out. These tests are part of the join, so only likely links leave it.
    """
    ends = (members if homes is None else homes).groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    if homes is None:
        shared = members.join(ends.where("low < high").select("key"), "key")
    else:
        # Where a bucket is home to one node only, this node is added to each other one that is found there.
        found = members.join(ends, "key").where("node != low OR low < high")
        nodes = F.when(F.col("low") < F.col("high"), F.array("node")).otherwise(F.array("node", "low"))
        shared = found.select("key", F.explode(nodes).alias("node")).distinct()
    shared = _stored(shared, "buckets")
    comparison = prepare(shared.select("node").distinct())
    sizes = shared.groupBy("key").agg(F.count("*").alias("n"))
    met = shared.join(sizes, "key").groupBy("node").agg(F.sum("n").alias("met"))
    ranked = shared.join(met, "node")
    leaders = ranked.groupBy("key").agg(F.max_by("node", F.struct("met", "node")).alias("a"))
    followers = _stored(shared.join(leaders, "key").select("a", F.col("node").alias("b")).distinct(), "followers")
    measured = _stored(comparison.measure(followers.where("a != b")), "links")
    links = measured.where("linked").select("a", "b")

    leading = followers.where("a = b").select("a", "b", F.lit(0.0).alias("distance"))
    rows = _labelled(measured.select("a", "b", "distance").union(leading), connected_components(links), "b", "label")
    parted = rows.groupBy("a").agg(F.min("label").alias("first"), F.max("label").alias("last")).where("first < last")
    rows = rows.join(parted.select("a"), "a").join(comparison.sketches.withColumnRenamed("node", "b"), "b")
    rows = _stored(rows.select(F.col("a").alias("leader"), F.col("b").alias("node"), "label", "distance", "sketch"), "followers")
    other = rows.select("leader", *(F.col(c).alias(f"other_{c}") for c in ("node", "label", "distance", "sketch")))
    apart = reduce(add, (F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i])) for i in range(comparison.words)))
    likely = (
        (rows["leader"] == other["leader"])
        & (F.col("node") < F.col("other_node"))
        & (F.col("label") != F.col("other_label"))
        & F.coalesce(F.abs(F.col("distance") - F.col("other_distance")) <= comparison.reach, F.lit(True))
        & (apart <= comparison.most_apart)
    )
    pairs = rows.join(other, likely).select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()
    return connected_components(links.union(comparison.measure(pairs).where("linked").select("a", "b")))
