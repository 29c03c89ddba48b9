"""Approximate nearest neighbours by a graph that Spark joins refine.

NN-descent: a neighbour of a neighbour is likely to be a neighbour. Each round
joins every node's neighbours with each other and keeps the best for each
node. Queries then walk the finished graph greedily, many at a time, from
their own node towards nearer ones. Equal vectors are one node. Vectors travel
as one byte for each component; the final scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envpanel.llm.arrow import add_columns, prepare_workers
from envpanel.session import scratch_path, write_and_read

#: Neighbours that a node keeps. They are improved until a round changes no more than this share of them;
#: each round changes about half as many as the one before.
NEIGHBOURS, FEW = 20, 0.01
#: Orders of the vectors, by random directions, that give first neighbours, and rows compared at once in each.
ORDERS, CHUNK_ROWS = 4, 256
#: Nodes that a query keeps in sight. It goes on until it has looked around each of them.
BEAM = 250


def _stored(df: DataFrame, name: str) -> DataFrame:
    return write_and_read(df, scratch_path(df.sparkSession, name))


def _best(rows: DataFrame, group: str, count: int, tie: str) -> DataFrame:
    """The rows of highest score in each group; Spark cuts the groups down before it shuffles them."""
    place = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("score"), tie))
    return rows.withColumn("place", place).where(F.col("place") <= count).drop("place")


def dot(a: Column | str, b: Column | str) -> Column:
    """Sum of the products of two arrays of doubles."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, product: total + product)


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` as doubles of rows that have a direction, all of the most frequent length."""
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    square = dot("vector", "vector")  # NULL, NaN or infinite if a component is
    rows = rows.where("id is not null").withColumn("square", square).where("square > 0 and square < double('infinity')").drop("square")
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length.n if length else 0))


def _with_codes(nodes: DataFrame) -> DataFrame:
    """Add ``code``, a byte for each component, and ``order_i``, the place of the vector in each order."""

    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        column = batch.column("vector")
        values = np.asarray(column.flatten()).reshape(len(column), -1)
        values = values / np.abs(values).max(axis=1, keepdims=True)
        codes = np.rint(values * 127).astype(np.int8)
        unit = values / np.linalg.norm(values, axis=1, keepdims=True)
        orders = []
        for number in range(ORDERS):
            along = unit @ np.random.default_rng(number).standard_normal((unit.shape[1], 8))
            signs = (along[:, :7] > 0) @ (1 << np.arange(7))
            orders.append(pa.array(signs + 1 / (1 + np.exp(-along[:, 7]))))
        return [pa.array([c.tobytes() for c in codes], pa.binary()), *orders]

    names = {"code": "binary"} | {f"order_{i}": "double" for i in range(ORDERS)}
    return add_columns(nodes, names, lambda: encode, ["vector"])


def _units(codes: list[bytes]) -> np.ndarray:
    values = np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1).astype(np.float32)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _pairs(ids: np.ndarray, codes: list[bytes], worst: np.ndarray, count: int) -> pa.RecordBatch:
    """For each of some nodes its best others among them, if they beat the worst neighbour that it has."""
    unit = _units(codes)
    scores = unit @ unit.T
    scores[ids[:, None] == ids] = -2
    count = min(count, len(ids) - 1)
    near = np.argpartition(-scores, count - 1, axis=1)[:, :count] if count else np.zeros((len(ids), 0), int)
    found = np.take_along_axis(scores, near, axis=1)
    row, column = np.nonzero(found > worst[:, None])
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[row]), pa.array(ids[near[row, column]]), pa.array(found[row, column].astype(np.float64))], ["a", "b", "score"]
    )


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``score``: the nearest nodes found for each of ``nodes``, which have ``id``, ``code`` and orders."""
    prepare_workers(nodes.sparkSession)

    def in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                ids = part.column("id").to_numpy()
                yield _pairs(ids, part.column("code").to_pylist(), np.full(len(ids), -1.5), NEIGHBOURS)

    def in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.column("members"):
                members = group.values
                ids, worst = members.field("id").to_numpy(), members.field("worst").to_numpy()
                yield _pairs(ids, members.field("code").to_pylist(), worst, NEIGHBOURS // 2)

    schema, graph = "a long, b long, score double", None
    for number in range(ORDERS):
        ordered = nodes.select("id", "code", f"order_{number}").repartitionByRange(f"order_{number}")
        found = ordered.sortWithinPartitions(f"order_{number}").mapInArrow(in_chunks, schema)
        graph = found if graph is None else graph.union(found)
    graph = _stored(_best(graph.distinct(), "a", NEIGHBOURS, "b"), "graph")
    while True:
        worst = graph.groupBy("a").agg(F.when(F.count("*") < NEIGHBOURS, -1.5).otherwise(F.min("score")).alias("worst"))
        known = nodes.select(F.col("id").alias("a"), "code").join(worst, "a", "left").fillna(-1.5, ["worst"])
        members = both_ways(graph).join(known.withColumnRenamed("a", "b"), "b")
        groups = members.groupBy("a").agg(F.collect_list(F.struct(F.col("b").alias("id"), "code", "worst")).alias("members"))
        found = groups.select("members").mapInArrow(in_groups, schema)
        both = graph.withColumn("new", F.lit(0)).union(found.withColumn("new", F.lit(1)))
        best = both.groupBy("a", "b").agg(F.max("score").alias("score"), F.min("new").alias("new"))
        improved = _stored(_best(best, "a", NEIGHBOURS, "b"), "graph")
        graph, count = improved.drop("new"), improved.agg(F.count("*").alias("all"), F.coalesce(F.sum("new"), F.lit(0)).alias("new")).first()
        if count["new"] <= FEW * count["all"]:
            return graph


def both_ways(graph: DataFrame) -> DataFrame:
    """Edges of a graph and their reverses; of those, each node keeps as many as it has neighbours."""
    back = graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "score")
    return graph.union(_best(back, "a", NEIGHBOURS, "b")).select("a", "b").distinct()


def search_graph(graph: DataFrame, nodes: DataFrame, queries: DataFrame) -> DataFrame:
    """``query``, ``node`` and ``score``: the nearest nodes that each of the nodes ``queries`` reaches."""

    def similarity(batch: pa.RecordBatch) -> list[pa.Array]:
        own, other = (_units(batch.column(c).to_pylist()) for c in ("own", "code"))
        return [pa.array((own * other).sum(axis=1).astype(np.float64))]

    edges = _stored(both_ways(graph), "edges").toDF("node", "next")
    codes = nodes.select(F.col("id").alias("node"), "code")
    own = queries.join(nodes, "id").select(F.col("id").alias("query"), F.col("code").alias("own"))
    seen = queries.select(F.col("id").alias("query"), F.col("id").alias("node"), F.lit(1.0).alias("score"), F.lit(False).alias("done"))
    while not seen.where("not done").isEmpty():
        ahead = seen.where("not done").join(edges, "node").select("query", F.col("next").alias("node")).distinct()
        ahead = ahead.join(seen.select("query", "node"), ["query", "node"], "left_anti")
        scored = add_columns(ahead.join(codes, "node").join(own, "query"), {"score": "double"}, lambda: similarity, ["own", "code"])
        reached = seen.withColumn("done", F.lit(True)).unionByName(scored.withColumn("done", F.lit(False)))
        seen = _stored(_best(reached, "query", BEAM, "node"), "seen")
    return seen.drop("done")


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two arrays of doubles."""
    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``count`` nearest rows found for each query row.

    Nearness is the cosine, in double precision; ties go to the smaller id. A
    query is not its own neighbour, but a row with an equal vector is. Vectors
    that are NULL, zero or not finite, or of another length than most, take no
    part, nor do rows without an id.
    """
    rows = usable_vectors(vectors, key, vector)
    asked = vectors.where(is_query).select(F.col(key).alias("id")).distinct()
    rows = _stored(rows.withColumn("same", F.xxhash64("vector")), "vectors")
    first = rows.groupBy("same").agg(F.min("id").alias("node"))
    copies = rows.select("id", "same").withColumn("score", F.lit(0)).join(first, "same")
    nodes = rows.join(first, "same").where("id = node").dropDuplicates(["id"]).select("id", "vector")
    nodes = _stored(nodes, "nodes")
    coded = _stored(_with_codes(nodes), "codes")
    queries = copies.join(asked, "id", "left_semi").select(F.col("id").alias("query_id"), F.col("node").alias("query"))

    found = search_graph(neighbour_graph(coded), coded, queries.select(F.col("query").alias("id")).distinct())
    own = nodes.select(F.col("id").alias("query"), F.col("vector").alias("own"))
    exact = _best(found, "query", 4 * (count + 1), "node").drop("score").join(own, "query")
    exact = exact.join(nodes.withColumnRenamed("id", "node"), "node").select("query", "node", cosine(F.col("own"), F.col("vector")).alias("score"))
    some = _best(copies, "node", count + 1, "id").select("node", F.col("id").alias("vec_id"))
    near = _stored(_best(exact.join(some, "node"), "query", count + 1, "vec_id"), "near")
    answers = queries.join(near, "query").where("query_id != vec_id")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", place).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
