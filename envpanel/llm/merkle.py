"""A hash tree over all rows of a dataset, with a proof for each row.

Rows are the leaves, in the order of their key, one tree for each group; the
groups' roots are the leaves of a last tree. Eight consecutive nodes share a
parent. Trees are built in spans of ``SPAN`` consecutive nodes, each in one
task; the roots of the spans are the nodes of the next stage. On the way back
down each span learns the siblings above it. A parent keeps the state of its
hash before each child, so that replacing a child takes up that state and
hashes only the new child and the siblings to its right.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envpanel.llm.arrow import prepare_workers
from envpanel.session import scratch_path, write_and_read

#: Children of a parent.
FANOUT = 8
#: Levels of a tree built at once, and the nodes below them.
SPAN_LEVELS = 4
SPAN = FANOUT**SPAN_LEVELS

#: The siblings of a node and of each node above it, up to the last root: those to its left and those to its right.
PATH = "array<struct<left:binary,right:binary>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row in hex: of each value its length in bytes, ``:`` and the value as text, or ``-`` for NULL."""
    parts = []
    for column in columns:
        value = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def with_proofs(rows: DataFrame, key: str, group: str, digest: str, changed: str) -> DataFrame:
    """Add the roots of each row's tree, a digest of its proof, and the root that follows from its ``changed`` digest.

    ``subroot`` is the root of the row's group and ``root`` that of the whole
    dataset. ``proof_sha256`` is the SHA-256 of the siblings on the way from
    the row to ``root``. ``folded_root`` is ``root`` recomputed with ``changed``
    in place of ``digest``; both columns hold hex digests. Rows with equal keys
    follow in the order of their digests, so repeated rows are leaves of their
    own; a NULL key or group comes first. Columns of these names are replaced.
    An empty table gives none.
    """
    spark = rows.sparkSession
    prepare_workers(spark)
    new = ["subroot", "root", "proof_sha256", "folded_root"]
    kept = [c for c in rows.columns if c not in new]
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("tree"),
        F.col(key).alias("key"),
        F.col(digest).cast("binary").alias("digest"),
        F.col(changed).cast("binary").alias("changed"),
        F.struct(*kept).alias("given"),
    )
    leaves = _placed(_stored(leaves), ["tree", "key", "digest", "changed"])
    stages = _stages(leaves)
    subroots = stages.pop()
    last = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), ["key"])
    last_stages = _stages(last)
    root = last_stages.pop()

    paths = root.select("tree", "place", F.array().cast(PATH).alias("path"))
    for stage in reversed(last_stages):
        paths = _stored(_with_paths(stage, paths))
    paths = paths.join(last.select("place", "key"), "place").select(
        F.col("key").alias("tree"), F.lit(0).cast("long").alias("place"), "path"
    )
    for stage in reversed(stages[1:]):
        paths = _stored(_with_paths(stage, paths))
    folded = _folded(stages[0], paths)
    roots = subroots.select("tree", F.col("digest").cast("string").alias("subroot"))
    whole = root.select(F.col("digest").cast("string")).first()
    return (
        folded.join(roots, "tree")
        .withColumn("root", F.lit(whole and whole[0]).cast("string"))
        .select(*(F.col(f"given.`{c}`") for c in kept), *new)
    )


def _stored(df: DataFrame) -> DataFrame:
    return write_and_read(df, scratch_path(df.sparkSession, "hash_tree"))


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's ``place`` in its tree, from 0, and the ``levels`` of the tree above the nodes.

    Sorted parts are numbered on their own; the numbers of nodes in earlier
    parts, a row for each tree and part, are added.
    """
    parts = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    parts = _stored(parts.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()))
    sizes = parts.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        "tree", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(tree).alias("n")
    )
    levels = sum((F.col("n") > FANOUT**level).cast("int") for level in range(20))
    placed = parts.join(sizes, ["tree", "part"])
    return placed.withColumn("place", F.col("before") + F.col("row") - F.col("first")).withColumn("levels", levels).drop(
        "part", "row", "first", "before", "n"
    )


def _stages(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the roots of their spans, the roots of those roots' spans, and so on to one root for each tree."""
    stages = [_stored(nodes)]
    levels = stages[0].agg(F.max("levels")).first()[0] or 0
    while True:
        roots = stages[-1].select("tree", "place", "levels", "digest").groupBy("tree", _span().alias("span"))
        stages.append(_stored(roots.applyInArrow(_span_root, "tree string, place long, levels int, digest binary")))
        levels -= SPAN_LEVELS
        if levels <= 0:
            return stages


def _span() -> Column:
    return F.floor(F.col("place") / SPAN)


class Parent:
    """The hash of some nodes in a row, with its state before each of them."""

    def __init__(self, children: list[bytes]):
        self.children, self.states = children, []
        state = sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def siblings(self, slot: int) -> tuple[bytes, bytes]:
        return b"".join(self.children[:slot]), b"".join(self.children[slot + 1 :])

    def with_child(self, slot: int, digest: bytes) -> bytes:
        """The digest with another child in a slot."""
        return _resumed(self.states[slot], digest, b"".join(self.children[slot + 1 :]))


def _resumed(state, digest: bytes, right: bytes) -> bytes:
    state = state.copy()
    state.update(digest + right)
    return state.hexdigest().encode()


def span_parents(digests: list[bytes], levels: int) -> list[list[Parent]]:
    """The parents on each of some levels above consecutive nodes."""
    above = []
    for _ in range(levels):
        above.append([Parent(digests[i : i + FANOUT]) for i in range(0, len(digests), FANOUT)])
        digests = [parent.digest for parent in above[-1]]
    return above


def _opened(span: pa.Table) -> tuple[pa.Table, list[bytes], list[list[Parent]]]:
    span = span.sort_by("place")
    digests = span["digest"].to_pylist()
    return span, digests, span_parents(digests, min(SPAN_LEVELS, span["levels"][0].as_py()))


def _span_root(span: pa.Table) -> pa.Table:
    span, digests, above = _opened(span)
    first = span.slice(0, 1).to_pylist()[0]
    root = above[-1][0].digest if above else digests[0]
    levels = max(0, first["levels"] - SPAN_LEVELS)
    columns = [[first["tree"]], [first["place"] // SPAN], pa.array([levels], pa.int32()), [root]]
    return pa.table(columns, names=["tree", "place", "levels", "digest"])


def _with_spans(nodes: DataFrame, paths: DataFrame):
    """Each span of nodes with the path of its root."""
    spans = nodes.groupBy("tree", _span().alias("span"))
    return spans.cogroup(paths.groupBy("tree", F.col("place").alias("span")))


def _with_paths(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """The path of each node, from those of the roots of their spans."""

    def extend(span: pa.Table, root: pa.Table) -> pa.Table:
        span, digests, above = _opened(span)
        upper = root["path"][0].as_py()
        own = []
        for place in range(len(digests)):
            pairs = [parents[place // FANOUT ** (i + 1)].siblings(place // FANOUT**i % FANOUT) for i, parents in enumerate(above)]
            own.append([{"left": left, "right": right} for left, right in pairs] + upper)
        kind = pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())]))
        return pa.table([span["tree"], span["place"], pa.array(own, kind)], names=["tree", "place", "path"])

    nodes = nodes.select("tree", "place", "levels", "digest")
    return _with_spans(nodes, paths).applyInArrow(extend, f"tree string, place long, path {PATH}")


def _folded(leaves: DataFrame, paths: DataFrame) -> DataFrame:
    """Each leaf's proof and the root that follows from its changed digest."""

    def fold(span: pa.Table, root: pa.Table) -> pa.Table:
        span, digests, above = _opened(span)
        upper = [(step["left"], step["right"], sha256(step["left"])) for step in root["path"][0].as_py()]
        proofs, roots = [], []
        for place, digest in enumerate(span["changed"].to_pylist()):
            proof = sha256()
            for parents in above:
                place, slot = divmod(place, FANOUT)
                proof.update(b"".join(parents[place].siblings(slot)))
                digest = parents[place].with_child(slot, digest)
            for left, right, state in upper:
                proof.update(left + right)
                digest = _resumed(state, digest, right)
            proofs.append(proof.hexdigest())
            roots.append(digest.decode())
        return pa.table([span["tree"], span["given"], proofs, roots], names=["tree", "given", "proof_sha256", "folded_root"])

    return _with_spans(leaves, paths).applyInArrow(
        fold, leaves.select("tree", "given").schema.add("proof_sha256", "string").add("folded_root", "string")
    )
