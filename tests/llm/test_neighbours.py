import numpy as np
from pyspark.sql import functions as F

from envpanel.llm import neighbours, queries

VECTORS = "vec_id long, embedding array<float>, label int"


def exact(ids, vectors, asked, count):
    """Nearest others of each query by comparing all vectors."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = {}
    for i in asked:
        scores = unit @ unit[ids.index(i)]
        order = sorted((-round(s, 12), j) for s, j in zip(scores.tolist(), ids) if j != i)
        out[i] = [j for _, j in order[:count]]
    return out


def test_recall_on_the_table(spark, small):
    rows = spark.read.parquet(f"{small}/embeddings.parquet").where("embedding is not null").collect()
    ids, vectors = [r.vec_id for r in rows], np.array([r.embedding for r in rows], np.float64)
    expected = exact(ids, vectors, [i for i in ids if i % 50 == 0], 5)
    found = queries.nearest_vectors(spark, small).collect()
    assert len(found) == 5 * len(expected)
    assert sum(r.vec_id in expected[r.query_id] for r in found) >= 0.9 * len(found)


def test_odd_vectors(spark):
    rows = [(i, [1.0, 0.0], 0) for i in range(0, 400, 2)]  # one vector many times over
    rows += [(1, [0.6, 0.8], 0), (3, None, 0), (5, [0.0, 0.0], 0), (7, [float("nan"), 1.0], 0), (9, [1.0, None], 0), (11, [1.0], 0), (None, [1.0, 1.0], 0)]
    table = spark.createDataFrame(rows, VECTORS)
    found = neighbours.nearest_neighbours(table, F.col("vec_id").isin(0, 1, 5, 398), 3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [
        (0, 1, 2), (0, 2, 4), (0, 3, 6), (1, 1, 0), (1, 2, 2), (1, 3, 4), (398, 1, 0), (398, 2, 2), (398, 3, 4),
    ]
    assert abs(found[3].score - 0.6) < 1e-7
    assert neighbours.nearest_neighbours(spark.createDataFrame([], VECTORS), F.col("vec_id") == 0, 3).count() == 0


def test_search_goes_on_until_nothing_new_is_near(spark):
    count = 12
    angles = np.linspace(0, 1.5, count)
    codes = np.rint(127 * np.stack([np.cos(angles), np.sin(angles)], axis=1)).astype(np.int8)
    nodes = spark.createDataFrame([(i, bytearray(c.tobytes())) for i, c in enumerate(codes)], "id long, code binary")
    chain = spark.createDataFrame([(i, i + 1, 0.9) for i in range(count - 1)], "a long, b long, score double")
    reached = neighbours.search_graph(chain, nodes, nodes.where("id = 0").select("id"))
    assert {r.node for r in reached.collect()} == set(range(count))
