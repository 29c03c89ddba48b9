import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from envpanel.llm.merkle import row_digest, with_proofs


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(digests):
    """The root, and for each leaf the other children of every node above it."""
    paths, spans = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above = []
        for start in range(0, len(digests), 8):
            run = digests[start : start + 8]
            for slot in range(len(run)):
                for leaf in spans[start + slot]:
                    paths[leaf].append((run[:slot], run[slot + 1 :]))
            above.append((sha(*run), sum(spans[start : start + 8], [])))
        digests, spans = [d for d, _ in above], [s for _, s in above]
    return digests[0], paths


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0] is not None, r[0] or 0, r[2]))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[1])]
    trees = [tree([leaf for _, _, leaf, _ in g]) for g in groups]
    root, upper = tree([subroot for subroot, _ in trees])
    for group, (subroot, paths), last in zip(groups, trees, upper):
        for (key, lang, leaf, changed), path in zip(group, paths):
            folded = changed
            for left, right in path + last:
                folded = sha(*left, folded, *right)
            yield key, lang, leaf, subroot, root, sha(*(d for left, right in path + last for d in left + right)), folded


def check(spark, rows):
    frame = spark.createDataFrame(rows, "id long, lang string, leaf string, changed string").withColumn("root", F.lit(1))
    proven = with_proofs(frame, "id", "lang", "leaf", "changed")
    got = proven.select("id", "lang", "leaf", "subroot", "root", "proof_sha256", "folded_root").collect()
    order = lambda r: tuple((x is not None, x) if x is not None else (False, "") for x in r)
    assert sorted(map(tuple, got), key=order) == sorted(expected(rows), key=order)


def leaves(ids, lang):
    return [(i, lang, sha(f"{i}{lang}"), sha(f"{i}{lang}", "!" if i and i % 3 == 0 else "")) for i in ids]


def test_trees_of_several_stages_match_a_plain_one(spark):
    check(spark, leaves(range(4105), "en") + leaves([7], "é") + leaves(range(3, 75), None) + leaves(range(9), ""))


def test_repeated_rows_null_keys_and_lone_leaves(spark):
    check(spark, leaves([None, 1, 1, 1, 2], "en"))
    check(spark, leaves([5], None))
    empty = spark.createDataFrame([], "id long, lang string, leaf string, changed string")
    assert with_proofs(empty, "id", "lang", "leaf", "changed").count() == 0


def test_row_digest_tells_null_empty_and_bounds_apart(spark):
    row = spark.createDataFrame([(12, None, "é", "")], "a int, b string, c string, d string").select(row_digest(*map(F.col, "abcd")))
    assert row.first()[0] == sha("2:12-2:é0:")
