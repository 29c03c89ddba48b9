import random

from pyspark.sql import functions as F

from envpanel.llm import components, line_dedup, queries
from tests.llm.rows import DOCS, ODD_TEXTS, documents
from tests.llm.test_near_duplicates import reachable


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


def edited(rng, line, edits):
    for _ in range(edits):
        i = rng.randrange(len(line) + 1)
        line = line[:i] + rng.choice(["", "a", "é", "😀"]) + line[i + rng.randrange(2) :]
    return line


def test_automaton_equals_edit_distance(spark):
    rng = random.Random(5)
    lines = ["".join(rng.choices("abcé ", k=rng.randrange(12))) for _ in range(150)]
    pairs = [(a, edited(rng, a, rng.randrange(5))) for a in lines] + list(zip(lines, lines[1:])) + [("", ""), ("", "ab"), ("abc", "")]
    table = spark.createDataFrame(pairs, "a string, b string")
    found = table.select("a", "b", line_dedup.within_edits(F.col("a"), F.col("b")).alias("near")).collect()
    assert [r.near for r in found] == [distance(r.a, r.b) <= line_dedup.EDITS for r in found]


def test_an_edit_changes_few_bits_of_a_sketch(spark):
    rng = random.Random(3)
    lines = ["".join(rng.choices("abcé d", k=rng.randrange(30))) for _ in range(200)]
    table = spark.createDataFrame([(a, edited(rng, a, line_dedup.EDITS)) for a in lines], "a string, b string")
    sketches = table.select(*(line_dedup._pair_parities(F.col(c)).alias(c) for c in "ab")).collect()
    bits = [sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(r.a, r.b)) for r in sketches]
    assert max(bits) <= 4 * line_dedup.EDITS


def test_like_lines_share_a_segment_of_the_shorter_one(spark):
    rng = random.Random(11)
    lines = ["".join(rng.choices("abcé d", k=rng.randrange(20, 40))) for _ in range(300)]
    pairs = [(a, edited(rng, a, line_dedup.EDITS)) for a in lines]
    table = spark.createDataFrame([sorted(p, key=len) for p in pairs], "short string, long string")
    shared = F.arrays_overlap(line_dedup._segment_keys(F.col("short"), own=True), line_dedup._segment_keys(F.col("long")))
    assert table.where(~shared).count() == 0


def test_buckets_that_are_home_to_no_member_are_left_out(spark):
    members = spark.createDataFrame([(1, 10), (1, 11), (1, 11), (2, 11), (2, 12), (3, 12), (3, 13), (4, 14)], "key long, node long")
    homes = members.where("key = 1 AND node = 10 OR key = 2 OR key = 4")
    compared = []

    def prepare(nodes):
        compared.extend(sorted(r.node for r in nodes.collect()))
        alike = lambda pairs: pairs.select("a", "b", F.lit(True).alias("linked"), F.lit(None).cast("double").alias("distance"))
        return components.Comparison(nodes.select("node", F.array(F.lit(0).cast("long")).alias("sketch")), 1, 0, 0, alike)

    found = components.components_in_buckets(members, prepare, homes).collect()
    assert compared == [10, 11, 12]
    assert {(r.node, r.component) for r in found} == {(10, 10), (11, 10), (12, 10)}


def expected_texts(texts):
    """Compares every two distinct lines."""
    split = [t.split("\n") if t is not None else [] for t in texts]
    lines = list(dict.fromkeys(line for doc in split for line in doc))
    long = [i for i, line in enumerate(lines) if len(line) >= line_dedup.LEAST_CHARS]
    near = lambda a, b: abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2
    links = [(i, j) for i in long for j in long if i < j and near(lines[i], lines[j])]
    label, seen, out = reachable(range(len(lines)), links), set(), []
    number = {line: i for i, line in enumerate(lines)}
    for doc, text in zip(split, texts):
        kept = []
        for line in doc:
            if not line.strip() or label[number[line]] not in seen:
                kept.append(line)
            seen.add(label[number[line]])
        out.append(None if text is None else "\n".join(kept))
    return out


def test_texts_match_brute_force(spark):
    rng = random.Random(7)
    base = ["".join(rng.choices("abcdefgh é", k=rng.randrange(15, 60))) for _ in range(25)]
    texts = ["\n".join(edited(rng, rng.choice(base), rng.randrange(4)) for _ in range(rng.randrange(1, 6))) for _ in range(40)]
    texts += [t for t in ODD_TEXTS if t is None or len(t) < 1000] + ["\n\n", texts[3]]
    rows = line_dedup.without_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == expected_texts(texts)
    assert all(len(r.line_classes or []) == (0 if t is None else t.count("\n") + 1) for r, t in zip(rows, texts))


def test_variants_of_a_template(spark):
    """Each line has one word replaced by a long one, so few lie within two edits of each other."""
    rng = random.Random(9)
    words = [w * 2 for w in "alpha bravo delta gamma kappa omega sigma theta".split()]
    texts = []
    for _ in range(60):
        line = list(words)
        line[rng.randrange(8)] = rng.choice(["quartz", "quarts", "quay", "jinxed", "jinx"]) + rng.choice(["", "s"])
        texts.append(" ".join(line))
    rows = line_dedup.without_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == expected_texts(texts)


def test_no_documents_and_very_long_lines(spark):
    assert line_dedup.without_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0
    long = "word " * 20_000
    rows = line_dedup.without_repeated_lines(documents(spark, [long, long + "x", "x\n" * 3000, None])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [long, "", "x\n", None] or rows[2].lines_dropped == 2999


def test_whole_table_keeps_every_document(spark, small):
    rows = queries.documents_without_repeated_lines(spark, small)
    assert rows.count() == spark.read.parquet(f"{small}/documents.parquet").count()
