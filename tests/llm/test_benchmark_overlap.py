import re

from pyspark.sql import functions as F

from envpanel.llm import decontamination
from envpanel.session import read_table
from tests.llm.rows import DOCS, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, size=10):
    """Words of the text, those inside occurrences, and the items that occur, by comparing all windows."""
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        other = words(passage)
        n = min(size, len(other))
        windows = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit |= {*range(i, i + n)}
                found.add(str(item))
    return len(own), len(hit), sorted(found)


ITEMS = [
    (1, "The quick brown fox jumps over the lazy dog and runs away from it"),
    (2, "short, answer!"), (3, None), (4, "..."), (10, "Short answer"), (5, "ÉTÉ été 12 straße"), (None, "no id here"),
]
TEXTS = [
    None, "", "A short-answer; shortanswer short answers", "x THE quick,brown fox jumps over the lazy dog\nand runs far",
    "été 12 straße Été été 12 straße", "no id here short answer", "quick brown fox " * 5000 + "short answer",
]


def test_matches_brute_force(spark, monkeypatch):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    expected = [brute_force(t, [("" if i is None else i, p) for i, p in ITEMS]) for t in TEXTS]
    for block in (1_000_000, 40):  # one pass, and several
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        rows = decontamination.with_benchmark_hits(documents(spark, TEXTS), items).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == expected
    marked = [rows[3].text.encode()[s.start : s.end] for s in rows[3].spans]
    assert marked == [b"THE quick,brown fox jumps over the lazy dog\nand runs"]


def test_matches_brute_force_on_documents(spark, small):
    docs, items = read_table(spark, small, "documents"), read_table(spark, small, "benchmark")
    known = [(r.item_id, r.text) for r in items.collect()]
    rows = decontamination.with_benchmark_hits(docs.where("doc_id % 5 = 0"), items).collect()
    assert any(r.n_hit for r in rows)
    assert all((r.n_words, r.n_hit, r["items"]) == brute_force(r.text, known) for r in rows)


def test_empty_tables(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontamination.with_benchmark_hits(spark.createDataFrame([], DOCS), items).count() == 0
    clean = decontamination.with_benchmark_hits(documents(spark, TEXTS), items.limit(0))
    assert clean.where(F.col("n_hit") > 0).count() == 0
