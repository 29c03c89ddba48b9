import hashlib

from pyspark.sql import functions as F

from envpanel.llm.fill_in_middle import fill_in_middle, restored_text
from tests.llm.rows import ODD_TEXTS, documents

#: Made-up texts that hold a marker or pieces of one.
MARKED = ["a<P>b", "<S>", "x <M", "<<P", "S>M>P>", "é<M>é"]


def expected(key, text):
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    text = text or ""
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_parts_are_cut_at_characters_and_restored(spark):
    texts = (ODD_TEXTS + MARKED) * 12
    cut = fill_in_middle(documents(spark, texts).withColumn("form", F.lit("old")))
    rows = cut.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "") and r.text == texts[r.doc_id] and r.score == 0.5


def test_repeated_rows_null_keys_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "some text"), (3, "some text"), (3, "some text")], "doc_id long, text string")
    outputs = [r.output for r in fill_in_middle(docs, drop_text=True).collect()]
    assert outputs[1] == outputs[2] == expected(3, "some text")[4] and outputs[0] == expected("null", "some text")[4]
    assert fill_in_middle(docs.limit(0)).count() == 0
