"""Passages of benchmark items inside documents, found in one scan of each text.

Questions and answers are cut into windows of consecutive words, and all
windows form one Aho-Corasick automaton. A document is normalised in the same
way and scanned once; matches are mapped back to its words and to byte offsets
in the original text.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpanel.llm.arrow import add_columns
from envpanel.session import scratch_path, write_and_read

WINDOW_WORDS = 10
#: Characters of benchmark text in one automaton. A larger benchmark is scanned for in several passes.
BLOCK_CHARS = 1_000_000

#: Digits, letters in lower case and all bytes from 128 stay; other ASCII characters part words.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")


def normal_words(text: str) -> list[bytes]:
    """Lower-cased words of a text."""
    return text.encode().translate(_NORMAL).split()


def _automaton(items: list[tuple[str, str]], size: int) -> ahocorasick.Automaton | None:
    """Automaton over the items' windows of ``size`` words; values are the window's length and its items."""
    windows: dict[tuple[bytes, ...], set[str]] = {}
    for item, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    if not windows:
        return None
    automaton = ahocorasick.Automaton()
    for words, found in windows.items():
        automaton.add_word(b" ".join([b"", *words, b""]).decode("latin-1"), (len(words), found))
    automaton.make_automaton()
    return automaton


def _scan(text: str, automaton, spans: list[dict], items: set[str]) -> tuple[int, int, list[dict], list[str]]:
    """Words of a text, words hit, stretches hit and items found, together with those of earlier passes."""
    plain = text.encode().translate(_NORMAL)
    words = plain.split()
    hit = np.zeros(len(words) + 1, np.int32)
    for span in spans:
        hit[span["first_word"]] += 1
        hit[span["end_word"]] -= 1
    if automaton and words:
        joined = b" ".join([b"", *words, b""])
        gaps = None
        for end, (length, found) in automaton.iter(joined.decode("latin-1")):
            gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32) if gaps is None else gaps
            last = int(np.searchsorted(gaps, end))
            hit[last - length] += 1
            hit[last] -= 1
            items |= found
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(hit) > 0]).astype(np.int8)))
    if not len(edges):
        return len(words), 0, [], []
    filled = np.concatenate([[False], np.frombuffer(plain, np.uint8) != 32, [False]])
    bounds = np.flatnonzero(filled[1:] != filled[:-1])
    starts, ends = bounds[::2], bounds[1::2]
    stretches = [
        {"first_word": int(a), "end_word": int(b), "start": int(starts[a]), "end": int(ends[b - 1])}
        for a, b in zip(edges[::2], edges[1::2])
    ]
    return len(words), int((edges[1::2] - edges[::2]).sum()), stretches, sorted(items)


def with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, text: str = "text", drop_text: bool = False
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans`` and ``items`` to each document.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``size``
    consecutive words of an item; a shorter item is one window, an item without
    words none. ``n_hit`` counts the document's words inside any occurrence,
    ``spans`` gives the stretches they form by word and by byte of the original
    text, and ``items`` the ids, as text, of items with an occurring window.
    NULL texts have no words; a NULL item id is written as an empty text.
    Columns of these names are replaced.
    """
    benchmark = benchmark.where("text is not null").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text"
    )
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    columns = {"n_words": "int", "n_hit": "int", "spans": f"array<struct<{','.join(f'{n}:int' for n in _SPAN_FIELDS)}>>", "items": "array<string>"}
    docs = docs.drop(*columns)
    spark = docs.sparkSession
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast([(r.item_id, r.text) for r in part.toLocalIterator()])
        later = block > 0

        def start(shared=shared, later=later):
            automaton = _automaton(shared.value, size)

            def scan(batch: pa.RecordBatch) -> list[pa.Array]:
                texts = batch.column(text).to_pylist()
                spans = batch.column("spans").to_pylist() if later else [[]] * len(texts)
                items = batch.column("items").to_pylist() if later else [[]] * len(texts)
                found = [_scan(t or "", automaton, s, set(i)) for t, s, i in zip(texts, spans, items)]
                span = pa.struct([(n, pa.int32()) for n in _SPAN_FIELDS])
                kinds = [pa.int32(), pa.int32(), pa.list_(span), pa.list_(pa.string())]
                return [pa.array(column, kind) for column, kind in zip(zip(*found), kinds)]

            return scan

        if later:  # only one automaton at a time is held in memory
            docs = write_and_read(docs, scratch_path(spark, "benchmark_hits"))
        docs = add_columns(docs, columns, start, [text] if drop_text and block == blocks - 1 else [])
    return docs
