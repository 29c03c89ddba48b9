"""Texts rearranged so that a language model learns to fill in a missing middle.

A text is cut at two characters into prefix, middle and suffix, and the middle
is moved to the end, behind markers. Cuts are drawn in characters but made in
UTF-8 bytes: eight bytes at a time, each byte that ends a character gets one
bit, the bits are counted, and running totals lead to the word and then to the
byte of the wanted character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envpanel.llm.arrow import add_columns

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_TOP_BITS = np.uint64(0x8080808080808080)
_LOW_BITS = np.uint64(0x0101010101010101)


class CharacterEnds:
    """Finds characters in a run of valid UTF-8 texts that lie one after another."""

    def __init__(self, data: np.ndarray):
        padded = np.zeros(-(-(len(data) + 1) // 8) * 8, np.uint8)
        padded[: len(data)] = data
        words = padded.view("<u8")
        # A byte starts a character unless its top bits are 1 and 0.
        starts = (~words | (words << np.uint64(1))) & _TOP_BITS
        # A byte ends a character if the next one starts another.
        self.ends = starts >> np.uint64(8)
        self.ends[:-1] |= starts[1:] << np.uint64(56)
        self.totals = np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)

    def before(self, offsets: np.ndarray) -> np.ndarray:
        """Number of characters that end before each byte offset."""
        word, byte = offsets >> 3, (offsets & 7).astype(np.uint64)
        within = self.ends[word] & ((np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1))
        return self.totals[word] - np.bitwise_count(self.ends[word]) + np.bitwise_count(within)

    def offsets_after(self, ranks: np.ndarray) -> np.ndarray:
        """Byte offset behind the character of each rank, counted from 1; 0 for rank 0."""
        word = np.minimum(np.searchsorted(self.totals, ranks), len(self.totals) - 1)
        marks = self.ends[word]
        wanted = (ranks - self.totals[word] + np.bitwise_count(marks)).astype(np.uint64)
        # Byte j of the product holds the number of marks up to byte j, at most 8.
        counts = (marks >> np.uint64(7)) * _LOW_BITS
        reached = ((counts | _TOP_BITS) - wanted * _LOW_BITS) & _TOP_BITS
        return np.where(ranks > 0, word * 8 + 9 - np.bitwise_count(reached), 0)


def _random_numbers(key: Column, seed: int) -> list[Column]:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 1,
    plain_share: int = 10,
    suffix_first_share: int = 20,
    drop_text: bool = False,
) -> DataFrame:
    """Add each text's rearranged ``output``, its ``form`` and the sizes of its parts in characters.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix before
    prefix; ``suffix_first_share`` per cent of the rearranged ones) or
    ``plain``: the unchanged text, for ``plain_share`` per cent and for texts
    that are empty or hold a marker. The choices depend on ``seed`` and the
    key alone, so repeated rows get equal results. Added are also ``n``, the
    characters of the text, ``prefix_chars`` and ``middle_chars`` (NULL if
    plain). A NULL text counts as empty; a NULL key counts as the word
    ``null``. Columns of these names are replaced.
    """
    draws = _random_numbers(F.coalesce(F.col(key).cast("string"), F.lit("null")), seed)
    kinds = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output": "string"}

    def rearrange(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, random = batch.column(text), np.array(batch.column("n").flatten()).reshape(-1, 4)
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds -= bounds[0]
        ends = CharacterEnds(data)
        ranks = ends.before(bounds)
        n = np.diff(ranks)
        cuts = np.sort(random[:, :2] % (n[:, None] + 1), axis=1)
        places = ends.offsets_after(ranks[:-1, None] + cuts)
        unchanged, suffix_first = random[:, 2] % 100 >= 100 - plain_share, random[:, 3] % 100 < suffix_first_share
        whole = data.tobytes()
        rows = [
            _arranged(whole[start:a], whole[a:b], whole[b:end], *chosen)
            for start, (a, b), end, *chosen in zip(bounds[:-1], places, bounds[1:], unchanged, suffix_first)
        ]
        forms, outputs = [form for form, _ in rows], [output for _, output in rows]
        plain = np.array([form == "plain" for form in forms])
        return [
            pa.array(n, pa.int64()),
            pa.array(forms),
            pa.array(cuts[:, 0], pa.int64(), mask=plain),
            pa.array(cuts[:, 1] - cuts[:, 0], pa.int64(), mask=plain),
            pa.array(outputs, pa.binary()).cast(pa.string()),
        ]

    # The random numbers travel in a column that the result replaces.
    return add_columns(docs.withColumn("n", F.array(*draws)), kinds, lambda: rearrange, [text] if drop_text else [])


def _arranged(prefix: bytes, middle: bytes, suffix: bytes, unchanged: bool, suffix_first: bool) -> tuple[str, bytes]:
    whole = prefix + middle + suffix
    p, s, m = (marker.encode() for marker in (PREFIX, SUFFIX, MIDDLE))
    if unchanged or not whole or p in whole or s in whole or m in whole:
        return "plain", whole
    if suffix_first:
        return "spm", b"".join((s, suffix, p, prefix, m, middle))
    return "psm", b"".join((p, prefix, s, suffix, m, middle))


def restored_text(output: Column, form: Column) -> Column:
    """The text that was rearranged to ``output``; no part of it holds a marker."""
    between = lambda left, right: F.substring_index(F.substring_index(output, left, -1), right, 1)
    middle = F.substring_index(output, MIDDLE, -1)
    psm = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
