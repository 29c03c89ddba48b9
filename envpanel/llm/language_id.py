"""Language identification by compression.

A language's dictionary is plain text in it. A text is compressed with each
dictionary, and the language whose dictionary leaves the fewest bytes is its
own. Where the runner-up does almost as well, the answer is marked as unsure.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpanel.llm.arrow import add_columns

UNKNOWN = "und"
#: Labelled texts that each language's dictionary is made of, at most, and the bytes taken from each.
SAMPLE_TEXTS, EXCERPT_BYTES = 64, 600
#: Texts are compressed in blocks, so that the dictionary counts throughout a long text.
BLOCK_BYTES = 4000
LEVEL = 5
#: A runner-up that needs this share more bytes makes the answer certain.
CLEAR_MARGIN = 0.05
#: Answers below this score are rejected.
LEAST_SCORE = 0.02

_words = re.compile(r"[^\W\d_]+").findall


def _letters(text: str) -> bytes:
    """Lower-cased words of a text; case, digits and signs say little about its language."""
    return " ".join(_words(text.lower())).encode()


def language_dictionaries(labelled: DataFrame, key: str = "doc_id") -> dict[str, bytes]:
    """Compression dictionary of each language from a bounded sample of labelled texts.

    ``labelled`` has ``key``, ``text`` and ``lang``; rows with a NULL are left
    out. Up to ``SAMPLE_TEXTS`` texts spread over the keys are taken for each
    language, so the driver receives a fixed amount per language.
    """
    excerpt = F.substring("text", 1, 4 * EXCERPT_BYTES).alias("excerpt")
    known = labelled.where("text is not null and lang is not null").select(key, "lang", excerpt)
    slot = F.pmod(F.xxhash64(key), F.lit(SAMPLE_TEXTS))
    chosen = known.groupBy("lang", slot.alias("slot")).agg(F.min(key).alias(key)).select("lang", key)
    found: dict[str, set[bytes]] = {}
    for row in known.join(F.broadcast(chosen), ["lang", key]).select("lang", "excerpt").collect():
        found.setdefault(row.lang, set()).add(_letters(row.excerpt)[:EXCERPT_BYTES])
    return {lang: b" ".join(sorted(texts)) for lang, texts in sorted(found.items()) if any(texts)}


class LanguageModel:
    """One compressor for each language, primed with its dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.compressors = {}
        for lang, content in dictionaries.items():
            primed = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            primed.precompute_compress(level=LEVEL)
            self.compressors[lang] = zstandard.ZstdCompressor(
                level=LEVEL, dict_data=primed, write_content_size=False, write_dict_id=False
            )

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score of a whole text."""
        # Fractions and raised digits count as part of a word, but not as letters.
        if not self.compressors or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        letters = _letters(text)
        blocks = [letters[i : i + BLOCK_BYTES] for i in range(0, len(letters), BLOCK_BYTES)]
        sizes = {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in self.compressors.items()}
        best, *others = sorted(sizes, key=sizes.get)
        if not others:
            return best, 1.0
        return best, min(1.0, (1 - sizes[best] / sizes[others[0]]) / CLEAR_MARGIN)


def with_language(df: DataFrame, dictionaries: dict[str, bytes], text: str = "text", drop_text: bool = False) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` for the whole of each text.

    NULL texts and texts without a letter are ``und`` with score 0. Ties go to
    the language first in alphabetical order, with score 0. ``accepted`` is
    false for ``und`` and for narrow margins. Repeated rows get equal answers.
    Columns of these names are replaced.
    """

    def start():
        model = LanguageModel(dictionaries)

        def predict(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [model.predict(t) for t in batch.column(text).to_pylist()]
            return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

        return predict

    added = add_columns(df, {"lang_pred": "string", "score": "double"}, start, [text] if drop_text else [])
    return added.withColumn("accepted", (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE))
