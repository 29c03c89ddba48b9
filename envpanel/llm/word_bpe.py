"""Token ids and counts of a word-based BPE vocabulary, merging only what is not one token already.

The tokenizer's own pattern cuts texts into pre-tokens, and each distinct one
is encoded once per batch. Loading the vocabulary proves which of its strings
encode alone as a single token. A pre-token among those is looked up; only the
rest is merged.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from envpanel.llm.arrow import add_columns, gather

#: Pre-tokens that a worker remembers; later new ones are encoded each time they occur.
REMEMBERED = 250_000

#: Texts of characters that every Unicode version classes and lower-cases alike.
PLAIN = re.compile("[ \n!-~¡-ɏ]*").fullmatch
#: Mark of a word that the library encodes whole.
WHOLE_WORD = "\0"


def _byte_letters() -> dict[int, str]:
    """Byte-level alphabet: printable Latin-1 bytes stand for themselves, the others for letters from U+0100."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in own]
    return {b: chr(256 + i) for i, b in enumerate(others)}


def _for_plain_text(pattern: str):
    """Function that finds the matches of a pattern in plain text, its classes \\p{L} and \\p{N} spelled out."""
    plain = [chr(c) for c in range(0x250) if PLAIN(chr(c))]
    for name in (r"\p{L}", r"\p{N}"):
        members = "".join(c for c in plain if regex.fullmatch(name, c))
        pattern = pattern.replace(f"[{name}]", f"[{members}]").replace(name, members)
    return re.compile(pattern).findall


class _Memory(dict):
    """A dictionary that computes missing values and keeps a bounded number of them."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) < REMEMBERED:
            self[key] = value
        return value


class WordBpe:
    """Encodes words as the tokenizers library does with the given JSON definition."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        splitter = parts["pre_tokenizer"]["pretokenizers"][0]
        suffix = parts["model"]["end_of_word_suffix"]
        if splitter["type"] != "Split" or not suffix:
            raise ValueError("a word-based BPE definition with a split pattern and word ends is needed")
        self.library = Tokenizer.from_str(definition)
        self.merge = self.library.model.tokenize
        self.pre_tokens = _for_plain_text(splitter["pattern"]["Regex"])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in parts["added_tokens"]) or "(?!)")
        self.letters = _byte_letters()
        self.whole = self._whole_tokens(parts["model"]["vocab"], suffix)
        self.pieces = _Memory(self._piece_ids)

    def _whole_tokens(self, vocabulary: dict[str, int], suffix: str) -> dict[str, tuple[int]]:
        """Vocabulary strings that encode alone as exactly their own token."""
        found = {}
        for string, number in vocabulary.items():
            if string.endswith(suffix):
                word = string.removesuffix(suffix)
                if [t.id for t in self.merge(word)] == [number]:
                    found[word] = (number,)
        return found

    def _piece_ids(self, piece: str) -> tuple[int, ...]:
        if piece[0] == WHOLE_WORD:
            return tuple(self.library.encode(piece[1:], add_special_tokens=False).ids)
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(self.letters)
        return self.whole.get(piece) or tuple([t.id for t in self.merge(piece)])

    def _split(self, text: str) -> list[str]:
        """Pre-tokens of a text; words with rare characters or special tokens stay whole, marked for the library."""
        if PLAIN(text) and not self.special.search(text):
            return self.pre_tokens(text.lower())
        pieces: list[str] = []
        for word in text.replace("\n", " ").split(" "):
            if PLAIN(word) and not self.special.search(word):
                pieces += self.pre_tokens(word.lower())
            else:
                pieces.append(WHOLE_WORD + word)
        return pieces

    def distinct_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[tuple[int, ...]]]:
        """Offsets of each text's pre-tokens, the pre-tokens as indices, and the ids of each distinct one."""
        split = [self._split(t) if t else [] for t in texts.to_pylist()]
        coded = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        offsets = np.cumsum([0, *map(len, split)])
        return offsets, coded.indices.to_numpy(), list(map(self.pieces.__getitem__, distinct))

    def count(self, texts: pa.Array) -> pa.Array:
        """Number of tokens of each text; NULL counts as empty."""
        offsets, picked, ids = self.distinct_pieces(texts)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        before = np.concatenate([[0], np.cumsum(lengths[picked])])
        return pa.array(before[offsets[1:]] - before[offsets[:-1]])

    def encode(self, texts: pa.Array, end: int | None = None) -> pa.Array:
        """Token ids of each text, followed by ``end`` if given; NULL counts as empty."""
        offsets, picked, ids = self.distinct_pieces(texts)
        tail = [] if end is None else [end]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum()))
        before = np.concatenate([[0], np.cumsum(lengths[picked])])[offsets]
        values = flat[gather(np.cumsum(lengths) - lengths, lengths, picked)]
        if tail:
            values = np.insert(values, before[1:], end)
            before = before + np.arange(len(before))
        return pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), pa.array(values))


@lru_cache(maxsize=1)
def loaded_bpe(definition: str) -> WordBpe:
    """The encoder that this worker keeps for its next tasks."""
    return WordBpe(definition)


def read_definition(path: str) -> str:
    """Text of a tokenizer's JSON file, read where the job is planned and sent along with its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def with_token_count(
    df: DataFrame, definition: str, text: str = "text", out: str = "n_tokens", drop_text: bool = False
) -> DataFrame:
    """Add the number of tokens of the whole of each text, without begin or end tokens.

    NULL and empty texts have 0 tokens. Repeated rows are counted each; a
    column named ``out`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def start():
        bpe = loaded_bpe(shared.value)
        return lambda batch: [bpe.count(batch.column(text))]

    return add_columns(df, {out: "bigint"}, start, [text] if drop_text else [])
