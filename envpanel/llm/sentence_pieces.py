"""Encoding with merge-type SentencePiece vocabularies, and decoding.

A text is cut where no piece of the vocabulary reaches across, such as before a
space or around a line break. Each distinct part is merged once: an agenda orders the adjacent pairs of symbols that form a piece
by score, then from left to right. The sentencepiece library encodes every
newly merged part of a batch too, and a difference stops the job.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from envpanel.llm.arrow import add_columns, gather

SPACE = "▁"
#: Ways to cut a text at places that depend on two neighbouring characters alone, finest first: before spaces,
#: around line breaks and between letters or digits and signs; the first two only; nowhere.
CUTS = [
    re.compile(pattern, re.DOTALL).findall
    for pattern in (
        f"{SPACE}*(?:[^\\W_¹²³]+|(?:[^\\w{SPACE}\n]|[_¹²³])+)|{SPACE}+|\n",
        f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n",
        ".+",
    )
]
#: Parts that a worker remembers; later new ones are merged each time they are met. A worker keeps them after its task,
#: beside what later jobs need.
REMEMBERED = 250_000
#: Texts split at once: their parts take many times the memory of the texts.
TEXTS = 250


class PieceBpe:
    """Encodes and decodes as the library does with the given model file's content."""

    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        ordinary = [i for i in range(size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.pieces = {library.id_to_piece(i): i for i in ordinary}
        scores = sorted({library.get_score(i) for i in ordinary}, reverse=True)
        places = {score: rank for rank, score in enumerate(scores)}
        # An entry of the agenda holds a pair's rank, its left position and its length, in this order of weight.
        self.weights = {piece: (places[library.get_score(i)] << 48) + len(piece) for piece, i in self.pieces.items()}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if len({*self.bytes}) < 256:
            raise ValueError("a vocabulary with byte pieces is needed")
        self.parts = next(cut for cut in CUTS if all(len(cut(piece)) == 1 for piece in self.pieces))
        surfaces = [b""] * size
        for piece, i in self.pieces.items():
            surfaces[i] = piece.replace(SPACE, " ").encode()
        for value, i in enumerate(self.bytes):
            surfaces[i] = bytes([value])
        self.surfaces = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_lengths = np.fromiter(map(len, surfaces), np.int64, size)
        self.surface_starts = np.cumsum(self.surface_lengths) - self.surface_lengths
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, part: str) -> tuple[int, ...]:
        """Ids of one part of a text, by repeatedly joining the best-scored adjacent pair."""
        weight, symbols, end = self.weights.get, list(part), len(part)
        left, right = list(range(-1, end - 1)), list(range(1, end + 1))
        agenda = [w + (i << 16) for i, pair in enumerate(map(str.__add__, part, part[1:])) if (w := weight(pair))]
        heapq.heapify(agenda)
        while agenda:
            entry = heapq.heappop(agenda)
            i = entry >> 16 & 0xFFFFFFFF
            if not symbols[i] or (j := right[i]) == end:
                continue
            joined = symbols[i] + symbols[j]
            if len(joined) != entry & 0xFFFF:
                continue  # one of the two has been joined to another symbol meanwhile
            symbols[i], symbols[j], right[i] = joined, "", (after := right[j])
            if after < end:
                left[after] = i
                if w := weight(joined + symbols[after]):
                    heapq.heappush(agenda, w + (i << 16))
            if (before := left[i]) >= 0 and (w := weight(symbols[before] + joined)):
                heapq.heappush(agenda, w + (before << 16))
        ids = []
        for symbol in filter(None, symbols):
            if symbol in self.pieces:
                ids.append(self.pieces[symbol])
            else:
                ids += [self.bytes[b] for b in symbol.encode()]
        return tuple(ids)

    def checked(self, parts: list[str]) -> dict[str, tuple[int, ...]]:
        """Merge new parts and compare each with the library, which sees it after a line break."""
        merged = {part: self.merge(part) for part in parts}
        lead = self.library.encode("\n")
        for part, ids in zip(parts, self.library.encode(["\n" + p for p in parts], num_threads=1)):
            if ids != [*lead, *merged[part]]:
                raise RuntimeError(f"merging {part!r} gives {merged[part]}, the library {ids[len(lead):]}")
        return merged

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each whole text; NULL counts as empty."""
        return pa.concat_arrays([self._encoded(texts.slice(i, TEXTS)) for i in range(0, len(texts), TEXTS)])

    def _encoded(self, texts: pa.Array) -> pa.Array:
        split = [self.parts((SPACE + t).replace(" ", SPACE)) if t else [] for t in texts.to_pylist()]
        coded = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = self.checked([p for p in distinct if p not in self.known])
        ids = [self.known.get(p) or new[p] for p in distinct]
        for part in new:
            if len(self.known) >= REMEMBERED:
                break
            self.known[part] = new[part]
        picked, lengths = coded.indices.to_numpy(), np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum()))
        values = flat[gather(np.cumsum(lengths) - lengths, lengths, picked)]
        before = np.concatenate([[0], np.cumsum(lengths[picked])])
        ends = before[np.cumsum([0, *map(len, split)])]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids: their surfaces joined, without the space that encoding puts in front."""
        places = gather(self.surface_starts, self.surface_lengths, ids)
        return self.surfaces[places].tobytes().decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> PieceBpe:
    return PieceBpe(model)


def read_model(path: str) -> bytes:
    """Content of a model file, read where the job is planned and sent along with its tasks."""
    with open(path, "rb") as file:
        return file.read()


def with_piece_ids(df: DataFrame, model: bytes, text: str = "text", out: str = "ids", keep_text: bool = False) -> DataFrame:
    """Add the ids of the whole of each text, without begin or end ids.

    NULL and empty texts have none. ``text`` is dropped unless ``keep_text``;
    a column named ``out`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def start():
        bpe = _loaded(shared.value)
        return lambda batch: [bpe.encode(batch.column(text))]

    return add_columns(df, {out: "array<int>"}, start, drop=[] if keep_text else [text])


def with_decoded_text(df: DataFrame, model: bytes, ids: str = "ids", out: str = "text") -> DataFrame:
    """Add the text that the ids stand for; NULL ids give NULL. A column named ``out`` is replaced."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def start():
        bpe = _loaded(shared.value)
        decoded = lambda row: bpe.decode(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else None
        return lambda batch: [pa.array(map(decoded, batch.column(ids)), pa.string())]

    return add_columns(df, {out: "string"}, start)
