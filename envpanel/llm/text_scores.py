"""Log-probability of whole texts under a gated recurrent language model learnt from a part of them.

Word counts come from all learning texts. The network predicts the most
frequent words, the end of the text and one stand-in for all other words;
those share the stand-in's probability by their counts. Every learning text
trains the network once: in each of a few rounds, all tasks start from the same
weights, learn from their own texts and hand in weights that are then averaged.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envpanel.llm.arrow import add_columns, prepare_workers
from envpanel.llm.gated_network import END, RARE, GatedNetwork
from envpanel.session import scratch_path, write_and_read

#: A word is common if more than one in this many tokens is that word: so there are fewer common words than this.
COMMON_SHARE = 1_000_000
#: Longest common word in bytes.
COMMON_BYTES = 64
#: Words that the network tells apart, with the end and the stand-in.
NETWORK_WORDS = 1024
#: Times that the networks of all tasks are averaged.
ROUNDS = 4
#: Partial sums of weights that reach the driver in a round.
PARTIAL_SUMS = 8
#: Words counted, and tokens gathered, in a task before they are passed on.
COUNTED_AT_ONCE = 200_000
TOKENS_AT_ONCE = 4_000_000


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (bytes) and ``n`` of all texts; the end of a text is the empty word, NULL an empty text."""
    prepare_workers(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                counts.update((value.as_py() or b"").lower().split())
                counts[b""] += 1
                if len(counts) > COUNTED_AT_ONCE:
                    yield _as_batch(counts)
                    counts.clear()
        yield _as_batch(counts)

    counted = texts.select(text).mapInArrow(count, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _as_batch(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
    )


def with_log_probability(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """Replace ``text`` by its log-probabilities (base 10), learnt from the rows where ``learn`` is true.

    Tokens are the words between ASCII white space, with A-Z in lower case, and
    the end of the text. Added are ``n_tokens``; ``n_known``, those that occur
    in the learning texts; ``train_tokens``, all tokens of these;
    ``base_score``, from add-one counts of single tokens; and ``score``, from
    the network. Columns of these names are replaced. A NULL text counts as
    empty. Repeated rows are learnt and returned as often as they occur. If
    nothing can be learnt, the scores are still finite.
    """
    spark = docs.sparkSession
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text and c not in new]
    given = docs.select(F.struct(F.lit(True).alias("_"), *kept).alias("given"), F.coalesce(learn, F.lit(False)).alias("learn"), text)
    counts = write_and_read(word_counts(given.where("learn"), text), scratch_path(spark, "word_counts"))
    n_train, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where((F.col("n") * COMMON_SHARE > n_train) & (F.octet_length("word") <= COMMON_BYTES)).toArrow()
    common = sorted(zip(common["word"].to_pylist(), common["n"].to_pylist()), key=lambda entry: (-entry[1], entry[0]))
    ends = next((n for word, n in common if word == b""), 0)
    common = [entry for entry in common if entry[0] != b""]
    in_network = [n for _, n in common[: NETWORK_WORDS - 2] if n > 1]
    rare_tokens = n_train - ends - sum(in_network)
    rare_words = max(n_words - 1, 0) - len(in_network)

    encoded = _encode(given, text, common, len(in_network), ends).withColumn("row", F.monotonically_increasing_id())
    encoded = write_and_read(encoded, scratch_path(spark, "encoded_texts"))
    network = GatedNetwork.from_counts(np.array([ends, rare_tokens, *in_network], float))
    for turn in range(ROUNDS):
        network = _learn(encoded.where(F.col("learn") & (F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == turn)), network)

    uncommon = (
        encoded.select("row", F.explode("uncommon").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_log_count"))
    )
    scored = _score(encoded.drop("uncommon", "learn"), network).join(uncommon, "row", "left")
    more = F.coalesce("more_log_count", F.lit(0.0))
    return scored.select(
        *(F.col(f"given.`{c}`") for c in docs.columns if c != text and c not in new),
        "n_tokens",
        (F.col("n_common") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("log_count") + more - F.col("n_tokens") * math.log10(n_train + n_words + 1)).alias("base_score"),
        (
            F.col("network_score") + F.col("rare_log_count") + more
            - F.col("n_rare") * math.log10(rare_tokens + rare_words + 1)
        ).alias("score"),
    )


def _encode(given: DataFrame, text: str, common: list[tuple[bytes, int]], n_network: int, ends: int) -> DataFrame:
    """The network's word numbers of each text, its uncommon words, and sums over the others."""
    shared = given.sparkSession.sparkContext.broadcast(common)
    columns = {
        "n_tokens": "long", "n_common": "long", "n_rare": "long", "log_count": "double", "rare_log_count": "double",
        "ids": "binary", "uncommon": "array<binary>",
    }

    def start():
        places = {word: i for i, (word, _) in enumerate(shared.value)}
        # The last place is that of words that are not common.
        log_counts = np.log10(np.array([n for _, n in shared.value] + [0], float) + 1)
        ids = np.full(len(log_counts), RARE, "<u2")
        ids[:n_network] = np.arange(n_network) + 2
        missing = len(places)

        def encode(value: bytes) -> tuple:
            words = value.lower().split()
            found = np.fromiter(map(places.get, words, itertools.repeat(missing)), np.int64, len(words))
            logs, rare = log_counts[found], found >= n_network
            known_end = int(ends > 0)
            uncommon = found == missing
            return (
                len(words) + 1, len(words) - int(uncommon.sum()) + known_end, int(rare.sum()),
                float(logs.sum()) + math.log10(ends + 1), float(logs[rare].sum()),
                np.append(ids[found], np.array(END, "<u2")).tobytes(), list(itertools.compress(words, uncommon)),
            )

        def run(batch: pa.RecordBatch) -> list[pa.Array]:
            rows = [encode(value.as_py() or b"") for value in batch.column(text).cast(pa.binary())]
            kinds = [pa.int64()] * 3 + [pa.float64()] * 2 + [pa.binary(), pa.list_(pa.binary())]
            return [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]

        return run

    return add_columns(given, columns, start, drop=[text])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.RecordBatch], list[np.ndarray]]]:
    """Batches gathered until they hold many tokens, with the word numbers of their texts."""
    held: list[pa.RecordBatch] = []
    texts: list[np.ndarray] = []
    size = 0
    for batch in batches:
        held.append(batch)
        for value in batch.column("ids"):
            texts.append(np.frombuffer(value.as_buffer(), "<u2"))
            size += len(texts[-1])
        if size >= TOKENS_AT_ONCE:
            yield held, texts
            held, texts, size = [], [], 0
    if held:
        yield held, texts


def _learn(encoded: DataFrame, network: GatedNetwork) -> GatedNetwork:
    """Train on all texts, each task on its own, and average the networks by their numbers of tokens."""
    shared = encoded.sparkSession.sparkContext.broadcast(network)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tokens = shared.value.with_vector(shared.value.to_vector()), 0
        for _, texts in _blocks(batches):
            own.train(texts)
            tokens += sum(map(len, texts))
        if tokens:
            yield row(tokens, own.to_vector() * float(tokens))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, total = 0, 0.0
        for batch in batches:
            tokens += sum(batch.column(0).to_pylist())
            total = total + sum(np.frombuffer(v.as_buffer()) for v in batch.column(1))
        if tokens:
            yield row(tokens, total)

    def row(tokens: int, total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([tokens], pa.int64()), pa.array([total.astype(float).tobytes()], pa.binary())], ["tokens", "total"]
        )

    schema = "tokens long, total binary"
    sums = encoded.select("ids").mapInArrow(train, schema).repartition(PARTIAL_SUMS).mapInArrow(add, schema).collect()
    if not sums:
        return network
    return network.with_vector(sum(np.frombuffer(s.total) for s in sums) / sum(s.tokens for s in sums))


def _score(encoded: DataFrame, network: GatedNetwork) -> DataFrame:
    """Replace ``ids`` by ``network_score``."""
    shared = encoded.sparkSession.sparkContext.broadcast(network)
    names = [name for name in encoded.columns if name != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, texts in _blocks(batches):
            scores = shared.value.log_probabilities(texts) / math.log(10)
            for batch in held:
                own, scores = scores[: batch.num_rows], scores[batch.num_rows :]
                arrays = [batch.column(name) for name in names] + [pa.array(own, pa.float64())]
                yield pa.RecordBatch.from_arrays(arrays, [*names, "network_score"])

    return encoded.mapInArrow(run, encoded.drop("ids").schema.add("network_score", "double"))
