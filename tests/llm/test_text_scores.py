import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from envpanel.llm import gated_network
from envpanel.llm.gated_network import END, GatedNetwork
from envpanel.llm.text_scores import with_log_probability
from tests.llm.rows import ODD_TEXTS, documents


def network(rng, words=20):
    net = GatedNetwork.from_counts(rng.integers(1, 50, words), 5)
    for name, value in net.weights.items():
        net.weights[name] = (value + rng.normal(0, 0.3, value.shape) * (value > -30)).astype(float)
    return net


def texts(rng, lengths):
    return [np.append(rng.integers(1, 20, n), END) for n in lengths]


def test_next_words_have_probability_one_together():
    rng = np.random.default_rng(1)
    assert math.isclose(np.exp(network(rng).log_probabilities([np.array([w]) for w in range(20)])).sum(), 1, rel_tol=1e-5)


def test_state_runs_on_through_windows_and_not_into_the_next_text(monkeypatch):
    rng = np.random.default_rng(2)
    net, some = network(rng), texts(rng, [70, 0, 3, 33, 15, 16, 17])
    alone = [net.log_probabilities([text])[0] for text in some]
    monkeypatch.setattr(gated_network, "LANES", 2)
    np.testing.assert_allclose(net.log_probabilities(some), alone, rtol=1e-5)
    monkeypatch.setattr(gated_network, "WINDOW", 100)
    np.testing.assert_allclose(net.log_probabilities(some), alone, rtol=1e-5)


def test_gradients_match_finite_differences(monkeypatch):
    rng = np.random.default_rng(3)
    net, some, found = network(rng), texts(rng, [5, 2, 12]), {}

    def keep(self, grads, inputs, through, n_lanes):
        found.update(grads, input=np.zeros_like(self.weights["input"]))
        np.add.at(found["input"], inputs, through)

    monkeypatch.setattr(GatedNetwork, "_update", keep)
    net.train(some)
    for name, weights in net.weights.items():
        for at in {np.unravel_index(np.abs(found[name]).argmax(), weights.shape), (0,) * weights.ndim}:
            old, losses = weights[at], []
            for change in (1e-3, -1e-3):
                weights[at] = old + change
                losses.append(-net.log_probabilities(some).sum())
            weights[at] = old
            assert math.isclose((losses[0] - losses[1]) / 2e-3, found[name][at], rel_tol=1e-2, abs_tol=1e-3), (name, at)


def test_counts_and_base_scores(spark):
    some = ODD_TEXTS + ["a word a WORD", "unseen words a"]
    docs = documents(spark, some).withColumn("learn", F.col("doc_id") % 4 != 1)
    rows = with_log_probability(docs, F.col("learn")).collect()
    tokens = [(t or "").encode().lower().split() + [None] for t in some]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 4 != 1 for w in ws)
    total = sum(counts.values())
    assert sorted(r.doc_id for r in rows) == list(range(len(some)))
    for r in rows:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and -1e6 < r.score < 0 and r.lang == ("en" if r.doc_id % 2 else None)


def test_unseen_texts_are_predicted_better_than_by_word_counts(spark):
    """Two made-up languages that share no words: the network must notice which one it reads."""
    rng = np.random.default_rng(4)
    made = [" ".join(f"{'ab'[i % 2]}{w}" for w in rng.integers(0, 30, 60)) for i in range(600)]
    scored = with_log_probability(documents(spark, made), F.col("doc_id") % 10 > 1).where("doc_id % 10 <= 1")
    score, base, n = scored.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (score - base) / n > 0.1


def test_nothing_to_learn_or_to_score(spark):
    docs = documents(spark, ["a b", None])
    for r in with_log_probability(docs, F.lit(False)).collect():
        assert (r.n_known, r.train_tokens, r.base_score) == (0, 0, 0) and math.isfinite(r.score)
    assert with_log_probability(docs.limit(0), F.lit(True)).count() == 0
