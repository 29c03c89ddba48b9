import random

import numpy as np

from envpanel.llm import passages
from tests.llm.rows import DOCS, ODD_TEXTS, documents


def test_compact_windows_describe_every_stretch():
    rng = np.random.default_rng(3)
    for n in (0, 4, 5, 60):
        values = rng.permutation(n).astype(np.int64)
        found = passages.compact_windows(values, 5)
        for first in range(n):
            for last in range(first + 4, n):
                place = first + int(values[first : last + 1].argmin())
                assert sum(w[0] == place and w[1] <= first and last <= w[2] for w in found) == 1
        assert all(last - first >= 4 for _, first, last in found)


def test_planted_passages_are_found_and_others_left_alone(spark):
    rng = random.Random(1)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    shared, changed, short = prose(60), None, prose(30)
    changed = shared[:30] + ["new"] + shared[31:]
    texts = [" ".join(p) for p in (
        prose(80) + shared + prose(20), prose(10) + shared, changed + prose(90), prose(200) + short, short + prose(100), prose(300),
    )]
    texts += ODD_TEXTS
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    pairs = {(r.doc_id, r.other_id): r for r in rows}
    assert {r.doc_id for r in rows} == {0, 1, 2}
    exact = pairs[0, 1]
    assert abs(exact.start_word - 80) <= 6 and abs(exact.end_word - 140) <= 6 and abs(exact.other_start - 10) <= 6
    assert passages.repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_every_copy_of_a_filled_in_template_is_found(spark):
    """Made-up licence text: variants differ too much from each other, the copies of one do not."""
    rng = random.Random(4)
    prose = lambda n: [f"w{rng.randrange(50_000)}" for _ in range(n)]
    template, texts, variant = prose(55), [], {}
    for number in range(20):
        filled = list(template)
        for place in (12, 27, 42):
            filled[place] = f"name{number}x{place}"
        for copy in range(6):
            # Half of the variants have one more word changed in each copy, near the end.
            own = filled[:53] + [f"own{copy}"] + filled[54:] if number % 2 else filled
            variant[len(texts)] = number
            texts.append(" ".join(prose(20) + own + prose(20)))
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = passages.repeated_passages(documents(spark, [texts[i] for i in order])).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    assert all(variant[order[r.doc_id]] == variant[order[r.other_id]] for r in rows)


def test_documents_tied_by_changed_copies_are_one_class(spark):
    """Made-up text: the first document shares one passage with each of the others, which share another one too."""
    rng = random.Random(8)
    prose = lambda n: [f"w{rng.randrange(50_000)}" for _ in range(n)]
    first, second, third = prose(70), prose(70), prose(70)
    other = third[:35] + ["new"] + third[36:]
    texts = [" ".join(p) for p in (
        first + prose(30) + second, first + prose(40) + third, second + prose(20) + other, prose(200),
    )]
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    assert {(r.doc_id, r.other_id) for r in rows} == {(0, 1), (1, 0), (0, 2), (2, 0), (1, 2), (2, 1)}
    assert len({(r.class_id, r.class_start) for r in rows}) == 3


def test_a_copy_that_differs_from_the_first_partner_is_compared_with_others(spark):
    """Made-up text: each document changes one more word of the one before, so only neighbours in the chain are alike."""
    rng = random.Random(6)
    prose = lambda n: [f"w{rng.randrange(50_000)}" for _ in range(n)]
    passage, texts = prose(50), []
    for place in (None, 3, 46, 25):
        if place is not None:
            passage = passage[:place] + [f"new{place}"] + passage[place + 1 :]
        texts.append(" ".join(prose(60) + passage + prose(60)))
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    sets = [set(passages.shingles(t, passages.SHINGLE_WORDS).tolist()) for t in texts]
    linked = {i for i in range(4) for j in range(4) if i != j and len(sets[i] & sets[j]) >= 41}
    assert {r.doc_id for r in rows} == linked
    assert len({(r.class_id, r.class_start) for r in rows}) == 1
