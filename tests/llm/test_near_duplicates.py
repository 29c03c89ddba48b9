import re

from envpanel.llm import components, near_duplicates, queries
from tests.llm.rows import DOCS, ODD_TEXTS, documents


def reachable(nodes, links):
    """Smallest node that each node reaches, by following links."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def brute_force(texts, size):
    """Set size and component of each text, comparing every pair that shares a shingle."""
    sets, places = {}, {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(size, len(words))
        sets[i] = {tuple(words[j : j + n]) for j in range(len(words) - n + 1)} if words else set()
        for s in sets[i]:
            places.setdefault(s, []).append(i)
    pairs = {(a, b) for found in places.values() for a in found for b in found if a < b}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    component = reachable(sets, links)
    return {i: (len(sets[i]), component[i]) for i in sets}


def test_components_follow_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 300)] + [(299, 35), (7, 7), (60, 61), (61, 60)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = reachable({n for link in links for n in link}, links)
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_pair_of_a_bucket_is_settled(spark):
    members = spark.createDataFrame([(k, n) for k in range(2) for n in range(k, 20, k + 1)], "key long, node long")
    sketches = spark.createDataFrame([(n, [1 << n % 6]) for n in range(20)], "node long, sketch array<long>")
    comparison = components.Comparison(
        sketches, 1, 1, 6, lambda pairs: pairs.selectExpr("a", "b", "abs(b - a) = 6 as linked", "double(abs(b - a)) as distance")
    )
    found = components.components_in_buckets(members, lambda nodes: comparison).collect()
    assert {r.node: r.component for r in found} == {n: n % 6 for n in range(20)}


def test_odd_texts(spark):
    near = "one two three four five six seven eight nine ten eleven twelve thirteen"
    texts = [*ODD_TEXTS, near, near.upper() + " FOURTEEN", near + " x y z w", "a", " A ", "b  c", "b c", "é É", None]
    rows = near_duplicates.near_duplicate_components(documents(spark, texts), size=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(dict(enumerate(texts)), 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows) and len(rows) == len(texts)
    assert near_duplicates.near_duplicate_components(spark.createDataFrame([], DOCS)).count() == 0


def test_documents_match_brute_force(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()}
    rows = queries.document_near_duplicates(spark, small).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts, 2)
