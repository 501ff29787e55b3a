"""Similar texts and vectors against comparisons of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from tabprep.llm import near_vectors, similar_texts, top_scores
from tabprep.llm.components import components


def reachable(ids, links):
    """The smallest id reachable from each id."""
    lowest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.id: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(2, 61)}, 101: 100}


def test_similar_documents(spark, monkeypatch):
    rnd = random.Random(11)
    words = [f"w{i}" for i in range(400)]

    def text(n):
        return [rnd.choice(words) for _ in range(n)]

    shared = " ".join(text(12))
    texts = {0: None, 1: "", 2: "!!", 3: "Two words", 4: "two, WORDS", 5: "word " * 4000, 6: "word " * 9}
    for base in range(10, 40, 10):  # near copies: a few words changed
        words_of = text(150)
        for i in range(10):
            copy = list(words_of)
            for _ in range(rnd.randint(0, 5)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts[base + i] = " ".join(copy)
    for i in range(50, 120):
        texts[i] = " ".join(text(rnd.randint(5, 80))) + " " + shared
    texts.update({200 + i: texts[10] for i in range(40)})
    rows = [(i, t, 0) for i, t in texts.items()] + [(None, "no id", 0), (3, "Two words", 0)]
    # Small buckets, so that splitting and blocks take part.
    monkeypatch.setattr(similar_texts, "SMALL_BUCKET", 4)
    monkeypatch.setattr(similar_texts, "BLOCK_ROWS", 6)
    monkeypatch.setattr(similar_texts, "EXACT_ROWS", 5)
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_links int")
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_texts.similar_documents(docs).collect()}

    grams = {}
    for i, t in texts.items():
        w = re.findall(r"\w+", (t or "").lower())
        grams[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [
        (a, b) for a in grams for b in grams
        if a < b and grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])
    ]
    lowest = reachable(grams, links)
    assert got == {i: (lowest[i], sum(i in pair for pair in links)) for i in grams}
    assert similar_texts.similar_documents(docs.limit(0)).count() == 0


def test_runs_reach_the_recall_for_contained_texts():
    # Pairs that share one choice on average at each of three levels.
    rnd = np.random.default_rng(4)
    runs, pairs = similar_texts.runs_needed(0.99, 3), 100_000
    met = np.zeros(pairs, bool)
    for _ in range(runs):
        paths = np.ones(pairs, np.int64)
        for _ in range(3):
            paths = rnd.poisson(paths)
        met |= paths > 0
    assert met.mean() >= 0.99


def made_vectors():
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((300, 16))
    for i in range(100, 180):  # near copies of one vector, more than fit a block
        vectors[i] = vectors[100] + rng.standard_normal(16) * 0.1
    rows = [(i, v.tolist(), int(i % 2) if i % 29 else None) for i, v in enumerate(vectors)]
    odd = [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, [None] * 16, 1), (404, [], 1)]
    return vectors, rows, odd + [(None, vectors[0].tolist(), 1), rows[7]]


def test_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 16)
    vectors, rows, odd = made_vectors()
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicates(df).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    links = [
        (a, b) for a in range(300) for b in range(a + 1, 300)
        if near[a, b] and rows[a][2] is not None and rows[a][2] == rows[b][2]
    ]
    assert len(links) > 100
    lowest = reachable(range(300), links)
    for i in range(300):
        assert got[i] == (sum(i in pair for pair in links), lowest[i], lowest[i] == i)
    assert all(got[i] == (0, i, True) for i in range(400, 405)) and got[None] == (0, None, True)
    assert near_vectors.near_duplicates(df.limit(0)).count() == 0


def test_top_scores(spark):
    vectors, rows, odd = made_vectors()
    df = spark.createDataFrame(rows + odd[:-1], "vec_id long, embedding array<double>, label int")
    got = top_scores.top_scores(df, "vec_id % 10 = 0", k=5, block_rows=64).collect()
    whole = np.floor(256 * vectors)
    expected = set()
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        scores[q] = -np.inf
        for rank, i in enumerate(np.lexsort((np.arange(300), -scores))[:5], 1):
            expected.add((q, rank, int(i), int(scores[i])))
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert top_scores.top_scores(df.limit(0), "true").count() == 0


def test_components_with_a_crowded_node(spark):
    star = [(0, i) for i in range(1, 4000)] + [(10_000 + i, 10_001 + i) for i in range(50)] + [(7, 5000), (5000, 5000)]
    links = spark.createDataFrame([(b, a) if a % 3 else (a, b) for a, b in star], "a long, b long")
    found = {r.id: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in [*range(1, 4000), 5000]} | {i: 10_000 for i in range(10_001, 10_051)}
    assert components(links.limit(0)).count() == 0
