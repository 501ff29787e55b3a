"""Chain decoders against all label sequences, and the jobs' result columns against plain readings."""

from __future__ import annotations

import hashlib
import itertools
import re
import zlib

import numpy as np

from tabprep.llm import jobs
from tabprep.llm.crf import ChainModel, Chains
from tabprep.sources.tables import read_table

from conftest import data_folder


def test_decoders_match_all_label_sequences():
    rng = np.random.default_rng(5)
    n_states, lengths = 3, [1, 5, 0, 2, 6]
    model = ChainModel(np.zeros((1, n_states)), rng.normal(size=n_states), 2 * rng.normal(size=(n_states, n_states)))
    emissions = 2 * rng.normal(size=(sum(lengths), n_states))
    marginals = model.marginals(emissions, Chains(lengths))
    start = 0
    for n in lengths:
        own = emissions[start : start + n]
        if n:
            paths = np.array(list(itertools.product(range(n_states), repeat=n)))
            scores = model.first[paths[:, 0]] + own[np.arange(n), paths].sum(axis=1)
            scores += model.moves[paths[:, :-1], paths[:, 1:]].sum(axis=1)
            chances = np.exp(scores - scores.max())
            chances /= chances.sum()
            expected = np.array([[chances[paths[:, t] == s].sum() for s in range(n_states)] for t in range(n)])
            np.testing.assert_allclose(marginals[start : start + n], expected, atol=1e-12)
            assert (model.best_path(own) == paths[scores.argmax()]).all()
        start += n


PATTERNS = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]+)"), 24),
}


def test_credentials_of_documents_match_the_patterns(spark):
    folder = data_folder("sf0.01")
    texts = {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").collect()}
    found = jobs.secrets_in_documents(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        spans = []
        for order, (kind, (pattern, least)) in enumerate(PATTERNS.items()):
            own = [m.span() for m in pattern.finditer(texts[r.doc_id]) if len(m.group(1)) >= least]
            assert r[f"n_{kind}"] == len(own)
            spans += [(a, order, f"{kind}:{a}:{b}") for a, b in own]
        joined = [text for _, _, text in sorted(spans)]
        assert r.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert set(joined) <= set(r.spans.split(",")) | {""}
    assert sum(r.n_assign + r.n_access + r.n_hex for r in found) > 0


def test_quality_is_judged_on_held_out_documents(spark):
    folder = data_folder("sf0.01")
    labels = {r.doc_id: r.quality for r in read_table(spark, folder, "labels").collect()}
    found = jobs.document_quality(spark, folder).collect()
    right = []
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
        if r.held_out and r.doc_id in labels:
            right.append(r.predicted == labels[r.doc_id])
    assert len(right) > 20 and np.mean(right) > 0.95
