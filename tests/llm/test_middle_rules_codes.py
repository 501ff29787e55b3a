"""Fill-in-the-middle texts, quality rules and vector codes against plain versions on small rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.llm import quality_rules as Q
from tabprep.llm import vector_codes as V
from tabprep.llm.fill_middle import LineIndex, move_middle_last, original_text

# Odd texts made up for the test.
TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "ends\n", "a\nb\nc", "é\nü\n日本\n語", "has <S> inside\nand more", "<P>",
    "x" * 1000 + "\n" + "y" * 255 + "\n" + "ü" * 700, "line\n" * 3000, "a<\n<b\nP>\n", "\r\n\x0b  kept\n",
]


def texts_table(spark, texts=TEXTS):
    rows = [(i, t, "clash", -1, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, output string, n long, digest string").repartition(3)


def cut_plainly(doc_id, text, seed):
    """Form, lengths and output of one text, read off the rules line by line."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("seed", [7, 8, 9])
def test_middle_moves_as_read_plainly_and_back(spark, seed):
    moved = move_middle_last(texts_table(spark), seed=seed)
    rows = moved.withColumn("back", original_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert tuple(r)[1:6] == cut_plainly(r.doc_id, TEXTS[r.doc_id], seed)
        assert r.back == (TEXTS[r.doc_id] or "")


def test_middle_of_repeated_null_and_no_rows(spark):
    odd = spark.createDataFrame([(None, "a\nb\n"), (5, "a\nb\n"), (5, "a\nb\n")], "doc_id long, text string")
    got = Counter(tuple(r) for r in move_middle_last(odd).collect())
    assert got == Counter((i, *cut_plainly(i, "a\nb\n", 7)) for i in (None, 5, 5))
    assert move_middle_last(odd.limit(0)).count() == 0
    assert {r.form for r in move_middle_last(odd, moved_percent=0).collect()} == {"plain"}
    with pytest.raises(ValueError):
        move_middle_last(odd, marks=("<P>", "P><", "<M>"))


def test_line_index_finds_every_line_end():
    data = np.frombuffer(("ab\n" * 400 + "é" * 300 + "\n" * 513).encode(), np.uint8)
    index, ends = LineIndex(data), np.flatnonzero(data == 10)
    assert (index.after_line(np.arange(1, len(ends) + 1)) == ends + 1).all()
    places = np.arange(len(data) + 1)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    assert (index.before(places)[:, 1] == points[places]).all()


RULE_TEXTS = [
    None, "", " \t ", "one two", "a b c d e a b c d e", "a b c d e f a b c d e", "x x x x x x x", "# $\n# $\n\n \n \n# $",
    "word joined\x1cagain é", "A.B 12\r\nA.B 12\r\nA.B 12", "a b c d", "long text with words " * 2000,
    "a b c d", "b c d e f",
]


def test_text_counts_match_a_plain_reading(spark):
    for r in Q.measure_texts(texts_table(spark, RULE_TEXTS)).collect():
        text = RULE_TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert (r.n_repeat_words, r.n_distinct_words) == (len(covered), len(set(words)))
    assert Q.measure_texts(texts_table(spark).limit(0)).count() == 0


def test_learnt_list_recovers_planted_rules():
    rng = np.random.default_rng(1)
    table = {"a": rng.random(3000), "b": rng.random(3000), "noise": rng.random(3000)}
    bad = (table["a"] > 0.9) | ((table["b"] < 0.1) & (table["a"] < 0.5))

    def rejected(bad):
        covers = [np.logical_and.reduce([c.holds(table) for c in rule]) for rule in Q.learn_rules(table, bad).rules]
        return np.logical_or.reduce([np.zeros(3000, bool), *covers])

    assert (rejected(bad) == bad).mean() > 0.99
    assert Q.learn_rules(table, np.zeros(3000, bool)).rules == ()
    # Labels that nothing explains teach nothing.
    assert rejected(rng.random(3000) < 0.2).mean() < 0.02


def test_rules_from_labels_reject_only_what_they_learnt(spark):
    # Made-up texts: every bad one is full of symbols.
    clean = "plain words of text number {} that go on for a while without any marks"
    texts = [clean.format(i) if i % 4 else clean.format(i).replace("o", "#") for i in range(400)]
    docs = texts_table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 2)] + [(None, 0), (1, None)], "doc_id long, quality int")
    rules = Q.fit_rules(docs, labels)
    kept = {r.doc_id for r in Q.measure_texts(docs).where(rules.keeps()).collect()}
    assert kept == {i for i in range(400) if i % 4}
    assert "symbol_share" in str(rules)
    assert Q.fit_rules(docs, labels.limit(0)).rules == ()
    assert Q.measure_texts(docs).where(Q.DecisionList(()).keeps()).count() == 400


def codes_plainly(vectors, parts, entries, rounds):
    x = np.floor(256 * np.array(vectors, np.float64)).astype(np.int64).reshape(len(vectors), parts, -1)
    books = x[:entries].copy()

    def distances():
        return ((x[:, None] - books[None]) ** 2).sum(axis=3)

    for _ in range(rounds):
        owner = distances().argmin(axis=1)
        books = np.array(
            [
                [x[owner[:, p] == e, p].sum(axis=0) // max((owner[:, p] == e).sum(), 1)
                 if (owner[:, p] == e).any() else books[e, p] for p in range(parts)]
                for e in range(len(books))
            ]
        )
    d = distances()
    return books.transpose(1, 0, 2), d.argmin(axis=1), d.min(axis=1).sum(axis=1)


@pytest.mark.parametrize("spread", [1.0, 0.02])
def test_codes_match_all_distances(spark, monkeypatch, spread):
    monkeypatch.setattr(V, "CHUNK_ROWS", 200)
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((700, 8)) * spread + rng.integers(0, 3, (700, 1))).astype(np.float32)
    vectors[300:400] = vectors[0]  # a group of copies
    rows = [(i, [float(v) for v in x], i % 3 or None, "clash", 1) for i, x in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string, n int")
    coded, books = V.compress_vectors(table.repartition(4), parts=4, entries=16)
    expected_books, codes, errors = codes_plainly(vectors, 4, 16, 2)
    assert (books == expected_books).all()
    got = V.with_label_errors(coded).collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in got} == {
        i: (bytes(codes[i].tolist()), int(errors[i])) for i in range(700)
    }
    for r in got:
        assert r.label_error == sum(int(errors[i]) for i in range(700) if (i % 3) == (r.vec_id % 3))


def test_codes_of_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [
        (1, [0.5, 0.5, 0.5], None), (1, [0.5, 0.5, 0.5], None), (2, None, 1), (3, [nan, 0.0, 0.0], 1), (4, [inf, 0.0, 0.0], 1),
        (5, [None, 0.0, 0.0], 1), (None, [0.1, 0.2], 1), (6, [], 2), (7, [1e30, -1e30, 0.0], 2),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    coded, books = V.compress_vectors(table, parts=2)
    assert books.shape == (2, 5, 2)
    assert Counter(r.vec_id for r in V.with_label_errors(coded).collect()) == Counter([1, 1, None, 6, 7])
    empty, books = V.compress_vectors(table.limit(0))
    assert V.with_label_errors(empty).count() == 0 and books.size == 0


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = V.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
