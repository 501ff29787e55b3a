"""Readable quality rules: statistics of every text, and a decision list learnt from labels.

The list is grown by sequential covering. Conditions are added to a rule while they
sharpen it on two thirds of the labelled texts, cut back on the last third, and the
texts a finished rule covers are set aside before the next one. The rules become one
ordered Spark expression over the statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.llm.batches import text_slices

WINDOW_WORDS = 5
TRAINING_DOCUMENTS = 6000
# Fewer words than this, or a larger share of them in repeated windows, fails a text outright.
LEAST_WORDS = 10
LARGEST_REPEAT_SHARE = 0.2

BLANKS = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
FOLLOWING_BYTES = bytes(range(0x80, 0xC0))  # of characters longer than one byte
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
SENTENCE_MARKS = b".,;:?!'\"()-"

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_capitals", "n_digits", "n_sentence_marks",
)


def _only(kept: bytes) -> bytes:
    """All other bytes, for ``bytes.translate`` to delete."""
    return bytes(b for b in range(256) if b not in kept)


_COUNTED = {
    "word_chars": BLANKS + FOLLOWING_BYTES,
    "n_symbols": _only(SYMBOLS),
    "n_capitals": _only(CAPITALS),
    "n_digits": _only(DIGITS),
    "n_sentence_marks": _only(SENTENCE_MARKS),
}


def _pair_numbers(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number per pair of numbers, equal only for equal pairs."""
    if not len(left):
        return left
    return np.unique(left * (right.max() + 1) + right, return_inverse=True)[1]


def repeated_words(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which words lie in a window of five that occurs twice or more in the same text.

    ``words`` holds a number per word and ``texts`` the text it stands in, in order.
    """
    covered = np.zeros(len(words), bool)
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return covered
    twos = _pair_numbers(words[:-1], words[1:])
    fours = _pair_numbers(twos[:-2], twos[2:])
    windows = _pair_numbers(_pair_numbers(fours[:n], words[WINDOW_WORDS - 1 :]), texts[:n])
    inside = np.flatnonzero(texts[:n] == texts[WINDOW_WORDS - 1 :])
    windows = windows[inside]
    starts = inside[np.bincount(windows)[windows] > 1] if len(windows) else inside
    for shift in range(WINDOW_WORDS):
        covered[starts + shift] = True
    return covered


def text_counts(texts: Sequence[str]) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of every text."""
    found = {name: np.zeros(len(texts), np.int64) for name in COUNTS}
    numbers: dict[bytes, int] = {}
    words: list[int] = []
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass")
        own = data.split()  # bytes split at exactly the six blanks
        words.extend([numbers.setdefault(w, len(numbers)) for w in own])
        found["n_words"][i] = len(own)
        for name, others in _COUNTED.items():
            found[name][i] = len(data.translate(None, others))
        lines = [line for line in data.split(b"\n") if line.strip()]
        found["n_lines"][i] = len(lines)
        found["n_dup_lines"][i] = len(lines) - len(set(lines))
    word_ids = np.array(words, np.int64)
    owner = np.repeat(np.arange(len(texts)), found["n_words"])
    found["n_repeat_words"] = np.bincount(owner[repeated_words(word_ids, owner)], minlength=len(texts))
    distinct = np.unique(owner * (len(numbers) + 1) + word_ids) // (len(numbers) + 1)
    found["n_distinct_words"] = np.bincount(distinct, minlength=len(texts))
    return found


def measure_texts(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every whole text.

    Words are runs of characters other than the six ASCII blanks; lines end at line
    feeds and count if they hold a word. A null text counts as empty; repeated rows
    are measured each; other columns are ignored.
    """

    def measure(batches):
        for batch, texts in text_slices(batches):
            counts = text_counts(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(counts[c], pa.int64()) for c in COUNTS]], ["doc_id", *COUNTS]
            )

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(measure, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def measures() -> dict[str, Column]:
    """What the learnt rules may look at: shares and means computed from the counts."""
    words, chars, lines = (F.greatest(c, F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    return {
        "n_words": F.col("n_words").cast("double"),
        "chars_per_word": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / chars,
        "capital_share": F.col("n_capitals") / chars,
        "digit_share": F.col("n_digits") / chars,
        "sentence_marks_per_word": F.col("n_sentence_marks") / words,
        "distinct_word_share": F.col("n_distinct_words") / words,
        "repeat_word_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / lines,
        "words_per_line": F.col("n_words") / lines,
    }


def passes_base() -> Column:
    """Whether a text is long enough and does not repeat itself too much."""
    percent = round(100 * LARGEST_REPEAT_SHARE)
    return (F.col("n_words") >= LEAST_WORDS) & (100 * F.col("n_repeat_words") <= percent * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.measure]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class DecisionList:
    """Conjunctions tried in order; a text that one covers is rejected, the others are kept."""

    rules: tuple[tuple[Condition, ...], ...]

    def keeps(self) -> Column:
        """The list as one conditional expression over the counts' columns."""
        known = measures()
        decided = F
        for rule in self.rules:
            tests = [known[c.measure] > c.threshold if c.above else known[c.measure] <= c.threshold for c in rule]
            decided = decided.when(reduce(and_, tests), F.lit(False))
        return decided.otherwise(F.lit(True)) if self.rules else F.lit(True)

    def __str__(self) -> str:
        lines = [f"reject if {' and '.join(map(str, rule))}" for rule in self.rules]
        return "\n".join([*lines, "keep all others"])


def _covered(rule: Sequence[Condition], table: dict[str, np.ndarray], n: int) -> np.ndarray:
    return reduce(and_, (c.holds(table) for c in rule), np.ones(n, bool))


def _sharper(table: dict[str, np.ndarray], bad: np.ndarray, inside: np.ndarray) -> tuple[float, Condition | None]:
    """The condition with the largest information gain on the texts a rule still covers."""
    p0, n0 = (bad & inside).sum(), (~bad & inside).sum()
    before = np.log2(p0 / (p0 + n0))
    best: tuple[float, Condition | None] = (1e-9, None)
    for name, values in table.items():
        order = np.argsort(values[inside], kind="stable")
        v, b = values[inside][order], bad[inside][order]
        p, n = np.cumsum(b), np.cumsum(~b)
        edges = np.flatnonzero(v[1:] > v[:-1])  # between different values only
        for above in (False, True):
            covered_p, covered_n = (p0 - p[edges], n0 - n[edges]) if above else (p[edges], n[edges])
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = covered_p * (np.log2(covered_p / (covered_p + covered_n)) - before)
            gain = np.nan_to_num(gain, nan=-np.inf)
            if len(gain) and gain.max() > best[0]:
                e = edges[gain.argmax()]
                middle = (v[e] + v[e + 1]) / 2
                best = float(gain.max()), Condition(name, above, float(middle if middle < v[e + 1] else v[e]))
    return best


def learn_rules(
    table: dict[str, np.ndarray], bad: np.ndarray, least_precision: float = 0.9, least_covered: int = 3
) -> DecisionList:
    """A decision list that rejects the ``bad`` rows of ``table``.

    Every third row prunes, the others grow. A rule is kept only if at least
    ``least_precision`` of the rows it covers are bad, in each of the two sets that it
    covers any row of, and it covers ``least_covered`` bad rows in all; the first rule
    that fails ends the list.
    """
    prunes = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    rules: list[tuple[Condition, ...]] = []
    while (bad & left & ~prunes).any():
        rule: list[Condition] = []
        inside = left & ~prunes
        while (~bad & inside).any():
            _, condition = _sharper(table, bad, inside)
            if condition is None:
                break
            rule.append(condition)
            inside &= condition.holds(table)

        def worth(length: int) -> float:
            covered = _covered(rule[:length], table, len(bad)) & left & prunes
            hits, misses = (bad & covered).sum(), (~bad & covered).sum()
            return (hits - misses) / max(hits + misses, 1)

        # The shortest of the best: max keeps the first of equals.
        rule = rule[: max(range(1, len(rule) + 1), key=worth, default=0)]
        covered = _covered(rule, table, len(bad)) & left
        precise = all(
            (bad & covered & part).sum() >= least_precision * (covered & part).sum() for part in (prunes, ~prunes)
        )
        if not rule or not precise or (bad & covered).sum() < least_covered:
            break
        rules.append(tuple(rule))
        left &= ~covered
    return DecisionList(tuple(rules))


def fit_rules(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = TRAINING_DOCUMENTS,
) -> DecisionList:
    """Learn rules from at most ``max_documents`` labelled documents that pass the base rules.

    ``labels`` (doc_id and ``label``, 1 good and 0 bad) may hold any number of rows;
    those with the smallest hashes of their ids are used. Rows with a null id or label
    are ignored; without any usable label the list is empty and keeps every text. Only
    the chosen documents' measures reach the driver.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .select(F.col("doc_id").cast("long").alias("doc_id"), (F.col(label) <= 0).alias("bad"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    known = measures()
    rows = (
        measure_texts(documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"))
        .where(passes_base())
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "bad", *[c.alias(name) for name, c in known.items()])
        .collect()
    )
    if not rows:
        return DecisionList(())
    # An order that does not depend on when tasks ended, nor on the ids.
    order = np.random.default_rng(0).permutation(len(rows))
    rows = sorted(rows)
    rows = [rows[i] for i in order]
    return learn_rules(
        {name: np.array([r[name] for r in rows]) for name in known}, np.array([r.bad for r in rows])
    )
