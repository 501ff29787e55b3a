"""Document quality from a conditional random field over lines."""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.batches import text_slices
from tabprep.llm.crf import ChainModel, Chains, fit_chain

# Kinds of characters counted per line.
LOWER, UPPER, DIGIT, BLANK, STOP, MARK = range(6)
N_KINDS = 6
SENTENCE_MARKS = ".,;:?!'\"()-"
LINE_MEASURES = N_KINDS + 8
FEATURES = 3 * LINE_MEASURES + 1

TRAINING_DOCUMENTS = 3000


def _kinds() -> np.ndarray:
    """The kind of every character up to U+FFFF; others count as marks."""
    kinds = np.full(0x10000, MARK, np.uint8)
    for code in range(0x10000):
        c = chr(code)
        if c.isupper():
            kinds[code] = UPPER
        elif c.isalpha():
            kinds[code] = LOWER
        elif c.isdigit():
            kinds[code] = DIGIT
        elif c.isspace():
            kinds[code] = BLANK
    kinds[[ord(c) for c in SENTENCE_MARKS]] = STOP
    return kinds


_KINDS: list[np.ndarray] = []


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of the texts, the lines per text and the lines' lengths.

    A line is described by its own measures and those of the lines before and
    after it in the same text: shares of letters, capitals, digits, blanks,
    sentence marks and other marks, its length, its words' mean length, how many
    of its words are distinct and how many repeat the word before.
    """
    if not _KINDS:
        _KINDS.append(_kinds())
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _KINDS[0][np.minimum(codes, 0xFFFF)]
    ends = np.flatnonzero(codes == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    sizes = ends - starts
    counts = np.stack(
        [np.add.reduceat((kinds == k).astype(np.int32), starts) for k in range(N_KINDS)], axis=1
    ).astype(np.float64)
    counts[:, BLANK] -= 1  # the line's own end
    words = np.empty(len(starts))
    distinct = np.empty(len(starts))
    doubled = np.empty(len(starts))
    for i, line in enumerate(joined.split("\n")[:-1]):
        pieces = line.split()
        words[i] = len(pieces)
        distinct[i] = len(set(pieces))
        doubled[i] = sum(map(eq, pieces, pieces[1:]))
    shares = counts / np.maximum(sizes, 1)[:, None]
    fresh = distinct / np.maximum(words, 1)
    own = np.column_stack(
        [
            shares,
            np.log1p(sizes) / 5,
            np.minimum(counts.sum(axis=1) / np.maximum(words, 1), 20) / 10,
            fresh,
            np.maximum(0.35 - fresh, 0) * 3 * (words > 0),
            doubled / np.maximum(words, 1),
            shares[:, UPPER] > 0.5,
            shares[:, MARK] > 0.04,
            sizes == 0,
        ]
    )
    lengths = np.array([t.count("\n") + 1 for t in texts], np.int64)
    first = np.cumsum(lengths) - lengths
    before = np.vstack([np.zeros(own.shape[1]), own[:-1]])
    after = np.vstack([own[1:], np.zeros(own.shape[1])])
    before[first] = 0
    after[first + lengths - 1] = 0
    return np.column_stack([own, before, after, np.ones(len(own))]), lengths, sizes


@dataclass
class QualityModel:
    """Probability that a document is good: its lines' marginals, weighted by line length."""

    chain: ChainModel

    def scores(self, texts: list[str]) -> np.ndarray:
        features, lengths, sizes = line_features(texts)
        good = self.chain.marginals(features @ self.chain.weights, Chains(lengths))[:, 1]
        first = np.cumsum(lengths) - lengths
        weights = sizes + 1.0
        return np.add.reduceat(good * weights, first) / np.add.reduceat(weights, first)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = TRAINING_DOCUMENTS,
    label: str = "quality",
) -> QualityModel:
    """Fit the lines' chain on at most ``max_documents`` labelled documents.

    ``labels`` (doc_id and ``label``, 1 good and 0 bad) may hold any number of
    rows; those with the smallest hashes of their ids are used. A document's
    lines all carry its label. Rows with a null id or label are ignored. Only
    line measures reach the driver, at most those of ``max_documents`` texts.
    Without any labelled document every text scores 0.5.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )

    def measure(batches):
        for batch, texts in text_slices(batches):
            features, lengths, _ = line_features(texts)
            edges = np.cumsum(lengths)[:-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([f.astype("<f4").tobytes() for f in np.split(features, edges)])],
                ["label", "lines"],
            )

    rows = (
        documents.select("doc_id", F.col("text").cast("string").alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .select("label", "text")
        .mapInArrow(measure, "label int, lines binary")
        .collect()
    )
    if not rows:
        return QualityModel(ChainModel(np.zeros((FEATURES, 2)), np.zeros(2), np.zeros((2, 2))))
    rows.sort()  # the same fit whatever order the tasks ended in
    lines = [np.frombuffer(r.lines, "<f4").reshape(-1, FEATURES) for r in rows]
    lengths = np.array([len(x) for x in lines])
    states = np.repeat([int(r.label > 0) for r in rows], lengths)
    return QualityModel(fit_chain(np.concatenate(lines).astype(np.float64), states, lengths, 2))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and the ``score`` (0 to 1, higher is better) of every whole text.

    A null text counts as empty and is scored as one empty line; repeated rows
    are scored each; columns other than doc_id and text are ignored.
    """

    def score(batches):
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(texts))], ["doc_id", "score"]
            )

    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    return rows.mapInArrow(score, "doc_id long, score double")


def keep_good(documents: DataFrame, model: QualityModel, threshold: float) -> DataFrame:
    """The rows, all columns unchanged, whose text scores at least ``threshold``."""
    schema = documents.schema

    def keep(batches):
        for batch, texts in text_slices(batches):
            yield batch.filter(pa.array(model.scores(texts) >= threshold))

    return documents.mapInArrow(keep, schema)
