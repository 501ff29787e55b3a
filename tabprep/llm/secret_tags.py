"""Credentials in texts: fixed patterns, and words tagged by a conditional random field.

Words are tagged as outside, beginning or continuing a secret from their shape,
the words around them and the text they stand in. The field learns from
ordinary texts of the corpus into which made-up credentials are put.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.batches import text_slices
from tabprep.llm.crf import ChainModel, fit_chain

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGNED_LENGTH = 6
KINDS = ("assign", "access", "hex", "tagged")

TRAINING_DOCUMENTS = 1500
WINDOW_WORDS = 48

OUTSIDE, BEGIN, INSIDE = range(3)
WORD = re.compile(r"\S+")
VALUE = re.compile(r"[A-Za-z0-9+/_.=-]+")
KEYWORD = re.compile(r"passw|secret|token|api_?-?key|credential|bearer|private", re.IGNORECASE)
SWITCH = re.compile(r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])")
N_SHAPE = 14
ROLES = (-2, -1, 0, 1)  # a word's shape speaks for itself and for the words around it
N_FILE = 3
REMEMBERED = 200_000


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the secret itself) of every pattern match, in order."""
    spans = []
    if ":" in text or "=" in text:
        for m in ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= ASSIGNED_LENGTH:
                spans.append((m.start(), 0, m.end(), m.start(2)))
    spans += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(spans)


def shape(word: str) -> tuple[int, ...]:
    """What a word looks like, as 0/1 measures."""
    value = max(VALUE.findall(word), key=len, default="")
    n = len(value)
    digits = sum(c in "0123456789" for c in value) if n else 0
    letters = sum(c.isalpha() for c in value)
    switches = len(SWITCH.findall(value)) if n >= 8 else 0
    return (
        n >= 8,
        n >= 16,
        n >= 28,
        digits > 0 and letters > 0,
        switches >= 3,
        switches * 4 >= n > 0,
        n > 0 and digits == n,
        n > 0 and letters == n,
        "." in value[1:-1],
        "@" in word or "//" in word or "/" in value,
        "-" in value[1:-1] or "_" in value[1:-1],
        word[-1] in ":=" or "=" in word[1:-1] or ":" in word[1:-1],
        bool(KEYWORD.search(word)),
        n >= 8 and digits > 0 and value.upper() == value and letters > 0,
    )


class _Shapes(dict):
    """Words by the number of their shape; equal shapes share a number."""

    def __init__(self):
        super().__init__()
        self.numbers: dict[tuple, int] = {}

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        number = self.numbers.setdefault(shape(word), len(self.numbers))
        if len(word) <= 64:
            self[word] = number
        return number

    def table(self) -> np.ndarray:
        return np.array(list(self.numbers), np.float64).reshape(-1, N_SHAPE)


def _file_features(shapes: np.ndarray) -> np.ndarray:
    """What a text is like as a whole: shares of words that assign, and that mix digits and letters."""
    return np.array([1.0, shapes[:, 11].mean(), shapes[:, 3].mean()])


def _features(shapes: np.ndarray) -> np.ndarray:
    """The chain's features of every word of one text."""
    padded = np.pad(shapes, ((2, 1), (0, 0)))
    n = len(shapes)
    around = [padded[2 + r : 2 + r + n] for r in ROLES]
    return np.hstack([*around, np.tile(_file_features(shapes), (n, 1))])


def _made_up(rnd: random.Random) -> tuple[list[str], list[int]]:
    """Words holding an invented credential or a harmless look-alike, and their tags."""

    def draw(letters: str, n: int) -> str:
        return "".join(rnd.choice(letters) for _ in range(n))

    hexes, digits = "0123456789abcdef", "0123456789"
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    mixed = capitals + capitals.lower() + digits
    if rnd.random() < 0.5:
        harmless = rnd.choice(
            [
                f"{draw(digits, 16)}",
                f"+{draw(digits, 2)} ({draw(digits, 3)}) {draw(digits, 3)}-{draw(digits, 4)}",
                f"{draw(hexes[10:], 7)}.{draw(digits, 2)}@mail{draw(digits, 1)}.example.com",
                ".".join(draw("12", 1) + draw(digits, 1) for _ in range(4)),
                f"https://www.example.org/{draw(hexes[10:], 6)}/{draw(digits, 4)}?page=2",
                f"20{draw(digits, 2)}-0{draw('123456789', 1)}-1{draw(digits, 1)}T12:{draw(digits, 2)}",
                f"note: {draw(capitals.lower(), 22)}",
                f"version = {draw(digits, 1)}.{draw(digits, 2)}.{draw(digits, 1)}",
                f"{draw(capitals, 18)}!!",
                f"src/{draw(capitals.lower(), 8)}/{draw(capitals.lower(), 9)}_{draw(digits, 2)}.py",
            ]
        ).split(" ")
        return harmless, [OUTSIDE] * len(harmless)
    key = rnd.choice(["password", "secret", "token", "api_key", "API_KEY", "credential", "private_key"])
    value = rnd.choice(
        [draw(hexes, rnd.choice([32, 40, 64])), draw(mixed, rnd.randint(20, 48)), "AKIA" + draw(capitals + digits, 16)]
    )
    words, tags = rnd.choice(
        [
            ([key, "=", f'"{value}"'], [0, 0, BEGIN]),
            ([f"{key}:", value], [0, BEGIN]),
            (["Authorization:", "Bearer", value], [0, 0, BEGIN]),
            ([value], [BEGIN]),
            ([f"{key}:", *(draw(mixed, 8) for _ in range(3))], [0, BEGIN, INSIDE, INSIDE]),
        ]
    )
    return words, tags


def _training_window(text: str, seed: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Shapes and tags of a stretch of the text with an invented credential put in."""
    rnd = random.Random(seed)
    words = [m.group() for m in WORD.finditer(text)]
    start = rnd.randrange(max(1, len(words) - WINDOW_WORDS))
    words = words[start : start + WINDOW_WORDS]
    extra, extra_tags = _made_up(rnd)
    at = rnd.randint(0, len(words))
    tags = [OUTSIDE] * len(words)
    words[at:at], tags[at:at] = extra, extra_tags
    # Credentials the text holds itself are tagged by the patterns.
    joined, position = " ".join(words), 0
    spans = [(s, e) for _, _, e, s in pattern_spans(joined)]
    for i, w in enumerate(words):
        if tags[i] == OUTSIDE and any(s < position + len(w) and position < e for s, e in spans):
            tags[i] = BEGIN
        position += len(w) + 1
    return np.array([shape(w) for w in words], np.float64), np.array(tags)


def fit_tagger(documents: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> ChainModel:
    """Fit the field on a stretch of at most ``WINDOW_WORDS`` words from ``max_documents`` texts.

    Those with the smallest hashes of their ids are used. Only word shapes and
    tags reach the driver. An empty table gives a field that learnt from
    made-up credentials alone.
    """
    chosen = (
        documents.where("doc_id is not null")
        .select("doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
        .distinct()
    )

    def windows(batches):
        for batch, texts in text_slices(batches):
            made = [_training_window(t, i) for t, i in zip(texts, batch.column("doc_id").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([x.astype(np.uint8).tobytes() for x, _ in made], pa.binary()),
                    pa.array([y.astype(np.uint8).tobytes() for _, y in made], pa.binary()),
                ],
                ["shapes", "tags"],
            )

    rows = (
        documents.select("doc_id", F.col("text").cast("string").alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .mapInArrow(windows, "shapes binary, tags binary")
        .collect()
    )
    made = sorted((bytes(r.shapes), bytes(r.tags)) for r in rows) or [
        tuple(x.astype(np.uint8).tobytes() for x in _training_window("", seed)) for seed in range(500)
    ]
    shapes = [np.frombuffer(a, np.uint8).reshape(-1, N_SHAPE).astype(np.float64) for a, _ in made]
    tags = np.concatenate([np.frombuffer(b, np.uint8) for _, b in made]).astype(np.int64)
    return fit_chain(np.vstack([_features(s) for s in shapes]), tags, np.array([len(s) for s in shapes]), 3)


@dataclass
class Tagger:
    """Decodes the words of many texts; texts in which no word can be a secret are skipped exactly."""

    model: ChainModel

    def __post_init__(self):
        # Every task unpickles a tagger of its own, so this is let go with the task.
        self.shapes = _Shapes()
        moves, first = self.model.moves, self.model.first
        stay = moves[OUTSIDE, OUTSIDE]
        # The most that leaving "outside" for one word can gain through moves.
        self.move_gain = (
            max(moves[:, BEGIN].max(), moves[:, INSIDE].max(), first[1:].max() - first[0] + stay)
            - stay
            + max(0.0, moves[1:, OUTSIDE].max() - stay)
        )

    def tagged(self, texts: list[str]) -> dict[int, list[tuple[int, int]]]:
        """Spans of the words tagged as secrets, by the text's place in ``texts``."""
        words = [t.split() for t in texts]
        lengths = np.array([len(w) for w in words])
        numbers = np.fromiter(
            (n for w in words for n in map(self.shapes.__getitem__, w)), np.int64, int(lengths.sum())
        )
        if not len(numbers):
            return {}
        table = self.shapes.table()
        weights = self.model.weights
        # Room of two words before and one after each text keeps texts apart.
        text_of = np.repeat(np.arange(len(texts)), lengths)
        at = np.arange(len(numbers)) + 3 * text_of + 2
        scores = np.zeros((len(numbers) + 3 * len(texts), 3))
        emissions = np.zeros((len(numbers), 3))
        for i, role in enumerate(ROLES):
            scores[:] = 0
            scores[at] = (table @ weights[i * N_SHAPE : (i + 1) * N_SHAPE])[numbers]
            emissions += scores[at + role]
        full = np.flatnonzero(lengths)
        starts = (np.cumsum(lengths) - lengths)[full]
        of_file = np.zeros((len(texts), N_FILE))
        of_file[full, 0] = 1
        for i, column in ((1, 11), (2, 3)):
            of_file[full, i] = np.add.reduceat(table[numbers, column], starts) / lengths[full]
        emissions += (of_file @ weights[-N_FILE:])[text_of]
        gain = emissions[:, 1:].max(axis=1) - emissions[:, 0] + self.move_gain
        found = {}
        ends = np.cumsum(lengths)
        for k in np.unique(text_of[gain > 0]).tolist():
            inside = slice(ends[k] - lengths[k], ends[k])
            spans = self._decode(texts[k], emissions[inside], gain[inside])
            if spans:
                found[k] = spans
        return found

    def _decode(self, text: str, emissions: np.ndarray, gain: np.ndarray) -> list[tuple[int, int]]:
        # A word can only be part of a secret if some stretch around it gains in total.
        total = np.concatenate([[0.0], np.cumsum(gain)])
        lowest_before = np.minimum.accumulate(total[:-1])
        highest_after = np.maximum.accumulate(total[:0:-1])[::-1]
        possible = np.flatnonzero(highest_after - lowest_before > 0)
        runs = np.split(possible, np.flatnonzero(np.diff(possible) > 1) + 1)
        states = np.zeros(len(gain), np.int64)
        for run in runs:
            a, b = max(0, run[0] - 1), min(len(gain), run[-1] + 2)
            part = emissions[a:b].copy()
            part[: run[0] - a, 1:] = -1e9  # the words at the edges are outside
            part[run[-1] + 1 - a :, 1:] = -1e9
            states[a:b] = self.model.best_path(part)
        if not states.any():
            return []
        spans = []
        for state, m in zip(states.tolist(), WORD.finditer(text)):
            value = max(VALUE.finditer(m.group()), key=lambda v: len(v.group()), default=None)
            if state == OUTSIDE or value is None:
                continue
            start, end = m.start() + value.start(), m.start() + value.end()
            if state == INSIDE and spans:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((start, end))
        return spans


def uncovered(
    text: str, start: int, end: int, base: list[tuple[int, int, int, int]]
) -> list[tuple[int, int]]:
    """The parts of a tagged span that no pattern span covers.

    Within a word that a pattern matches, fewer than ``ASSIGNED_LENGTH``
    characters are no secret of their own, and what leads up to a keyword is
    part of a name.
    """
    touching = [(s, e, kind) for s, kind, e, _ in base if s < end and start < e]
    if not touching:
        return [(start, end)]
    parts, at = [], start
    for s, e, kind in [*touching, (end, end, None)]:
        pieces = [(m.start(), m.end()) for m in WORD.finditer(text, at, max(at, s))]
        if pieces and kind is not None and text[s - 1 : s].strip():
            a, b = pieces[-1]
            if KINDS[kind] == "assign" or (b - a < ASSIGNED_LENGTH):
                pieces.pop()
        if pieces and at > start and text[at : at + 1].strip():
            a, b = pieces[0]
            if b - a < ASSIGNED_LENGTH:
                pieces.pop(0)
        values = [
            (v.start(), v.end()) for a, b in pieces for v in VALUE.finditer(text, a, b)
        ]
        if values:
            parts.append((values[0][0], values[-1][1]))
        at = max(at, e)
    return parts


def _all_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int, int]]]:
    """Pattern spans of every text, and the parts of tagged ones that these do not cover."""
    found = [pattern_spans(t) for t in texts]
    for k, tagged in tagger.tagged(texts).items():
        base = found[k]
        new = [(a, 3, b, a) for s, e in tagged for a, b in uncovered(texts[k], s, e, base)]
        found[k] = sorted(base + new)
    return found


def find_secrets(documents: DataFrame, model: ChainModel) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of the secrets in every whole text.

    Spans are in code points with the end exclusive, ordered by start and then
    by kind: assign, access, hex (the patterns), tagged (found by the field
    alone). A null text is empty and has no spans; a null id stays null;
    repeated rows are scanned each; other columns are ignored.
    """
    tagger = Tagger(model)

    def scan(batches):
        for batch, texts in text_slices(batches):
            spans = [
                [{"kind": KINDS[k], "start": s, "end": e} for s, k, e, _ in found]
                for found in _all_spans(texts, tagger)
            ]
            kind = pa.list_(
                pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"]
            )

    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    return rows.mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    )


def redact(text: str, spans: list[tuple[int, int, int, int]], mask: str) -> str:
    """The text with every secret replaced by ``mask``; overlapping secrets are replaced together."""
    out, done = [], 0
    for start, end in sorted((s, e) for _, _, e, s in spans):
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_secrets(documents: DataFrame, model: ChainModel, mask: str = "[secret]") -> DataFrame:
    """The documents, all columns kept, with the secrets in ``text`` masked.

    ``n_chars``, where there is such a column, is set to the new length of the
    texts that changed. Null texts stay null.
    """
    tagger = Tagger(model)
    names = documents.columns

    def clean(batches):
        for batch, texts in text_slices(batches):
            found = _all_spans(texts, tagger)
            if any(found):
                before = batch.column("text").to_pylist()
                after = [redact(t, s, mask) if s else old for t, s, old in zip(texts, found, before)]
                columns = {n: batch.column(n) for n in names}
                columns["text"] = pa.array(after, batch.schema.field("text").type)
                if "n_chars" in columns:
                    sizes = [
                        len(t) if s else n for t, s, n in zip(after, found, columns["n_chars"].to_pylist())
                    ]
                    columns["n_chars"] = pa.array(sizes, batch.schema.field("n_chars").type)
                batch = pa.RecordBatch.from_arrays(list(columns.values()), names)
            yield batch

    return documents.mapInArrow(clean, documents.schema)
