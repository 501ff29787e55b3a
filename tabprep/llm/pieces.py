"""Work done once per distinct piece of text between blanks.

Byte-level tokenizers split text before merging, and such a split always falls
between a non-blank character and a blank followed by a non-blank one, and
around a line break that stands alone, and between a letter or digit and the
marks that end its word. Text cut at those places can therefore be encoded piece
by piece, and equal pieces give equal results. Special tokens must not contain
blanks or end in one of ``END_MARKS``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable

# Distinct pieces remembered per kind. Beyond half of them the older half is
# dropped, except for the pieces that are seen again meanwhile.
REMEMBERED = 800_000
# Longer pieces are rarely seen twice and are not kept.
LONGEST_KEPT = 64

# Marks that a tokenizer never joins to the letter or digit before them. The
# apostrophe is none: it starts endings such as 's.
END_MARKS = ".,;:!?#$%&*"

_BOUNDARY = re.compile(r"(?<=\S)(?= \S)")


class _UnevenBlanks(Exception):
    """A piece that is empty or has a blank at its edge."""


class _Memo(dict):
    """Measures by piece; those of end marks come from ``marks``, or from itself.

    It holds no reference to itself, so its memory is free as soon as it is let go.
    """

    def __init__(self, measure: Callable, prefix: str, strict: bool, marks: _Memo | None = None):
        super().__init__()
        self.measure, self.prefix, self.strict, self.marks = measure, prefix, strict, marks
        self.older: dict = {}

    def __missing__(self, piece: str):
        value = self.older.get(piece)
        if value is None:
            if self.strict and (not piece or piece[0].isspace() or piece[-1].isspace()):
                raise _UnevenBlanks
            word = piece.rstrip(END_MARKS)
            if word != piece and word and word[-1].isalnum():
                marks = self if self.marks is None else self.marks
                value = self[word] + marks[piece[len(word) :]]
            else:
                value = self.measure(self.prefix + piece)
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= REMEMBERED // 2:
                self.older = dict(self)
                self.clear()
            self[piece] = value
        return value


class Pieces:
    """``measure`` of the pieces of texts, computed once per distinct piece.

    Measures of joined pieces must be the sum (or joined bytes) of the pieces'.
    """

    def __init__(self, measure: Callable):
        self.head = _Memo(measure, "", True)
        self.tail = _Memo(measure, " ", True, self.head)
        self.whole = _Memo(measure, "", False, self.head)
        self.line_break = measure("\n")

    def values(self, text: str) -> list:
        """The measures of the text's pieces, in order."""
        if not text:
            return []
        out: list = []
        try:
            for line in text.split("\n"):
                head, *tail = line.split(" ")
                out.append(self.head[head])
                out.extend(map(self.tail.__getitem__, tail))
                out.append(self.line_break)
            out.pop()
            return out
        except _UnevenBlanks:
            return [self.whole[p] for p in _BOUNDARY.split(text)]

    def total(self, text: str) -> int:
        """The sum of the measures: the text's distinct pieces times how often each occurs."""
        if not text:
            return 0
        try:
            tails: list[str] = []
            lines = text.split("\n")
            total = (len(lines) - 1) * self.line_break
            for line in lines:
                head, *tail = line.split(" ")
                total += self.head[head]
                tails += tail
            return total + sum(self.tail[p] * n for p, n in Counter(tails).items())
        except _UnevenBlanks:
            return sum(self.whole[p] * n for p, n in Counter(_BOUNDARY.split(text)).items())
