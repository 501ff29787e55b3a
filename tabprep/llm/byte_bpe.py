"""Byte-level BPE by backtracking over longest matches.

An encoding is the one that merging in rank order gives exactly when every two
neighbouring tokens are what merging gives for their joined bytes. So the
encoder walks through the bytes taking the longest vocabulary entry that is
compatible with the token before it, and steps back when none is. Positions
that failed are never tried again, which keeps the walk linear in the length.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.batches import text_slices
from tabprep.llm.pieces import Pieces
from tabprep.llm.tokenizer_files import load_ranks, read_bytes

# How byte-level BPE of the 50,257-token vocabulary splits text before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

COMPATIBLE_REMEMBERED = 500_000


class ByteBpe:
    """Encodes and decodes with the ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(split_pattern)
        # The automaton works on strings: each byte stands as the Latin-1 character of its value.
        self.matches = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.matches.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self.matches.make_automaton()
        self.size = {rank: len(token) for token, rank in ranks.items()}
        # The longest other entry that each entry starts with.
        self.shorter = {
            rank: next(ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks)
            for token, rank in ranks.items()
            if len(token) > 1
        }
        self.compatible: dict[tuple[int, int], bool] = {}
        self.edge_parts: dict[int, tuple] = {}

    def merge(self, data: bytes, keep: int = 1) -> list[bytes]:
        """Merge neighbours in rank order until ``keep`` parts or no merge is left; for short inputs."""
        parts = [data[i : i + 1] for i in range(len(data))]
        none = len(self.ranks)
        while len(parts) > keep:
            ranks = [self.ranks.get(a + b, none) for a, b in pairwise(parts)]
            best = min(ranks)
            if best == none:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edges(self, token: int) -> tuple[list[tuple[bytes, int, int]], list[tuple[bytes, int, int]]]:
        """The parts that stand at the token's right and at its left edge while it is merged.

        Each part comes with the ranks at which it appears and at which it is
        merged into the next larger one.
        """
        known = self.edge_parts.get(token)
        if known is None:
            known = ([], [])
            for side, parts in enumerate(known):
                data, until = self.bytes_of[token], len(self.ranks)
                while True:
                    rank = self.ranks[data]
                    born = rank if len(data) > 1 else -1
                    parts.append((data, born, until))
                    if len(data) == 1:
                        break
                    data, until = self.merge(data, keep=2)[1 - side], rank
            self.edge_parts[token] = known
        return known

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' joined bytes gives these two tokens.

        It does unless some part at the end of the left one and some part at the
        start of the right one stand side by side and join before either is
        merged further into its own token. Of equal merges the leftmost goes first.
        """
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= COMPATIBLE_REMEMBERED:
                self.compatible.clear()
            known = True
            rank_of = self.ranks.get
            starts = self.edges(right)[1]
            for end, end_born, end_until in self.edges(left)[0]:
                for start, start_born, start_until in starts:
                    rank = rank_of(end + start)
                    if rank is not None:
                        when = max(rank, end_born, start_born)
                        if when < end_until and when <= start_until:
                            known = False
            self.compatible[left, right] = known
        return known

    def encode_piece(self, data: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        # The longest vocabulary entry that starts at each byte: matches come by
        # ascending end, so the last one found for a start is the longest.
        longest = [0] * len(data)
        for end, (back, rank) in self.matches.iter(data.decode("latin-1")):
            longest[end - back] = rank
        failed = bytearray(len(data) + 1)
        ids: list[int] = []
        at, token = 0, longest[0]
        while True:
            end = at + self.size[token]
            if not failed[end] and (not ids or self.fits(ids[-1], token)):
                ids.append(token)
                if end == len(data):
                    return ids
                at, token = end, longest[end]
            elif token in self.shorter:
                token = self.shorter[token]
            else:
                # Nothing fits here: go back and shorten the token before.
                failed[at] = 1
                token = ids.pop()
                at -= self.size[token]

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``; strings of special tokens are ordinary text."""
        return [i for piece in self.split.findall(text) for i in self.encode_piece(piece.encode("utf-8"))]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def encode_documents(
    documents: DataFrame,
    ranks: str,
    doc_id: str = "doc_id",
    text: str = "text",
    split_pattern: str = SPLIT_PATTERN,
    position: str | None = None,
) -> DataFrame:
    """``doc_id`` and the token ``ids`` (array<int>) of every whole text.

    ``ranks`` is the path of a rank file. A null text is empty and has no ids; a
    null id stays null; repeated rows are encoded each. ``position`` names a
    column of whole numbers that is returned too; other columns are ignored.
    """
    content = read_bytes(ranks)

    def encode(batches):
        # Python workers outlive their tasks, so what is remembered of the texts
        # belongs to the task and goes with it.
        bpe = ByteBpe(load_ranks(content), split_pattern)
        pieces = Pieces(lambda piece: np.array(bpe.encode(piece), "<i4").tobytes())
        for batch, texts in text_slices(batches):
            ids = [b"".join(pieces.values(t)) for t in texts]
            edges = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
            flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.ListArray.from_arrays(pa.array(edges), flat)],
                [*kept, "ids"],
            )

    places = [F.col(position).cast("long").alias("position")] if position else []
    kept = ["doc_id", *(["position"] if position else [])]
    rows = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"), *places, F.col(text).cast("string").alias("text")
    )
    return rows.mapInArrow(encode, ", ".join([*(f"{n} long" for n in kept), "ids array<int>"]))


def round_trip_digests(encoded: DataFrame, ranks: str) -> DataFrame:
    """Decode ``ids`` and return, per document, their number and SHA-256 and that of the decoded bytes."""
    content = read_bytes(ranks)

    def digest(batches):
        bytes_of = {rank: token for token, rank in load_ranks(content).items()}.__getitem__
        for batch in batches:
            column = batch.column("ids")
            flat = column.values.to_numpy().astype("<i4", copy=False)
            edges = column.offsets.to_numpy().tolist()
            ids_hex, text_hex = [], []
            for a, b in zip(edges, edges[1:]):
                ids_hex.append(hashlib.sha256(flat[a:b]).hexdigest())
                text_hex.append(hashlib.sha256(b"".join(map(bytes_of, flat[a:b].tolist()))).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(edges).astype(np.int64)),
                    pa.array(ids_hex, pa.string()),
                    pa.array(text_hex, pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return encoded.select("doc_id", "ids").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
