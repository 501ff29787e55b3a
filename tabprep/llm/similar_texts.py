"""Documents with similar sets of word n-grams, found by a chosen-path join.

Every document follows random paths: at each level it goes on with the n-grams
of its own that a hash of the path so far selects, about 1 / threshold of them.
Similar documents choose shared n-grams and so meet at the end of a path;
unrelated ones part. Small buckets are compared at once, large ones are split
by another level. Runs with other hashes are repeated until a pair at the
threshold is missed with a chance below 1 - recall.

Documents that meet are compared by sketches to form rough groups, and inside
those every pair of distinct n-gram sets is compared exactly.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.batches import (
    PLACE,
    local_roots,
    meeting_places,
    sorted_groups,
    stored,
    text_slices,
)
from tabprep.llm.components import components

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.99
SPLITS = 2  # levels after the first, for buckets over SMALL_BUCKET
SMALL_BUCKET = 200
BLOCK_ROWS = 1000  # sketches compared with as many others at once
EXACT_ROWS = 250  # n-gram sets compared with as many others at once
BINS = 64
SURE = 0.2  # documents go on to the exact comparison from this far below the threshold

WORD = re.compile(r"\w+")
REMEMBERED = 200_000
U = np.uint64


class _Words(dict):
    """Hashes of words, kept between the batches of a task."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def shingles(
    texts: list[str], n: int = WORDS, hashes_of: _Words | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct n-grams of every text, ascending per text, and their number per text.

    Words are runs of letters, digits and underscores in lower case. A text with
    fewer than n words has one n-gram of all its words; one without words has none.
    """
    hashes_of = _Words() if hashes_of is None else hashes_of
    words = [WORD.findall(t.lower()) for t in texts]
    for w in words:
        if 0 < len(w) < n:
            w += [""] * (n - len(w))
    lengths = np.array([len(w) for w in words])
    hashes = np.fromiter(
        (h for w in words for h in map(hashes_of.__getitem__, w)), np.uint64, int(lengths.sum())
    )
    owners = np.repeat(np.arange(len(texts)), lengths)
    count = max(0, len(hashes) - n + 1)
    grams = np.zeros(count, np.uint64)
    for i in range(n):
        grams = grams * U(0x9E3779B97F4A7C15) + hashes[i : i + count]
    whole = owners[:count] == owners[n - 1 :] if count else np.zeros(0, bool)
    grams, owners = mix(grams[whole]), owners[:count][whole]
    order = np.lexsort((grams, owners))
    grams, owners = grams[order], owners[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
    return grams[fresh], np.bincount(owners[fresh], minlength=len(texts))


def set_names(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums over every text's n-grams; equal sets have equal names."""
    ends = np.cumsum(counts)
    names = []
    for salt in (1, 2):
        running = np.concatenate([[U(0)], np.cumsum(mix(grams + U(salt)), dtype=np.uint64)])
        names.append((running[ends] - running[ends - counts]).view(np.int64))
    return names[0], names[1]


def sketches(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A byte per bin and text: of the lowest n-gram hash in the bin, or 0 where there is none."""
    owners = np.repeat(np.arange(len(counts)), counts)
    bins = (grams >> U(58)).astype(np.int64)
    first = np.ones(len(grams), bool)
    first[1:] = (bins[1:] != bins[:-1]) | (owners[1:] != owners[:-1])
    out = np.zeros((len(counts), BINS), np.uint8)
    out[owners[first], bins[first]] = grams[first] % U(255) + U(1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated Jaccard similarity of every sketch of ``a`` with every one of ``b``."""
    same = np.zeros((len(a), len(b)), np.uint8)
    empty = np.zeros((len(a), len(b)), np.uint8)
    for i in range(BINS):
        x, y = a[:, i][:, None], b[:, i][None, :]
        same += (x == y) & (x > 0)
        empty += (x | y) == 0
    return same / np.maximum(BINS - empty.astype(np.float64), 1)


def runs_needed(recall: float, levels: int) -> int:
    """Runs until any pair at the threshold meets at the last level with this chance.

    Such a pair chooses one n-gram in common at each level on average, or more.
    It is just one where a text is contained in the other, and in sketch bins.
    """
    lost = 0.0
    for _ in range(levels):
        lost = math.exp(lost - 1)
    return math.ceil(math.log(1 - recall) / math.log(lost))


def _chosen(values: np.ndarray, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Which hashed n-grams their set of the given size goes on with."""
    limit = 2.0**64 / (threshold * np.maximum(sizes, 1))
    return values < np.minimum(limit, 2.0**64 - 2048).astype(np.uint64)


def _first_paths(texts_and_ids, threshold: float, runs: int):
    hashes_of = _Words()
    for batch, texts in texts_and_ids:
        grams, counts = shingles(texts, hashes_of=hashes_of)
        owners = np.repeat(np.arange(len(texts)), counts)
        paths, path_owners = [], []
        for run in range(runs):
            hashed = mix(grams ^ mix(np.array([run + 1], np.uint64)))
            keep = _chosen(hashed, counts[owners], threshold)
            paths.append(mix(hashed[keep] + U(run)))
            path_owners.append(owners[keep])
        path_owners = np.concatenate(path_owners)
        order = np.argsort(path_owners, kind="stable")
        edges = np.concatenate([[0], np.cumsum(np.bincount(path_owners, minlength=len(texts)))])
        names = set_names(grams, counts)
        marks = sketches(grams, counts)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(names[0]),
                pa.array(names[1]),
                pa.array(counts.astype(np.int32)),
                pa.array([m.tobytes() for m in marks], pa.binary()),
                pa.ListArray.from_arrays(
                    pa.array(edges.astype(np.int32)),
                    pa.array(np.concatenate(paths)[order].view(np.int64)),
                ),
            ],
            ["doc_id", "set_a", "set_b", "n_grams", "sketch", "paths"],
        )


def _split(crowded: DataFrame, threshold: float) -> DataFrame:
    """The documents of large buckets one level further along their paths.

    The n-grams of this level are the sketch's bins, of which similar documents
    share as large a part as of their n-grams.
    """

    def go_on(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            marks = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
            paths = batch.column("path").to_numpy().view(np.uint64)
            tokens = marks.astype(np.uint64) + (np.arange(BINS, dtype=np.uint64) << U(8))[None, :]
            hashed = mix(mix(tokens) ^ mix(paths + U(7))[:, None])
            filled = (marks > 0).sum(axis=1)
            keep = _chosen(hashed, filled[:, None], threshold) & (marks > 0)
            row, column = np.nonzero(keep)
            taken = batch.select(["doc_id", "sketch"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(mix(hashed[row, column]).view(np.int64))],
                ["doc_id", "sketch", "path"],
            )

    return crowded.select("doc_id", "sketch", "path").mapInArrow(
        go_on, "doc_id long, sketch binary, path long"
    )


def _rough_links(met: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join the documents of a bucket whose sketches are alike."""

    def compare(batches):
        for group in sorted_groups(batches, ["path", *PLACE]):
            own = group.column("own_block").to_numpy()
            left = own == group.column("left_block")[0].as_py()
            right = own == group.column("right_block")[0].as_py()
            ids = group.column("doc_id").to_numpy()
            marks = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
            a, b = ids[left], ids[right]
            linked = (likeness(marks[left], marks[right]) >= least) | (a[:, None] == b[None, :])
            nodes = np.concatenate([a, b])
            roots = np.concatenate(local_roots(a, b, linked))
            some = nodes != roots
            if some.any():
                yield pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(roots[some])], ["a", "b"])

    return met.mapInArrow(compare, "a long, b long")


def shared_grams(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams every set on the left has in common with every one on the right."""
    rows = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    grams, columns, seen = np.unique(
        np.concatenate([*left, *right]), return_inverse=True, return_counts=True
    )
    several = seen[columns] > 1  # an n-gram of one set adds nothing
    rows, columns = rows[several], columns[several]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for start in range(0, len(grams), width):
        a, b = np.searchsorted(columns, [start, start + width])
        if a == b:
            continue
        has = np.zeros((len(left) + len(right), width), np.float32)
        has[rows[a:b], columns[a:b] - start] = 1
        shared += has[: len(left)] @ has[len(left) :].T
    return shared


def _exact_links(met: DataFrame, threshold: float) -> DataFrame:
    """Per document and place: the documents linked to it, copies included, and the lowest id reached."""

    def compare(batches):
        for group in sorted_groups(batches, ["rough", *PLACE]):
            # Repeated rows of an id are one document.
            group = group.take(np.unique(group.column("doc_id").to_numpy(), return_index=True)[1])
            own = group.column("own_block").to_numpy()
            left = own == group.column("left_block")[0].as_py()
            right = own == group.column("right_block")[0].as_py()
            ids = group.column("doc_id").to_numpy()
            copies = group.column("copies").to_numpy()
            sets = [np.frombuffer(g, np.uint64) for g in group.column("grams").to_pylist()]
            sizes = np.array([len(s) for s in sets], np.float64)
            a, b = np.flatnonzero(left), np.flatnonzero(right)
            shared = shared_grams([sets[i] for i in a], [sets[i] for i in b]).astype(np.float64)
            union = sizes[a][:, None] + sizes[b][None, :] - shared
            # Compared as shared >= threshold x union, with room for rounding in the product.
            linked = shared >= threshold * union - 1e-6
            same = ids[a][:, None] == ids[b][None, :]
            linked &= ~same
            if not linked.any():
                continue
            root_a, root_b = local_roots(ids[a], ids[b], linked | same)
            parts = [(ids[a], linked @ copies[b], root_a)]
            if not (left.all() and right.all()):
                parts.append((ids[b], linked.T @ copies[a], root_b))
            node, links, root = (np.concatenate(x) for x in zip(*parts))
            some = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[some]), pa.array(links[some].astype(np.int64)), pa.array(root[some])],
                ["doc_id", "links", "root"],
            )

    return met.mapInArrow(compare, "doc_id long, links long, root long")


def _grams_of(members: DataFrame) -> DataFrame:
    """The n-gram sets, as bytes, of the members' texts; ``set_a`` names the set that is meant."""

    def read(batches):
        hashes_of = _Words()
        for batch, texts in text_slices(batches):
            grams, counts = shingles(texts, hashes_of=hashes_of)
            meant = set_names(grams, counts)[0] == batch.column("set_a").to_numpy()
            sets = [g.tobytes() for g in np.split(grams, np.cumsum(counts)[:-1])]
            kept = [batch.column(n) for n in ("rough", "size", "doc_id", "copies")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sets, pa.binary())], ["rough", "size", "doc_id", "copies", "grams"]
            ).filter(pa.array(meant))

    return members.select("rough", "size", "doc_id", "copies", "set_a", "text").mapInArrow(
        read, "rough long, size long, doc_id long, copies long, grams binary"
    )


def similar_documents(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every document.

    Two documents are linked when their sets of five-word n-grams have a Jaccard
    similarity of at least ``threshold``. ``n_links`` counts the other documents
    linked to a document and ``class_id`` is the smallest id reachable by links.
    A document without words (null, empty or marks only) links with nothing; one
    of fewer than five words links with those of the same words. A null id is
    left out, as it cannot be named; rows that repeat an id are one document, of
    which the smallest n-gram set counts. Other columns are ignored.

    Documents with equal n-gram sets are first reduced to one, so exact copies
    cost nothing more however many there are.
    """
    rows = documents.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")
    )
    runs = runs_needed(recall, 1 + SPLITS)
    described = stored(
        rows.mapInArrow(
            lambda batches: _first_paths(text_slices(batches), threshold, runs),
            "doc_id long, set_a long, set_b long, n_grams int, sketch binary, paths array<long>",
        ),
        "paths",
    )
    named = (
        described.select("doc_id", F.struct("set_a", "set_b", "n_grams").alias("grams"))
        .groupBy("doc_id")
        .agg(F.min("grams").alias("grams"))
        .select("doc_id", "grams.*")
    )
    sets = stored(
        named.where("n_grams > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")),
        "gram-sets",
    )
    # One document per distinct set goes on.
    one = described.join(
        sets.select(F.col("first_id").alias("doc_id"), "set_a", "set_b"), ["doc_id", "set_a", "set_b"]
    ).dropDuplicates(["doc_id"])
    marks = one.select("doc_id", "sketch")
    walking = one.select("doc_id", F.explode("paths").alias("path"))
    shared = walking.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
    bucketed = stored(walking.join(shared, "path").join(marks, "doc_id"), "buckets")
    ready = []
    for level in range(SPLITS + 1):
        if level == SPLITS:
            ready.append(bucketed)
            break
        ready.append(bucketed.where(F.col("size") <= SMALL_BUCKET))
        split = _split(bucketed.where(F.col("size") > SMALL_BUCKET), threshold)
        split = stored(split, "split-buckets")
        shared = split.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        bucketed = split.join(shared, "path").select(*bucketed.columns)
    buckets = ready[0]
    for more in ready[1:]:
        buckets = buckets.unionByName(more)
    rough = components(
        _rough_links(
            meeting_places(buckets, "path", "doc_id", "size", BLOCK_ROWS), threshold - SURE
        )
    )
    grouped = rough.union(rough.select("component", "component").distinct()).toDF("doc_id", "rough")
    sizes = grouped.groupBy("rough").agg(F.count("*").alias("size"))
    members = (
        grouped.join(sizes, "rough")
        .join(sets.select(F.col("first_id").alias("doc_id"), "copies", "set_a"), "doc_id")
        .join(rows, "doc_id")
    )
    found = stored(
        _exact_links(
            meeting_places(_grams_of(members), "rough", "doc_id", "size", EXACT_ROWS), threshold
        ),
        "text-links",
    )
    classes = components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy(F.col("doc_id").alias("first_id")).agg(F.sum("links").alias("links"))
    linked = (
        sets.join(links, "first_id", "left")
        .join(classes.withColumnRenamed("id", "first_id"), "first_id", "left")
        .select(
            "set_a",
            "set_b",
            F.coalesce("component", "first_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return named.join(linked, ["set_a", "set_b"], "left").select(
        "doc_id",
        F.when(F.col("n_grams") > 0, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.when(F.col("n_grams") > 0, F.col("n_links")).otherwise(F.lit(0)).cast("long").alias("n_links"),
    )
