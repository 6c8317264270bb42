"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

Two 64-bit fingerprints that differ in at most ``r`` bits differ in at most
``r // 2`` bits of their upper or of their lower half. Each half therefore gets
a vantage-point tree: a node compares a half with its vantage half, the near
ones go left and the far ones right. By the triangle inequality, a fingerprint
whose distance lies within the search radius of the boundary must look on both
sides. On halves the radius is small and so is that overlap; over whole
fingerprints most would lie at a boundary.

The upper levels of a tree deal the fingerprints out to shards, each of which is
searched by one task with further levels of its own. A task reports no pairs but
a spanning forest of the links it found, so a large group of near copies costs
one link per member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.storage import Scratch, pieces

HALF = np.uint64(0xFFFFFFFF)


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 for a text without words.

    Words are separated by ASCII white space, A-Z are lower-cased. A text of
    fewer words is one shingle. A bit is set if more than half the hashes have it.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    total, n = np.zeros(64, np.int64), 0
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(2 * total > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, *, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint (a signed long with the 64 bits) of every document."""
    kind = docs.schema[id_col].dataType.simpleString()

    def compute(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for whole in parts for p in pieces(whole)):
            values = np.array([fingerprint(t, words) for t in part.column(1).to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(values)], names=["doc_id", "fingerprint"])

    return docs.select(id_col, text_col).mapInArrow(compute, f"doc_id {kind}, fingerprint long")


class Tree:
    """The upper levels of a vantage-point tree over 32-bit halves."""

    def __init__(self, sample: np.ndarray, shards: int, radius: int):
        self.radius = radius
        self._nodes: list[tuple[int, int, int, int]] = []  # vantage, boundary, near and far child; below 0: a shard
        self._shards = 0
        self._root = self._grow(sample, shards)

    def _grow(self, sample: np.ndarray, shards: int) -> int:
        if shards > 1 and len(sample) > 1:
            vantage = sample[0]
            apart = np.bitwise_count(sample ^ vantage)
            boundary = int(np.sort(apart)[(len(apart) - 1) // 2])
            near = apart <= boundary
            if not near.all():
                at = len(self._nodes)
                self._nodes.append((int(vantage), boundary, 0, 0))
                left = self._grow(sample[near][::-1], (shards + 1) // 2)
                right = self._grow(sample[~near], shards // 2)
                self._nodes[at] = (int(vantage), boundary, left, right)
                return at
        self._shards += 1
        return -self._shards

    def shards(self, halves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """(rows stored in the shard, rows that only search it, shard) for every shard reached."""
        every = np.arange(len(halves))
        open_ = [(self._root, every, every[:0])]
        while open_:
            node, own, guests = open_.pop()
            if not len(own) and not len(guests):
                continue
            if node < 0:
                yield own, guests, -node
                continue
            vantage, boundary, near, far = self._nodes[node]
            a = np.bitwise_count(halves[own] ^ np.uint32(vantage)).astype(int)
            b = np.bitwise_count(halves[guests] ^ np.uint32(vantage)).astype(int)
            left, r = a <= boundary, self.radius
            open_.append((near, own[left], np.concatenate([own[~left & (a - r <= boundary)], guests[b - r <= boundary]])))
            open_.append((far, own[~left], np.concatenate([own[left & (a + r > boundary)], guests[b + r > boundary]])))


class Forest:
    """Groups of row numbers that links have joined so far."""

    def __init__(self, size: int):
        self.low = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.low[a], self.low[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.low, np.maximum(x, y), np.minimum(x, y))
            while (self.low[self.low] != self.low).any():
                self.low = self.low[self.low]


def link_within(values: np.ndarray, own: np.ndarray, guests: np.ndarray, distance: int, forest: Forest,
                shift: int = 0, leaf: int = 192) -> None:
    """Join all rows of ``own`` with rows of ``own`` and ``guests`` that differ in at most ``distance`` bits.

    Compares by further levels of the tree over the half at ``shift``. Where all
    of ``own`` share that half, the other half decides, with the whole distance
    as its radius.
    """
    radius, settled = distance // 2, 0
    open_ = [(own, guests, shift, radius, settled)]
    while open_:
        own, guests, shift, radius, settled = open_.pop()
        if len(own) > leaf:
            halves = ((values[own] >> np.uint64(shift)) & HALF).astype(np.uint32)
            vantage = halves[settled % len(own)]
            a = np.bitwise_count(halves ^ vantage).astype(int)
            boundary = int(np.sort(a)[(len(a) - 1) // 2])
            if boundary == a.max():
                boundary -= 1
            left = a <= boundary
            if left.any() and not left.all():
                b = np.bitwise_count(((values[guests] >> np.uint64(shift)) & HALF).astype(np.uint32) ^ vantage).astype(int)
                open_.append((own[left], np.concatenate([own[~left & (a - radius <= boundary)],
                                                         guests[b - radius <= boundary]]), shift, radius, settled + 1))
                open_.append((own[~left], np.concatenate([own[left & (a + radius > boundary)],
                                                          guests[b + radius > boundary]]), shift, radius, settled + 1))
                continue
            if radius != distance:  # the half is the same everywhere
                open_.append((own, guests, 32 - shift, distance, 0))
                continue
        for at in range(0, len(own), leaf):
            some = own[at:at + leaf]
            rest = np.concatenate([own[at:], guests])
            for start in range(0, len(rest), 16_384):
                other = rest[start:start + 16_384]
                i, j = np.nonzero(np.bitwise_count(values[some, None] ^ values[None, other]) <= distance)
                forest.join(some[i], other[j])


def near_duplicates(docs: DataFrame, scratch: Scratch, *, words: int = 3, distance: int = 3,
                    shard_rows: int = 40_000, sample_rows: int = 20_000, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by chains of at most ``distance`` differing bits.

    Returns doc_id, fingerprint and component_id, the smallest id that can be
    reached. Null and empty texts have fingerprint 0 and are linked like others;
    rows without an id are grouped too, but name a group only if no member has an
    id. A bounded sample places the tree's boundaries; it decides which task
    compares what, never which links are found.
    """
    marks = scratch.store(fingerprints(docs, words=words, id_col=id_col, text_col=text_col), "fingerprints")
    distinct = scratch.store(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    shards = -(-distinct.count() // shard_rows)
    sample = np.array([r.fingerprint for r in distinct.select("fingerprint").orderBy(
        F.xxhash64("fingerprint")).limit(sample_rows).collect()], np.int64).view(np.uint64)
    trees = [(shift, Tree(((sample >> np.uint64(shift)) & HALF).astype(np.uint32), shards, distance // 2))
             for shift in (0, 32)]

    def deal(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            values = part.column(0).to_numpy()
            for shift, tree in trees:
                halves = ((values.view(np.uint64) >> np.uint64(shift)) & HALF).astype(np.uint32)
                for own, guests, shard in tree.shards(halves):
                    rows = np.concatenate([own, guests])
                    yield pa.RecordBatch.from_pydict({
                        "shard": np.full(len(rows), shard if shift else -shard, np.int32),
                        "fingerprint": values[rows], "own": np.arange(len(rows)) < len(own)})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        values = shard["fingerprint"].to_numpy().view(np.uint64)
        own = shard["own"].to_numpy()
        forest = Forest(len(values))
        link_within(values, np.flatnonzero(own), np.flatnonzero(~own), distance, forest,
                    shift=32 if shard["shard"].iat[0] > 0 else 0)
        linked = np.flatnonzero(forest.low != np.arange(len(values)))
        signed = values.view(np.int64)
        return pd.DataFrame({"a": signed[linked], "b": signed[forest.low[linked]]})

    links = distinct.select("fingerprint").mapInArrow(deal, "shard int, fingerprint long, own boolean") \
        .groupBy("shard").applyInPandas(search, "a long, b long")
    groups = scratch.store(connected_components(links, scratch), "groups")
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left") \
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    named = scratch.store(named, "named")
    lowest = named.groupBy("group").agg(F.min("first").alias("component_id"))
    classes = scratch.store(named.join(lowest, "group").select("fingerprint", "component_id"), "classes")
    return marks.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, scratch: Scratch, *, id_col: str = "doc_id", **parameters) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Repeated rows with that id all stay, and so do documents without an id.
    """
    found = near_duplicates(docs, scratch, id_col=id_col, **parameters)
    copies = found.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(copies, id_col, "left_anti")
