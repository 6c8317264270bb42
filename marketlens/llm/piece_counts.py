"""Greedy word-piece counts in one pass over each word.

Greedy tokenizers take the longest piece that fits, again and again, and a plain
version re-reads characters whenever a long attempt fails. Here the vocabulary
is a trie with failure links: each node knows how many pieces a failed attempt
has completed by then and at which node to go on. A word is read once, no piece
is ever built, and the count is that of the repeated longest match.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.storage import pieces as slices


class PieceCounter:
    """Counts the pieces of words over a vocabulary of byte strings."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self._next: list[dict[int, int]] = [{}]
        ends = [False]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                if byte not in self._next[node]:
                    self._next[node][byte] = len(self._next)
                    self._next.append({})
                    ends.append(False)
                node = self._next[node][byte]
            ends[node] = node > 0
        self._link: list[int] = [-1] * len(ends)  # where to go on after popping; -1: no piece fits
        self._popped = [0] * len(ends)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in self._next[parent].items():
                    below.append(node)
                    if ends[node]:
                        self._link[node], self._popped[node] = 0, 1
                        continue
                    at, popped = self._link[parent], self._popped[parent]
                    while at >= 0 and byte not in self._next[at]:
                        popped += self._popped[at]
                        at = self._link[at]
                    if at >= 0:
                        self._link[node], self._popped[node] = self._next[at][byte], popped
            level = below

    def count(self, word: bytes) -> int | None:
        """How many pieces the greedy longest match cuts ``word`` into; None where it gets stuck."""
        follow, link, popped = self._next, self._link, self._popped
        node = total = 0
        for byte in word:
            while byte not in follow[node]:
                total += popped[node]
                node = link[node]
                if node < 0:
                    return None
            node = follow[node][byte]
        while node:
            total += popped[node]
            node = link[node]
            if node < 0:
                return None
        return total


class _Cache(dict):
    """Piece counts of words seen before; a word that gets stuck counts as one unknown piece."""

    def __init__(self, counter: PieceCounter, prefix: bytes, most: int = 1_000_000):
        super().__init__()
        self._counter, self._prefix, self._most = counter, prefix, most

    def __missing__(self, word: bytes) -> int:
        found = self._counter.count(self._prefix + word)
        found = 1 if found is None else found
        if len(word) <= 40:
            if len(self) >= self._most:
                self.clear()
            self[word] = found
        return found


def rank_file_pieces(path: str) -> list[bytes]:
    """The vocabulary of a rank file: one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


@lru_cache(maxsize=1)
def _cached(path: str) -> _Cache:
    return _Cache(PieceCounter(rank_file_pieces(path)), b" ")


def count_pieces(docs: DataFrame, vocabulary_path: str, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """doc_id, n_words and n_pieces of every document.

    Words are separated by ASCII white space and matched with one space before
    them, as byte-level vocabularies write the start of a word; white space
    itself is not counted. Null and empty texts have no words. A word that no
    sequence of pieces covers counts as one.
    """
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _cached(vocabulary_path).__getitem__
        for part in (p for whole in parts for p in slices(whole)):
            split = [(text or "").encode().split() for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(words) for words in split], pa.int64()),
                 pa.array([sum(map(known, words)) for words in split], pa.int64())],
                names=["doc_id", "n_words", "n_pieces"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"doc_id {kind}, n_words long, n_pieces long")
