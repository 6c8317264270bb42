"""Benchmark passages in training documents, also where they were edited.

An edited copy that still scores high enough has kept many of the passage's word
n-grams. So it also holds one of the rarest, if only as many common ones are left
out as it may do without: those rare n-grams are the passage's seeds. Rare means in
few passages. How often documents hold an n-gram does not count, since a passage
that leaked into many documents makes its own n-grams frequent there.

Where a document holds a seed and enough other n-grams of the passage, a window is
cut from it around each place where they put the passage, and both are aligned
word by word (Smith-Waterman), so replaced, missing and added words cost little.
All of that happens where the document is read: no text is shuffled, and a passage
found in a third of all documents is only more of the same local work.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import batches, pieces
from marketlens.llm.words import plain_words

Gram = tuple[bytes, ...]


def grams(words: list[bytes], n: int) -> Iterator[Gram]:
    return zip(*(words[i:] for i in range(n)))


def align(passage: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score and where it ends in ``window``.

    An equal word scores 1; a replaced, missing or added one costs 1.
    """
    steps = np.arange(len(window) + 1)
    above, best, end = np.zeros(len(window) + 1, np.int64), 0, 0
    for word in passage:
        row = np.maximum(above - 1, 0)
        np.maximum(row[1:], above[:-1] + np.where(window == word, 1, -1), out=row[1:])
        above = np.maximum.accumulate(row + steps) - steps
        top = int(above.argmax())
        if above[top] > best:
            best, end = int(above[top]), top
    return best, end


def kept_grams(length: int, n: int, least: float) -> int:
    """How many n-grams of a passage are left at least if its copy scores ``least``.

    A score of ``least`` allows (1 - least) / 2 of the words to be replaced, each of
    which breaks n of the n-grams that the other words form.
    """
    replaced = int(length * (1 - least) / 2)
    return max(1, length - n + 1 - n * replaced)


class Passages:
    """A block of benchmark passages with their seeds."""

    def __init__(self, items: list[tuple[object, str | None]], n: int, least: float):
        self.n, self.least = n, least
        self.ids = [key for key, _ in items]
        self.words = [plain_words(text) for _, text in items]
        self.places: list[dict[Gram, list[int]]] = []
        for words in self.words:
            places = defaultdict(list)
            for at, gram in enumerate(grams(words, n)):
                places[gram].append(at)
            self.places.append(places)
        passages_with = Counter(gram for places in self.places for gram in places)
        self.seeds: dict[Gram, list[int]] = defaultdict(list)
        for item, places in enumerate(self.places):
            spare = kept_grams(len(self.words[item]), n, least) - 1
            for gram in sorted(places, key=lambda g: (-passages_with[g], g)):
                spare -= len(places[gram])
                if spare < 0:
                    self.seeds[gram].append(item)

    def search(self, text: str | None) -> Iterator[tuple[object, float, int, int]]:
        """(item, score, first word, word after the last) of the best copy of each passage in ``text``."""
        words, least = plain_words(text), self.least
        if self.seeds.keys().isdisjoint(grams(words, self.n)):
            return
        found: dict[Gram, list[int]] = defaultdict(list)
        for at, gram in enumerate(grams(words, self.n)):
            found[gram].append(at)
        starts: dict[int, set[int]] = {}
        for item in {item for gram in self.seeds.keys() & found.keys() for item in self.seeds[gram]}:
            places, half = self.places[item], len(self.words[item]) // 2 + 1
            shared = places.keys() & found.keys()
            # Added words break n-grams without using up the passage, so half of those expected will do.
            if 2 * sum(len(places[gram]) for gram in shared) >= kept_grams(len(self.words[item]), self.n, least):
                starts[item] = {(at - place) // half * half for gram in shared for place in places[gram] for at in found[gram]}
        for item, places in sorted(starts.items()):
            passage = self.words[item]
            code = {word: i for i, word in enumerate(dict.fromkeys(passage))}
            wanted, best = np.array([code[w] for w in passage]), (0, 0, 0)
            available = np.bincount(wanted, minlength=len(code) + 1)
            for start in sorted(places):
                low, high = max(0, start - len(passage) // 2), start + 2 * len(passage) + 2
                window = np.array([code.get(w, len(code)) for w in words[low:high]])
                # no alignment scores more than the number of words that both have
                most = int(np.minimum(np.bincount(window, minlength=len(code) + 1), available).sum())
                if most <= best[0] or most / len(passage) < least:
                    continue
                score, end = align(wanted, window)
                if score > best[0]:
                    length = align(wanted[::-1], window[:end][::-1])[1]
                    best = score, low + end - length, low + end
            score = best[0] / len(passage)
            if score >= least:
                yield self.ids[item], score, best[1], best[2]


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, n: int = 3, least_score: float = 0.5,
               block_bytes: int = 16 << 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark passage, one row per document row and passage.

    Returns doc_id, item_id, score, first_word and end_word. The score is the
    alignment's, divided by the passage's length: 1 for an exact copy, less for
    each edit or missing part. Only the best copy within a document is returned.
    Null and empty texts match nothing, and neither do passages of fewer than
    ``n`` words. The benchmark may have any size: it is taken in blocks of about
    ``block_bytes``, each held against all documents.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        leaks = _search_block(docs, Passages([tuple(r) for r in rows], n, least_score),
                              items.schema["item_id"].dataType.simpleString())
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _search_block(docs: DataFrame, passages: Passages, item_type: str) -> DataFrame:
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"bigint": pa.int64(), "int": pa.int32()}
        schema = pa.schema([("doc_id", kinds.get(doc_type, pa.string())), ("item_id", kinds.get(item_type, pa.string())),
                            ("score", pa.float64()), ("first_word", pa.int64()), ("end_word", pa.int64())])
        for part in (p for whole in parts for p in pieces(whole)):
            rows = ((key, *leak) for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                    for leak in passages.search(text))
            yield from batches(rows, schema, lambda row: 40)

    return docs.mapInArrow(
        search, f"doc_id {doc_type}, item_id {item_type}, score double, first_word long, end_word long")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", **parameters) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    leaks = find_leaks(docs, benchmark, id_col=id_col, **parameters)
    return docs.join(leaks.select(F.col("doc_id").alias(id_col)).distinct(), id_col, "left_anti")
