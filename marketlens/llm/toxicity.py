"""Toxicity scores from a factorization machine over hashed terms.

An insult alone, or the mention of a group alone, may be harmless while both
together are not. A linear model adds up single terms and cannot tell. Here each
term also has a small vector, and the product of two terms' vectors is the
weight of their meeting in one text. All pairs are summed in time linear in the
number of terms.

The model is fitted on a bounded sample of labelled documents; every document is
scored where it is read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import pieces
from marketlens.llm.words import plain_words


def hashed_terms(text: str | None, buckets: int) -> np.ndarray:
    """The distinct hashed terms of a text, in ascending order."""
    return np.unique(np.fromiter((zlib.crc32(w) % buckets for w in set(plain_words(text))), np.int64))


@dataclass
class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of the dot products of their vectors)."""

    bias: float
    weights: np.ndarray  # by hashed term; 0 for terms too rare to learn from
    vectors: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Between 0 and 1 for each text, higher for more toxic. A text without words gets the bias's score."""
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            terms = hashed_terms(text, len(self.weights))
            v = self.vectors[terms]
            total = v.sum(0)
            out[i] = self.bias + self.weights[terms].sum() + 0.5 * float(total @ total - (v * v).sum())
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def toxic_together(terms: list[np.ndarray], labels: np.ndarray, *, buckets: int, least_docs: int = 8,
                   error: float = 0.05) -> np.ndarray:
    """For each hashed term, whether a pair with some other term is toxic more often than either of the two.

    All pairs that share ``least_docs`` toxic rows are tested. The bound on the
    binomial tail (Chernoff) is held against ``error`` divided by the number of
    pairs, so chance hardly ever lets a pair through.
    """
    toxic = np.bincount(np.concatenate([*terms, np.empty(0, np.int64)]),
                        np.repeat(labels, [len(t) for t in terms]), buckets)
    seen = np.bincount(np.concatenate([*terms, np.empty(0, np.int64)]), minlength=buckets)
    used = np.flatnonzero(toxic >= least_docs)
    place, m, found = np.full(buckets, -1), len(used), np.zeros(buckets, bool)
    place[used] = np.arange(m)
    rate = (toxic[used] + 0.5) / (seen[used] + 1)
    rows = [p[p >= 0] for p in (place[t] for t in terms)]
    flat, doc = np.concatenate([*rows, np.empty(0, np.int64)]), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    doc = doc[np.lexsort((-labels[doc], flat))]  # by term, its toxic rows first
    ends = np.cumsum(seen[used])
    for a in range(m):
        begin, middle = ends[a] - seen[used[a]], ends[a] - seen[used[a]] + int(toxic[used[a]])
        both = np.bincount(np.concatenate([rows[i] for i in doc[begin:middle]]), minlength=m)
        alone = np.maximum(rate, rate[a])
        # pairs that would not pass even if all their rows were toxic need no further count
        need = np.log(m * m / error)
        other = np.flatnonzero((both >= least_docs) & (-both * np.log(alone) >= need))
        other = other[other > a]
        if len(other):
            harmless = np.bincount(np.concatenate([np.empty(0, np.int64), *(rows[i] for i in doc[middle:ends[a]])]),
                                   minlength=m)[other]
            both, alone = both[other], alone[other]
            share = both / (both + harmless)
            surprise = both * np.log(share / alone) + harmless * np.log(np.maximum(1 - share, 1e-12) / (1 - alone))
            other = other[(share > alone) & (surprise >= need)]
            found[used[other]] = True
            found[used[a]] |= len(other) > 0
    return found


def fit(terms: list[np.ndarray], labels: np.ndarray, *, buckets: int, factors: int = 4, least_docs: int = 8,
        least_z: float = 4.0, steps: int = 500, rate: float = 0.05, sparse: float = 2e-5,
        seed: int = 7) -> FactorizationMachine:
    """Fit by gradient descent (Adam) on the log loss, with a penalty that sets weights without use to 0.

    Terms in fewer than ``least_docs`` rows are left out. Of the others, those are
    used whose frequency differs between the labels by ``least_z`` standard errors,
    and those that are toxic together with another term, however harmless alone.
    In long texts the chance weights of thousands of other words would add up.
    """
    n, k = len(labels), factors
    flat = np.concatenate([*terms, np.empty(0, np.int64)])
    doc = np.repeat(np.arange(n), [len(t) for t in terms])
    seen, toxic = np.bincount(flat, minlength=buckets), np.bincount(flat, labels[doc], buckets)
    share = (labels.sum() + 1) / (n + 2)
    apart = np.abs(toxic - seen * share) / np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    together = toxic_together(terms, labels, buckets=buckets, least_docs=least_docs)
    used = np.flatnonzero((seen >= least_docs) & ((apart >= least_z) | together))
    place = np.full(buckets, -1)
    place[used] = np.arange(len(used))
    here = place[flat] >= 0
    doc, flat = doc[here], place[flat[here]]

    rng = np.random.default_rng(seed)
    state = [np.array([np.log(share / (1 - share))]), np.zeros(len(used)), rng.normal(0, 0.05, (len(used), k))]
    first, second = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
    for step in range(1, steps + 1):
        bias, w, v = state
        total = np.stack([np.bincount(doc, column[flat], n) for column in v.T], 1)
        own = np.bincount(doc, (v**2).sum(1)[flat], n)
        margin = bias + np.bincount(doc, w[flat], n) + 0.5 * ((total**2).sum(1) - own)
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / max(n, 1)
        each = np.bincount(flat, error[doc], len(used))
        met = np.stack([np.bincount(flat, (error * column)[doc], len(used)) for column in total.T], 1)
        for i, slope in enumerate([np.array([error.sum()]), each, met - v * each[:, None]]):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope**2
            pace = (rate if i < 2 else rate / 5) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-6)
            state[i] = state[i] - pace * first[i] / (1 - 0.9**step)
            if i:
                state[i] = np.sign(state[i]) * np.maximum(np.abs(state[i]) - pace * sparse, 0)
    weights, vectors = np.zeros(buckets), np.zeros((buckets, k))
    weights[used], vectors[used] = state[1], state[2]
    return FactorizationMachine(float(state[0][0]), weights, vectors)


def train(docs: DataFrame, labels: DataFrame | None = None, *, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", buckets: int = 1 << 18, most_rows: int = 20_000, **parameters) -> FactorizationMachine:
    """Fit a machine on at most ``most_rows`` different texts with a label, chosen by their hash.

    Labels come from the table ``labels`` by id, or else from a column of ``docs``.
    Rows with a null label or text are left out. Copies of a text count once, with
    the label that most of them have. Without any labelled text, every text scores
    0.5. Texts are chosen by their hashes alone, and only the chosen ones are moved.
    """
    def to_terms(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for whole in parts for p in pieces(whole)):
            terms = pa.array([hashed_terms(t, buckets).astype("<i4").tobytes() for t in part.column(0).to_pylist()])
            yield pa.RecordBatch.from_arrays([terms, part.column(1)], names=["terms", "label"])

    texts = docs.where(F.col(text_col).isNotNull()).withColumn("__key", F.xxhash64(text_col))
    if labels is None:
        marked = texts.select("__key", F.col(label_col).alias("label"))
    else:
        marked = texts.select(id_col, "__key").join(labels.select(id_col, F.col(label_col).alias("label")), id_col)
    marked = marked.where("label IS NOT NULL").groupBy("__key").agg(F.round(F.avg("label")).cast("int").alias("label"))
    share = 0.97 * most_rows / max(marked.count(), 1)
    if share < 1:
        marked = marked.where(F.pmod("__key", F.lit(1_000_000)) < int(share * 1_000_000))
    chosen = F.broadcast(marked.select("__key", "label").limit(most_rows))  # 12 bytes for each of ``most_rows`` at most
    rows = texts.select("__key", F.col(text_col).alias("text")).join(chosen, "__key").groupBy("__key") \
        .agg(F.any_value("text").alias("text"), F.any_value("label").alias("label")) \
        .select("text", "label").mapInArrow(to_terms, "terms binary, label int").collect()
    terms = [np.frombuffer(r.terms, "<i4").astype(np.int64) for r in rows]
    return fit(terms, np.array([r.label for r in rows], float), buckets=buckets, **parameters)


def score_texts(docs: DataFrame, model: FactorizationMachine, *, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """doc_id and score of every row; null and empty texts get the score of a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by buckets and factors

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for whole in parts for p in pieces(whole)):
            scores = pa.array(shared.value.score(part.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([part.column(0), scores], names=["doc_id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"doc_id {kind}, score double")
