"""Packing of tokenized documents into as few fixed-length sequences as possible.

Only the histogram of piece lengths decides how to pack, and it has at most
``capacity`` cells however many documents there are. Over it stands the
configuration linear program: a pattern is a multiset of lengths that fits one
sequence, and the fewest patterns that cover all pieces are wanted. It is
solved by multiplicative weights: each length has a price, a knapsack dynamic
program finds the pattern of the highest total price, and the lengths it covers
get cheaper. The fractional solution is rounded down, and what no longer fills whole
patterns is packed by best fit.

The resulting plan says which ranks of each length go where. Ranks are numbered
in parallel, so no task sees more than its share of the pieces.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.encoding import encoder
from marketlens.llm.storage import Scratch, batches, large_pieces, table_partitions

Pattern = tuple[tuple[int, int], ...]  # (length, how many) in descending length


def token_pieces(docs: DataFrame, tokenizer_path: str, *, capacity: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Encode documents and cut those longer than ``capacity``.

    Returns doc_id, piece, start, length and ids (little-endian unsigned 32-bit).
    The first piece takes the remainder, so that every other piece is full. A
    null or empty text is the end id alone.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path, end_id).encode
        for part in (p for whole in parts for p in large_pieces(whole)):
            schema = pa.schema([("doc_id", part.schema.field(0).type), ("piece", pa.int32()),
                                ("start", pa.int64()), ("length", pa.int32()), ("ids", pa.binary())])
            rows = ((key, *row) for key, raw in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist()))
                    for row in cut_ids(raw, capacity))
            yield from batches(rows, schema, lambda row: len(row[4]))

    return docs.select(id_col, text_col).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length int, ids binary")


def cut_ids(raw: bytes, capacity: int) -> Iterator[tuple[int, int, int, bytes]]:
    """(piece, start, length, ids) of one document's ids."""
    n = len(raw) // 4
    edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
    for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
        yield piece, start, stop - start, raw[4 * start:4 * stop]


def pack(parts: DataFrame, scratch: Scratch, *, capacity: int = 2048) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in that sequence.

    ``parts`` has doc_id, piece and length (1 to ``capacity``) and is read
    twice, so it should be a stored table; its other columns pass through.
    Sequences are gapless from offset 0. Equal rows are packed one by one.
    """
    blocks = table_partitions(parts.sparkSession)
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)).cast("int")
    counts = parts.groupBy("length", block.alias("block")).count()
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = scratch.store(counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))),
                           "length_counts")
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most ``capacity`` rows
        histogram[row.length] = row.n
    plan = plan_ranges(packing_patterns(histogram, capacity))

    ranked = parts.withColumn("block", block).withColumn(
        "in_block", F.row_number().over(Window.partitionBy("length", "block").orderBy("doc_id", "piece")) - 1)
    ranked = ranked.join(counts.select("length", "block", "before"), ["length", "block"]) \
        .withColumn("rank", F.col("before") + F.col("in_block")).drop("block", "in_block", "before")
    columns = [c for c in ranked.columns if c != "rank"]

    def place(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            sequence, offset = plan.place(table.column("length").to_numpy(), table.column("rank").to_numpy())
            kept = table.select(columns)
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)],
                                             names=[*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.select(columns).schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


class Ranges:
    """For ranges of ranks of each length: where their pieces go."""

    def __init__(self, rows: list[tuple[int, int, int, int, int]]):
        # length, first rank, pieces per sequence, first sequence, first offset
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self._length, self._first, self._each, self._sequence, self._offset = table.T
        self._key = self._combined(self._length, self._first)

    @staticmethod
    def _combined(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return (length.astype(np.int64) << 47) + rank

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self._key, self._combined(length, rank), side="right") - 1
        copy, slot = np.divmod(rank - self._first[at], self._each[at])
        return self._sequence[at] + copy, self._offset[at] + slot * length


def plan_ranges(patterns: list[tuple[Pattern, int]]) -> Ranges:
    """Number the sequences and share out the ranks of every length over the patterns."""
    rows, used, sequence = [], defaultdict(int), 0
    for pattern, copies in patterns:
        offset = 0
        for length, each in pattern:
            rows.append((length, used[length], each, sequence, offset))
            used[length] += each * copies
            offset += each * length
        sequence += copies
    return Ranges(rows)


def packing_patterns(histogram: np.ndarray, capacity: int, *, steps: int = 200) -> list[tuple[Pattern, int]]:
    """Patterns with copies that hold every piece of the histogram exactly once.

    Rounding keeps the whole part of each pattern's copies, or of a share of
    them: pieces are scarce in small tables, and best fit then needs more of the
    short ones. The share with the fewest sequences is taken; the last one is best
    fit alone, so the result never needs more.
    """
    solution = fractional_cover(histogram, capacity, steps)
    plans = [rounded(solution, share, histogram, capacity) for share in (1.0, 0.9, 0.6, 0.3, 0.0)]
    return list(min(plans, key=lambda plan: sum(plan.values())).items())


def rounded(solution: list[tuple[Pattern, float]], share: float, histogram: np.ndarray,
            capacity: int) -> Counter[Pattern]:
    left, found = histogram.copy(), Counter()
    for pattern, copies in solution:
        lengths, each = np.array(pattern).T
        whole = min(int(copies * share), int((left[lengths] // each).min()))
        if whole:
            left[lengths] -= each * whole
            found[pattern] += whole
    return found + best_fit(left, capacity)


def fractional_cover(histogram: np.ndarray, capacity: int, steps: int) -> list[tuple[Pattern, float]]:
    """Approximate the linear program by multiplicative weights, heaviest patterns first.

    Lengths with fewer pieces than fit one sequence are left out: rounding would
    discard their share anyway. The first prices are the lengths themselves,
    which is the optimal dual solution whenever pieces can fill all sequences.
    """
    sizes = np.flatnonzero(histogram * np.arange(capacity + 1) >= capacity)
    if not len(sizes):
        return []
    need = histogram[sizes].astype(float)
    target = float(need @ sizes) / capacity
    worth = sizes * (1 + 0.3 * sizes / capacity)
    share = min(1.0, max(0.05, 2 * len(sizes) / steps))
    covered = np.zeros(len(sizes))
    found: dict[Pattern, float] = defaultdict(float)
    total = 0.0
    for _ in range(steps):
        each = best_pattern(sizes, worth * np.exp(-covered), capacity)
        used = each > 0
        copies = share * float((need[used] / each[used]).min())
        covered += each * copies / need
        found[tuple((int(s), int(n)) for s, n in zip(sizes[used][::-1], each[used][::-1]))] += copies
        total += copies
        if total >= target:
            break
    return sorted(found.items(), key=lambda x: (-sum(s * k for s, k in x[0]), -x[1], x[0]))


def best_pattern(sizes: np.ndarray, price: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size make the dearest pattern of at most ``capacity`` (unbounded knapsack)."""
    best = np.zeros(capacity + 1)
    chosen = np.full(capacity + 1, -1)
    fit = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(int(sizes[0]), capacity + 1):
        values = best[room - sizes[:fit[room]]] + price[:fit[room]]
        top = int(values.argmax())
        if values[top] > best[room - 1]:
            best[room], chosen[room] = values[top], top
        else:
            best[room] = best[room - 1]
    each, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            each[chosen[room]] += 1
            room -= int(sizes[chosen[room]])
    return each


def best_fit(histogram: np.ndarray, capacity: int) -> Counter[Pattern]:
    """Best-fit decreasing over whole groups of equal pieces and equal sequences."""
    open_at: dict[int, Counter[tuple[int, ...]]] = defaultdict(Counter)
    rooms = np.zeros(capacity + 1, np.int64)
    for size in np.flatnonzero(histogram)[::-1].tolist():
        left = int(histogram[size])
        while left:
            fits = np.flatnonzero(rooms[size:])
            if len(fits):
                room = int(fits[0]) + size
                held, there = next(iter(open_at[room].items()))
                each = min(room // size, max(1, left // there))
                moved = min(there, left // each)
                open_at[room][held] -= moved
                if not open_at[room][held]:
                    del open_at[room][held]
                rooms[room] -= moved
            else:
                room, held = capacity, ()
                each = min(capacity // size, left)
                moved = left // each
            open_at[room - each * size][held + (size,) * each] += moved
            rooms[room - each * size] += moved
            left -= moved * each
    return Counter({tuple(sorted(Counter(held).items(), reverse=True)): n
                    for groups in open_at.values() for held, n in groups.items()})
