"""Line deduplication against everything seen before, with levelled sorted runs.

Documents arrive in batches. The index keeps the hash of every long enough line
together with the document that owns it, in runs sorted by hash. A new batch is
reduced to one row per line, merge-anti-joined with the runs, and what is new
becomes a run of level 0. Runs are stored in buckets by hash and sorted, so a batch
is shuffled to them and they are neither shuffled nor sorted again. As soon as a level holds ``fanout`` runs, they are
merged into one of the next level, so each hash is rewritten a logarithmic
number of times and a batch joins few runs.

A frequent line costs no more than a rare one: it is reduced to its owner before
it is shuffled, and documents later look up only the lines they own.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import Scratch, batches, pieces, table_partitions

SPACE = " \t\n\x0b\x0c\r"


def line_key(line: str, least_chars: int = 10) -> bytes | None:
    """The hash of a line without outer white space and in lower-case ASCII; None if it is too short."""
    line = line.strip(SPACE)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= least_chars else None


class LineIndex:
    """The owners of all lines seen so far."""

    def __init__(self, scratch: Scratch, *, fanout: int = 3, least_chars: int = 10):
        self._scratch, self._fanout, self._least = scratch, fanout, least_chars
        self._levels: list[list[tuple[str, DataFrame]]] = []
        self._buckets = table_partitions(scratch.spark)
        self._made = 0

    def add(self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Add a batch. A line new to the index belongs to the batch's smallest id that has it.

        Rows with equal ids count as one document. Documents without an id own
        only lines that no document with an id has in their batch.
        """
        least, kind = self._least, docs.schema[id_col].dataType.simpleString()

        def keys(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (p for whole in parts for p in pieces(whole)):
                schema = pa.schema([("owner", part.schema.field(0).type), ("key", pa.binary())])
                rows = ((owner, key) for owner, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                        for key in {line_key(line, least) for line in (text or "").split("\n")} if key)
                yield from batches(rows, schema, lambda row: 24)

        new = docs.select(id_col, text_col).mapInArrow(keys, f"owner {kind}, key binary") \
            .groupBy("key").agg(F.min("owner").alias("owner"))
        with self._sorted_scans():
            for run in self._runs():
                new = new.join(run.select("key").hint("merge"), "key", "left_anti")
            self._put(0, new)
            level = 0
            while len(self._levels[level]) >= self._fanout:
                full = self._levels[level]
                self._levels[level] = []
                # Grouping by key keeps the runs' buckets together; no key is in two runs.
                merged = reduce(DataFrame.unionByName, (run for _, run in full)).groupBy("key")
                self._put(level + 1, merged.agg(F.min("owner").alias("owner")))
                for name, _ in full:
                    self._scratch.drop(name)
                level += 1

    def _put(self, level: int, rows: DataFrame) -> None:
        name = f"run-{self._made:05d}-level-{level}"
        self._made += 1
        while len(self._levels) <= level:
            self._levels.append([])
        self._levels[level].append((name, self._scratch.store_sorted(rows, name, "key", self._buckets)))

    @contextmanager
    def _sorted_scans(self) -> Iterator[None]:
        """Let Spark rely on the order of stored runs while a batch is added."""
        conf, name = self._scratch.spark.conf, "spark.sql.legacy.bucketedTableScan.outputOrdering"
        before = conf.get(name)
        conf.set(name, "true")
        try:
            yield
        finally:
            conf.set(name, before)

    def _runs(self) -> list[DataFrame]:
        return [run for level in self._levels for _, run in level]

    def describe(self) -> str:
        """The runs of each level, as JSON."""
        return json.dumps([[name for name, _ in level] for level in self._levels])

    def apply(self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``docs`` without the lines that another document owns.

        Every column stays as it is but the text, and two are added: ``n_lines``
        before dropping and ``n_dropped``. A null text is an empty one. Repeated
        lines stay within the document that owns them, and short lines always.
        """
        owned = reduce(DataFrame.unionByName, self._runs()).groupBy("owner").agg(F.collect_list("key").alias("__owned")) \
            .withColumnRenamed("owner", "__owner")
        joined = docs.drop("n_lines", "n_dropped").join(owned, F.col(id_col).eqNullSafe(F.col("__owner")), "left") \
            .drop("__owner")
        least, names = self._least, [c for c in joined.columns if c != "__owned"]
        at = names.index(text_col)

        def drop(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (p for whole in parts for p in pieces(whole)):
                texts, total, dropped = [], [], []
                for text, own in zip(part.column(text_col).to_pylist(), part.column("__owned").to_pylist()):
                    lines, own = (text or "").split("\n"), set(own or ())
                    kept = [line for line in lines if (key := line_key(line, least)) is None or key in own]
                    texts.append("\n".join(kept))
                    total.append(len(lines))
                    dropped.append(len(lines) - len(kept))
                columns = [part.column(name) for name in names]
                columns[at] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(total, pa.int64()), pa.array(dropped, pa.int64())],
                                                 names=[*names, "n_lines", "n_dropped"])

        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.select(names).schema)
        return joined.mapInArrow(drop, f"{kinds}, n_lines long, n_dropped long")


def id_batches(docs: DataFrame, count: int, *, id_col: str = "doc_id") -> list[DataFrame]:
    """Split documents into ``count`` batches of about equal size in ascending id order.

    Rows without an id come last. Each row is in exactly one batch.
    """
    key = F.col(id_col)
    cuts = sorted(set(docs.select(F.percentile_approx(key, [i / count for i in range(1, count)])).first()[0] or ()))
    edges = [None, *cuts, None]
    out = []
    for low, high in zip(edges, edges[1:]):
        part = docs
        if low is not None:
            part = part.where((key > low) | key.isNull() if high is None else key > low)
        if high is not None:
            part = part.where(key <= high)
        out.append(part)
    return out


def drop_repeated_lines(docs: DataFrame, scratch: Scratch, *, batches_of_ids: int = 4,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep each long line only in the smallest id that has it; ids must be numbers."""
    index = LineIndex(scratch)
    for batch in id_batches(docs, batches_of_ids, id_col=id_col):
        index.add(batch, id_col=id_col, text_col=text_col)
    return index.apply(docs, id_col=id_col, text_col=text_col)
