"""Fill-in-the-middle training texts: a document's middle moved behind its end.

A model learns to fill gaps from texts whose middle part comes last. The cuts
must lie between tokens. All places where a token ends form a set of integers as
large as the text, of which only two members are asked for, by rank. The set is
kept in containers of 65,536 places each, in the form that takes least room:
a sorted array for few members, a bitmap for many, runs for unbroken stretches.
With the members before each container summed up in advance, a rank leads to its
container by binary search and to its place within it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.storage import pieces

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CHUNK = 1 << 16


class BoundarySet:
    """An immutable set of non-negative integers that finds its k-th smallest member."""

    def __init__(self, members: np.ndarray):
        """``members`` must be distinct and in ascending order."""
        chunks = np.unique(members // CHUNK)
        edges = np.searchsorted(members, np.append(chunks, members[-1] // CHUNK + 1 if len(members) else 0) * CHUNK)
        self._before = edges  # members in the containers before each one, and in all of them
        self._containers = [(int(chunk) * CHUNK, *pack_chunk((members[a:b] - chunk * CHUNK).astype(np.uint16)))
                            for chunk, a, b in zip(chunks, edges, edges[1:])]

    def __len__(self) -> int:
        return int(self._before[-1])

    def kinds(self) -> list[str]:
        return [kind for _, kind, _ in self._containers]

    def select(self, rank: int) -> int:
        """The member that has ``rank`` smaller ones."""
        if not 0 <= rank < len(self):
            raise IndexError(rank)
        at = int(np.searchsorted(self._before, rank, side="right")) - 1
        base, kind, data = self._containers[at]
        rank -= int(self._before[at])
        if kind == "array":
            return base + int(data[rank])
        if kind == "runs":
            starts, before = data
            run = int(np.searchsorted(before, rank, side="right")) - 1
            return base + int(starts[run]) + rank - int(before[run])
        ones = np.cumsum(np.bitwise_count(data), dtype=np.int64)
        byte = int(np.searchsorted(ones, rank, side="right"))
        rank -= int(ones[byte - 1]) if byte else 0
        return base + 8 * byte + int(np.flatnonzero(np.unpackbits(data[byte:byte + 1], bitorder="little"))[rank])


def pack_chunk(members: np.ndarray) -> tuple[str, np.ndarray | tuple[np.ndarray, np.ndarray]]:
    """The kind and content of the smallest container: 2 bytes a member, 4 a run, or 8,192 for a bitmap."""
    first = np.flatnonzero(np.diff(members.astype(np.int32), prepend=-2) != 1)
    if 4 * len(first) < min(2 * len(members), CHUNK // 8):
        return "runs", (members[first], first)
    if 2 * len(members) <= CHUNK // 8:
        return "array", members
    bits = np.zeros(CHUNK, np.uint8)
    bits[members] = 1
    return "bitmap", np.packbits(bits, bitorder="little")


def token_ends(text: str) -> np.ndarray:
    """0 and every place where a token ends, counted in code points.

    A token is a word with the ASCII white space before it; white space after the
    last word is one of its own.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    word = (codes != 32) & ((codes < 9) | (codes > 13))
    last = np.append(word[:-1] & ~word[1:], [True]) if len(codes) else np.empty(0, bool)
    return np.append(0, np.flatnonzero(last) + 1)


def split_text(text: str, first: int, second: int) -> tuple[int, int, int]:
    """The number of tokens n, and the places of two cuts: after ``first`` % (n + 1) and ``second`` % (n + 1) tokens."""
    ends = BoundarySet(token_ends(text))
    cuts = sorted((first % len(ends), second % len(ends)))
    return len(ends) - 1, ends.select(cuts[0]), ends.select(cuts[1])


def rearrange(text: str | None, key: str, *, share: int = 50, suffix_first: int = 80) -> tuple[str, str, int, int | None, int | None]:
    """(output, form, n tokens, characters of the prefix, of the middle) for one text; see :func:`fill_in_middle`."""
    text = text or ""
    digest = hashlib.sha256(key.encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    n, a, b = split_text(text, h1, h2)
    if not text or h3 % 100 >= share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text, "plain", n, None, None
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < suffix_first:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", "spm", n, a, b - a
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", "psm", n, a, b - a


def restore(output: str, form: str) -> str:
    """The text from which :func:`rearrange` made ``output``."""
    if form == "plain":
        return output
    rest, middle = output.split(MIDDLE)
    if form == "spm":
        suffix, prefix = rest.removeprefix(SUFFIX).split(PREFIX)
    else:
        prefix, suffix = rest.removeprefix(PREFIX).split(SUFFIX)
    return prefix + middle + suffix


def fill_in_middle(docs: DataFrame, *, seed: int = 42, share: int = 50, suffix_first: int = 80,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rearrange about ``share`` percent of the documents for training to fill in the middle.

    Returns doc_id, output, form, n, prefix_chars and middle_chars. The form is
    ``spm`` (suffix, prefix, middle) for about ``suffix_first`` percent of them and
    ``psm`` for the others; the two numbers are null where it is ``plain``, the
    unchanged text. All choices follow from a hash of ``seed`` and the id, so a
    rerun gives the same texts, and repeated rows the same result. Null and empty
    texts and those that hold one of the marks stay plain; a null id is hashed as
    an empty one.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def change(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for whole in parts for p in pieces(whole)):
            rows = [rearrange(text, f"{seed}:{'' if key is None else key}", share=share, suffix_first=suffix_first)
                    for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist())]
            columns = [pa.array(column, k) for column, k in zip(
                zip(*rows), (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=_NAMES)

    return docs.select(id_col, text_col).mapInArrow(
        change, f"doc_id {kind}, output string, form string, n long, prefix_chars long, middle_chars long")


_NAMES = ["doc_id", "output", "form", "n", "prefix_chars", "middle_chars"]


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """Add ``restored``, the original text, to the result of :func:`fill_in_middle`."""
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rearranged.schema)

    def undo(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for whole in parts for p in pieces(whole)):
            texts = map(restore, part.column("output").to_pylist(), part.column("form").to_pylist())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(texts), pa.string())],
                                             names=[*part.schema.names, "restored"])

    return rearranged.mapInArrow(undo, f"{kinds}, restored string")
