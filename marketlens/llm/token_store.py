"""Token ids on disk: one shared zstandard dictionary, one frame per document.

A store is a folder with

* ``dictionary``: a table of one row, the dictionary and its SHA-256 hash;
* ``files``: ``.tokens`` files. Each holds the documents' frames one after the
  other, an Arrow table of (id, offset, size, n_tokens), and a 52-byte footer:
  the index's length, the dictionary's hash and a mark;
* ``manifest``: a table of one row per file, in document order.

Documents are sorted by id over all files. Because every frame is compressed
by itself, one short document is read with two small reads, and the shared
dictionary makes up for the lost context.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.encoding import encoder
from marketlens.llm.storage import batches, filesystem, large_pieces, new_file

MARK = b"TOKSTOR1"
FOOTER = "<Q32s4x8s"  # length of the index, hash of the dictionary, mark
FOOTER_BYTES = struct.calcsize(FOOTER)


def write_token_store(docs: DataFrame, folder: str, tokenizer_path: str, *, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 0, sample_docs: int = 600,
                      sample_chars: int = 4000, dictionary_bytes: int = 32_768, level: int = 3) -> None:
    """Encode every document and write a new store to ``folder``.

    A null or empty text becomes the end id alone. Rows with equal ids all stay,
    ordered by text; rows with a null id come first. An empty table gives a store
    without files. Only the dictionary is fitted on a sample: the first
    ``sample_chars`` characters of at most ``sample_docs`` documents, chosen by
    the hash of their id.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spark = docs.sparkSession
    share = 1_000_000 * sample_docs // max(docs.count(), 1) + 1
    sample = [r.text for r in docs.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share)
              .select(F.substring("text", 1, sample_chars).alias("text")).limit(sample_docs).collect()]
    dictionary = train_dictionary(encoder(tokenizer_path, end_id).encode(sample), dictionary_bytes)
    digest = hashlib.sha256(dictionary).digest()
    spark.createDataFrame([(digest, dictionary)], "hash binary, dictionary binary").coalesce(1) \
        .write.parquet(f"{folder}/dictionary")
    files = f"{folder}/files"
    store, path = filesystem(files)
    store.create_dir(path, recursive=True)

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path, end_id).encode
        compress = zstandard.ZstdCompressor(
            level=level, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        ids, offsets, sizes, tokens, at, name, out = [], [], [], [], 0, None, None
        for part in (p for whole in parts for p in large_pieces(whole)):
            if out is None:
                name = new_file(files, ".tokens")
                target, local = filesystem(name)
                out = target.open_output_stream(local)
            ids.append(part.column(0))
            for raw in encode(part.column(1).to_pylist()):
                frame = compress(raw)
                out.write(frame)
                offsets.append(at)
                sizes.append(len(frame))
                tokens.append(len(raw) // 4)
                at += len(frame)
        if out is None:
            return
        index = pa.table({"id": pa.chunked_array(ids), "offset": pa.array(offsets, pa.int64()),
                          "size": pa.array(sizes, pa.int64()), "n_tokens": pa.array(tokens, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as stream:
            stream.write_table(index)
        raw = sink.getvalue().to_pybytes()
        out.write(raw)
        out.write(struct.pack(FOOTER, len(raw), digest, MARK))
        out.close()
        yield pa.RecordBatch.from_pydict(
            {"shard": [TaskContext.get().partitionId()], "file": [name], "n_docs": [len(tokens)],
             "n_tokens": [sum(tokens)]}, schema=_MANIFEST)

    docs.repartitionByRange("id").sortWithinPartitions("id", "text") \
        .mapInArrow(write, "shard int, file string, n_docs long, n_tokens long") \
        .write.parquet(f"{folder}/manifest")


_MANIFEST = pa.schema([("shard", pa.int32()), ("file", pa.string()), ("n_docs", pa.int64()),
                       ("n_tokens", pa.int64())])


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary for ``samples``; empty where they are too few or too short to learn from."""
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, samples)) // 8), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def read_index(file, digest: bytes) -> pa.Table:
    """The index of an open ``.tokens`` file, after checking its mark and dictionary hash."""
    end = file.size()
    length, used, mark = struct.unpack(FOOTER, file.read_at(FOOTER_BYTES, end - FOOTER_BYTES))
    if mark != MARK or used != digest:
        raise ValueError("not a token file, or one written with another dictionary")
    return pa.ipc.open_stream(file.read_at(length, end - FOOTER_BYTES - length)).read_all()


def read_token_store(spark: SparkSession, folder: str, ids: Iterable | None = None) -> DataFrame:
    """Every document of a store: doc_id, start, n_tokens and ids (little-endian unsigned 32-bit).

    ``start`` counts the ids of all documents before it. With ``ids``, only those
    documents are returned, and only their frames are read.
    """
    dictionary = spark.read.parquet(f"{folder}/dictionary").first()
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    manifest = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    wanted = None if ids is None else set(ids)
    digest, content = bytes(dictionary["hash"]), bytes(dictionary["dictionary"])
    id_type = _id_type(spark, folder, digest)
    kinds = pa.schema([("doc_id", id_type), ("start", pa.int64()), ("n_tokens", pa.int64()),
                       ("ids", pa.binary())])

    def documents(file: str, start: int) -> Iterator[tuple]:
        decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content)).decompress
        source, path = filesystem(file)
        with source.open_input_file(path) as opened:
            index = read_index(opened, digest)
            starts = start + np.cumsum(index["n_tokens"].to_numpy()) - index["n_tokens"].to_numpy()
            for i, key in enumerate(index["id"].to_pylist()):
                if wanted is None or key in wanted:
                    frame = opened.read_at(index["size"][i].as_py(), index["offset"][i].as_py())
                    raw = decompress(frame)
                    yield key, int(starts[i]), len(raw) // 4, raw

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for file, start in zip(part["file"].to_pylist(), part["start"].to_pylist()):
                yield from batches(documents(file, start), kinds, lambda row: len(row[3]))

    spark_type = {"int64": "long", "int32": "int"}.get(str(id_type), "string")
    return manifest.select("file", "start").repartition(max(1, manifest.count())) \
        .mapInArrow(read, f"doc_id {spark_type}, start long, n_tokens long, ids binary")


def _id_type(spark: SparkSession, folder: str, digest: bytes) -> pa.DataType:
    first = spark.read.parquet(f"{folder}/manifest").select("file").first()
    if first is None:
        return pa.int64()
    source, path = filesystem(first.file)
    with source.open_input_file(path) as opened:
        return read_index(opened, digest).schema.field("id").type
