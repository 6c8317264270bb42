"""Web archives: writing pages as WARC records, and a reader that survives damage.

Each record is a gzip member of its own, as the format recommends. The reader
checks every record: its compression, header, length and digest. Where a check
fails, it searches for the next place at which a valid record can begin (a gzip
member that opens with a version line, or a version line in a plain file),
reports the bytes between as a gap and goes on, so one damaged record costs one
record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import Scratch, batches, filesystem, new_file, pieces

GZIP = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.\d\r\n")
LENGTH = re.compile(rb"(?i)\r\nContent-Length:[ \t]*(\d+)[ \t]*\r\n")
CHUNK = 1 << 18
RECORDS = ("file string, offset long, length long, record_type string, record_id string, refers_to string, "
           "url string, payload_bytes long, payload_digest string, payload binary, problem string")
_SCHEMA = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t])
                     for n, t in (c.split(" ") for c in RECORDS.split(", "))])


def write_archives(pages: DataFrame, scratch: Scratch, *, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 0, file_bytes: int = 64 << 20) -> DataFrame:
    """Write one record per page; return the table of archive files.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest id is a response and the others are revisits that refer to it;
    a revisit keeps its headers, not its payload. A null page text is an empty
    payload, a null url is left out, and pages without an id are responses.
    """
    text = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                         text.alias("html"), F.sha1(text.cast("binary")).alias("digest"))
    same = pages.where(F.octet_length("html") >= least_bytes).where("id IS NOT NULL") \
        .groupBy("digest").agg(F.max("id").alias("newest"), F.count("*").alias("n")).where("n > 1")
    same = scratch.store(same.select("digest", "newest"), "shared_payloads")
    marked = pages.join(same, "digest", "left").select(
        F.col("id").cast("string"), "url", "html",
        F.when(F.col("newest") != F.col("id"), F.col("newest").cast("string")).alias("refers_to"))
    folder = f"{scratch.folder}/archives"
    store, path = filesystem(folder)
    store.create_dir(path, recursive=True)

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, used, n = None, "", 0, 0
        for row in (r for whole in parts for p in pieces(whole) for r in zip(*(c.to_pylist() for c in p.columns))):
            if out is None:
                name, used, n = new_file(folder, ".warc.gz"), 0, 0
                target, local = filesystem(name)
                out = target.open_output_stream(local, compression=None)
            raw = gzip_member(record_bytes(*row))
            out.write(raw)
            used, n = used + len(raw), n + 1
            if used >= file_bytes:
                out.close()
                out = None
                yield _file_row(name, used, n)
        if out is not None:
            out.close()
            yield _file_row(name, used, n)

    return scratch.store(marked.mapInArrow(write, "file string, bytes long, records long"), "archive_files")


def _file_row(name: str, used: int, n: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"file": [name], "bytes": [used], "records": [n]})


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def sha1_label(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_urn(key: str | None) -> str:
    return f"<urn:page:{quote(key or '', safe='')}>"


def record_key(urn: str | None) -> str | None:
    """The page's id from a name that ``record_urn`` made; names by other writers stay whole, without brackets."""
    name = (urn or "").removeprefix("<").removesuffix(">")
    return (unquote(name.removeprefix("urn:page:")) if name.startswith("urn:page:") else name) or None


def record_bytes(key: str | None, url: str | None, html: str, refers_to: str | None) -> bytes:
    """One WARC record with its HTTP response; a revisit ends after the HTTP headers."""
    payload = html.encode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (b"" if refers_to is not None else payload)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_urn(key),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{sha1_label(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_label(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="!#$&'()*+,/:;=?@[]~%")
    if refers_to is not None:
        fields["WARC-Refers-To"] = record_urn(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return header.encode() + block + b"\r\n\r\n"


class Damaged(Exception):
    """A record that fails a check."""


class Archive:
    """Random access to an archive of any size; only the record at hand is held."""

    def __init__(self, file):
        self._file, self.size = file, file.size()

    def read(self, at: int, n: int) -> bytes:
        return self._file.read_at(min(n, self.size - at), at) if at < self.size else b""

    def find(self, what: re.Pattern, at: int, reach: int = 16) -> Iterator[int]:
        """Offsets from ``at`` on where ``what`` (at most ``reach`` bytes) occurs."""
        while at < self.size:
            data = self.read(at, CHUNK + reach)
            yield from (at + m.start() for m in what.finditer(data) if m.start() < CHUNK)
            at += CHUNK

    def member(self, at: int, most: int | None = None) -> tuple[bytes, int]:
        """The decompressed gzip member at ``at`` and where it ends; with ``most``, only its first bytes."""
        unpack, out, start = zlib.decompressobj(31), [], at
        while not unpack.eof:
            data = self.read(at, CHUNK)
            if not data:
                raise Damaged("the member is cut off")
            try:
                out.append(unpack.decompress(data, most or 0))
            except zlib.error as error:
                raise Damaged(f"bad compression: {error}") from error
            at += len(data)
            if most:
                return out[0], start
        return b"".join(out), at - len(unpack.unused_data)

    def plain(self, at: int) -> tuple[bytes, int]:
        """The uncompressed record at ``at`` and where it ends."""
        head = b""
        while b"\r\n\r\n" not in head:
            more = self.read(at + len(head), CHUNK)
            if not more or len(head) > 16 * CHUNK:
                raise Damaged("the header has no end")
            head += more
        start = head.index(b"\r\n\r\n") + 4
        length = start + content_length(head[:start]) + 4
        if at + length > self.size:
            raise Damaged("the record is cut off")
        return self.read(at, length), at + length


def content_length(head: bytes) -> int:
    found = LENGTH.search(head)
    if not found:
        raise Damaged("no content length")
    return int(found[1])


def parse_record(raw: bytes) -> dict:
    """Check a whole record and return its fields; raise ``Damaged`` where one is wrong.

    The payload of an HTTP message is what follows its headers, that of any other
    record its whole block. A revisit has no payload here, and a known size only if
    it keeps the HTTP headers with a length.
    """
    if not VERSION.match(raw):
        raise Damaged("no version line")
    head, found, rest = raw.partition(b"\r\n\r\n")
    length = content_length(head + b"\r\n")
    if not found or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise Damaged("the content length is wrong")
    fields = {k.strip().lower(): v.strip() for k, _, v in
              (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[:length]
    algorithm, _, stated = fields.get("warc-block-digest", "").partition(":")
    if algorithm.lower() == "sha1" and stated.upper() not in (sha1_label(block), hashlib.sha1(block).hexdigest().upper()):
        raise Damaged("the block digest is wrong")
    kind, http, payload = fields.get("warc-type", ""), b"", block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    size = len(payload)
    if kind == "revisit":
        length = LENGTH.search(http + b"\r\n")
        payload, size = None, int(length[1]) if length else None
    return {"record_type": kind, "record_id": record_key(fields.get("warc-record-id")),
            "refers_to": record_key(fields.get("warc-refers-to")),
            "url": unquote(fields["warc-target-uri"]) if "warc-target-uri" in fields else None,
            "payload_bytes": size, "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
            "payload": payload}


def next_record(archive: Archive, at: int) -> int:
    """The first offset from ``at`` on where a record can begin, or the end of the file."""
    if archive.read(0, 3) == GZIP or not VERSION.match(archive.read(0, 16)):
        for start in archive.find(re.compile(re.escape(GZIP)), at):
            try:
                if VERSION.match(archive.member(start, 64)[0]):
                    return start
            except Damaged:
                continue
    return next(archive.find(VERSION, at), archive.size)


def salvage(archive: Archive) -> Iterator[dict]:
    """All records that can be read, in order, and a row of type ``gap`` for each damaged stretch."""
    at = 0
    while at < archive.size:
        try:
            raw, end = archive.member(at) if archive.read(at, 3) == GZIP else archive.plain(at)
            yield {"offset": at, "length": end - at, **parse_record(raw)}
        except Damaged as problem:
            end = next_record(archive, at + 1)
            yield {"offset": at, "length": end - at, "record_type": "gap", "problem": str(problem)}
        at = end


def read_archives(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Read the archives named in column ``file``.

    One row per record, plus one of type ``gap`` per quarantined byte range with
    the ``problem`` that opened it. An empty file gives no row.
    """
    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n for part in parts for n in part.column(0).to_pylist()):
            source, path = filesystem(name)
            with source.open_input_file(path) as opened:
                rows = (tuple({"file": name, **row}.get(c) for c in _SCHEMA.names) for row in salvage(Archive(opened)))
                yield from batches(rows, _SCHEMA, lambda row: len(row[9] or b""))

    return files.select("file").repartition(max(1, files.count())).mapInArrow(read, RECORDS)
