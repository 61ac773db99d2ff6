"""Write web pages to WARC archives, normalise the compression and read them back.

An archive compressed as one gzip stream can only be read from its start. The
normaliser inflates such a file once, from start to end, writes every record as
a gzip member of its own and puts an index of their offsets beside the file, so
that any record can be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketyard.sources.intermediate import stored
from ticketyard.session import new_run_folder

BLOCK = 1 << 20
INFLATED = 4 << 20
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder's address, and the path in it."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url)))
    if refers_to is not None:
        fields.append(("WARC-Refers-To", f"<urn:page:{refers_to}>"))
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write each partition of (page_id, url, html) as one gzip stream of WARC
    records; return the files' (path).

    Of pages with equal payloads of `least_bytes` or more, the one of smallest
    page_id is stored and the others refer to it. A null html is an empty
    payload. Pages without an id are always stored in full unless an equal page
    has one. A task that is run again writes a new file, and only files of
    finished tasks are returned.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    firsts = keyed.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))
    linked = keyed.join(firsts, "digest", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        name, out, squeeze = f"{uuid.uuid4().hex}.warc.gz", None, zlib.compressobj(1, wbits=31)
        for batch in batches:
            for row in range(len(batch)):
                page_id, url, html, digest, first = (batch[c][row].as_py() for c in ("page_id", "url", "html", "digest", "first"))
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                code = base64.b32encode(bytes.fromhex(digest)).decode()
                out.write(squeeze.compress(_record(page_id, url, html.encode(), code, None if first == page_id else first, date)))
        if out:
            out.write(squeeze.flush())
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["path"])

    return stored(linked.select("page_id", "url", "html", "digest", "first").mapInArrow(run, "path string"), "archives")


class _Inflated:
    """The content of a gzip file, read once from its start in small pieces."""

    def __init__(self, source):
        self.source, self.inflate, self.held = source, zlib.decompressobj(31), bytearray()

    def fill(self) -> bool:
        """Inflate at most INFLATED bytes more; False at the end of the file."""
        piece = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
        if self.inflate.eof:
            self.inflate = zlib.decompressobj(31)
        piece = piece or self.source.read(BLOCK)
        if piece:
            self.held += self.inflate.decompress(piece, INFLATED)
        return bool(piece)

    def until(self, mark: bytes) -> bytes | None:
        seen = 0
        while (at := self.held.find(mark, seen)) < 0:
            seen = max(0, len(self.held) - len(mark))
            if not self.fill():
                return None
        return self.take(at + len(mark))

    def take(self, n: int) -> bytes:
        while len(self.held) < n and self.fill():
            pass
        if len(self.held) < n:
            raise ValueError("the archive ends inside a record")
        out = bytes(self.held[:n])
        del self.held[:n]
        return out


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:] if line)}


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives with one gzip member per record and an index beside
    each; return the new files' (path). The index `<path>.index` has a JSON line
    per record: its offset, compressed length and id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                (store, old), (_, root) = _store(path), _store(folder)
                store.create_dir(root, recursive=True)
                name, at, index = f"{uuid.uuid4().hex}.warc.gz", 0, []
                with store.open_input_stream(old, compression=None) as source, store.open_output_stream(f"{root}/{name}", compression=None) as out:
                    content = _Inflated(source)
                    while head := content.until(b"\r\n\r\n"):
                        fields = _fields(head)
                        member = zlib.compressobj(6, wbits=31)
                        data = member.compress(head + content.take(int(fields["content-length"]) + 4)) + member.flush()
                        out.write(data)
                        index.append(json.dumps({"offset": at, "length": len(data), "id": fields["warc-record-id"]}))
                        at += len(data)
                with store.open_output_stream(f"{root}/{name}.index") as out:
                    out.write("\n".join(index).encode())
                yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["path"])

    return stored(_spread(files).mapInArrow(run, "path string"), "archives")


def _spread(files: DataFrame) -> DataFrame:
    return files.repartition(max(1, files.count()))


def _page(value: str | None) -> int | None:
    number = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(files: DataFrame) -> DataFrame:
    """The records of normalised archives, each read by its offset. Digest and
    size are those of the full payload: computed from stored payloads, and
    declared by records that refer to another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, name = _store(path)
                with store.open_input_stream(f"{name}.index") as source:
                    index = [json.loads(line) for line in source.read().splitlines()]
                rows = []
                with store.open_input_file(name) as source:
                    for entry in index:
                        source.seek(entry["offset"])
                        head, _, block = zlib.decompress(source.read(entry["length"]), wbits=31).partition(b"\r\n\r\n")
                        http, _, payload = block[:-4].partition(b"\r\n\r\n")
                        fields, kind = _fields(head), _fields(head)["warc-type"]
                        size, digest = int(_fields(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
                        if kind == "response":
                            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        rows.append((_page(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, _page(fields.get("warc-refers-to")), size, digest))
                kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [c.split()[0] for c in RECORDS.split(", ")])

    return _spread(files).mapInArrow(run, RECORDS)


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write pages to new archives in the shared folder, normalise these and
    read all records back."""
    folder = new_run_folder(pages.sparkSession, "warc")
    return read_archives(normalise_archives(write_archives(pages, f"{folder}/streams", least_bytes), f"{folder}/records"))
