"""Web archives (WARC) with a two-level capture index.

Writing: every task writes its pages to one archive file, each record
compressed on its own so that it can be read alone. A page whose payload equals
that of a page with a smaller id is stored as a revisit, which names that page
and holds no payload.

Index: records are sorted by their URL with the host reversed, so that pages of
one site lie together. Each index file holds compressed blocks of ``BLOCK``
lines and, at its end, a sparse directory with the first key of each block. The
list of index files with their first keys is small: one entry per file. A
look-up finds the file and then the block by binary search, and reads only that
block and the record it points to.

Archives and index are written through Arrow's file systems to a folder that
all executors see. File names are new in each attempt, and only those of
finished tasks are listed, so a lost executor costs no more than its own tasks.

Defined cases: null html is an empty payload; a page without a URL is listed
under its record id; pages without an id are never merged with others; copies
of a row give records of their own.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.session import materialize, work_root

READ_BYTES = 16_000_000  # stored bytes that one task reads back
BLOCK = 3000
LEAST_SHARED = 100  # bytes of payload from which a copy is stored as a revisit
ENTRY = "key string, file string, at long, size long"


def open_folder(folder: str) -> tuple[FileSystem, str]:
    """Arrow's file system for a folder, and the folder's path there. Arrow names S3 otherwise than Hadoop does."""
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1) if folder.startswith("s3a://") else folder)


def url_key(url: str | None, record: str) -> str:
    """Sort key of a URL: host names from the top level down, then port, path and query, in one spelling."""
    try:
        parts = urlsplit(url or record)
        host, port = parts.hostname, parts.port
    except ValueError:
        host, port, parts = None, None, None
    if not host:
        return url or record
    names = host.removeprefix("www.").split(".")
    tail = (parts.path.rstrip("/") or "/") + (f"?{parts.query}" if parts.query else "")
    return f"{','.join(reversed(names))}{f':{port}' if port else ''}){tail}"


def record_id(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def entry_key(url: str | None, page_id: int | None) -> str:
    """Key of a record in the index: its URL key and its id, in a form that holds no line break."""
    return f"{quote(url_key(url, record_id(page_id)), safe='/:?&=,)(~+%@!*;$#[]')} {record_id(page_id)}"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed WARC record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{record_id(page_id)}>"),
            ("WARC-Target-URI", quote(url or record_id(page_id), safe="/:?&=,)(~+%@!*;$#[]")),
            ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", str(len(block)))]
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<{record_id(refers_to)}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def read_record(data: bytes) -> dict:
    """Fields of a record: page_id, payload_bytes, payload_digest, record_type, refers_to. The digest of a
    response is that of the payload read."""
    whole = zlib.decompress(data, wbits=31)
    head, _, rest = whole.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = re.compile(r"<urn:page:(-?\d+)>").fullmatch
    own, other = number(fields["WARC-Record-ID"]), number(fields.get("WARC-Refers-To", ""))
    stored = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    response = fields["WARC-Type"] == "response"
    digest = hashlib.sha256(payload).hexdigest() if response else stored
    if digest != stored:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return {"page_id": int(own[1]) if own else None,
            "payload_bytes": len(payload) if response else int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": int(other[1]) if other else None}


def revisits(pages: DataFrame) -> DataFrame:
    """(page_id, refers_to) of the pages whose payload a page with a smaller id has too."""
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = (pages.where("page_id is not null").where(F.octet_length("html") >= LEAST_SHARED)
               .select("page_id", F.unhex(F.sha2(html, 256)).alias("digest")))
    first = (digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
             .where("refers_to < last").drop("last"))
    return digests.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every page; returns where each lies: key, file, at, size."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        name = f"{root}/{uuid.uuid4().hex}.warc.gz"
        out, at = None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                payload = html or b""
                record = warc_record(page_id, url, payload, hashlib.sha256(payload).hexdigest(), refers_to)
                if out is None:
                    system.create_dir(root)
                    out = system.open_output_stream(name, compression=None)
                out.write(record)
                rows.append((entry_key(url, page_id), name, at, len(record)))
                at += len(record)
            yield entries(rows)
        if out is not None:
            out.close()

    known = revisits(pages)
    html = F.encode("html", "UTF-8").alias("html")
    return materialize(pages.select("page_id", "url", "html").join(known, "page_id", "left").select(F.col("page_id").cast("long"), "url", html,
                                                                  F.col("refers_to").cast("long"))
                       .mapInArrow(write, ENTRY))


def entries(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"key": pa.string(), "file": pa.string(), "at": pa.int64(), "size": pa.int64()}
    values = list(zip(*rows, strict=True)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, kinds.values(), strict=True)], names=list(kinds))


def write_index(records: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Write the sorted index; returns its files in order as (first key, file)."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        name, out, at = f"{root}/{uuid.uuid4().hex}.index", None, 0
        directory: list[tuple[str, int, int]] = []
        for lines in blocks_of(batches):
            data = zlib.compress("\n".join("\t".join(map(str, line)) for line in lines).encode(), 1)
            if out is None:
                system.create_dir(root)
                out = system.open_output_stream(name, compression=None)
            out.write(data)
            directory.append((lines[0][0], at, len(data)))
            at += len(data)
        if out is not None:
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data + len(data).to_bytes(8, "big"))
            out.close()
            yield entries([(directory[0][0], name, 0, at)])

    parts = (records.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(write, ENTRY))
    return sorted((r["key"], r["file"]) for r in parts.collect())


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    held: list[tuple] = []
    for batch in batches:
        held += zip(*(c.to_pylist() for c in batch.columns), strict=True)
        while len(held) > BLOCK:
            # Lines with one key stay in one block.
            end = next((i for i in range(BLOCK, len(held)) if held[i][0] != held[i - 1][0]), None)
            if end is None:
                break
            yield held[:end]
            held = held[end:]
    if held:
        yield held


class IndexReader:
    """Finds records by key, keeping the last block and the open files at hand."""

    def __init__(self, folder: str, files: list[tuple[str, str]]) -> None:
        self.system, _ = open_folder(folder)
        self.files, self.first_keys = files, [key for key, _ in files]
        self.directory: tuple[str, list] = ("", [])
        self.block: tuple[tuple, dict] = ((), {})
        self.open: tuple[str, pa.NativeFile | None] = ("", None)

    def read(self, file: str, at: int, size: int) -> bytes:
        if self.open[0] != file:
            if self.open[1] is not None:
                self.open[1].close()
            self.open = file, self.system.open_input_file(file)
        return self.open[1].read_at(size, at)

    def find(self, key: str) -> list[tuple[str, int, int]]:
        """Where the records with this key lie: file, at, size."""
        i = bisect_right(self.first_keys, key) - 1
        if i < 0:
            return []
        file = self.files[i][1]
        if self.directory[0] != file:
            end = self.system.get_file_info(file).size
            size = int.from_bytes(self.read(file, end - 8, 8), "big")
            self.directory = file, json.loads(zlib.decompress(self.read(file, end - 8 - size, size)))
        first, at, size = self.directory[1][bisect_right(self.directory[1], key, key=lambda b: b[0]) - 1]
        if self.block[0] != (file, at):
            lines: dict[str, list] = {}
            for line in zlib.decompress(self.read(file, at, size)).decode().split("\n"):
                name, place, start, length = line.split("\t")
                lines.setdefault(name, []).append((place, int(start), int(length)))
            self.block = (file, at), lines
        return self.block[1].get(key, [])


def look_up(keys: DataFrame, folder: str, files: list[tuple[str, str]]) -> DataFrame:
    """The records whose index key is in ``keys.key``, read from the archives.

    Keys are short, but each leads to a whole page, so ``keys.size`` (stored bytes) sets the number of tasks.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, archive = IndexReader(folder, files), IndexReader(folder, files)
        for batch in batches:
            rows = [read_record(archive.read(*place)) for key in batch.column(0).to_pylist()
                    for place in sorted(reader.find(key))]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                ("record_type", pa.string()), ("refers_to", pa.int64())]))

    stored = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    return (keys.select("key").distinct().repartitionByRange(stored // READ_BYTES + 1, "key").sortWithinPartitions("key")
            .mapInArrow(search, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"))


def new_folder(spark: SparkSession) -> str:
    """A new folder for archives under the folder that all executors share."""
    return f"{work_root(spark)}/tickerlake/archives/{uuid.uuid4().hex}"


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write every page to archives, index them, and read all records back through the index."""
    folder = folder or new_folder(pages.sparkSession)
    records = write_archives(pages, folder)
    return look_up(records, folder, write_index(records, folder))
