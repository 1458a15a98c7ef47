"""Web archives (WARC) with one compressed member per record and a sidecar offset index.

Some crawlers compress an archive as one gzip stream, so reading one record means inflating all before it.  The
normaliser inflates such a file once, from start to end, and writes every record as a gzip member of its own, together
with an index of offsets.  Each record can then be read by itself, by any task.

Files are opened by URI through Arrow's file systems (local, HDFS, object stores).  A task writes under a name of its
own and renames the finished file, so a repeated task can't leave half a file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drytrace.session import cut_lineage, scratch_path

LINE_END = b"\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, path string, offset long, length long"
READ_AHEAD = 1 << 20


@dataclass
class Record:
    """One archive record: its header fields and its block."""

    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in self.fields.items()), f"Content-Length: {len(self.block)}", "", ""]
        return b"".join(("\r\n".join(lines).encode(), self.block, LINE_END, LINE_END))

    @property
    def page_id(self) -> int | None:
        return _page_id(self.fields["WARC-Record-ID"])


def _page_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> Record:
    """The record of a page: a response with its payload, or a revisit that names the response with the same payload."""
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _page_name(page_id), "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    if url:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _page_name(refers_to), "WARC-Profile": REVISIT_PROFILE}
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return Record(fields, head + (payload if refers_to is None else b""))


def read_records(stream: io.BufferedIOBase) -> Iterator[Record]:
    """The records of an uncompressed archive stream, one at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not an archive record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        length = int(fields.pop("Content-Length"))
        block = stream.read(length)
        if len(block) < length:
            raise ValueError("the archive ends inside a record")
        yield Record(fields, block)


def _write_whole(folder: str, name: str, write) -> str:
    """Let ``write`` fill a new file, then give it its name; returns the file's path."""
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    draft = f"{root}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        write(out)
    system.move(draft, f"{root}/{name}")
    return f"{folder}/{name}"


def write_streams(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", level: int = 6) -> DataFrame:
    """Write pages (page_id, url, html, digest, refers_to) as archives of one gzip stream each, one for each partition.

    Returns the archives' paths.
    """

    def write(batches):
        def fill(out):
            with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=level, mtime=0) as packed:
                for batch in batches:
                    for page_id, url, html, digest, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to"))):
                        digest = base64.b32encode(bytes.fromhex(digest.as_py())).decode()
                        record = page_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), digest, refers_to.as_py(), date)
                        packed.write(record.to_bytes())

        path = _write_whole(folder, f"part-{TaskContext.get().partitionId():06d}.warc.gz", fill)
        yield pa.RecordBatch.from_pydict({"path": [path]})

    return pages.mapInArrow(write, "path string")


def normalise(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite archives (column path) with one gzip member per record.

    Returns the offset index (page_id, path, offset, length).  The same index lies beside each new archive as a file
    of JSON lines with the ending ``.index``.
    """

    def rewrite(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, place = fs.FileSystem.from_uri(path)
                name, index = path.rsplit("/", 1)[1], []

                def fill(out, system=system, place=place, index=index):
                    with system.open_input_stream(place, compression=None, buffer_size=READ_AHEAD) as packed, gzip.GzipFile(fileobj=packed) as stream:
                        offset = 0
                        for record in read_records(io.BufferedReader(stream, READ_AHEAD)):
                            member = gzip.compress(record.to_bytes(), level, mtime=0)
                            out.write(member)
                            index.append((record.page_id, offset, len(member)))
                            offset += len(member)

                target = _write_whole(folder, name, fill)
                _write_whole(folder, f"{name}.index", lambda out, index=index: out.write(
                    "".join(json.dumps(dict(zip(("page_id", "offset", "length"), x))) + "\n" for x in index).encode()))
                columns = list(zip(*index)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array([target] * len(index), pa.string()),
                                                  pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())], ["page_id", "path", "offset", "length"])

    return archives.mapInArrow(rewrite, INDEX)


def read_indexed(index: DataFrame) -> DataFrame:
    """Read the records that an offset index lists, each by its own member.

    Columns: ``page_id``, ``payload_bytes`` and ``payload_digest`` (of the full payload; a revisit's are those it was
    recorded with), ``record_type`` and ``refers_to``.
    """

    def read(batches):
        path, file = None, None
        for batch in batches:
            rows = []
            for page_id, own_path, offset, length in zip(*(batch.column(c).to_pylist() for c in ("page_id", "path", "offset", "length"))):
                if own_path != path:
                    system, place = fs.FileSystem.from_uri(own_path)
                    path, file = own_path, system.open_input_file(place)
                record = next(read_records(io.BytesIO(gzip.decompress(file.read_at(length, offset)))))
                head, _, payload = record.block.partition(LINE_END * 2)
                if record.fields["WARC-Type"] == "response":
                    size, digest, refers_to = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), None
                else:
                    size = int(next(x for x in head.split(LINE_END) if x.startswith(b"Content-Length:")).partition(b":")[2])
                    digest, refers_to = record.fields["WARC-Payload-Digest"].removeprefix("sha1:"), _page_id(record.fields["WARC-Refers-To"])
                rows.append((page_id, size, digest, record.fields["WARC-Type"], refers_to))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                                             ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return index.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``digest`` (hexadecimal SHA-1 of the payload) and ``refers_to``, the largest page_id with an equal payload.

    ``refers_to`` is null for that page itself, for pages without an id and for payloads of fewer than ``least_bytes``.
    Pages may share an id; each row stays and follows its own payload.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    narrow = pages.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least_bytes).select("page_id", "digest")
    repeated = narrow.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = narrow.join(repeated, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    return pages.join(revisits, ["page_id", "digest"], "left")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages as whole-stream archives, normalise them and read every record back through the index.

    One row per page, see ``read_indexed``.  A null html is an empty payload.  The archives lie in the shared
    checkpoint folder.
    """
    folder = scratch_path(pages.sparkSession, "archives")
    streams = cut_lineage(write_streams(with_revisits(pages), f"{folder}/streams"))
    return read_indexed(cut_lineage(normalise(streams, f"{folder}/records")))
