"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Rows are records: record_id, record_type, target_uri, refers_to, payload_digest
(SHA-256, hexadecimal), payload_bytes and payload. A revisit record has the
digest and length of a payload that the record in refers_to holds.

Each record is a gzip member of its own that states its compressed length in an
extra field. The reader unpacks the headers first; when a pushed-down filter on
record_type, record_id, target_uri or refers_to rules the record out, or when
the option ``payload`` is ``false``, it jumps to the next member. The length of
the payload is in a header of its own for that. Archives by others work too:
without the field a member is unpacked piecewise and dropped, and without the
header the payload is read for its length.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from roadlake.session import ship_package

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
_COLUMNS = [part.split()[0] for part in SCHEMA.split(", ")]
_ARROW = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.binary() if c == "payload" else pa.string())
                    for c in _COLUMNS])
_HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
            "refers_to": "warc-refers-to"}
_LENGTH = "X-Payload-Length"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Batches given to Spark hold about this many bytes of payload; pieces read at a time.
_BATCH_BYTES, _PIECE = 8 << 20, 1 << 16


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _header_value(value: str) -> str:
    """A header value on one line."""
    return value.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")


def _plain_value(value: str) -> str:
    return value.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")


def record_bytes(row: dict, date: str) -> bytes:
    """One record, uncompressed. The HTTP header in its block states the full payload's length."""
    payload, revisit = row["payload"] or b"", row["record_type"] == "revisit"
    digest = row["payload_digest"] or hashlib.sha256(payload).hexdigest()
    length = len(payload) if row["payload_bytes"] is None else row["payload_bytes"]
    block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % length + (b"" if revisit else payload)
    headers = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": date,
               "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": f"sha256:{digest}", _LENGTH: str(length if revisit else len(payload)),
               "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
               "WARC-Profile": _SAME_PAYLOAD if revisit else None,
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = [f"{name}: {_header_value(value)}\r\n" for name, value in headers.items() if value is not None]
    return b"WARC/1.1\r\n" + "".join(lines).encode() + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    """A gzip member with its own and its unpacked length in the extra field ``sl``."""
    pack = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = pack.compress(data) + pack.flush()
    extra = b"sl" + struct.pack("<HII", 8, len(body) + 32, len(data) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


class RecordFile:
    """The records of one archive, compressed or not, headers before blocks."""

    def __init__(self, file):
        self.file, self.at = io.BufferedReader(file, _PIECE), 0

    def _member(self) -> Iterator[bytes]:
        """Pieces of the gzip member at the current position; afterwards the position is its end."""
        unpack, start = zlib.decompressobj(31), self.at
        self.file.seek(start)
        while not unpack.eof:
            piece = self.file.read(_PIECE)
            if not piece:
                raise EOFError(f"the archive ends inside the record at byte {start}")
            start += len(piece)
            self.at = start
            # Bounded output keeps a record of extreme compression from filling the memory.
            data = unpack.decompress(piece, _PIECE * 16)
            while unpack.unconsumed_tail:
                yield data
                data = unpack.decompress(unpack.unconsumed_tail, _PIECE * 16)
            self.at -= len(unpack.unused_data)
            yield data

    def _plain(self) -> Iterator[bytes]:
        self.file.seek(self.at)
        while piece := self.file.read(_PIECE):
            yield piece

    def records(self, wanted) -> Iterator[tuple[dict[str, str], bytes | None]]:
        """Headers (lower-case names) and block of each record; the block is None unless ``wanted(headers)``."""
        while True:
            self.file.seek(self.at)
            head = self.file.read(24)
            if not head.strip():
                return
            start, packed = self.at, head[:2] == b"\x1f\x8b"
            pieces, data = (self._member() if packed else self._plain()), b""
            while b"\r\n\r\n" not in data and (piece := next(pieces, None)) is not None:
                data += piece
            top, _, rest = data.partition(b"\r\n\r\n")
            lines = (line.partition(":") for line in top.decode("utf-8", "replace").split("\r\n")[1:])
            headers = {name.strip().lower(): value.strip() for name, _, value in lines}
            length, block = int(headers.get("content-length", 0)), None
            if wanted(headers):
                parts, have = [rest], len(rest)
                while have < length and (piece := next(pieces, None)) is not None:
                    parts.append(piece)
                    have += len(piece)
                block = b"".join(parts)[:length]
            if not packed:
                self.at = start + len(top) + 4 + length + 4
            elif block is None and head[3] == 4 and head[12:14] == b"sl":
                self.at = start + struct.unpack("<I", head[16:20])[0]
            else:
                for _ in pieces:
                    pass
            yield headers, block


@dataclass
class ArchiveFiles(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    """Plans tasks of whole archives and reads only the records that pass the pushed-down filters."""

    def __init__(self, options: dict):
        self.path, self.payload = options["path"], options.get("payload", "true").lower() != "false"
        self.task_bytes = int(options.get("task_bytes", 128 << 20))
        self.filters: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if name in _HEADERS and isinstance(f, (EqualTo, In, StringStartsWith)):
                self.filters.append((name, type(f).__name__, f.value))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        files, path = _file_system(self.path)
        info = files.get_file_info(path)
        found = [info] if info.type == fs.FileType.File else files.get_file_info(fs.FileSelector(path, recursive=True))
        tasks, room = [], 0
        for f in sorted(found, key=lambda f: f.path):
            if f.type == fs.FileType.File and f.base_name.endswith((".warc", ".warc.gz")):
                if not tasks or f.size > room:
                    tasks.append(ArchiveFiles([]))
                    room = self.task_bytes
                tasks[-1].paths.append(f.path)
                room -= f.size
        return tasks or [ArchiveFiles([])]

    def _passes(self, row: dict) -> bool:
        tests = {"EqualTo": lambda v, x: v == x, "In": lambda v, x: v in x, "StringStartsWith": lambda v, x: v.startswith(x)}
        return all(row[name] is not None and tests[kind](row[name], value) for name, kind, value in self.filters)

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        files, _ = _file_system(self.path)

        def described(headers: dict[str, str]) -> dict:
            values = {c: headers.get(h) for c, h in _HEADERS.items()}
            return {c: v and _plain_value(v.strip("<>") if c in ("record_id", "refers_to") else v) for c, v in values.items()}

        def from_headers(headers: dict[str, str]) -> bool:
            return not self.payload and headers.get(_LENGTH.lower(), "").isdecimal()

        rows, held = [], 0
        for path in partition.paths:
            with files.open_input_file(path) as file:
                for headers, block in RecordFile(file).records(lambda h: not from_headers(h) and self._passes(described(h))):
                    row, payload = described(headers), b""
                    if block is None and not (from_headers(headers) and self._passes(row)):
                        continue
                    row["payload_digest"] = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
                    if block is None:
                        row["payload_bytes"], row["payload"] = int(headers[_LENGTH.lower()]), None
                    else:
                        http, parted, payload = block.partition(b"\r\n\r\n")
                        if not headers.get("content-type", "").startswith("application/http") or not parted:
                            http, payload = b"", block
                        stated = [x.split(b":")[1] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
                        row["payload_bytes"] = int(stated[0]) if stated and row["record_type"] == "revisit" else len(payload)
                        row["payload"] = payload if self.payload and row["record_type"] != "revisit" else None
                    rows.append(row)
                    held += len(payload) + 500
                    if held >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ARROW)


@dataclass
class WrittenFiles(WriterCommitMessage):
    paths: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes hidden files that get their names when all tasks have succeeded."""

    def __init__(self, options: dict):
        self.path, self.date = options["path"], options.get("date", "1970-01-01T00:00:00Z")
        self.file_bytes = int(options.get("file_bytes", 1 << 30))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        files, folder = _file_system(self.path)
        files.create_dir(folder)
        paths, out, size = [], None, 0
        for batch in iterator:
            for start in range(0, batch.num_rows, 256):
                for row in batch.slice(start, 256).to_pylist():
                    if out is None:
                        paths.append(f"{folder}/.{uuid.uuid4().hex}.warc.gz.part")
                        out, size = files.open_output_stream(paths[-1]), 0
                    member = gzip_member(record_bytes(row, self.date))
                    out.write(member)
                    size += len(member)
                    if size >= self.file_bytes:
                        out.close()
                        out = None
        if out is not None:
            out.close()
        return WrittenFiles(paths)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        files, _ = _file_system(self.path)
        for path in (p for m in messages if m for p in m.paths):
            folder, _, name = path.rpartition("/")
            files.move(path, f"{folder}/{name[1:].removesuffix('.part')}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        files, _ = _file_system(self.path)
        for path in (p for m in messages if m for p in m.paths):
            files.delete_file(path)


class WarcDataSource(DataSource):
    """Options: path; reading: payload, task_bytes; writing: date (of all records), file_bytes."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to: use mode('append')")
        return WarcWriter(dict(self.options))


def register_warc(spark: SparkSession) -> None:
    """Make the format known to the session and let filters reach its reader."""
    ship_package(spark)
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def write_archives(records: DataFrame, path: str, **options: str) -> None:
    """Append ``records`` (columns as in ``SCHEMA``, in any order) to the archives below ``path``."""
    register_warc(records.sparkSession)
    records.select(*_COLUMNS).write.format("warc").mode("append").options(**options).save(path)


def read_archives(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """The records of all archives (``.warc``, ``.warc.gz``) below ``path``."""
    register_warc(spark)
    return spark.read.format("warc").options(**options).load(path)
