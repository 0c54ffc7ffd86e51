"""WARC records in ZIP-packaged web archives (WACZ layout).

An archive is a ZIP file whose members are stored, not deflated: the WARC data
(``archive/data.warc.gz``, one gzip member per record) and a CDXJ index
(``indexes/index.cdxj``).  Since members are stored, a record's bytes can be
read straight from the package: the reader parses the ZIP directory at the
file's end (ZIP64 included), finds the data and index members, and reads
record ranges.  Nothing is unpacked.  Ranges, not files, are the unit of work,
so one very large package is read by many tasks.

Files are opened through pyarrow's file systems, so a path may be local or the
URI of a store; archives are written below the cluster's shared folder.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.tables import map_columns, materialize, read_table, shared_folder, shuffle_partitions

DATA_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
ARCHIVE_BYTES = 256 << 20
RANGE_BYTES = 8 << 20

_END, _END64, _LOCATOR64 = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"
_UNKNOWN32, _UNKNOWN16 = 0xFFFFFFFF, 0xFFFF

RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_digest string, payload_bytes long, payload binary")


# --- the package -----------------------------------------------------------

def stored_members(source, size: int) -> dict[str, tuple[int, int]]:
    """(offset, length) of each member's bytes in a ZIP file of ``size`` bytes.

    ``source`` needs seek and read.  Raises ValueError if it is no ZIP file or
    a member is compressed or encrypted, since its bytes can't then be used in
    place.
    """
    def at(offset: int, n: int) -> bytes:
        source.seek(offset)
        return source.read(n)

    tail_start = max(0, size - 22 - _UNKNOWN16)
    tail = at(tail_start, size - tail_start)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = tail_start + end - 20
    if _UNKNOWN16 == count or _UNKNOWN32 in (length, start):
        mark, _, end64, _ = struct.unpack("<4sIQI", at(locator, 20))
        if mark != _LOCATOR64:
            raise ValueError("ZIP64 locator missing")
        record = at(end64, 56)
        if record[:4] != _END64:
            raise ValueError("ZIP64 directory record missing")
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, p, members = at(start, length), 0, {}
    for _ in range(count):
        flags, method = struct.unpack_from("<HH", directory, p + 8)
        packed, full, name_len, extra_len, note_len = struct.unpack_from("<IIHHH", directory, p + 20)
        header = struct.unpack_from("<I", directory, p + 42)[0]
        name = directory[p + 46:p + 46 + name_len].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[p + 46 + name_len:p + 46 + name_len + extra_len]
        full, packed, header = _wide_sizes(extra, full, packed, header)
        if method or flags & 1:
            raise ValueError(f"{name} is compressed or encrypted")
        local_name, local_extra = struct.unpack("<HH", at(header + 26, 4))
        members[name] = (header + 30 + local_name + local_extra, packed)
        p += 46 + name_len + extra_len + note_len
    return members


def _wide_sizes(extra: bytes, *sizes: int) -> list[int]:
    """Replace the sizes that don't fit 32 bits by those of the ZIP64 field."""
    p, wide = 0, b""
    while p + 4 <= len(extra):
        kind, n = struct.unpack_from("<HH", extra, p)
        if kind == 1:
            wide = extra[p + 4:p + 4 + n]
        p += 4 + n
    values = iter(struct.unpack(f"<{len(wide) // 8}Q", wide[:len(wide) // 8 * 8]))
    return [next(values) if s == _UNKNOWN32 else s for s in sizes]


def _open(path: str):
    where, inner = arrow_fs.FileSystem.from_uri(path)
    return where.open_input_file(inner)


# --- writing ---------------------------------------------------------------

def _one_line(text: str | None) -> str:
    return "".join(c if c > " " else f"%{ord(c):02X}" for c in text) if text else "about:blank"


def warc_record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None,
                date: str) -> bytes:
    """One record: an HTTP response, or a revisit that keeps the response's
    header (with the full payload's length) and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to else payload)
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {_one_line(uri)}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Package:
    """One archive being written: data member first, then its index."""

    def __init__(self, folder: str):
        where, inner = arrow_fs.FileSystem.from_uri(folder)
        where.create_dir(inner, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        self.path = f"{folder}/{name}"
        self.file = where.open_output_stream(f"{inner}/{name}")
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED, allowZip64=True)
        self.data = self.zip.open(DATA_MEMBER, "w", force_zip64=True)
        self.index, self.bytes = io.StringIO(), 0

    def add(self, record: bytes, uri: str | None, date: str) -> None:
        squeeze = zlib.compressobj(4, zlib.DEFLATED, 31)
        packed = squeeze.compress(record) + squeeze.flush()
        self.data.write(packed)
        entry = {"url": _one_line(uri), "filename": "data.warc.gz", "offset": self.bytes, "length": len(packed)}
        self.index.write(f"{_one_line(uri)} {date} {json.dumps(entry)}\n")
        self.bytes += len(packed)

    def close(self, records: int) -> tuple[str, int]:
        self.data.close()
        self.zip.writestr(INDEX_MEMBER, self.index.getvalue())
        self.zip.close()
        self.file.close()
        return self.path, records


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` (record_id, uri, payload binary, refers_to) as archives
    of about ``archive_bytes`` below ``folder``; returns path, records.

    A null payload is written as an empty one.  Archives get new names in
    each task attempt, and the returned list, kept as a table, names only
    those of attempts that succeeded, so repeated tasks add no records.
    """
    columns = ["record_id", "uri", "payload", "refers_to"]

    def write(batches: Iterator[dict]) -> Iterator[dict]:
        now = datetime.now(timezone.utc)
        date, stamp = now.strftime("%Y-%m-%dT%H:%M:%SZ"), now.strftime("%Y%m%d%H%M%S")
        package, records, done = None, 0, []
        for batch in batches:
            for key, uri, payload, target in zip(*(batch[c] for c in columns), strict=True):
                package = package or _Package(folder)
                payload = payload or b""
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                package.add(warc_record(key, uri, payload, digest, target, date), uri, stamp)
                records += 1
                if package.bytes >= archive_bytes:
                    done.append(package.close(records))
                    package, records = None, 0
        if package:
            done.append(package.close(records))
        yield {"path": [path for path, _ in done], "records": [n for _, n in done]}

    return materialize(map_columns(pages.select(*columns), write, "path string, records long"), "archive-list")


# --- reading ---------------------------------------------------------------

def record_ranges(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Byte ranges of whole records in each archive of ``archives`` (path):
    path, start, length.  Neighbouring records share a range of about
    ``range_bytes``; a data member without an index is one range."""
    def locate(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            for path in batch["path"]:
                with _open(path) as source:
                    members = stored_members(source, source.size())
                    index = b""
                    for name, (start, length) in members.items():
                        if name.startswith("indexes/") and name.endswith((".cdxj", ".cdx")):
                            source.seek(start)
                            index += source.read(length)
                yield _columns(_ranges(path, members, index, range_bytes), ["path", "start", "length"])

    return map_columns(archives.select("path").repartition("path"), locate, "path string, start long, length long")


def _columns(rows: Iterator[tuple], names: list[str]) -> dict:
    return dict(zip(names, zip(*rows, strict=True), strict=False)) or {name: [] for name in names}


def _ranges(path: str, members: dict, index: bytes, range_bytes: int) -> Iterator[tuple]:
    known: dict[str, list] = {}
    for line in index.decode().splitlines():
        entry = json.loads(line[line.index("{"):])
        known.setdefault(entry["filename"], []).append((int(entry["offset"]), int(entry["length"])))
    for name, (start, length) in members.items():
        if not name.startswith("archive/"):
            continue
        entries = sorted(known.get(name.removeprefix("archive/"), [(0, length)]))
        begin = end = entries[0][0]
        for offset, size in entries:
            if offset != end or end - begin >= range_bytes:
                if end > begin:
                    yield path, start + begin, end - begin
                begin = offset
            end = offset + size
        if end > begin:
            yield path, start + begin, end - begin


def read_records(ranges: DataFrame) -> DataFrame:
    """The response and revisit records in ``ranges`` (path, start, length) as
    ``RECORD_SCHEMA``.  ``payload_bytes`` and ``payload_digest`` are those of
    the full payload, also for revisits, whose ``payload`` is null.  A
    response whose payload doesn't match its digest raises ValueError."""
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]

    def read(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            for path, start, length in zip(batch["path"], batch["start"], batch["length"], strict=True):
                with _open(path) as source:
                    source.seek(start)
                    data = source.read(length)
                yield _columns((r for r in map(parse_record, _unpacked(data)) if r), names)

    # a fixed number: the ranges are small rows that stand for much reading
    dealt = ranges.repartition(shuffle_partitions(ranges.sparkSession), "path", "start")
    return map_columns(dealt, read, RECORD_SCHEMA)


def _unpacked(data: bytes) -> Iterator[bytes]:
    """Each gzip member of ``data``, unpacked."""
    while data:
        member = zlib.decompressobj(31)
        yield member.decompress(data) + member.flush()
        data = member.unused_data


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> tuple | None:
    """A response or revisit record as a row of ``RECORD_SCHEMA``; None for
    the other record types."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    kind = warc.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    size = int(_headers(http)["content-length"])
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {warc['warc-record-id']} doesn't match its digest")
    return (warc["warc-record-id"].strip("<>"), kind, warc.get("warc-target-uri"),
            warc["warc-refers-to"].strip("<>") if "warc-refers-to" in warc else None, digest, size,
            payload if kind == "response" else None)


# --- pages -----------------------------------------------------------------

def page_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive records of ``pages`` (page_id, url, html; other columns are
    ignored): record_id, uri, payload, refers_to.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest page_id is stored and the others refer to it; rows
    repeated under that same id are each stored.  Null html is an empty
    payload; a page with a null id refers to the others' largest id, and is
    stored if there is none.
    """
    html = F.coalesce("html", F.lit(""))
    keys = pages.select("page_id", F.sha1(F.encode(html, "UTF-8")).alias("digest"), F.octet_length(html).alias("size"))
    keys = keys.filter(F.col("size") >= min_revisit_bytes).select("page_id", "digest")
    stored = keys.groupBy("digest").agg(F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("n"))
    revisits = (keys.distinct().join(stored.filter("n > 1"), "digest")
                .filter(~F.col("page_id").eqNullSafe(F.col("stored_id"))).select("page_id", "digest", "stored_id"))
    full = pages.select("page_id", "url", html.alias("html")).withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    same = full["page_id"].eqNullSafe(revisits["page_id"]) & (full["digest"] == revisits["digest"])
    urn = lambda key: F.concat(F.lit("urn:page:"), F.coalesce(key.cast("string"), F.lit("none")))
    return full.join(revisits, same, "left").select(
        urn(full["page_id"]).alias("record_id"), F.col("url").alias("uri"),
        F.encode("html", "UTF-8").alias("payload"),
        F.when(F.col("stored_id").isNotNull(), urn(F.col("stored_id"))).alias("refers_to"))


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive every crawled page, read the archives back, and report each
    page's record: page_id, payload_bytes, payload_digest, record_type,
    refers_to."""
    archives = write_archives(page_records(read_table(spark, base, "pages")), shared_folder(spark, "archives"))
    page_id = lambda urn: F.expr(f"try_cast(substring({urn}, 10) as bigint)")
    return read_records(record_ranges(archives)).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"))
