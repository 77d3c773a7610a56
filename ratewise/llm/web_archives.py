"""Web archives: WARC records inside ZIP packages, read back by byte ranges.

Each package holds two stored (uncompressed) members: ``archive/data.warc.gz``, in which every
record is a gzip member of its own, and ``indexes/index.cdx`` with the place of every record. A
reader therefore needs only the end of a package to find both members, and can then fetch any run
of records without unpacking anything. Packages may exceed 4 GB (ZIP64).

Pages with equal payloads are stored once: the one with the smallest key as a response, the others
as revisits that name it. The folder is any location that pyarrow can open (a shared path or an
object store), as tasks write and read the packages themselves. A task that is run again writes a
new package; only those of finished tasks are listed and read.

Defined results: a null or empty page is a record with an empty payload, and revisits work for it
too. Rows that repeat the smallest key of their payload are all responses. A table without rows
gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.components import spread
from ratewise.session import shared_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
#: Compressed bytes of records fetched at once.
RANGE = 4_000_000
END, END64, LOCATOR64, ENTRY, LOCAL = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04"
RECORDS = ("page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, "
           "record_type string, refers_to bigint")


def _record(key: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{key}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    c = zlib.compressobj(1, zlib.DEFLATED, 31)
    return c.compress(data) + c.flush()


def write_archives(pages: DataFrame, key: str, url: str, html: str, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write one package per task into ``folder``; returns their paths and record counts.

    Payloads of fewer than ``min_bytes`` bytes are never stored as revisits.
    """
    shared_dir(pages.sparkSession)
    rows = pages.select(F.col(key).cast("bigint").alias("key"), F.regexp_replace(F.coalesce(F.col(url).cast("string"), F.lit("")), r"[\r\n]", "").alias("url"),
                        F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(spread(first), "digest", "left").select("key", "url", "payload", F.when((F.octet_length("payload") >= min_bytes) & (F.col("first") < F.col("key")), F.col("first")).alias("refers"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: list[str] = []
        target = package = member = path = None
        for batch in batches:
            if batch.num_rows and package is None:
                store, base = fs.FileSystem.from_uri(folder)
                store.create_dir(base, recursive=True)
                name = f"{uuid.uuid4().hex}.zip"
                path, at = f"{folder.rstrip('/')}/{name}", 0
                target = store.open_output_stream(f"{base.rstrip('/')}/{name}")
                package = zipfile.ZipFile(target, "w", zipfile.ZIP_STORED, allowZip64=True)
                member = package.open(DATA, "w", force_zip64=True)
            for k, u, p, r in zip(*(c.to_pylist() for c in batch.columns)):
                packed = _gzip(_record(k, u, p, r))
                member.write(packed)
                places.append(f"{k} {at} {len(packed)}\n")
                at += len(packed)
        if package is not None:
            member.close()
            package.writestr(INDEX, "".join(places))
            package.close()
            target.close()
            yield pa.RecordBatch.from_pydict({"archive": [path], "records": [len(places)]})

    return rows.mapInArrow(write, "archive string, records bigint").checkpoint()


def find_members(file) -> dict[str, tuple[int, int]]:
    """Where the bytes of each stored member begin, and how many they are."""
    size = file.size()
    tail_at = max(0, size - 65_557 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP package: no end record")
    entries, length, start = struct.unpack_from("<10xHII", tail, end)
    if tail[max(0, end - 20):end][:4] == LOCATOR64:
        record_at = struct.unpack_from("<8xQ", tail, end - 20)[0]
        record = file.read_at(56, record_at)
        if record[:4] != END64:
            raise ValueError("broken ZIP64 end record")
        entries, length, start = struct.unpack_from("<32xQQQ", record)
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(entries):
        if directory[at:at + 4] != ENTRY:
            raise ValueError("broken ZIP directory")
        method, packed, full, n, more, note, local = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name, extra = directory[at + 46:at + 46 + n].decode(), directory[at + 46 + n:at + 46 + n + more]
        at += 46 + n + more + note
        while len(extra) >= 4:  # ZIP64 sizes stand here, only for the fields that overflow
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + width:]
        if method == 0:
            head = file.read_at(30, local)
            if head[:4] != LOCAL:
                raise ValueError("broken ZIP member")
            found[name] = (local + 30 + sum(struct.unpack_from("<26xHH", head)), packed)
    return found


def _open(path: str):
    store, base = fs.FileSystem.from_uri(path)
    return store.open_input_file(base)


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            with _open(path) as file:
                members = find_members(file)
                start, _ = members[DATA]
                at, size = members[INDEX]
                found: list[tuple[int, list[int]]] = []
                for line in file.read_at(size, at).splitlines():
                    _, offset, length = map(int, line.split())
                    if not found or offset + length - found[-1][0] > RANGE:
                        found.append((offset, []))
                    found[-1][1].append(length)
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(found), pa.string()), pa.array([start + a for a, _ in found], pa.int64()),
                                              pa.array([n for _, n in found], pa.list_(pa.int64()))], ["archive", "at", "sizes"])


def parse_record(data: bytes) -> tuple:
    """(page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to) of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    size = int(http.decode().rpartition("Content-Length: ")[2])
    number = lambda uri: int(uri.strip("<>").rpartition(":")[2])
    if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    refers = number(fields["WARC-Refers-To"]) if kind == "revisit" else None
    return number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], payload if kind == "response" else None, size, digest, kind, refers


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RECORDS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    for batch in batches:
        for path, at, sizes in zip(*(c.to_pylist() for c in batch.columns)):
            with _open(path) as file:
                data = file.read_at(sum(sizes), at)
            rows, done = [], 0
            for size in sizes:
                rows.append(parse_record(zlib.decompress(data[done:done + size], 31)))
                done += size
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the packages in the column ``archive``; revisits have no payload of their own."""
    places = archives.select("archive").mapInArrow(_ranges, "archive string, at bigint, sizes array<bigint>")
    return spread(places).mapInArrow(_read, RECORDS)
