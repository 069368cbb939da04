"""Web pages in WARC records, packed in ZIP archives that are read in place.

An archive is a web archive collection (WACZ): a ZIP file with stored members.
It holds the records, each compressed on its own, and a CDXJ index with the
place of each. The reader finds the members in the archive's directory and
fetches runs of whole records by their byte range; nothing is extracted. It also
reads archives that other tools wrote, with or without an index. Paths may be in
any store that ``pyarrow.fs`` opens by its URI.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollview.session import job_dir, stored

RECORDS, INDEX, PAGES = "archive/data.warc.gz", "indexes/index.cdx", "pages/pages.jsonl"
#: A shorter payload is written again rather than referred to.
MIN_REVISIT_BYTES = 1000
#: An archive that has grown beyond this is closed and another begun.
ARCHIVE_BYTES = 1 << 28
#: Whole records are fetched in ranges of about this many bytes.
RANGE_BYTES = 4 << 20
RANGES_PER_TASK = 3
_COMPRESSION = 3
_WALK_BYTES = 1 << 16


# Writing


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>"


def _sort_key(uri: str) -> str:
    """A url with its host from the top domain down, which brings a site's pages together in an index."""
    host, path = re.match(r"(?s)([^/?#]*)(.*)", uri.lower().partition("://")[2]).groups()
    name, colon, port = host.partition(":")
    return f"{','.join(reversed(name.split('.')))}{colon}{port}){path or '/'}"


def _record(
    written_at: datetime, page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None
) -> tuple[bytes, str, dict]:
    """One compressed record with its index key and entry: a response with its payload, or a revisit with the response's headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + (payload or b"")
    uri = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    payload_digest = "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": f"{written_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Page-ID": page_id,
        "WARC-Target-URI": uri or None,
        "WARC-Payload-Digest": payload_digest,
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to, digest),
        "WARC-Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(_COMPRESSION, zlib.DEFLATED, 31)
    packed = packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()
    mime = "text/html" if refers_to is None else "warc/revisit"
    return packed, f"{_sort_key(uri)} {written_at:%Y%m%d%H%M%S}", {"url": uri, "mime": mime, "status": "200", "digest": payload_digest}


def _write_archive(folder: str, first: tuple, records: Iterator[tuple]) -> dict:
    """Write one archive until it is full or the records end."""
    path = f"{folder}/pages-{uuid.uuid4().hex}.wacz"
    files, inner = FileSystem.from_uri(path)
    lines, at, sha256 = [], 0, hashlib.sha256()
    with files.open_output_stream(inner) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        with archive.open(RECORDS, "w", force_zip64=True) as member:
            record = first
            while record is not None:
                packed, key, entry = record
                member.write(packed)
                sha256.update(packed)
                place = {"length": str(len(packed)), "offset": str(at), "filename": RECORDS.rpartition("/")[2]}
                lines.append(f"{key} {json.dumps(entry | place)}\n".encode())
                at += len(packed)
                record = next(records, None) if at < ARCHIVE_BYTES else None
        lines.sort()
        others = {INDEX: b"".join(lines), PAGES: b'{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}\n'}
        resources = [(RECORDS, at, sha256.hexdigest()), *((name, len(data), hashlib.sha256(data).hexdigest()) for name, data in others.items())]
        listed = [{"name": name.rpartition("/")[2], "path": name, "hash": f"sha256:{digest}", "bytes": n} for name, n, digest in resources]
        others["datapackage.json"] = json.dumps({"profile": "data-package", "wacz_version": "1.1.1", "resources": listed}).encode()
        for name, data in others.items():
            archive.writestr(name, data)
    return {"archive": path, "records": len(lines)}


def write_archives(pages: DataFrame, folder: str, written_at: datetime | None = None) -> DataFrame:
    """Write every page as a record and return the archives written: archive, records.

    Of pages with equal html of at least 1000 bytes, the one with the largest
    page_id is kept as a response and the others refer to it. A null html has an
    empty payload. Records are dated ``written_at`` (in UTC; default: now).
    Repeated rows of the kept page are all responses, and so are
    equal pages that all lack a page_id. Archives of tasks that failed are left
    in ``folder`` but are not in the result.
    """
    date = written_at or datetime.now(UTC)
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    sized = pages.select("page_id", "url", payload.alias("payload"))
    sized = sized.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")})
    repeated = sized.filter(F.col("size") >= MIN_REVISIT_BYTES).groupBy(F.col("digest").alias("same")).agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
    # Stored first, so that Spark knows its size before it decides whether payloads need a shuffle.
    repeated = stored(repeated.filter("n > 1").drop("n"), "repeated-pages")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    records = (
        sized.join(repeated, F.col("digest") == F.col("same"), "left")
        .withColumn("refers_to", refers_to)
        .select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "size", "digest", "refers_to")
    )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (_record(date, *(column[i].as_py() for column in batch.columns)) for batch in batches for i in range(batch.num_rows))
        while (first := next(rows, None)) is not None:
            yield pa.RecordBatch.from_pylist([_write_archive(folder, first, rows)])

    files, inner = FileSystem.from_uri(folder)
    files.create_dir(inner, recursive=True)
    return stored(records.mapInArrow(write, "archive string, records long"), "archives")


# Reading


def archive_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member's bytes, from the central directory of a ZIP or ZIP64 file."""

    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    end = file.size()
    tail_at = max(0, end - 65_557)
    tail = read(tail_at, end - tail_at)
    last = tail.rfind(b"PK\5\6")
    if last < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    size, at = struct.unpack_from("<II", tail, last + 12)
    locator = tail_at + last - 20
    if locator >= 0 and (found := read(locator, 20)).startswith(b"PK\6\7"):
        size, at = struct.unpack_from("<QQ", read(struct.unpack_from("<Q", found, 8)[0], 56), 40)
    directory, members, p = read(at, size), {}, 0
    while directory[p : p + 4] == b"PK\1\2":
        method, packed, full, n_name, n_extra, n_comment, offset = struct.unpack_from("<10xH8xIIHHH8xI", directory, p)
        name = directory[p + 46 : p + 46 + n_name].decode()
        extra = directory[p + 46 + n_name : p + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only for those fields that are full
                values = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                full, packed, offset = (next(values) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
            extra = extra[4 + length :]
        if method == 0:
            members[name] = (offset + 30 + sum(struct.unpack_from("<HH", read(offset, 30), 26)), packed)
        p += 46 + n_name + n_extra + n_comment
    return members


def _indexed(index: bytes) -> Iterator[tuple[str, int, int]]:
    """File name, offset and length of every record in a CDXJ index."""
    for line in index.split(b"\n"):
        _, brace, entry = line.partition(b" {")
        if brace:
            entry = json.loads(b"{" + entry)
            yield entry["filename"].rpartition("/")[2], int(entry["offset"]), int(entry["length"])


def _walked(file: pa.NativeFile, at: int, size: int) -> Iterator[tuple[int, int]]:
    """Offset and length of every record, found by unpacking a member from its start."""
    file.seek(at)
    start = done = 0
    unpacker, chunk = zlib.decompressobj(31), b""
    while chunk := chunk or file.read(min(size - done, _WALK_BYTES)):
        unpacker.decompress(chunk)
        done += len(chunk) - len(unpacker.unused_data)
        chunk = unpacker.unused_data
        if unpacker.eof:
            yield start, done - start
            start, unpacker = done, zlib.decompressobj(31)


def _ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["archive"].to_pylist()):
        files, inner = FileSystem.from_uri(path)
        with files.open_input_file(inner) as file:
            members = archive_members(file)
            indexed: dict[str, list[tuple[int, int]]] = {}
            for at, size in (place for name, place in members.items() if re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", name)):
                file.seek(at)
                data = file.read(size)
                for name, offset, length in _indexed(gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data):
                    indexed.setdefault(name, []).append((offset, length))
            for name, (at, size) in members.items():
                if name.startswith("archive/") and name.endswith(".warc.gz"):
                    places = sorted(indexed.get(name.rpartition("/")[2], ())) or _walked(file, at, size)
                    for run in _runs(places):
                        yield pa.RecordBatch.from_pylist([{"archive": path, "at": at + run[0][0], "starts": [o - run[0][0] for o, _ in run], "lengths": [n for _, n in run]}])


def _runs(places: Iterable[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Records in groups that are fetched by one read each."""
    run: list[tuple[int, int]] = []
    for offset, length in places:
        if run and offset + length - run[0][0] > RANGE_BYTES:
            yield run
            run = []
        run.append((offset, length))
    if run:
        yield run


_FIELDS = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
)


def _parse(record: bytes) -> dict | None:
    """The fields of one decompressed record, if it is a response or a revisit; a response's SHA-1 digest is checked."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    algorithm, _, stated = fields.get("warc-payload-digest", "").partition(":")
    digest = None
    if algorithm.lower() == "sha1":
        digest = stated.lower() if len(stated) == 40 else base64.b32decode(stated.upper()).hex()
    if kind == "response":
        found = hashlib.sha1(payload).hexdigest()
        if digest not in (None, found):
            raise ValueError(f"damaged payload in record {fields.get('warc-record-id')}")
        digest, size = found, len(payload)
    else:
        size = _headers(http).get("content-length")
    number = {k: int(fields[k]) if k in fields else None for k in ("warc-page-id", "warc-refers-to-page-id")}
    return {
        "page_id": number["warc-page-id"],
        "url": fields.get("warc-target-uri"),
        "payload_bytes": None if size is None else int(size),
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": number["warc-refers-to-page-id"],
        "payload": payload if kind == "response" else None,
    }


def _headers(head: bytes) -> dict[str, str]:
    """Header values by lower-case name, without the first line."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for one in (one for batch in batches for one in batch.to_pylist()):
        files, inner = FileSystem.from_uri(one["archive"])
        with files.open_input_file(inner) as file:
            file.seek(one["at"])
            data = memoryview(file.read(one["starts"][-1] + one["lengths"][-1]))
        records = (_parse(zlib.decompress(data[start : start + length], 31)) for start, length in zip(one["starts"], one["lengths"]))
        yield pa.RecordBatch.from_pylist([r for r in records if r is not None], schema=_FIELDS)


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives in column ``archive``: page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload.

    Size and SHA-1 digest (lower-case hex) are those of the full payload, also
    for a revisit, whose payload is null. Only responses and revisits are returned.
    Those of other tools have no page_id and no refers_to; of their revisits, what
    is not stated is null. An archive without an index is first unpacked by one
    task to find its records. Ranges of records are spread over all
    tasks, so that one large archive is read by many.
    """
    ranges = stored(archives.select("archive").mapInArrow(_ranges, "archive string, at long, starts array<long>, lengths array<long>"), "ranges")
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    n_tasks = max(1, ranges.count() // RANGES_PER_TASK)
    return ranges.repartition(n_tasks, "archive", "at").mapInArrow(_read_ranges, schema)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the cluster's shared folder."""
    return job_dir(spark, "llm", f"warc-{uuid.uuid4().hex[:12]}")
