"""Web pages in WARC records, in ZIP-packaged archives that are read in place.

An archive is a ZIP file whose members are stored, not compressed: WARC data, a
compressed record at a time, and an index of the records.  Readers parse the ZIP
directory, fetch the index and then read single records by range, so an archive
is never extracted and its records spread over all tasks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zipfile
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from itertools import groupby, islice
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textkv.llm.tables import written
from textkv.llm.zip_directory import Member, data_offset, read_members
from textkv.session import new_run_dir, ship_package

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
INDEX_ENDINGS = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
# What a revisit record must name: the kind of revisit it is.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Shorter payloads are stored again: a revisit record wouldn't be smaller.
LEAST_REVISIT = 1000
# An archive's index is held in memory while the archive is written.
RECORDS_PER_ARCHIVE = 50_000
RECORD = {"page_id": pa.string(), "url": pa.string(), "record_type": pa.string(),
          "refers_to": pa.string(), "payload": pa.binary(), "payload_bytes": pa.int64(),
          "payload_digest": pa.string()}
RECORDS_PER_BATCH = 500
PLACES_PER_BATCH = 10_000
# Printable ASCII but "%", which marks what a header can't hold as it is.
PLAIN = "".join(chr(c) for c in range(33, 127) if c != ord("%"))


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def _page_uri(page_id: str | None) -> str:
    """A record's id; every record must have one, also where the page has none."""
    return f"<urn:no-page:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{quote(page_id, safe='')}>"


def _page_of(uri: str | None) -> str | None:
    """The page that a record's id names; ids of other archives stay as they are."""
    name = (uri or "").strip("<>")
    if name.startswith("urn:page:"):
        return unquote(name[len("urn:page:"):])
    return None if name.startswith("urn:no-page:") else name or None


def warc_record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One compressed WARC record holding an HTTP response, or a revisit without its payload.

    ``date`` is the time of capture, such as ``2026-01-31T12:00:00Z``.
    """
    digest = hashlib.sha1(payload).hexdigest()
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http + (payload if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": _page_uri(page_id), "WARC-Date": date,
              "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
              "WARC-Target-URI": None if url is None else quote(url, safe=PLAIN),
              "WARC-Payload-Digest": f"sha1:{digest}",
              "WARC-Refers-To": None if refers_to is None else _page_uri(refers_to),
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = block.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, body


def _hex_digest(labelled: str | None) -> str | None:
    """A digest such as ``sha1:...`` in hex; many archives write it in base 32."""
    digest = (labelled or "").rpartition(":")[2]
    return base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower() or None


def parse_record(data: bytes) -> tuple:
    """The columns of :data:`RECORD` from one compressed record."""
    warc, rest = _headers(gzip.decompress(data))
    http, payload = _headers(rest[:int(warc["content-length"])])
    revisit = warc["warc-type"] == "revisit"
    url, name = warc.get("warc-target-uri"), warc.get("warc-record-id", "")
    if url is not None and name.startswith(("<urn:page:", "<urn:no-page:")):
        url = unquote(url)  # escaped by warc_record
    size = http.get("content-length") if revisit else len(payload)
    return (_page_of(name), url, warc["warc-type"], _page_of(warc.get("warc-refers-to")),
            None if revisit else payload, None if size is None else int(size),
            _hex_digest(warc.get("warc-payload-digest")))


def record_places(path: str, read: Callable[[int, int], bytes], size: int) -> Iterator[tuple[int, int]]:
    """Offset and length of each record that the indexes of a ZIP archive list.

    An index line ends in a JSON object with ``filename``, ``offset`` and ``length``.
    """
    members = read_members(read, size)
    starts: dict[str, int] = {}

    def start_of(member: Member) -> int:
        if not member.stored:
            raise ValueError(f"{path}: compressed member {member.name} can't be read in place")
        return data_offset(read, member)

    indexes = [m for m in members if m.name.endswith(INDEX_ENDINGS)]
    if not indexes:
        raise ValueError(f"{path}: no index of the records")
    for index in indexes:
        lines = read(start_of(index), index.size)
        lines = gzip.decompress(lines) if index.name.endswith(".gz") else lines
        for line in lines.splitlines():
            if line.startswith(b"!") or b"{" not in line:
                continue
            entry = json.loads(line[line.index(b"{"):])
            name = entry["filename"]
            if name not in starts:
                found = [m for m in members if m.name == name or m.name.endswith("/" + name)]
                if not found:
                    raise ValueError(f"{path}: the index names {name}, which isn't there")
                starts[name] = start_of(found[0])
            yield starts[name] + int(entry["offset"]), int(entry["length"])


def _with_first_copies(pages: DataFrame) -> DataFrame:
    """Adds ``refers_to``: the largest id with the same long payload, null for that page itself."""
    keys = pages.select("id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("n"))
    keys = keys.where(F.col("n") >= LEAST_REVISIT).select("id", "digest").distinct()
    first = keys.groupBy("digest").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    again = (keys.join(first.where("copies > 1"), "digest")
             .where(~F.col("id").eqNullSafe(F.col("first"))))
    return pages.join(again.withColumnRenamed("id", "again"), pages["id"].eqNullSafe(F.col("again"))
                      & (F.sha1("payload") == F.col("digest")), "left").select(
        F.col("id").cast("string").alias("id"), "url", "payload",
        F.col("first").cast("string").alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", captured: datetime | None = None) -> DataFrame:
    """Write a record per page and return the archives: ``archive, records``.

    Of pages with equal payloads of at least :data:`LEAST_REVISIT` bytes the one
    with the largest id keeps the payload and the others revisit it.  A null
    page is an empty payload; ids and addresses may be null.  ``captured`` is
    when the pages were captured (default: now).  Repeated rows are
    written again.  Only the archives returned belong to the result: a task that
    failed may have left others in ``folder``.
    """
    ship_package(pages.sparkSession)
    date = (captured or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = _with_first_copies(pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        fs, root = _file_system(folder)
        fs.create_dir(root, recursive=True)
        records = (warc_record(*(c.as_py() for c in row), date) for batch in batches
                   for row in zip(*(batch.column(c) for c in ("id", "url", "payload", "refers_to"))))
        stamp = "".join(filter(str.isdigit, date))
        task, number, record = TaskContext.get().taskAttemptId(), 0, next(records, None)
        while record is not None:
            path, index, at = f"{folder}/{task:08d}-{number:04d}.zip", [], 0
            with fs.open_output_stream(_file_system(path)[1]) as out, zipfile.ZipFile(out, "w") as archive:
                with archive.open(DATA, "w", force_zip64=True) as data:
                    while record is not None and len(index) < RECORDS_PER_ARCHIVE:
                        data.write(record)
                        place = {"offset": at, "length": len(record), "filename": DATA.rpartition("/")[2]}
                        index.append(f"- {stamp} {json.dumps(place)}\n")
                        at += len(record)
                        record = next(records, None)
                archive.writestr(INDEX, "".join(index))
            number += 1
            yield pa.RecordBatch.from_pydict({"archive": [path], "records": [len(index)]})

    return written(rows.mapInArrow(write, "archive string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives listed in column ``archive``, as :data:`RECORD`.

    A revisit has no payload, but its full payload's length and digest.  Archives
    written elsewhere can be read too, if their members are stored and an index
    lists the records (responses and revisits).
    """
    ship_package(archives.sparkSession)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                fs, name = _file_system(path)
                with fs.open_input_file(name) as file:
                    def read(at: int, n: int) -> bytes:
                        return file.read_at(n, at)

                    places = record_places(path, read, file.size())
                    while some := list(islice(places, PLACES_PER_BATCH)):
                        at, n = zip(*some)
                        yield pa.RecordBatch.from_pydict({
                            "archive": pa.array([path] * len(some), pa.string()),
                            "at": pa.array(at, pa.int64()), "n": pa.array(n, pa.int64())})

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(records: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*records), RECORD.values())], list(RECORD))

        for batch in batches:
            rows = sorted(zip(*(c.to_pylist() for c in batch.columns)))
            for path, places in groupby(rows, key=lambda row: row[0]):
                fs, name = _file_system(path)
                with fs.open_input_file(name) as file:
                    records = (parse_record(file.read_at(n, at)) for _, at, n in places)
                    while some := list(islice(records, RECORDS_PER_BATCH)):
                        yield batch_of(some)

    places = archives.select("archive").mapInArrow(locate, "archive string, at long, n long")
    return places.repartition("archive", "at").mapInArrow(
        fetch, "page_id string, url string, record_type string, refers_to string, "
               "payload binary, payload_bytes long, payload_digest string")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back: what each one's record holds."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    records = read_archives(write_archives(pages, new_run_dir(spark, "warc")))
    digest = F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("payload_digest"))
    return records.select(F.col("page_id").cast("long").alias("page_id"), "payload_bytes",
                          digest.alias("payload_digest"), "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))
