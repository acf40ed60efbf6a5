"""Store web pages as WARC files with a two-level capture index, and read them back through it."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.storage import open_store, stored

DIRECTORY = ("first_key string, last_key string, archive string, index_file string, index_offset long, index_length long, "
             "n_records int")
RECORDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
_SEPARATOR = "\t"


def capture_key(url: Column) -> Column:
    """Sort key of a URL: its host from the top domain down, then the rest, so pages of one domain are neighbours.

    ``https://m.example.org:80/a?b#c`` becomes ``org,example,m)/a?b``. Null reads as the empty URL.
    """
    plain = F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^[A-Za-z][A-Za-z0-9+.-]*://|#.*$|[\x00-\x20]", "")
    host = F.lower(F.regexp_extract(plain, r"^([^/:?]*)", 1))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(plain, r"^[^/?]*", ""))


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member holding a WARC record; a revisit keeps the headers of the response and no payload."""
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{_record_id(page_id)}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {re.sub('[\x00-\x20]', '', url or '')}", f"Page-ID: {page_id}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is None:
        body += payload
    else:
        head += [f"WARC-Refers-To: <{_record_id(refers_to)}>", f"Refers-To-Page-ID: {refers_to}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join([*head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n") + packer.flush()


def _record_id(page_id: int) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, f"page:{page_id}").urn


def _parse(record: bytes) -> tuple:
    """A row of RECORDS from a compressed WARC record; lengths and digests of responses are taken from the payload itself."""
    head, body = zlib.decompress(record, 31).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    http, payload = body[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    page_id, url = int(fields["Page-ID"]), fields.get("WARC-Target-URI", "")
    if fields["WARC-Type"] == "response":
        return page_id, url, payload, len(payload), hashlib.sha256(payload).hexdigest(), "response", None
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return page_id, url, None, size, fields["WARC-Payload-Digest"].removeprefix("sha256:"), "revisit", int(fields["Refers-To-Page-ID"])


def write_archives(pages: DataFrame, folder: str, shortest_shared: int = 100, block_records: int = 1000) -> DataFrame:
    """Write a WARC record for each page and the capture index; returns the index's block directory.

    ``pages`` has ``page_id`` (long), ``url`` and ``html`` (null reads as empty). Of the pages with equal payloads of at least
    ``shortest_shared`` bytes the one with the smallest id is stored, and the others refer to it. Records are sorted by
    ``capture_key`` over all files. Next to each archive lies its index: lines of key, offset and length in compressed
    blocks of ``block_records``. The directory has a row for each block, so it stays small enough to search first.

    ``folder`` is a shared folder. A task writes under a name of its own and renames the finished files, so a task
    that runs again leaves no half-written archive. Rows without ``page_id`` are left out; a repeated row gets
    a record for each time.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = (pages.where("page_id IS NOT NULL").select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("html"))
            .withColumn("digest", F.sha2(F.col("html").cast("binary"), 256)).withColumn("key", capture_key(F.col("url"))))
    identity = ["key", "page_id", "digest"]
    long_ones = rows.where(F.octet_length("html") >= shortest_shared).select(*identity)
    shared = long_ones.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = long_ones.join(shared, "digest").where("page_id != refers_to").distinct()
    # Payloads move once, to their place in the archives; what they refer to travels there as short rows of its own.
    laid_out = (rows.unionByName(revisits, allowMissingColumns=True).repartitionByRange(*identity)
                .withColumn("refers_to", F.max("refers_to").over(Window.partitionBy(*identity))).where("html IS NOT NULL")
                .sortWithinPartitions(*identity).select("key", "page_id", "url", "html", "digest", "refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        context = TaskContext.get()
        name = f"pages-{context.partitionId():06d}"
        draft = f"{root}/{name}-{context.taskAttemptId()}"
        directory, lines, keys = [], [], []
        archive = index = None
        at = index_at = 0

        def close_block() -> None:
            nonlocal index_at, lines, keys
            block = zlib.compress("\n".join(lines).encode())
            index.write(block)
            directory.append((keys[0], keys[-1], f"{name}.warc.gz", f"{name}.index", index_at, len(block), len(lines)))
            index_at, lines, keys = index_at + len(block), [], []

        for batch in batches:
            if archive is None and len(batch):
                store.create_dir(root, recursive=True)
                archive, index = (store.open_output_stream(draft + end, compression=None) for end in (".warc.gz", ".index"))
            for i in range(len(batch)):
                key, page_id, url, html, digest, refers_to = (column[i].as_py() for column in batch.columns)
                record = _record(page_id, url, html.encode(), digest, refers_to)
                archive.write(record)
                lines.append(f"{key}{_SEPARATOR}{at}{_SEPARATOR}{len(record)}")
                keys.append(key)
                at += len(record)
                if len(lines) == block_records:
                    close_block()
        if archive is not None:
            if lines:
                close_block()
            archive.close()
            index.close()
            for end in (".warc.gz", ".index"):
                store.move(draft + end, f"{root}/{name}{end}")
        columns = list(zip(*directory)) or [[]] * 7
        types = [pa.string()] * 4 + [pa.int64()] * 2 + [pa.int32()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=[f.split()[0] for f in DIRECTORY.split(", ")])

    return stored(laid_out.mapInArrow(write, DIRECTORY), "capture-directory")


def _block_lines(store: fs.FileSystem, root: str, row: dict) -> list[list[str]]:
    with store.open_input_file(f"{root}/{row['index_file']}") as f:
        block = f.read_at(row["index_length"], row["index_offset"])
    return [line.rsplit(_SEPARATOR, 2) for line in zlib.decompress(block).decode().split("\n")]


def _records_of(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 7
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=[f.split()[0] for f in RECORDS.split(", ")])


def read_archives(directory: DataFrame, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, read block by block through the index."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                places = [(int(offset), int(length)) for _, offset, length in _block_lines(store, root, row)]
                with store.open_input_file(f"{root}/{row['archive']}") as f:
                    yield _records_of([_parse(f.read_at(length, offset)) for offset, length in places])

    spread = directory.repartition(directory.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(read, RECORDS)


def find_captures(directory: DataFrame, folder: str, urls: DataFrame) -> DataFrame:
    """Records of the wanted ``urls`` (column ``url``): the directory gives the blocks, a binary search the byte ranges."""
    wanted = urls.select(capture_key(F.col("url")).alias("wanted")).distinct()
    blocks = directory.join(wanted, (F.col("first_key") <= F.col("wanted")) & (F.col("wanted") <= F.col("last_key")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                lines = _block_lines(store, root, row)
                at = bisect_left(lines, row["wanted"], key=lambda line: line[0])
                found = []
                with store.open_input_file(f"{root}/{row['archive']}") as f:
                    while at < len(lines) and lines[at][0] == row["wanted"]:
                        found.append(_parse(f.read_at(int(lines[at][2]), int(lines[at][1]))))
                        at += 1
                yield _records_of(found)

    return blocks.mapInArrow(find, RECORDS)
