"""Write web pages as WARC archives and read them back.

Pages are cut into shards of about equal size by ranges of page_id, so a rerun
writes the same files.  A task writes a shard's records in order, starts a new file
when the compressed one is full, and gives each file its final name only when it is
complete.  The manifest, committed by Spark, lists the files that count.
"""

from __future__ import annotations

import gzip
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from io import BufferedReader
from uuid import UUID, uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.stored import stored
from clickpath.sources.tables import new_run_dir, read_table

#: Uncompressed bytes of the pages that one task writes.
SHARD_BYTES = 256 << 20
#: Compressed size from which the next record goes to a new file; well below a shard's, so that it decides where files end.
FILE_BYTES = 32 << 20
#: Pages whose sizes are summed together when shards are cut.
RANGE_IDS = 256
#: Date of every record; a constant, so that equal pages give equal files.
RECORD_DATE = "2026-01-01T00:00:00Z"

MANIFEST = "file string, shard long, records long, bytes long"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def _record_id(page_id: int | None, repeat: int = 0) -> str:
    name = f"page {page_id}" + (f" again {repeat}" if repeat else "")
    return f"<urn:uuid:{UUID(bytes=sha1(name.encode()).digest()[:16], version=5)}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, repeat: int = 0) -> bytes:
    """One record: a response with its payload, or a revisit of the page ``refers_to`` without it.

    ``repeat`` counts earlier records of the same page, so that every record has its own id.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url or f"urn:page:{page_id}")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, repeat),
        "WARC-Date": RECORD_DATE,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "X-Page-ID": "" if page_id is None else page_id,
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _record_id(refers_to), "X-Refers-To-Page": refers_to, "WARC-Profile": _REVISIT}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _file_system(path: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path)


class _Archive:
    """One file being written under a temporary name."""

    def __init__(self, folder: str, shard: int, number: int) -> None:
        self.system, self.folder = _file_system(folder)
        self.name, self.shard, self.records, self.bytes = f"pages-{shard:07d}-{number:04d}.warc.gz", shard, 0, 0
        self.temporary = f"{self.folder}/{uuid4().hex}.tmp"
        self.out = self.system.open_output_stream(self.temporary, compression=None)

    def add(self, record: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed = packer.compress(record) + packer.flush()
        self.out.write(packed)
        self.records, self.bytes = self.records + 1, self.bytes + len(packed)

    def close(self) -> tuple[str, int, int, int]:
        self.out.close()
        self.system.move(self.temporary, f"{self.folder}/{self.name}")
        return self.name, self.shard, self.records, self.bytes


def _write_shards(folder: str, file_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, last, repeat = None, None, 0
        listed = lambda done: pa.RecordBatch.from_pylist([dict(zip(_MANIFEST.names, file, strict=True)) for file in done], _MANIFEST)
        for batch in batches:
            done = []
            for shard, page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if archive is None or archive.shard != shard or archive.bytes >= file_bytes:
                    number = 0 if archive is None or archive.shard != shard else int(archive.name[-12:-8]) + 1
                    done += [archive.close()] if archive else []
                    archive = _Archive(folder, shard, number)
                repeat = repeat + 1 if last and last[0] == page_id else 0
                if refers_to is None and last == (page_id, html):
                    refers_to = page_id
                last = page_id, html
                archive.add(warc_record(page_id, url, (html or "").encode("utf-8", "replace"), refers_to, repeat))
            yield listed(done)
        if archive:
            yield listed([archive.close()])

    return write


_MANIFEST = pa.schema([("file", pa.string()), ("shard", pa.int64()), ("records", pa.int64()), ("bytes", pa.int64())])


def write_warc(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) below ``folder`` and return the manifest.

    Of pages with equal payloads the one with the smallest page_id is a response;
    the others revisit it, also rows that repeat that page (without a page_id, they are responses too).  A null html is an empty payload, and a null url becomes
    a name made from the page_id.  ``folder`` must be new and reachable for all executors.
    """
    system, path = _file_system(folder)
    system.create_dir(path)
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha1(html).alias("payload"))
    pages = pages.withColumn("id_range", F.floor(F.coalesce("page_id", F.lit(0)) / RANGE_IDS))
    facts = stored(pages.select("page_id", "payload", "id_range", F.octet_length("html").alias("size")), "page-facts")
    before = Window.orderBy("id_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = facts.groupBy("id_range").agg(F.sum("size").alias("size"))
    shards = sizes.select("id_range", F.floor(F.coalesce(F.sum("size").over(before), F.lit(0)) / shard_bytes).alias("shard"))
    # Written first, so that a payload that many pages share can be split between tasks.
    first = stored(facts.groupBy("payload").agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).filter("pages > 1"), "payloads")
    revisits = stored(facts.join(first, "payload").filter("page_id <> first").select("page_id", "payload", F.col("first").alias("refers_to")).distinct(), "revisits")
    ready = (
        pages.join(stored(shards, "shards"), "id_range")
        .join(revisits, ["page_id", "payload"], "left")
        .repartition("shard")
        .sortWithinPartitions("shard", "page_id", "payload", "url")
        .select("shard", "page_id", "url", "html", "refers_to")
    )
    manifest = ready.mapInArrow(_write_shards(folder, file_bytes), MANIFEST)
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def warc_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a gzipped WARC stream, one record in memory at a time."""
    with gzip.GzipFile(fileobj=stream) as records:
        lines = BufferedReader(records, 1 << 20)
        while lines.readline():
            fields = {}
            while (line := lines.readline().strip()):
                name, _, value = line.decode().partition(":")
                fields[name] = value.strip()
            block = lines.read(int(fields["Content-Length"]))
            lines.read(4)
            yield fields, block


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record in the manifest's files: page_id, payload size and digest, type, page referred to, url and html.

    Digests of responses are computed from the payload read; one that differs from
    its header is an error.  Revisits have a null html.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        number = lambda text: int(text) if text else None
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            rows = []
            with system.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for fields, block in warc_records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    html, size = None, int(http.rpartition(b":")[2])
                    if fields["WARC-Type"] == "response":
                        if _digest(payload) != digest or len(payload) != size:
                            raise ValueError(f"{name}: damaged record {fields['WARC-Record-ID']}")
                        html = payload.decode()
                    rows.append((number(fields["X-Page-ID"]), size, digest, fields["WARC-Type"], number(fields.get("X-Refers-To-Page")), fields["WARC-Target-URI"], html))
                    if len(rows) == 500:
                        yield _records(rows)
                        rows = []
            yield _records(rows)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, html string"
    )


_READ = pa.schema(
    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), *((name, pa.string()) for name in ("payload_digest", "record_type")), ("refers_to", pa.int64()), ("url", pa.string()), ("html", pa.string())]
)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(_READ.names, row, strict=True)) for row in rows], _READ)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records that the archives hold."""
    folder = new_run_dir(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder).drop("url", "html")
