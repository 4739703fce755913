"""WARC archives as a Spark data source, and the archiving of web pages with revisit records.

``spark.read.format("warc")`` plans one partition for a few files, leaves out
records by type and header before their payload is looked at, and reads
payloads only if option ``payload`` isn't ``false``.  Writing puts one gzip
member a record, as the format asks, in one file for each task; its column
``payload_digest`` holds the 20 bytes of a SHA-1.  A file counts
only once the whole write has been committed, so lost and repeated tasks leave
no trace.

Record blocks are HTTP responses.  A revisit holds the HTTP header alone; its
``Content-Length`` still tells the size of the payload.

Defined results: a null payload is an empty one.  A page without an id is
always a full response.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith, WriterCommitMessage
from pyspark.sql.types import StructType

from loadpanel.session import scratch_dir

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
#: How the names of lists begin. Each write adds one, with its files and the lists that it replaces.
COMMITTED = "_files"
PARTITION_BYTES = 64 << 20
BLOCK = 1 << 16
BATCH_ROWS, BATCH_BYTES = 10_000, 16 << 20


def file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return pa.fs.FileSystem.from_uri(path)


def committed_lists(fs: pa.fs.FileSystem, root: str) -> dict[str, list[str]]:
    """Names in the list of each committed write, by the name of the list."""
    lists = {}
    for found in fs.get_file_info(pa.fs.FileSelector(root, allow_not_found=True)):
        if found.is_file and found.base_name.startswith(COMMITTED):
            with fs.open_input_stream(found.path) as f:
                lists[found.base_name] = f.read().decode().split()
    return lists


class MemberReader:
    """The gzip members of a file, one record each."""

    def __init__(self, stream):
        self.stream, self.rest = stream, b""

    def records(self) -> Iterator["Record"]:
        while self.rest or (data := self.stream.read(BLOCK)):
            self.rest = self.rest or data
            record = Record(self)
            yield record
            record.skip()


class Record:
    """One record: its header is parsed at once, its block only when asked for."""

    def __init__(self, source: MemberReader):
        self.source, self.inflate, self.data = source, zlib.decompressobj(31), b""
        while b"\r\n\r\n" not in self.data and self._more():
            pass
        head, _, self.data = self.data.partition(b"\r\n\r\n")
        self.header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)

    def _more(self, keep: bool = True) -> bool:
        if self.inflate.eof:
            return False
        data = self.source.rest or self.source.stream.read(BLOCK)
        if not data:
            raise EOFError("the archive ends inside a record")
        part = self.inflate.decompress(data)
        self.source.rest = self.inflate.unused_data
        if keep:
            self.data += part
        return True

    def http_header(self) -> dict[str, str]:
        while b"\r\n\r\n" not in self.data and self._more():
            pass
        return dict(line.split(": ", 1) for line in self.data.partition(b"\r\n\r\n")[0].decode().split("\r\n")[1:] if ": " in line)

    def payload(self) -> bytes:
        parts = [self.data]
        self.data = b""
        while self._more():
            parts.append(self.data)
            self.data = b""
        return b"".join(parts)[: int(self.header["Content-Length"])].partition(b"\r\n\r\n")[2]

    def skip(self) -> None:
        while self._more(keep=False):
            pass


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.wanted: list[tuple[str, str, tuple[str, ...]]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In, StringStartsWith)) else None
            if name in HEADERS:
                self.wanted.append((type(f).__name__, HEADERS[name], f.value if isinstance(f, In) else (f.value,)))
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        fs, root = file_system(self.path)
        if lists := committed_lists(fs, root):
            replaced = {name for names in lists.values() for name in names if name.startswith(COMMITTED)}
            found = fs.get_file_info([f"{root}/{name}" for own, names in lists.items() if own not in replaced for name in names if not name.startswith(COMMITTED)])
        else:
            found = [f for f in fs.get_file_info(pa.fs.FileSelector(root, recursive=True)) if f.path.endswith(".warc.gz")]
        planned, size = [Files([])], 0
        for f in found:
            if size and size + f.size > PARTITION_BYTES:
                planned.append(Files([]))
                size = 0
            planned[-1].paths.append(f.path)
            size += f.size
        return planned

    def _takes(self, header: dict[str, str]) -> bool:
        for kind, name, values in self.wanted:
            value = header.get(name)
            value = value.strip("<>") if value else value
            if value is None or not (value.startswith(values[0]) if kind == "StringStartsWith" else value in values):
                return False
        return True

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.binary() if c == "payload" else pa.string()) for c in [*HEADERS, "payload_bytes", "payload"]])
        fs, _ = file_system(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with fs.open_input_stream(path, compression=None) as stream:
                for record in MemberReader(stream).records():
                    if not self._takes(record.header):
                        continue
                    row = {c: value.strip("<>") if (value := record.header.get(h)) else None for c, h in HEADERS.items()}
                    row["payload_bytes"] = int(record.http_header().get("Content-Length", 0))
                    row["payload"] = record.payload() if self.with_payload else None
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str], overwrite: bool):
        self.path, self.overwrite = options["path"], overwrite

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, root = file_system(self.path)
        fs.create_dir(root)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with fs.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in iterator:
                columns = [batch[c].to_pylist() for c in (*HEADERS, "payload_bytes")]
                for i, (*values, digest, size) in enumerate(zip(*columns)):
                    payload = batch["payload"][i]
                    values.append(f"sha1:{base64.b32encode(digest).decode()}" if digest else None)
                    out.write(self._record(dict(zip(HEADERS.values(), values)), size, payload.as_buffer() if payload.is_valid else b""))
        return Written(name)

    @staticmethod
    def _record(header: dict[str, str | None], size: int, payload) -> bytes:
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
        lines = [f"{k}: <{v}>" if k.endswith(("ID", "To")) else f"{k}: {v}".replace("\r", " ").replace("\n", " ") for k, v in header.items() if v is not None]
        head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(http) + len(payload)}", "", ""]).encode()
        member = zlib.compressobj(1, zlib.DEFLATED, 31)
        return b"".join([member.compress(head + http), member.compress(payload), member.compress(b"\r\n\r\n"), member.flush()])

    def commit(self, messages: list[Written | None]) -> None:
        fs, root = file_system(self.path)
        fs.create_dir(root)
        replaced = committed_lists(fs, root) if self.overwrite else ()
        with fs.open_output_stream(f"{root}/{COMMITTED}-{uuid.uuid4().hex}") as f:
            f.write("\n".join([*replaced, *(m.name for m in messages if m)]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        fs, root = file_system(self.path)
        for m in messages:
            if m:
                fs.delete_file(f"{root}/{m.name}")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options, overwrite)


def register(spark: SparkSession) -> None:
    """Make format ``warc`` known to a session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(spark: SparkSession, pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> None:
    """Write ``page_id, url, html`` as records at ``path``.

    Of pages with the same payload, at least ``least_revisit_bytes`` long, the
    one with the largest id is written in full and the others refer to it.
    """
    register(spark)
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("payload")).withColumn("digest", F.sha1("payload"))
    keys = pages.where("page_id is not null").select("page_id", "digest", F.length("payload").alias("size"))
    holders = keys.where(F.col("size") >= least_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("holder"))
    revisits = keys.join(holders, "digest").where("page_id < holder").select("page_id", "digest", "holder").distinct()
    records = pages.join(revisits, ["page_id", "digest"], "left")
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    records.select(
        name("page_id").alias("record_id"),
        F.when(F.col("holder").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").alias("target_uri"),
        name("holder").alias("refers_to"),
        F.unhex("digest").alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("holder").isNull(), F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def pages_archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives and listed again from the archives' headers."""
    path = scratch_dir(spark, "archive")
    archive_pages(spark, spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    return spark.read.format("warc").option("payload", "false").load(path).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )
