"""WARC archives: writing pages, making monolithic gzip files seekable, and reading records back.

Spark writes each archive as one gzip stream, as many crawlers and tools do. Such a file can only be read
from its start. `normalise_archives` inflates it once, rewrites every record as a gzip member of its own
and puts an index of offsets beside it, after which any record can be read alone.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.common import lookup, saved

END = "\r\n"
HEX32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP, CHUNK = 31, 1 << 20
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string"
RECORD_SCHEMA = "record_id string, record_type string, refers_to string, url string, payload_digest string, payload_length long, payload binary"

# Bytes of archives that one task reads back.
READ_BYTES = 64 << 20


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in base 32, upper case: 20 bits give four characters."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*groups), HEX32, BASE32)


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null. Line ends in the value are escaped."""
    escaped = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), escaped, F.lit(END)), F.lit(""))


def warc_record(page_id: Column, url: Column, html: Column, digest: Column, refers_to: Column, date: str) -> Column:
    """A record without its final blank lines. A null ``refers_to`` makes it a response; else it is a revisit
    of that page, which keeps the HTTP header and leaves out the payload."""
    revisit = refers_to.isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"),
                    _header("Content-Length", F.octet_length(html)), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(html))
    identity = lambda value: F.concat(F.lit("<urn:page:"), value.cast("string"), F.lit(">"))
    return F.concat(
        F.lit(f"WARC/1.1{END}"), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.coalesce(identity(page_id), F.lit("<urn:page:>"))),
        _header("WARC-Target-URI", url), _header("WARC-Date", F.lit(date)),
        _header("WARC-Refers-To", identity(refers_to)), _header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        F.lit(f"Content-Type: application/http; msgtype=response{END}"),
        _header("Content-Length", F.octet_length(block)), F.lit(END), block)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record per page to gzip files in ``folder``, each one stream.

    Of pages with equal payloads of at least ``least_bytes`` the one with the largest id is a response and
    the others revisit it. A null html is an empty payload. Rows that repeat the largest id are all responses.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", payload_digest(F.col("html")))
    latest = (rows.filter(F.octet_length("html") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("copies"))
              .filter("copies > 1").select("digest", "latest"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest"))
    (rows.join(lookup(saved(latest)), "digest", "left")
     .select(warc_record(F.col("page_id"), F.col("url"), F.col("html"), F.col("digest"), refers_to, date))
     .write.option("compression", "gzip").option("lineSep", END * 2).text(folder))


# Spark's names of file systems by Arrow's.
FILE_SYSTEMS = {"file": "file", "hdfs": "hdfs", "viewfs": "viewfs", "s3": "s3", "s3a": "s3", "s3n": "s3", "gs": "gs",
                "abfs": "abfs", "abfss": "abfss"}


def arrow_uri(path: str) -> str:
    """A Spark path as Arrow names it; a path without a scheme stays as it is, an unknown scheme is an error."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return path
    if scheme.lower() not in FILE_SYSTEMS:
        raise ValueError(f"archives can't be kept in a {scheme} file system")
    return f"{FILE_SYSTEMS[scheme.lower()]}://" + (rest[2:] if rest.startswith("//") else rest)


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path, and the path there."""
    uri = arrow_uri(path)
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


class _Inflated:
    """The content of a gzip stream of one or more members, read forward in bounded steps."""

    def __init__(self, source):
        self.source, self.inflate, self.ready, self.packed = source, zlib.decompressobj(GZIP), bytearray(), b""
        self.within = False  # a member has begun and not ended

    def _more(self) -> bool:
        if self.inflate.eof:
            self.packed, self.inflate, self.within = self.inflate.unused_data, zlib.decompressobj(GZIP), False
        packed = self.packed or self.source.read(CHUNK)
        while packed and not self.within:  # zeros may fill up the file after a member
            packed = packed.lstrip(b"\0")
            self.within = bool(packed)
            packed = packed or self.source.read(CHUNK)
        if not packed:
            if self.within:
                raise ValueError("the archive is cut off")
            return False
        self.ready += self.inflate.decompress(packed, CHUNK)
        self.packed = self.inflate.unconsumed_tail
        return True

    def header(self) -> bytes:
        """Up to and with the next empty line; empty at the end. Blank lines before it are skipped."""
        while True:
            start = len(self.ready) - len(self.ready.lstrip(b"\r\n"))
            end = self.ready.find(b"\r\n\r\n", start)
            if end >= 0:
                found = bytes(self.ready[start:end + 4])
                del self.ready[:end + 4]
                return found
            if not self._more():
                if self.ready.strip():
                    raise ValueError("the archive ends within a record's header")
                return b""

    def body(self, length: int) -> Iterator[bytes]:
        while length:
            if not self.ready and not self._more():
                raise ValueError("the archive ends within a record")
            part = bytes(self.ready[:length])
            del self.ready[:len(part)]
            length -= len(part)
            if part:
                yield part


def header_fields(header: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    lines = header.decode("utf-8", "replace").split(END)[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if value}


def normalise_archive(source: str, target: str) -> None:
    """Rewrite one gzip archive with a member per record, and write its index to ``target`` + ".index.json".

    Memory does not depend on the size of a record. Both files get their names only when they are
    complete, so a repeated or interrupted attempt does no harm.
    """
    (read_fs, read_path), (write_fs, write_path) = _opened(source), _opened(target)
    attempt = write_path.rpartition("/")[0] + f"/.{uuid.uuid4().hex}"
    with (read_fs.open_input_stream(read_path, compression=None) as packed,
          write_fs.open_output_stream(attempt, compression=None) as out,
          write_fs.open_output_stream(attempt + ".index", compression=None) as index):
        content = _Inflated(packed)
        while header := content.header():
            fields, deflate, start = header_fields(header), zlib.compressobj(wbits=GZIP), out.tell()
            if "content-length" not in fields:
                raise ValueError("a record has no Content-Length")
            for part in chain([header], content.body(int(fields["content-length"])), [b"\r\n\r\n"]):
                out.write(deflate.compress(part))
            out.write(deflate.flush())
            entry = {"archive": target, "offset": start, "length": out.tell() - start,
                     "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type")}
            index.write(json.dumps(entry).encode() + b"\n")
    write_fs.move(attempt, write_path)
    write_fs.move(attempt + ".index", write_path + ".index.json")


def normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Normalise every gzip file in ``source`` into the folder ``target``; one task handles a file at a time."""
    file_system, folder = _opened(target)
    file_system.create_dir(folder)

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                name = path.rpartition("/")[2].removesuffix(".gz").removesuffix(".txt").removesuffix(".warc")
                normalise_archive(path, f"{target}/{name}.warc.gz")
            yield batch

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    files.mapInArrow(normalise, "path string").write.format("noop").mode("overwrite").save()


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The offset indexes of the archives in a folder: a row per record."""
    return spark.read.schema(INDEX_SCHEMA).option("pathGlobFilter", "*.index.json").json(folder)


@dataclass
class _Archive:
    path: str = ""
    file: pa.NativeFile | None = None


def _record(packed: bytes) -> tuple:
    header, _, block = zlib.decompress(packed, GZIP).partition(b"\r\n\r\n")
    fields = header_fields(header)
    http, _, payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields.get("warc-type") == "revisit"
    return (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-refers-to"),
            fields.get("warc-target-uri"), fields.get("warc-payload-digest", "").removeprefix("sha1:"),
            int(header_fields(http).get("content-length", len(payload))), None if revisit else payload)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the normalised archives in a folder, read by its offset.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``url``, ``payload_digest``, ``payload_length``
    and ``payload`` (null for revisits, whose digest and length are those of the page they revisit).
    """
    index = read_index(spark, folder)
    total = index.agg(F.sum("length")).first()[0] or 0
    fields = pa.schema([(f.split()[0], {"long": pa.int64(), "binary": pa.binary()}.get(f.split()[1], pa.string()))
                        for f in RECORD_SCHEMA.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = _Archive()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = []
                for path, offset, length in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns)):
                    if path != archive.path:
                        file_system, name = _opened(path)
                        archive = _Archive(path, file_system.open_input_file(name))
                    archive.file.seek(offset)
                    rows.append(_record(archive.file.read(length)))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)

    tasks = max(spark.sparkContext.defaultParallelism, total // READ_BYTES + 1)
    return (index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
            .sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD_SCHEMA))
