"""WARC archives as a Spark data source, and the archiving of pages with repeated payloads stored once.

Reading: each task takes some archive files and walks their records.  Headers are parsed first; a record
whose type or headers fail the query's filters is passed over by its length, and payload bytes are read
only if the schema asks for ``payload``.  In archives as written here passing over costs a seek; in compressed ones
(``.gz``) the content is unpacked but not kept.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition

from trialgrid.operators.joins import join_summary, materialize
from trialgrid.sinks.tables import shared_root

# Column of the data source -> WARC header it shows; ``payload`` is the record's content.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_length": "X-Payload-Length",
    "content_length": "Content-Length",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload binary"
RECORD_END = "\r\n\r\n"
BATCH_BYTES = 8_000_000
# The format's name for revisits of an equal payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Unpacked:
    """A compressed archive read from front to back, by places that never fall."""

    def __init__(self, store, path: str):
        self.stream, self.begin, self.held = store.open_input_stream(path, compression="gzip"), 0, b""

    def read_at(self, length: int, at: int) -> bytes:
        while at > self.begin + len(self.held):
            self.begin += len(self.held)
            self.held = self.stream.read(min(BATCH_BYTES, at - self.begin))
            if not self.held:
                return b""
        self.held, self.begin = self.held[at - self.begin:], at
        parts = [self.held]
        while (missing := length - sum(map(len, parts))) > 0 and (more := self.stream.read(missing)):
            parts.append(more)
        self.held = b"".join(parts)
        return self.held[:length]


class Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    """Options: ``path`` (folder of archives), ``filesPerTask`` (default 1)."""

    def __init__(self, schema, options):
        self.names = [f.name for f in schema.fields]
        self.path = options["path"]
        self.per_task = int(options.get("filespertask", 1))
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters):
        for f in filters:
            name = f.attribute[0]
            if len(f.attribute) == 1 and name in HEADERS and isinstance(f, (EqualTo, In)):
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self):
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True))
        files = sorted(f.path for f in found if f.is_file and f.size and f.base_name[0] not in "._")
        return [Files(files[i:i + self.per_task]) for i in range(0, len(files), self.per_task)] or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        schema = pa.schema([(n, pa.binary() if n == "payload" else pa.string()) for n in self.names])
        rows, held = [], 0
        for path in partition.paths:
            for row, size in self.records(Unpacked(store, path) if path.endswith(".gz") else store.open_input_file(path)):
                rows.append(row)
                held += size + 500
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def records(self, raw) -> Iterator[tuple[dict, int]]:
        """The wanted records of an open archive with the bytes each one holds."""
        at, buffer, begin = 0, b"", 0  # buffer holds the archive from ``begin`` on
        while True:
            more = 2048
            while (end := buffer.find(RECORD_END.encode(), at - begin) if begin <= at else -1) < 0:
                buffer, begin = raw.read_at(more, at), at
                if not buffer.strip():
                    return
                if len(buffer) < more and RECORD_END.encode() not in buffer:
                    raise ValueError(f"record header at byte {at} has no end")
                more *= 4
            lines = buffer[at - begin:end].decode(errors="replace").split("\r\n")
            if not lines[0].startswith("WARC/"):
                raise ValueError(f"no WARC record at byte {at}")
            # Header names count in any case, with or without space after the colon.
            fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
            start, length = begin + end + len(RECORD_END), int(fields["content-length"])
            at = start + length + len(RECORD_END)
            row = {c: fields.get(h.lower()) for c, h in HEADERS.items()}
            if any(row[c] not in values for c, values in self.wanted.items()):
                continue
            if "payload" in self.names:
                inside = start + length <= begin + len(buffer)
                row["payload"] = buffer[start - begin:start - begin + length] if inside else raw.read_at(length, start)
            yield row, length if "payload" in self.names else 0


class WarcSource(DataSource):
    """``spark.read.format("warc").schema(...).load(folder)``; any subset of ``SCHEMA``'s columns."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(schema, self.options)


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Records of the archives in ``path``; leave ``payload`` out of ``columns`` to skip all contents."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    kept = [f"{c} {'binary' if c == 'payload' else 'string'}" for c in columns or [*HEADERS, "payload"]]
    return spark.read.format("warc").schema(", ".join(kept)).load(path)


def base32_sha1(payload) -> F.Column:
    """Bare upper-case base-32 SHA-1: each 5 hex digits are 4 base-32 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, min_repeat_bytes: int = 0) -> None:
    """One record per row of ``pages`` (page_id, url, html) in new archives under ``path``.

    Of equal payloads of at least ``min_repeat_bytes`` bytes, the record with the smallest page_id is a
    response and the others are revisits without content that refer to it; rows that repeat that page_id
    are responses too, as are rows without page_id.  A null html is an empty payload.  Line breaks in
    urls are dropped, since headers are lines.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", "html", base32_sha1(body).alias("digest"), F.octet_length(body).alias("size"))
    # Only digests that occur more than once travel back; they are small and may be hot, and the written
    # table lets adaptive execution split the pages of a hot one.
    first = materialize(
        pages.select("page_id", base32_sha1(body).alias("digest"), F.octet_length(body).alias("size"))
        .where(F.col("size") >= min_repeat_bytes).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    keys = pages.select("page_id", base32_sha1(body).alias("digest")).join(first, "digest").where(
        "page_id > first_id").distinct()
    rows = join_summary(rows, keys, ["page_id", "digest"], "left", max_rows=500_000)
    name = F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))
    revisit = F.col("first_id").isNotNull()
    written = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Date: "), written),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", "[\r\n]", "")),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"), F.lit(">")),
        F.when(revisit, f"WARC-Profile: {SAME_PAYLOAD}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("X-Payload-Length: "), F.col("size").cast("string")),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")))
    content = F.when(revisit, "").otherwise(F.coalesce(F.col("html"), F.lit("")))
    # Spark's text writer puts the record end after each row and commits whole files only.
    rows.select(F.concat(header, F.lit("\r\n\r\n"), content)).write.option("lineSep", RECORD_END).text(path)


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive ``pages``, read the archives back and list every page's record.

    Digest and length of a response are computed from the payload as read; a revisit has no payload, so
    its headers tell them.
    """
    path = f"{shared_root(spark)}/warc/{uuid.uuid4().hex}"
    write_warc(pages, path)
    if "://" not in path:
        path = f"file://{path}"
    page = lambda c: F.regexp_extract(c, "urn:page:(-?[0-9]+)>", 1).try_cast("long")
    full = F.col("record_type") == "response"
    return read_warc(spark, path, ["record_id", "record_type", "refers_to", "payload_digest", "payload_length", "payload"]).select(
        page("record_id").alias("page_id"),
        F.when(full, F.length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(full, base32_sha1(F.col("payload"))).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
