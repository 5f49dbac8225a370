"""Web pages written to WARC archives and read back as chunked records.

Payloads longer than a segment are written as WARC continuation records, and
the reader gives every payload as rows of one record id and a chunk number with
the digest of all bytes so far.  Neither side holds more than one chunk of an
archive at a time, however long a record is.

Archives are written by Spark's text sink: the two line breaks that end each
record are its line separator.  They are gzip-compressed files of WARC/1.1
records in any folder that Spark can write and Arrow's file systems can open;
Spark's names for S3 (``s3a``, ``s3n``) are translated.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT = 1 << 20  # payload bytes per record
SMALLEST_REVISIT = 100  # shorter payloads are stored again
ID = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"  # the standard's name for such revisits
_END = "\r\n"

CHUNKS = ("record_id string, record_type string, refers_to string, payload_digest string, payload_length long, "
          "chunk int, data binary, digest_so_far string, is_last boolean")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write one record per row of ``pages`` to the new ``folder``.

    Of rows with equal payloads of at least 100 bytes, the one with the
    smallest key is a response and the others revisit it.  Null payloads are
    empty.  A row without a key is always a response with an empty id; rows
    that repeat a key and payload are responses alike.  Other columns are
    ignored.
    """
    rows = pages.select(F.col(key).alias("k"), F.coalesce(F.regexp_replace(url, r"\s", ""), F.lit("")).alias("u"),
                        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("body"))
    rows = rows.withColumn("size", F.octet_length("body")).withColumn("digest", F.sha2("body", 256))
    copies = rows.where((F.col("size") >= SMALLEST_REVISIT) & F.col("k").isNotNull()).select("k", "digest")
    first = copies.groupBy("digest").agg(F.min("k").alias("first"), F.max("k").alias("other")).where("first <> other")
    revisits = copies.join(first, "digest").where("k <> first").select("k", "digest", "first").distinct()
    rows = rows.join(revisits, ["k", "digest"], "left")

    last = F.when(F.col("first").isNotNull() | (F.col("size") == 0), 0).otherwise(
        F.floor((F.col("size") - 1) / SEGMENT)).cast("int")
    parts = rows.withColumn("last", last).withColumn("part", F.explode(F.sequence(F.lit(0), "last")))
    block = F.when(F.col("first").isNotNull(), F.lit("").cast("binary")).otherwise(
        F.substring("body", F.col("part") * SEGMENT + 1, F.lit(SEGMENT)))

    def line(name: str, *value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), *(v if isinstance(v, F.Column) else F.lit(v) for v in value), F.lit(_END))

    name, target = F.coalesce(F.col("k").cast("string"), F.lit("")), F.col("first").cast("string")
    kind = F.when(F.col("part") > 0, "continuation").when(target.isNotNull(), "revisit").otherwise("response")
    head = F.concat(
        F.lit("WARC/1.1" + _END), line("WARC-Type", kind),
        line("WARC-Record-ID", "<", ID, name, F.when(F.col("part") > 0, F.concat(F.lit("/"), "part")).otherwise(""), ">"),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.when(F.col("u") != "", F.col("u")).otherwise(F.concat(F.lit(ID), name))),
        line("WARC-Payload-Digest", "sha256:", F.col("digest")),
        line("X-Payload-Length", F.col("size").cast("string")),
        F.when(target.isNotNull(), F.concat(line("WARC-Refers-To", "<", ID, target, ">"), line("WARC-Profile", SAME_PAYLOAD))).otherwise(""),
        F.when(F.col("last") > 0, line("WARC-Segment-Number", (F.col("part") + 1).cast("string"))).otherwise(""),
        F.when(F.col("part") > 0, line("WARC-Segment-Origin-ID", "<", ID, name, ">")).otherwise(""),
        F.when((F.col("last") > 0) & (F.col("part") == F.col("last")),
               line("WARC-Segment-Total-Length", F.col("size").cast("string"))).otherwise(""),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit(_END))
    records = parts.withColumn("block", block).select(F.concat(head.cast("binary"), "block").cast("string").alias("value"))
    records.write.option("lineSep", _END * 2).option("compression", "gzip").text(folder)


def records(stream, size: int = SEGMENT) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Headers and an iterator over the content of each record of an open archive."""
    held = bytearray()

    def more() -> bool:
        got = stream.read(size)
        held.extend(got)
        return bool(got)

    while True:
        while held.find(b"\r\n\r\n") < 0 or held[:2] == b"\r\n":
            if held[:2] == b"\r\n":
                del held[:2]
            elif not more():
                if held.strip():
                    raise ValueError("archive ends inside a record's headers")
                return
        end = held.index(b"\r\n\r\n")
        version, *lines = bytes(held[:end]).decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        del held[:end + 4]
        left = int(head["content-length"])

        def content() -> Iterator[bytes]:
            nonlocal left
            while left:
                if not held and not more():
                    raise ValueError("archive ends inside a record")
                data = bytes(held[:min(left, size)])
                del held[:len(data)]
                left -= len(data)
                yield data

        body = content()
        yield head, body
        for _ in body:  # what the caller left
            pass


def chunks(stream) -> Iterator[tuple]:
    """Rows of ``CHUNKS`` for every record of an open archive, segments joined again."""
    digest, number, have = hashlib.sha256(), 0, 0
    for head, body in records(stream):
        kind, whole = head["warc-type"], int(head.get("x-payload-length", head["content-length"]))
        if kind == "continuation":
            name = head["warc-segment-origin-id"]
        else:
            digest, number, have = hashlib.sha256(), 0, 0
            name, first_kind = head["warc-record-id"].strip("<>"), kind
        about = (name.strip("<>").removeprefix(ID), first_kind,
                 head["warc-refers-to"].strip("<>").removeprefix(ID) if "warc-refers-to" in head else None,
                 head.get("warc-payload-digest", "").removeprefix("sha256:"), whole)
        for data in body:
            digest.update(data)
            have += len(data)
            yield *about, number, data, digest.hexdigest(), have == whole
            number += 1
        if not number:
            yield *about, 0, b"", digest.hexdigest(), True


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of ``CHUNKS`` from every archive in ``folder``; a revisit is one row without data."""
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path")
    names = [x.split(" ")[0] for x in CHUNKS.split(", ")]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.int32(), pa.binary(), pa.string(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            system, inner = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
            out, held = [], 0
            with system.open_input_stream(inner, compression="gzip" if inner.endswith(".gz") else None) as stream:
                for row in chunks(stream):
                    out.append(row)
                    held += len(row[6])
                    if held >= 4 * SEGMENT or len(out) >= 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)
                        out, held = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    return files.mapInArrow(run, CHUNKS)
