"""Convert ARC web archives to WARC and read WARC archives.

Both versions of the ARC record header are understood: the five fields of
version 1 and the ten of version 2, as the version block at the head of each
file announces.  A record's declared length decides where it ends.  The WARC
record gets an identifier derived from its place in the archives, the capture
time as an ISO date, a type, and the SHA-1 digest of its payload.  Captures without
an HTTP header, such as name look-ups, become resources with their own content
type.  A file of another version, or a record without its length, stops the job.

Of records with equal payloads of at least ``REVISIT_BYTES``, the one with the
largest capture number (an HTTP header of the capture) stays as it is.  The
others become revisits that name it and hold no payload.

Files are written and read by Spark's own readers and writers, so archives may
lie in any store.  A reading task holds one compressed file at a time.  Missing
header values count as empty, a missing capture number as the smallest; ties go
to the larger place.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 1000
CAPTURE_HEADER = "X-Capture-Number"
ARC_FIELDS = {
    "1": ["url", "ip", "date", "type", "length"],
    "2": ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"],
}
BATCH_BYTES = 4_000_000


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about BATCH_BYTES of binary data."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, bytes)) + 200
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def arc_records(stream: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Place, header fields and content of each record of one ARC file."""
    version, place = "1", 0
    while header := stream.readline():
        if not header.strip():
            continue
        values = header.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        content = stream.read(int(values[-1]))
        if values[0].startswith("filedesc:"):
            version = content[:1].decode()
            continue
        yield place, dict(zip(ARC_FIELDS[version], values)), content
        place += 1


def http_parts(content: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with its blank line, and the payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, blank, payload = content.partition(b"\r\n\r\n")
    return head + blank, payload


def http_value(head: bytes, name: str) -> str | None:
    for line in head.split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def read_arc(spark: SparkSession, path: str, bodies: bool = True) -> DataFrame:
    """Captures of all ARC files below ``path``; ``body`` is the deflated payload, null if not asked for."""
    schema = pa.schema([("place", pa.string()), ("capture", pa.int64()), ("url", pa.string()), ("ip", pa.string()),
                        ("date", pa.string()), ("type", pa.string()), ("head", pa.binary()), ("body", pa.binary()),
                        ("size", pa.int64()), ("sha1", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for file, content in zip(batch.column(0), batch.column(1)):
                    for place, fields, body in arc_records(_opened(content.as_py())):
                        head, payload = http_parts(body)
                        number = http_value(head, CAPTURE_HEADER)
                        yield (f"{file.as_py()}#{place:012d}", int(number) if number else None, fields["url"],
                               fields["ip"], fields["date"], fields["type"], head,
                               zlib.compress(payload, 6) if bodies else None, len(payload),
                               hashlib.sha1(payload).digest())
        yield from _batches(rows(), schema)

    files = spark.read.format("binaryFile").load(path).select(
        F.regexp_extract("path", r"[^/]*$", 0).alias("file"), "content")
    return files.mapInArrow(parse, "place string, capture long, url string, ip string, date string, type string, "
                                   "head binary, body binary, size long, sha1 binary")


def record_id(place: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, place)}>"


def warc_record(place: str, url: str, ip: str, date: str, media: str, head: bytes, body: bytes, size: int,
                sha1: bytes, refers_to: str | None) -> bytes:
    """One WARC record without the two line ends that close it."""
    fields = {
        "WARC-Type": "revisit" if refers_to else "response" if head else "resource",
        "WARC-Record-ID": record_id(place),
        "WARC-Date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        "WARC-Target-URI": url,
        "WARC-IP-Address": ip,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(sha1).decode(),
        "WARC-Payload-Length": str(size),
        "Content-Type": "application/http; msgtype=response" if head else media,
    }
    if refers_to:
        fields["WARC-Refers-To"] = record_id(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    block = head if refers_to else head + zlib.decompress(body)
    fields["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block


def arc_to_warc(spark: SparkSession, arc_path: str, warc_path: str) -> None:
    """Convert all ARC files below one path to gzipped WARC files below another."""
    captures = read_arc(spark, arc_path)
    repeated = (read_arc(spark, arc_path, bodies=False).where(F.col("size") >= REVISIT_BYTES).groupBy("sha1")
                .agg(F.max(F.struct(F.coalesce("capture", F.lit(-1 << 63)), "place"))["place"].alias("first"),
                     F.count("*").alias("n")).where("n > 1").select("sha1", "first"))
    joined = captures.join(repeated, "sha1", "left").withColumn(
        "refers_to", F.when((F.col("size") >= REVISIT_BYTES) & (F.col("first") != F.col("place")), F.col("first")))
    columns = ["place", "url", "ip", "date", "type", "head", "body", "size", "sha1", "refers_to"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((warc_record(*r),) for batch in batches for r in zip(*(batch.column(c).to_pylist() for c in columns)))
        yield from _batches(rows, pa.schema([("record", pa.binary())]))

    # The text writer copies the bytes as they are and closes each record with two line ends.
    (joined.select(*columns).mapInArrow(write, "record binary").select(F.col("record").cast("string"))
     .write.option("compression", "gzip").option("lineSep", "\r\n\r\n").text(warc_path))


def warc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of one WARC file."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files below ``path``; revisits have a null payload."""
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                        ("date", pa.string()), ("capture", pa.int64()), ("refers_to_id", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for content in batch.column(0):
                    for fields, block in warc_records(_opened(content.as_py())):
                        head, payload = http_parts(block)
                        kind, number = fields["warc-type"], http_value(head, CAPTURE_HEADER)
                        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                        if kind != "revisit" and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{fields['warc-record-id']}: the payload does not match its digest")
                        yield (fields["warc-record-id"], kind, fields.get("warc-target-uri"), fields.get("warc-date"),
                               int(number) if number else None, fields.get("warc-refers-to"), digest,
                               int(fields["warc-payload-length"]), payload if kind != "revisit" else None)
        yield from _batches(rows(), schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        parse, "record_id string, record_type string, url string, date string, capture long, "
               "refers_to_id string, payload_digest string, payload_bytes long, payload binary")


def record_summary(records: DataFrame) -> DataFrame:
    """One row per record, with the capture number that a revisit refers to."""
    slim = records.drop("payload")
    named = (slim.where("record_type != 'revisit'")
             .select(F.col("record_id").alias("refers_to_id"), F.col("capture").alias("refers_to")))
    return slim.join(named, "refers_to_id", "left").select(
        F.col("capture").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
