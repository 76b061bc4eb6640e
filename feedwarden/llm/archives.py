"""Web archives: legacy ARC files converted to WARC, written and read back.

An ARC file begins with a block that names its version, and so the fields of the line
before each record. The last field is the record's length. From these the converter makes
the WARC fields that ARC lacks: record identifiers, ISO timestamps, record types and
payload digests. A payload that occurs again is stored once; the other records are
revisits that name it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What stands between the URL and the length, by version.
ARC_FIELDS = {
    1: ["ip", "date", "mime"],
    2: ["ip", "date", "mime", "status", "checksum", "location", "offset", "filename"],
}
# Payloads below this size are stored each time: a revisit would save nothing.
SMALLEST_REVISIT = 1000
RECORDS_PER_FILE = 10_000
BATCH_BYTES = 4 << 20

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARC_RECORD = ("record_id string, uri string, ip string, date string, mime string, head binary, "
              "payload binary, payload_bytes bigint, digest string, problem string")
WARC_RECORD = ("record_id string, record_type string, uri string, date string, payload_digest string, "
               "payload_bytes bigint, refers_to string, refers_to_uri string, payload binary")


def _table(rows: Iterable[tuple[dict, int]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of rows that come with their sizes."""
    held, size = [], 0
    for row, n in rows:
        held.append(row)
        size += n
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
    return pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in ddl.split(",")])


def _opened(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header of a record, with its empty line, and the payload."""
    end = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
    return (block[:end.end()], block[end.end():]) if end else (b"", block)


def _header_line(line: str, names: list[str]) -> tuple[str, dict[str, str]] | None:
    """The URL and fields of a record's header line, if it can be read.

    The date's fourteen digits tell the fields apart, as URLs and content types may have spaces.
    """
    found = re.fullmatch(r"(.*?) (\S+) (\d{14}) (.*) \d+", line)
    if not found:
        return None
    uri, ip, date, rest = found.groups()
    fields = dict(zip(names[2:], rest.rsplit(" ", len(names) - 3)))
    try:
        fields["date"] = datetime.strptime(date, "%Y%m%d%H%M%S").isoformat() + "Z"
    except ValueError:
        return None
    return uri, fields | {"ip": ip}


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of one ARC file, plain or compressed, of version 1 or 2."""
    file = _opened(content)
    about = file.readline()
    if not about.startswith(b"filedesc:"):
        raise ValueError("not an ARC file: the version block is missing")
    version = int(file.read(int(about.split()[-1])).split()[0])
    names = ARC_FIELDS[version]
    while line := file.readline():
        if not line.strip():
            continue
        line = line.decode("utf-8", "replace").rstrip("\r\n")
        length = line.rpartition(" ")[2]
        if not length.isdecimal():
            raise ValueError(f"ARC record without a length: {line}")
        block = file.read(int(length))
        if len(block) != int(length):
            raise ValueError(f"ARC record is cut off: {line}")
        read = _header_line(line, names)
        uri, found = read or (line, dict.fromkeys(["ip", "date", "mime"]))
        date, (head, payload) = found["date"], _split_http(block)
        digest = hashlib.sha1(payload).hexdigest()
        yield {"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {date} {digest}')}",
               "uri": uri, "ip": found["ip"], "date": date, "mime": found["mime"], "head": head,
               "payload": payload, "payload_bytes": len(payload), "digest": digest,
               "problem": None if read else "the header line cannot be read"}


def _parse_arc(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((r, r["payload_bytes"]) for batch in batches for content in batch.column("content")
            for r in arc_records(content.as_py() or b"") if content.is_valid)
    return _table(rows, _arrow(ARC_RECORD))


def read_arc(files: DataFrame) -> DataFrame:
    """The records of ARC files given by their ``content``, as ``binaryFile`` reads them.

    A null content has no records; a damaged file is an error. A record whose header line
    cannot be read has that line as its ``uri`` and a ``problem``; it is not converted.
    """
    return files.select("content").where("content is not null").mapInArrow(_parse_arc, ARC_RECORD)


def _field(name: str, value: Column | str) -> Column:
    value = F.lit(value) if isinstance(value, str) else value
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))


def gzip_member(record: bytes) -> bytes:
    """A record as a gzip member of its own, so that a reader can start at it.

    Its last byte is always zero. A member ends with the highest byte of the record's size,
    which is zero below 16 MB; a larger record is followed by an empty member.
    """
    member = gzip.compress(record, 6, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def _compressed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    members = (gzip_member(r.as_py())[:-1] for batch in batches for r in batch.column("record"))
    return _table((({"value": m}, len(m)) for m in members), _arrow("value binary"))


def write_warc(records: DataFrame, path: str, preferred: Column | None = None) -> None:
    """Write the records that ``read_arc`` gives as compressed WARC files to ``path``.

    Each record is a gzip member of its own.

    Of records with equal payloads of at least ``SMALLEST_REVISIT`` bytes, the one with the
    largest ``preferred`` value, by default the latest, keeps the payload and the others
    refer to it. An empty payload is a record like any other.
    """
    records = records.where("problem is null")
    order = F.struct((F.col("date") if preferred is None else preferred).alias("preferred"), "record_id")
    large = F.col("payload_bytes") >= SMALLEST_REVISIT
    kept = (records.where(large).select("digest", "record_id", "uri", "date", order.alias("order"))
            .groupBy("digest").agg(F.max(F.struct("order", "uri", "date")).alias("kept"), F.count("*").alias("n"))
            .where("n > 1").select("digest", "kept"))
    target = F.when(large & (F.col("kept.order") != order), F.col("kept"))
    rows = records.join(kept, "digest", "left").withColumn("target", target)
    again = F.col("target").isNotNull()
    block = F.concat("head", F.when(again, F.lit(b"")).otherwise(F.col("payload")))
    header = F.concat(
        F.lit("WARC/1.1"), _field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        _field("WARC-Date", F.col("date")), _field("WARC-Target-URI", F.col("uri")),
        _field("WARC-IP-Address", F.col("ip")), _field("WARC-Identified-Payload-Type", F.col("mime")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field("X-Payload-Length", F.col("payload_bytes").cast("string")),
        _field("WARC-Profile", F.when(again, PROFILE)),
        _field("WARC-Refers-To", F.concat(F.lit("<"), "target.order.record_id", F.lit(">"))),
        _field("WARC-Refers-To-Target-URI", F.col("target.uri")),
        _field("WARC-Refers-To-Date", F.col("target.date")),
        _field("Content-Type", F.when(F.octet_length("head") > 0, "application/http;msgtype=response")
               .otherwise("application/octet-stream")),
        _field("Content-Length", F.octet_length(block).cast("string")), F.lit(END))
    record = F.concat(F.encode(header, "UTF-8"), block, F.lit(END.encode()))
    # Spark's text files hold the bytes as they are, and each member ends like a "line", with a zero.
    (rows.select(record.alias("record")).mapInArrow(_compressed, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", "\0")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def warc_records(content: bytes) -> Iterator[dict]:
    """The records of one WARC file, plain or compressed. A wrong digest is an error."""
    file = _opened(content)
    while version := file.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        fields = {}
        while (line := file.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        _, payload = _split_http(file.read(int(fields["content-length"])))
        file.read(len(END))
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if fields["warc-type"] != "revisit" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
        yield {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
               "uri": fields["warc-target-uri"], "date": fields["warc-date"], "payload_digest": digest,
               "payload_bytes": int(fields["x-payload-length"]),
               "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
               "refers_to_uri": fields.get("warc-refers-to-target-uri"), "payload": payload}


def _parse_warc(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((r, len(r["payload"])) for batch in batches for content in batch.column("content")
            for r in warc_records(content.as_py()))
    return _table(rows, _arrow(WARC_RECORD))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files that ``write_warc`` wrote to ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(_parse_warc, WARC_RECORD)
