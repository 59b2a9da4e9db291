"""Converting legacy ARC web archives to WARC, and reading WARC files.

An ARC file starts with a version block that says which fields its header lines
have; each record is a header line with a declared length, the captured bytes
and a newline.  The converter synthesises what WARC asks for beyond that: record
ids, ISO timestamps, record types, content types and payload digests.  Records
whose payload was archived before become revisits that refer to the first one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Fields after the url in header lines, by the version block's first number.
ARC_FIELDS = {
    b"1": ["ip", "date", "mime", "length"],
    b"2": ["ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"],
}
#: Profile of revisits with the same payload, as the WARC standard names it.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "record int, url string, ip string, date string, mime string, head binary, payload binary, "
    "payload_digest string, payload_bytes bigint"
)


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC writes it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of an ARC file, without its version block.

    Lengths decide where records end, so payloads may hold anything.  A header
    line with too few fields or a length beyond the file raises an error.
    """
    fields, at = ARC_FIELDS[b"1"], 0
    while at < len(content):
        end = content.index(b"\n", at)
        line = content[at:end].rstrip(b"\r")
        at = end + 1
        if not line:
            continue
        if line.startswith(b"filedesc://"):
            length = int(line.rsplit(b" ", 1)[1])
            version = content[at : at + length].split(b" ", 1)[0]
            fields, at = ARC_FIELDS[version], at + length
            continue
        parts = line.rsplit(b" ", len(fields))
        if len(parts) <= len(fields):
            raise ValueError(f"ARC header line with {len(parts)} fields: {line[:200]!r}")
        own = dict(zip(["url", *fields], (p.decode("utf-8", "replace") for p in parts)))
        block = content[at : at + int(own["length"])]
        if len(block) < int(own["length"]):
            raise ValueError(f"ARC record of {own['length']} bytes is cut short: {line[:200]!r}")
        at += len(block)
        yield own | {"block": block}


def iso_date(date: str) -> str:
    """``YYYYMMDDhhmmss`` or a leading part of it as a WARC timestamp."""
    full = date + "00000101000000"[len(date) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def read_arc(arcs: DataFrame, content: str = "content") -> DataFrame:
    """One row per record of the ARC files in the column ``content``; other columns are repeated for each.

    Added columns: ``record`` (its number in the file), ``url``, ``ip``,
    ``date``, ``mime``, ``head`` (HTTP status and header lines, null for other
    captures), ``payload``, ``payload_digest`` and ``payload_bytes``; columns
    of these names are replaced.  A null or empty file has no records.
    """
    new = StructType.fromDDL(RECORD)
    kept = [f for f in arcs.schema.fields if f.name not in [*new.names, content]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners: list[int] = []
            rows: list[dict] = []
            held = 0
            for i, file in enumerate(batch.column(content)):
                for k, r in enumerate(arc_records(file.as_py() or b"")):
                    head, payload = None, r["block"]
                    if r["url"].lower().startswith(("http:", "https:")) and payload.startswith(b"HTTP/"):
                        head, _, payload = payload.partition(b"\r\n\r\n")
                    owners.append(i)
                    rows.append({"record": k, "url": r["url"], "ip": r["ip"], "date": iso_date(r["date"]), "mime": r["mime"],
                                 "head": head, "payload": payload, "payload_digest": payload_digest(payload), "payload_bytes": len(payload)})
                    held += len(payload)
                if held > 8 << 20 or i == batch.num_rows - 1:
                    yield _batch(batch, owners, rows, [f.name for f in kept])
                    owners, rows, held = [], [], 0

    return arcs.select(*[f"`{f.name}`" for f in kept], content).mapInArrow(run, StructType(kept + new.fields))


RECORD_ARROW = pa.schema([
    ("record", pa.int32()), ("url", pa.string()), ("ip", pa.string()), ("date", pa.string()), ("mime", pa.string()),
    ("head", pa.binary()), ("payload", pa.binary()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
])


def _batch(batch: pa.RecordBatch, owners: list[int], rows: list[dict], kept: list[str]) -> pa.RecordBatch:
    """The records with the other columns of the files they come from."""
    at = pa.array(owners, pa.int64())
    made = pa.RecordBatch.from_pylist(rows, schema=RECORD_ARROW)
    return pa.RecordBatch.from_arrays([batch.column(n).take(at) for n in kept] + made.columns, names=kept + made.schema.names)


def mark_revisits(records: DataFrame, key: str, least_bytes: int = 0) -> DataFrame:
    """``records`` with ``refers_to``: the smallest ``key`` with the same payload, null for that record itself.

    Payloads under ``least_bytes`` are never shared, and records without a key
    refer to none.  Only keys and digests are grouped; groups of one are dropped
    before they meet the payloads.  A column already named ``refers_to`` is replaced.
    """
    large = records.where(F.col("payload_bytes") >= least_bytes)
    groups = large.groupBy(F.col("payload_digest").alias("digest")).agg(F.min(key).alias("first"), F.count(F.lit(1)).alias("n"))
    rows = records.drop("refers_to")
    record = rows.select(F.struct("*").alias("record"))
    joined = record.join(groups.where("n > 1"), F.col("record.payload_digest") == F.col("digest"), "left")
    later = (F.col("record.payload_bytes") >= least_bytes) & (F.col(f"record.{key}") != F.col("first"))
    return joined.select("record.*", F.when(later, F.col("first")).alias("refers_to"))


def warc_record(row: dict, key: str) -> bytes:
    """The record's bytes without its last line end."""
    revisit = row["refers_to"] is not None
    head = row["head"]
    block = (head + b"\r\n\r\n" if head is not None else b"") + (b"" if revisit else row["payload"])
    uri = (row["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
    name = lambda k: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'record {k}')}>"
    fields = {
        "WARC-Type": "revisit" if revisit else "response" if head is not None else "resource",
        "WARC-Record-ID": name(row[key]),
        "WARC-Date": row["date"],
        "WARC-Target-URI": uri,
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response" if head is not None else row["mime"],
        "Content-Length": len(block),
        "Source-Key": row[key],
    }
    if revisit:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": name(row["refers_to"]), "Source-Key-Referred-To": row["refers_to"],
                   "Source-Payload-Length": row["payload_bytes"]}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v not in (None, ""))
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n"


def write_warc(records: DataFrame, out: str, key: str, per_file: int = 10_000) -> None:
    """Write the records as gzipped WARC files to the new folder ``out``, up to ``per_file`` in each.

    Spark's text writer adds the last line end of each record and commits
    only files of tasks that succeeded.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = [warc_record(r, key) for r in batch.slice(start, 500).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["record"])

    bytes_as_text = records.mapInArrow(run, "record binary").select(F.col("record").cast("string").alias("value"))
    bytes_as_text.write.option("lineSep", "\r\n").option("compression", "gzip").option("maxRecordsPerFile", per_file).text(out)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields and block of each record of a WARC file, gzipped or not."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        yield fields, content[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files in ``folder``, without the payloads.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload: counted
    and computed from a response, and as stated in a revisit's fields.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("content"):
                rows = []
                for fields, block in warc_records(file.as_py()):
                    payload = block.partition(b"\r\n\r\n")[2] if fields.get("Content-Type", "").startswith("application/http") else block
                    if fields["WARC-Type"] == "revisit":
                        size, digest = int(fields["Source-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    else:
                        size, digest = len(payload), payload_digest(payload)
                    rows.append({"source_key": fields.get("Source-Key"), "record_type": fields["WARC-Type"], "url": fields.get("WARC-Target-URI"),
                                 "date": fields["WARC-Date"], "payload_bytes": size, "payload_digest": digest,
                                 "refers_to": fields.get("Source-Key-Referred-To")})
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("source_key", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("date", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string())]))

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, (
        "source_key string, record_type string, url string, date string, payload_bytes bigint, payload_digest string, refers_to string"))
