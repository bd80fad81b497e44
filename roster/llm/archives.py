"""Converting legacy ARC archives to WARC, and reading WARC archives.

An ARC file opens with a block that names its version; the version says which
fields the header line of each record has. The last field is always the
record's length, by which the payload is cut out, whatever it contains. The
converter derives what WARC wants besides: record ids, ISO timestamps, record
types and payload digests. Of records with equal payloads one is written as a
response and the others as revisits of it, without the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.session import new_work_dir, stored

# The fields of a record's header line in each ARC version.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"),
}
RECORDS_PER_FILE = 2000
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


class ArcRecord(NamedTuple):
    offset: int
    fields: dict[str, str]
    block: bytes


def read_arc(content: bytes) -> Iterator[ArcRecord]:
    """The records of an ARC file, without its version block."""
    names, at = ARC_FIELDS[b"1"], 0
    while at < len(content):
        if content[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = content.index(b"\n", at)
        line = content[at:end].rstrip(b"\r")
        length = int(line.rsplit(b" ", 1)[1])
        block = content[end + 1 : end + 1 + length]
        if line.startswith(b"filedesc://"):
            names = ARC_FIELDS[block.split(b" ", 1)[0]]
        else:
            values = line.decode("utf-8", "replace").rsplit(" ", len(names) - 1)  # a url may hold spaces
            yield ArcRecord(at, dict(zip(names, values, strict=True)), block)
        at = end + 1 + length


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _iso(date: str) -> str:
    """``yyyyMMddHHmmss``, or the start of it, as a WARC date."""
    date = date + "00000101000000"[len(date) :]
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


_RECORD = "record_id string, url string, ip string, date string, media string, http binary, digest string, bytes long"


def _rows(batches, rows_of, names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            rows = list(rows_of(*row))
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def arc_records(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of ARC files given as ``path, content``, described as WARC has it.

    ``http`` holds the protocol headers, ``payload`` (left out on request)
    what follows them; a block that is no HTTP response is all payload.
    """
    names = [*(part.split()[0] for part in _RECORD.split(", ")), *["payload"] * payloads]
    types = [*[pa.string()] * 5, pa.binary(), pa.string(), pa.int64(), *[pa.binary()] * payloads]

    def records(path: str, content: bytes) -> Iterator[tuple]:
        for offset, fields, block in read_arc(content):
            http, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
            name = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}').urn}>"
            known = (name, fields["url"], fields["ip"], _iso(fields["date"]), fields["type"], http + gap)
            yield *known, payload_digest(payload), len(payload), *[payload] * payloads

    schema = _RECORD + ", payload binary" * payloads
    return archives.select("path", "content").mapInArrow(lambda batches: _rows(batches, records, names, types), schema)


def to_warc(archives: DataFrame, first: Column | None = None, least_bytes: int = 0) -> DataFrame:
    """One WARC record, as bytes without its closing line ends, for each record of the ARC files.

    Of records with equal payloads of ``least_bytes`` or more, the one with the
    smallest ``first`` (by default the earliest) is kept whole. NULL comes last.
    """
    order = F.col("date") if first is None else first
    known = arc_records(archives, payloads=False).filter(F.col("bytes") >= least_bytes)
    known = stored(known.select("record_id", "digest", "url", "date", F.struct(order.isNull(), order, "record_id").alias("rank")), "arc-records")
    kept = known.groupBy("digest").agg(F.min_by(F.struct("record_id", "url", "date"), "rank").alias("of"), F.count("*").alias("n"))
    kept = stored(kept.filter("n > 1").select("digest", "of"), "repeated-payloads")
    revisits = known.join(kept, "digest").filter("record_id <> of.record_id").select("record_id", "of")

    record = arc_records(archives).join(stored(revisits, "revisits"), "record_id", "left")
    whole = F.col("of").isNull()
    is_http = F.octet_length("http") > 0
    block = F.when(whole, F.concat("http", "payload")).otherwise(F.col("http"))
    kind = F.when(~whole, "revisit").when(is_http, "response").otherwise("resource")
    content = F.when(is_http, "application/http; msgtype=response").otherwise(F.col("media"))
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-IP-Address": F.col("ip"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(~whole, _PROFILE),
        "WARC-Refers-To": F.col("of.record_id"),
        "WARC-Refers-To-Target-URI": F.col("of.url"),
        "WARC-Refers-To-Date": F.col("of.date"),
        "Content-Type": content,
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = F.concat_ws("\r\n", F.lit("WARC/1.0"), *(F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()))
    return record.select(F.concat(F.concat(lines, F.lit(_END)).cast("binary"), block).alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write WARC records to gzipped files of a bounded number of records."""
    writer = records.select(F.col("record").cast("string")).write.option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.option("lineSep", _END).option("compression", "gzip").text(path)


def read_warc_file(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a WARC file, gzipped or not."""
    if content.startswith(b"\x1f\x8b"):
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        block = content[end + 4 : end + 4 + int(fields["Content-Length"])]
        yield fields, block
        at = end + 4 + len(block) + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``record_id, type, url, date, digest, refers_to, http, bytes`` of the records below ``path``.

    ``bytes`` is the length of the payload in this archive: 0 for a revisit.
    """
    names = ["record_id", "type", "url", "date", "digest", "refers_to", "http", "bytes"]

    def records(content: bytes) -> Iterator[tuple]:
        for fields, block in read_warc_file(content):
            http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            about = (fields["WARC-Record-ID"], fields["WARC-Type"], fields["WARC-Target-URI"], fields["WARC-Date"])
            yield *about, digest, fields.get("WARC-Refers-To"), http.decode("utf-8", "replace"), len(payload)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    types = [*[pa.string()] * 7, pa.int64()]
    schema = ", ".join(f"{name} {'long' if name == 'bytes' else 'string'}" for name in names)
    return files.mapInArrow(lambda batches: _rows(batches, records, names, types), schema)


def convert_archives(archives: DataFrame, key_header: str) -> DataFrame:
    """Convert ARC files to WARC archives, and list what these hold once read back.

    ``key_header`` names a protocol header with a number that identifies a
    record. Returns ``key, bytes, digest, type, refers_to`` (the key of the
    record with the payload), where ``bytes`` and ``digest`` are of the full
    payload. A record without a number has a NULL key.
    """
    spark = archives.sparkSession

    def key(column: str) -> Column:
        return F.regexp_extract(F.col(column).cast("string"), rf"(?i)\r\n{key_header}: *(-?\d+)", 1).try_cast("long")

    path = new_work_dir(spark, "warc")
    write_warc(to_warc(archives, first=key("http")), path)
    found = stored(read_warc(spark, path).withColumn("key", key("http")), "warc-records")
    kept = found.filter("type <> 'revisit'").select(F.col("record_id").alias("of"), F.col("key").alias("of_key"), F.col("bytes").alias("of_bytes"))
    joined = found.join(kept, F.col("refers_to") == F.col("of"), "left")
    return joined.select("key", F.coalesce("of_bytes", "bytes").alias("bytes"), "digest", "type", F.col("of_key").alias("refers_to"))
