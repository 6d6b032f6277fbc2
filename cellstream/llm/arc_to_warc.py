"""Converting legacy ARC archives to WARC files, and reading WARC files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of a record's header line by the version that an archive's first record declares.
ARC_FIELDS = {
    1: ("url", "ip", "date", "type", "length"),
    2: ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "file", "length"),
}
RECORD_END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "number long, url string, ip string, date string, head binary, payload binary, digest string, payload_bytes long"
READ = ("record_id string, record_type string, refers_to_id string, url string, date string, number long, "
        "payload_digest string, payload_bytes long, payload binary")


def header_fields(line: bytes, version: int) -> dict[str, str] | None:
    """The fields of an ARC header line, or None if it is none.  A URL may hold spaces, so fields count from the right."""
    names = ARC_FIELDS[version]
    values = line.decode("utf-8", "replace").rsplit(" ", len(names) - 1)
    fits = len(values) == len(names) and values[-1].isdigit() and values[names.index("date")].isdigit()
    return dict(zip(names, values)) if fits else None


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and document of every record in an archive, without the one that describes the archive.

    Documents are cut by their declared lengths.  Where no header line stands
    at the expected place, reading goes on at the next line that is one.
    """
    at, version = 0, 1
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end].rstrip(b"\r")
        fields = header_fields(line, 1 if line.startswith(b"filedesc://") else version) if line else None
        at = end + 1
        if fields:
            body = content[at:at + int(fields["length"])]
            at += len(body)
            if fields["url"].startswith("filedesc://"):
                version = 2 if body[:1] == b"2" else 1
            else:
                yield fields, body


def http_number(head: bytes, name: str) -> int | None:
    """A whole number among HTTP header lines, else None."""
    for line in head.split(b"\r\n"):
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode() and value.strip().isdigit():
            return int(value)
    return None


def record_id(number: int | None, url: str | None = None, date: str | None = None) -> str:
    """A name that any run gives to the same record."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{number}' if number is not None else f'{url} {date}')}>"


def parse_archives(archives: DataFrame, number_header: str) -> DataFrame:
    """One row per record of ``archives`` (content: a whole ARC file), with its HTTP head and payload apart."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                found = []
                for fields, body in arc_records(content.as_py() or b""):
                    head, _, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
                    found.append((http_number(head, number_header), fields["url"], fields["ip"], fields["date"], head,
                                  payload, hashlib.sha1(payload).hexdigest(), len(payload)))
                if found:
                    kinds = (pa.int64(), *3 * [pa.string()], pa.binary(), pa.binary(), pa.string(), pa.int64())
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found), kinds)],
                                          [f.split()[0] for f in RECORDS.split(", ")])

    return archives.select("content").mapInArrow(rows, RECORDS)


def warc_record(row: dict) -> bytes:
    """A WARC record without the two line ends that close it."""
    d = row["date"].ljust(14, "0")
    date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
    again = row["keeper"] is not None
    head = (row["head"] or b"HTTP/1.1 200 OK") + b"\r\n\r\n"
    block = head if again else head + row["payload"]
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if again else 'response'}",
             f"WARC-Record-ID: {record_id(row['number'], row['url'], date)}", f"WARC-Date: {date}",
             f"WARC-Target-URI: {row['url']}", f"WARC-IP-Address: {row['ip']}", f"WARC-Payload-Digest: sha1:{digest}",
             *([f"WARC-Refers-To: {record_id(row['keeper'])}", f"WARC-Profile: {SAME_PAYLOAD}"] if again else []),
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def convert(archives: DataFrame, folder: str, number_header: str, least: int = 1000) -> None:
    """Write the records of ARC ``archives`` as gzipped WARC files to ``folder``, a new folder.

    Of records whose payloads are equal and have at least ``least`` bytes, the
    one with the highest number (HTTP header ``number_header``) is a response
    and the others revisit it without a payload.  Records without a number
    are responses, as are repeated ones that share the highest number.
    Identifiers follow from numbers, so a rerun writes equal records.  A null
    or empty archive has no records.
    """
    records = parse_archives(archives, number_header)
    keepers = (records.where(F.col("payload_bytes") >= least).groupBy("digest", "payload_bytes")
               .agg(F.max("number").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n"))
    typed = (records.join(keepers, ["digest", "payload_bytes"], "left")
             .withColumn("keeper", F.when(F.col("number") < F.col("keeper"), F.col("keeper"))))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                yield pa.record_batch({"record": pa.array(
                    [warc_record(row) for row in batch.slice(at, 200).to_pylist()], pa.binary())})

    (typed.mapInArrow(written, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the gzipped WARC files in ``folder``.

    payload_bytes is the length of the full payload, also for revisits, whose
    own payload is null.  number comes from the HTTP header X-Number or
    X-Page-Id.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (*5 * [pa.string()], pa.int64(), pa.string(), pa.int64(), pa.binary())
        names = [f.split()[0] for f in READ.split(", ")]
        pack = lambda found: pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)
        for batch in batches:
            for content in batch["content"]:
                found, size = [], 0
                with gzip.open(io.BytesIO(content.as_py())) as file:
                    while line := file.readline():
                        if not line.startswith(b"WARC/"):
                            continue
                        fields = {}
                        while (line := file.readline()) not in (b"\r\n", b""):
                            key, _, value = line.decode().partition(":")
                            fields[key.lower()] = value.strip()
                        head, _, payload = file.read(int(fields["content-length"])).partition(b"\r\n\r\n")
                        again = fields["warc-type"] == "revisit"
                        found.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"),
                                      fields["warc-target-uri"], fields["warc-date"],
                                      http_number(head, "X-Page-Id"),
                                      base64.b32decode(fields["warc-payload-digest"].partition(":")[2]).hex(),
                                      http_number(head, "Content-Length") if again else len(payload),
                                      None if again else payload))
                        size += len(payload)
                        if size > 1 << 23:
                            yield pack(found)
                            found, size = [], 0
                if found:
                    yield pack(found)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(rows, READ)


def page_records(archives: DataFrame, folder: str) -> DataFrame:
    """Convert archives of numbered pages and list what the WARC files hold, with the page that each revisit refers to."""
    convert(archives, folder, "X-Page-Id")
    records = read_warc(archives.sparkSession, folder).drop("payload")
    known = (records.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to_id"))
             .agg(F.max("number").alias("refers_to")))
    return records.join(known, "refers_to_id", "left").select(
        F.col("number").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
