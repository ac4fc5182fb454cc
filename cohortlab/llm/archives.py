"""Web archives with one gzip member per record and an offset index beside each file.

Spark's text writer produces each archive as one gzip stream, which can only be read from its start.
The normaliser inflates such a stream once, writes every record as a member of its own and notes where
it begins, so that single records can be fetched.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.files import located, new_file, read_array, write_array
from cohortlab.llm.linking import checkpointed

READ_BYTES = 1 << 20
#: Payloads from this size on are stored once; smaller ones aren't worth a reference.
SHARED_BYTES = 1000
#: Most tasks that archives are dealt to.
MOST_TASKS = 20_000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "archive string, offsets string, records bigint"


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def page_records(pages: DataFrame, captured: datetime) -> DataFrame:
    """One WARC record per page as text (value), without the blank lines that end a record.

    The html, in UTF-8, is the payload of an HTTP response. Of pages with equal payloads of at least
    1000 bytes the largest page_id is stored whole and the others refer to it. Null html is empty.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"))
    rows = rows.withColumns({"digest": F.sha1(F.col("html").cast("binary")), "size": F.octet_length("html")})
    heads = rows.where(F.col("size") >= SHARED_BYTES).select("page_id", "digest")
    whole = heads.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    repeats = heads.join(whole, "digest").where("page_id != refers_to").select("page_id", "refers_to").distinct()
    rows = rows.join(repeats, "page_id", "left")
    again = F.col("refers_to").isNotNull()
    response = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        _header("Content-Length", F.col("size")),
        F.lit("\r\n"),
        F.when(again, "").otherwise(F.col("html")),
    )
    rows = rows.withColumn("block", response)
    date = captured.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Profile", F.when(again, REVISIT)),
        _header("WARC-Refers-To", F.when(again, F.format_string("<urn:page:%d>", "refers_to"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", F.octet_length("block")),
        F.lit("\r\n"),
    )
    return rows.select(F.concat(head, "block").alias("value"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write record texts as WARC files, each one gzip stream."""
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def inflate(uri: str) -> Iterator[bytes]:
    """The inflated bytes of a gzip file of one or more members, piece by piece."""
    store, path = located(uri)
    with store.open_input_stream(path, compression=None) as source:
        stream = zlib.decompressobj(31)
        while data := source.read(READ_BYTES):
            while data:
                yield stream.decompress(data)
                data = stream.unused_data
                if stream.eof:
                    stream = zlib.decompressobj(31)


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, with their closing blank lines, from the bytes of an archive."""
    held = bytearray()
    for piece in pieces:
        held += piece
        at = 0
        while (head := held.find(b"\r\n\r\n", at)) >= 0:
            lines = held[at:head].lower().split(b"\r\n")
            length = next(int(x.partition(b":")[2]) for x in lines if x.startswith(b"content-length:"))
            end = head + 4 + length + 4
            if end > len(held):
                break
            yield bytes(held[at:end])
            at = end
        del held[:at]
    if held:
        raise ValueError(f"archive ends within a record: {bytes(held[:80])!r}")


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite every archive below ``source`` with a gzip member per record.

    Returns archive, offsets (its index, an array file with one more offset than records) and records.
    An archive without records gives an empty file.
    """
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path", "length")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                archive, offsets = new_file(target, ".warc.gz"), [0]
                store, place = located(archive)
                with store.open_output_stream(place, compression=None) as out:
                    for record in split_records(inflate(path)):
                        member = zlib.compress(record, 6, 31)
                        out.write(member)
                        offsets.append(offsets[-1] + len(member))
                index = write_array(target, np.array(offsets, dtype=np.int64))
                yield pa.record_batch({"archive": [archive], "offsets": [index], "records": pa.array([len(offsets) - 1], pa.int64())})

    return checkpointed(found.repartition(max(1, min(found.count(), MOST_TASKS))).mapInArrow(run, ARCHIVES))


def parse_record(record: bytes) -> dict:
    """Fields of one record of a page archive."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    answer, _, body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    http = dict(line.split(": ", 1) for line in answer.decode().split("\r\n")[1:])
    whole = fields["WARC-Type"] == "response"
    number = {k: int(v[len("<urn:page:") : -1]) for k, v in fields.items() if v.startswith("<urn:page:") and v[10:-1] != "null"}
    return {
        "page_id": number.get("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": len(body) if whole else int(http["Content-Length"]),
        "payload_digest": hashlib.sha1(body).hexdigest() if whole else fields["WARC-Payload-Digest"].partition(":")[2],
        "record_type": fields["WARC-Type"],
        "refers_to": number.get("WARC-Refers-To"),
        "payload": body if whole else None,
    }


def read_archives(archives: DataFrame) -> DataFrame:
    """Fetch every record through its archive's index: page_id, url, payload_bytes, payload_digest,
    record_type, refers_to and payload (null for revisits)."""
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
        + [("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, index in zip(batch.column("archive").to_pylist(), batch.column("offsets").to_pylist(), strict=True):
                store, path = located(archive)
                offsets = read_array(index).tolist()
                with store.open_input_file(path) as source:
                    for begin in range(0, len(offsets) - 1, 200):
                        part = offsets[begin : begin + 201]
                        rows = [parse_record(zlib.decompress(source.read_at(b - a, a), 31)) for a, b in zip(part, part[1:], strict=False)]
                        yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.repartition(max(1, min(archives.count(), MOST_TASKS))).mapInArrow(
        run,
        "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary",
    )
