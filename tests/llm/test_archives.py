import gzip
import hashlib
from datetime import datetime, timezone

from cohortlab.llm.archives import SHARED_BYTES, normalise_archives, page_records, read_archives, write_archives
from cohortlab.llm.files import located, read_array

WHEN = datetime(2024, 5, 1, tzinfo=timezone.utc)


def round_trip(spark, pages, folder):
    write_archives(page_records(pages, WHEN), f"{folder}/streams")
    return normalise_archives(spark, f"{folder}/streams", f"{folder}/records")


def expected(rows):
    out = {}
    for i, _, html in rows:
        data = (html or "").encode()
        largest = max(k for k, _, h in rows if (h or "") == (html or ""))
        refers = largest if len(data) >= SHARED_BYTES and largest != i else None
        out[i] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers is not None else "response", refers, None if refers is not None else data)
    return out


def found(archives):
    return {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload) if r.payload is not None else None) for r in read_archives(archives).collect()}


def test_pages_come_back(spark, data_dir, tmp_path):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    archives = round_trip(spark, pages.repartition(3), tmp_path)
    assert found(archives) == expected([(r.page_id, r.url, r.html) for r in pages.collect()])


def test_odd_pages_and_members(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 60
    rows = [(1, "http://a/ b\r\nx", long), (5, None, long), (3, "u", long), (4, "u", None), (6, "u", ""), (7, "u", "same"), (8, "u", "same"), (9, "u", "z" * 3_000_000)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, size int")
    archives = round_trip(spark, pages.coalesce(1), tmp_path)
    assert found(archives) == expected(rows)
    for r in archives.collect():
        offsets = read_array(r.offsets)
        data = open(located(r.archive)[1], "rb").read()
        assert len(offsets) == r.records + 1 and offsets[-1] == len(data)
        assert all(gzip.decompress(data[a:b]).startswith(b"WARC/1.1\r\n") for a, b in zip(offsets, offsets[1:], strict=False))


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(round_trip(spark, pages, tmp_path)).count() == 0
