import hashlib

import pytest

from ridepulse.llm.archive import read_archive, record_summary, warc_records, write_archive

LONG = "<p>é</p>" * 20
PAGES = [(5, "http://a/", LONG), (3, "http://b/\r\nX: y", LONG), (9, None, LONG), (4, "http://c/", "short"), (2, "http://d/", "short"),
         (7, "http://e/", None), (8, "http://f/", ""), (6, "http://g/", "x" * 100_000 + "\r\n\r\nWARC-Type: odd\r\n")]


def test_records_come_back_from_the_archive(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    write_archive(warc_records(pages), str(tmp_path / "a"))
    records = read_archive(spark, str(tmp_path / "a"))
    assert {r.page_id: bytes(r.payload).decode() for r in records.collect()} == {i: html or "" for i, _, html in PAGES}
    assert all(r.header.startswith("WARC/1.1\r\n") and "\r\nX: y" not in r.header for r in records.collect())
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 4
    found = {r.page_id: tuple(r)[1:] for r in record_summary(records).collect()}
    for page, _, html in PAGES:
        payload = (html or "").encode()
        first = {5: 3, 9: 3}.get(page)
        assert found[page] == (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if first else "response", first)


def test_a_damaged_payload_is_an_error(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    records = warc_records(pages)
    write_archive(records.withColumn("payload", records["payload"].substr(1, 2)), str(tmp_path / "b"))
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, str(tmp_path / "b")).collect()


def test_no_pages(spark, tmp_path):
    write_archive(warc_records(spark.createDataFrame([], "page_id long, url string, html string")), str(tmp_path / "c"))
    assert read_archive(spark, str(tmp_path / "c")).count() == 0
