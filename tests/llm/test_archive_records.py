"""Whole records of an archive, and damaged payloads."""

import pytest
from pyspark.sql import functions as F

from umzug.llm import archive


def test_whole_records_and_damage(spark, tmp_path):
    pages = [(1, "http://a.example/", "<p>ä</p>"), (2, "http://b.example/", "<p>ä</p>"), (3, None, None), (4, "http://c.example/", "x" * 100_000)]
    folder = str(tmp_path / "archive")
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    blocks = {}
    for r in archive.read_records(spark, folder).collect():
        header, _, rest = bytes(r["record"]).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert header.startswith(b"WARC/1.1\r\n") and rest.endswith(b"\r\n\r\n")
        assert len(rest) - 4 == int(fields["Content-Length"])
        blocks[fields["WARC-Record-ID"]] = (fields["WARC-Type"], rest[:-4].decode(), bytes(r["payload"]).decode())
    assert blocks == {"<urn:page:1>": ("revisit", "", "<p>ä</p>"), "<urn:page:2>": ("response", "<p>ä</p>", "<p>ä</p>"),
                      "<urn:page:3>": ("response", "", ""), "<urn:page:4>": ("response", "x" * 100_000, "x" * 100_000)}

    # Made up: one payload gets bytes that don't belong to its digest.
    broken = str(tmp_path / "broken")
    spark.read.parquet(f"{folder}/headers").write.parquet(f"{broken}/headers")
    spark.read.parquet(f"{folder}/payloads").withColumn("payload", F.concat("payload", F.lit(b"!"))).write.parquet(f"{broken}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        archive.record_index(spark, broken).collect()


def test_empty_table(spark, tmp_path):
    archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "archive"))
    assert archive.record_index(spark, str(tmp_path / "archive")).collect() == []
