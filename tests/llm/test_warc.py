import hashlib

from pyspark.sql import functions as F

from dunlin.llm import warc

# Made-up pages; some hold text that looks like archive records.
LONG = "x" * 1500
INNER = ("\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\n"
         "Content-Length: 5\r\n\r\nhello\r\n\r\n")
PAGES = [(1, "u", LONG), (2, None, LONG), (3, "a b\r\nc", LONG + "\r\n"), (4, "u", INNER), (5, "u", None),
         (6, "u", ""), (7, "u", "WARC/1.0\r\n"), (8, "u", "z\r\n\r\n"), (9, "u", INNER * 3 + LONG),
         (10, "u", "\r\n\r\nWARC/1."), (11, "u", "é" * 40000 + INNER + "é" * 30000),
         (12, "u", "\r\n\r\nWARC/1.0\r\nContent-Length: 999999\r\n\r\nq"), (13, "u", "short"), (14, "u", "short")
         ] + [(i, "v", f"{i}" * 40) for i in range(20, 600)]
SCHEMA = "page_id long, url string, html string"


def test_round_trip_over_small_splits(spark, scratch):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        warc.write_pages(spark.createDataFrame(PAGES, SCHEMA).coalesce(1), scratch + "/a")
        read = warc.read_archives(spark, scratch + "/a", payloads=True).collect()
        listed = warc.page_records(warc.read_archives(spark, scratch + "/a")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    payloads = {r.headers["warc-record-id"]: bytes(r.payload) for r in read}
    assert len(read) == len(payloads) == len(PAGES)
    for page_id, _, html in PAGES:
        want = b"" if page_id == 1 else (html or "").encode()
        assert payloads[f"<urn:page:{page_id}>"] == want
    rows = {r.page_id: r for r in listed}
    assert len(listed) == len(PAGES)
    for page_id, _, html in PAGES:
        want = (html or "").encode()
        r = rows[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(want), hashlib.sha1(want).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if page_id == 1 else ("response", None))


def test_null_ids_repeated_rows_and_empty_tables(spark, scratch):
    rows = [(None, None, LONG), (7, "u", LONG), (7, "u", LONG), (5, "u", LONG)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit("clash")).withColumn("keeper", F.lit(1))
    warc.write_pages(df, scratch + "/b")
    got = warc.page_records(warc.read_archives(spark, scratch + "/b")).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in got) == [
        (0, "revisit", 7, 1500), (5, "revisit", 7, 1500), (7, "response", None, 1500), (7, "response", None, 1500)]
    warc.write_pages(df.limit(0), scratch + "/c")
    assert warc.page_records(warc.read_archives(spark, scratch + "/c")).count() == 0
