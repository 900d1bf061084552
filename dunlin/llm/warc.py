"""WARC archives: writing pages as records, and reading records back from split files.

An archive is read in splits, so a task sees the record marker wherever it occurs, also
inside a payload.  Each marker is only a *candidate* record; the record lengths decide.
Every candidate names the offset where its successor must start.  The true records of a
file are those reachable from the file's start along these links, which pointer jumping
finds in a number of rounds that grows with the logarithm of the chain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlin.llm.tables import stage
from dunlin.session import run_dir

#: Ends a record and opens the next.  A header holds no blank line, so this text can
#: occur in payloads but never in a header.
BREAK = "\r\n\r\nWARC/1."
MIN_REVISIT_BYTES = 1000

PIECES = ("file string, block long, pos long, size long, header_bytes long, block_bytes long, "
          "headers map<string,string>, digest string")


def record_text(page_id: Column, uri: Column, payload: Column, digest: Column,
                refers_to: Column, date: Column) -> Column:
    """One record without its closing blank line: header lines, a blank line, the payload.

    A page with ``refers_to`` becomes a revisit record, which carries no payload.  Line
    breaks and spaces in a URI are percent-encoded; a NULL URI leaves its line out.
    """
    body = F.when(refers_to.isNull(), F.coalesce(payload, F.lit(""))).otherwise("")
    clean = F.replace(F.replace(F.replace(uri, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")),
                      F.lit(" "), F.lit("%20"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))

    return F.concat(
        F.lit("WARC/1.0"),
        line("WARC-Type", F.when(refers_to.isNull(), "response").otherwise("revisit")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))),
        line("WARC-Target-URI", clean),
        line("WARC-Date", date),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), refers_to.cast("string"), F.lit(">"))),
        line("Content-Type", F.lit("text/html; charset=UTF-8")),
        line("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n\r\n"), body)


def write_pages(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z",
                min_revisit_bytes: int = MIN_REVISIT_BYTES, max_records_per_file: int = 100_000) -> None:
    """Write ``page_id, url, html`` rows as WARC files, each repeated payload once.

    Among pages with equal payloads of at least ``min_revisit_bytes`` the one with the
    largest id is the response and the others revisit it.  Rows repeated with that same
    largest id are all responses.  A NULL payload is an empty one.  Repeated payloads are
    found from digests alone; the table of them is written first, so Spark knows its size
    and moves the pages themselves only when it is too large to broadcast.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha1(F.col("html").cast("binary")))
    repeated = stage(
        rows.filter(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).filter("n > 1").select("digest", "keeper"),
        "repeated-payloads")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    (rows.join(repeated, "digest", "left")
     .select(record_text(F.col("page_id"), F.col("url"), F.col("html"), F.col("digest"), refers, F.lit(date))
             .alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", max_records_per_file).text(path))


def _read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archive cut at every marker, true or not, in file order within each split."""
    return spark.read.option("lineSep", BREAK).text(path).select(
        F.col("value").cast("binary").alias("raw"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"))


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Each batch with the offset of its pieces within their split."""
    split, pos = None, 0
    for batch in batches:
        files, blocks = batch.column("file").to_pylist(), batch.column("block").to_pylist()
        sizes = [len(x.as_buffer()) for x in batch.column("raw")]
        starts = []
        for key, size in zip(zip(files, blocks), sizes):
            if key != split:
                split, pos = key, 0
            starts.append(pos)
            pos += size + len(BREAK)
        yield batch, starts


def parse_header(raw: bytes) -> tuple[int, int, dict[str, str]] | None:
    """Header length, block length and fields of a candidate record; None if it is none.

    Where the payload begins with a marker, the blank line after the header belongs to
    that marker, so the header fills the whole piece.
    """
    end = raw.find(b"\r\n\r\n")
    end = len(raw) if end < 0 else end
    fields = {}
    for line in raw[:end].split(b"\r\n")[1:]:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
    length = fields.get("content-length", "")
    return (end + 4, int(length), fields) if length.isascii() and length.isdigit() and len(length) < 19 else None


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, starts in _positions(batches):
        out = []
        for raw, pos in zip(batch.column("raw").to_pylist(), starts):
            head = parse_header(raw)
            whole = head is not None and len(raw) >= head[0] + head[1]
            out.append((len(raw) + len(BREAK), *(head[:2] if head else (None, None)),
                        list(head[2].items()) if head else None,
                        hashlib.sha1(memoryview(raw)[head[0]:head[0] + head[1]]).hexdigest() if whole else None))
        size, header, block, fields, digest = map(list, zip(*out)) if out else ([],) * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("file"), batch.column("block"), pa.array(starts, pa.int64()), pa.array(size, pa.int64()),
             pa.array(header, pa.int64()), pa.array(block, pa.int64()),
             pa.array(fields, pa.map_(pa.string(), pa.string())), pa.array(digest, pa.string())],
            names=["file", "block", "pos", "size", "header_bytes", "block_bytes", "headers", "digest"])


def _reachable(pieces: DataFrame) -> DataFrame:
    """The pieces at which a true record starts.

    Pieces that follow each other exactly as their lengths say form a run; only the links
    that leave a run need jumping, so an archive without markers in payloads needs none.
    """
    step = Window.partitionBy("file").orderBy("start")
    runs = stage(
        pieces.withColumn("linked", F.lag("next").over(step).eqNullSafe(F.col("start")))
        .withColumn("run", F.sum(F.when(F.col("linked"), 0).otherwise(1)).over(step)), "archive-runs")
    leaves = runs.groupBy("file", "run").agg(F.max_by("next", "start").alias("entry")).filter("entry is not null")
    jump = stage(leaves.withColumnRenamed("run", "origin").join(
        runs.select("file", F.col("start").alias("entry"), "run"), ["file", "entry"]), "archive-jumps")
    reached = runs.filter("start = 0").select("file", "run", F.col("start").alias("entry"))
    while not jump.isEmpty():
        onward = reached.select("file", F.col("run").alias("origin")).join(jump, ["file", "origin"])
        reached = stage(reached.unionByName(onward.select("file", "run", "entry")), "archive-reached")
        further = jump.select("file", F.col("run").alias("via"), "origin").join(
            jump.select("file", F.col("origin").alias("via"), "run", "entry"), ["file", "via"])
        jump = stage(further.select("file", "entry", "origin", "run"), "archive-jumps")
    return runs.join(reached, ["file", "run"]).filter("start >= entry and next is not null").drop(
        "linked", "run", "entry")


def _contents(spark: SparkSession, path: str, owners: DataFrame) -> DataFrame:
    """The blocks of records, put together from the pieces that ``owners`` assigns to them."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in _positions(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(starts, pa.int64())],
                                             names=["raw", "file", "block", "pos"])

    raw = _read_pieces(spark, path).mapInArrow(numbered, "raw binary, file string, block long, pos long")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "raw"))),
                                      lambda x: x["raw"].cast("string")), BREAK)
    return (raw.join(owners, ["file", "block", "pos"]).groupBy("file", "record_start")
            .agg(joined.cast("binary").alias("bytes"), F.max("header_bytes").alias("h"), F.max("block_bytes").alias("n"))
            .select("file", "record_start", F.expr("substring(bytes, cast(h as int) + 1, cast(n as int))").alias("payload")))


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """The true records of the archives in ``path``, whatever their payloads contain.

    Returns ``file, record_start, headers`` (names in lower case), ``payload_bytes`` and
    ``payload_digest`` (bare hexadecimal SHA-1) of what the record itself holds, and with
    ``payloads`` the bytes too.  A record cut off by the end of its file has the bytes
    that are there.  One task sorts the piece lengths of one file, never its contents.
    """
    pieces = stage(_read_pieces(spark, path).mapInArrow(_candidates, PIECES), "archive-pieces")
    order = Window.partitionBy("file").orderBy("block", "pos").rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.withColumn("start", F.coalesce(F.sum("size").over(order), F.lit(0))).withColumn(
        "next", F.col("start") + F.col("header_bytes") + F.col("block_bytes") + len(BREAK))
    records = stage(_reachable(placed), "archive-records")

    wanted = records if payloads else records.filter("digest is null")
    out = records.select("file", F.col("start").alias("record_start"), "headers",
                         F.col("block_bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"))
    if not payloads and wanted.isEmpty():
        return out
    covering = Window.partitionBy("file").orderBy("start")
    spans = wanted.select("file", "start", F.lit(True).alias("is_record"))
    owned = placed.join(records.select("file", "start", F.lit(True).alias("true_start")), ["file", "start"], "left").join(
        spans, ["file", "start"], "left")
    mine = F.last(F.when(F.col("true_start"), F.struct("start", "is_record")), ignorenulls=True).over(covering)
    own_start = F.col("true_start") & F.col("is_record")
    owners = stage(owned.withColumn("mine", mine).filter("mine.is_record").select(
        "file", "block", "pos", "start", F.col("mine.start").alias("record_start"),
        F.when(own_start, F.col("header_bytes")).alias("header_bytes"),
        F.when(own_start, F.col("block_bytes")).alias("block_bytes")), "archive-owners")
    held = _contents(spark, path, owners)
    digest = F.coalesce("payload_digest", F.sha1("payload"))
    size = F.coalesce(F.octet_length("payload").cast("long"), F.col("payload_bytes"))
    if not payloads:
        held = held.select("file", "record_start", F.octet_length("payload").cast("long").alias("n"),
                           F.sha1("payload").alias("sha"))
        return out.join(held, ["file", "record_start"], "left").select(
            "file", "record_start", "headers", F.coalesce("n", "payload_bytes").alias("payload_bytes"),
            F.coalesce("payload_digest", "sha").alias("payload_digest"))
    return out.join(held, ["file", "record_start"], "left").select(
        "file", "record_start", "headers", size.alias("payload_bytes"), digest.alias("payload_digest"), "payload")


def page_records(records: DataFrame) -> DataFrame:
    """Archive records as pages: id, full payload length and digest, record type, referred page.

    A revisit holds no payload; its length is that of the response with the same digest.
    """
    def urn(name: str) -> Column:
        return F.regexp_extract(F.col("headers")[name], r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    told = F.regexp_replace(F.col("headers")["warc-payload-digest"], "^sha1:", "")
    rows = records.select(
        urn("warc-record-id").alias("page_id"), F.col("headers")["warc-type"].alias("record_type"),
        urn("warc-refers-to").alias("refers_to"), "payload_bytes",
        F.when(F.col("headers")["warc-type"] == "revisit", told).otherwise(F.col("payload_digest"))
        .alias("payload_digest"))
    responses = rows.filter("record_type <> 'revisit'")
    revisits = rows.filter("record_type = 'revisit'").drop("payload_bytes")
    lengths = responses.groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    both = responses.unionByName(revisits.join(lengths, "payload_digest", "left"))
    return both.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``pages`` table as WARC archives and list the pages read back from them."""
    from dunlin.llm.tables import read_table

    path = run_dir(spark, "warc")
    write_pages(read_table(spark, data_dir, "pages"), path)
    return page_records(stage(read_archives(spark, path), "page-records"))
