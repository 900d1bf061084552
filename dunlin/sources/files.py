"""Delimited files and once-per-version file ingest."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def load_delimited(spark: SparkSession, path: str, schema: str | None = None, sep: str = "\t",
                   header: bool = False) -> DataFrame:
    """Load delimited text.

    With ``schema``: typed columns, an empty field reads as NULL (headerless tab-separated
    warehouse files).  Without: the header names the columns and types are inferred in
    one pass (whole numbers that fit 32 bits are int, larger ones bigint, numbers with a
    point double, anything else text).  Text keeps its spaces and case.
    """
    reader = (spark.read.option("sep", sep).option("header", header).option("nullValue", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("mode", "PERMISSIVE"))
    if schema:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def file_versions(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """``(path, mtime)`` of every file in ``folder``, listed without reading file contents
    (the binary-file source reads content only when that column is selected)."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return listing.select("path", F.col("modificationTime").alias("mtime"))


def file_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every line of the given files with its file, path and line number (from 1).

    Files are read in parallel splits.  Within a split the rows keep their order, so a
    line's number is its offset inside the split plus the line counts of the file's
    earlier splits.  Those counts come from a small aggregate over the splits (one row
    per split), never from gathering a file's lines in one place.

    The files are read once: lines and counts come from the same shuffle, which Spark reuses
    as long as both need all of its columns (hence the count of ``value``).  A second reading
    could be split otherwise if the cluster has grown meanwhile, and would get wrong numbers.
    """
    df = (spark.read.option("lineSep", "\n").text(paths)
          .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                  F.monotonically_increasing_id().alias("_row"), "value")
          .repartition("path", "block"))
    splits = df.groupBy("path", "block").agg(F.min("_row").alias("_first"), F.count("value").alias("_n"))
    w = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = df.join(splits, ["path", "block"])
    return out.select("path", F.substring_index("path", "/", -1).alias("file"),
                      (F.col("_row") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "value")


def _table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable parquet table (checked by listing it)."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet") \
        .option("recursiveFileLookup", "true")
    try:
        return listing.load(path).limit(1).count() > 0
    except AnalysisException:
        return False


def ingest_new_versions(spark: SparkSession, folder: str, mark_dir: str, sink: str, glob: str = "*") -> DataFrame:
    """Publish every line of the files in ``folder`` that are new or modified since the
    saved mark, then record their versions in the mark.

    The mark is a table of (path, mtime) in ``mark_dir``.  Only the listing is compared
    with it; unchanged files are not read at all, and a changed file is sent again in
    full.  Published lines go to ``sink/run=<n>``, written before the mark is advanced,
    so a stop between the two re-publishes the same run into the same folder (no loss,
    no duplicate folder).
    """
    versions = file_versions(spark, folder, glob)
    run = 0
    if _table_exists(spark, mark_dir):
        marks = spark.read.parquet(mark_dir)
        run = marks.agg(F.max("run")).first()[0] + 1
        versions = versions.join(marks.select("path", "mtime"), ["path", "mtime"], "left_anti")
    # One row per changed file: the list of paths to read is bounded by the file count.
    changed = versions.collect()
    out_path = f"{sink}/run={run}"
    schema = "file string, line_no bigint, value string, path string, mtime timestamp"
    if changed:
        lines = file_lines(spark, [r.path for r in changed])
        stamps = spark.createDataFrame([(r.path, r.mtime) for r in changed], "path string, mtime timestamp")
        lines.join(stamps, "path").select("file", "line_no", "value", "path", "mtime").write.mode("overwrite") \
            .parquet(out_path)
        spark.createDataFrame([(r.path, r.mtime, run) for r in changed], "path string, mtime timestamp, run int") \
            .write.mode("append").parquet(mark_dir)
    else:
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).select("file", "line_no", "value")
