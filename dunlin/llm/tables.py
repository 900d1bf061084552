"""Shared column rules and staging used by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.session import run_dir
from dunlin.sources.tables import read_table

__all__ = ["WORD", "SPACE", "read_table", "bind", "stage", "words"]

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def words(text: Column) -> Column:
    """The words of a text as an array (NULL and blank texts: empty)."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


#: Where ``stage`` wrote the tables of this run.
_STAGED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def drop_staged(*tables: DataFrame) -> None:
    """Delete tables that ``stage`` has returned, when nothing will read them any more."""
    for df in tables:
        spark = df.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_STAGED.pop(df))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    The written table cuts the lineage, so a lost executor recomputes from it, and its
    known size lets Spark decide by itself whether a later join may broadcast it.  The
    shuffle files behind it are no longer needed then and go at once.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        path = run_dir(df.sparkSession, label)
        df.write.option("compression", "zstd").parquet(path)
        staged = df.sparkSession.read.parquet(path)
        _STAGED[staged] = path
        return staged
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def keeps_columns(*used: str) -> Callable:
    """For steps that return the rows of their table: the caller's columns come through as they
    are, whatever their names.

    The step sees only the columns ``used`` by name.  Columns that it adds itself replace
    those of the caller with the same name.
    """
    def wrap(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(step)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            outside = {c if c in used else f"column_{i}": c for i, c in enumerate(docs.columns)}
            out = step(docs.toDF(*outside), *args, **kwargs)
            added = {c for c in out.columns if c not in outside}
            kept = [c for c in out.columns if outside.get(c) not in added]
            return out.select(*kept).toDF(*(outside.get(c, c) for c in kept))
        return run
    return wrap


def row_key() -> list[Column]:
    """Two hashes that identify a document row by its id and text, also when either is NULL."""
    return [F.xxhash64("doc_id", "text").alias("row_a"), F.xxhash64("text", "doc_id", F.lit(1)).alias("row_b")]


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in ``kept``, equal rows once."""
    a, b = row_key()
    keys = kept.select("row_a", "row_b").distinct()
    return docs.withColumns({"row_a": a, "row_b": b}).join(keys, ["row_a", "row_b"]).dropDuplicates(
        ["row_a", "row_b"]).select(*docs.columns)
