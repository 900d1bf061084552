"""Parquet tables, typed publication and partition replacement."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns to declared SQL types and keep the others as they are.

    A value that does not fit its declared type becomes NULL, as it does on insert into a
    typed warehouse table, instead of failing the whole job.
    """
    return df.select([F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c)
                      for c in df.columns])


def rejected_values(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """The values that do not fit their declared types: the row's other columns as key,
    ``column_name`` and the full ``value`` as text."""
    keys = [c for c in df.columns if c not in types]
    misfits = F.filter(F.array(*[
        F.when(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull(),
               F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
        for c, t in types.items()]), lambda m: m.isNotNull())
    return df.select(*keys, F.explode(misfits).alias("_m")).select(*keys, "_m.column_name", "_m.value")


def publish_table(df: DataFrame, path: str, types: dict[str, str] | None = None,
                  partition_by: Iterable[str] | None = None) -> int:
    """Create or replace a table at ``path``, casting columns to their declared types.

    A value that does not fit is NULL in the table and kept in full in ``<path>_rejects``,
    which is rewritten too.  Returns the number of such values.
    """
    rejects, types = 0, {c: t for c, t in (types or {}).items() if c in df.columns}
    if types:
        rejected_values(df, types).write.mode("overwrite").parquet(f"{path}_rejects")
        rejects = df.sparkSession.read.parquet(f"{path}_rejects").count()
    out = cast_columns(df, types)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return rejects


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as it is to ``path`` and return a DataFrame reading it back.

    Used between the stages of a long job: the written table cuts the lineage (a lost
    executor recomputes from the stage table, not from the start) and keeps every later
    plan short.  ``path`` should lie in the shared folder of the cluster.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def overwrite_month(df: DataFrame, path: str, month: str,
                    month_col: str = "month") -> None:
    """Replace one ``month=<month>`` partition of a month-partitioned table.

    Only that partition's folder is rewritten, so other months stay as they are.  The
    partition is rewritten even when ``df`` is empty, which clears the month.
    """
    part = df.filter(F.col(month_col) == F.lit(month)).drop(month_col)
    part.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{month_col}={month}")


def read_month_table(spark: SparkSession, path: str, month: str | None = None,
                     month_col: str = "month") -> DataFrame:
    """Read a month-partitioned table, optionally one month only (partition pruning)."""
    df = spark.read.option("basePath", path).parquet(path)
    if month is not None:
        df = df.filter(F.col(month_col) == F.lit(month))
    return df


class MonthlyRelease:
    """Monthly tables that change together.

    A new version of a month is first written beside the old one, for every table.  Then one
    small file is added to the log of releases, and from that moment all readers see the new
    version in all tables: nobody ever sees half of it.  A run that stops before leaves the
    month as it was.  Old versions stay until the storage's own clean-up.
    """

    LOG = "name string, month string, number bigint, version string"

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark, self.warehouse, self.version = spark, warehouse.rstrip("/"), uuid.uuid4().hex
        self.written: list[tuple[str, str]] = []

    def write(self, name: str, month: str, df: DataFrame) -> DataFrame:
        """Write the new version of one table's month, also an empty one, and read it back."""
        path = f"{self.warehouse}/{name}/month={month}/version={self.version}"
        df.drop("month").write.mode("overwrite").parquet(path)
        self.written.append((name, month))
        return self.spark.read.schema(df.drop("month").schema).parquet(path).withColumn("month", F.lit(month))

    def publish(self) -> None:
        """Let all readers see what was written."""
        log = released(self.spark, self.warehouse)
        number = (log.agg(F.max("number")).first()[0] or 0) + 1
        rows = [(name, month, number, self.version) for name, month in self.written]
        self.spark.createDataFrame(rows, self.LOG).coalesce(1).write.mode("append").parquet(f"{self.warehouse}/releases")


def released(spark: SparkSession, warehouse: str) -> DataFrame:
    """The version of each table's month that is published: ``name, month, number, version``."""
    try:
        log = spark.read.schema(MonthlyRelease.LOG).parquet(f"{warehouse.rstrip('/')}/releases")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        log = spark.createDataFrame([], MonthlyRelease.LOG)
    newest = log.groupBy("name", "month").agg(F.max(F.struct("number", "version")).alias("_r"))
    return newest.select("name", "month", "_r.*")


def read_released(spark: SparkSession, warehouse: str, name: str, schema: str, month: str | None = None) -> DataFrame:
    """A monthly table as it is published, in all months or one, with the columns of ``schema``."""
    versions = released(spark, warehouse).filter(F.col("name") == name)
    # One row per month of the table.
    paths = [f"{warehouse.rstrip('/')}/{name}/month={r.month}/version={r.version}" for r in versions.collect()
             if month in (None, r.month)]
    columns = ", ".join(f"{c} {t}" for c, t in split_spec(schema) if c != "month")
    if not paths:
        return select_typed(spark.createDataFrame([], f"{columns}, month string"), schema)
    found = spark.read.schema(f"{columns}, month string").option("basePath", f"{warehouse.rstrip('/')}/{name}").parquet(*paths)
    return select_typed(found, schema)


def split_spec(spec: str) -> list[tuple[str, str]]:
    """Parse ``"a int, b decimal(17,0)"`` into ``[("a", "int"), ("b", "decimal(17,0)")]``."""
    parts, depth, cur = [], 0, ""
    for ch in spec:
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    out = []
    for p in parts:
        name, typ = p.strip().split(" ", 1)
        out.append((name, typ.strip()))
    return out


def select_typed(df: DataFrame, spec: str) -> DataFrame:
    """Select the columns of ``spec`` in its order, cast to its types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in split_spec(spec)])


def spread(df: DataFrame, slots: int | None = None) -> DataFrame:
    """Spread a batch input over the cluster's task slots when it arrives in fewer splits.

    CPU-heavy parsing runs where the rows are; a table stored as one large file or row
    group is read by one or two tasks.  When the input has fewer partitions than there
    are slots, a round-robin repartition spreads the rows first.  Inputs that already
    have enough splits (the normal case for large tables) are left as they are, so no
    shuffle is added at scale.
    """
    target = slots or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
