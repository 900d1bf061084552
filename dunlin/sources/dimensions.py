"""The dimension store: many small tables of text cells, kept as logs of writes.

A store is a folder that every machine reaches.  Each micro-batch adds its cell writes, by
dimension table, in a folder of its own, so a batch that runs again rewrites the same files.
Tables are really created and dropped: the catalogue lists those that exist, also empty ones,
and a dropped table's cells are out of reach from then on.  ``compact`` folds the log into a
snapshot that later reads start from, and leaves out what no reader can see any more.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators import cdc

CELLS = "row_key string, field string, value string, seq bigint, ts_ms bigint, batch_id bigint, sink_table string"
DELETES = "row_key string, _deleted_seq bigint, batch_id bigint, sink_table string"
ACTIONS = "seq bigint, step int, action string, table_name string, ts_ms bigint, batch_id bigint"
SNAPSHOTS = "up_to bigint, done boolean"
NO_BATCH = -1


class DimensionStore:
    """Dimension tables under ``path``.

    ``versioned`` tables keep every version of their cells when they are compacted, for
    lookups as of an earlier time.
    """

    def __init__(self, spark: SparkSession, path: str, versioned: tuple[str, ...] = ("dim_base_dic",)):
        self.spark, self.path, self.versioned = spark, path.rstrip("/"), versioned

    def _read(self, part: str, schema: str) -> DataFrame:
        """One part of the store; empty until something is written."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{part}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def write_batch(self, batch_id: int, cells: DataFrame, deletes: DataFrame, actions: DataFrame) -> None:
        """Add one micro-batch of cell writes and source deletes, and carry out all creates and
        drops up to now (``cdc.table_actions``)."""
        for part, rows in (("cells", cells), ("deletes", deletes)):
            rows.hint("rebalance", "sink_table").write.mode("overwrite").partitionBy("sink_table").parquet(
                f"{self.path}/{part}/batch_id={batch_id}")
        actions.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/actions/batch_id={batch_id}")

    def actions(self) -> DataFrame:
        """The creates and drops carried out so far: one row per action on a table."""
        done = self._read("actions", ACTIONS)
        newest = done.agg(F.max("batch_id")).first()[0]
        return done.filter(F.col("batch_id") == F.lit(newest)).drop("batch_id")

    def _snapshot(self) -> int:
        done = self._read("snapshots_done", SNAPSHOTS).agg(F.max("up_to")).first()[0]
        return NO_BATCH if done is None else done

    def writes(self, table: str | None = None) -> DataFrame:
        """Cell writes of one dimension table (only its files are read) or of all."""
        snapshot = self._snapshot()
        log = self._read("cells", CELLS).filter(F.col("batch_id") > snapshot)
        if snapshot > NO_BATCH:
            log = log.unionByName(self._read(f"snapshots/up_to={snapshot}", CELLS))
        return (log if table is None else log.filter(F.col("sink_table") == table)).drop("batch_id")

    def _removed(self, apply_deletes: bool) -> DataFrame:
        """Up to which ``seq`` the cells of removed rows are gone."""
        gone = self._read("removed", DELETES)
        gone = gone.unionByName(self._read("deletes", DELETES)) if apply_deletes else gone
        return gone.groupBy("sink_table", "row_key").agg(F.max("_deleted_seq").alias("_deleted_seq"))

    def rows(self, table: str | None = None, apply_deletes: bool = False) -> DataFrame:
        """``sink_table, row_key, cells``: the present rows of one dimension table or of all.

        With ``apply_deletes`` rows deleted at the source are gone, too."""
        return cdc.dim_state(self.writes(table), self.actions(), self._removed(apply_deletes))

    def delete_rows(self, table: str, keys: DataFrame) -> None:
        """Remove the rows of a dimension table whose ``row_key`` is among ``keys``.

        Cells written later bring a row back.  Keys that the table lacks, and a second call,
        change nothing.
        """
        newest = self.writes(table).agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
        batch = self._read("removed", DELETES).agg(F.coalesce(F.max("batch_id"), F.lit(NO_BATCH)) + 1).first()[0]
        keys.select("row_key", F.lit(newest).cast("bigint").alias("_deleted_seq"), F.lit(table).alias("sink_table")) \
            .distinct().write.mode("overwrite").partitionBy("sink_table").parquet(f"{self.path}/removed/batch_id={batch}")

    def tables(self) -> DataFrame:
        """``sink_table, created_ms, n_rows`` of every dimension table that exists."""
        counts = self.rows().groupBy("sink_table").agg(F.count("*").alias("n_rows"))
        return cdc.existing_tables(self.actions()).join(counts, "sink_table", "left").select(
            "sink_table", "created_ms", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))

    def compact(self) -> None:
        """Fold all batches up to now into a snapshot: the last write per cell, or every one for
        ``versioned`` tables, without the cells of dropped tables.

        The snapshot counts once it is complete; until then readers use the one before.
        """
        newest = self._read("cells", CELLS).agg(F.max("batch_id")).first()[0]
        if newest is None or newest == self._snapshot():
            return
        writes = self.writes()
        keep = F.col("sink_table").isin(*self.versioned)
        live = cdc.undropped(writes.filter(~keep), self.actions())
        latest = cdc.latest_by_key(live, ["sink_table", "row_key", "field"])
        folded = latest.unionByName(writes.filter(keep).distinct()).hint("rebalance", "sink_table")
        folded.write.mode("overwrite").partitionBy("sink_table").parquet(f"{self.path}/snapshots/up_to={newest}")
        self.spark.range(1).select(F.lit(True).alias("done")).write.mode("overwrite").parquet(
            f"{self.path}/snapshots_done/up_to={newest}")
