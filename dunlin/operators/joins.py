"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = SMALL_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its rows, as JSON text, take at most ``max_bytes``.

    Used for lookup sides whose keys are few (table names, rating codes): a shuffle join
    on few keys would send almost everything to a handful of tasks, so those sides are
    broadcast, but only after their size is checked; a larger side falls back to an
    ordinary join that Spark plans itself.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
