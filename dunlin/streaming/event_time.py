"""Event time with bounded disorder for streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dunlin.functions.timex import event_time


def with_event_time(df: DataFrame, candidates: list[tuple[str, str]], delay: str = "5 seconds",
                    column: str = "event_ts") -> DataFrame:
    """Add ``column`` from the first present candidate field and declare a watermark that
    allows ``delay`` of disorder.  A watermark drops rows only in operators that consume
    it (windowed aggregates, stream joins); projections and sinks keep every row.  Of a
    candidate that is an array its first element counts."""
    lists = [name for name, _ in candidates if isinstance(df.schema[name].dataType, ArrayType)]
    first = df.select("*", *[F.get(name, F.lit(0)).alias(f"_first_{name}") for name in lists])
    named = [(f"_first_{name}" if name in lists else name, unit) for name, unit in candidates]
    return (first.withColumn(column, event_time(named)).drop(*[f"_first_{name}" for name in lists])
            .withWatermark(column, delay))
