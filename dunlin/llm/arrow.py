"""Columns computed from Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Batches are cut so that the texts of one piece stay near this size.
PIECE_BYTES = 8 << 20


def pieces(batch: pa.RecordBatch, column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of about ``size`` bytes of one column (at least a row each)."""
    rows = max(1, int(batch.num_rows * size / max(batch.column(column).nbytes, 1)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def with_arrow_columns(df: DataFrame, column: str, compute: Callable[[pa.Array], list[pa.Array]],
                       added: str) -> DataFrame:
    """Add columns that ``compute`` makes from one column, batch by batch.

    ``added`` is their schema as DDL text; columns of ``df`` with the same names give way.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in df.columns if c not in new.names]
    narrow = df.select(*dict.fromkeys([*kept, column]))
    names = [*kept, *new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, column):
                arrays = [part.column(c) for c in kept] + compute(part.column(column))
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return narrow.mapInArrow(run, StructType([df.schema[c] for c in kept] + new.fields))
