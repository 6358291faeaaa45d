"""Run a Python function over the columns of a DataFrame, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cropsentinel.session import ship_package

#: Rows handed to the function at once; bounds a worker's memory.
SLICE_ROWS = 500


def map_columns(df: DataFrame, start: Callable[[], Callable[..., Sequence]], schema: str,
                rows: int = SLICE_ROWS) -> DataFrame:
    """Apply a column function to ``df``; the result has the columns of ``schema``.

    ``start`` is called once per task and returns the function, which gets one
    list per column and returns one sequence (or Arrow array) per output
    column.  Output columns may have any common length.
    """
    ship_package(df.sparkSession)
    types = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                columns = function(*(c.to_pylist() for c in batch.slice(first, rows).columns))
                arrays = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, types)]
                yield pa.RecordBatch.from_arrays(arrays, names=types.names)

    return df.mapInArrow(run, schema)
