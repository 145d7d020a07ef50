"""Run a plain Python function over whole columns inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

#: Output rows built before they are handed back to Spark.
_ROWS_PER_BATCH = 4096


def map_rows(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str | StructType) -> DataFrame:
    """One partition at a time, turn input tuples into output tuples.

    ``rows`` is a generator function: it gets an iterator over the partition's
    rows (tuples in column order) and yields tuples that fit ``schema``. Memory
    is bounded by one Arrow batch in and one out, not by the partition.
    """
    target = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    arrow = to_arrow_schema(target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def incoming() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*[c.to_pylist() for c in batch.columns])

        held: list[tuple] = []
        for row in rows(incoming()):
            held.append(row)
            if len(held) >= _ROWS_PER_BATCH:
                yield _batch(held, arrow)
                held = []
        if held:
            yield _batch(held, arrow)

    return df.mapInArrow(run, target)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, type=field.type) for column, field in zip(zip(*rows), schema)], schema=schema
    )
