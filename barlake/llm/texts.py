"""Running a Python function over document texts inside Spark tasks."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

#: Texts handed to a function at once hold about this many characters.
CHUNK_CHARS = 2 << 20


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows ``(first column, text, ...)`` of Arrow batches in lists of bounded text size; null texts are empty."""
    for batch in batches:
        rows, size = [], 0
        columns = [batch.column(i) for i in range(batch.num_columns)]
        for row in zip(*columns):
            row = [x.as_py() for x in row]
            row[1] = row[1] or ""
            rows.append(tuple(row))
            size += len(row[1])
            if size >= CHUNK_CHARS:
                yield rows
                rows, size = [], 0
        if rows:
            yield rows


def map_texts(df: DataFrame, function: Callable[[Iterator[list[tuple]]], Iterator[list[tuple] | tuple]], schema: str) -> DataFrame:
    """Apply ``function`` to each task's chunks of rows; it yields lists of rows of ``schema``, or tuples of NumPy columns.

    ``df`` has the text in its second column.
    """
    target = to_arrow_schema(_struct(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in function(chunks(batches)):
            values = rows if isinstance(rows, tuple) else list(zip(*rows)) or [()] * len(target)
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, target)], schema=target)
        pa.default_memory_pool().release_unused()  # the worker lives on beside later stages

    return df.mapInArrow(run, schema)


def _struct(schema: str) -> StructType:
    return _parse_datatype_string(schema)


class Covered:
    """Tells quickly whether a stretch of text overlaps any of the spans ``start, end`` given."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        ordered = sorted(spans)
        self.starts = [start for start, _ in ordered]
        self.reach = list(accumulate((end for _, end in ordered), max))

    def touches(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.reach[before - 1] > start


def written_spans(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
