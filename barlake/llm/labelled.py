"""Text classifiers: the labelled texts they learn from, and scoring whole tables."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

#: Labelled documents per class that a classifier is fitted on, and the longest one used.
SAMPLE_DOCUMENTS = 3000
SAMPLE_CHARS = 20_000
#: Texts scored at a time, in characters.
CHUNK_CHARS = 8 << 20


def fold(column: str, folds: int) -> Column:
    """crc32 of a column written as text, modulo ``folds``; decides held-out rows."""
    return F.pmod(F.crc32(F.col(column).cast("string")), F.lit(folds))


def all_labelled(documents: DataFrame, labels: DataFrame, label_col: str, parts: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text labelled 0 or 1: ``label, part, text``; ``part``, below ``parts``, depends on the id only.

    Rows without an id, a label or a text are left out.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1)").dropna().distinct()
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    return texts.join(known, "id").select("label", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), "text")


def labelled_texts(documents: DataFrame, labels: DataFrame, label_col: str, *, id_col: str = "doc_id", text_col: str = "text") -> tuple[list[str], list[str]]:
    """Texts labelled 0 and texts labelled 1, at most ``SAMPLE_DOCUMENTS`` of each.

    The sample is the same in every run: ids in the order of their hashes.  Rows without an id, a
    label or a text are not used, and neither are texts over ``SAMPLE_CHARS``.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().distinct()
    order = [F.xxhash64("id"), "id"]
    chosen = known.where("label = 0").orderBy(*order).limit(SAMPLE_DOCUMENTS).union(known.where("label = 1").orderBy(*order).limit(SAMPLE_DOCUMENTS))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.char_length("text") <= SAMPLE_CHARS)
    rows = texts.join(F.broadcast(chosen), "id").select("label", "text", "id").collect()
    rows.sort(key=lambda r: (hash_order(r.id), r.text))
    return [r.text for r in rows if r.label == 0], [r.text for r in rows if r.label == 1]


def learn_and_score(
    documents: DataFrame, labels: DataFrame, train: Callable[[list[str], list[str]], Callable[[list[str]], np.ndarray]], *,
    label_col: str, id_col: str, text_col: str, score_col: str,
) -> DataFrame:
    """``documents`` scored by the model that ``train`` makes of their labelled texts; an empty table needs none."""
    zeros, ones = labelled_texts(documents, labels, label_col, id_col=id_col, text_col=text_col)
    if not zeros and not ones and documents.isEmpty():
        return documents.drop(score_col).withColumn(score_col, F.lit(None).cast("double"))
    return with_score(documents, train(zeros, ones), text_col=text_col, score_col=score_col)


def hash_order(value: object) -> int:
    """A fixed order of ids that has nothing to do with their size."""
    return zlib.crc32(f"order {value}".encode())


def with_score(documents: DataFrame, score: Callable[[list[str]], np.ndarray], *, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``documents`` with ``score`` of each text (null: empty) as a further column.

    All other columns pass through as they are; a column named ``score_col`` is replaced.
    """
    documents = documents.drop(score_col)
    schema = StructType([*documents.schema.fields, StructField(score_col, DoubleType())])
    target, at = to_arrow_schema(schema), documents.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = size = 0
            texts: list[str] = []
            for i, value in enumerate(batch.column(at)):
                texts.append(value.as_py() or "")
                size += len(texts[-1])
                if size >= CHUNK_CHARS or i == batch.num_rows - 1:
                    part = batch.slice(start, len(texts))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score(texts), pa.float64())], schema=target)
                    start, size, texts = i + 1, 0, []

    return documents.mapInArrow(run, schema)
