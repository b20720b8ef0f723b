"""Exact top-k search by inner product with the threshold algorithm.

Each Spark partition holds a block of vectors and, for every dimension, the block sorted by that
component.  A query reads all lists from their best end at once and scores what it meets.  No vector
further down can score more than the components at the current depth add up to, so the search stops
as soon as that bound cannot beat the k-th result.  The blocks' results are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.session import fresh_work_dir

TOP = 10
#: Queries broadcast at a time; more are answered in further passes.
PASS_QUERIES = 16_384
#: Vectors in a block.
BLOCK_VECTORS = 50_000


class Block:
    """Integer vectors with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but the query's own; ties to smaller ids."""
        n, used = len(self.ids), np.flatnonzero(query)
        rising = query[used] < 0
        seen = np.zeros(n, bool)
        best, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        read, depth = 0, min(n, 4 * k)
        while True:
            if not len(used) or depth * len(used) >= n:  # the lists' next entries would meet most of the block
                met, depth = np.flatnonzero(~seen), n
            else:
                lists = np.where(rising, self.lists[read:depth, used], self.lists[n - depth:n - read, used][::-1])
                met = np.unique(lists)
                met = met[~seen[met]]
            seen[met] = True
            met = met[self.ids[met] != query_id]
            best, scores = np.concatenate([best, met]), np.concatenate([scores, self.vectors[met] @ query])
            keep = np.lexsort((best, -scores))[:k]
            best, scores = best[keep], scores[keep]
            if depth >= n:
                break
            edge = np.where(rising, self.lists[depth - 1, used], self.lists[n - depth, used])
            if len(best) == k and scores[-1] > self.vectors[edge, used] @ query[used]:
                break
            read, depth = depth, min(n, 2 * depth)
        return self.ids[best], scores


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Usable vectors as ``id, v``: each component times ``scale``, rounded down.

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    usable = F.col(vector_col).isNotNull() & F.col(id_col).isNotNull() & F.forall(
        vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(usable).select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width``; missing components are 0, those beyond it count for nothing."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[at < width], at[at < width]] = flat[at < width]
    return out


def top_k(queries: DataFrame, candidates: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` candidates of highest inner product for each query, its own id left out.

    Both inputs have ``id, v`` as from ``whole_vectors``.  Returns ``query_id, rank, id, score``;
    ties go to smaller ids, and a query with fewer candidates gets them all.  Vectors of unequal
    length count missing components as 0.  Of rows that share an id, queries use one.
    """
    spark = queries.sparkSession
    work = fresh_work_dir(spark, "top-k")
    queries = queries.groupBy("id").agg(F.max("v").alias("v"))
    passes = -(-queries.count() // PASS_QUERIES)
    result = "query_id long, id long, score long"
    for i in range(max(1, passes)):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(max(1, passes))) == i).toArrow().combine_chunks()
        ids = part["id"].to_numpy()
        vectors = part["v"].combine_chunks()
        width = int(np.diff(vectors.offsets.to_numpy()).max()) if len(ids) else 0
        shared = spark.sparkContext.broadcast((ids, _matrix(vectors, width) if len(ids) else np.zeros((0, 0), np.int64)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared, width=width) -> Iterator[pa.RecordBatch]:
            query_ids, query_vectors = shared.value

            def answer(rows: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
                block = Block(*map(np.concatenate, zip(*rows)))
                found = [(q, *block.top(q, v, k)) for q, v in zip(query_ids.tolist(), query_vectors)]
                if found:
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(query_ids, [len(f[1]) for f in found])),
                        pa.array(np.concatenate([f[1] for f in found])), pa.array(np.concatenate([f[2] for f in found]))], ["query_id", "id", "score"])

            rows, size = [], 0
            for batch in batches:
                if batch.num_rows:
                    rows.append((batch["id"].to_numpy(), _matrix(batch["v"], width)))
                    size += batch.num_rows
                if size >= BLOCK_VECTORS:
                    yield from answer(rows)
                    rows, size = [], 0
            if rows:
                yield from answer(rows)

        rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        (candidates.mapInArrow(search, result).withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
         .write.mode("append").parquet(work))
        shared.destroy()
    return spark.read.parquet(work).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id", "embedding", 1024)
    found = top_k(vectors.where("id % 100 = 0"), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
