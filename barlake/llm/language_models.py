"""Cross-entropy difference: how much a text reads like a target corpus rather than the background.

Two n-gram models over one vocabulary, the 256 byte values, are counted over every text of the
target and of the background corpus.  They are matched: same order, same smoothing, and background
counts scaled to the target's size.  Each mixes its counts with the next shorter context, down to a
uniform choice of byte.  A document's score is its loss per token under the target model less that
under the background model; the lower, the closer to the target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.texts import map_texts
from barlake.session import fresh_work_dir

ORDER = 5
#: Weight of the shorter context, in observations.
BACKOFF = 4.0
#: N-grams of a model that is broadcast (24 bytes each); a larger one is joined by shuffle.
BROADCAST_GRAMS = 3_000_000


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``ORDER - 1`` before it as one number, and the number of bytes per text."""
    data = [t.encode() for t in texts]
    lead = bytes(ORDER - 1)
    flat = np.frombuffer(b"".join(lead + d for d in data), np.uint8).astype(np.int64)
    sizes = np.array([len(d) for d in data], np.int64)
    ends = np.cumsum(sizes + ORDER - 1)
    at = np.arange(sizes.sum()) + np.repeat(ends - sizes - (np.cumsum(sizes) - sizes), sizes)
    keys = np.zeros(len(at), np.int64)
    for back in range(ORDER - 1, -1, -1):
        keys = keys << 8 | flat[at - back]
    return keys, sizes


def count_grams(texts: DataFrame) -> DataFrame:
    """Occurrences ``gram, n`` over all rows of ``id, text``; tasks send sums, not occurrences."""

    def count(chunks: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for rows in chunks:
            new, n = np.unique(grams([text for _, text in rows])[0], return_counts=True)
            both, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
            keys, counts = both, np.bincount(place, np.concatenate([counts, n]), len(both)).astype(np.int64)
            if len(keys) > BROADCAST_GRAMS:
                yield list(zip(keys.tolist(), counts.tolist()))
                keys, counts = keys[:0], counts[:0]
        yield list(zip(keys.tolist(), counts.tolist()))

    return map_texts(texts, count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def gram_losses(target: DataFrame, background: DataFrame) -> DataFrame:
    """Loss ``-log p(byte | context)`` of every n-gram seen in either corpus: ``gram, target, background``."""
    counts = (
        count_grams(target).select("gram", F.col("n").alias("t"), F.lit(0).alias("b"))
        .unionByName(count_grams(background).select("gram", F.lit(0).alias("t"), F.col("n").alias("b")))
        .groupBy("gram").agg(F.sum("t").cast("double").alias("t"), F.sum("b").cast("double").alias("b"))
    )
    work = fresh_work_dir(target.sparkSession, "gram-counts")
    counts.write.parquet(work)
    counts = target.sparkSession.read.parquet(work)
    size_t, size_b = counts.agg(F.coalesce(F.sum("t"), F.lit(0.0)), F.coalesce(F.sum("b"), F.lit(0.0))).first()
    counts = counts.withColumn("b", F.col("b") * (size_t / size_b if size_t and size_b else 1.0))

    lower = None
    for order in range(1, ORDER + 1):
        mask = (1 << 8 * order) - 1
        level = counts.groupBy(F.col("gram").bitwiseAND(F.lit(mask)).alias("gram")).agg(F.sum("t").alias("t"), F.sum("b").alias("b"))
        level = level.withColumn("context", F.shiftright("gram", 8))
        contexts = level.groupBy("context").agg(F.sum("t").alias("all_t"), F.sum("b").alias("all_b"))
        level = level.join(contexts, "context")
        if lower is None:
            level = level.withColumns({"pt0": F.lit(1 / 256), "pb0": F.lit(1 / 256)})
        else:
            level = level.withColumn("shorter", F.col("gram").bitwiseAND(F.lit(mask >> 8))).join(
                lower.select(F.col("gram").alias("shorter"), F.col("pt").alias("pt0"), F.col("pb").alias("pb0")), "shorter")
        lower = level.select(
            "gram",
            ((F.col("t") + BACKOFF * F.col("pt0")) / (F.col("all_t") + BACKOFF)).alias("pt"),
            ((F.col("b") + BACKOFF * F.col("pb0")) / (F.col("all_b") + BACKOFF)).alias("pb"),
        )
    return lower.select("gram", (-F.log("pt")).alias("target"), (-F.log("pb")).alias("background"))


def score_documents(documents: DataFrame, target: DataFrame, *, doc_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """Losses per document row under both models: ``doc, n_tokens, target_loss, background_loss, score``.

    ``documents`` are the background corpus, all of them.  Losses are in nats per token, a token is a
    byte.  Null and empty texts have no tokens and get zeros; repeated rows count as often as they occur
    and repeat their result; other columns are ignored.  With an empty target every byte is as likely.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(doc_col).alias("doc"), F.col(text_col).alias("text"))
    work = fresh_work_dir(spark, "gram-losses")
    gram_losses(target.select(F.lit(0).alias("doc"), F.col(target_text_col).alias("text")), texts).write.parquet(work)
    model = spark.read.parquet(work)
    doc_type = texts.schema["doc"].dataType.simpleString()
    result = f"doc {doc_type}, n_tokens long, target_loss double, background_loss double"
    if model.count() <= BROADCAST_GRAMS:
        table = model.toArrow()
        keys = table["gram"].to_numpy()
        order = np.argsort(keys)
        shared = spark.sparkContext.broadcast((keys[order], np.column_stack([table["target"].to_numpy()[order], table["background"].to_numpy()[order]]).astype(np.float32)))

        def score(chunks: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
            known, losses = shared.value
            for rows in chunks:
                keys, sizes = grams([text for _, text in rows])
                ends = np.cumsum(sizes)
                at = np.searchsorted(known, keys)
                sums = [np.concatenate([[0.0], np.cumsum(losses[at, i], dtype=np.float64)]) for i in (0, 1)]
                means = [(s[ends] - s[ends - sizes]) / np.maximum(1, sizes) for s in sums]
                yield [(doc, int(n), float(t), float(b)) for (doc, _), n, t, b in zip(rows, sizes, *means)]

        scored = map_texts(texts, score, result)
    else:

        def occurrences(chunks: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
            for rows in chunks:
                for doc, text, key in rows:
                    found, n = np.unique(grams([text])[0], return_counts=True)
                    yield [(doc, key, g, c) for g, c in zip(found.tolist(), n.tolist())] or [(doc, key, None, 0)]

        placed = map_texts(texts.withColumn("key", F.monotonically_increasing_id()), occurrences, f"doc {doc_type}, key long, gram long, n long")
        mean = lambda c: F.coalesce(F.sum(F.col("n") * F.col(c)) / F.sum("n"), F.lit(0.0)).alias(f"{c}_loss")
        scored = placed.join(model, "gram", "left").groupBy("doc", "key").agg(F.sum("n").alias("n_tokens"), mean("target"), mean("background")).drop("key")
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def document_lm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document reads like a conversation, against all documents as background."""
    documents, conversations = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "conversations"))
    return score_documents(documents, conversations).withColumnRenamed("doc", "doc_id")
