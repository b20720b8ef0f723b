"""Benchmark decontamination: which documents hold passages of evaluation items.

An item leaks into a document when a window of its consecutive words occurs there.  Finding
such windows is a set join between item windows and document words.  Every window is a set
of shingles (short word runs); containment needs all of them, so by the prefix-filter rule it
is enough to look for one, and the window's rarest shingle in the corpus gives the fewest
candidates.  The shingle's place in the window fixes where the window would have to start,
which the length and positional bounds test first; the words themselves decide.

Everything runs on built-in Spark functions.  The words are written once as Parquet and read by
each pass; documents are never shuffled, only their hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.session import checkpoint_root, fresh_work_dir

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Item windows joined to the documents at a time; each slice is broadcast.
SLICE_BYTES = 32 << 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text: A-Z lower-cased, then runs of digits, letters and non-ASCII characters."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.coalesce(F.array_remove(F.split(lowered, _BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _shingle(tokens: Column, start: Column, size: int) -> Column:
    """Hash of ``size`` tokens from ``start`` on; equal shingles only propose a match."""
    return F.xxhash64(*(F.get(tokens, start + i) for i in range(size)))


def item_windows(benchmark: DataFrame, item_col: str, text_col: str, window: int, shingle: int) -> DataFrame:
    """Distinct windows of the items, each with its items and its shingles.

    An item of fewer words than ``window`` is one window; an item without words has none.
    """
    items = benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), words(F.col(text_col)).alias("w")
    ).where(F.size("w") > 0)
    length = F.least(F.lit(window), F.size("w"))
    starts = items.select("item", "w", length.alias("len"), F.explode(F.sequence(F.lit(0), F.size("w") - length)).alias("s"))
    windows = starts.select("item", "len", F.slice("w", F.col("s") + 1, F.col("len")).alias("window"))
    return (
        windows.groupBy("window", "len").agg(F.collect_set("item").alias("items"))
        .withColumn("size", F.least(F.lit(shingle), F.col("len")))
    )


def _by_size(sizes: list[int], tokens: Column, start: Column) -> Column:
    """Structs of a shingle and its size for each size that fits at ``start``."""
    return F.explode(F.array(*(F.struct(F.lit(n).alias("size"), _shingle(tokens, start, n).alias("shingle")) for n in sizes)))


def _document_shingles(documents: DataFrame, sizes: list[int]) -> DataFrame:
    """One row per document word and shingle size: the shingle that starts there.

    ``w`` stays a reference inside generated code; only joined rows copy anything of it.
    """
    at = documents.select("*", F.posexplode("w").alias("pos", "word"))
    if len(sizes) == 1:
        return at.select("*", F.lit(sizes[0]).alias("size"), _shingle(F.col("w"), F.col("pos"), sizes[0]).alias("shingle"))
    return at.select("*", _by_size(sizes, F.col("w"), F.col("pos")).alias("at")).select("*", "at.*")


def window_hits(spark: SparkSession, documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Every occurrence of an item window in ``documents`` (columns ``doc``, ``text_key``, ``w``).

    Returns ``doc, text_key, start, end, items``.  The windows are materialised once and
    joined in broadcast slices of bounded size, so a benchmark of any size fits.
    """
    checkpoint_root(spark)
    windows = windows.checkpoint()
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())
    if not sizes:
        return documents.limit(0).select("doc", "text_key", F.lit(0).alias("start"), F.lit(0).alias("end"),
                                         F.array().cast("array<string>").alias("items"))
    letters = windows.agg(F.sum(F.octet_length(F.array_join("window", " ")) * 4 + F.size("items") * 24 + 200)).first()[0]
    slices = -(-letters // SLICE_BYTES)

    def in_slices(df: DataFrame, key: str) -> list[DataFrame]:
        return [df] if slices == 1 else [df.where(F.pmod(F.xxhash64(key), F.lit(slices)) == i) for i in range(slices)]

    def union(parts: list[DataFrame]) -> DataFrame:
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part)
        return whole

    placed = (
        windows.select("*", F.posexplode("window").alias("offset", "word"))
        .select("window", "len", "items", "offset", _by_size(sizes, F.col("window"), F.col("offset")).alias("at"), F.col("size").alias("own_size"))
        .where((F.col("at.size") == F.col("own_size")) & (F.col("offset") + F.col("own_size") <= F.col("len")))
        .select("window", "len", "items", "offset", "at.*")
    )
    known = placed.select("shingle", "size").distinct()
    found = union([_document_shingles(documents, sizes).join(F.broadcast(part), ["shingle", "size"]) for part in in_slices(known, "shingle")])
    frequency = found.groupBy("shingle", "size").agg(F.count(F.lit(1)).alias("n"))
    # Only shingles that occur at all are counted, so a window that lost one cannot occur.
    rarest = (
        placed.join(frequency, ["shingle", "size"], "left")
        .groupBy("window", "len", "size")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rare"), F.first("items").alias("items"))
        .where("rare.n > 0")
        .select("window", "len", "size", "items", "rare.shingle", "rare.offset")
        .checkpoint()
    )
    start = F.col("pos") - F.col("offset")
    return union([
        _document_shingles(documents, sizes)
        .join(F.broadcast(part), ["shingle", "size"])
        .where((start >= 0) & (start + F.col("len") <= F.size("w")))
        .where(F.slice("w", F.greatest(start, F.lit(0)) + 1, F.col("len")) == F.col("window"))
        .select("doc", "text_key", start.alias("start"), (start + F.col("len")).alias("end"), "items")
        for part in in_slices(rarest, "shingle")
    ])


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    doc_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    shingle: int = SHINGLE_WORDS,
) -> DataFrame:
    """Per document row: its words, the words inside leaked windows and the items they come from.

    Returns ``doc, text_key, n_words, n_hit, items`` (item ids as text, sorted), one row per input row.
    A null or empty text has no words and no hits; a null item id counts as one item written as
    an empty text.  Repeated rows each get their own result, and rows that share an id but not a
    text are told apart by ``text_key``.  Other columns are ignored.  An empty benchmark hits nothing.
    """
    spark = documents.sparkSession
    written = fresh_work_dir(spark, "document-words")
    documents.select(
        F.col(doc_col).alias("doc"), F.xxhash64(F.col(text_col)).alias("text_key"), words(F.col(text_col)).alias("w")
    ).select("*", F.size("w").cast("long").alias("n_words")).write.parquet(written)
    docs = spark.read.parquet(written)
    hits = window_hits(spark, docs, item_windows(benchmark, item_col, item_text_col, window, shingle))
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["upto"]))).alias("n"),
            F.greatest(acc["upto"], s["end"]).alias("upto"),
        ),
        lambda acc: acc["n"].cast("long"),
    )
    leaked = (
        hits.groupBy("doc", "text_key")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.collect_set("items").alias("sets"))
        .select(F.col("doc").alias("hit_doc"), F.col("text_key").alias("hit_key"), covered.alias("n_hit"),
                F.array_sort(F.array_distinct(F.flatten("sets"))).alias("items"))
    )
    return (
        docs.select("doc", "text_key", "n_words")
        .join(leaked, F.col("doc").eqNullSafe(F.col("hit_doc")) & (F.col("text_key") == F.col("hit_key")), "left")
        .select("doc", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination digest of every document against every benchmark item."""
    found = contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        F.col("doc").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
