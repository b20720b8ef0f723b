"""Collocations: word sequences that occur together more often than their parts let expect.

The corpus is a weighted de Bruijn graph.  Its nodes are phrases, its edges the longest grams, and each edge
leads from its first words to its last ones.  Only edges are counted in the texts.  A shorter phrase occurs
once for every edge that leaves its node, and once more for every piece of text that ends with it, so shorter
counts follow from the flow through the nodes and the short grams at the ends of pieces.

Most grams are too rare to matter.  First passes count hashes of one, two and three words and note the
frequent ones in a bitmap of fixed size; then a piece ends wherever a gram is not noted.  Frequent phrases hold
only frequent grams, so all their counts stay exact; a full bitmap only costs time.

Where all of a node's flow comes along one edge and leaves along one edge, both belong to one unary path.  Such
paths are compacted into passages, which show the longer text that a phrase always stands in.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.texts import chunks
from barlake.session import fresh_work_dir

EDGE_WORDS = 4
MIN_COUNT = 30
#: A phrase is part of a longer one that makes up this share of its occurrences.
ABSORBED_PERCENT = 80
TOP = 2000
SCORE_SCALE = 2_000_000
NO_LANGUAGE = "und"
#: The bitmap of frequent grams takes 16 MB.
BITMAP_BITS = 27
#: Bits of a hash that are counted; grams that share a hash only make each other look more frequent.
HASH_BITS = 40
#: Hashes that a task counts at once.
HELD_HASHES = 3 << 20

_PIECE_END = b"."
#: Small letters for A-Z, one mark for all that end a piece, spaces for tabs.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def word_numbers(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Distinct words, and every word of the texts as its place among them; -1 where a piece ends."""
    plain = "\n".join(texts).encode().translate(_PLAIN)
    encoded = pa.array([_PIECE_END, *plain.replace(_PIECE_END, b" . ").split(), _PIECE_END], pa.binary()).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64) - 1


def gram_hashes(language: str, words: pa.Array, numbers: np.ndarray) -> list[np.ndarray]:
    """Hashes of the one, two, ... words from each place on, for all grams shorter than an edge."""
    seed = xxhash.xxh32_intdigest(language)
    single = np.array([xxhash.xxh3_64_intdigest(word, seed) for word in words.to_pylist()], np.uint64)[numbers + 1]
    grams = [single]
    for k in range(1, EDGE_WORDS - 1):
        grams.append(grams[-1] * _SECOND + np.roll(single, -k))
    return [gram * _FIRST >> np.uint64(64 - HASH_BITS) for gram in grams]


def possible_grams(numbers: np.ndarray, hashes: list[np.ndarray], bitmap: np.ndarray, known: int) -> list[np.ndarray]:
    """Whether the gram of one, two, ... words from each place on can be frequent.

    ``bitmap`` tells it for grams of up to ``known`` words; longer ones must hold two that can.
    """
    found: list[np.ndarray] = []
    for k in range(EDGE_WORDS):
        gram = found[-1] & np.roll(found[-1], -1) if k else numbers >= 0
        if k < known:
            bits = hashes[k] >> np.uint64(HASH_BITS + 1 - (64 * len(bitmap)).bit_length())
            gram = gram & (bitmap[bits >> np.uint64(6)] >> (bits & np.uint64(63)).astype(np.int64) & 1).astype(bool)
        found.append(gram)
    return found


def _by_language(rows: list[tuple]) -> Iterator[tuple[str, list[str]]]:
    """Texts of each language among rows of ``language, text``."""
    for language, group in groupby(sorted(rows, key=lambda row: row[0]), lambda row: row[0]):
        yield language, [text for _, text in group]


def frequent_bitmap(texts: DataFrame, min_count: int) -> np.ndarray:
    """Bits of the grams, shorter than an edge, that occur ``min_count`` times or more in ``language, text`` rows."""
    bitmap = np.zeros(1 << BITMAP_BITS - 6, np.int64)
    for known, sizes in ((0, (1, 2)), (2, (3,))):
        slots = _frequent_slots(texts, min_count, bitmap, known, sizes)
        bitmap[slots["slot"].to_numpy()] |= slots["bits"].to_numpy()
    return bitmap


def _frequent_slots(texts: DataFrame, min_count: int, bitmap: np.ndarray, known: int, sizes: tuple[int, ...]) -> pa.Table:
    """Words ``slot, bits`` of the bitmap for grams of ``sizes`` words, given that of grams of up to ``known`` words."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap if known else None)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            hashes, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n.astype(np.int64))], ["hash", "n"])

        for rows in chunks(batches):
            for language, group in _by_language(rows):
                words, numbers = word_numbers(group)
                hashes = gram_hashes(language, words, numbers)
                possible = possible_grams(numbers, hashes, shared.value, known)
                held += [hashes[k - 1][possible[k - 1]] for k in sizes]
            if sum(map(len, held)) > HELD_HASHES:
                yield counted()
        if held:
            yield counted()
        pa.default_memory_pool().release_unused()

    frequent = texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    bits = frequent.select(F.shiftright("hash", HASH_BITS - BITMAP_BITS).alias("bit"))
    return bits.groupBy(F.shiftright("bit", 6).alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()


def edges_of(language: str, texts: list[str], bitmap: np.ndarray) -> tuple[pa.Array, np.ndarray, int]:
    """Grams of up to ``EDGE_WORDS`` words from every frequent word on, their counts, and the number of all words.

    Shorter grams are those at the end of a piece.
    """
    words, numbers = word_numbers(texts)
    possible = possible_grams(numbers, gram_hashes(language, words, numbers), bitmap, EDGE_WORDS - 1)
    at = np.flatnonzero(possible[0])
    columns, gram = [numbers[at]], numbers[at]
    for k in range(1, EDGE_WORDS):
        columns.append(np.where(possible[k][at], np.roll(numbers, -k)[at], -1))
        gram = np.unique(gram * (len(words) + 1) + columns[-1] + 1, return_inverse=True)[1]
    _, first, n = np.unique(gram, return_index=True, return_counts=True)
    parts = [words.take(pa.array(c[first] + 1, mask=c[first] < 0)) for c in columns]
    return pc.binary_join_element_wise(*parts, b" ", null_handling="skip").cast(pa.string()), n, int((numbers >= 0).sum())


def count_edges(texts: DataFrame, min_count: int) -> DataFrame:
    """Weighted edges and piece ends ``lang, phrase, n`` of ``lang, text`` rows; the empty phrase counts all words."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent_bitmap(texts, min_count))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches):
            for language, group in _by_language(rows):
                phrases, n, total = edges_of(language, group, shared.value)
                phrases = pa.concat_arrays([phrases, pa.array([""])])
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(phrases)), phrases, pa.array(np.append(n, total))], ["lang", "phrase", "n"])
        pa.default_memory_pool().release_unused()

    return texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _n_words(phrase: str | Column) -> Column:
    return F.size(F.split(phrase, " "))


def _first(phrase: str | Column, n: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), 1, n), " ")


def _rest(phrase: str | Column, n: int | Column) -> Column:
    """``phrase`` without its first ``n`` words."""
    return F.array_join(F.slice(F.split(phrase, " "), n + 1, EDGE_WORDS), " ")


def frequent_phrases(texts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Phrases ``lang, phrase, f`` of 1 to ``EDGE_WORDS`` words that occur ``min_count`` times or more.

    Every edge, and every piece end, passes through the nodes of all phrases that it begins with.
    """
    nodes = F.array_distinct(F.array(*[F.substring_index("phrase", " ", k) for k in range(1, EDGE_WORDS + 1)]))
    flow = count_edges(texts, min_count).select("lang", F.explode(nodes).alias("phrase"), "n")
    return flow.groupBy("lang", "phrase").agg(F.sum("n").alias("f")).where((F.col("f") >= min_count) | (F.col("phrase") == ""))


def score_phrases(counted: DataFrame) -> DataFrame:
    """Best-supported split of each phrase of two words or more: ``lang, phrase, a, l, r, score``.

    Cut after k words, a phrase with count a has parts with counts l and r and the score
    ``floor(SCORE_SCALE * a / (l + r))``; the lowest score counts, of equal ones that of the smallest k.
    """
    cuts = counted.where(_n_words("phrase") > 1).select(
        "lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), _n_words("phrase") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": _first("phrase", F.col("k")), "right": _rest("phrase", F.col("k"))})
    part = lambda name, count: counted.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    both = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    score = F.expr(f"cast(a as decimal(20, 0)) * {SCORE_SCALE} div (l + r)").cast("long")
    return both.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def absorbed(counted: DataFrame, percent: int = ABSORBED_PERCENT) -> DataFrame:
    """Phrases ``lang, phrase`` whose flow goes to ``percent`` or more into one longer phrase.

    A phrase one word longer is enough to look at: it occurs at least as often as any still longer one.
    """
    longer = counted.where(_n_words("phrase") > 2)
    inner = F.explode(F.array(_first("phrase", _n_words("phrase") - 1), _rest("phrase", 1)))
    most = longer.select("lang", inner.alias("phrase"), F.col("f").alias("n")).groupBy("lang", "phrase").agg(F.max("n").alias("n"))
    return counted.join(most, ["lang", "phrase"]).where(100 * F.col("n").cast("decimal(20,0)") >= percent * F.col("f").cast("decimal(20,0)")).select("lang", "phrase")


def compact_paths(counted: DataFrame) -> DataFrame:
    """Edges on unary paths with the whole path's words: ``lang, phrase, passage``.

    Edges follow each other on a unary path if both carry all of the flow of the node between them.  Each edge
    looks up the edge before it, then that one's, twice as far back each time, until all have found the first
    edge of their path.  A piece that walks along a path also leaves it, so no path runs in a circle.
    """
    spark = counted.sparkSession
    edges = counted.where(_n_words("phrase") == EDGE_WORDS)
    nodes = counted.select("lang", F.col("phrase").alias("node"), F.col("f").alias("flow"))
    full = lambda node, name: edges.select("lang", F.col("phrase").alias(name), "f", node.alias("node")).join(nodes, ["lang", "node"]).where("f = flow").select("lang", "node", name)
    steps = full(_rest("phrase", 1), "before").join(full(_first("phrase", EDGE_WORDS - 1), "phrase"), ["lang", "node"])
    places = steps.select("lang", "phrase", "before", F.lit(1).alias("hops"))
    heads = places.select("lang", F.col("before").alias("phrase")).join(places, ["lang", "phrase"], "left_anti")
    places = places.unionByName(heads.select("lang", "phrase", F.col("phrase").alias("before"), F.lit(0).alias("hops")))
    while True:
        work = fresh_work_dir(spark, "paths")
        places.write.parquet(work)
        places = spark.read.parquet(work)
        further = places.select("lang", F.col("phrase").alias("before"), F.col("before").alias("earlier"), F.col("hops").alias("more"))
        moved = places.join(further, ["lang", "before"])
        if moved.where("more > 0").isEmpty():
            break
        places = moved.select("lang", "phrase", F.col("earlier").alias("before"), (F.col("hops") + F.col("more")).alias("hops"))
    words = F.array_sort(F.collect_list(F.struct("hops", F.substring_index("phrase", " ", -1).alias("word"))))
    passages = places.where("hops > 0").groupBy("lang", "before").agg(words.alias("words"))
    passages = passages.select("lang", "before", F.concat_ws(" ", "before", F.col("words.word")).alias("passage"))
    return places.join(passages, ["lang", "before"]).select("lang", "phrase", "passage")


def collocations(
    documents: DataFrame, *, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, top: int = TOP,
) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score, passage``.

    Texts are read with small letters for A-Z and cut into pieces at ``.,;:!?`` and line ends; words are what
    spaces and tabs separate.  Candidates are phrases of 2 to ``EDGE_WORDS`` words with a >= ``min_count``
    occurrences, overlapping ones included, that no longer candidate absorbs.  l and r count the parts of the
    cut that scored lowest, n all words of the language.  They come by score, then a, both descending, then
    phrase in byte order.  ``passage`` is the text that every occurrence of the phrase stands in.

    A missing language reads ``und``; null and empty texts have no words; repeated rows count as often as they
    occur; other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    work = fresh_work_dir(spark, "phrases")
    frequent_phrases(texts, min_count).write.parquet(work)
    counted = spark.read.parquet(work)
    totals = counted.where("phrase = ''").select("lang", F.col("f").alias("n"))
    phrases = counted.where("phrase != ''")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (
        score_phrases(phrases).join(absorbed(phrases), ["lang", "phrase"], "left_anti")
        .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    )
    return (
        best.join(totals, "lang").join(compact_paths(phrases), ["lang", "phrase"], "left")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score", F.coalesce("passage", "phrase").alias("passage"))
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best 2,000 collocations of each language in the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
