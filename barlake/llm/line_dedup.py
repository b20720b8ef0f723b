"""Line dedup: lines that repeat, exactly or nearly, across documents are kept only once.

Lines are near when they differ in at most ``EDITS`` letters, or in one word for every
``WORDS_PER_EDIT`` words of the shorter one.  Of near lines the earliest in the corpus stays.

Few letters: a segment-partition join.  Of a line cut into ``EDITS + 1`` segments, at least one survives
``EDITS`` edits unharmed, so each line is indexed by its segments and probes for the segments that a line up
to ``EDITS`` shorter could share with it, at the few places where they can lie.

Whole words: the edits cut the shorter line into pieces, and one piece has ``SHARED_WORDS`` words at least.
Both lines pick the same word run out of it, that of the lowest hash, so near lines share a run at nearly the
same place.

Pairs found either way are verified with a banded bit-parallel edit distance, over letters or words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from os.path import commonprefix

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.texts import map_texts
from barlake.session import fresh_work_dir

EDITS = 2
#: Words of a line for each word that may be changed, inserted or missing.
WORDS_PER_EDIT = 16
#: Words in a row that near lines share at least: half of the 15 unchanged words of a line of 16, rounded up.
SHARED_WORDS = WORDS_PER_EDIT // 2
RUN_WORDS = 4
#: From this many words on, the words that may differ include all that ``EDITS`` letters can change: an edit
#: changes two words if it adds or removes a space.
LETTER_WORDS = 2 * EDITS * WORDS_PER_EDIT
#: Shorter lines have no near copies, and only repeats found in ``SHORT_DOCUMENTS`` documents are removed:
#: headings and list items may be alike by chance.
MIN_CHARS = 30
SHORT_DOCUMENTS = 5
#: Rows of small tables that are broadcast; beyond it they are joined by shuffle.
BROADCAST_ROWS = 2_000_000


def edit_distance(a: str | list[str], b: str | list[str], most: int) -> int:
    """Edit distance of two lines, or of two lists of at least ``most`` words, if at most ``most``, else ``most + 1``.

    One number, a machine word unless ``most`` is large, holds the band of the distance table around its diagonal, a bit per row: where
    the distance rises (``up``) or falls (``down``) from a row to the next.  Each letter of ``b``
    moves the band one column on by a few operations on whole words.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return most + 1
    spare = len(b) - most - 1  # a shared start and end change nothing; the band needs a few rows
    if spare < 0:
        pad = "\0" * -spare
        a, b, spare = a + pad, b + pad, 0
    start = min(len(commonprefix([a, b])), spare)
    a, b = a[start:], b[start:]
    end = min(len(commonprefix([a[::-1], b[::-1]])), spare - start)
    a, b = a[:len(a) - end], b[:len(b) - end]
    bits = max(64, 2 * most + 2)
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i + bits
    word = (1 << bits) - 1
    up, down, distance = word << bits - most - 1 & word, 0, most
    last_row = 1 << bits - 2
    for j, c in enumerate(b):
        match = places.get(c, 0) >> j + most + 1 & word
        zero = (((match & up) + up) ^ up | match | down) & word
        rise, fall = (down | ~(zero | up)) & word, zero & up
        if j < len(a) - most:
            distance += not zero >> bits - 1
            if distance > 2 * most + len(b) - len(a) + most:
                return most + 1
        else:
            distance += bool(rise & last_row) - bool(fall & last_row)
            last_row >>= 1
        up, down = (fall | ~(zero >> 1 | rise)) & word, zero >> 1 & rise
    return min(distance, most + 1)


def segments(length: int) -> list[tuple[int, int]]:
    """Start and length of the segments of a line of ``length``; later ones take the remainder."""
    parts = EDITS + 1
    short, longer = divmod(length, parts)
    out, start = [], 0
    for i in range(parts):
        size = short + (i >= parts - longer)
        out.append((start, size))
        start += size
    return out


def own_keys(line: str) -> list[int]:
    """Hashes under which a line is indexed, one per segment."""
    return [_key(len(line), i, line[p:p + n]) for i, (p, n) in enumerate(segments(len(line)))]


def probe_keys(line: str) -> list[int]:
    """Hashes under which near lines of the same length or shorter may be indexed.

    With i edits before segment i there would be too few left for the rest, and the same from the
    end; both bounds leave a segment few places to start.
    """
    keys = []
    for shift in range(EDITS + 1):
        length = len(line) - shift
        for i, (p, n) in enumerate(segments(length)):
            first = max(p - i, p + shift - (EDITS - i), 0)
            last = min(p + i, p + shift + (EDITS - i), len(line) - n)
            keys += [_key(length, i, line[at:at + n]) for at in range(first, last + 1)]
    return keys


def _key(length: int, i: int, text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed=length * (EDITS + 1) + i) - (1 << 63)


def letter_parities(lines: list[str]) -> np.ndarray:
    """Per line, whether each of 64 classes of letters occurs an odd number of times, as bits.

    An edit changes at most two of them.
    """
    sizes = np.array([len(x) for x in lines], np.int64)
    letters = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32).astype(np.int64) % 64
    odd = np.bincount(np.repeat(np.arange(len(lines)) * 64, sizes) + letters, minlength=64 * len(lines)).reshape(-1, 64) % 2
    return np.packbits(odd.astype(np.uint8), axis=1).view(np.int64).ravel()


def lines_of(documents: DataFrame, doc_col: str, text_col: str) -> DataFrame:
    """Lines that may go: ``doc, text_key, no, hash, line, short``, in lower case with single spaces.

    Short lines without a letter, such as brackets, rules and numbers, are structure and not among them.
    """

    def cut(chunks: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for rows in chunks:
            out = []
            for doc, text, key in rows:
                for no, line in enumerate(text.split("\n")):
                    line = " ".join(line.split()).lower()
                    short = len(line) < MIN_CHARS
                    if not short or any(map(str.isalpha, line)):
                        out.append((doc, key, no, xxhash.xxh3_64_intdigest(line.encode()) - (1 << 63), line, short))
            yield out

    texts = documents.select(F.col(doc_col).alias("doc"), text_col, F.xxhash64(text_col).alias("text_key"))
    doc_type = texts.schema["doc"].dataType.simpleString()
    return map_texts(texts, cut, f"doc {doc_type}, text_key long, no int, hash long, line string, short boolean")


def _written(df: DataFrame, purpose: str) -> DataFrame:
    work = fresh_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(work)
    return df.sparkSession.read.parquet(work)


def word_runs(lines: list[str]) -> tuple[np.ndarray, ...]:
    """Word runs picked from lines, as columns: number of the line, its words, run, first and last place, windows.

    ``windows`` counts the places from which a run was picked.

    Of every ``SHARED_WORDS`` words in a row, the run of the lowest hash is picked.  Lines too short for
    an edit have none.
    """
    split = [line.split(" ") for line in lines]
    sizes = np.array([len(words) for words in split], np.int64)
    long = np.flatnonzero(sizes >= WORDS_PER_EDIT)
    if not len(long):
        return (np.empty(0, np.int64),) * 6
    hashes: dict[str, int] = {}
    for i in long:
        for word in split[i]:
            if word not in hashes:
                hashes[word] = xxhash.xxh3_64_intdigest(word.encode())
    flat = np.fromiter((hashes[w] for i in long for w in split[i]), np.uint64, int(sizes[long].sum()))
    runs = np.zeros(len(flat) - RUN_WORDS + 1, np.uint64)
    for i in range(RUN_WORDS):
        runs = (runs ^ flat[i:i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    windows = np.lib.stride_tricks.sliding_window_view(runs, SHARED_WORDS - RUN_WORDS + 1)
    owner = np.repeat(long, sizes[long])
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes[long]) - sizes[long], sizes[long])
    inside = np.flatnonzero(place[:len(windows)] <= sizes[owner[:len(windows)]] - SHARED_WORDS)
    picked, times = np.unique(inside + windows[inside].argmin(1), return_counts=True)
    by_run = np.lexsort((place[picked], runs[picked], owner[picked]))
    order = picked[by_run]
    new = np.ones(len(order), bool)
    new[1:] = (owner[order][1:] != owner[order][:-1]) | (runs[order][1:] != runs[order][:-1])
    first, last = order[new], order[np.append(new[1:], True)]
    times = np.add.reduceat(times[by_run], np.flatnonzero(new))
    return owner[first], sizes[owner[first]], runs[first].view(np.int64), place[first], place[last], times


def _sized(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def near_lines(lines: DataFrame) -> DataFrame:
    """Pairs of lines within ``EDITS`` letters, as hashes ``a, b``; ``lines`` has each ``hash, line`` once.

    Pairs of lines of ``LETTER_WORDS`` words or more are left to ``reworded_lines``, which finds them too.
    """

    def sign(chunks: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for rows in chunks:
            rows = [(h, line) for h, line in rows if line.count(" ") < LETTER_WORDS + EDITS]
            parities = letter_parities([line for _, line in rows]).tolist()
            yield [(h, odd, own_keys(line), probe_keys(line)) for (h, line), odd in zip(rows, parities)]

    signed = _written(map_texts(lines.select("hash", "line"), sign, "hash long, odd long, own array<long>, probes array<long>"), "segments")
    index = signed.select(F.col("hash").alias("a"), F.col("odd").alias("odd_a"), F.explode("own").alias("key"))
    probes = signed.select(F.col("hash").alias("b"), F.col("odd").alias("odd_b"), F.explode("probes").alias("key"))
    alike = (F.col("a") != F.col("b")) & (F.bit_count(F.col("odd_a").bitwiseXOR(F.col("odd_b"))) <= 2 * EDITS)
    pairs = index.join(probes, (index.key == probes.key) & alike).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return _verified(_written(pairs.distinct(), "near-lines"), lines, lambda x, y: edit_distance(x, y, EDITS) <= EDITS)


def _verified(pairs: DataFrame, lines: DataFrame, near: Callable[[str, str], bool]) -> DataFrame:
    """The pairs ``a, b`` of line hashes whose lines are ``near``."""
    wanted = pairs.select(F.col("a").alias("hash")).union(pairs.select("b")).distinct()
    text_of = lines.select("hash", "line").join(_sized(wanted), "hash")
    texts = (
        pairs.join(text_of.select(F.col("hash").alias("a"), F.col("line").alias("line_a")), "a")
        .join(text_of.select(F.col("hash").alias("b"), F.col("line").alias("line_b")), "b")
        .select("a", "line_a", "b", "line_b")
    )

    def verify(chunks: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for rows in chunks:
            yield [(a, b) for a, x, b, y in rows if near(x, y)]

    return map_texts(texts, verify, "a long, b long")


def few_words_differ(a: str, b: str) -> bool:
    """Whether two lines differ in at most one word for every ``WORDS_PER_EDIT`` of the shorter one."""
    x, y = a.split(" "), b.split(" ")
    most = min(len(x), len(y)) // WORDS_PER_EDIT
    return edit_distance(x, y, most) <= most


def reworded_lines(lines: DataFrame) -> DataFrame:
    """Lines that differ in few words from an earlier one, as ``hash``; ``lines`` has each ``hash, line, first`` once.

    A word edit harms ``SHARED_WORDS`` windows at most.  Of a line's windows, ordered by how rare their runs are,
    the first ones beyond the number that its edits can harm thus hold a run shared with any near line, and
    the runs of passages common to many lines are left out where rarer ones decide.

    Lines that share a run are compared with the earliest of them, which settles most of a large group of
    near copies, and only those still open with all earlier ones.
    """

    def pick(chunks: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for rows in chunks:
            line, *columns = word_runs([line for _, line in rows])
            yield np.array([h for h, _ in rows], np.int64)[line], *columns

    schema = "hash long, words long, run long, low long, high long, windows long"
    runs = _written(map_texts(lines.select("hash", "line"), pick, schema), "word-runs")
    shared = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    common_first = Window.partitionBy("hash").orderBy(F.desc("n"), F.desc("run")).rowsBetween(Window.unboundedPreceding, 0)
    rarer = F.col("words") - (SHARED_WORDS - 1) - F.sum("windows").over(common_first)
    placed = (
        runs.join(_sized(_written(shared, "shared-runs")), "run")
        .withColumn("rarer", rarer).where(F.col("rarer") <= SHARED_WORDS * F.floor(F.col("words") / WORDS_PER_EDIT))
        .drop("rarer", "windows", "n").join(lines.select("hash", "first"), "hash")
    )
    placed = _written(placed, "placed-runs")

    later, earlier = (placed.select("run", *(F.col(c).alias(f"{c}_{side}") for c in ("hash", "words", "low", "high", "first"))) for side in "ba")
    most = F.floor(F.least("words_a", "words_b") / WORDS_PER_EDIT)
    fits = (
        (F.col("first_a") < F.col("first_b")) & (F.abs(F.col("words_a") - F.col("words_b")) <= most)
        & (F.col("low_a") - most <= F.col("high_b")) & (F.col("low_b") - most <= F.col("high_a"))
    )

    def near(later: DataFrame, earlier: DataFrame) -> DataFrame:
        pairs = later.join(earlier, (later.run == earlier.run) & fits).select(F.col("hash_a").alias("a"), F.col("hash_b").alias("b")).distinct()
        near = _verified(_written(pairs, "reworded-pairs"), lines, few_words_differ)
        return _written(near.select(F.col("b").alias("hash")).distinct(), "reworded-lines")

    heads = earlier.groupBy("run").agg(F.min(F.struct("first_a", "hash_a", "words_a", "low_a", "high_a")).alias("head")).select("run", "head.*")
    settled = near(later, heads)
    open_lines = later.join(_sized(settled), later.hash_b == settled.hash, "left_anti")
    return settled.union(near(open_lines, earlier))


def repeated_lines(documents: DataFrame, *, doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Numbers of the lines that each document loses: ``doc, text_key, gone``; only documents that lose any.

    An occurrence goes when the same line, or one near it if it is long enough, comes earlier: in a
    smaller document id, or further up in the document.  ``text_key`` tells documents apart that share
    an id, or have none, but not a text; rows that share both count as one document.
    """
    lines = _written(lines_of(documents, doc_col, text_col), "lines")
    places = lines.select("doc", "text_key", "no", "hash", "short")
    common = (
        places.where("short").select("hash", "doc", "text_key").distinct()
        .groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= SHORT_DOCUMENTS).select("hash", F.lit(True).alias("common"))
    )
    first_place = F.min(F.struct("doc", "text_key", "no")).alias("first")
    distinct = _written(lines.groupBy("hash").agg(first_place, F.first("line").alias("line"), F.first("short").alias("short")), "distinct-lines")
    first, long = distinct.select("hash", "first"), distinct.where(~F.col("short"))
    near = near_lines(long)
    earlier = (
        near.join(first.select(F.col("hash").alias("a"), F.col("first").alias("first_a")), "a")
        .join(first.select(F.col("hash").alias("b"), F.col("first").alias("first_b")), "b")
        .select(F.when(F.col("first_a") < F.col("first_b"), F.col("b")).otherwise(F.col("a")).alias("hash"))
        .union(reworded_lines(long)).distinct().withColumn("near", F.lit(True))
    )
    return (
        places.join(first.join(earlier, "hash", "left").join(common, "hash", "left"), "hash")
        .where(~F.col("short") | F.col("common"))
        .where(F.col("near") | ~F.struct("doc", "text_key", "no").eqNullSafe(F.col("first")))
        .groupBy("doc", "text_key").agg(F.array_sort(F.collect_set("no")).alias("gone"))
    )


def kept_text(text: Column, gone: Column) -> Column:
    """A text without the lines whose numbers are in ``gone``."""
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(gone, i))
    return F.when(gone.isNull(), text).otherwise(F.array_join(kept, "\n"))


def drop_repeated_lines(documents: DataFrame, *, doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with repeated lines cut from their texts, and the numbers of the lines cut in ``gone``.

    Every row stays, also one that loses its whole text; other columns pass through, but a column
    ``gone`` is replaced (null: nothing was cut).  Null, empty and unrepeated texts stay as they are.
    """
    work = fresh_work_dir(documents.sparkSession, "repeated-lines")
    repeated_lines(documents, doc_col=doc_col, text_col=text_col).write.parquet(work)
    gone = documents.sparkSession.read.parquet(work).withColumnsRenamed({"doc": "__doc", "text_key": "__text_key"})
    same = F.col(doc_col).eqNullSafe(F.col("__doc")) & (F.xxhash64(text_col) == F.col("__text_key"))
    joined = documents.drop("gone").join(_sized(gone), same, "left").drop("__doc", "__text_key")
    return joined.withColumn(text_col, kept_text(F.col(text_col), F.col("gone")))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What line dedup leaves of every document: its text and the numbers of the lines it lost."""
    kept = drop_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"), F.col("gone").alias("removed_lines"), "text")
