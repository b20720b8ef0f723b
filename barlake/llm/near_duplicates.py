"""N-gram Jaccard join: documents whose sets of five-word shingles overlap by 80 % or more.

Texts with the same shingles form a class, and only one of each class is compared.  Candidates come from
a MinHash LSH forest: every tree orders the classes by a path of minimum hashes, and classes that share
a path's prefix meet in a node.  Prefixes start long and are shortened until two texts at the threshold
share a node of some tree with the target recall.  Inside a node the shingle sets themselves decide.

Nodes may hold thousands of near copies.  Large nodes are compared in pairs of blocks, a pair of classes
only in the first tree where it meets, and a block returns one row per class: its number of links and
the group it belongs to there, never the pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.texts import map_texts
from barlake.session import fresh_work_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 20
RECALL = 0.9999
#: Classes in a block of a large node.
BLOCK = 512
#: Rows of small tables that are broadcast; beyond it they are joined by shuffle.
BROADCAST_ROWS = 2_000_000

#: Words whose hashes a Python worker remembers; workers keep them after their task.
REMEMBERED_WORDS = 1 << 16

_WORD = re.compile(r"\w+")
_word_hashes: dict[str, int] = {}


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES, longest: int = 16) -> int:
    """The longest path prefix with which the forest finds pairs of this similarity often enough."""
    length = longest
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


_FACTORS = np.random.default_rng(20).integers(1, 1 << 63, (2, TREES * prefix_length()), np.uint64) | np.uint64(1)


def shingles(text: str) -> np.ndarray:
    """Distinct shingle hashes of a text, sorted; a text of fewer words is one shingle, one without words none."""
    words = _WORD.findall(text.lower())
    if not words:
        return np.empty(0, np.uint64)
    if len(_word_hashes) > REMEMBERED_WORDS:
        _word_hashes.clear()
    for word in words:
        if word not in _word_hashes:
            _word_hashes[word] = xxhash.xxh3_64_intdigest(word.encode())
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i:len(words) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def tree_paths(found: np.ndarray) -> list[int]:
    """One hash per tree of the path prefix of minimum hashes."""
    lowest = np.full(_FACTORS.shape[1], (1 << 64) - 1, np.uint64)
    for at in range(0, len(found), 4096):
        values = found[at:at + 4096, None] * _FACTORS[0] + _FACTORS[1]
        lowest = np.minimum(lowest, (values ^ values >> np.uint64(32)).min(0))
    paths = lowest.reshape(TREES, -1)
    return [xxhash.xxh3_64_intdigest(p.tobytes(), seed=i) - (1 << 63) for i, p in enumerate(paths)]


def compare_block(classes: list[int], sides: np.ndarray, paths: np.ndarray, tree: int, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links of each class and the smallest class it is linked to, directly or not, in this block.

    Classes of different ``sides`` are compared; where there is one side only, all are.
    """
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    _, place, times = np.unique(flat, return_inverse=True, return_counts=True)
    bit = np.cumsum(times > 1) - 1  # shingles of a single class cannot be shared
    owner, shared = np.repeat(np.arange(len(sets)), sizes), times[place] > 1
    masks = []
    for part in np.split(bit[place][shared], np.cumsum(np.bincount(owner[shared], minlength=len(sets)))[:-1]):
        bits = np.zeros((int(bit[-1]) + 8) // 8 * 8 if len(bit) else 8, np.uint8)
        bits[part] = 1
        masks.append(int.from_bytes(np.packbits(bits).tobytes(), "big"))
    links, group = np.zeros(len(sets), np.int64), list(range(len(sets)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    across = len(set(sides.tolist())) > 1
    for i in range(len(sets)):
        others = np.arange(i + 1, len(sets))
        fits = np.minimum(sizes[i], sizes[others]) >= SIMILARITY * np.maximum(sizes[i], sizes[others])
        if across:
            fits &= sides[others] != sides[i]
        fits &= ~(paths[others, :tree] == paths[i, :tree]).any(1)
        for j in others[fits].tolist():
            both = (masks[i] & masks[j]).bit_count()
            if both >= SIMILARITY * (sizes[i] + sizes[j] - both) - 1e-9:
                links[i] += 1
                links[j] += 1
                a, b = sorted((root(i), root(j)), key=classes.__getitem__)
                group[b] = a
    return links, np.array([classes[root(i)] for i in range(len(sets))])


def _sized(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _written(df: DataFrame, purpose: str) -> DataFrame:
    work = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(work)
    return df.sparkSession.read.parquet(work)


def class_links(texts: DataFrame, signed: DataFrame) -> DataFrame:
    """Links found in each block of the forest: ``class, n_links, linked``, only of linked classes."""
    classes = signed.where("paths IS NOT NULL").groupBy("class").agg(F.min(F.struct("doc", "text_key", "paths")).alias("one")).select("class", "one.*")
    placed = classes.select("class", F.posexplode("paths").alias("tree", "node"))
    nodes = (
        placed.groupBy("node", "tree").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("class")).alias("x"), F.bit_xor("class").alias("y"))
        .where("n > 1")
        .groupBy("n", "x", "y").agg(F.min(F.struct("tree", "node")).alias("at"))  # nodes with the same classes
        .select("n", "at.*")
    )
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = _written(
        placed.join(nodes, ["node", "tree"])
        .withColumn("side", F.pmod(F.xxhash64("class", "tree"), blocks.cast("long")).cast("int"))
        .select("class", "tree", "node", "side", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("class", "tree", "node", "side", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j")),
        "forest-nodes",
    )
    wanted = classes.join(members.select("class").distinct(), "class")
    wanted = _written(wanted, "candidates")
    with_text = texts.join(_sized(wanted.select(F.col("doc").alias("d"), F.col("text_key").alias("k"), "class", "paths")),
                           F.col("doc").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")))
    with_text = with_text.select("class", "paths", "text").dropDuplicates(["class"])
    grouped = members.join(with_text, "class").select("node", "tree", "i", "j", "side", "class", "paths", "text")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        ids = table["class"].to_pylist()
        links, linked = compare_block(
            ids, table["side"].to_numpy(), np.array(table["paths"].to_pylist(), np.int64), key[1].as_py(),
            [shingles(t.as_py()) for t in table["text"]])
        hit = links > 0
        return pa.table({"class": np.array(ids, np.int64)[hit], "n_links": links[hit], "linked": linked[hit]})

    return grouped.groupBy("node", "tree", "i", "j").applyInArrow(compare, "class long, n_links long, linked long")


def connected(edges: DataFrame) -> DataFrame:
    """Smallest class of each class's connected component: ``class, component``.

    Every round takes the smallest label among neighbours and then that label's own label, so that
    chains shorten by more than half.
    """
    both = _written(edges.select("class", "linked").union(edges.select("linked", "class")).distinct(), "links")
    labels = _written(both.groupBy("class").agg(F.least("class", F.min("linked")).alias("component")), "components")
    while True:
        near = both.join(labels.withColumnRenamed("class", "linked"), "linked").groupBy("class").agg(F.min("component").alias("near"))
        lower = labels.join(near, "class").select("class", F.least("component", "near").alias("next"), "component")
        jump = labels.select(F.col("class").alias("next"), F.col("component").alias("further"))
        new = _written(
            lower.join(jump, "next", "left").select("class", F.least("next", F.coalesce("further", "next")).alias("new"), "component")
            .select("class", F.col("new").alias("component"), (F.col("new") != F.col("component")).alias("changed")), "components")
        labels = new.select("class", "component")
        if new.where("changed").isEmpty():
            return labels


def near_duplicates(documents: DataFrame, *, doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Duplicate group of every document row: ``doc, text_key, group_key, class_id, copy_of, n_links``.

    ``copy_of`` is the smallest id with the same shingles, ``class_id`` the smallest id among all
    documents reached by links, and ``n_links`` the number of different texts that are near this one.
    Texts without words, null and empty ones included, are copies of each other.  Repeated rows repeat
    their result; ``text_key`` tells rows apart that share an id but not a text, and ``group_key`` groups
    whose smallest ids are the same or missing.
    """

    def sign(chunks: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for rows in chunks:
            out = []
            for doc, text, key in rows:
                found = shingles(text)
                out.append((doc, key, xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63), tree_paths(found) if len(found) else None))
            yield out

    texts = documents.select(F.col(doc_col).alias("doc"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    doc_type = texts.schema["doc"].dataType.simpleString()
    signed = _written(map_texts(texts, sign, f"doc {doc_type}, text_key long, class long, paths array<long>"), "signatures")
    links = _written(class_links(texts, signed), "class-links")
    counts = links.groupBy("class").agg(F.sum("n_links").alias("n_links"))
    first = signed.groupBy("class").agg(F.min("doc").alias("copy_of"))
    known = first.join(connected(links), "class", "left").join(counts, "class", "left").withColumn("component", F.coalesce("component", "class"))
    groups = known.groupBy("component").agg(F.min("copy_of").alias("class_id"))
    known = known.join(groups, "component").select("class", F.col("component").alias("group_key"), "class_id", "copy_of", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))
    return signed.select("doc", "text_key", "class").join(known, "class").drop("class")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate group and number of near texts of every document."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(F.col("doc").alias("doc_id"), "class_id", "copy_of", "n_links")
