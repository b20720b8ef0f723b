"""Byte-level BPE: texts to token ids and back, for public rank files.

Each Spark task runs an in-memory DuckDB over its own texts.  Encoding keeps one row per token and
position of every distinct word; a recursive query joins neighbouring tokens to the merge table and
contracts each word's leftmost pair of lowest rank until no pair merges.  Decoding joins ids to
their bytes and aggregates them in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.texts import map_texts

#: How texts are cut into words before encoding; the rank files were made with this pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words encoded by one recursive query, words remembered by a worker, tokens decoded at a time.
QUERY_WORDS, REMEMBERED_WORDS, DECODED_TOKENS = 20_000, 600_000, 500_000
#: Rows that one recursive query may make: a word of n bytes makes up to n * n / 2.
QUERY_ROWS = 4_000_000
#: Words of more bytes contract every pair of the lowest rank in a step, not one, as their steps would else be thousands.
LONG_BYTES = 200

#: ``best`` is each word's leftmost pair of lowest rank, with the place and the number of bytes of the token that it
#: becomes; the tokens in that stretch make way for it.  A token's right neighbour starts where its bytes end.
_CONTRACT = """
WITH RECURSIVE state AS (
    SELECT word, 0 AS step, pos, id, size FROM start
    UNION ALL
    SELECT s.word, s.step + 1, s.pos, if(s.pos = m.pos, m.rank, s.id), if(s.pos = m.pos, m.size, s.size)
    FROM state s JOIN (
        SELECT word, (best >> 44)::INTEGER AS rank, ((best >> 12) & 4294967295)::INTEGER AS pos, (best & 4095)::INTEGER AS size
        FROM (
            SELECT l.word, min((m.rank::BIGINT << 44) + (l.pos::BIGINT << 12) + m.size) AS best
            FROM state l JOIN state r ON r.pos = l.pos + l.size JOIN merges m ON m.a = l.id AND m.b = r.id
            GROUP BY l.word
        )
    ) m ON m.word = s.word
    WHERE s.pos <= m.pos OR s.pos >= m.pos + m.size
)
SELECT word, list(id ORDER BY pos) AS ids
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
GROUP BY word
"""
#: The same with all pairs of a word's lowest rank in one step; of overlapping ones, every other from the left.
_CONTRACT_LONG = """
WITH RECURSIVE state AS (
    SELECT word, 0 AS step, pos, id FROM start
    UNION ALL
    SELECT word, step + 1, pos, if(chosen, rank, id)
    FROM (
        SELECT *, lag(chosen, 1, false) OVER (PARTITION BY word ORDER BY pos) AS gone
        FROM (
            SELECT *, hit AND (row_number() OVER (PARTITION BY word, hit, n - k ORDER BY pos)) % 2 = 1 AS chosen
            FROM (
                SELECT *, row_number() OVER (PARTITION BY word ORDER BY pos) AS n, row_number() OVER (PARTITION BY word, hit ORDER BY pos) AS k
                FROM (
                    SELECT l.*, m.rank, min(m.rank) OVER (PARTITION BY word) AS lowest, coalesce(m.rank = lowest, false) AS hit
                    FROM (SELECT *, lead(id) OVER (PARTITION BY word ORDER BY pos) AS right_id FROM state) l
                    LEFT JOIN merges m ON m.a = l.id AND m.b = l.right_id
                )
            )
        )
    )
    WHERE lowest IS NOT NULL AND NOT gone
)
SELECT word, list(id ORDER BY pos) AS ids
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
GROUP BY word
"""
_DECODE = """
SELECT doc, unhex(string_agg(hex, '' ORDER BY pos)) AS bytes FROM ids JOIN vocabulary USING (id) GROUP BY doc
"""


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file, which may lie in any store that Spark reads or on the driver."""
    if os.path.exists(path):
        with open(path) as lines:
            pairs = [line.split() for line in lines if line.strip()]
    else:
        pairs = [r.value.split() for r in spark.read.text(path).where("trim(value) <> ''").collect()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class BytePairCodec:
    """Encodes and decodes with one table of byte-sequence ranks; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.split = regex.compile(SPLIT)
        self.known: dict[str, str] = {}
        self.before: dict[str, str] = {}  # what was known until lately; words met again move to ``known``
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB", "temp_directory": ""})
        merges = [(ranks[t[:i]], ranks[t[i:]], r, len(t)) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self._table("merges", a=[m[0] for m in merges], b=[m[1] for m in merges], rank=[m[2] for m in merges], size=[m[3] for m in merges])
        self._table("vocabulary", id=list(ranks.values()), hex=[t.hex() for t in ranks])
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def _table(self, name: str, **columns: list) -> None:
        arrow = pa.table({k: pa.array(v, pa.string() if k == "hex" else pa.int32()) for k, v in columns.items()})
        self.db.register("given", arrow)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _learn(self, words: list[str]) -> None:
        """Encode distinct words and remember their ids as comma-joined text."""
        rest: dict[bool, list[tuple[str, bytes]]] = {False: [], True: []}
        for word in words:
            data = word.encode()
            if (rank := self.ranks.get(data)) is not None:
                self.known[word] = str(rank)
            else:
                rest[len(data) > LONG_BYTES].append((word, data))
        for long, part in rest.items():
            at = 0
            while at < len(part):
                rows = np.cumsum([len(data) ** 2 // 2 for _, data in part[at:at + QUERY_WORDS]])
                some = part[at:at + max(1, int(np.searchsorted(rows, QUERY_ROWS)))]
                at += len(some)
                sizes = np.array([len(d) for _, d in some])
                word = np.repeat(np.arange(len(some), dtype=np.int32), sizes)
                self.db.register("start", pa.table({
                    "word": word, "pos": np.arange(len(word), dtype=np.int32) + word,  # a gap parts neighbouring words
                    "size": np.ones(len(word), np.int32), "id": self.byte_ids[np.frombuffer(b"".join(d for _, d in some), np.uint8)],
                }))
                found = self.db.execute(_CONTRACT_LONG if long else _CONTRACT).fetchall()
                self.db.unregister("start")
                self.known.update((some[i][0], ",".join(map(str, ids))) for i, ids in found)

    def encode(self, texts: list[str]) -> list[str]:
        """Ids of each text in decimal, comma-joined."""
        split = [self.split.findall(t) for t in texts]
        new = {w for words in split for w in words} - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED_WORDS // 2:
            self.before, self.known = self.known, {}
            new = {w for words in split for w in words}
        again = new & self.before.keys()
        self.known.update((w, self.before[w]) for w in again)
        self._learn(list(new - again))
        get = self.known.__getitem__
        return [",".join(map(get, words)) for words in split]

    def decode(self, encoded: list[str]) -> list[bytes]:
        """Bytes of texts encoded as by ``encode``."""
        texts, at = [b""] * len(encoded), 0
        while at < len(encoded):
            ids, docs, size = [], [], 0
            while at < len(encoded) and size < DECODED_TOKENS:
                ids.append(np.fromstring(encoded[at], np.int32, sep=",") if encoded[at] else np.empty(0, np.int32))
                docs.append(np.full(len(ids[-1]), at, np.int32))
                size += len(ids[-1])
                at += 1
            self.db.register("ids", pa.table({"doc": np.concatenate(docs), "id": np.concatenate(ids), "pos": np.arange(size, dtype=np.int32)}))
            for doc, data in self.db.execute(_DECODE).fetchall():
                texts[doc] = data
            self.db.unregister("ids")
        return texts


_codecs: dict[int, BytePairCodec] = {}


def codec_of(ranks: dict[bytes, int]) -> BytePairCodec:
    """The Python worker's codec of these ranks, with the words it learned in earlier tasks."""
    key = hash(frozenset(ranks.items()))
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec(ranks)
    return _codecs[key]


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], *, doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids per document row and the text they decode to: ``doc, n_tokens, ids, decoded``.

    ``ids`` is decimal and comma-joined, ``decoded`` the bytes that decoding ``ids`` gives.  Special
    tokens are ordinary text.  Null and empty texts have no tokens, repeated rows repeat their result,
    and other columns are ignored.
    """

    def run(chunks: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        codec = codec_of(ranks)
        for rows in chunks:
            encoded = codec.encode([text for _, text in rows])
            yield [(doc, ids.count(",") + bool(ids), ids, data) for (doc, _), ids, data in zip(rows, encoded, codec.decode(encoded))]

    doc_type = documents.schema[doc_col].dataType.simpleString()
    return map_texts(documents.select(doc_col, text_col), run, f"doc {doc_type}, n_tokens long, ids string, decoded binary")


def document_tokens(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text of every document.

    ``rank_file`` defaults to the multilingual ranks in the folder ``TOKENIZER_DIR`` names.
    """
    ranks = read_ranks(spark, rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks)
    return encoded.select(F.col("doc").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
