"""Secret scan: credentials written into document texts.

Known forms are found by pattern.  Other credentials look random: along each candidate string
a window slides, its Shannon entropy is kept up to date from character counts, and the string
is reported where a window passes the threshold of its character class.  An allow-list
suppresses random-looking strings that are no secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.texts import Covered, map_texts, written_spans

KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Strings that look random but are public by nature: UUIDs, subresource digests, data URLs, paths.
_ALLOWED = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|sha(256|384|512)-.*|[a-z]+(/[a-z0-9_-]+)+/?|[a-z]+([_-][a-z]+)+")
#: Character classes, narrowest first: bits per character that a window must reach.  Of random strings of
#: the class's alphabet, 99 in 100 reach them in a single window.
_CLASSES = (
    (re.compile(r"[0-9]+"), 2.48),
    (re.compile(r"[0-9a-fA-F-]+"), 2.9),
    (re.compile(r"[a-z]+|[A-Z]+"), 3.2),
    (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 3.34),
    (re.compile(r"[A-Za-z]+"), 3.58),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.64),
)
#: Letter pairs that are frequent in English, German, French and Spanish words; one in six random pairs is.
_WORD_PAIRS = frozenset(
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra "
    "ce li ch ll be ma si om ur ei ie un ge sc da ht au ss us el ns la qu ue em ai et ad ig lo ca do no os ta tr il ir ut di su "
    "so sp pr ac am ee ec ol rs ts ly ot ul ab id ag ct na po pe we wa wi ke rt ni mi".split()
)
WINDOW_CHARS = 20


class Span(NamedTuple):
    start: int
    end: int
    kind: str

    def __str__(self) -> str:
        return f"{self.kind}:{self.start}:{self.end}"


def highest_entropy(text: str, window: int = WINDOW_CHARS) -> float:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    Entropy is log2(n) - sum(c * log2 c) / n over character counts c; a step changes two counts.
    """
    term = [0.0] + [c * log2(c) for c in range(1, window + 1)]
    counts: dict[str, int] = {}
    total = lowest = 0.0
    size = min(window, len(text))
    for i, char in enumerate(text):
        if i >= size:
            gone = text[i - size]
            total += term[counts[gone] - 1] - term[counts[gone]]
            counts[gone] -= 1
        n = counts.get(char, 0)
        total += term[n + 1] - term[n]
        counts[char] = n + 1
        if i == size - 1 or i >= size and total < lowest:
            lowest = total
    return log2(size) - lowest / size if size else 0.0


def reads_like_words(text: str) -> bool:
    """Whether more than half of the neighbouring letters are pairs that words are made of."""
    pairs = [a + b for a, b in zip(text.lower(), text[1:].lower()) if a.isalpha() and b.isalpha()]
    return 2 * sum(p in _WORD_PAIRS for p in pairs) > len(pairs)


def is_random(text: str) -> bool:
    """Whether a candidate passes its character class's entropy and is neither made of words nor a number with dashes."""
    if _ALLOWED.fullmatch(text) or not text.isdigit() and not any(map(str.isalpha, text)):
        return False
    at, limit = next((i, bits) for i, (chars, bits) in enumerate(_CLASSES) if chars.fullmatch(text))
    return highest_entropy(text) >= limit and (at < 2 or not reads_like_words(text))


def known_secrets(text: str) -> list[Span]:
    """Secrets in a known form, by start, then kind."""
    found = [Span(*m.span(), "assign") for m in (_ASSIGN.finditer(text) if "=" in text or ":" in text else ()) if len(m[1]) >= 8]
    found += [Span(*m.span(), "access") for m in _ACCESS.finditer(text)]
    found += [Span(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def random_strings(text: str, known: list[Span]) -> list[Span]:
    """Random-looking strings outside ``known`` spans."""
    covered = Covered((k.start, k.end) for k in known)
    found = [m.span() for m in _CANDIDATE.finditer(text)]
    return [Span(*s, "entropy") for s in found if not covered.touches(*s) and is_random(text[slice(*s)])]


def scan_secrets(documents: DataFrame, *, doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secret spans per document row: ``doc, known, spans``, arrays of ``kind, start, end``.

    Offsets count code points, ends exclusive; spans come by start, then kind.  ``spans`` holds
    the known forms and the random-looking strings.  Null and empty texts give empty arrays,
    repeated rows repeat their result, and other columns are ignored.
    """

    def scan(chunks: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        as_rows = lambda spans: [{"kind": s.kind, "start": s.start, "end": s.end} for s in spans]
        for rows in chunks:
            out = []
            for doc, text in rows:
                known = known_secrets(text)
                spans = sorted(known + random_strings(text, known), key=lambda s: (s.start, KINDS.index(s.kind)))
                out.append((doc, as_rows(known), as_rows(spans)))
            yield out

    doc_type = documents.schema[doc_col].dataType.simpleString()
    spans = "array<struct<kind:string,start:int,end:int>>"
    return map_texts(documents.select(doc_col, text_col), scan, f"doc {doc_type}, known {spans}, spans {spans}")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and digests of the secrets in every document."""
    found = scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("doc").alias("doc_id"), *map(count, KINDS[:3]),
        F.sha2(written_spans("known"), 256).alias("base_sha256"), written_spans("spans").alias("spans"),
    )
