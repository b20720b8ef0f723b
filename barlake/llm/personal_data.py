"""Personal data: e-mail addresses, IP addresses, card and phone numbers in document texts.

Strict patterns give the base spans.  Looser patterns propose further candidates, such as a
phone number without its country code or a spelled-out e-mail address.  Nobody has labelled
those, so supervision is weak: labelers (pattern form, gazetteer, surrounding words) vote for or
against each candidate or abstain, expectation-maximisation estimates how reliable each
labeler is from their agreement over the whole corpus, and the resulting probabilities train a
classifier that decides from votes and the shape of the span.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.logistic import Logistic, fit_logistic
from barlake.llm.texts import Covered, map_texts, written_spans

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match begins where a digit run begins: after a failed start the rest of the run fails too.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]{1,64}\Z")
_LOOSE = {
    "email": re.compile(r"\x20?[\[({]\x20?(?:at|AT|@)\x20?[\])}]\x20?[A-Za-z0-9-]{1,63}(?:\x20?[\[({]?\x20?(?:dot|DOT|\.)\x20?[\])}]?\x20?[A-Za-z0-9-]{2,63}){1,4}"),
    "ip": re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}(?![0-9A-Fa-f:])"),
    "card": re.compile(r"(?<![0-9+.-])3[47][0-9]{2}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5}(?![0-9-])"),
    "phone": re.compile(r"(?<![0-9+.)-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.\x20-])[0-9]{3}[.\x20-][0-9]{4}(?![0-9.-])"),
}
#: Words that announce a kind of personal data, in lower case, a few characters before it.
CUES = {
    "email": ("mail", "contact", "write to", "correo", "courriel", "kontakt"),
    "ip": ("ip", "host", "server", "address", "login from"),
    "card": ("card", "visa", "amex", "credit", "tarjeta", "carte", "karte"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "cell", "móvil", "anruf"),
}
#: Words that announce other numbers.
OTHER_NUMBERS = ("order", "invoice", "isbn", "version", "part no", "serial", "ticket", "sku")
TOP_DOMAINS = frozenset("com org net edu gov io de fr es uk it nl eu ch at info biz co us ca".split())
CUE_CHARS = 40


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    span: Span
    features: tuple[int, ...]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


_NO_DIGIT = bytes(set(range(256)) - set(b"0123456789"))


def _has_number(text: str) -> bool:
    """Whether there are the four digits that any IP, card or phone number has; most texts have none."""
    return len(text.encode().translate(None, _NO_DIGIT)) >= 4


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        after = at + 1
        if start < at and (m := _DOMAIN.match(text, at)):
            yield Span("email", start, m.end())
            done = after = m.end()
        at = text.find("@", after)


def base_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, by kind, then start."""
    found = list(_emails(text))
    if not _has_number(text):
        return found
    found += [Span("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    found += [Span("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _votes(kind: str, text: str, start: int, end: int) -> tuple[int, int, int, int]:
    """Votes of the form, gazetteer, context and other-number labelers: 1 for, -1 against, 0 abstains."""
    span, before = text[start:end], text[max(0, start - CUE_CHARS):start].lower()
    digits = _digits(span)
    if kind == "email":
        form = 1 if re.search(r"[\[({]", span) else -1
        gazetteer = 1 if re.split(r"[^a-z0-9]+", span.lower())[-1] in TOP_DOMAINS else -1
    elif kind == "ip":
        form = 1 if len(set(span.lower().split(":"))) > 2 else -1
        gazetteer = 1 if span[:1] in "23fF" else -1
    elif kind == "card":
        form = 1 if luhn(digits) else -1
        gazetteer = 1 if digits[:2] in ("34", "37") else -1
    else:
        form = 1 if len({c for c in span[4:] if not c.isdigit()} - {" ", ")"}) <= 1 else -1
        gazetteer = 1 if digits[0] > "1" and digits[3] > "1" else -1
    return form, gazetteer, int(any(c in before for c in CUES[kind])), -int(any(c in before for c in OTHER_NUMBERS))


def loose_candidates(text: str, base: list[Span]) -> list[Candidate]:
    """Candidates of the looser patterns that touch no base span, with votes and span shape."""
    found = []
    possible = {"email": any(c in text for c in "[({"), "ip": text.count(":") >= 7}
    possible["card"] = possible["phone"] = _has_number(text)
    covered = Covered((b.start, b.end) for b in base)
    for at, (kind, pattern) in enumerate(_LOOSE.items()):
        if not possible[kind]:
            continue
        for m in pattern.finditer(text):
            start, end = m.span()
            if kind == "email":
                if not (name := _LOCAL_PART.search(text, max(0, start - 64), start)):
                    continue
                start = name.start()
            if not covered.touches(start, end):
                shape = (int(any(c in "()[]{}" for c in m[0])), int(text[end:end + 1].isalnum()))
                found.append(Candidate(Span(kind, start, end), (at, *_votes(kind, text, start, end), *shape)))
    return found


def estimate_votes(votes: np.ndarray, weight: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks a true span, by expectation-maximisation.

    ``votes`` has a row per pattern and a column per labeler, ``weight`` the times it occurs.
    Labelers err independently; each starts at and is drawn towards 80 % reliability, as if it
    had been right eight times in ten already.
    """
    right, prior = np.full(votes.shape[1], 0.8), 0.5
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + votes @ np.log(right / (1 - right))
        truth = 1 / (1 + np.exp(-odds))
        agree = np.where(votes > 0, truth[:, None], 1 - truth[:, None]) * (votes != 0)
        right = (weight @ agree + 8) / (weight @ (votes != 0) + 10)
        prior = (weight @ truth + 1) / (weight.sum() + 2)
    return truth


def _design(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features[:, :1] == np.arange(len(KINDS)), features[:, 1:]]).astype(float)


def train_span_classifier(documents: DataFrame, doc_col: str, text_col: str) -> Logistic | None:
    """Classifier learned from all candidates of the corpus; None without candidates.

    Tasks return counts of feature patterns, of which there are at most a few hundred.
    """

    def count(chunks: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        seen = Counter(c.features for rows in chunks for _, text in rows for c in loose_candidates(text, base_spans(text)))
        yield [(list(k), n) for k, n in seen.items()]

    patterns = map_texts(documents.select(doc_col, text_col), count, "features array<int>, n long").groupBy("features").agg(F.sum("n")).orderBy("features").collect()
    if not patterns:
        return None
    features, weight = np.array([r[0] for r in patterns]), np.array([r[1] for r in patterns], float)
    return fit_logistic(_design(features), estimate_votes(features[:, 1:5], weight), weight)


def find_personal_data(documents: DataFrame, *, doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data per document row: ``doc, base, spans``, arrays of ``kind, start, end``.

    Offsets count code points, ends exclusive; spans come by kind (e-mail, IP, card, phone), then
    start.  ``spans`` holds the base spans and the candidates that the trained classifier accepts.
    Null and empty texts give empty arrays, repeated rows repeat their result, and other columns
    are ignored.
    """
    classifier = train_span_classifier(documents, doc_col, text_col)

    def scan(chunks: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        as_rows = lambda spans: [s._asdict() for s in spans]
        for rows in chunks:
            out = []
            for doc, text in rows:
                base = base_spans(text)
                more = [] if classifier is None else loose_candidates(text, base)
                if more:
                    scores = classifier(_design(np.array([c.features for c in more])))
                    more = [c.span for c, score in zip(more, scores) if score > 0.5]
                out.append((doc, as_rows(base), as_rows(sorted(base + more, key=lambda s: (KINDS.index(s.kind), s.start)))))
            yield out

    doc_type = documents.schema[doc_col].dataType.simpleString()
    spans = "array<struct<kind:string,start:int,end:int>>"
    return map_texts(documents.select(doc_col, text_col), scan, f"doc {doc_type}, base {spans}, spans {spans}")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and digests of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("doc").alias("doc_id"), *map(count, KINDS),
        F.sha2(written_spans("base"), 256).alias("base_sha256"), written_spans("spans").alias("spans"),
    )
