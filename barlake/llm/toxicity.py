"""Toxicity scores from two class-conditional Kneser-Ney language models.

One model learns the letters of words in toxic texts, the other those in ordinary ones, so that
inflected and compounded insults count as well.  Both discount what they saw and hand the freed
mass to shorter contexts and at last to letter counts shared by both classes: an expression that
is rare or new to one class does not decide a score by itself.  The difference of the
log-likelihoods, normalised by length, is calibrated to a score.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.labelled import all_labelled, fold, with_score
from barlake.llm.logistic import Logistic, fit_logistic_rows

DISCOUNT = 0.75
#: Letters in an n-gram.
ORDER = 5
#: Log-likelihood difference above which a word speaks for toxicity by itself.
STRONG = 3.0
#: Parts that calibration cuts the labelled texts into.
FOLDS = 3
#: Documents scored at least this are toxic.
TOXIC_SCORE = 0.7
#: Words and n-grams whose ratios a task remembers.
REMEMBERED = 500_000

_WORD = re.compile(r"[^\W\d_]+")


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def letter_groups(counts: Counter) -> Counter:
    """Every letter of the counted words, and the blank after each, together with up to ``ORDER - 1`` letters before it."""
    groups = Counter()
    for word, n in counts.items():
        text = f" {word} "
        for end in range(2, len(text) + 1):
            groups[text[max(0, end - ORDER):end]] += n
    return groups


class KneserNey:
    """Interpolated Kneser-Ney model of the letters of words, ``ORDER`` letters at a time.

    Every order keeps its counts less a discount; the discounted mass goes to the next shorter
    context.  Shorter contexts count in how many ways they are preceded, and the shortest is
    mixed with ``shared``, the letter frequencies of all classes.
    """

    def __init__(self, counts: Counter, shared: Counter):
        self._learn(letter_groups(counts), shared)

    @classmethod
    def of_groups(cls, groups: Counter, shared: Counter) -> KneserNey:
        """The model of words whose ``letter_groups`` are already counted."""
        model = cls.__new__(cls)
        model._learn(groups, shared)
        return model

    def _learn(self, grams: Counter, shared: Counter) -> None:
        self.levels: list[tuple[dict[str, float], dict[str, float]]] = []
        while True:
            context, follows = Counter(), Counter()
            for gram, n in grams.items():
                context[gram[:-1]] += n
                follows[gram[:-1]] += 1
            self.levels.append((
                {g: max(n - DISCOUNT, 0) / context[g[:-1]] for g, n in grams.items()},
                {h: DISCOUNT * follows[h] / n for h, n in context.items()},
            ))
            if all(len(g) == 1 for g in grams):
                break
            grams = Counter(g[1:] if len(g) > 1 else g for g in grams)
        total = sum(shared.values()) + 1
        self.shared = {c: n / total for c, n in shared.items()}
        self.unseen = 1 / total
        self.known: dict[str, float] = {}

    def probability(self, gram: str) -> float:
        """Of a letter after its context, both in ``gram``."""
        if (p := self.known.get(gram)) is None:
            level = self.levels[-len(gram)] if len(gram) <= len(self.levels) else self.levels[0]
            backoff = self.probability(gram[1:]) if len(gram) > 1 else self.shared.get(gram, self.unseen)
            p = self.known[gram] = level[0].get(gram, 0.0) + level[1].get(gram[:-1], 1.0) * backoff
        return p


class ToxicityModel:
    """Scores texts by the difference of toxic and ordinary log-likelihood."""

    def __init__(self, toxic: KneserNey, ordinary: KneserNey, calibration: Logistic | None = None):
        self.toxic, self.ordinary, self.calibration = toxic, ordinary, calibration
        self.grams: dict[str, float] = {}
        self.words: dict[str, float] = {}

    def word_ratio(self, word: str) -> float:
        """Log-likelihood of a word in toxic text less that in ordinary text."""
        text, total = f" {word} ", 0.0
        for end in range(2, len(text) + 1):
            gram = text[max(0, end - ORDER):end]
            if (ratio := self.grams.get(gram)) is None:
                ratio = self.grams[gram] = log(self.toxic.probability(gram) / self.ordinary.probability(gram))
            total += ratio
        return total

    def evidence(self, text: str) -> list[float]:
        """Difference per word, the same of words above ``STRONG`` only, and text length."""
        ratios = []
        for word in words(text):
            if (ratio := self.words.get(word)) is None:
                ratio = self.words[word] = self.word_ratio(word)
            ratios.append(ratio)
        for cache in (self.words, self.grams, self.toxic.known, self.ordinary.known):
            if len(cache) > REMEMBERED:
                cache.clear()
        n = max(1, len(ratios))
        strong = sum(r - STRONG for r in ratios if r > STRONG) / n
        return [sum(ratios) / n, strong, log(1e-3 + strong), log(n)]

    def __call__(self, texts: list[str]) -> np.ndarray:
        return self.calibration(np.array([self.evidence(t) for t in texts]).reshape(-1, 4))


def _count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter groups by label and part with their counts; the empty group counts texts."""
    held: dict[tuple[int, int], Counter] = defaultdict(Counter)
    texts = Counter()

    def counted() -> pa.RecordBatch:
        rows = [(*side, "", n) for side, n in texts.items()]
        rows += [(*side, group, n) for side, counts in held.items() for group, n in letter_groups(counts).items()]
        held.clear()
        texts.clear()
        columns = zip(*rows) if rows else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.string(), pa.int64()))], names=["label", "part", "letters", "n"])

    for batch in batches:
        for label, part, text in zip(*(batch[c].to_pylist() for c in ("label", "part", "text"))):
            held[label, part].update(words(text))
            texts[label, part] += 1
        if sum(map(len, held.values())) > REMEMBERED:
            yield counted()
    yield counted()


def _language_models(ordinary: list[Counter], toxic: list[Counter]) -> ToxicityModel:
    counts = [sum_counts(side) for side in (toxic, ordinary)]
    shared = Counter()
    for side in counts:
        for group, n in side.items():
            shared[group[-1]] += n
    return ToxicityModel(*(KneserNey.of_groups(c, shared) for c in counts))


def sum_counts(parts: list[Counter]) -> Counter:
    total = Counter()
    for part in parts:
        total.update(part)
    return total


_EVIDENCE = ["mean", "strong", "log_strong", "log_words"]


def _part_evidence(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([model.evidence(t) for t in batch["text"].to_pylist()]).reshape(-1, len(_EVIDENCE))
        yield pa.RecordBatch.from_arrays([batch["label"].cast(pa.float64()), *map(pa.array, found.T)], names=["label", *_EVIDENCE])


def train_toxicity_model(texts: DataFrame) -> ToxicityModel:
    """Language models from all labelled texts (``label, part, text``), calibrated on texts that a model has not seen.

    For calibration, models of all but one of ``FOLDS`` parts give the evidence of that part.  Only the counts of
    distinct letter groups, whose number hardly grows with the texts, and sums are brought together.
    """
    found = texts.mapInArrow(_count_groups, "label int, part int, letters string, n long").groupBy("label", "part", "letters").agg(F.sum("n").alias("n")).toArrow()
    counts = [[Counter() for _ in range(FOLDS)] for _ in range(2)]
    for label, part, group, n in zip(*(found[c].to_pylist() for c in ("label", "part", "letters", "n"))):
        counts[label][part][group] = n
    ordinary, toxic = (sum(c.pop("", 0) for c in side) for side in counts)
    if ordinary < FOLDS or toxic < FOLDS:
        raise ValueError(f"needs {FOLDS} labelled texts of each class, has {ordinary} ordinary and {toxic} toxic")
    evidence = None
    for part in range(FOLDS):
        model = _language_models(*([c for i, c in enumerate(side) if i != part] for side in counts))
        rows = texts.where(F.col("part") == part).mapInArrow(lambda b, model=model: _part_evidence(b, model), ", ".join(f"{c} double" for c in ["label", *_EVIDENCE]))
        evidence = rows if evidence is None else evidence.unionByName(rows)
    evidence = evidence.persist()
    try:
        calibration = fit_logistic_rows(evidence, "label", _EVIDENCE, ridge=0.1)
    finally:
        evidence.unpersist()
    model = _language_models(*counts)
    model.calibration = calibration
    return model


def score_toxicity(documents: DataFrame, labels: DataFrame, *, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``documents`` with a score, ``score_col``, between 0 and 1, higher for toxic text.

    The models learn from every labelled text and score every whole text by itself; null and empty texts get the score of an empty text, repeated rows
    equal scores, and an empty table stays empty.  Otherwise raises ``ValueError`` where a class has too few
    labelled texts.
    """
    if documents.isEmpty():
        return documents.drop(score_col).withColumn(score_col, F.lit(None).cast("double"))
    model = train_toxicity_model(all_labelled(documents, labels, label_col, FOLDS, id_col=id_col, text_col=text_col))
    return with_score(documents, model, text_col=text_col, score_col=score_col)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold("doc_id", 3) != 1)
    return score_toxicity(documents, labels).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )
