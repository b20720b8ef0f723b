"""Quality classifier: whether a text compresses better like good text or like bad text.

A compressor primed with a dictionary of good text needs few bytes for text of that kind, one
primed with bad text needs few for junk.  Texts are compressed in small pieces, so that the
dictionary and not the text's own repetitions decides.  The normalised difference of the two
sizes, together with how compressible the text is at all, is calibrated to a score.
"""

from __future__ import annotations

from functools import cached_property
from math import log

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.labelled import fold, learn_and_score
from barlake.llm.logistic import Logistic, fit_logistic

PIECE_BYTES = 300
DICTIONARY_BYTES = 16 << 10
#: Dictionary pairs, each from its own share of the labelled texts; their differences are averaged.
PAIRS = 3
#: Documents scored below this are rejected.
KEEP_SCORE = 0.3


def pieces(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


class Dictionaries:
    """Pairs of compression dictionaries of good and bad text."""

    def __init__(self, pairs: list[tuple[bytes, bytes]]):
        self.pairs = pairs

    def __reduce__(self):
        return Dictionaries, (self.pairs,)

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        quiet = dict(write_content_size=False, write_checksum=False, write_dict_id=False)
        return [zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(d), **quiet) for pair in self.pairs for d in pair]

    def evidence(self, text: str) -> list[float]:
        """Mean normalised difference of bad and good size, compressed share and its square, text length."""
        parts = pieces(text)
        size = np.array([sum(len(c.compress(p)) for p in parts) for c in self.compressors], float)
        good, bad = size[0::2], size[1::2]
        length = max(1, sum(map(len, parts)))
        share = size.mean() / length
        return [float(((bad - good) / np.maximum(1, bad + good)).mean()), share, share * share, log(length)]


class QualityModel:
    def __init__(self, dictionaries: Dictionaries, calibration: Logistic):
        self.dictionaries, self.calibration = dictionaries, calibration

    def __call__(self, texts: list[str]) -> np.ndarray:
        return self.calibration(np.array([self.dictionaries.evidence(t) for t in texts]).reshape(-1, 4))


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the texts themselves where there are too few to train on."""
    samples = [p for t in texts for p in pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"no text\n"


def train_quality_model(bad: list[str], good: list[str]) -> QualityModel:
    """Dictionaries from one half of the labelled texts, calibration on the other."""
    if len(bad) < 2 * PAIRS or len(good) < 2 * PAIRS:
        raise ValueError(f"needs {2 * PAIRS} labelled texts of each class, has {len(bad)} bad and {len(good)} good")
    shares = zip(*([side[i:len(side) // 2:PAIRS] for i in range(PAIRS)] for side in (good, bad)))
    dictionaries = Dictionaries([(_dictionary(g), _dictionary(b)) for g, b in shares])
    rest = [(t, label) for side, label in ((bad, 0), (good, 1)) for t in side[len(side) // 2:]]
    evidence = np.array([dictionaries.evidence(t) for t, _ in rest])
    return QualityModel(dictionaries, fit_logistic(evidence, np.array([label for _, label in rest]), ridge=0.1))


def score_quality(documents: DataFrame, labels: DataFrame, *, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``documents`` with a score, ``score_col``, between 0 and 1, higher for better text.

    The model learns from a bounded sample of labelled texts (see ``labelled_texts``) and scores
    every whole text by itself; null and empty texts get the score of an empty text, repeated rows
    equal scores, and an empty table stays empty.  Otherwise raises ``ValueError`` where a class has too few
    labelled texts.
    """
    return learn_and_score(documents, labels, train_quality_model, label_col=label_col, id_col=id_col, text_col=text_col, score_col=score_col)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold("doc_id", 5) != 0)
    return score_quality(documents, labels).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )
