import random

import numpy as np
import pytest

from barlake.llm import quality, toxicity
from barlake.llm.labelled import all_labelled, fold
from barlake.llm.logistic import fit_logistic, fit_logistic_rows

INSULTS = ["blockhead", "numbskulls", "nitwitted", "blockheaded", "nitwit"]


@pytest.fixture(scope="module")
def corpus():
    """Made-up prose; odd ids are junk in ``quality`` and every third text holds insults."""
    rng = random.Random(11)
    syllables = ["ta", "re", "mi", "lon", "ver", "ing", "so", "dar", "el", "qui"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(600):
        text = [word() for _ in range(rng.randint(5, 200))]
        if i % 3 == 0:
            for _ in range(2 + len(text) // 20):
                text.insert(rng.randrange(len(text)), rng.choice(INSULTS))
        junk = i % 2 == 1
        rows.append((i, (" | " if junk else " ").join(f"{w}%%%" if junk else w for w in text), "score of another kind", int(not junk), int(i % 3 == 0)))
    return rows


def scored(spark, corpus, score, held):
    extra = [(1000, None, "x"), (1001, "", "x"), (1002, "ta " * 200_000, "x"), (None, "re mi", "x"), (None, "re mi", "x")]
    documents = spark.createDataFrame([r[:3] for r in corpus] + extra, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(r[0], r[3], r[4]) for r in corpus] + [(None, 1, 0), (7, None, None)], "doc_id long, quality int, toxic int")
    got = score(documents, labels.where(fold("doc_id", 4) != 0)).withColumn("held_out", fold("doc_id", 4) == 0).collect()
    assert len(got) == len(corpus) + len(extra)
    assert all(0 <= r.score <= 1 for r in got)
    by = {r.doc_id: r for r in got}
    assert by[1000].score == by[1001].score
    truth = {r[0]: r[held] for r in corpus}
    return [(r.score, truth[r.doc_id]) for r in got if r.held_out and r.doc_id in truth]


def test_quality_on_held_out_texts(spark, corpus):
    pairs = scored(spark, corpus, quality.score_quality, 3)
    assert np.mean([(s >= quality.KEEP_SCORE) == y for s, y in pairs]) > 0.95


def test_toxicity_on_held_out_texts(spark, corpus):
    pairs = scored(spark, corpus, toxicity.score_toxicity, 4)
    assert np.mean([(s >= toxicity.TOXIC_SCORE) == y for s, y in pairs]) > 0.95


def test_letter_model_is_a_distribution():
    from collections import Counter

    counts = Counter({"aba": 3, "ab": 1, "b": 2})
    shared = Counter("aba ab b " * 4)
    model = toxicity.KneserNey(counts, shared)
    for context in ("", " ", " a", "ab", "zz", " aba"):
        total = sum(model.probability(context + letter) for letter in "ab ")
        assert 0.9 < total <= 1.0001


def test_toxicity_learns_from_every_labelled_text(spark):
    # Made-up texts: one long text and one of 7,001 ordinary texts hold a letter that stands nowhere else.
    rows = [(i, "re mi ta" if i else "re mi \u00fe", 0) for i in range(7_001)] + [(10_000 + i, "blockhead", 1) for i in range(9)]
    rows.append((20_000, "blockhead " * 3_000 + "\u00f0", 1))
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(all_labelled(documents, labels, "toxic", toxicity.FOLDS))
    letters = sum(len(f"{w} ") * n for w, n in (("re", 7_001), ("mi", 7_001), ("ta", 7_000), ("\u00fe", 1), ("blockhead", 3_009), ("\u00f0", 1)))
    assert model.toxic.shared["\u00fe"] == model.toxic.shared["\u00f0"] == 1 / (letters + 1)


def test_logistic_fit_over_a_table_equals_that_over_an_array(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.normal(3, 2, 500), rng.exponential(size=500), np.full(500, 7.0)])
    y = (x[:, 0] - x[:, 1] + rng.normal(size=500) > 2).astype(float)
    rows = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, c double, y double")
    assert fit_logistic_rows(rows, "y", ["a", "b", "c"], 0.1)(x) == pytest.approx(fit_logistic(x, y, ridge=0.1)(x), abs=1e-6)


def test_too_few_labels(spark, corpus):
    documents = spark.createDataFrame([r[:2] for r in corpus], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for score in (quality.score_quality, toxicity.score_toxicity):
        with pytest.raises(ValueError, match="labelled texts of each class"):
            score(documents, none)
