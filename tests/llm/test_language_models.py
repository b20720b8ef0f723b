from collections import Counter
from math import log

import pytest

from barlake.llm import language_models as lm


def plain_losses(texts, size):
    """A recursive version of the smoothed model, one dictionary per order."""
    tokens = [bytes(lm.ORDER - 1) + t.encode() for t in texts]
    counts = Counter(d[i - lm.ORDER + 1:i + 1] for d in tokens for i in range(lm.ORDER - 1, len(d)))
    scale = size / sum(counts.values()) if size else 1

    def p(gram):
        if not gram:
            return 1 / 256
        seen = sum(n for g, n in counts.items() if g.endswith(gram)) * scale
        context = sum(n for g, n in counts.items() if g[:-1].endswith(gram[:-1])) * scale
        return (seen + lm.BACKOFF * p(gram[1:])) / (context + lm.BACKOFF)

    return lambda text: [-log(p((bytes(lm.ORDER - 1) + text.encode())[i:i + lm.ORDER])) for i in range(len(text.encode()))]


@pytest.mark.parametrize("limit", [10**6, 3])
def test_matches_a_plain_model(spark, monkeypatch, limit):
    monkeypatch.setattr(lm, "BROADCAST_GRAMS", limit)
    target = ["abab cab", "été", None]
    rows = [(1, "abba cab", 0), (2, "zz été zz", 0), (3, "", 0), (4, None, 0), (5, "abba cab", 0), (5, "abba cab", 0), (None, "x", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = lm.score_documents(documents, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    own = [t for t in target if t]
    losses = plain_losses(own, 0), plain_losses([r[1] for r in rows if r[1]], sum(len(t.encode()) for t in own))
    expected = sorted((str(d), *(round(sum(x) / len(x), 4) if (x := f(t or "")) else 0.0 for f in losses)) for d, t, _ in rows)
    found = sorted((str(r.doc), round(r.target_loss, 4), round(r.background_loss, 4)) for r in got)
    assert [r[0] for r in found] == [r[0] for r in expected]
    assert [r[1:] for r in found] == [pytest.approx(r[1:], abs=2e-4) for r in expected]


def test_target_like_texts_score_lower_and_empty_tables(spark):
    chat = spark.createDataFrame([("hello how are you today",), ("i am fine thanks how about you",)] * 20, "text string")
    documents = spark.createDataFrame([(0, "hello how are you"), *((i, f"quarterly revenue table {i * 7919}") for i in range(1, 50))], "doc_id long, text string")
    got = {r.doc: r.score for r in lm.score_documents(documents, chat).collect()}
    assert got[0] < 0 < min(s for d, s in got.items() if d)
    assert lm.score_documents(documents.limit(0), chat).count() == 0
    assert lm.score_documents(documents, chat.limit(0)).count() == 50
