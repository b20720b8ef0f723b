import random
import re

import pytest
from pyspark.sql import functions as F

from barlake.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, window=10):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        own = words(item_text)
        size = min(window, len(own))
        if not own:
            continue
        for s in range(len(own) - size + 1):
            for at in range(len(doc) - size + 1):
                if doc[at:at + size] == own[s:s + size]:
                    hit.update(range(at, at + size))
                    found.add("" if item is None else str(item))
    return len(doc), len(hit), sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over few words, so that windows overlap, repeat and end at text edges."""
    rng = random.Random(5)
    vocabulary = ["the", "of", "Élan", "x1", "blue", "fox", "ünder", "A"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 3, 9, 10, 11, 25]) if i > 3 else 30)) for i in range(4, 12)]
    items = [x for x in items if len(words(x[1])) > 4] + [(1, "zebra"), (2, "Blue, zebra!"), (3, None), (None, "quagga only here"), (5, "...")]
    items += [(900, items[0][1])]
    docs = [(i, text(40) + " " + rng.choice(items)[1] if i % 2 and (x := items[i % 4][1]) else text(60)) for i in range(30) if items[i % len(items)][1]]
    docs += [(100, None), (101, ""), (102, "?!"), (103, "ZEBRA blue zebra"), (104, items[0][1]), (104, items[0][1]), (104, "other text"), (None, "quagga only here"),
             (105, " ".join([items[0][1]] * 300))]
    return [d for d in docs if d[0] != 3], items


def test_matches_brute_force(spark, rows):
    docs, items = rows
    documents = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id long, text string, item_id string, w int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((str(r.doc), r.n_words, r.n_hit, list(r["items"])) for r in decontamination.contamination(documents, benchmark).collect())
    assert got == sorted((str(d), *brute_force(t, items)) for d, t in docs)
    assert any(x[2] for x in got)


def test_sliced_windows_give_the_same(spark, rows, monkeypatch):
    documents = spark.createDataFrame(rows[0], "doc_id long, text string")
    benchmark = spark.createDataFrame(rows[1], "item_id long, text string")
    run = lambda: sorted(map(str, decontamination.contamination(documents, benchmark).collect()))
    whole = run()
    monkeypatch.setattr(decontamination, "SLICE_BYTES", 20_000)
    assert run() == whole


def test_empty_tables(spark, rows):
    documents = spark.createDataFrame(rows[0], "doc_id long, text string")
    benchmark = spark.createDataFrame(rows[1], "item_id long, text string")
    assert decontamination.contamination(documents.limit(0), benchmark).count() == 0
    clean = decontamination.contamination(documents, benchmark.limit(0))
    assert clean.count() == len(rows[0]) and clean.where(F.col("n_hit") > 0).count() == 0
