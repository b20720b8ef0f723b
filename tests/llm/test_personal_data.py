"""All addresses and numbers in these tests are made up."""

import random
import re
import time

import numpy as np

from barlake.llm import personal_data as pd_


def plain(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    number = lambda m: re.sub("[^0-9]", "", m[0])
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(number(m)) <= 19 and pd_.luhn(number(m))]
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(number(m)) <= 15]
    return found


def test_base_spans_match_the_plain_patterns():
    rng = random.Random(3)
    parts = ["a.b", "@", "@x-1.org", ".", "..", "é", " ", "-", "+", "1", "25", "255", "1.2.3.4", "300.1.1.1", "4111111111111111", "4111 1111-1111 1111", "+1 (555) 010-9999", ")", "00", "²"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(9))
        assert [tuple(s) for s in pd_.base_spans(text)] == plain(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "@" * 300_000, "1 " * 150_000, "a.b" * 100_000 + "@"):
        assert not pd_.loose_candidates(text, pd_.base_spans(text))


def test_votes_find_the_unreliable_labeler():
    rng = np.random.default_rng(4)
    truth = rng.random(4000) < 0.4
    right = np.array([0.95, 0.9, 0.85, 0.5])
    votes = np.where(rng.random((4000, 4)) < right, 1, -1) * np.where(truth, 1, -1)[:, None]
    guess = pd_.estimate_votes(votes, np.ones(4000)) > 0.5
    assert (guess == truth).mean() > 0.93


def test_spans_of_a_corpus_with_odd_rows(spark):
    rows = [(i, f"Please call {200 + i}-555-{2000 + i} today", 0) for i in range(40)] + [(100 + i, f"order 123 456 {7000 + i} part", 0) for i in range(40)]
    rows += [(500, "mail jo [at] example [dot] com or a@b.co", 0), (501, None, 0), (502, "", 0), (503, "x " * 200_000, 0), (None, "1.2.3.4", 0), (None, "1.2.3.4", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = pd_.find_personal_data(documents).collect()
    by = {r.doc: r for r in got}
    assert len(got) == len(rows) and sum(r.doc is None for r in got) == 2
    assert all(len(by[i].spans) == 1 and not by[i].base for i in range(40))
    assert not any(by[100 + i].spans for i in range(40))
    assert [(s.kind, s.start) for s in by[500].spans] == [("email", 5), ("email", 34)]
    assert not by[501].spans and not by[502].spans and not by[503].spans
    assert [tuple(s) for s in by[None].base] == [("ip", 0, 7)]
    assert pd_.find_personal_data(documents.limit(0)).count() == 0


def test_long_numbers_and_long_lists_of_addresses():
    assert [s for s in pd_.base_spans("0" * 5000 + ".1.1.1 " + "9" * 5000 + ".1.1.1") if s.kind == "ip"] == [("ip", 0, 5006)]
    text = "mail a@b.org or b [at] c.org\n" * 20_000  # made up for the test
    base = pd_.base_spans(text)
    started = time.process_time()
    pd_.loose_candidates(text, base)
    assert len(base) == 20_000 and time.process_time() - started < 10
