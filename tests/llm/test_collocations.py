import random
import re
from collections import Counter

from barlake.llm import collocations


def plain_collocations(rows, min_count, top):
    """Every phrase counted in a dictionary."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, min(4, len(words) - i) + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + k])] += 1
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        ranked = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(p, q) for q, b in candidates.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def made_up_texts():
    rng = random.Random(8)
    parts = ["the", "The", "red", "fox", "é", "É", "ran", " ", "a\x00b", "over the hill", "terms and conditions apply to all orders", ". ", ", ", "\n", "\t", "?"]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choices(parts, k=rng.choice((0, 1, 5, 40))))) for _ in range(400)]
    return rows + [("und", "red fox red fox"), ("en", None), ("de", "")] + [("en", "the fox")] * 5


def test_matches_plain_counting(spark):
    rows = made_up_texts()
    documents = spark.createDataFrame(rows, "lang string, text string").withColumnRenamed("lang", "language").selectExpr("language", "text", "1 as n", "'x' as phrase")
    for min_count, top in ((8, 50), (3, 2000)):
        got = collocations.collocations(documents, lang_col="language", min_count=min_count, top=top).drop("passage").collect()
        assert sorted(map(tuple, got)) == plain_collocations(rows, min_count, top)
    assert collocations.collocations(documents.limit(0), lang_col="language").count() == 0


def test_passages_are_the_text_around_every_occurrence(spark):
    notice = "all rights reserved by the owner of this work and its heirs"
    texts = [f"{word} {notice} {word}" for word in ("one", "two", "three") * 5] + ["round and round and round and round it goes"] * 9
    documents = spark.createDataFrame([("en", t) for t in texts], "lang string, text string")
    got = {r.phrase: r.passage for r in collocations.collocations(documents, min_count=6).collect()}
    assert got["rights reserved by the"] == got["of this work and"] == notice
    assert got["and round it goes"] == "round and round it goes"


def test_a_full_bitmap_changes_nothing(spark, monkeypatch):
    rows = made_up_texts()
    monkeypatch.setattr(collocations, "BITMAP_BITS", 6)
    got = collocations.collocations(spark.createDataFrame(rows, "lang string, text string"), min_count=8).drop("passage").collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, 8, 2000)
