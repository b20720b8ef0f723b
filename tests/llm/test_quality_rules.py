import random
import re
from collections import Counter

from barlake.llm import quality_rules
from barlake.llm.quality_rules import Rule


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_match_plain_python(spark):
    rng = random.Random(3)
    parts = ["a", "b", "é", "\U0001f600", "x|y", "<&>", " ", " ", " ", "\n", "\t", "\r\n", "\x0b", "\x0c", "\x1c", " ", " ", "\u0085", "a b c ", "the"]
    texts = ["".join(rng.choices(parts, k=rng.choice((0, 1, 4, 60, 300)))) for _ in range(300)]
    ruled = quality_rules.apply_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in ruled.collect():
        counts = plain_counts(texts[r.doc])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert bool(r.base_fails) == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])


def test_own_table_of_thresholds(spark):
    documents = spark.createDataFrame([(1, "the cat sat"), (2, "cat $$$ %%%"), (3, "cats sat there")], "doc_id long, text string")
    rules = (Rule("stop_word_share", low=0.3), Rule("symbol_share", high=1))
    got = {r.doc: (r.fails, r.kept) for r in quality_rules.apply_rules(documents, rules, base_rules=()).collect()}
    assert got == {1: ([], True), 2: (["stop_word_share", "symbol_share"], False), 3: (["stop_word_share"], False)}


def test_no_user_functions_and_no_shuffle(spark):
    plan = quality_rules.apply_rules(spark.createDataFrame([(1, "a")], "doc_id long, text string"))._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_default_rules_and_odd_rows(spark):
    prose = " ".join(f"The river {w} runs to the sea, and nobody of us is there." for w in "abcdefgh")
    shouted = " ".join(w + "!!" for w in prose.upper().split())
    rows = [(1, None, 0), (2, "", 0), (3, prose, 0), (3, prose, 0), (4, shouted, 0), (None, "word " * 200_000, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    rules = tuple(r for r in quality_rules.BASE_RULES if r.measure == "n_words")
    got = sorted((r.doc or 0, r.n_words, r.kept) for r in quality_rules.apply_rules(documents, base_rules=rules).collect())
    assert got == [(0, 200_000, False), (1, 0, False), (2, 0, False), (3, 104, True), (3, 104, True), (4, 104, False)]
    assert quality_rules.apply_rules(documents.limit(0)).count() == 0
