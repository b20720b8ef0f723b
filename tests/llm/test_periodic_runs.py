import hashlib
import random

from barlake.llm import periodic_runs


def plain_runs(words):
    """Every maximal stretch of every period, kept if no smaller period fits it."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            stretch = words[start:start + length]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def made_up_text(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        phrase = [rng.choice("abcd") for _ in range(rng.randint(1, 6))]
        words += (phrase * 9)[:rng.randint(1, 30)] if rng.random() < 0.5 else phrase
    return words


def test_runs_match_the_plain_search():
    rng = random.Random(5)
    n = 0
    for _ in range(800):
        texts = [made_up_text(rng) for _ in range(rng.randint(1, 4))]
        for words, (_, runs) in zip(texts, periodic_runs.find_runs([" ".join(w) for w in texts])):
            assert sorted((r.start, r.length, r.period) for r in runs) == plain_runs(words)
            n += len(runs)
    assert n > 500


def test_appended_words_recolour_the_path_to_the_root():
    link, longest, prefixes = periodic_runs.suffix_links([0, 1, 0, 1])
    paths = periodic_runs.PathColours(link)
    seen = [[(longest[node], end - before) for node, before in paths.recolour(state, end)] for end, state in enumerate(prefixes)]
    # After "abab", the longest suffix that occurred before is "ab", two words earlier.
    assert seen[0] == [] and (2, 2) in seen[3]


def test_long_texts_take_linear_time():
    for words in (["a"] * 60_000, ["w%d" % (i % 15_000) for i in range(60_000)]):
        (_, runs), = periodic_runs.find_runs([" ".join(words)])
        assert [(r.start, r.length) for r in runs] == [(0, 60_000)]


def test_odd_rows(spark):
    noisy = "x y a b\ta b\na b a b end"
    rows = [(1, None, 1), (2, "", 1), (3, noisy, 1), (3, noisy, 1), (None, "one two three", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted((r.doc_id or 0, r.n_runs, r.start, r.length, r.period, r.exponent_milli, r.runs_sha256, r.collapsed_sha256) for r in periodic_runs.run_digests(documents).collect())
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    nothing = (0, None, None, None, None, sha(""))
    found = (3, 1, 1, 8, 2, 4000, sha("1,8,2\n"), sha("x y a b end"))
    assert got == [(0, *nothing, sha("one two three")), (1, *nothing, sha("")), (2, *nothing, sha("")), found, found]
    assert periodic_runs.run_digests(documents.limit(0)).count() == 0
