import random

from barlake.llm import line_dedup as ld


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, edits, letters="abcé "):
    for _ in range(edits):
        line = line or rng.choice(letters)
        at = rng.randrange(len(line))
        line = line[:at] + rng.choice(["", rng.choice(letters), line[at] + rng.choice(letters)]) + line[at + 1:]
    return line


def test_edit_distance():
    rng = random.Random(6)
    for _ in range(20_000):
        most = rng.randint(0, 4)
        a = "".join(rng.choice("ab") for _ in range(rng.randint(1, 12) if rng.random() < 0.7 else 90))
        b = edited(rng, a, rng.randint(0, 6), "ab")
        assert ld.edit_distance(a, b, most) == min(plain_distance(a, b), most + 1), (a, b, most)


def test_edit_distance_of_many_edits_and_of_words():
    rng = random.Random(8)
    for _ in range(60):
        a = [rng.choice(["some", "words", "of", "a", "line"]) for _ in range(rng.randint(60, 250))]
        b = edited(rng, "".join(x[0] for x in a), rng.randint(20, 60), "swoal")
        most = rng.randint(30, 50)
        expected = min(plain_distance("".join(x[0] for x in a), b), most + 1)
        assert ld.edit_distance("".join(x[0] for x in a), b, most) == expected
        assert ld.edit_distance([x[0] for x in a], list(b), most) == expected


def reworded(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([[], [f"new{rng.random()}"], [words[at], f"new{rng.random()}"]])
    return words


def test_reworded_lines_share_a_run_at_nearly_the_same_place():
    rng = random.Random(10)
    for _ in range(2000):
        a = [f"w{rng.randrange(rng.choice([3, 500]))}" for _ in range(rng.randint(17, 120))]
        b = reworded(rng, a, rng.randint(0, len(a) // ld.WORDS_PER_EDIT))
        most = min(len(a), len(b)) // ld.WORDS_PER_EDIT
        if not ld.few_words_differ(" ".join(a), " ".join(b)) or not most:
            continue
        runs = list(zip(*ld.word_runs([" ".join(a), " ".join(b)])))
        x, y = ([r[2:5] for r in runs if r[0] == line] for line in (0, 1))
        assert any(r == s and low - most <= t and l - most <= high for r, low, high in x for s, l, t in y)


def test_long_lines_with_one_to_three_other_words_go(spark):
    rng = random.Random(11)
    lines = [[f"w{rng.randrange(3000)}" for _ in range(100)] for _ in range(6)]
    rows = [(i, " ".join(words)) for i, words in enumerate(lines)]
    rows += [(10 * edits + i, " ".join(reworded(rng, words, edits))) for edits in (1, 2, 3) for i, words in enumerate(lines)]
    rows += [(100 + i, " ".join(words[:50] + [f"v{rng.randrange(3000)}" for _ in range(50)])) for i, words in enumerate(lines)]
    got = ld.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("text <> ''").collect()
    assert sorted(r.doc_id for r in got) == [*range(6), *range(100, 106)]


def test_near_lines_share_a_key_and_letters():
    rng = random.Random(7)
    for _ in range(5000):
        a = "".join(rng.choice("abcdefgh é") for _ in range(rng.randint(30, 70)))
        b = edited(rng, a, rng.randint(0, ld.EDITS))
        a, b = sorted((a, b), key=len)
        assert set(ld.own_keys(a)) & set(ld.probe_keys(b))
        odd = ld.letter_parities([a, b]).tolist()
        assert ((odd[0] ^ odd[1]) & (1 << 64) - 1).bit_count() <= 2 * ld.EDITS


def brute_force(rows):
    lines, short = {}, {}
    for doc, text in rows:
        for no, line in enumerate((text or "").split("\n")):
            line = " ".join(line.split()).lower()
            if len(line) >= ld.MIN_CHARS:
                lines[(doc is not None, doc or 0, no)] = line
            elif any(map(str.isalpha, line)):
                short.setdefault(line, []).append((doc is not None, doc or 0, no))
    order = sorted(lines)
    gone = {p for i, p in enumerate(order) if any(plain_distance(lines[p], lines[q]) <= ld.EDITS for q in order[:i])}
    gone |= {p for at in short.values() if len({p[:2] for p in at}) >= ld.SHORT_DOCUMENTS for p in sorted(at)[1:]}
    return {(d, t, tuple(sorted(p[2] for p in gone if p[:2] == (d is not None, d or 0)))) for d, t in rows}


def test_matches_brute_force(spark):
    rng = random.Random(9)
    base = ["".join(rng.choice("abcdefgh ij") for _ in range(rng.randint(28, 50))).strip() for _ in range(25)]
    rows = [(i, "\n".join(edited(rng, rng.choice(base), rng.choice([0, 0, 1, 2, 3, 5])) for _ in range(rng.randint(1, 5)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, rows[0][1]), (104, "tiny\ntiny"), (None, rows[1][1])]
    documents = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, gone string")
    got = ld.drop_repeated_lines(documents).collect()
    expected = brute_force(rows)
    text_of = dict(rows)
    assert {(r.doc_id, text_of[r.doc_id], tuple(r.gone or ())) for r in got} == expected
    for r in got:
        whole = text_of[r.doc_id]
        assert r.text == (whole if not r.gone else "\n".join(x for i, x in enumerate(whole.split("\n")) if i not in r.gone))


def test_repeated_rows_and_empty_table(spark):
    line = "all rights reserved by the people named above"
    documents = spark.createDataFrame([(1, line), (1, line), (2, f"{line}!\nshort"), (3, "x" * 100_000)], "doc_id long, text string")
    assert sorted(map(tuple, ld.drop_repeated_lines(documents).select("doc_id", "text").collect())) == [(1, line), (1, line), (2, "short"), (3, "x" * 100_000)]
    assert ld.drop_repeated_lines(documents.limit(0)).count() == 0


def test_documents_without_an_id_or_with_a_shared_one_lose_only_their_own_lines(spark):
    line = "all rights reserved by the people named above"
    own = ["the first text goes on with words of its own here", "quite another story is told on this second line", "a third one speaks of rivers, hills and old mills"]
    rows = [(None, f"{own[0]}\n{line}"), (None, f"{line}\n{own[1]}"), (7, f"{own[2]}\n{line}"), (7, f"{line}\nnothing in this last line was written before")]
    kept = [r.text for r in ld.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(x for text in kept for x in text.split("\n")) == sorted([line, *own, "nothing in this last line was written before"])


def test_short_lines_of_many_documents_go(spark):
    rows = [(i, f"All rights  reserved.\n}}\n\n12\n{'Yes' if i < ld.SHORT_DOCUMENTS - 1 else 'No ' + str(i)}") for i in range(ld.SHORT_DOCUMENTS)]
    got = {r.doc_id: r.gone for r in ld.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: None, **{i: [0] for i in range(1, ld.SHORT_DOCUMENTS)}}


def test_a_passage_common_to_many_lines_hides_no_near_line(spark):
    rng = random.Random(12)
    passage = [f"p{i}" for i in range(24)]
    own = [[f"w{rng.randrange(100_000)}" for _ in range(24)] for _ in range(150)]
    lines = [passage + words if i % 2 else words + passage for i, words in enumerate(own)]
    lines += [reworded(rng, lines[i], rng.choice([1, 2, 3, 5])) for i in range(0, 150, 3)]
    lines += [reworded(rng, passage * 2, rng.randint(0, 6)) for _ in range(60)]
    rows = [(i, " ".join(words)) for i, words in enumerate(lines)]
    expected = {i for i, line in rows if any(ld.few_words_differ(line, earlier) for _, earlier in rows[:i])}
    got = ld.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("text = ''").collect()
    assert {r.doc_id for r in got} == expected
    assert len(expected) > 50
