import random

from barlake.llm import near_duplicates as nd


def brute_force(rows):
    sets = [frozenset(nd.shingles(t or "").tolist()) for _, t in rows]
    near = lambda a, b: a == b or len(a & b) >= nd.SIMILARITY * len(a | b) > 0
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j in range(i):
                if near(a, sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    out = []
    for i, (doc, _) in enumerate(rows):
        members = [rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None]
        links = len({s for s in sets if s != sets[i] and near(s, sets[i])})
        out.append((str(doc), min(members), links))
    return sorted(out)


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 7)
    rng = random.Random(12)
    text = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]
    rows = []
    for size, copies in ((60, 40), (150, 5), (12, 6), (3, 2)):
        base = text(size)
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                copy[rng.randrange(size)] = "changed%d" % rng.randrange(4)
            rows.append((len(rows) + 1, " ".join(copy)))
    rows += [(len(rows) + 1 + i, " ".join(text(40))) for i in range(30)]
    rows += [(900, rows[0][1].upper() + "!"), (901, None), (902, ""), (903, "?"), (904, "one"), (None, rows[1][1]), (905, " ".join(text(30_000))), (1, rows[0][1])]
    documents = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, class long")
    got = sorted((str(r.doc), r.class_id, r.n_links) for r in nd.near_duplicates(documents).collect())
    assert got == brute_force(rows)


def test_chain_of_links_and_empty_table(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101)], "class long, linked long")
    labels = {r["class"]: r.component for r in nd.connected(edges).collect()}
    assert labels == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100}
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_prefixes_are_shortened_to_the_recall():
    assert nd.prefix_length(recall=0.5) > nd.prefix_length(recall=0.9999) >= 1
    n = nd.prefix_length()
    assert 1 - (1 - nd.SIMILARITY**n) ** nd.TREES >= nd.RECALL
