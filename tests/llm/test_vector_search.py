import numpy as np

from barlake.llm import vector_search as vs


def brute_force(queries, candidates, k):
    out = []
    for q, x in queries:
        scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in candidates if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_matches_brute_force_with_ties(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=4).round(1)], 0) for i in range(900)]
    rows += [(1000 + i, rows[i][1], 0) for i in range(50)]
    odd = [(2000, None, 0), (2001, [1.0, None, 1.0, 1.0], 0), (2100, [float("nan"), 1.0, 1.0, 1.0], 0), (2200, [float("inf"), 0.0, 0.0, 0.0], 0), (None, [9.0] * 4, 0)]
    rows += [(3000, [0.0] * 4, 0), (3100, [2.0, 2.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int").repartition(3)
    whole = vs.whole_vectors(table, "vec_id", "embedding", 1024)
    plain = [(i, [int(np.floor(1024 * x)) for x in v]) for i, v, _ in rows]
    queries = [p for p in plain if p[0] % 100 == 0]
    expected = brute_force(queries, plain, 10)
    run = lambda: sorted(map(tuple, vs.top_k(whole.where("id % 100 = 0"), whole).collect()))
    assert run() == expected
    monkeypatch.setattr(vs, "PASS_QUERIES", 5)
    assert run() == expected


def test_few_and_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (100, [3.0])], "vec_id long, embedding array<float>")
    whole = vs.whole_vectors(table, "vec_id", "embedding", 2)
    assert sorted(map(tuple, vs.top_k(whole.where("id % 100 = 0"), whole).collect())) == [(0, 1, 100, 12), (0, 2, 1, 8), (100, 1, 1, 24), (100, 2, 0, 12)]
    assert vs.top_k(whole.limit(0), whole).count() == 0
    assert vs.top_k(whole, whole.limit(0)).count() == 0


def test_search_stops_early():
    rng = np.random.default_rng(3)
    vectors = (1024 * rng.normal(size=(20_000, 2))).astype(np.int64)
    block = vs.Block(np.arange(20_000), vectors)
    ids, scores = block.top(-1, np.array([500, -700]), 10)
    assert scores.tolist() == sorted((vectors @ [500, -700]).tolist())[::-1][:10]
