"""Features, the split, metrics and the fitted models."""

import datetime as dt
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import evaluation, features


def bars_frame(spark, closes, volumes=None, ticker="A"):
    volumes = volumes or [100] * len(closes)
    d0 = dt.date(2020, 1, 1)
    rows = [
        (d0 + dt.timedelta(days=i), float(c), float(c), float(c), float(c), float(c), int(v), ticker, "co")
        for i, (c, v) in enumerate(zip(closes, volumes))
    ]
    return spark.createDataFrame(rows, schemas.CLEAN_BARS)


def test_features_on_a_ramp(spark):
    out = features.engineer_features(bars_frame(spark, list(range(1, 26)))).orderBy("date").collect()
    assert len(out) == 6
    assert [r[schemas.LABEL_COLUMN] for r in out] == [1, 1, 1, 1, 1, 0]
    first = out[0]
    assert first["daily_return"] == pytest.approx(0.0526316, abs=1e-7)
    assert (first["ma_5"], first["ma_10"], first["ma_20"]) == (18.0, 15.5, 10.5)
    assert first["volatility_10"] == pytest.approx(0.0157490, abs=1e-7)
    assert [first[f"lag_{k}"] for k in range(1, 6)] == [19.0, 18.0, 17.0, 16.0, 15.0]


def test_volume_change_divides_like_ieee(spark):
    from barlake.functions.numeric import signed_ratio_change

    df = spark.createDataFrame([(1, 5, None), (2, 0, 5), (3, 0, 0), (4, 7, 0), (5, -3, 0)], "i int, v long, p long")
    got = [r[0] for r in df.orderBy("i").select(signed_ratio_change(F.col("v"), F.col("p"))).collect()]
    assert got[0] is None and got[1] == -1.0 and got[2] is None
    assert got[3] == math.inf and got[4] == -math.inf


def test_zero_over_zero_volume_rows_are_dropped_and_infinities_kept(spark):
    closes = list(range(1, 27))
    vols = [5] * 20 + [0, 0, 7, 7, 7, 7]
    out = features.engineer_features(bars_frame(spark, closes, vols)).orderBy("date").collect()
    changes = [r["volume_change"] for r in out]
    assert math.inf in changes and len(out) == 6


def test_later_bar_never_changes_earlier_features(spark):
    a = features.engineer_features(bars_frame(spark, list(range(1, 40)))).where("date < '2020-01-30'")
    b = features.engineer_features(bars_frame(spark, list(range(1, 39)) + [1000])).where("date < '2020-01-30'")
    cols = [c for c in schemas.FEATURE_COLUMNS]
    assert a.select(cols).collect() == b.select(cols).collect()


@pytest.mark.parametrize("n,train", [(1, 0), (2, 1), (5, 4), (6, 4), (2071, 1656)])
def test_chronological_split_sizes(spark, n, train):
    rows = spark.createDataFrame([("T", dt.date(2000, 1, 1) + dt.timedelta(days=i), 0) for i in range(n)], "ticker string, date date, label int")
    split = evaluation.chronological_split(rows)
    assert split.where("split = 'train'").count() == train
    last_train = split.where("split = 'train'").agg(F.max("date")).first()[0]
    first_test = split.where("split = 'test'").agg(F.min("date")).first()[0]
    assert last_train is None or last_train < first_test


def predictions_from_cells(spark, model, tn, fp, fn, tp):
    rows = [(model, 0, 0, 0.1)] * tn + [(model, 0, 1, 0.9)] * fp + [(model, 1, 0, 0.2)] * fn + [(model, 1, 1, 0.8)] * tp
    return spark.createDataFrame(rows, schemas.PREDICTIONS)


# Published confusion cells and the metrics they imply.
GOLDENS = [
    ("naive_baseline", 0, 597, 0, 648, 0.5205, 0.5205, 1.0, 0.6846),
    ("random_forest", 273, 324, 281, 367, 0.5141, 0.5311, 0.5664, 0.5482),
    ("decision_tree", 36, 561, 45, 603, 0.5133, 0.518, 0.9306, 0.6656),
    ("logistic_regression", 181, 416, 207, 441, 0.4996, 0.5146, 0.6806, 0.586),
]


def test_metric_goldens(spark):
    preds = None
    for g in GOLDENS:
        p = predictions_from_cells(spark, *g[:5])
        preds = p if preds is None else preds.unionByName(p)
    split = spark.createDataFrame([("train",)] * 4968 + [("test",)] * 1245, "split string")
    comp = {r["model"]: r for r in evaluation.model_comparison(preds, split).collect()}
    for name, *_, acc, prec, rec, f1 in GOLDENS:
        r = comp[name]
        assert (r["accuracy"], r["precision"], r["recall"], r["f1"]) == (acc, prec, rec, f1)
        assert (r["train_rows"], r["test_rows"]) == (4968, 1245)
    rep = {(r["model"], r["row_label"]): r for r in evaluation.classification_report(preds).collect()}
    macro, weighted = rep[("random_forest", "macro avg")], rep[("random_forest", "weighted avg")]
    assert (macro["precision"], macro["recall"], macro["f1_score"]) == (0.5119, 0.5118, 0.5113)
    assert (weighted["precision"], weighted["recall"], weighted["f1_score"]) == (0.5127, 0.5141, 0.5128)
    cm = {(r["model"], r["actual"]): (r["predicted_down"], r["predicted_up"]) for r in evaluation.confusion_matrix(preds).collect()}
    assert cm[("decision_tree", "actual_down")] == (36, 561) and cm[("decision_tree", "actual_up")] == (45, 603)


def test_auc_ties_count_half(spark):
    preds = spark.createDataFrame([("m", 1, 1, 0.9), ("m", 1, 1, 0.5), ("m", 0, 1, 0.5), ("m", 0, 0, 0.1)], schemas.PREDICTIONS)
    assert evaluation.roc_auc(preds).first()["auc"] == 0.875
    pts = evaluation.roc_curve(preds).orderBy("point").collect()
    assert [(r["fpr"], r["tpr"]) for r in pts] == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]


def test_auc_matches_pair_count(spark):
    rng = np.random.default_rng(7)
    labels = rng.integers(0, 2, 400)
    scores = np.round(rng.random(400), 2)
    preds = spark.createDataFrame([("m", int(y), int(s > 0.5), float(s)) for y, s in zip(labels, scores)], schemas.PREDICTIONS)
    pos, neg = scores[labels == 1], scores[labels == 0]
    pairs = ((pos[:, None] > neg[None, :]) + 0.5 * (pos[:, None] == neg[None, :])).mean()
    got = evaluation.roc_auc(preds, digits=12).first()["auc"]
    assert got == pytest.approx(pairs, abs=1e-12)


def test_majority_tie_predicts_down(spark):
    rows = spark.createDataFrame([("T", dt.date(2020, 1, i + 1), i % 2, "train") for i in range(4)] + [("T", dt.date(2020, 2, 1), 1, "test")],
                                 "ticker string, date date, label int, split string")
    assert evaluation.naive_baseline(rows).first()["prediction"] == 0


def planted_rows(spark, n=1500, seed=3):
    # Made-up design rows whose label is decided by daily_return's sign.
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        x = rng.normal(size=11)
        t = "A" if i % 2 else "B"
        rows.append((t, dt.date(2000, 1, 1) + dt.timedelta(days=i // 2), *[float(v) for v in x], int(x[0] > 0)))
    cols = ", ".join(f"{c} double" for c in schemas.FEATURE_COLUMNS)
    df = spark.createDataFrame(rows, f"ticker string, date date, {cols}, label int")
    return evaluation.chronological_split(df)
