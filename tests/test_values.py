"""Values of small result tables, worked out in plain Python or pandas."""

import datetime as dt
import math

import numpy as np
import pytest

from barlake import schemas
from barlake.operators import evaluation, stats
from barlake.sources import sinks


@pytest.fixture(scope="module")
def featured(spark):
    rng = np.random.default_rng(3)
    rows = []
    for ticker, n in (("B", 7), ("A", 4), ("é", 2)):
        for i in range(n):
            values = [float(v) for v in rng.normal(size=11)]
            if (ticker, i) == ("B", 3):
                values[1] = math.inf
            rows.append((dt.date(2020, 1, 1 + i), 1.0, 1.0, 1.0, 1.0, 1.0, 1, ticker, ticker, *values, i % 2))
    return spark.createDataFrame(rows, schemas.FEATURED_BARS)


def test_dataset_highlights(spark):
    bars = [("AAA", 1, 10.0, 5), ("AAA", 3, 20.0, 5), ("BBB", 2, 12.0, 900)]
    clean = spark.createDataFrame([(dt.date(2020, 1, d), c, c, c, c, c, v, t, t) for t, d, c, v in bars], schemas.CLEAN_BARS)
    row = stats.dataset_highlights(clean, stats.eda_summary_by_stock(clean)).first()
    assert (row["total_rows"], row["first_date"], row["last_date"], row["stock_count"]) == (3, dt.date(2020, 1, 1), dt.date(2020, 1, 3), 2)
    assert (row["top_close_ticker"], row["top_close"], row["top_volume_ticker"], row["top_volume"]) == ("AAA", 15.0, "BBB", 900.0)


def test_each_ticker_has_its_own_indicator(featured):
    got = {(r["ticker"], r["ticker_index"], r["n_tickers"]) for r in evaluation.ticker_one_hot(featured).collect()}
    assert got == {("A", 0, 3), ("B", 1, 3), ("é", 2, 3)}


def test_design_rows_hold_the_finite_features_in_order(featured):
    split = evaluation.chronological_split(evaluation.model_rows(featured))
    got = {(r["ticker"], r["date"]): r for r in evaluation.feature_matrix(split).collect()}
    rows = [r for r in featured.collect() if all(map(math.isfinite, (r[c] for c in schemas.FEATURE_COLUMNS)))]
    assert len(got) == len(rows) == 12
    for r in rows:
        row = got[r["ticker"], r["date"]]
        assert row["features"] == [r[c] for c in schemas.FEATURE_COLUMNS]
        assert (row["ticker_index"], row["label"]) == ("ABé".index(r["ticker"]), r["target_next_day_up"])


def test_comparison_has_one_long_row_per_metric(spark):
    wide = spark.createDataFrame([("b", 9, 3, 0.5, 0.25, 1.0, 0.4), ("a", 9, 3, 0.1, 0.2, 0.3, 0.4)],
                                 "model string, train_rows long, test_rows long, accuracy double, precision double, recall double, f1 double")
    got = [tuple(r) for r in evaluation.model_metrics_long(wide).collect()]
    assert got == [("a", "accuracy", 0.1), ("a", "f1", 0.4), ("a", "precision", 0.2), ("a", "recall", 0.3),
                   ("b", "accuracy", 0.5), ("b", "f1", 0.4), ("b", "precision", 0.25), ("b", "recall", 1.0)]


def test_a_report_is_one_csv_file_that_reads_back(spark, tmp_path):
    rows = [(1, 'A "B", Inc.', None, [1, 2]), (2, "", 0.1, [])]
    report = spark.createDataFrame(rows, "id long, name string, x double, parts array<int>").repartition(2)
    back = sinks.write_report(report, str(tmp_path / "report"))
    assert sorted((r["id"], r["name"] or "", r["x"], r["parts"]) for r in back.collect()) == [(1, 'A "B", Inc.', None, "[1,2]"), (2, "", 0.1, "[]")]
    assert len(list((tmp_path / "report").glob("*.csv"))) == 1
