"""Model rows, the chronological split, ticker encoding and prediction metrics.

Metric functions take any table of ``(model, label, prediction[, score])`` rows, so they can
score trained models, a baseline or any rule alike.  Every metric is an aggregate over four
confusion cells per model.  The ROC curve needs running sums over scores in descending
order; instead of one window over all of a model's scores (one task per model), scores are
grouped into ordered buckets, the running sum runs inside each bucket and a small table of
bucket totals supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.numeric import is_finite, round_half_even
from barlake.operators.features import FEATURED_BARS_SQL
from barlake.operators.numbering import number_tickers

TRAIN_SHARE = 0.8
# Fine score buckets: scores crowd around 0.5, and each bucket is sorted in one task.
ROC_BUCKETS = 1_000_000
METRICS = ["accuracy", "precision", "recall", "f1"]


def model_rows(featured: DataFrame) -> DataFrame:
    """Featured rows whose eleven features are all finite; ``label`` = next-day direction."""
    cond = F.lit(True)
    for c in schemas.FEATURE_COLUMNS:
        cond = cond & is_finite(F.col(c))
    return featured.where(cond).withColumn("label", F.col(schemas.LABEL_COLUMN).cast("int"))


def chronological_split(rows: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Per ticker, the first ``min(max(1, floor(share * n)), n - 1)`` rows train, the rest test.

    Adds ``row_in_ticker`` (1-based) and ``split``; a one-row ticker is all test.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    n = F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    t = F.least(F.greatest(F.lit(1), F.floor(n * train_share)), n - 1)
    return rows.withColumn("row_in_ticker", F.row_number().over(w).cast("int")).withColumn(
        "split", F.when(F.col("row_in_ticker") <= t, F.lit("train")).otherwise(F.lit("test"))
    )


def ticker_index(rows: DataFrame) -> DataFrame:
    """Tickers numbered 0..K-1 in ascending code-point order, with ``n_tickers`` = K.

    """
    tickers = rows.select("ticker").distinct()
    total = tickers.agg(F.count(F.lit(1)).cast("int").alias("n_tickers"))
    return (
        number_tickers(tickers)
        .crossJoin(F.broadcast(total))
        .select("ticker", F.col("offset").cast("int").alias("ticker_index"), "n_tickers")
    )


def ticker_one_hot(rows: DataFrame) -> DataFrame:
    """Each row's ticker as the position of its single 1 among K indicators."""
    idx = ticker_index(rows)
    return rows.join(idx, "ticker", "inner").select("ticker", "date", "ticker_index", "n_tickers")


def feature_matrix(split_rows: DataFrame) -> DataFrame:
    """Design rows: the eleven features as a list, ticker position, label and split."""
    idx = ticker_index(split_rows).select("ticker", "ticker_index")
    return split_rows.join(idx, "ticker", "inner").select(
        "ticker",
        "date",
        F.array(*[F.col(c).cast("double") for c in schemas.FEATURE_COLUMNS]).alias("features"),
        "ticker_index",
        "label",
        "split",
    )


def majority_label(split_rows: DataFrame) -> DataFrame:
    """One row ``m``: the more frequent training label, 0 on a tie."""
    return split_rows.where(F.col("split") == "train").agg(
        F.when(F.count_if(F.col("label") == 1) > F.count_if(F.col("label") == 0), F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("m")
    )


def naive_baseline(split_rows: DataFrame) -> DataFrame:
    """Every test row predicted as the training majority label."""
    test = split_rows.where(F.col("split") == "test")
    return test.crossJoin(F.broadcast(majority_label(split_rows))).select(
        "ticker", "date", "label", F.col("m").alias("prediction")
    )


def confusion_cells(predictions: DataFrame) -> DataFrame:
    """Per model: ``tp, fp, tn, fn`` for label 1 and ``n``."""
    y, p = F.col("label"), F.col("prediction")
    return predictions.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def binary_metrics(predictions: DataFrame) -> DataFrame:
    """Per model: accuracy, and precision, recall and F1 of label 1; 0 on a zero divisor."""
    tp, fp, tn, fn, n = (F.col(c) for c in ("tp", "fp", "tn", "fn", "n"))
    return (
        confusion_cells(predictions)
        .select(
            "model",
            "n",
            _ratio(tp + tn, n).alias("accuracy"),
            _ratio(tp, tp + fp).alias("precision"),
            _ratio(tp, tp + fn).alias("recall"),
            _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        )
        .orderBy("model")
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Two rows per model: actual down / up by predicted down / up."""
    cells = confusion_cells(predictions)
    rows = F.array(
        F.struct(
            F.lit("actual_down").alias("actual"),
            F.col("tn").alias("predicted_down"),
            F.col("fp").alias("predicted_up"),
        ),
        F.struct(
            F.lit("actual_up").alias("actual"),
            F.col("fn").alias("predicted_down"),
            F.col("tp").alias("predicted_up"),
        ),
    )
    return cells.select("model", F.inline(rows)).orderBy("model", "actual")


def classification_report(predictions: DataFrame, digits: int = 4) -> DataFrame:
    """Per model: down/up precision, recall, F1 and support; accuracy; macro/weighted means."""
    c = confusion_cells(predictions)
    tp, fp, tn, fn, n = (F.col(x) for x in ("tp", "fp", "tn", "fn", "n"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _ratio(2 * tp, 2 * tp + fp + fn), _ratio(2 * tn, 2 * tn + fn + fp)
    s1, s0 = (tp + fn).cast("double"), (tn + fp).cast("double")
    acc = _ratio(tp + tn, n)
    nd = n.cast("double")

    def row(label, prec, rec, f1, support):
        return F.struct(
            F.lit(label).alias("row_label"),
            round_half_even(prec, digits).alias("precision"),
            round_half_even(rec, digits).alias("recall"),
            round_half_even(f1, digits).alias("f1_score"),
            round_half_even(support.cast("double"), digits).alias("support"),
        )

    rows = F.array(
        row("down", p0, r0, f1_0, s0),
        row("up", p1, r1, f1_1, s1),
        row("accuracy", acc, acc, acc, acc),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, nd),
        row(
            "weighted avg",
            _ratio(p0 * s0 + p1 * s1, nd),
            _ratio(r0 * s0 + r1 * s1, nd),
            _ratio(f1_0 * s0 + f1_1 * s1, nd),
            nd,
        ),
    )
    return c.select("model", F.inline(rows))


def _score_bucket(score, buckets: int):
    # Monotone in the score; scores are probabilities, anything outside [0, 1] is clamped.
    return F.least(F.greatest(F.floor(score * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")


def score_cumulants(predictions: DataFrame, buckets: int = ROC_BUCKETS) -> DataFrame:
    """Per model and distinct score, descending: positives and negatives at or above it.

    Columns: model, score, pos, neg, cum_pos, cum_neg, point (1-based rank of the score),
    P and N (the model's totals).
    """
    y = F.col("label")
    per_score = predictions.groupBy("model", "score").agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    ).withColumn("bucket", _score_bucket(F.col("score"), buckets))
    totals = per_score.groupBy("model", "bucket").agg(
        F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"), F.count(F.lit(1)).alias("b_n")
    )
    above = Window.partitionBy("model").orderBy(F.col("bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    everything = Window.partitionBy("model")
    offsets = totals.select(
        "model",
        "bucket",
        F.coalesce(F.sum("b_pos").over(above), F.lit(0)).alias("o_pos"),
        F.coalesce(F.sum("b_neg").over(above), F.lit(0)).alias("o_neg"),
        F.coalesce(F.sum("b_n").over(above), F.lit(0)).alias("o_n"),
        F.sum("b_pos").over(everything).alias("P"),
        F.sum("b_neg").over(everything).alias("N"),
    )
    inside = Window.partitionBy("model", "bucket").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_score.join(offsets, ["model", "bucket"], "inner").select(
        "model",
        "score",
        "pos",
        "neg",
        (F.col("o_pos") + F.sum("pos").over(inside)).alias("cum_pos"),
        (F.col("o_neg") + F.sum("neg").over(inside)).alias("cum_neg"),
        (F.col("o_n") + F.count(F.lit(1)).over(inside)).cast("long").alias("point"),
        "P",
        "N",
    )


def roc_curve(predictions: DataFrame) -> DataFrame:
    """ROC points per model: (0, 0) at point 0, then one point per distinct score, descending."""
    cum = score_cumulants(predictions).where((F.col("P") > 0) & (F.col("N") > 0))
    start = cum.select("model").distinct().select(
        "model",
        F.lit(0).cast("long").alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    points = cum.select(
        "model",
        "point",
        F.col("score").cast("double").alias("threshold"),
        (F.col("cum_neg") / F.col("N")).alias("fpr"),
        (F.col("cum_pos") / F.col("P")).alias("tpr"),
    )
    return start.unionByName(points).orderBy("model", "point")


def roc_auc(predictions: DataFrame, digits: int = 4) -> DataFrame:
    """Trapezoid area under each model's ROC curve (ties count one half)."""
    cum = score_cumulants(predictions).where((F.col("P") > 0) & (F.col("N") > 0))
    area = F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2))
    return (
        cum.groupBy("model")
        .agg((area / (F.first("P") * F.first("N"))).alias("auc"))
        .select("model", round_half_even(F.col("auc"), digits).alias("auc"))
        .orderBy("model")
    )


def model_comparison(predictions: DataFrame, split_rows: DataFrame, digits: int = 4) -> DataFrame:
    """Per model: train and test row counts and the four metrics, by descending accuracy."""
    sizes = split_rows.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )
    m = binary_metrics(predictions)
    return (
        m.crossJoin(F.broadcast(sizes))
        .select(
            "model",
            "train_rows",
            "test_rows",
            *[round_half_even(F.col(c), digits).alias(c) for c in METRICS],
        )
        .orderBy(F.col("accuracy").desc(), "model")
    )


def model_metrics_long(comparison: DataFrame) -> DataFrame:
    """Model comparison unpivoted to ``(model, metric, score)``."""
    return comparison.unpivot("model", METRICS, "metric", "score").orderBy("model", "metric")


# Result SQL (DuckDB dialect) over the landing tables registered as views.
def over_model_rows(body: str) -> str:
    finite = " AND ".join(f"isfinite({c})" for c in schemas.FEATURE_COLUMNS)
    return (
        "WITH featured AS (" + FEATURED_BARS_SQL + "), model_rows AS (SELECT *, target_next_day_up AS label "
        f"FROM featured WHERE {finite}), split AS (SELECT *, CASE WHEN rn <= least(greatest(1, floor(0.8 * n)), n - 1) "
        "THEN 'train' ELSE 'test' END AS split FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn, "
        "count(*) OVER (PARTITION BY ticker) AS n FROM model_rows)) " + body
    )


CHRONOLOGICAL_SPLIT_SQL = over_model_rows("SELECT ticker, date, split, rn::INTEGER AS row_in_ticker FROM split")

NAIVE_BASELINE_SQL = over_model_rows(
    """SELECT ticker, date, label, (SELECT CASE WHEN count_if(label = 1) > count_if(label = 0) THEN 1 ELSE 0 END
  FROM split WHERE split = 'train')::INTEGER AS prediction FROM split WHERE split = 'test'"""
)
