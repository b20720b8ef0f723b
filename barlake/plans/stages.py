"""The batch stages and the entry points that chain them.

Each stage reads what the previous one wrote, writes its own outputs under one output
folder with ``mode("overwrite")`` and returns what it wrote, read back, so a later stage
starts from the written table rather than from a long lineage.  The entry points run the
stages in order and stop at the first failure; a manifest records which stages of the
current run finished, so outputs of stages that did not finish in this run are not trusted.
A rerun overwrites every output and ends in the same state as an uninterrupted run.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import cleaning, evaluation, features, modeling, reports, series, stats, warehouse
from barlake.plans.bars import BarTables
from barlake.sources import sinks

DATA_STAGES = ["clean_validate_bars", "star_schema_load", "eda_report_export", "sql_report_export", "dataset_highlights"]
Fit = Callable[[DataFrame], modeling.FittedModels]
ML_STAGES = ["feature_build", "direction_model_training"]


def _p(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


@dataclass
class RunManifest:
    """Which stages of one run finished; rewritten after every stage."""

    out_dir: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    finished: list[str] = field(default_factory=list)

    def write(self, spark: SparkSession, status: str) -> None:
        doc = json.dumps({"run_id": self.run_id, "status": status, "finished": self.finished})
        spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("overwrite").text(
            _p(self.out_dir, "_manifest")
        )

    def done(self, spark: SparkSession, stage: str) -> None:
        self.finished.append(stage)
        self.write(spark, "running")


def read_manifest(spark: SparkSession, out_dir: str) -> dict:
    """The manifest of the last run under ``out_dir``."""
    return json.loads(spark.read.text(_p(out_dir, "_manifest")).first()["value"])


# --------------------------------------------------------------------------- data half


def clean_stage(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Tag, clean and audit raw lines; writes the clean bars and every cleaning report."""
    source = BarTables(spark, tables_dir)
    meta = source.meta
    tagged = source.tagged
    clean_src = cleaning.clean_bars_with_source(tagged, meta)
    clean = sinks.write_parquet(clean_src.select(*schemas.CLEAN_COLUMNS), _p(out_dir, "clean_bars"))
    written = sinks.write_concurrently(
        {
            "rejected_raw_rows": lambda: sinks.write_parquet(
                cleaning.rejected_lines(tagged), _p(out_dir, "rejected_raw_rows")
            ),
            "audit_by_file": lambda: sinks.write_report(cleaning.audit_by_file(tagged), _p(out_dir, "audit_by_file")),
            "validation_report": lambda: sinks.write_report(
                cleaning.validation_report(tagged, clean), _p(out_dir, "validation_report")
            ),
            "quality_report": lambda: sinks.write_report(cleaning.quality_report(clean), _p(out_dir, "quality_report")),
        }
    )
    return {"tagged": tagged, "clean_with_source": clean_src, "clean": clean, "meta": meta, **written}


def load_stage(clean_with_source: DataFrame, meta: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Star-schema load (checked before writing, reconciled after)."""
    return warehouse.load_star_schema(clean_with_source, meta, _p(out_dir, "warehouse"))


def report_stage(stocks: DataFrame, daily_prices: DataFrame, out_dir: str) -> dict[str, str]:
    """Every report of the catalog, written as one CSV file per report."""
    paths = {name: _p(out_dir, f"reports/{name}") for name in reports.REPORTS}
    sinks.write_concurrently(
        {
            name: (lambda fn=fn, path=paths[name]: sinks.write_report(fn(stocks, daily_prices), path))
            for name, fn in reports.REPORTS.items()
        }
    )
    return paths


def eda_tables(clean: DataFrame, meta: DataFrame, returns: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    """Every exploratory table by name, planned only when called.

    ``returns`` are the daily returns of ``clean`` where they are already written.
    """
    returns = series.daily_returns_pct(clean) if returns is None else returns
    return {
        "eda_summary_by_stock": lambda: stats.eda_summary_by_stock(clean),
        "descriptive_statistics": lambda: stats.descriptive_statistics(clean, returns),
        "row_count_per_stock": lambda: stats.row_count_per_stock(clean),
        "average_close_by_stock": lambda: stats.average_close_by_stock(clean),
        "yearly_close_complete_years": lambda: stats.yearly_close_complete_years(clean),
        "daily_returns_pct": lambda: returns,
        "returns_histogram": lambda: stats.returns_histogram(returns),
        "returns_kde": lambda: stats.returns_kde(returns),
        "returns_mean_std": lambda: stats.returns_mean_std(returns),
        "returns_correlation": lambda: stats.returns_correlation(returns),
        "monthly_returns": lambda: stats.monthly_returns(returns),
        "monthly_returns_box": lambda: stats.monthly_returns_box(stats.monthly_returns(returns)),
        "price_volume_series": lambda: series.price_volume_series(clean, meta),
        "indexed_growth": lambda: series.indexed_growth(clean),
        "rolling_30d_volume": lambda: series.rolling_mean_volume(clean, 30),
    }


def eda_stage(clean: DataFrame, meta: DataFrame, out_dir: str) -> dict[str, str]:
    """Writes every exploratory table as Parquet under ``eda/``; the returns first, for the others."""
    returns = sinks.write_parquet(series.daily_returns_pct(clean), _p(out_dir, "eda/daily_returns_pct"))
    tables = eda_tables(clean, meta, returns)
    paths = {name: _p(out_dir, f"eda/{name}") for name in tables}
    sinks.write_concurrently(
        {
            name: (lambda make=make, path=paths[name]: sinks.write_parquet(make(), path))
            for name, make in tables.items()
            if name != "daily_returns_pct"
        }
    )
    return paths


def highlights_stage(clean: DataFrame, out_dir: str) -> DataFrame:
    """The one-row dataset highlights, as a table and as a short text report."""
    row = stats.dataset_highlights(clean, stats.eda_summary_by_stock(clean))
    written = sinks.write_report(row, _p(out_dir, "dataset_highlights"))
    text = written.select(
        F.concat_ws(
            "\n",
            F.lit("# Dataset highlights"),
            F.concat(F.lit("- Rows: "), F.col("total_rows").cast("string")),
            F.concat(F.lit("- Dates: "), F.col("first_date").cast("string"), F.lit(" to "), F.col("last_date").cast("string")),
            F.concat(F.lit("- Tickers ("), F.col("stock_count").cast("string"), F.lit("): "), F.col("tickers")),
            F.concat(F.lit("- Highest average close: "), F.col("top_close_ticker"), F.lit(" ("), F.format_number("top_close", 2), F.lit(")")),
            F.concat(F.lit("- Highest average volume: "), F.col("top_volume_ticker"), F.lit(" ("), F.format_number("top_volume", 2), F.lit(")")),
        ).alias("value")
    )
    text.coalesce(1).write.mode("overwrite").text(_p(out_dir, "dataset_highlights_md"))
    return written


# --------------------------------------------------------------------------- model half


def feature_stage(clean: DataFrame, out_dir: str) -> DataFrame:
    """Featured bars and their per-ticker summary."""
    featured = sinks.write_parquet(features.engineer_features(clean), _p(out_dir, "featured_bars"))
    sinks.write_report(features.featured_summary(featured), _p(out_dir, "featured_summary"))
    return featured


def model_stage(
    featured: DataFrame,
    out_dir: str,
    settings: modeling.ModelSettings | None = None,
    fit: Fit | None = None,
) -> DataFrame:
    """Fit, score and evaluate every model; writes the metric files; returns the comparison.

    ``fit`` turns the split rows into fitted models; by default they are fitted with ``settings``.
    """
    split = sinks.write_parquet(
        evaluation.chronological_split(evaluation.model_rows(featured)), _p(out_dir, "model_rows")
    )
    fitted = fit(split) if fit else modeling.fit_models(split, settings)
    scored = sinks.write_parquet(modeling.score_split(fitted, split), _p(out_dir, "predictions"))
    baseline = evaluation.naive_baseline(split).select(
        F.lit("naive_baseline").alias("model"), "ticker", "date", "label", "prediction",
        F.lit(None).cast("double").alias("score"),
    )
    every = scored.unionByName(baseline)
    m = _p(out_dir, "metrics")
    files = {
        "confusion_matrix": lambda: evaluation.confusion_matrix(every),
        "classification_report": lambda: evaluation.classification_report(scored),
        "roc_curve": lambda: evaluation.roc_curve(scored),
        "roc_auc": lambda: evaluation.roc_auc(scored),
        "feature_importance": lambda: modeling.feature_importance(fitted),
        "feature_correlation": lambda: modeling.feature_correlation(featured),
        "standard_scale": lambda: modeling.standard_scale(split),
    }
    sinks.write_concurrently(
        {name: (lambda make=make, name=name: sinks.write_report(make(), f"{m}/{name}")) for name, make in files.items()}
    )
    comparison = sinks.write_report(evaluation.model_comparison(every, split), f"{m}/model_comparison")
    sinks.write_report(evaluation.model_metrics_long(comparison), f"{m}/model_metrics_long")
    return comparison


# --------------------------------------------------------------------------- entry points


def data_stage_run(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Clean, load, explore and report; leaves the warehouse tables and report files."""
    manifest = RunManifest(out_dir)
    manifest.write(spark, "running")
    cleaned = clean_stage(spark, tables_dir, out_dir)
    manifest.done(spark, "clean_validate_bars")
    stocks, prices = load_stage(cleaned["clean_with_source"], cleaned["meta"], out_dir)
    manifest.done(spark, "star_schema_load")
    eda_stage(cleaned["clean"], cleaned["meta"], out_dir)
    manifest.done(spark, "eda_report_export")
    report_stage(stocks, prices, out_dir)
    manifest.done(spark, "sql_report_export")
    highlights_stage(cleaned["clean"], out_dir)
    manifest.done(spark, "dataset_highlights")
    manifest.write(spark, "finished")
    return {"clean": cleaned["clean"], "stocks": stocks, "daily_prices": prices, "manifest": manifest}


def ml_stage_run(
    spark: SparkSession, clean: DataFrame, out_dir: str, settings: modeling.ModelSettings | None = None,
    manifest: RunManifest | None = None, fit: Fit | None = None,
) -> DataFrame:
    """Features from clean bars, then training, evaluation and metric files."""
    manifest = manifest or RunManifest(out_dir)
    featured = feature_stage(clean, out_dir)
    manifest.done(spark, "feature_build")
    comparison = model_stage(featured, out_dir, settings, fit)
    manifest.done(spark, "direction_model_training")
    manifest.write(spark, "finished")
    return comparison


def full_batch_run(
    spark: SparkSession, tables_dir: str, out_dir: str, settings: modeling.ModelSettings | None = None,
    fit: Fit | None = None,
) -> DataFrame:
    """Every stage in order, from landed raw bars to the model comparison."""
    data = data_stage_run(spark, tables_dir, out_dir)
    return ml_stage_run(spark, data["clean"], out_dir, settings, data["manifest"], fit)
