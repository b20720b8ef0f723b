"""One job per published table: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the landing tables of ``tables_dir`` and returns its table lazily.  Jobs
whose purpose is to write (the stages and the entry points) write under a fresh folder of
the cluster's shared checkpoint folder and return what they wrote.  Fitted models are kept
per Spark application and state of the raw files, so the jobs that need the same fit (scores, metrics,
importances, the comparison) fit once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import (
    cleaning,
    evaluation,
    features,
    forecast,
    modeling,
    reports,
    stats,
    warehouse,
)
from barlake.plans import stages
from barlake.plans.bars import BarTables
from barlake.session import fresh_work_dir, stable_dir
from barlake.operators import reconcile, selection
from barlake.sources import landed_csv, sinks, vendor

_FITS: dict[tuple, dict[str, modeling.FittedModels]] = {}


def _t(spark: SparkSession, tables_dir: str) -> BarTables:
    return BarTables(spark, tables_dir)


# ----------------------------------------------------------------------- cleaning


def clean_validate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars, written with every cleaning report (validation, quality, quarantine)."""
    out = stages.clean_stage(spark, tables_dir, fresh_work_dir(spark, "clean"))
    return out["clean"]


def audit_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.audit_by_file(_t(spark, tables_dir).tagged)


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cleaning.validation_report(t.tagged, t.clean)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.quality_report(_t(spark, tables_dir).clean)


def rejected_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table, written and returned."""
    path = f"{fresh_work_dir(spark, 'quarantine')}/rejected_raw_rows"
    return sinks.write_parquet(cleaning.rejected_lines(_t(spark, tables_dir).tagged), path)


# ----------------------------------------------------------------------- warehouse


def stocks_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir).stocks


def star_schema_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checked, reconciled and published star schema; returns ``daily_prices``.

    Each call replaces the tables that the last one published for the folder.
    """
    t = _t(spark, tables_dir)
    _, prices = warehouse.load_star_schema(t.clean_with_source, t.meta, stable_dir(spark, "warehouse", tables_dir))
    return prices


def load_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return warehouse.constraint_violations(t.stocks, t.daily_prices)


def row_count_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    _, prices = warehouse.load_star_schema(t.clean_with_source, t.meta, stable_dir(spark, "warehouse", tables_dir))
    return warehouse.row_count_reconcile(t.clean, prices)


def _report(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        t = _t(spark, tables_dir)
        return reports.REPORTS[name](t.stocks, t.report_prices)

    job.__name__ = name
    job.__doc__ = reports.REPORTS[name].__doc__
    return job


database_row_counts = _report("database_row_counts")
latest_close_prices = _report("latest_close_prices")
avg_close_volume = _report("avg_close_volume")
stock_summary_stats = _report("stock_summary_stats")
yearly_average_close = _report("yearly_average_close")
price_range_by_stock = _report("price_range_by_stock")
date_coverage_by_stock = _report("date_coverage_by_stock")
database_summary = _report("database_summary")
top_10_daily_gains = _report("top_10_daily_gains")
top_10_daily_losses = _report("top_10_daily_losses")
quarterly_average_close = _report("quarterly_average_close")
sector_performance_summary = _report("sector_performance_summary")


def sql_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every catalog report as a file; returns one row per report with its path and rows."""
    t = _t(spark, tables_dir)
    out = fresh_work_dir(spark, "reports")
    stocks, prices = warehouse.load_star_schema(t.clean_with_source, t.meta, f"{out}/warehouse")
    paths = stages.report_stage(stocks, prices, out)
    rows = [(name, path) for name, path in paths.items()]
    return spark.createDataFrame(rows, "report string, path string")


# ----------------------------------------------------------------------- exploration


def _eda(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        t = _t(spark, tables_dir)
        return stages.eda_tables(t.clean, t.meta)[name]()

    job.__name__ = name
    return job


eda_summary_by_stock = _eda("eda_summary_by_stock")
descriptive_statistics = _eda("descriptive_statistics")
row_count_per_stock = _eda("row_count_per_stock")
average_close_by_stock = _eda("average_close_by_stock")
yearly_close_complete_years = _eda("yearly_close_complete_years")
daily_returns_pct = _eda("daily_returns_pct")
returns_histogram = _eda("returns_histogram")
returns_kde = _eda("returns_kde")
returns_mean_std = _eda("returns_mean_std")
returns_correlation = _eda("returns_correlation")
monthly_returns = _eda("monthly_returns")
monthly_returns_box = _eda("monthly_returns_box")
price_volume_series = _eda("price_volume_series")
indexed_growth = _eda("indexed_growth")
rolling_30d_volume = _eda("rolling_30d_volume")


def returns_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.returns_pivot(_t(spark, tables_dir).returns)


def dataset_highlights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row highlights, written with its text report."""
    return stages.highlights_stage(_t(spark, tables_dir).clean, fresh_work_dir(spark, "highlights"))


def eda_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every exploratory table and the highlights; returns one row per table written."""
    t = _t(spark, tables_dir)
    out = fresh_work_dir(spark, "eda")
    paths = stages.eda_stage(t.clean, t.meta, out)
    stages.highlights_stage(t.clean, out)
    rows = [(name, path) for name, path in paths.items()]
    return spark.createDataFrame(rows, "table_name string, path string")


# ----------------------------------------------------------------------- features and models


def _featured(t: BarTables) -> DataFrame:
    return features.engineer_features(t.clean)


def feature_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Featured bars, written with their per-ticker summary."""
    return stages.feature_stage(_t(spark, tables_dir).written_clean, fresh_work_dir(spark, "features"))


def featured_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.featured_summary(_featured(_t(spark, tables_dir)))


def _split(t: BarTables) -> DataFrame:
    return evaluation.chronological_split(evaluation.model_rows(_featured(t)))


def ticker_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.ticker_one_hot(_featured(_t(spark, tables_dir)))


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _split(_t(spark, tables_dir)).select("ticker", "date", "split", "row_in_ticker")


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.feature_matrix(_split(_t(spark, tables_dir)))


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.standard_scale(_split(_t(spark, tables_dir)))


def naive_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.naive_baseline(_split(_t(spark, tables_dir)))


def _fitted(t: BarTables, names: list[str] = modeling.MODEL_NAMES, split: DataFrame | None = None):
    """The named models, each fitted once per application and snapshot of the raw files.

    The training rows are a pure function of those files, so a run that wrote its own copy of
    the split (``split``) and the jobs that plan it anew can share a fit.
    """
    fits = _FITS.setdefault((t.spark.sparkContext.applicationId, t.raw_snapshot()), {})
    new = [name for name in names if name not in fits]
    if new:
        rows = _split(t) if split is None else split
        fits.update(dict.fromkeys(new, modeling.fit_models(rows, modeling.ModelSettings(models=new))))
    pipelines = {name: fits[name].pipelines[name] for name in names}
    return replace(fits[names[0]], pipelines=pipelines)


def score_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return modeling.score_split(_fitted(t), _split(t))


def _one_model(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        t = _t(spark, tables_dir)
        return modeling.score_split(_fitted(t, [name]), _split(t)).drop("model")

    job.__name__ = name
    return job


logistic_regression = _one_model("logistic_regression")
decision_tree = _one_model("decision_tree")
random_forest = _one_model("random_forest")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.feature_importance(_fitted(_t(spark, tables_dir), ["random_forest"]))


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.feature_correlation(_featured(_t(spark, tables_dir)))


def direction_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits and evaluates every model from the clean bars; writes all metric files."""
    t = _t(spark, tables_dir)
    out = fresh_work_dir(spark, "models")
    featured = stages.feature_stage(t.written_clean, out)
    return stages.model_stage(featured, out, fit=lambda split: _fitted(t, split=split))


def walk_forward_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model tested on four successive periods, trained on the past only."""
    featured = features.engineer_features(_t(spark, tables_dir).written_clean)
    return forecast.walk_forward(featured, fresh_work_dir(spark, "walk-forward"))


def next_day_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's next direction, from its last bar."""
    return forecast.next_day_forecast(_t(spark, tables_dir).written_clean, fresh_work_dir(spark, "forecast"))


# ----------------------------------------------------------------------- entry points


def data_stage_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data half; returns the run's manifest row (run id, stages, output folder)."""
    out = stable_dir(spark, "data-run", tables_dir)
    stages.data_stage_run(spark, tables_dir, out)
    m = stages.read_manifest(spark, out)
    return spark.createDataFrame(
        [(m["run_id"], m["status"], ",".join(m["finished"]), out)],
        "run_id string, status string, finished string, out_dir string",
    )


def ml_stage_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model half from the folder's written clean bars; returns the model comparison."""
    out = fresh_work_dir(spark, "ml-run")
    t = _t(spark, tables_dir)
    return stages.ml_stage_run(spark, t.written_clean, out, fit=lambda split: _fitted(t, split=split))


def full_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage in order; returns the model comparison."""
    out = stable_dir(spark, "full-run", tables_dir)
    t = _t(spark, tables_dir)
    return stages.full_batch_run(spark, tables_dir, out, fit=lambda split: _fitted(t, split=split))


# ----------------------------------------------------------------------- vendor and requests


def vendor_download_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor pulls as raw per-ticker bars; writes one raw file per ticker."""
    t = _t(spark, tables_dir)
    bars = vendor.normalize_vendor_pulls(t.table("vendor_bars"), t.table("bar_requests"))
    out = fresh_work_dir(spark, "vendor")
    vendor.write_raw_files(bars, f"{out}/raw")
    vendor.empty_requests(bars, t.table("bar_requests")).write.mode("overwrite").parquet(f"{out}/empty_requests")
    return bars


def bar_range_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return selection.bar_range_select(t.clean, t.table("bar_requests"))


def missing_bar_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download requests for the trading days that tickers still lack."""
    return selection.missing_bar_requests(_t(spark, tables_dir).clean)


def vendor_landed_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, how far the vendor's pulls agree with the landed clean bars."""
    t = _t(spark, tables_dir)
    requests = t.table("bar_requests")
    pulls = vendor.normalize_vendor_pulls(t.table("vendor_bars"), requests)
    return reconcile.vendor_landed_reconcile(t.clean, reconcile.latest_vendor_bars(pulls, requests))


def bar_file_header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file, how its header differs from the standard eight columns."""
    return landed_csv.header_audit(_t(spark, tables_dir).table("bar_files"))
