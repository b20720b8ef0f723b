"""Lazy building blocks over one folder of landing tables.

:class:`BarTables` reads the landing tables of a folder once and derives, lazily and only
when asked, the tagged raw lines, the clean bars, the star schema and the daily returns.
Each derived frame is a plain Spark plan; nothing runs until an action, and Catalyst prunes
the columns each job does not use down to the Parquet scan.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas
from barlake.operators import cleaning, series, warehouse
from barlake.session import fresh_work_dir, stable_dir
from barlake.sources import published, sinks, tables

# Written tagged-line tables, per application and snapshot of the raw input files.
_TAGGED: dict[tuple[str, str], str] = {}


class BarTables:
    """The landing tables of ``tables_dir`` and the frames derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.tables_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("raw_bars")

    @cached_property
    def meta(self) -> DataFrame:
        return self.table("ticker_meta")

    @cached_property
    def raw_files(self) -> list[tuple]:
        return tables.table_files(self.spark, f"{self.tables_dir.rstrip('/')}/raw_bars.parquet")

    def raw_snapshot(self) -> str:
        """Fingerprint of the raw input files (names, sizes, modification times)."""
        return hashlib.sha256(repr(self.raw_files).encode()).hexdigest()

    @cached_property
    def tagged(self) -> DataFrame:
        """Every raw line with the first hard rule it fails (NULL when kept).

        The tagged table is written once per application and snapshot of the raw files to
        the shared checkpoint folder and read back by every later job, which cuts the lineage
        and spares the jobs that start from clean bars a second pass over the raw lines.
        """
        key = (self.spark.sparkContext.applicationId, self.raw_snapshot())
        path = _TAGGED.get(key)
        if path is None:
            required = schemas.RAW_COLUMNS + ["source_file", "seq"]
            tables.require_file_columns(self.spark, [f[0] for f in self.raw_files], required)
            path = f"{fresh_work_dir(self.spark, 'tagged')}/tagged_lines"
            sinks.write_parquet(cleaning.tag_lines(self.raw), path)
            _TAGGED[key] = path
        return self.spark.read.parquet(path)

    @cached_property
    def clean_with_source(self) -> DataFrame:
        return cleaning.clean_bars_with_source(self.tagged, self.meta)

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_bars(self.tagged, self.meta)

    @cached_property
    def written_clean(self) -> DataFrame:
        """The clean bars as a written table, which the model half starts from.

        They are published in a folder of their own per input folder and written anew only when the raw lines or
        the tickers' names have changed.
        """
        root = stable_dir(self.spark, "clean-bars", self.tables_dir)
        meta_files = tables.table_files(self.spark, f"{self.tables_dir.rstrip('/')}/ticker_meta.parquet")
        part = f"clean_bars={hashlib.sha256(repr((self.raw_files, meta_files)).encode()).hexdigest()}"
        if part not in published.current_parts(self.spark, root):
            path = published.new_folder(root)
            self.clean.write.parquet(path)
            published.commit(self.spark, root, {part: path})
        return published.read_table(self.spark, root, part, schemas.CLEAN_BARS)

    @cached_property
    def stocks(self) -> DataFrame:
        return warehouse.stocks_dimension(self.clean, self.meta)

    @cached_property
    def daily_prices(self) -> DataFrame:
        return warehouse.daily_prices_fact(self.clean_with_source, self.stocks)

    @cached_property
    def report_prices(self) -> DataFrame:
        """``daily_prices`` without the load-order number, which no report reads."""
        return warehouse.daily_prices_fact(self.clean, self.stocks, with_price_id=False)

    @cached_property
    def returns(self) -> DataFrame:
        """Daily % change of adjusted close, per ticker (first bar of each ticker has none)."""
        return series.daily_returns_pct(self.clean)
