"""Writers for stage tables and reports.

Stage tables are Parquet, written in parallel and read back so the next step starts from
the written files (this also cuts the lineage, so a lost executor recomputes from the last
written table, not from the raw scan).  Reports are small aggregates and are also written as
a single CSV file with a header, quoting values that hold commas or quotes.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header; one file only when asked."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).option("escapeQuotes", True).csv(path)


def _csv_ready(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, ArrayType):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_report(df: DataFrame, path: str) -> DataFrame:
    """A small report as one CSV file (header, quoted where needed) at ``path``.

    Returns the written report read back with its schema (list columns, written as JSON
    text, come back as text).
    """
    ready = _csv_ready(df)
    write_csv(ready, path, single_file=True)
    return df.sparkSession.read.schema(ready.schema).option("header", True).csv(path)


def write_concurrently(writes: dict, max_workers: int = 4) -> dict:
    """Run independent writes (name -> zero-argument callable) as concurrent Spark jobs.

    Small report jobs each leave most executor slots idle; submitting them together lets the
    scheduler fill the cluster.  Results come back by name; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in writes.items()}
        return {name: f.result() for name, f in futures.items()}
