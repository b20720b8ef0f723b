"""Reading the landing tables from a folder of Parquet files, with declared schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas

TABLE_SCHEMAS = {
    "raw_bars": schemas.RAW_BARS,
    "bar_files": schemas.BAR_FILES,
    "ticker_meta": schemas.TICKER_META,
    "bar_requests": schemas.BAR_REQUESTS,
    "vendor_bars": schemas.VENDOR_BARS,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` with its declared schema; projections prune the scan."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def table_files(spark: SparkSession, path: str) -> list[tuple]:
    """Path, length and modification time of each file under ``path``, in path order.

    Only the file listing is read, which Spark holds on its driver for every scan anyway.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return sorted(tuple(r) for r in files.select("path", "length", "modificationTime").collect())


def require_file_columns(spark: SparkSession, files: list[str], required: list[str]) -> None:
    """Raise ``ValueError`` naming the first Parquet file that lacks a required column.

    A declared schema reads an absent column as NULLs, so each file's own footer is asked.
    """
    with ThreadPoolExecutor(max_workers=16) as pool:
        for file, columns in zip(files, pool.map(lambda f: spark.read.parquet(f).columns, files)):
            missing = [c for c in required if c not in {x.lower() for x in columns}]
            if missing:
                raise ValueError(f"{file}: missing required columns {missing}")


def raw_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_bars")


def ticker_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticker_meta")


def bar_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bar_files")


def bar_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bar_requests")


def vendor_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vendor_bars")


class MissingStageTable(FileNotFoundError):
    """A stage table that a later stage reads has not been written."""


def _read_stage(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    try:
        if fmt == "csv":
            df = reader.option("header", True).option("mode", "FAILFAST").csv(path)
        else:
            df = reader.parquet(path)
        df.limit(0).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingStageTable(f"stage table not found: {path}") from exc
        raise
    return df


def read_clean_bars(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Clean bars written by the cleaning stage, with dates typed (Parquet or CSV with header)."""
    return _read_stage(spark, path, schemas.CLEAN_BARS, fmt)


def read_featured_bars(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Featured bars written by the feature stage, with the declared feature types."""
    return _read_stage(spark, path, schemas.FEATURED_BARS, fmt)
