"""Tables that are replaced as a whole or in parts while others read them.

A published folder holds any number of named parts, each a Parquet folder that is never changed once written.
Which folder a part currently means is noted in one small commit file per change.  A commit replaces all of
its parts at once; until it is written, and for good if the writer fails before, readers see the parts as they
were.  One writer at a time is assumed.  Replaced folders stay until the owner of the storage clears them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMMITS = "version long, part string, path string"


def new_folder(root: str) -> str:
    """An unused folder for the data of one commit."""
    return f"{root.rstrip('/')}/data/{uuid.uuid4().hex}"


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_COMMITS).json(f"{root.rstrip('/')}/commits")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def last_version(spark: SparkSession, root: str) -> int:
    """Number of the last commit; -1 before the first."""
    commits = _commits(spark, root)
    last = None if commits is None else commits.agg(F.max("version")).first()[0]
    return -1 if last is None else last


def commit(spark: SparkSession, root: str, parts: dict[str, str], version: int | None = None) -> int:
    """Let each of ``parts`` mean the folder given; versions only rise, by one unless given."""
    last = last_version(spark, root)
    version = last + 1 if version is None else version
    if version <= last:
        raise ValueError(f"{root}: version {version} is not after {last}")
    rows = [(version, part, path) for part, path in parts.items()] or [(version, None, None)]
    spark.createDataFrame(rows, _COMMITS).coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/commits")
    return version


def current_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """Folder of each part as of the last commit."""
    commits = _commits(spark, root)
    if commits is None:
        return {}
    latest = commits.where("part IS NOT NULL").groupBy("part").agg(F.max_by("path", "version").alias("path"))
    return {row["part"]: row["path"] for row in latest.collect()}


def read_parts(spark: SparkSession, paths: list[str], schema: StructType | str) -> DataFrame:
    """The rows of all folders; none for no folders."""
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, root: str, part: str, schema: StructType | str) -> DataFrame:
    """The current rows of one part; raises ``FileNotFoundError`` if it was never published."""
    path = current_parts(spark, root).get(part)
    if path is None:
        raise FileNotFoundError(f"{root}: no table {part!r} has been published")
    return read_parts(spark, [path], schema)
