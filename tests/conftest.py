import os
import sys
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

LANDING_TABLES = ["raw_bars", "bar_files", "ticker_meta", "bar_requests", "vendor_bars"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("barlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.001"


def duck_for(tables_dir):
    con = duckdb.connect()
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key, rtol=1e-9, atol=1e-9):
    """Same rows (sorted by ``key``) and values; doubles compared with a tolerance."""
    cols = list(actual.columns)
    expected = expected[cols]
    a = actual.sort_values(key).reset_index(drop=True)
    b = expected.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for c in cols:
        x, y = a[c], b[c]
        if x.dtype.kind in "fc" or y.dtype.kind in "fc":
            xx = pd.to_numeric(x, errors="coerce").astype(float).to_numpy()
            yy = pd.to_numeric(y, errors="coerce").astype(float).to_numpy()
            ok = np.isclose(xx, yy, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c}: {int((~ok).sum())} values differ, e.g. {xx[~ok][:3]} vs {yy[~ok][:3]}"
        else:
            ok = x.astype(str).to_numpy() == y.astype(str).to_numpy()
            assert ok.all(), f"column {c}: {int((~ok).sum())} values differ, e.g. {x[~ok].head(3).tolist()} vs {y[~ok].head(3).tolist()}"
