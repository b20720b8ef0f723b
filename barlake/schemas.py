"""Declared schemas of every table the jobs read or publish.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The eight columns every raw per-ticker file must carry, in their standard order.
RAW_COLUMNS = ["date", "open", "high", "low", "close", "adj_close", "volume", "ticker"]

# The six numeric raw columns, and the five prices among them.
NUMBER_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


RAW_BARS = _struct(
    ("source_file", StringType()),
    ("seq", LongType()),
    *[(c, StringType()) for c in RAW_COLUMNS],
    ("ingested_at", TimestampNTZType()),
)

BAR_FILES = _struct(
    ("source_file", StringType()),
    ("header", StringType()),
    ("landed_at", TimestampNTZType()),
    ("vendor", StringType()),
)

TICKER_META = _struct(
    ("ticker", StringType()),
    ("company_name", StringType()),
    ("sector", StringType()),
    ("label", StringType()),
)

BAR_REQUESTS = _struct(
    ("request_id", LongType()),
    ("ticker", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("requested_at", TimestampNTZType()),
)

VENDOR_BARS = _struct(
    ("request_id", LongType()),
    ("Date", TimestampNTZType()),
    ("Open", DoubleType()),
    ("High", DoubleType()),
    ("Low", DoubleType()),
    ("Close", DoubleType()),
    ("Adj_Close", DoubleType()),
    ("Volume", LongType()),
    ("Dividends", DoubleType()),
    ("Stock_Splits", DoubleType()),
)

CLEAN_BARS = _struct(
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
    ("ticker", StringType()),
    ("company_name", StringType()),
)
CLEAN_COLUMNS = CLEAN_BARS.fieldNames()

STOCKS = _struct(
    ("stock_id", LongType()),
    ("ticker", StringType()),
    ("company_name", StringType()),
    ("sector", StringType()),
)

DAILY_PRICES = _struct(
    ("price_id", LongType()),
    ("stock_id", LongType()),
    ("trade_date", DateType()),
    ("open_price", DoubleType()),
    ("high_price", DoubleType()),
    ("low_price", DoubleType()),
    ("close_price", DoubleType()),
    ("adjusted_close", DoubleType()),
    ("volume", LongType()),
)

AUDIT = _struct(
    ("check_name", StringType()),
    ("rows_evaluated", LongType()),
    ("rows_failed", LongType()),
    ("action", StringType()),
    ("description", StringType()),
)

# The eleven engineered features, in design-matrix order.
FEATURE_COLUMNS = [
    "daily_return",
    "volume_change",
    "lag_1",
    "lag_2",
    "lag_3",
    "lag_4",
    "lag_5",
    "ma_5",
    "ma_10",
    "ma_20",
    "volatility_10",
]
LABEL_COLUMN = "target_next_day_up"

FEATURED_BARS = StructType(
    CLEAN_BARS.fields
    + [StructField(c, DoubleType(), True) for c in FEATURE_COLUMNS]
    + [StructField(LABEL_COLUMN, IntegerType(), True)]
)

PREDICTIONS = _struct(
    ("model", StringType()),
    ("label", IntegerType()),
    ("prediction", IntegerType()),
    ("score", DoubleType()),
)
