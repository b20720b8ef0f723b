"""Models through time, and requests for missing bars."""

import datetime as dt
import random

from barlake import schemas
from barlake.operators import features, selection


def made_up_bars(spark, days=120, tickers=("AAA", "BBB", "CCC"), seed=1):
    rng = random.Random(seed)
    rows = []
    for t, ticker in enumerate(tickers):
        for i in range(days - 10 * t):
            close = 50 + rng.random()
            rows.append((dt.date(2020, 1, 1) + dt.timedelta(days=i), close, close, close, close, close, rng.randint(1, 99), ticker, ticker))
    return spark.createDataFrame(rows, schemas.CLEAN_BARS)


def test_missing_days_are_requested_once(spark):
    rng = random.Random(2)
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=2 * i) for i in range(40)]
    held = {t: {d for d in days if rng.random() < share} or {days[0]} for t, share in (("A", 1), ("B", 0.7), ("C", 0.3), ("D", 0))}
    bars = spark.createDataFrame([(d, 1.0, 1.0, 1.0, 1.0, 1.0, 1, t, t) for t, dates in held.items() for d in dates], schemas.CLEAN_BARS)
    got = selection.missing_bar_requests(bars).collect()
    for ticker, dates in held.items():
        asked = [r for r in got if r["ticker"] == ticker]
        covered = [d for r in asked for d in days if r["start_date"] <= d and (r["end_date"] is None or d < r["end_date"])]
        assert sorted(covered) == [d for d in days if d > min(dates) and d not in dates]
        assert sum(r["missing_days"] for r in asked) == len(covered) and sum(r["end_date"] is None for r in asked) == 1
    assert selection.missing_bar_requests(bars.limit(0)).count() == 0
