"""Cleaning and validation of raw vendor lines.

Each landing file is cleaned on its own, lines in file order (``seq``).  Values are parsed
leniently, then four hard rules run in order, each seeing only the survivors of the one
before:

1. ``duplicate_ticker_date``: keep the first line per ``(ticker, date)`` of a file; lines
   with a missing date count as one key.
2. ``null_required_values``: drop lines missing the date or any of the six numbers.
3. ``negative_or_zero_prices``: drop lines with a price (``adj_close`` included) <= 0.
4. ``price_relationship_invariants``: require ``low <= high`` and open and close inside
   ``[low, high]``, bounds included.

Instead of running four passes, one expression tags every line with the first rule it fails
(:func:`tag_lines`).  Clean bars, the per-file audit and the quarantine table are all
projections of that one tagged table, so they always agree.  Three further checks on the
clean bars (zero volume, moves over 50 %, calendar gaps over 5 days) only count.

Scale: the first line of a key is found with a map-side-combined ``min(seq)`` aggregate and
joined back, instead of a window over the key.  A key with an enormous number of copies (a file
re-sent at every pull) then costs one partial aggregate row per map task and a skew-split
join, not one sorted window partition in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.numeric import round_half_even
from barlake.functions.parsing import (
    SPACE_CHARS,
    normalize_ticker,
    parse_decimal,
    parse_trade_date,
    truncate_to_long,
)

UNKNOWN_COMPANY = "Unknown Company"

# Hard checks in the order they run: (check_name, action, description).
SCHEMA_CHECK = (
    "schema_required_columns_present",
    "raise_if_missing",
    "All eight required raw columns are present.",
)
DUPLICATE_CHECK = (
    "duplicate_ticker_date",
    "drop_duplicates",
    "Later lines repeating a (ticker, date) of the same file are removed; the first is kept.",
)
NULL_CHECK = (
    "null_required_values",
    "drop_rows",
    "Lines missing the date or any price or volume value are removed.",
)
PRICE_CHECK = (
    "negative_or_zero_prices",
    "drop_rows",
    "Lines with open, high, low, close or adj_close at or below zero are removed.",
)
OHLC_CHECK = (
    "price_relationship_invariants",
    "drop_rows",
    "Lines breaking low <= high, low <= open <= high or low <= close <= high are removed.",
)
ROW_RULES = [DUPLICATE_CHECK, NULL_CHECK, PRICE_CHECK, OHLC_CHECK]
HARD_CHECKS = [SCHEMA_CHECK] + ROW_RULES

# Flag-only checks on the clean bars: (check_name, description).
ZERO_VOLUME_CHECK = ("zero_volume_days", "Bars with zero volume (trading halts); kept.")
EXTREME_RETURN_CHECK = (
    "extreme_daily_returns_gt_50pct",
    "Bars whose close moved more than 50% from the previous bar; kept.",
)
DATE_GAP_CHECK = (
    "date_gap_above_5_calendar_days",
    "Bars more than 5 calendar days after the previous bar; kept.",
)

# Ticker of lines that name none.
MISSING_TICKER = "NAN"
EXTREME_RETURN_PCT = 50.0
MAX_GAP_DAYS = 5


def require_columns(columns: list[str], source: str, required: list[str] | None = None) -> None:
    """Raise ``ValueError`` naming ``source`` and every required column it lacks."""
    required = required or schemas.RAW_COLUMNS
    present = {c.strip().lower() for c in columns}
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{source}: missing required columns {missing}")


def coerce_lines(raw: DataFrame) -> DataFrame:
    """Typed view of raw lines: ``parsed_*`` columns beside the untouched text.

    The ticker is normalised (white space stripped, upper case; a missing one reads ``NAN``,
    so its lines are kept and audited); the date and the six numbers become NULL when their
    text does not parse, and so does a volume too large for a BIGINT.
    """
    require_columns(raw.columns, "raw_bars", schemas.RAW_COLUMNS + ["source_file", "seq"])
    parsed = [parse_decimal(F.col(c)).alias(f"parsed_{c}") for c in schemas.PRICE_COLUMNS]
    volume = parse_decimal(F.col("volume"))
    parsed.append(F.when(truncate_to_long(volume).isNotNull(), volume).alias("parsed_volume"))
    keep = ["source_file", "seq"] + schemas.RAW_COLUMNS
    if "ingested_at" in raw.columns:
        keep.append("ingested_at")
    return raw.select(
        *keep,
        F.coalesce(normalize_ticker(F.col("ticker")), F.lit(MISSING_TICKER)).alias("parsed_ticker"),
        parse_trade_date(F.col("date")).alias("parsed_date"),
        *parsed,
    )


def row_rule(typed: DataFrame) -> DataFrame:
    """Adds ``line_rule``: the first of the three row rules a line fails, duplicates aside."""
    nums = [F.col(f"parsed_{c}") for c in schemas.NUMBER_COLUMNS]
    prices = [F.col(f"parsed_{c}") for c in schemas.PRICE_COLUMNS]
    any_missing = F.col("parsed_date").isNull()
    for c in nums:
        any_missing = any_missing | c.isNull()
    lo, hi = F.col("parsed_low"), F.col("parsed_high")
    ohlc_ok = (
        (lo <= hi)
        & F.col("parsed_open").between(lo, hi)
        & F.col("parsed_close").between(lo, hi)
    )
    rule = (
        F.when(any_missing, F.lit(NULL_CHECK[0]))
        .when(F.least(*prices) <= 0, F.lit(PRICE_CHECK[0]))
        .when(~ohlc_ok, F.lit(OHLC_CHECK[0]))
    )
    return typed.withColumn("line_rule", rule)


def tag_lines(raw: DataFrame) -> DataFrame:
    """Every raw line with ``rule`` = the first hard rule it fails, NULL when it is kept.

    A line is identified by ``(source_file, seq)``; the first line of a key is the one with
    the smallest ``seq``, found with a hash aggregate of one long per key.  The row rules are
    evaluated in the scan stage, so the join only carries their result.
    """
    typed = row_rule(coerce_lines(raw))
    key = ["source_file", "parsed_ticker", "parsed_date"]
    firsts = typed.groupBy(*key).agg(F.min("seq").alias("first_seq"))
    t, f = typed.alias("t"), firsts.alias("f")
    cond = (
        (F.col("t.source_file") == F.col("f.source_file"))
        & (F.col("t.parsed_ticker") == F.col("f.parsed_ticker"))
        & F.col("t.parsed_date").eqNullSafe(F.col("f.parsed_date"))
    )
    joined = t.join(f, cond, "inner").select("t.*", "f.first_seq")
    rule = F.when(F.col("seq") != F.col("first_seq"), F.lit(DUPLICATE_CHECK[0])).otherwise(F.col("line_rule"))
    return joined.withColumn("rule", rule).drop("first_seq", "line_rule")


def kept_lines(tagged: DataFrame) -> DataFrame:
    """Clean bars still carrying ``source_file`` and ``seq`` (the load order needs them)."""
    return tagged.where(F.col("rule").isNull()).select(
        "source_file",
        "seq",
        F.col("parsed_date").alias("date"),
        *[F.col(f"parsed_{c}").alias(c) for c in schemas.PRICE_COLUMNS],
        truncate_to_long(F.col("parsed_volume")).alias("volume"),
        F.col("parsed_ticker").alias("ticker"),
    )


def attach_company(bars: DataFrame, meta: DataFrame) -> DataFrame:
    """Company name of each bar's ticker, ``Unknown Company`` when the ticker is unlisted."""
    names = meta.select(
        normalize_ticker(F.col("ticker")).alias("ticker"), F.col("company_name").alias("_company")
    ).dropDuplicates(["ticker"])
    return (
        bars.join(names, "ticker", "left")
        .withColumn("company_name", F.coalesce(F.col("_company"), F.lit(UNKNOWN_COMPANY)))
        .drop("_company")
    )


def clean_bars_with_source(tagged: DataFrame, meta: DataFrame) -> DataFrame:
    """Clean bars plus ``source_file`` and ``seq``."""
    return attach_company(kept_lines(tagged), meta).select(
        "source_file", "seq", *schemas.CLEAN_COLUMNS
    )


def clean_bars(tagged: DataFrame, meta: DataFrame) -> DataFrame:
    """The published clean bars: one typed row per surviving line."""
    return clean_bars_with_source(tagged, meta).select(*schemas.CLEAN_COLUMNS)


def rejected_lines(tagged: DataFrame) -> DataFrame:
    """Quarantine: every dropped line with its first failed rule and its original text."""
    return tagged.where(F.col("rule").isNotNull()).select(
        "source_file", "seq", "rule", *schemas.RAW_COLUMNS
    )


def _per_file_counts(tagged: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("lines")] + [
        F.count_if(F.col("rule") == name).alias(name) for name, _, _ in ROW_RULES
    ]
    return tagged.groupBy("source_file").agg(*aggs)


def evaluated_chain(counts: DataFrame, key: list[str]) -> DataFrame:
    """Stack per-rule counts into one row per check with ``rows_evaluated`` shrinking."""
    evaluated = F.col("lines")
    rows = [
        F.struct(
            F.lit(SCHEMA_CHECK[0]).alias("check_name"),
            F.lit(len(schemas.RAW_COLUMNS)).cast("long").alias("rows_evaluated"),
            F.lit(0).cast("long").alias("rows_failed"),
            F.lit(SCHEMA_CHECK[1]).alias("action"),
            F.lit(SCHEMA_CHECK[2]).alias("description"),
        )
    ]
    for name, action, description in ROW_RULES:
        rows.append(
            F.struct(
                F.lit(name).alias("check_name"),
                evaluated.cast("long").alias("rows_evaluated"),
                F.col(name).cast("long").alias("rows_failed"),
                F.lit(action).alias("action"),
                F.lit(description).alias("description"),
            )
        )
        evaluated = evaluated - F.col(name)
    return counts.select(*key, F.inline(F.array(*rows)))


def audit_by_file(tagged: DataFrame) -> DataFrame:
    """Five rows per landing file: evaluated and failed lines of each hard check."""
    out = evaluated_chain(_per_file_counts(tagged), ["source_file"])
    return out.select("source_file", "check_name", "rows_evaluated", "rows_failed", "action")


def hard_check_totals(tagged: DataFrame) -> DataFrame:
    """The five hard checks summed over all files (evaluated counts add up per file)."""
    per_file = evaluated_chain(_per_file_counts(tagged), ["source_file"])
    return per_file.groupBy("check_name", "action", "description").agg(
        F.sum("rows_evaluated").cast("long").alias("rows_evaluated"),
        F.sum("rows_failed").cast("long").alias("rows_failed"),
    )


def soft_checks(bars: DataFrame) -> DataFrame:
    """Flag-only checks over clean bars; each ticker's rows in date order."""
    w = Window.partitionBy("ticker").orderBy("date")
    prev_close = F.lag("close").over(w)
    prev_date = F.lag("date").over(w)
    flagged = bars.select(
        (F.col("volume") == 0).alias("zero_volume"),
        prev_close.isNotNull().alias("has_prev"),
        (F.abs(F.col("close") - prev_close) / prev_close * 100 > EXTREME_RETURN_PCT).alias("extreme"),
        (F.datediff(F.col("date"), prev_date) > MAX_GAP_DAYS).alias("gap"),
    )
    counts = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("zero_volume").alias("zero"),
        F.count_if("has_prev").alias("with_prev"),
        F.count_if("extreme").alias("extreme"),
        F.count_if("gap").alias("gap"),
    )

    def row(check, evaluated, failed):
        return F.struct(
            F.lit(check[0]).alias("check_name"),
            F.coalesce(F.col(evaluated), F.lit(0)).cast("long").alias("rows_evaluated"),
            F.coalesce(F.col(failed), F.lit(0)).cast("long").alias("rows_failed"),
            F.lit("flag_only").alias("action"),
            F.lit(check[1]).alias("description"),
        )

    return counts.select(
        F.inline(
            F.array(
                row(ZERO_VOLUME_CHECK, "rows", "zero"),
                row(EXTREME_RETURN_CHECK, "with_prev", "extreme"),
                row(DATE_GAP_CHECK, "with_prev", "gap"),
            )
        )
    )


def validation_report(tagged: DataFrame, bars: DataFrame) -> DataFrame:
    """Eight rows: hard-check totals (alphabetical), then the three flag-only checks."""
    hard = hard_check_totals(tagged).withColumn("_order", F.lit(0))
    soft = soft_checks(bars)
    soft_order = F.when(F.col("check_name") == ZERO_VOLUME_CHECK[0], 1).when(
        F.col("check_name") == EXTREME_RETURN_CHECK[0], 2
    ).otherwise(3)
    soft = soft.withColumn("_order", soft_order)
    cols = ["check_name", "rows_evaluated", "rows_failed", "action", "description"]
    return (
        hard.select(*cols, "_order")
        .unionByName(soft.select(*cols, "_order"))
        .orderBy("_order", "check_name")
        .drop("_order")
    )


def quality_report(bars: DataFrame) -> DataFrame:
    """Per ticker: rows, first and last date, mean close (2 dp) and mean volume (integer)."""
    return (
        bars.groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            round_half_even(F.avg("close"), 2).alias("avg_close"),
            F.rint(F.avg("volume")).cast("long").alias("avg_volume"),
        )
        .orderBy("ticker")
    )


# ---------------------------------------------------------------------------------------
# Result SQL (DuckDB dialect) stating what the cleaning tables hold, over the landing
# tables registered as views under their own names.  Tests compare the jobs with it.
# ---------------------------------------------------------------------------------------

_STRIP = "trim({c}, '" + SPACE_CHARS + "')"


def _sql_number(c: str) -> str:
    t = _STRIP.format(c=c)
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST({t} AS DOUBLE) END AS parsed_{c}"
    )


def _sql_date(c: str) -> str:
    t = _STRIP.format(c=c)
    pattern = "^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?)?$"
    return f"CASE WHEN regexp_matches({t}, '{pattern}') THEN TRY_CAST(substr({t}, 1, 10) AS DATE) END AS parsed_date"


TAGGED_LINES_SQL = f"""
WITH typed AS (
  SELECT source_file, seq, ingested_at, date, open, high, low, close, adj_close, volume, ticker,
         coalesce(upper({_STRIP.format(c="ticker")}), 'NAN') AS parsed_ticker,
         {_sql_date("date")},
         {", ".join(_sql_number(c) for c in schemas.NUMBER_COLUMNS)}
  FROM raw_bars
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY source_file, parsed_ticker, parsed_date ORDER BY seq) AS rn
  FROM typed
)
SELECT *,
  CASE WHEN rn > 1 THEN 'duplicate_ticker_date'
       WHEN parsed_date IS NULL OR parsed_open IS NULL OR parsed_high IS NULL OR parsed_low IS NULL
            OR parsed_close IS NULL OR parsed_adj_close IS NULL OR parsed_volume IS NULL
         THEN 'null_required_values'
       WHEN least(parsed_open, parsed_high, parsed_low, parsed_close, parsed_adj_close) <= 0
         THEN 'negative_or_zero_prices'
       WHEN NOT (parsed_low <= parsed_high
                 AND parsed_open BETWEEN parsed_low AND parsed_high
                 AND parsed_close BETWEEN parsed_low AND parsed_high)
         THEN 'price_relationship_invariants'
  END AS rule
FROM ranked
"""

CLEAN_BARS_WITH_SOURCE_SQL = f"""
WITH tagged AS ({TAGGED_LINES_SQL})
SELECT t.source_file, t.seq, t.parsed_date AS date, t.parsed_open AS open, t.parsed_high AS high,
       t.parsed_low AS low, t.parsed_close AS close, t.parsed_adj_close AS adj_close,
       CAST(trunc(t.parsed_volume) AS BIGINT) AS volume, t.parsed_ticker AS ticker,
       coalesce(m.company_name, 'Unknown Company') AS company_name
FROM tagged t LEFT JOIN ticker_meta m ON m.ticker = t.parsed_ticker
WHERE t.rule IS NULL
"""


def with_clean_bars(body: str) -> str:
    """Prefix a query over ``clean_bars`` (and ``tagged``) with their definitions."""
    return (
        f"WITH tagged AS ({TAGGED_LINES_SQL}),\n"
        f"clean_src AS ({CLEAN_BARS_WITH_SOURCE_SQL}),\n"
        "clean_bars AS (SELECT date, open, high, low, close, adj_close, volume, ticker, company_name"
        " FROM clean_src)\n" + body
    )


CLEAN_BARS_SQL = with_clean_bars("SELECT * FROM clean_bars")

REJECTED_LINES_SQL = with_clean_bars(
    "SELECT source_file, seq, rule, date, open, high, low, close, adj_close, volume, ticker "
    "FROM tagged WHERE rule IS NOT NULL"
)

_PER_FILE_SQL = """
per_file AS (
  SELECT source_file, count(*) AS lines,
         count_if(rule = 'duplicate_ticker_date') AS dup,
         count_if(rule = 'null_required_values') AS nul,
         count_if(rule = 'negative_or_zero_prices') AS neg,
         count_if(rule = 'price_relationship_invariants') AS inv
  FROM tagged GROUP BY source_file
), audit AS (
  SELECT source_file, 'schema_required_columns_present' AS check_name, 8::BIGINT AS rows_evaluated,
         0::BIGINT AS rows_failed, 'raise_if_missing' AS action FROM per_file
  UNION ALL SELECT source_file, 'duplicate_ticker_date', lines, dup, 'drop_duplicates' FROM per_file
  UNION ALL SELECT source_file, 'null_required_values', lines - dup, nul, 'drop_rows' FROM per_file
  UNION ALL SELECT source_file, 'negative_or_zero_prices', lines - dup - nul, neg, 'drop_rows' FROM per_file
  UNION ALL SELECT source_file, 'price_relationship_invariants', lines - dup - nul - neg, inv, 'drop_rows'
  FROM per_file
)
"""

AUDIT_BY_FILE_SQL = with_clean_bars(
    ", " + _PER_FILE_SQL + " SELECT source_file, check_name, rows_evaluated::BIGINT AS rows_evaluated,"
    " rows_failed::BIGINT AS rows_failed, action FROM audit"
)

VALIDATION_REPORT_SQL = with_clean_bars(
    ", "
    + _PER_FILE_SQL
    + """, prev AS (
  SELECT volume, close, date,
         lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close,
         lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date
  FROM clean_bars
)
SELECT check_name, sum(rows_evaluated)::BIGINT AS rows_evaluated, sum(rows_failed)::BIGINT AS rows_failed,
       action, DESCRIPTION_CASE AS description
FROM audit GROUP BY check_name, action
UNION ALL SELECT 'zero_volume_days', count(*), count_if(volume = 0), 'flag_only', 'ZERO_DESC' FROM prev
UNION ALL SELECT 'extreme_daily_returns_gt_50pct', count(prev_close),
       count_if(abs(close - prev_close) / prev_close * 100 > 50), 'flag_only', 'EXTREME_DESC' FROM prev
UNION ALL SELECT 'date_gap_above_5_calendar_days', count(prev_close),
       count_if(date - prev_date > 5), 'flag_only', 'GAP_DESC' FROM prev
"""
).replace(
    "DESCRIPTION_CASE",
    "CASE check_name " + " ".join(f"WHEN '{n}' THEN '{d}'" for n, _, d in HARD_CHECKS) + " END",
).replace("ZERO_DESC", ZERO_VOLUME_CHECK[1]).replace("EXTREME_DESC", EXTREME_RETURN_CHECK[1]).replace(
    "GAP_DESC", DATE_GAP_CHECK[1]
)

QUALITY_REPORT_SQL = with_clean_bars(
    """SELECT ticker, count(*)::BIGINT AS row_count, min(date) AS first_date, max(date) AS last_date,
       round_even(avg(close) * 100, 0) / 100 AS avg_close,
       CAST(round_even(avg(volume), 0) AS BIGINT) AS avg_volume
FROM clean_bars GROUP BY ticker"""
)
