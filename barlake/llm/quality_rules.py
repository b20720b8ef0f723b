"""Quality rules: a table of thresholds compiled into one Spark projection.

A rule names a measure of the text and the range its value must lie in.  :func:`apply_rules` turns a
table of rules into column expressions; all of them run in the scan's own tasks, without user functions
and without a shuffle.

Words are runs of anything but ASCII white space.  A word is repeated if it stands in a window of
``WINDOW_WORDS`` words that occurs again in the same text; windows are told apart by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_WORDS = 3
SYMBOLS = "#*$%&|<>"
SHOUTS = "!¡"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it with as was on be at by this are from "
    "der die und das den von zu mit sich des ist im nicht ein eine auf dem für "
    "le la les et des en un une du que est pour dans qui par sur pas plus au "
    "el los las y se del con una su por lo como más pero sus al"
).split()


class Rule(NamedTuple):
    """``low <= measure <= high``; an open end is None."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Texts that fail a base rule are rejected whatever the other rules say.
BASE_RULES = (Rule("n_words", low=50), Rule("repeated_share", high=0.5))
RULES = (
    Rule("n_words", high=1_000_000),
    Rule("mean_word_chars", low=2.5, high=12),
    Rule("symbol_share", high=0.1),
    Rule("shout_share", high=0.2),
    Rule("stop_word_share", low=0.06),
    Rule("letter_word_share", low=0.7),
    Rule("repeated_line_share", high=0.5),
    Rule("bullet_line_share", high=0.9),
    Rule("ellipsis_line_share", high=0.3),
)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _count(items: Column, test: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, test)).cast("long")


def repeated_words(words: Column) -> Column:
    """Words that stand in a window found twice or more, the first one included.

    Equal windows become neighbours by sorting; over the sorted places of those that have an equal
    neighbour, each window adds the words that the one before it does not cover.
    """
    window = lambda at: F.xxhash64(*[F.get(words, at + i) for i in range(WINDOW_WORDS)])
    places = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)

    def repeats(windows: Column) -> Column:
        same = lambda x, at: F.get(windows, at)["hash"].eqNullSafe(x["hash"])
        return F.filter(windows, lambda x, at: same(x, at + 1) | same(x, at - 1))

    found = _with(F.sort_array(F.transform(places, lambda at: F.struct(window(at).alias("hash"), at.alias("at")))), repeats)
    covered = F.aggregate(
        F.sort_array(found["at"]),
        F.struct(F.lit(-WINDOW_WORDS).alias("before"), F.lit(0).cast("long").alias("n")),
        lambda sums, at: F.struct(at.alias("before"), (sums["n"] + F.least(F.lit(WINDOW_WORDS), at - sums["before"])).alias("n")),
        lambda sums: sums["n"],
    )
    return F.when(F.size(words) >= WINDOW_WORDS, covered).otherwise(F.lit(0).cast("long"))


def _written_forms(words: Sequence[str]) -> list[str]:
    """Words as they stand in a sentence: small or with a capital, alone or before a mark."""
    return [form + mark for word in words for form in dict.fromkeys((word, word.capitalize())) for mark in ("", ",", ".")]


def _share(part: Column, whole: Column) -> Column:
    """``part / whole``, 0 for an empty text."""
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _fails(rules: Sequence[Rule], measures: dict[str, Column]) -> Column:
    """Names of the measures outside their range."""
    found = []
    for rule in rules:
        value = measures[rule.measure]
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        found.append(F.when(outside, F.lit(rule.measure)))
    return F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")


def apply_rules(
    documents: DataFrame, rules: Sequence[Rule] = RULES, base_rules: Sequence[Rule] = BASE_RULES, *, doc_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Counts, measures and verdict of every document row.

    Returns ``doc``, the counts ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``, the
    measures that rules can name, ``base_fails`` and ``fails`` (measures outside their range) and ``kept``,
    true if both are empty.  Null and empty texts have no words, so they fail the default rule on length;
    repeated rows repeat their result, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.struct(
        F.array_remove(F.split(text, r"\s+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(f"[{SHOUTS}]")).cast("long").alias("n_shouts"),
    )

    def numbers(found: Column) -> Column:
        words, lines = found["words"], found["lines"]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            found["n_symbols"].alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _with(words, repeated_words).alias("n_repeat_words"),
            found["n_shouts"].alias("n_shouts"),
            F.size(lines).cast("long").alias("n_lines"),
            _count(words, lambda w: w.isin(_written_forms(STOP_WORDS))).alias("n_stop_words"),
            _count(words, lambda w: w.rlike(r"\p{L}")).alias("n_letter_words"),
            _count(lines, lambda line: line.rlike(r"^\s*[-*•]")).alias("n_bullet_lines"),
            _count(lines, lambda line: line.rlike(r"(\.\.\.|…)\s*$")).alias("n_ellipsis_lines"),
        )

    counted = documents.select(F.col(doc_col).alias("doc"), F.inline(F.transform(F.array(found), numbers)))
    n, lines = F.col("n_words"), F.col("n_lines")
    measures = {
        "mean_word_chars": _share(F.col("word_chars"), n),
        "symbol_share": _share(F.col("n_symbols"), n),
        "shout_share": _share(F.col("n_shouts"), n),
        "stop_word_share": _share(F.col("n_stop_words"), n),
        "letter_word_share": _share(F.col("n_letter_words"), n),
        "repeated_share": _share(F.col("n_repeat_words"), n),
        "repeated_line_share": _share(F.col("n_dup_lines"), lines),
        "bullet_line_share": _share(F.col("n_bullet_lines"), lines),
        "ellipsis_line_share": _share(F.col("n_ellipsis_lines"), lines),
    }
    named = {**measures, "n_words": n}
    return (
        counted.select("*", *[value.alias(name) for name, value in measures.items()], _fails(base_rules, named).alias("base_fails"), _fails(rules, named).alias("fails"))
        .withColumn("kept", (F.size("base_fails") == 0) & (F.size("fails") == 0))
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether the default rules keep it."""
    ruled = apply_rules(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return ruled.select(
        F.col("doc").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.size("base_fails") > 0).alias("base_failed"), "kept", F.array_join("fails", ",").alias("fails"),
    )
