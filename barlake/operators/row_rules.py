"""Row conditions that a user passes as data: SQL text over the columns of a table.

A rule holds on a row only if its condition is true. False, unknown (a NULL or NaN
in it) and failing (a division by zero, text that is no number) all break it, each
for that rule and row alone. Conditions are checked against the table's columns
before any row is read, and all of them run in one pass.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from barlake.functions import sqltext as sq
from barlake.functions.values import decimal_of_stripped, integer_of_stripped, is_integer_text, stripped
from barlake.operators.normalize import distinct_lines
from barlake.sources.files import BAR_FIELDS

WHOLE_NUMBERS = ("open_time", "close_time", "count")

# Signs of odd bars that the fixed contracts do not look for.
ODD_BAR_RULES = {
    "narrow_range": "high - low < 0.5 * open",
    "trade_size": "volume / count > 0",
    "short_note": "length(ignore) <= 20",
}


def holds(condition: str) -> Column:
    """Whether ``condition`` is true, as a column that is never NULL and never fails."""
    # try_add gives NULL if either of two intervals cannot be computed, for whatever reason.
    return F.expr(f"coalesce(try_add(make_ym_interval(0, int({condition}\n)), make_ym_interval(0, 0)) "
                  "= make_ym_interval(0, 1), false)")


def refuse_unfit(rows: DataFrame, rules: dict[str, str]) -> None:
    """Raise for a condition that names an unknown column, cannot be parsed, or is
    not a yes-or-no question. Reads no rows."""
    for name, condition in rules.items():
        try:
            kind = rows.select(F.expr(condition)).schema[0].dataType
        except (AnalysisException, ParseException) as error:
            raise ValueError(f"rule {name} does not fit the table: {error}") from error
        if not isinstance(kind, BooleanType):
            raise ValueError(f"rule {name} is a {kind.simpleString()}, not a condition")


def broken_rules(rows: DataFrame, rules: dict[str, str], key: tuple[str, ...]) -> DataFrame:
    """One row per row of the table and rule that it breaks: the ``key`` columns and
    ``rule``. NaN in a column counts as NULL."""
    floats = {c: F.nanvl(c, F.lit(None).cast(kind)) for c, kind in rows.dtypes if kind in ("double", "float")}
    rows = rows.withColumns(floats)
    refuse_unfit(rows, rules)
    if not rules:
        return rows.select(*key, F.lit("").alias("rule")).limit(0)
    names = F.array_compact(F.array(*[F.when(~holds(condition), F.lit(name)) for name, condition in rules.items()]))
    return rows.select(*key, F.explode(names).alias("rule"))


def numbered_lines(kline_lines: DataFrame) -> DataFrame:
    """Distinct bar lines (headers dropped) with their fields as numbers, NULL where
    text is none; ``file_key`` and ``ignore`` stay text."""
    numbers = [f for f in BAR_FIELDS if f != "ignore"]
    lines = distinct_lines(kline_lines, BAR_FIELDS).where(is_integer_text("open_time"))
    lines = lines.withColumns({f: stripped(f) for f in numbers})
    return lines.withColumns({f: (integer_of_stripped(f).cast("double") if f in WHOLE_NUMBERS else decimal_of_stripped(f))
                              for f in numbers})


def check_bar_lines(kline_lines: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Every bar line and rule that it breaks: (file_key, line_no, rule)."""
    return broken_rules(numbered_lines(kline_lines), rules, ("file_key", "line_no"))


# Reference SQL (DuckDB): the lines that break the rules for odd bars.
ODD_BARS_SQL = f"""
WITH p AS (
  SELECT DISTINCT file_key, line_no, ignore, {sq.decimal('high')} AS high, {sq.decimal('low')} AS low,
    {sq.decimal('open')} AS open, {sq.decimal('volume')} AS volume, CAST({sq.integer('count')} AS DOUBLE) AS trades
  FROM kline_lines WHERE {sq.is_integer('open_time')})
SELECT file_key, line_no, 'narrow_range' AS rule FROM p WHERE NOT coalesce(high - low < 0.5 * open, false)
UNION ALL SELECT file_key, line_no, 'trade_size' FROM p WHERE NOT coalesce(volume / nullif(trades, 0) > 0, false)
UNION ALL SELECT file_key, line_no, 'short_note' FROM p WHERE NOT coalesce(length(ignore) <= 20, false)
"""
