"""Data contracts for Bronze bar lines: column types, non-null columns and named
row rules per market.

Each line is checked once, in the scanning task, into two arrays of violations;
the checks, the per-file summary and the load gate are all read off those
arrays, so no check needs a shuffle of its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions import sqltext as sq
from barlake.functions.values import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    decimal_of_stripped,
    integer_of_stripped,
    stripped,
    usable,
)
from barlake.operators.normalize import distinct_lines, with_path_columns


@dataclass(frozen=True)
class BarContract:
    """Column kinds of the bar contract, keyed by contract column name, with the
    Bronze field each reads; none of them is nullable."""

    integer_columns: dict[str, str] = field(default_factory=lambda: {
        "open_time": "open_time", "close_time": "close_time", "num_trades": "count"})
    decimal_columns: tuple[str, ...] = ("open", "high", "low", "close", "volume", "quote_volume", "taker_buy_volume",
                                        "taker_buy_quote_volume")
    nullable: tuple[str, ...] = ()


BAR_CONTRACT = BarContract()


def _v(name: str) -> Column:
    return F.col(f"_n_{name}")


# Named row rules of the spot and USD-margined bar contracts, as
# (left value, comparison, right value or number). A NULL or NaN operand is a
# violation.
RULES: dict[str, tuple[str, str, str | int]] = {
    "open_gt_0": ("open", ">", 0),
    "close_gt_0": ("close", ">", 0),
    "high_ge_open": ("high", ">=", "open"),
    "high_ge_close": ("high", ">=", "close"),
    "high_ge_low": ("high", ">=", "low"),
    "low_le_open": ("low", "<=", "open"),
    "low_le_close": ("low", "<=", "close"),
    "low_le_high": ("low", "<=", "high"),
    "volume_ge_0": ("volume", ">=", 0),
    "quote_volume_ge_0": ("quote_volume", ">=", 0),
    "close_time_gt_open_time": ("close_time", ">", "open_time"),
}

_COMPARISONS = {
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
    "<=": lambda a, b: a <= b,
}


def rule_holds(name: str) -> Column:
    """True only when the rule's comparison is true and no operand is NULL or NaN."""
    left, op, right = RULES[name]
    operands = [_v(left)] + ([_v(right)] if isinstance(right, str) else [])
    result = _COMPARISONS[op](_v(left), _v(right) if isinstance(right, str) else F.lit(right))
    for o in operands:
        result = result & usable(o)
    return F.coalesce(result, F.lit(False))


RULES_BY_MARKET = {
    "spot": ("open_gt_0", "close_gt_0", "high_ge_open", "high_ge_close", "low_le_open", "low_le_close",
             "low_le_high", "volume_ge_0", "quote_volume_ge_0", "close_time_gt_open_time"),
    "um": ("open_gt_0", "close_gt_0", "high_ge_low", "volume_ge_0"),
    "cm": (),
}

def _checked_columns(contract: BarContract) -> list[tuple[str, str, str]]:
    """(contract column, Bronze field, kind) for every checked column."""
    out = [(name, src, "integer") for name, src in contract.integer_columns.items()]
    return out + [(name, name, "decimal") for name in contract.decimal_columns]


def _applicable_rules() -> list[tuple[str, list[str]]]:
    return [(name, [m for m, rules in RULES_BY_MARKET.items() if name in rules]) for name in RULES
            if any(name in rules for rules in RULES_BY_MARKET.values())]


def checked_lines(kline_lines: DataFrame, contract: BarContract = BAR_CONTRACT) -> DataFrame:
    """Distinct bar lines with one reason column per checked cell (``_c_<column>``:
    NULL, 'null' or 'type') and one flag per applicable rule (``_r_<rule>``:
    true when violated). Plain column expressions only, in staged projections,
    so everything runs in generated code."""
    fields = sorted({src for _, src, _ in _checked_columns(contract)})
    lines = with_path_columns(distinct_lines(kline_lines, tuple(fields)))
    stripped_cols = {f"_s_{f}": stripped(f) for f in fields}
    lines = lines.withColumns(stripped_cols)
    reasons = {}
    for name, src, kind in _checked_columns(contract):
        text = F.col(f"_s_{src}")
        ok = text.rlike(INTEGER_PATTERN if kind == "integer" else DECIMAL_PATTERN)
        null_reason = F.lit(None).cast("string") if name in contract.nullable else F.lit("null")
        reasons[f"_c_{name}"] = F.when(F.col(src).isNull(), null_reason).when(~ok, F.lit("type"))
    parsed = {f"_n_{c}": decimal_of_stripped(f"_s_{c}") for c in contract.decimal_columns}
    parsed["_n_open_time"] = integer_of_stripped("_s_open_time")
    parsed["_n_close_time"] = integer_of_stripped("_s_close_time")
    parsed["_is_bar"] = F.col("_s_open_time").rlike(INTEGER_PATTERN)
    lines = lines.withColumns({**reasons, **parsed})
    flags = {}
    for name, markets in _applicable_rules():
        applies = F.col("trade_type").isin(*markets) & F.coalesce(F.col("_is_bar"), F.lit(False))
        flags[f"_r_{name}"] = applies & ~rule_holds(name)
    return lines.withColumns(flags).drop(*stripped_cols, *parsed)


def _violation_count(contract: BarContract) -> Column:
    total = None
    for name, _, _ in _checked_columns(contract):
        term = F.when(F.col(f"_c_{name}").isNotNull(), F.lit(1)).otherwise(F.lit(0))
        total = term if total is None else total + term
    for name, _ in _applicable_rules():
        total = total + F.when(F.col(f"_r_{name}"), F.lit(1)).otherwise(F.lit(0))
    return total


def contract_column_check(kline_lines: DataFrame, contract: BarContract = BAR_CONTRACT) -> DataFrame:
    """One row per bad cell: 'null' for NULL text, 'type' for text that does not parse."""
    c = checked_lines(kline_lines, contract)
    cells = F.array(*[F.struct(F.lit(name).alias("column"), F.col(f"_c_{name}").alias("reason"),
                               F.col(src).alias("value")) for name, src, _ in _checked_columns(contract)])
    e = c.select("file_key", "line_no", F.explode(cells).alias("v")).where(F.col("v.reason").isNotNull())
    return e.select("file_key", "line_no", F.col("v.column").alias("column"), F.col("v.reason").alias("reason"),
                    F.col("v.value").alias("value"))


def contract_rule_check(kline_lines: DataFrame, contract: BarContract = BAR_CONTRACT) -> DataFrame:
    """One row per (line, rule) whose result is false or unknown."""
    c = checked_lines(kline_lines, contract)
    names = F.array(*[F.when(F.col(f"_r_{name}"), F.lit(name)) for name, _ in _applicable_rules()])
    return c.select("file_key", "line_no", F.explode(names).alias("rule")).where(F.col("rule").isNotNull())


def contract_summary(kline_lines: DataFrame, contract: BarContract = BAR_CONTRACT) -> DataFrame:
    """Per file: distinct lines, column plus rule violations, and pass flag."""
    c = checked_lines(kline_lines, contract)
    g = c.groupBy("file_key").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(_violation_count(contract)).cast("bigint").alias("error_count"),
    )
    return g.withColumn("passed", F.col("error_count") == 0)


def gate_reasons(contract: BarContract = BAR_CONTRACT) -> Column:
    """Sorted, comma-joined violation names of a checked line ('' when none).

    The candidates are fixed, so they are put in order once, here: a column
    contributes at most one '<column>:<reason>', and ':' sorts before any
    letter, digit or '_' that could follow a shared prefix, so ordering by
    '<column>:' and rule name equals ordering the final strings.
    """
    items = [(f"{name}:", F.concat(F.lit(f"{name}:"), F.col(f"_c_{name}"))) for name, _, _ in _checked_columns(contract)]
    items += [(name, F.when(F.col(f"_r_{name}"), F.lit(name))) for name, _ in _applicable_rules()]
    return F.concat_ws(",", *[expr for _, expr in sorted(items, key=lambda kv: kv[0])])


def kline_contract_gate(kline_lines: DataFrame, contract: BarContract = BAR_CONTRACT,
                        keep_fields: bool = False) -> DataFrame:
    """Verdict per distinct line: 'accepted' with no reasons, or 'quarantined'
    with its sorted distinct violation names ('<column>:<reason>' and rule names)."""
    c = checked_lines(kline_lines, contract)
    out = c.withColumn("reasons", gate_reasons(contract)).withColumn(
        "status", F.when(F.col("reasons") == "", F.lit("accepted")).otherwise(F.lit("quarantined")))
    if keep_fields:
        helper = [x for x in out.columns if x.startswith(("_c_", "_r_"))]
        return out.drop(*helper, "trade_type", "symbol", "interval")
    return out.select("file_key", "line_no", "status", "reasons")


def duplicate_keys(kline_lines: DataFrame, key: tuple[str, ...] = ("file_key", "open_time")) -> DataFrame:
    """Opt-in uniqueness check of the contract's key: one row per key value
    held by more than one distinct line, with how many lines hold it."""
    lines = distinct_lines(kline_lines, tuple(c for c in key if c not in ("file_key", "line_no")))
    return lines.groupBy(*key).agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") > 1)


# ---- reference SQL (DuckDB) -------------------------------------------------------

def _cell(column: str, src: str, kind: str) -> str:
    ok = sq.is_integer(src) if kind == "integer" else sq.is_decimal(src)
    return (f"SELECT file_key, line_no, '{column}' AS \"column\", CASE WHEN {src} IS NULL THEN 'null' ELSE 'type' END "
            f"AS reason, {src} AS value FROM l WHERE {src} IS NULL OR NOT {ok}")


_COLUMN_CELLS = " UNION ALL ".join(
    [_cell(c, s, "integer") for c, s in (("open_time", "open_time"), ("close_time", "close_time"),
                                          ("num_trades", "count"))]
    + [_cell(c, c, "decimal") for c in ("open", "high", "low", "close", "volume", "quote_volume", "taker_buy_volume",
                                        "taker_buy_quote_volume")])

CONTRACT_COLUMN_CHECK_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM kline_lines)
{_COLUMN_CELLS}
"""


def _rule_sql(name: str) -> str:
    left, op, right = RULES[name]
    r = f"n_{right}" if isinstance(right, str) else str(right)
    operands = [f"n_{left}"] + ([r] if isinstance(right, str) else [])
    ok = " AND ".join([f"{o} IS NOT NULL AND NOT isnan({o})" for o in operands] + [f"n_{left} {op} {r}"])
    markets = ", ".join(f"'{m}'" for m, rules in RULES_BY_MARKET.items() if name in rules)
    return f"SELECT file_key, line_no, '{name}' AS rule FROM p WHERE trade_type IN ({markets}) AND NOT ({ok})"


RULE_LINES_CTE = f"""
l AS (SELECT DISTINCT * FROM kline_lines),
p AS (
  SELECT file_key, line_no, {sq.path_market('file_key')} AS trade_type,
    {', '.join(f"{sq.decimal(c)} AS n_{c}" for c in ('open', 'high', 'low', 'close', 'volume', 'quote_volume'))},
    CAST({sq.integer('open_time')} AS DOUBLE) AS n_open_time, CAST({sq.integer('close_time')} AS DOUBLE) AS n_close_time
  FROM l WHERE {sq.is_integer('open_time')})
"""

CONTRACT_RULE_CHECK_SQL = "WITH " + RULE_LINES_CTE + " UNION ALL ".join(
    _rule_sql(n) for n in RULES if any(n in r for r in RULES_BY_MARKET.values()))

CONTRACT_SUMMARY_SQL = f"""
WITH cc AS ({CONTRACT_COLUMN_CHECK_SQL}), rc AS ({CONTRACT_RULE_CHECK_SQL}),
f AS (SELECT file_key, count(DISTINCT line_no) AS row_count FROM kline_lines GROUP BY 1),
e AS (SELECT file_key, count(*) AS n FROM (SELECT file_key FROM cc UNION ALL SELECT file_key FROM rc) GROUP BY 1)
SELECT f.file_key, f.row_count, coalesce(e.n, 0) AS error_count, coalesce(e.n, 0) = 0 AS passed
FROM f LEFT JOIN e USING (file_key)
"""

KLINE_CONTRACT_GATE_SQL = f"""
WITH cc AS ({CONTRACT_COLUMN_CHECK_SQL}), rc AS ({CONTRACT_RULE_CHECK_SQL}),
names AS (SELECT file_key, line_no, "column" || ':' || reason AS name FROM cc
          UNION SELECT file_key, line_no, rule FROM rc),
r AS (SELECT file_key, line_no, string_agg(name, ',' ORDER BY name) AS reasons FROM names GROUP BY ALL),
k AS (SELECT DISTINCT file_key, line_no FROM kline_lines)
SELECT k.file_key, k.line_no, CASE WHEN r.reasons IS NULL THEN 'accepted' ELSE 'quarantined' END AS status,
  coalesce(r.reasons, '') AS reasons
FROM k LEFT JOIN r USING (file_key, line_no)
"""
