"""Contracts for any table: columns, types, key and row rules, passed as data."""

from __future__ import annotations

import operator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.values import decimal_or_null, integer_or_null
from barlake.operators.row_rules import broken_rules

TYPES = {"text": "string", "integer": "bigint", "decimal": "double"}
PARSERS = {"text": F.col, "integer": integer_or_null, "decimal": decimal_or_null}
COMPARISONS = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le, "==": operator.eq,
               "!=": operator.ne}


@dataclass(frozen=True)
class TableContract:
    """``columns`` maps names to 'text', 'integer' or 'decimal'; ``rules`` maps names
    to (column, comparison, column or number), or to any condition over the columns
    as SQL text."""

    name: str
    columns: dict[str, str]
    key: tuple[str, ...]
    nullable: frozenset[str] = frozenset()
    rules: dict[str, tuple[str, str, str | float] | str] = field(default_factory=dict)

    def __post_init__(self):
        if not self.columns or not self.key:
            raise ValueError(f"contract {self.name} needs columns and a key")
        if missing := set(self.key) - set(self.columns):
            raise ValueError(f"contract {self.name} has key columns it doesn't list: {sorted(missing)}")


def check_table(rows: DataFrame, contract: TableContract) -> DataFrame:
    """Violations per subject and reason: absent columns and their values, NULL and
    unparsable cells, broken rules, and rows that share a key."""
    there = set(rows.columns)

    def value(name: str | float) -> Column:
        if not isinstance(name, str):
            return F.lit(name)
        return PARSERS[contract.columns[name]](name) if name in there else F.lit(None)

    counts: list[tuple[str, str, Column]] = []
    for name, kind in contract.columns.items():
        required = name not in contract.nullable
        if name not in there:
            counts += [(name, "absent_column", F.lit(1))] + [(name, "absent_value", F.count(F.lit(1)))] * required
            continue
        counts += [(name, "null", F.count_if(F.col(name).isNull()))] * required
        counts.append((name, "type", F.count_if(F.col(name).isNotNull() & value(name).isNull())))
    conditions = {name: rule for name, rule in contract.rules.items() if isinstance(rule, str)}
    for name, (left, comparison, right) in ((n, r) for n, r in contract.rules.items() if n not in conditions):
        holds = COMPARISONS[comparison](value(left), value(right))
        counts.append((name, "rule", F.count_if(~F.coalesce(holds, F.lit(False)))))

    def labelled(subject: str, reason: str, amount: Column) -> Column:
        return F.struct(F.lit(contract.name).alias("contract"), F.lit(subject).alias("subject"),
                        F.lit(reason).alias("reason"), amount.cast("bigint").alias("violations"))

    found = rows.agg(*[amount.alias(f"n{i}") for i, (*_, amount) in enumerate(counts)])
    found = found.select(F.inline(F.array(*[labelled(s, r, F.col(f"n{i}")) for i, (s, r, _) in enumerate(counts)])))
    if conditions:
        typed = rows.select(*[value(name).cast(TYPES[kind]).alias(name) for name, kind in contract.columns.items()])
        broken = broken_rules(typed, conditions, ()).groupBy("rule").agg(F.count(F.lit(1)).alias("n"))
        found = found.unionByName(broken.select(F.lit(contract.name).alias("contract"), F.col("rule").alias("subject"),
                                                F.lit("rule").alias("reason"), F.col("n").alias("violations")))
    if there >= set(contract.key):
        shared = rows.dropna(subset=list(contract.key)).groupBy(*contract.key).agg(F.count(F.lit(1)).alias("n"))
        repeats = F.coalesce(F.sum("n"), F.lit(0))
        found = found.unionByName(shared.where("n > 1").agg(
            labelled(",".join(contract.key), "duplicate_key", repeats).alias("x")).select("x.*"))
    return found.where("violations > 0")
