"""Conditions passed as data, on small hand-made rows."""

import pytest

from barlake.operators.row_rules import broken_rules, refuse_unfit
from barlake.operators.table_contract import TableContract, check_table

DDL = "id int, high double, low double, open double, note string"
ROWS = [(1, 3.0, 1.0, 8.0, "fine"), (2, 9.0, 1.0, 8.0, None), (3, None, 1.0, 8.0, "x"), (4, float("nan"), 1.0, 0.0, "12"), (5, 1.0, 1.0, 0.0, "")]


def broken(spark, **rules):
    return sorted(tuple(r) for r in broken_rules(spark.createDataFrame(ROWS, DDL), rules, ("id",)).collect())


def test_any_condition_over_the_columns(spark):
    assert broken(spark, narrow="high - low < 0.5 * open", noted="note <> '' AND NOT note LIKE '1%' OR open = 0 -- made up") == [
        (2, "narrow"), (2, "noted"), (3, "narrow"), (4, "narrow"), (5, "narrow")]


@pytest.mark.parametrize("condition,rows", [
    ("high / open > 0", [3, 4, 5]), ("CAST(note AS INT) = 12", [1, 2, 3, 5]), ("raise_error(note) IS NULL", [1, 2, 3, 4, 5]),
    ("element_at(array(1, 2), id) > 0", [3, 4, 5]), ("CAST(id * 1000000000 AS INT) > 0", [3, 4, 5])])
def test_a_failing_condition_breaks_its_own_rule_only(spark, condition, rows):
    assert broken(spark, other="id <> 1", failing=condition) == sorted([(1, "other")] + [(i, "failing") for i in rows])


@pytest.mark.parametrize("condition", ["venue_id > 0", "high >", "high + low", "sum(high) > nothing"])
def test_unfit_conditions_are_refused_before_any_row_is_read(spark, condition):
    unreadable = spark.createDataFrame(ROWS, DDL).selectExpr("*", "raise_error('read') AS trap")
    with pytest.raises(ValueError, match="rule odd"):
        refuse_unfit(unreadable, {"fine": "high > 0", "odd": condition})


def test_no_rules_and_no_rows(spark):
    assert broken(spark) == []
    assert broken_rules(spark.createDataFrame([], DDL), {"a": "high > 0"}, ("id",)).collect() == []


def test_contract_with_conditions(spark):
    lines = spark.createDataFrame([("1", "5", "2"), ("2", "5", "0"), ("3", "x", "1"), ("4", "-9", "3")], "id string, total string, count string")
    contract = TableContract("sizes", {"id": "integer", "total": "decimal", "count": "integer", "venue": "text"}, ("id",),
                             nullable=frozenset(["total", "venue"]), rules={"size": "total / count > 1", "venue": "venue IS NULL"})
    got = {(r.subject, r.reason): r.violations for r in check_table(lines, contract).collect()}
    assert got == {("venue", "absent_column"): 1, ("total", "type"): 1, ("size", "rule"): 3}
