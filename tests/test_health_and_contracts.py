"""Anomaly counts and contract violations on small hand-made rows."""

from barlake.operators import contracts, health

BARS_DDL = ("trade_type string, symbol string, interval string, ts_event long, ts_date date, source string, "
            "open double, high double, low double, close double, volume double")


def bars(spark, rows):
    return spark.createDataFrame(rows, BARS_DDL)


def test_null_prices_are_cells_and_zero_volumes_rows(spark):
    import datetime as dt

    d = dt.date(2025, 3, 1)
    df = bars(spark, [
        ("spot", "A", "1h", 1, d, "archive", 0.0, 2.0, 1.0, 1.5, 10.0),
        ("spot", "A", "1h", 2, d, "archive", 1.0, 0.0, 1.0, 1.5, 0.0),
        ("spot", "A", "1h", 3, d, "archive", 1.0, 2.0, 1.0, 1.5, 10.0),
    ])
    r = health.anomaly_report(df).first()
    assert (r.null_prices, r.zero_volumes, r.duplicate_timestamps, r.missing_days) == (2, 1, 0, 0)
    assert not r.is_clean


def test_nan_does_not_count_and_null_cells_add_up(spark):
    import datetime as dt

    d = dt.date(2025, 3, 1)
    nan = float("nan")
    df = bars(spark, [
        ("spot", "A", "1h", 1, d, "archive", None, None, 1.0, 0.0, None),
        ("spot", "A", "1h", 2, d, "archive", 0.0, 2.0, 1.0, nan, 0.0),
        ("spot", "A", "1h", 3, d, "archive", 1.0, 2.0, None, 1.5, nan),
    ])
    r = health.anomaly_report(df).first()
    assert r.null_prices == 5 and r.zero_volumes == 2


def test_duplicate_times_count_values_not_rows_and_intervals_do_not_collide(spark):
    import datetime as dt

    d = dt.date(2025, 3, 1)

    def row(iv, t):
        return ("spot", "A", iv, t, d, "archive", 1.0, 2.0, 0.5, 1.5, 1.0)

    df = bars(spark, [row("1h", 100), row("1h", 100), row("1h", 200), row("4h", 200)])
    got = {r.interval: r.duplicate_timestamps for r in health.duplicate_timestamps(df).collect()}
    assert got == {"1h": 1, "4h": 0}


def test_constant_close_has_no_outliers_and_other_symbols_stay_clean(spark):
    import datetime as dt

    d = dt.date(2025, 3, 1)
    rows = [("spot", "A", "1h", t, d, "archive", 1.0, 2.0, 0.5, 1.5, 1.0) for t in range(10)]
    rows += [("spot", "B", "1h", 1, d, "archive", 0.0, 2.0, 0.5, 1.5, 0.0)]
    df = bars(spark, rows)
    assert health.price_outliers(df).count() == 0
    got = {r.symbol: r.is_clean for r in health.anomaly_report(df).collect()}
    assert got == {"A": True, "B": False}


def test_outlier_found_beyond_three_stddevs(spark):
    import datetime as dt

    d = dt.date(2025, 3, 1)
    rows = [("um", "A", "1h", t, d, "archive", 1.0, 2.0, 0.5, 100.0, 1.0) for t in range(30)]
    rows += [("um", "A", "1h", 99, d, "archive", 1.0, 2.0, 0.5, 1000.0, 1.0)]
    out = health.price_outliers(bars(spark, rows)).collect()
    assert [r.ts_event for r in out] == [99] and out[0].z > 3


LINE_DDL = ("file_key string, line_no long, open_time string, open string, high string, low string, close string, "
            "volume string, close_time string, quote_volume string, count string, taker_buy_volume string, "
            "taker_buy_quote_volume string, ignore string")
SPOT_KEY = "data/spot/daily/klines/BTCUSDT/1h/BTCUSDT-1h-2025-03-01.zip"


def test_broken_prices_fail_five_rules_and_negative_volume_one(spark):
    lines = spark.createDataFrame([
        (SPOT_KEY, 1, "1740787200000", "45000.50", "44900", "45100", "45050", "10", "1740790799999", "1", "5",
         "1", "1", "0"),
        (SPOT_KEY, 2, "1740790800000", "45000", "45100", "44900", "45050", "-100", "1740794399999", "1", "5",
         "1", "1", "0"),
    ], LINE_DDL)
    got = {}
    for r in contracts.contract_rule_check(lines).collect():
        got.setdefault(r.line_no, set()).add(r.rule)
    assert got[1] == {"high_ge_open", "high_ge_close", "low_le_open", "low_le_close", "low_le_high"}
    assert got[2] == {"volume_ge_0"}
    assert contracts.contract_column_check(lines).count() == 0


def test_header_and_bad_cells_are_quarantined_with_sorted_reasons(spark):
    # Made-up lines: a header row and a row with an empty and a junk cell.
    lines = spark.createDataFrame([
        (SPOT_KEY, 0, "open_time", "open", "high", "low", "close", "volume", "close_time", "quote_volume", "count",
         "taker_buy_volume", "taker_buy_quote_volume", "ignore"),
        (SPOT_KEY, 1, "1740787200000", "", "2", "1", "1.5", "n/a", "1740790799999", "1", "5", "1", "1", "0"),
        (SPOT_KEY, 1, "1740787200000", "", "2", "1", "1.5", "n/a", "1740790799999", "1", "5", "1", "1", "0"),
        (SPOT_KEY, 2, "1740790800000", "1", "2", "1", "1.5", "3", "1740794399999", "1", "5", "1", "1", "0"),
    ], LINE_DDL)
    gate = {r.line_no: (r.status, r.reasons) for r in contracts.kline_contract_gate(lines).collect()}
    assert gate[2] == ("accepted", "")
    assert gate[1] == ("quarantined",
                       "high_ge_open,low_le_open,open:type,open_gt_0,volume:type,volume_ge_0")
    assert gate[0][0] == "quarantined" and "open_time:type" in gate[0][1]
    summary = contracts.contract_summary(lines).first()
    assert summary.row_count == 3 and not summary.passed


def test_duplicate_keys_counts_distinct_lines_sharing_a_key(spark):
    row = (SPOT_KEY, 1, "1740787200000", "1", "2", "1", "1.5", "3", "1740790799999", "1", "5", "1", "1", "0")
    lines = spark.createDataFrame([row, row, (SPOT_KEY, 2) + row[2:], (SPOT_KEY, 3, "1740790800000") + row[3:]],
                                  LINE_DDL)
    got = [(r.open_time, r.lines) for r in contracts.duplicate_keys(lines).collect()]
    assert got == [("1740787200000", 2)]
