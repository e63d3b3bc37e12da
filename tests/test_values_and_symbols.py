"""Parsing rules on small hand-made rows, including odd values."""

import pytest
from pyspark.sql import functions as F

from barlake.functions import values as v
from barlake.functions.symbols import cm_fields, market_fields, spot_fields, um_fields
from barlake.operators.symbols import filter_bucket


def test_lenient_numbers(spark):
    rows = [("12",), (" 7\r",), ("1.5",), ("-3e2",), ("",), ("n/a",), ("NaN",), (None,), ("99999999999999999999",)]
    df = spark.createDataFrame(rows, "t string").select(
        "t", v.integer_or_null("t").alias("i"), v.decimal_or_null("t").alias("d"))
    got = {r.t: (r.i, r.d) for r in df.collect()}
    assert got["12"] == (12, 12.0)
    assert got[" 7\r"] == (7, 7.0)
    assert got["1.5"] == (None, 1.5)
    assert got["-3e2"] == (None, -300.0)
    assert got[""] == (None, None) and got["n/a"] == (None, None) and got["NaN"] == (None, None)
    assert got[None] == (None, None)
    assert got["99999999999999999999"][0] is None


def test_unit_decided_per_value_and_utc_day(spark):
    df = spark.createDataFrame([(1502928000000,), (1778198400018655,)], "t long").select(
        v.to_micros("t").alias("us")).withColumn("day", v.utc_day_of_micros("us"))
    got = [(r.us, str(r.day)) for r in df.collect()]
    assert got == [(1502928000000000, "2017-08-17"), (1778198400018655, "2026-05-08")]


def test_maker_flag_and_side(spark):
    rows = [("True",), ("false",), ("TRUE",), ("1",), ("0",), ("false ",), ("",), (None,)]
    df = spark.createDataFrame(rows, "m string").select("m", v.maker_flag("m").alias("f")).withColumn(
        "side", v.taker_side("f"))
    got = {r.m: (r.f, r.side) for r in df.collect()}
    assert got["True"] == (1, "sell") and got["false"] == (0, "buy") and got["TRUE"] == (1, "sell")
    assert got["1"] == (1, "sell") and got["0"] == (0, "buy")
    assert got["false "] == (None, None) and got[""] == (None, None) and got[None] == (None, None)


SPOT = {
    "BTCUSDT": ("BTC", "USDT", False, False), "ETHBTC": ("ETH", "BTC", False, False),
    "JUPUSDT": ("JUP", "USDT", False, False), "SYRUPUSDT": ("SYRUP", "USDT", False, False),
    "BTCU": ("BTC", "U", False, False), "BTCEURI": ("BTC", "EURI", False, False),
    "XRPRLUSD": ("XRP", "RLUSD", False, False), "BTCUSD1": ("BTC", "USD1", False, False),
    "BTCUSDSOLD": ("BTC", "USDSOLD", False, False), "BTCPAX": ("BTC", "PAX", False, False),
    "币安人生USDT": ("币安人生", "USDT", False, False),
    "BNBUPUSDT": ("BNBUP", "USDT", True, False), "BTCDOWNUSDT": ("BTCDOWN", "USDT", True, False),
    "USDCUSDT": ("USDC", "USDT", False, True), "USDSBUSDT": ("USDSB", "USDT", False, True),
    "SUSDUSDT": ("SUSD", "USDT", False, True), "USDSBUSDSOLD": ("USDSB", "USDSOLD", False, True),
    "ADAEUR": ("ADA", "EUR", False, False), "ARBIDR": ("ARB", "IDR", False, False),
    "BNBUSD": ("BNB", "USD", False, False), "USDTUSD": ("USDT", "USD", False, False),
    "LUNAUSDT_SETTLED": ("LUNA", "USDT", False, False), "LUNAUSDT_SETTLED1": ("LUNA", "USDT", False, False),
    "XYZABC": (None, None, None, None), "USDT": (None, None, None, None),
}


def test_spot_vectors(spark):
    df = spark.createDataFrame([(s,) for s in SPOT], "symbol string")
    f = spot_fields("symbol")
    out = df.select("symbol", *[f[k].alias(k) for k in ("base_asset", "quote_asset", "is_leverage", "is_stable_pair")])
    got = {r.symbol: (r.base_asset, r.quote_asset, r.is_leverage, r.is_stable_pair) for r in out.collect()}
    assert got == SPOT


@pytest.mark.parametrize("symbol,expected", [
    ("BTCUSDT", ("BTC", "USDT", "perpetual")), ("AERGOUSDTSETTLED", ("AERGO", "USDT", "perpetual")),
    ("ICPUSDT_SETTLED", ("ICP", "USDT", "perpetual")), ("ICPUSDT_SETTLED1", ("ICP", "USDT", "perpetual")),
    ("ETHUSDT_240927", ("ETH", "USDT", "delivery")),
])
def test_um_vectors(spark, symbol, expected):
    f = um_fields("symbol")
    r = spark.createDataFrame([(symbol,)], "symbol string").select(
        f["base_asset"], f["quote_asset"], f["contract_type"]).first()
    assert tuple(r) == expected


@pytest.mark.parametrize("symbol,expected", [
    ("BTCUSD_PERP", ("BTC", "USD", "perpetual")), ("BTCUSD_PERP_SETTLED2", ("BTC", "USD", "perpetual")),
    ("ETHUSD_240927", ("ETH", "USD", "delivery")), ("BTCUSD", (None, None, None)),
    ("BTCUSD_FOO", (None, None, None)), ("USD_PERP", (None, None, None)),
])
def test_cm_vectors(spark, symbol, expected):
    f = cm_fields("symbol")
    r = spark.createDataFrame([(symbol,)], "symbol string").select(
        f["base_asset"], f["quote_asset"], f["contract_type"]).first()
    assert tuple(r) == expected


def test_spot_filter_keeps_only_plain_usdt_pair(spark):
    df = spark.createDataFrame([(s,) for s in ("ETHBTC", "BNBUPUSDT", "BTCUSDT", "USDCUSDT")], "symbol string")
    df = df.withColumn("trade_type", F.lit("spot")).withColumns(market_fields("trade_type", "symbol"))
    out = df.select("symbol", filter_bucket("trade_type").alias("b")).where("b = 'matched'")
    assert [r.symbol for r in out.collect()] == ["BTCUSDT"]
