"""Archive layout: markets, exchanges, intervals and path parsing.

Archive keys look like
``data/<spot|futures/um|futures/cm>/<daily|monthly>/<data type>/<SYMBOL>/[<interval>/]<file>``
and file names end in ``-<YYYY-MM-DD>.zip`` (daily) or ``-<YYYY-MM>.zip`` (monthly).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.values import col

MARKETS = ("spot", "um", "cm")

# Exchange name written into every stored row, by market.
EXCHANGE_BY_MARKET = {"spot": "arcex", "um": "arcex-futures", "cm": "arcex-delivery"}

# Bar interval lengths in milliseconds.
INTERVAL_MS = {
    "1s": 1_000,
    "1m": 60_000,
    "3m": 180_000,
    "5m": 300_000,
    "15m": 900_000,
    "30m": 1_800_000,
    "1h": 3_600_000,
    "2h": 7_200_000,
    "4h": 14_400_000,
    "6h": 21_600_000,
    "8h": 28_800_000,
    "12h": 43_200_000,
    "1d": 86_400_000,
    "3d": 259_200_000,
    "1w": 604_800_000,
}

# Data types that the archive files under a bar interval folder.
KLINE_DATA_TYPES = ("klines", "indexPriceKlines", "markPriceKlines", "premiumIndexKlines")

DAY_IN_NAME = r"-([0-9]{4}-[0-9]{2}-[0-9]{2})\.zip$"
# The period of a data file or of its sidecar: the date just before ".zip".
PERIOD_IN_NAME = r"-([0-9]{4}-[0-9]{2}(-[0-9]{2})?)\.zip"


def path_segments(path: str | Column) -> Column:
    """The path's folders from its archive root ('data/...') on, split at '/'.
    Local paths may carry a folder or URI prefix before the first '/data/'."""
    p = col(path)
    at = F.instr(p, "/data/")
    rel = F.when(p.startswith("data/"), p).when(at > 0, F.substring(p, at + F.lit(1), F.lit(1 << 30)))
    return F.split(rel, "/")


def exchange_of(trade_type: str | Column) -> Column:
    t = col(trade_type)
    expr = F.when(t == "spot", F.lit(EXCHANGE_BY_MARKET["spot"]))
    for market in ("um", "cm"):
        expr = expr.when(t == market, F.lit(EXCHANGE_BY_MARKET[market]))
    return expr


def interval_ms_of(interval: str | Column) -> Column:
    i = col(interval)
    expr = None
    for name, ms in INTERVAL_MS.items():
        expr = F.when(i == name, F.lit(ms).cast("bigint")) if expr is None else expr.when(i == name, F.lit(ms).cast("bigint"))
    return expr


UNIT_MICROS = {"m": 60_000_000, "h": 3_600_000_000, "d": 86_400_000_000, "w": 604_800_000_000}


def interval_micros(interval: str | Column) -> Column:
    """The length of an interval such as '15m' or '1d' in µs, else NULL."""
    count, unit = (F.regexp_extract(col(interval), r"^([0-9]+)([mhdw])$", i) for i in (1, 2))
    length = F.create_map(*[F.lit(x) for pair in UNIT_MICROS.items() for x in pair])[F.nullif(unit, F.lit(""))]
    return F.nullif(F.try_multiply(count.try_cast("bigint"), length), F.lit(0).cast("bigint"))


def path_parts(path: str | Column, segments: Column | None = None) -> dict[str, Column]:
    """Columns parsed from an archive key or local path.

    A path parses when it reads ``data/<spot|futures/um|futures/cm>/<daily|
    monthly>/<data type>/<symbol>/<at least one more level>``; otherwise every
    field but ``file_name`` is NULL. ``interval`` is the folder between the
    symbol and the file, '' when the file sits directly in the symbol folder.
    ``day`` is the date in a daily file name; ``period`` its YYYY-MM-DD or
    YYYY-MM part. Pass ``segments`` (from ``path_segments``) when it is
    already a column, so the split happens once per row.
    """
    p = col(path)
    seg = segments if segments is not None else path_segments(p)
    n = F.size(seg)

    def at(i):
        return F.try_element_at(seg, i)

    futures = (at(F.lit(2)) == "futures") & at(F.lit(3)).isin("um", "cm")
    o = F.when(futures, F.lit(1)).otherwise(F.lit(0))
    market = F.when(at(F.lit(2)) == "spot", F.lit("spot")).when(futures, at(F.lit(3)))
    freq = at(o + 3)
    data_type = at(o + 4)
    symbol = at(o + 5)
    last_needed = o + 6
    rest_ok = (n > last_needed) | ((n == last_needed) & (at(last_needed) != ""))
    ok = (market.isNotNull() & freq.isin("daily", "monthly") & (data_type != "") & (symbol != "")
          & (n >= last_needed) & rest_ok)
    file_name = F.regexp_extract(p, r"([^/]*)$", 1)
    return {
        "trade_type": F.when(ok, market),
        "freq": F.when(ok, freq),
        "data_type": F.when(ok, data_type),
        "symbol": F.when(ok, symbol),
        "interval": F.when(ok, F.when(n > last_needed, at(last_needed)).otherwise(F.lit(""))),
        "file_name": file_name,
        "day": F.try_to_date(F.nullif(F.regexp_extract(file_name, DAY_IN_NAME, 1), F.lit("")), "yyyy-MM-dd"),
        "period": F.nullif(F.regexp_extract(file_name, PERIOD_IN_NAME, 1), F.lit("")),
    }


def with_path_parts(df, path: str, names: tuple[str, ...] | None = None):
    """Add parsed path columns (see ``path_parts``), computed in small staged
    projections: the split once per row, then the market offset, then the
    fields, then one validity flag, so generated code stays compact."""
    seg = F.col("_seg")

    def at(i):
        return F.try_element_at(seg, i)

    staged = df.withColumn("_seg", path_segments(path))
    staged = staged.withColumn("_fut", (at(F.lit(2)) == "futures") & at(F.lit(3)).isin("um", "cm"))
    staged = staged.withColumns({
        "_o": F.when(F.col("_fut"), F.lit(1)).otherwise(F.lit(0)),
        "_mkt": F.when(at(F.lit(2)) == "spot", F.lit("spot")).when(F.col("_fut"), at(F.lit(3))),
        "_n": F.size(seg),
    })
    staged = staged.withColumns({
        "_freq": at(F.col("_o") + 3), "_dt": at(F.col("_o") + 4), "_sym": at(F.col("_o") + 5),
        "_ln": F.col("_o") + 6,
    })
    staged = staged.withColumn("_sub", F.when(F.col("_n") > F.col("_ln"), at(F.col("_ln"))).otherwise(F.lit("")))
    rest_ok = (F.col("_n") > F.col("_ln")) | ((F.col("_n") == F.col("_ln")) & (at(F.col("_ln")) != ""))
    staged = staged.withColumn("_ok", F.coalesce(
        F.col("_mkt").isNotNull() & F.col("_freq").isin("daily", "monthly") & (F.col("_dt") != "")
        & (F.col("_sym") != "") & (F.col("_n") >= F.col("_ln")) & rest_ok, F.lit(False)))
    file_name = F.regexp_extract(F.col(path), r"([^/]*)$", 1)
    ok = F.col("_ok")
    parts = {
        "trade_type": F.when(ok, F.col("_mkt")),
        "freq": F.when(ok, F.col("_freq")),
        "data_type": F.when(ok, F.col("_dt")),
        "symbol": F.when(ok, F.col("_sym")),
        "interval": F.when(ok, F.col("_sub")),
        "file_name": file_name,
        "day": F.try_to_date(F.nullif(F.regexp_extract(file_name, DAY_IN_NAME, 1), F.lit("")), "yyyy-MM-dd"),
        "period": F.nullif(F.regexp_extract(file_name, PERIOD_IN_NAME, 1), F.lit("")),
    }
    if names is not None:
        parts = {k: parts[k] for k in names}
    return staged.withColumns(parts).drop("_seg", "_fut", "_o", "_mkt", "_n", "_freq", "_dt", "_sym", "_ln", "_sub",
                                          "_ok")
