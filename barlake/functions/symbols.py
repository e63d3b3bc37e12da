"""Trading-symbol parsing as column expressions, one rule per market.

Spot and USD-margined symbols are split at the longest known quote asset that
leaves a non-empty base; coin-margined symbols must read '<base>USD_<suffix>'.
All rules first strip a trailing settlement marker and give NULL fields when
parsing fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.values import col

# The 48 quote assets the exchange uses, longest first.
QUOTE_ASSETS = (
    "USDSOLD",
    "FDUSD", "RLUSD",
    "AEUR", "BIDR", "BKRW", "BUSD", "BVND", "DOGE", "EURI", "GYEN", "IDRT", "TUSD", "USD1", "USDC", "USDP", "USDS",
    "USDT",
    "ARS", "AUD", "BNB", "BRL", "BTC", "COP", "CZK", "DAI", "DOT", "ETH", "EUR", "GBP", "IDR", "JPY", "MXN", "NGN",
    "PAX", "PLN", "RON", "RUB", "SOL", "TRX", "TRY", "UAH", "USD", "UST", "VAI", "XRP", "ZAR",
    "U",
)

# The 24 stablecoins: a pair is a stable pair when base and quote are both here.
STABLECOINS = (
    "AEUR", "BIDR", "BKRW", "BUSD", "BVND", "DAI", "EURI", "FDUSD", "GYEN", "IDRT", "PAX", "RLUSD", "SUSD", "TUSD",
    "U", "USD1", "USDC", "USDP", "USDS", "USDSB", "USDSOLD", "USDT", "UST", "VAI",
)

# Symbols whose longest quote match is wrong; they take this shorter quote.
QUOTE_OVERRIDES = {
    "ADAEUR": "EUR",
    "ENAEUR": "EUR",
    "GALAEUR": "EUR",
    "LUNAEUR": "EUR",
    "THETAEUR": "EUR",
    "ARBIDR": "IDR",
    "BNBIDR": "IDR",
    "BNBUSD": "USD",
    "USDTUSD": "USD",
}

# Base-asset endings of leveraged tokens, and bases that only look leveraged.
LEVERAGE_SUFFIXES = ("UP", "DOWN", "BULL", "BEAR")
LEVERAGE_EXCEPTIONS = ("JUP", "SYRUP")

SETTLED_SUFFIX = r"_?SETTLED[0-9]*$"
QUOTE_SPLIT = r"^(.+?)(" + "|".join(QUOTE_ASSETS) + r")$"


def strip_settled(symbol: str | Column) -> Column:
    return F.regexp_replace(col(symbol), SETTLED_SUFFIX, "")


def _override_quote(cleaned: Column) -> Column:
    expr = None
    for sym, quote in QUOTE_OVERRIDES.items():
        expr = F.when(cleaned == sym, F.lit(quote)) if expr is None else expr.when(cleaned == sym, F.lit(quote))
    return expr


def split_quote(cleaned: Column) -> tuple[Column, Column]:
    """(base, quote) of a cleaned symbol; both NULL when no quote fits."""
    quote = F.coalesce(_override_quote(cleaned), F.nullif(F.regexp_extract(cleaned, QUOTE_SPLIT, 2), F.lit("")))
    base = F.when(quote.isNotNull(), F.substring(cleaned, F.lit(1), F.length(cleaned) - F.length(quote)))
    return base, quote


def _is_stable(c: Column) -> Column:
    return c.isin(*STABLECOINS)


def spot_fields(symbol: str | Column) -> dict[str, Column]:
    cleaned = strip_settled(symbol)
    base, quote = split_quote(cleaned)
    ok = quote.isNotNull()
    leverage = base.rlike("(" + "|".join(LEVERAGE_SUFFIXES) + ")$") & ~base.isin(*LEVERAGE_EXCEPTIONS)
    return {
        "base_asset": base,
        "quote_asset": quote,
        "is_leverage": F.when(ok, leverage),
        "is_stable_pair": F.when(ok, _is_stable(base) & _is_stable(quote)),
    }


def um_fields(symbol: str | Column) -> dict[str, Column]:
    cleaned = strip_settled(symbol)
    delivery = cleaned.contains("_")
    head = F.substring_index(cleaned, "_", 1)
    base, quote = split_quote(head)
    ok = quote.isNotNull()
    return {
        "base_asset": base,
        "quote_asset": quote,
        "contract_type": F.when(ok, F.when(delivery, F.lit("delivery")).otherwise(F.lit("perpetual"))),
        "is_stable_pair": F.when(ok, _is_stable(base) & _is_stable(quote)),
    }


def cm_fields(symbol: str | Column) -> dict[str, Column]:
    cleaned = strip_settled(symbol)
    underlying = F.substring_index(cleaned, "_", 1)
    suffix = F.substring(cleaned, F.instr(cleaned, "_") + F.lit(1), F.lit(1 << 30))
    kind = F.when(suffix == "PERP", F.lit("perpetual")).when(suffix.rlike("^[0-9]+$"), F.lit("delivery"))
    ok = cleaned.contains("_") & kind.isNotNull() & underlying.endswith("USD") & (F.length(underlying) > 3)
    return {
        "base_asset": F.when(ok, F.substring(underlying, F.lit(1), F.length(underlying) - F.lit(3))),
        "quote_asset": F.when(ok, F.lit("USD")),
        "contract_type": F.when(ok, kind),
    }


def market_fields(trade_type: str | Column, symbol: str | Column) -> dict[str, Column]:
    """Parsed fields by each row's market: base_asset, quote_asset,
    contract_type ('' for spot), is_leverage (spot only, else false),
    is_stable_pair (false for cm). All NULL when the symbol does not parse."""
    t = col(trade_type)
    s, u, c = spot_fields(symbol), um_fields(symbol), cm_fields(symbol)
    base = F.when(t == "spot", s["base_asset"]).when(t == "um", u["base_asset"]).when(t == "cm", c["base_asset"])
    quote = F.when(t == "spot", s["quote_asset"]).when(t == "um", u["quote_asset"]).when(t == "cm", c["quote_asset"])
    ok = quote.isNotNull()
    return {
        "base_asset": base,
        "quote_asset": quote,
        "contract_type": F.when(ok, F.when(t == "spot", F.lit("")).when(t == "um", u["contract_type"])
                                .otherwise(c["contract_type"])),
        "is_leverage": F.when(ok, F.when(t == "spot", s["is_leverage"]).otherwise(F.lit(False))),
        "is_stable_pair": F.when(ok, F.when(t == "spot", s["is_stable_pair"]).when(t == "um", u["is_stable_pair"])
                                 .otherwise(F.lit(False))),
    }
