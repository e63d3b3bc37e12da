"""SQL text fragments (DuckDB dialect) used to write the reference SQL of the jobs.

They state the same parsing rules as the Spark column functions: trimmed
integer and decimal text, the per-value ms/µs rule, and archive-path parts.
"""

from __future__ import annotations

INTEGER_RE = "^[+-]?[0-9]+$"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MARKET_RE = "^(?:.*/)?data/(spot|futures/um|futures/cm)/(daily|monthly)/([^/]+)/([^/]+)/(.+)$"


def trimmed(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def integer(x: str) -> str:
    t = trimmed(x)
    return f"(CASE WHEN regexp_matches({t}, '{INTEGER_RE}') THEN TRY_CAST({t} AS BIGINT) END)"


def decimal(x: str) -> str:
    t = trimmed(x)
    return f"(CASE WHEN regexp_matches({t}, '{DECIMAL_RE}') THEN TRY_CAST({t} AS DOUBLE) END)"


def is_integer(x: str) -> str:
    return f"coalesce(regexp_matches({trimmed(x)}, '{INTEGER_RE}'), false)"


def is_decimal(x: str) -> str:
    return f"coalesce(regexp_matches({trimmed(x)}, '{DECIMAL_RE}'), false)"


def micros(x: str) -> str:
    return f"(CASE WHEN {x} < 1000000000000000 THEN {x} * 1000 ELSE {x} END)"


def day_of_micros(x: str) -> str:
    return f"CAST(make_timestamp({x}) AS DATE)"


def maker(x: str) -> str:
    return (f"(CASE WHEN lower({x}) = 'true' THEN 1 WHEN lower({x}) = 'false' THEN 0 "
            f"WHEN regexp_matches({x}, '{INTEGER_RE}') THEN TRY_CAST({x} AS BIGINT) END)")


def side(m: str) -> str:
    return f"(CASE WHEN {m} = 1 THEN 'sell' WHEN {m} = 0 THEN 'buy' END)"


def exchange(t: str) -> str:
    return (f"(CASE {t} WHEN 'spot' THEN 'arcex' WHEN 'um' THEN 'arcex-futures' "
            f"WHEN 'cm' THEN 'arcex-delivery' END)")


def path_market(p: str) -> str:
    return f"nullif(regexp_replace(regexp_extract({p}, '{MARKET_RE}', 1), '^futures/', ''), '')"


def path_freq(p: str) -> str:
    return f"nullif(regexp_extract({p}, '{MARKET_RE}', 2), '')"


def path_data_type(p: str) -> str:
    return f"nullif(regexp_extract({p}, '{MARKET_RE}', 3), '')"


def path_symbol(p: str) -> str:
    return f"nullif(regexp_extract({p}, '{MARKET_RE}', 4), '')"


def path_interval(p: str) -> str:
    rest = f"regexp_extract({p}, '{MARKET_RE}', 5)"
    return (f"(CASE WHEN {rest} = '' THEN NULL WHEN contains({rest}, '/') "
            f"THEN split_part({rest}, '/', 1) ELSE '' END)")


def path_day(p: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({p}, '-([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.zip$', 1), '') AS DATE)"


# Name of the parsed maker-flag column in trade CTEs.
maker_column = "is_buyer_maker"


def interval_micros(x: str) -> str:
    """The length of an interval such as '15m' in µs."""
    return (f"(TRY_CAST(regexp_extract({x}, '^([0-9]+)[mhdw]$', 1) AS BIGINT) * 1000000 * CASE right({x}, 1) WHEN 'm' THEN 60 "
            "WHEN 'h' THEN 3600 WHEN 'd' THEN 86400 WHEN 'w' THEN 604800 END)")
