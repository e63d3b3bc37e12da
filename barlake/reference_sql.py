"""DuckDB reference SQL for the jobs, collected from beside each job's code.

Each statement reads the landed tables as views named after them and states
what the job of the same name returns; the test suite compares the two.
"""

from __future__ import annotations

from barlake.operators import (
    backtest,
    bar_diff,
    bars,
    contracts,
    dedup,
    features,
    funding,
    health,
    integrity,
    lineage,
    normalize,
    row_rules,
    symbols,
    trade_health,
    trades,
    views,
)
from barlake.plans import  sink
from barlake.sources import listing, rest
from barlake.streaming import due, handover

REFERENCE_SQL: dict[str, str] = {
    "stream_bar_rollup": due.STREAM_BAR_ROLLUP_SQL,
    "stream_gap_alerts": due.STREAM_GAP_ALERTS_SQL,
    "bar_features": features.BAR_FEATURES_SQL,
    "daily_universe": features.DAILY_UNIVERSE_SQL,
    "live_archive_handover": handover.LIVE_ARCHIVE_HANDOVER_SQL,
    "row_predicate_check": row_rules.ODD_BARS_SQL,
    "daily_ohlcv": bars.DAILY_OHLCV_SQL,
    "vwap_volatility": bars.VWAP_VOLATILITY_SQL,
    "bar_gaps": bars.BAR_GAPS_SQL,
    "silver_union": dedup.SILVER_UNION_SQL,
    "null_price_counts": health.NULL_PRICE_COUNTS_SQL,
    "zero_volume_counts": health.ZERO_VOLUME_COUNTS_SQL,
    "duplicate_timestamps": health.DUPLICATE_TIMESTAMPS_SQL,
    "price_outliers": health.PRICE_OUTLIERS_SQL,
    "anomaly_report": health.ANOMALY_REPORT_SQL,
    "latest_klines": views.LATEST_KLINES_SQL,
    "stale_symbols": views.STALE_SYMBOLS_SQL,
    "freshness_monitor": views.FRESHNESS_MONITOR_SQL,
    "bronze_silver_counts": views.BRONZE_SILVER_COUNTS_SQL,
    "ts_normalize": normalize.TS_NORMALIZE_SQL,
    "silver_klines": normalize.SILVER_KLINES_SQL,
    "sink_agg_trades": normalize.SINK_AGG_TRADES_SQL,
    "sink_raw_trades": normalize.SINK_RAW_TRADES_SQL,
    "sink_funding": normalize.SINK_FUNDING_SQL,
    "sink_klines": sink.SINK_KLINES_SQL,
    "trades_to_bars": bars.TRADES_TO_BARS_SQL,
    "raw_trades_to_bars": bars.RAW_TRADES_TO_BARS_SQL,
    "trades_daily_ohlcv": bars.TRADES_DAILY_OHLCV_SQL,
    "symbol_parse_spot": symbols.SYMBOL_PARSE_SPOT_SQL,
    "symbol_parse_um": symbols.SYMBOL_PARSE_UM_SQL,
    "symbol_parse_cm": symbols.SYMBOL_PARSE_CM_SQL,
    "symbol_filter": symbols.SYMBOL_FILTER_SQL,
    "symbols_dim": symbols.SYMBOLS_DIM_SQL,
    "venues_dim": symbols.VENUES_DIM_SQL,
    "symbol_list": symbols.SYMBOL_LIST_SQL,
    "exchange_info_decode": symbols.EXCHANGE_INFO_DECODE_SQL,
    "metadata_refresh": symbols.METADATA_REFRESH_SQL,
    "symbol_catalog_query": symbols.SYMBOL_CATALOG_QUERY_SQL,
    "metadata_staleness": symbols.METADATA_STALENESS_SQL,
    "checksum_verify": integrity.CHECKSUM_VERIFY_SQL,
    "archive_verify": integrity.ARCHIVE_VERIFY_SQL,
    "verify_ledger": integrity.VERIFY_LEDGER_SQL,
    "archive_download_plan": integrity.ARCHIVE_DOWNLOAD_PLAN_SQL,
    "sync_verify_summary": integrity.SYNC_VERIFY_SUMMARY_SQL,
    "archive_health_check": health.ARCHIVE_HEALTH_CHECK_SQL,
    "health_summary": health.HEALTH_SUMMARY_SQL,
    "contract_column_check": contracts.CONTRACT_COLUMN_CHECK_SQL,
    "contract_rule_check": contracts.CONTRACT_RULE_CHECK_SQL,
    "contract_summary": contracts.CONTRACT_SUMMARY_SQL,
    "kline_contract_gate": contracts.KLINE_CONTRACT_GATE_SQL,
    "lineage_query": lineage.LINEAGE_QUERY_SQL,
    "lineage_latest": lineage.LINEAGE_LATEST_SQL,
    "lineage_stats": lineage.LINEAGE_STATS_SQL,
    "lineage_append": lineage.LINEAGE_APPEND_SQL,
    "rest_kline_decode": rest.REST_KLINE_DECODE_SQL,
    "rest_agg_trade_decode": rest.REST_AGG_TRADE_DECODE_SQL,
    "rest_funding_decode": rest.REST_FUNDING_DECODE_SQL,
    "ohlcv_widen": rest.OHLCV_WIDEN_SQL,
    "archive_inventory": listing.ARCHIVE_INVENTORY_SQL,
    "bronze_file_select": listing.BRONZE_FILE_SELECT_SQL,
    "trade_id_gaps": trades.TRADE_ID_GAPS_SQL,
    "raw_vs_agg_trade_volume": trades.RAW_VS_AGG_TRADE_VOLUME_SQL,
    "funding_daily_summary": funding.FUNDING_DAILY_SUMMARY_SQL.replace("{funding}", normalize.SINK_FUNDING_SQL),
    "backtest_klines": backtest.BACKTEST_KLINES_SQL,
    "stream_archive_bar_diff": bar_diff.STREAM_ARCHIVE_BAR_DIFF_SQL,
    "trade_funding_anomalies": trade_health.TRADE_FUNDING_ANOMALIES_SQL,
    "lake_sql": views.LAKE_SQL_SQL,
    "silver_agg_trades": normalize.SILVER_AGG_TRADES_SQL,
    "silver_trades": normalize.SILVER_TRADES_SQL,
    "silver_funding": normalize.SILVER_FUNDING_SQL,
    "silver_metadata": sink.SILVER_METADATA_SQL,
    "silver_trade_dedup": dedup.SILVER_TRADE_DEDUP_SQL.replace("{sink}", normalize.SINK_AGG_TRADES_SQL),
}
