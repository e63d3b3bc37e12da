"""Runnable jobs: each reads the landed tables from a folder and returns a DataFrame.

Every function takes ``(spark, tables_dir)`` where ``tables_dir`` holds one
Parquet dataset per landed table (``kline_store.parquet``, ...). Parameters that
a deployment would set (the as-of time, lookback windows, filter options) use
the defaults documented on each operator; call the operators directly to pass
others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import (
    backtest,
    bar_diff,
    bars,
    contracts,
    dedup,
    features,
    funding,
    gaps,
    health,
    integrity,
    lineage,
    normalize,
    robust,
    row_rules,
    series_status,
    symbols,
    table_contract,
    trade_health,
    trades,
    views,
)
from barlake.plans import backfill, dims, export, fill, intraday, sink, verify
from barlake.session import apply_session_conf, run_dir
from barlake.sources import listing, rest
from barlake.sources.tables import read_table
from barlake.streaming import due, handover, ingest, messages


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table, on a session with the settings the jobs rely on (UTC
    session zone, adaptive execution)."""
    apply_session_conf(spark)
    return read_table(spark, tables_dir, name)


# ---- bars and analytic views -------------------------------------------------

def daily_ohlcv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLCV per symbol and market from the stored hourly bars."""
    return bars.daily_ohlcv(_t(spark, tables_dir, "kline_store"))


def trades_daily_ohlcv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLCV per symbol from aggregate-trade lines through hourly bars."""
    return bars.trades_daily_ohlcv(_t(spark, tables_dir, "agg_trade_lines"))


def trades_to_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly bars from the archive's aggregate trades of every symbol."""
    return bars.agg_trade_bars(_t(spark, tables_dir, "agg_trade_lines"))


def raw_trades_to_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly bars from the archive's raw spot trades."""
    return bars.raw_trade_bars(_t(spark, tables_dir, "trade_lines"))


def vwap_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily VWAP, bar count and close volatility per hourly series."""
    return bars.vwap_volatility(_t(spark, tables_dir, "kline_store"))


def bar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing bars inside each stored bar series."""
    return bars.bar_gaps(_t(spark, tables_dir, "kline_store"))


# ---- Bronze to Silver --------------------------------------------------------

def ts_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate-trade times in epoch µs, unit decided per row."""
    return normalize.ts_normalize(_t(spark, tables_dir, "agg_trade_lines"))


def silver_klines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive bar lines as typed bar rows with the metadata tail."""
    return normalize.silver_klines(_t(spark, tables_dir, "kline_lines"))


def silver_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored bar per row key by source precedence."""
    return dedup.silver_union(_t(spark, tables_dir, "kline_store"))


def silver_trade_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized archive and filled aggregate trades, one per trade key."""
    trades = sink.agg_trades_incoming(_t(spark, tables_dir, "agg_trade_lines"), _t(spark, tables_dir, "rest_pages"))
    return dedup.silver_trade_dedup(trades).select(
        "ts_event", "price", "size", "side", "trade_id", "is_buyer_maker", "agg_trade_id", "rtype", "source",
        "trade_type", "symbol", "ts_date")


# ---- health and analytic views ------------------------------------------------

def null_price_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL-or-zero price cells per stored bar series."""
    return health.null_price_counts(_t(spark, tables_dir, "kline_store"))


def zero_volume_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars with NULL or zero volume per stored bar series."""
    return health.zero_volume_counts(_t(spark, tables_dir, "kline_store"))


def duplicate_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar times seen more than once per stored bar series."""
    return health.duplicate_timestamps(_t(spark, tables_dir, "kline_store"))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose close is beyond three sample stddevs of the series mean."""
    return health.price_outliers(_t(spark, tables_dir, "kline_store"))


def robust_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outliers per series and day against the running median, from stored sketches."""
    stored = _t(spark, tables_dir, "kline_store")
    return robust.outliers_per_day(stored, robust.add_days(stored, run_dir(spark, "close-sketches")))


def anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One data-quality row per stored bar series."""
    return health.anomaly_report(_t(spark, tables_dir, "kline_store"))


def archive_health_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File health per series of the local mirror."""
    return health.archive_health_check(_t(spark, tables_dir, "local_files"))


def health_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series, healthy series, missing days and corrupted zips of the mirror."""
    return health.mirror_health_summary(_t(spark, tables_dir, "local_files"))


def latest_klines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored bar per series."""
    return views.latest_klines(_t(spark, tables_dir, "kline_store"))


def stale_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols whose newest stored bar is more than three days old."""
    return views.stale_symbols(_t(spark, tables_dir, "kline_store"))


def freshness_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours since the newest bar per symbol, market and source, over 24 h."""
    return views.freshness_monitor(_t(spark, tables_dir, "kline_store"))


def bronze_silver_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze line counts against stored bar counts per series and day."""
    return views.bronze_silver_counts(_t(spark, tables_dir, "kline_lines"), _t(spark, tables_dir, "kline_store"))


def lake_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad hoc SQL over the bar table and views: average close per market and symbol."""
    return views.lake_sql(spark, _t(spark, tables_dir, "kline_store"))


# ---- gaps ---------------------------------------------------------------------

def covered_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct days per series from mirror file names and the bar table."""
    return gaps.covered_dates(_t(spark, tables_dir, "local_files"), _t(spark, tables_dir, "kline_store"))


def missing_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days absent inside each series, for files and stored bars."""
    return gaps.missing_dates(gaps.covered_dates(_t(spark, tables_dir, "local_files"),
                                                 _t(spark, tables_dir, "kline_store")))


def date_gap_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading, interior and trailing date gaps of the mirror's daily series."""
    return gaps.date_gap_ranges(_t(spark, tables_dir, "local_files"))


def gap_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate-trade and funding gaps with the rows saved REST pages fill."""
    return gaps.gap_backfill(_t(spark, tables_dir, "local_files"), _t(spark, tables_dir, "rest_pages"))


def gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing bar days per series with the REST bars that fill each gap."""
    run = run_dir(spark, "gap-fill")
    return fill.fill_gaps(spark, _t(spark, tables_dir, "local_files"), _t(spark, tables_dir, "rest_pages"),
                          run + "/files", run + "/lineage")


def backfill_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing days of bars, trades and funding, filled once; a second run finds them covered."""
    run = run_dir(spark, "backfill")
    return fill.fill_until_covered(spark, _t(spark, tables_dir, "local_files"), _t(spark, tables_dir, "rest_pages"),
                                   run + "/files", run + "/lineage")


def intraday_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars missing inside archived days, filled from pages, the stream or another venue."""
    run = run_dir(spark, "intraday")
    return intraday.fill_missing_bars(
        [_t(spark, tables_dir, "kline_lines"), _t(spark, tables_dir, "minute_lines")], _t(spark, tables_dir, "rest_pages"),
        _t(spark, tables_dir, "ws_messages"), run + "/files", run + "/lineage")


def gap_heal_until_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps left after repeated detection and filling from REST bars."""
    return gaps.gap_heal_until_complete(_t(spark, tables_dir, "local_files"), _t(spark, tables_dir, "rest_pages"))


# ---- integrity ----------------------------------------------------------------

def archive_download_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, updated or skipped per remote archive file."""
    return integrity.archive_download_plan(_t(spark, tables_dir, "remote_files"), _t(spark, tables_dir, "local_files"))


def checksum_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-256 of every mirrored zip against its sidecar."""
    return integrity.checksum_verify(_t(spark, tables_dir, "local_files"))


def archive_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verification status of every zip and orphan sidecar; writes the ledger, the
    quarantine list and the counts of the run."""
    run, local = run_dir(spark, "verify-run"), _t(spark, tables_dir, "local_files")
    return verify.verify_run(spark, local, run + "/ledger", run + "/quarantine", entries=integrity.newest_markers(local),
                             counts_dir=run + "/counts")


def verify_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verification ledger after a verify run."""
    run, local = run_dir(spark, "verify-run"), _t(spark, tables_dir, "local_files")
    entries = integrity.current_entries(local, _t(spark, tables_dir, "remote_files"))
    return integrity.ledger_of(verify.verify_run(spark, local, run + "/ledger", run + "/quarantine", entries=entries))


def sync_verify_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of one mirror run: plan and verification."""
    local = _t(spark, tables_dir, "local_files")
    plan = integrity.archive_download_plan(_t(spark, tables_dir, "remote_files"), local)
    return integrity.sync_verify_summary(plan, integrity.archive_verify(local))


# ---- contracts ----------------------------------------------------------------

def contract_column_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad cells of Bronze bar lines under the bar contract."""
    return contracts.contract_column_check(_t(spark, tables_dir, "kline_lines"))


def contract_rule_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named row-rule violations of Bronze bar lines."""
    return contracts.contract_rule_check(_t(spark, tables_dir, "kline_lines"))


def row_predicate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar lines that break conditions passed as SQL text."""
    return row_rules.check_bar_lines(_t(spark, tables_dir, "kline_lines"), row_rules.ODD_BAR_RULES)


def contract_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, errors and pass flag per Bronze bar file."""
    return contracts.contract_summary(_t(spark, tables_dir, "kline_lines"))


def kline_contract_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted or quarantined verdict with reasons per Bronze bar line."""
    return sink.gated_kline_load(spark, _t(spark, tables_dir, "kline_lines"), _lake(spark))


# ---- lineage ------------------------------------------------------------------

def lineage_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spot 'sunk' events between 2025-03-10 and 2025-03-20 inclusive."""
    return lineage.lineage_query(_t(spark, tables_dir, "lineage_log"), source="arcex_spot", event_type="sunk",
                                 start="2025-03-10T00:00:00Z", end="2025-03-20T00:00:00Z")


def lineage_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest event per source and symbol."""
    return lineage.lineage_latest(_t(spark, tables_dir, "lineage_log"))


def lineage_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event counts in total, by type and by source, and distinct symbols."""
    return lineage.lineage_stats(_t(spark, tables_dir, "lineage_log"))


def lineage_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage as flat export rows: six fixed columns and the metadata keys."""
    return lineage.lineage_flat(_t(spark, tables_dir, "lineage_log"))


def lineage_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'sunk' events a load of all bar lines appends, with their row counts."""
    events = lineage.kline_load_events(_t(spark, tables_dir, "kline_lines"))
    log = run_dir(spark, "lineage")
    sink.append_lineage(spark, events, log)
    return lineage.events_with_rows(spark.read.schema(sink.LINEAGE_DDL).parquet(log))


# ---- symbols and dimensions ---------------------------------------------------

def _symbols_of(spark: SparkSession, tables_dir: str, market: str) -> DataFrame:
    s = symbols.archive_symbols(_t(spark, tables_dir, "remote_files"))
    return s.where(F.col("trade_type") == market).select("symbol")


def symbol_parse_spot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spot archive symbol split into base and quote, with flags."""
    return symbols.parse_spot(_symbols_of(spark, tables_dir, "spot"))


def symbol_parse_um(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every USD-margined symbol parsed, with contract type."""
    return symbols.parse_um(_symbols_of(spark, tables_dir, "um"))


def symbol_parse_cm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every coin-margined symbol parsed, with contract type."""
    return symbols.parse_cm(_symbols_of(spark, tables_dir, "cm"))


def symbol_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive symbol labeled matched, filtered out or unmatched."""
    return symbols.symbol_filter(_t(spark, tables_dir, "remote_files"))


def symbol_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted symbols per market, frequency and data type."""
    return listing.symbol_list(_t(spark, tables_dir, "remote_files"))


def symbols_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The symbols dimension from parsed archive symbols."""
    return symbols.symbols_dim(_t(spark, tables_dir, "remote_files"))


def venues_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One venue row per market."""
    return symbols.venues_dim(_t(spark, tables_dir, "remote_files"))


def symbol_catalog_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USDT perpetual um symbols of the refreshed dimension, no leveraged or stable pairs."""
    dim = symbols.metadata_refresh(_t(spark, tables_dir, "exchange_info"))
    return symbols.symbol_catalog_query(dim).select(
        "symbol", "trade_type", "base_asset", "quote_asset", "contract_type", "status")


def metadata_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each market's symbol metadata is older than the cache lifetime."""
    return symbols.metadata_staleness(_t(spark, tables_dir, "exchange_info"))


def exchange_info_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols rows of every exchange-information snapshot."""
    return symbols.exchange_info_decode(_t(spark, tables_dir, "exchange_info"))


def metadata_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The symbols dimension from each market's latest snapshot."""
    run = run_dir(spark, "dimensions")
    dims.refresh_dimensions(spark, _t(spark, tables_dir, "exchange_info"), run + "/symbols", run + "/venues")
    return dims.read_symbols(spark, run + "/symbols").select(*symbols.SYMBOLS_COLUMNS)


def list_symbols_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spot bar symbols of the saved listing pages, labeled by the filter."""
    return symbols.list_symbols_filtered(_t(spark, tables_dir, "listing_pages"))


# ---- sources ------------------------------------------------------------------

def archive_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per archive file."""
    return listing.archive_inventory(_t(spark, tables_dir, "remote_files"))


def listing_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File entries and child prefixes of saved listing pages."""
    return listing.listing_decode(_t(spark, tables_dir, "listing_pages"))


def bronze_file_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local um 1h bar files a load of the last seven days reads."""
    return listing.bronze_file_select(_t(spark, tables_dir, "local_files"))


def rest_kline_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze bar rows of saved REST bar pages."""
    return rest.rest_kline_decode(_t(spark, tables_dir, "rest_pages"))


def rest_agg_trade_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled aggregate-trade rows of saved REST pages."""
    return rest.rest_agg_trade_decode(_t(spark, tables_dir, "rest_pages"))


def rest_funding_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled funding rows of saved REST pages."""
    return rest.rest_funding_decode(_t(spark, tables_dir, "rest_pages"))


def ohlcv_widen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Another venue's six-field bars widened to full bars."""
    return rest.ohlcv_widen(_t(spark, tables_dir, "rest_pages"))


# ---- loads --------------------------------------------------------------------

def _lake(spark: SparkSession) -> sink.LakePaths:
    return sink.LakePaths(run_dir(spark, "lake"))


def sink_klines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar table after loading all bar lines and filled REST bars into the stored one."""
    lake = _lake(spark)
    sink.load_into_table(spark, _t(spark, tables_dir, "kline_store"), lake.table("klines"), sink.KLINES)
    incoming = sink.klines_incoming(_t(spark, tables_dir, "kline_lines"), _t(spark, tables_dir, "rest_pages"))
    return sink.load(spark, incoming, lake, "klines")


def sink_agg_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade table after loading all aggregate-trade lines and filled REST trades."""
    incoming = sink.agg_trades_incoming(_t(spark, tables_dir, "agg_trade_lines"), _t(spark, tables_dir, "rest_pages"))
    return sink.load(spark, incoming, _lake(spark), "aggTrades")


def sink_raw_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade table after loading all raw-trade lines."""
    return sink.load(spark, sink.raw_trades_incoming(_t(spark, tables_dir, "trade_lines")), _lake(spark), "trades")


def sink_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The funding table after loading all funding lines and filled REST funding."""
    incoming = sink.funding_incoming(_t(spark, tables_dir, "funding_lines"), _t(spark, tables_dir, "rest_pages"))
    return sink.load(spark, incoming, _lake(spark), "fundingRate")


# ---- streams ------------------------------------------------------------------

def kline_stream_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed bar-stream update decoded into a bar row."""
    return messages.kline_stream_decode(_t(spark, tables_dir, "ws_messages"))


def mark_price_stream_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed mark-price update decoded."""
    d = messages.mark_price_stream_decode(_t(spark, tables_dir, "ws_messages"))
    return d.select("msg_id", "symbol", "ts_event", "funding_rate", "mark_price", "index_price",
                    "predicted_funding_rate")


def kline_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar table after streaming all landed bar updates (latest update per bar)."""
    t = ingest.kline_stream_ingest(spark, tables_dir)
    return t.select("symbol", "interval", "ts_event", "open", "high", "low", "close", "volume", "quote_volume",
                    "trade_count", "taker_buy_volume", "taker_buy_quote_volume", "source", "data_type")


def live_archive_handover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live bars, each replaced by the archive's bar once its file is loaded."""
    lake, stream = _lake(spark), ingest.message_stream(spark, tables_dir)
    handover.run_live_bars(stream, lake).awaitTermination()
    handover.load_archive_bars(_t(spark, tables_dir, "minute_lines"), lake)
    return handover.current_bars(_t(spark, tables_dir, "ws_messages"), lake)


def stream_bar_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter-hour bars from live minutes, each emitted once, with its late minutes."""
    folder = run_dir(spark, "quarters")
    due.run_due_stream(ingest.message_stream(spark, tables_dir), due.QUARTERS, folder).awaitTermination()
    return due.rolled_up(spark, folder, _t(spark, tables_dir, "ws_messages"))


def stream_gap_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per live bar that did not arrive in time, closed when it does."""
    folder = run_dir(spark, "alerts")
    due.run_due_stream(ingest.message_stream(spark, tables_dir), due.ALERTS, folder).awaitTermination()
    return due.alerts(spark, folder, _t(spark, tables_dir, "ws_messages"))


def stream_closed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stream bar once, from its final update."""
    t = ingest.stream_closed_bars(spark, tables_dir)
    return t.select("symbol", "interval", "open_time", "open", "high", "low", "close", "volume", "trade_count")


def mark_price_stream_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funding rows from streamed mark-price updates, one per symbol and event time."""
    t = ingest.mark_price_stream_funding(spark, tables_dir)
    return t.select("symbol", "ts_event", "funding_rate", "mark_price", "funding_timestamp", "source", "trade_type",
                    "data_type", "ts_date")


# ---- exports and the end-to-end backfill --------------------------------------

def partitioned_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the bar table as per-symbol Parquet folders and read it back."""
    out = run_dir(spark, "export")
    export.partitioned_export(_t(spark, tables_dir, "kline_store"), out)
    back = export.read_export(spark, out)
    return back.select(*[c for c in export.export_columns()])


def filled_csv_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write filled REST bars as per-day CSVs with checksum sidecars; one row per file."""
    root = run_dir(spark, "filled")
    return export.filled_csv_write(_t(spark, tables_dir, "rest_pages"), root)


def historical_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verify, fill gaps, load and health-check every bar series; one outcome row each."""
    lake = sink.LakePaths(run_dir(spark, "lake"))
    return backfill.historical_backfill(
        spark, _t(spark, tables_dir, "local_files"), _t(spark, tables_dir, "kline_lines"),
        _t(spark, tables_dir, "rest_pages"), _t(spark, tables_dir, "exchange_info"), lake,
        stored_bars=_t(spark, tables_dir, "kline_store"))


# ---- further trade and funding checks ------------------------------------------

def trade_id_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing aggregate-trade ids per market and symbol."""
    return trades.agg_trade_id_gaps(_t(spark, tables_dir, "agg_trade_lines"))


def raw_vs_agg_trade_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly raw-trade volume against aggregate-trade volume for symbols with raw files."""
    return trades.raw_vs_agg_trade_volume(_t(spark, tables_dir, "agg_trade_lines"), _t(spark, tables_dir, "trade_lines"))


def funding_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily funding events and rate statistics per futures symbol."""
    rows = sink.funding_incoming(_t(spark, tables_dir, "funding_lines"), _t(spark, tables_dir, "rest_pages"))
    return funding.funding_daily_summary(rows)


# ---- single Silver transforms ---------------------------------------------------

def silver_agg_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive aggregate-trade lines as typed trade rows (no filled rows)."""
    return normalize.archive_agg_trades(_t(spark, tables_dir, "agg_trade_lines"))


def silver_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive raw-trade lines as typed trade rows."""
    return normalize.archive_raw_trades(_t(spark, tables_dir, "trade_lines"))


def silver_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive funding lines as typed funding rows."""
    return normalize.archive_funding(_t(spark, tables_dir, "funding_lines"))


def silver_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled REST bars given the Silver metadata tail (source 'api_filled')."""
    return normalize.klines_to_silver(rest.rest_kline_decode(_t(spark, tables_dir, "rest_pages")), "api_filled")


# ---- status, backtests and further checks -----------------------------------------

def series_day_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each bar series' days got, and what must happen next."""
    return series_status.series_day_status(*[_t(spark, tables_dir, n) for n in (
        "remote_files", "local_files", "rest_pages", "kline_store")])


def backtest_klines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars as first recorded, with the funding rate known when each ended."""
    return backtest.backtest_klines(_t(spark, tables_dir, "kline_store"),
                                    normalize.archive_funding(_t(spark, tables_dir, "funding_lines")))


def bar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lagged returns, volatility, relative volume and funding per bar, without look-ahead."""
    return features.bar_features(_t(spark, tables_dir, "kline_store"), normalize.archive_funding(_t(spark, tables_dir, "funding_lines")))


def daily_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols per day, ranked by the turnover of the week before."""
    return features.daily_universe(_t(spark, tables_dir, "kline_store"))


def stream_archive_bar_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed stream bars against the archive's bars of the same minutes."""
    return bar_diff.stream_archive_bar_diff(_t(spark, tables_dir, "ws_messages"), _t(spark, tables_dir, "minute_lines"))


TRADE_CONTRACT = table_contract.TableContract(
    "trades", {"file_key": "text", "agg_trade_id": "integer", "transact_time": "integer", "venue_id": "integer",
               "price": "decimal", "quantity": "decimal"}, ("file_key", "agg_trade_id"),
    rules={"price_gt_0": ("price", ">", 0), "quantity_gt_0": ("quantity", ">", 0)})
FUNDING_CONTRACT = table_contract.TableContract(
    "funding", {"file_key": "text", "calc_time": "integer", "last_funding_rate": "decimal", "mark_price": "decimal"},
    ("file_key", "calc_time"), nullable=frozenset(["mark_price"]))


def table_contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade and funding lines against contracts that are passed as data."""
    return table_contract.check_table(normalize.distinct_lines(_t(spark, tables_dir, "agg_trade_lines")), TRADE_CONTRACT) \
        .unionByName(table_contract.check_table(normalize.distinct_lines(_t(spark, tables_dir, "funding_lines")),
                                                FUNDING_CONTRACT))


def trade_funding_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One data-quality row per trade and funding series."""
    pages = _t(spark, tables_dir, "rest_pages")
    return trade_health.series_anomalies(
        sink.agg_trades_incoming(_t(spark, tables_dir, "agg_trade_lines"), pages),
        sink.raw_trades_incoming(_t(spark, tables_dir, "trade_lines")),
        sink.funding_incoming(_t(spark, tables_dir, "funding_lines"), pages))


def verify_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verify the mirror on 2025-04-15 and again on 2025-05-01 with the stored ledger."""
    return verify.verify_twice(spark, _t(spark, tables_dir, "local_files"), 1_744_675_200, 1_746_057_600,
                               run_dir(spark, "verify-twice"))


def range_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill 2025-03-05 12:00 to 2025-04-20 00:00 UTC for every mirrored series."""
    run = run_dir(spark, "range-fill")
    return fill.fill_range(spark, _t(spark, tables_dir, "local_files"), _t(spark, tables_dir, "rest_pages"),
                           run + "/files", run + "/lineage", 1_741_176_000_000, 1_745_107_200_000)
