"""Pairs of a job and the DuckDB statement that states the same result.

The statements read the captured tables as views named after them.  Tests
run both and compare the rows as multisets.
"""

from __future__ import annotations

from tickstream.operators import activity, candles, cleaning, features, frames, index, lake_reports, league, movers, prices, ticks, versions
from tickstream.plans import jobs

SQL_CHECKED_JOBS = {
    "flat_ticks": (jobs.flat_ticks, ticks.FLAT_TICKS_SQL),
    "minute_prices": (jobs.minute_prices, prices.MINUTE_PRICES_SQL),
    "recent_minute_prices": (jobs.recent_minute_prices, prices.RECENT_MINUTE_PRICES_SQL),
    "symbol_minute_stats": (jobs.symbol_minute_stats, prices.SYMBOL_MINUTE_STATS_SQL),
    "symbol_window_stats": (jobs.symbol_window_stats, movers.SYMBOL_WINDOW_STATS_SQL),
    "top_movers": (jobs.top_movers, movers.TOP_MOVERS_SQL),
    "movers_24h": (jobs.movers_24h, movers.MOVERS_24H_SQL),
    "tick_features": (jobs.tick_features, features.TICK_FEATURES_SQL),
    "train_features": (jobs.train_features, features.TRAIN_FEATURES_SQL),
    "infer_features": (jobs.infer_features, features.INFER_FEATURES_SQL),
    "label_balance": (jobs.label_balance, features.LABEL_BALANCE_SQL),
    "volume_spikes": (jobs.volume_spikes, features.VOLUME_SPIKES_SQL),
    "rolling_volatility": (jobs.rolling_volatility, features.ROLLING_VOLATILITY_SQL),
    "merge_train_features": (jobs.merge_train_features, features.TRAIN_FEATURES_SQL),
    "minute_candles": (jobs.minute_candles, candles.MINUTE_CANDLES_SQL),
    "candles_5m": (jobs.candles_5m, candles.CANDLES_5M_SQL),
    "candle_versions": (jobs.candle_versions, versions.CANDLE_VERSIONS_SQL),
    "market_index": (jobs.market_index, index.MARKET_INDEX_SQL),
    "vwap_24h": (jobs.vwap_24h, candles.VWAP_24H_SQL),
    "symbol_universe": (jobs.symbol_universe, activity.SYMBOL_UNIVERSE_SQL),
    "symbol_activity_daily": (jobs.symbol_activity_daily, activity.SYMBOL_ACTIVITY_DAILY_SQL),
    "stale_symbols": (jobs.stale_symbols, activity.STALE_SYMBOLS_SQL),
    "feed_gaps": (jobs.feed_gaps, activity.FEED_GAPS_SQL),
    "feed_sessions": (jobs.feed_sessions, activity.FEED_SESSIONS_SQL),
    "ingest_latency": (jobs.ingest_latency, activity.INGEST_LATENCY_SQL),
    "late_ticks": (jobs.late_ticks, activity.LATE_TICKS_SQL),
    "topic_redelivery_report": (jobs.topic_redelivery_report, lake_reports.TOPIC_REDELIVERY_REPORT_SQL),
    "dedupe_topic_records": (jobs.dedupe_topic_records, lake_reports.DEDUPE_TOPIC_RECORDS_SQL),
    "lake_partition_paths": (jobs.lake_partition_paths, lake_reports.LAKE_PARTITION_PATHS_SQL),
    "lake_file_inventory": (jobs.lake_file_inventory, lake_reports.LAKE_FILE_INVENTORY_SQL),
    "frame_throughput": (jobs.frame_throughput, frames.FRAME_THROUGHPUT_SQL),
    "coin_league_table": (jobs.coin_league_table, league.COIN_LEAGUE_TABLE_SQL),
    "clean_ticks": (jobs.clean_ticks, cleaning.CLEAN_TICKS_SQL),
    "ticks_with_btc_price": (jobs.ticks_with_btc_price, candles.TICKS_WITH_BTC_PRICE_SQL),
}
