"""Named jobs over a data folder holding the captured tables.

Every job takes ``(spark, data_dir)``, reads what it needs from
``<data_dir>/<table>.parquet`` and returns a DataFrame.  Jobs that the
pipeline runs for their side effects (replacing a table, landing files)
perform the write into a fresh run folder under the session's shared folder
and return what they wrote, read back.

Reports relative to a moment take it as ``as_of_ms``, so a past moment can be
replayed.  By default it is the latest receipt in the envelope table, i.e. they
answer "as of the newest data we have".
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream import session
from tickstream.plans import cycle
from tickstream.operators import activity, alerts, backtest, candles, captures, cleaning, compaction, features, history, index, lake_reports, league, market
from tickstream.operators import mending, model, movers, normalize, prices, quality, recovery, restoring, ticks, upkeep, versions
from tickstream.operators import frames as frames_ops
from tickstream.schemas import ENVELOPE, ENVELOPE_COLUMNS, FEED_FRAMES, LAKE_FILES, TOPIC_RECORDS
from tickstream.sources import lake, topic
from tickstream.streaming import pipeline
from tickstream.streaming import sources as stream_sources
from tickstream.sources.tables import append_table, read_input, read_table, replace_table


def _envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    session.configure(spark)
    return read_input(spark, data_dir, "ticker_envelopes")


def latest_receipt_ms(envelopes: DataFrame) -> int:
    """Newest non-NULL receive time of the table (a one-row aggregate); 0 if there is none."""
    return int(envelopes.agg(F.max("t_ms")).first()[0] or 0)


def _as_of(envelopes: DataFrame, as_of_ms: int | None) -> int:
    return latest_receipt_ms(envelopes) if as_of_ms is None else as_of_ms


# -- receive-time price reports ---------------------------------------------

def peek_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.peek(_envelopes(spark, data_dir))


def recent_prices(spark: SparkSession, data_dir: str, as_of_ms: int | None = None) -> DataFrame:
    env = _envelopes(spark, data_dir)
    return prices.recent_prices(env, _as_of(env, as_of_ms))


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.latest_prices(_envelopes(spark, data_dir))


def recent_minute_prices(spark: SparkSession, data_dir: str, as_of_ms: int | None = None) -> DataFrame:
    env = _envelopes(spark, data_dir)
    return prices.recent_minute_prices(env, _as_of(env, as_of_ms))


def minute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.minute_prices(_envelopes(spark, data_dir))


def symbol_ohlcv(spark: SparkSession, data_dir: str, tick_table: str | None = None) -> DataFrame:
    """One symbol's newest ticks; a ``tick_table`` written by ``prices.write_symbol_ticks`` spares reading the others."""
    if tick_table:
        return prices.ohlcv_of_ticks(session.configure(spark).read.parquet(tick_table))
    return prices.symbol_ohlcv(_envelopes(spark, data_dir))


def symbol_minute_stats(spark: SparkSession, data_dir: str, tick_table: str | None = None) -> DataFrame:
    """One symbol's minute averages; ``tick_table`` as in :func:`symbol_ohlcv`."""
    if tick_table:
        return prices.minute_stats_of_ticks(session.configure(spark).read.parquet(tick_table))
    return prices.symbol_minute_stats(_envelopes(spark, data_dir))


def flat_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.register_flat_ticks(_envelopes(spark, data_dir))


def clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean tick table and a quarantine of rejected ticks; returns the clean table."""
    judged = cleaning.judge_ticks(_envelopes(spark, data_dir))
    root = session.run_dir(spark, "clean_ticks")
    replace_table(cleaning.rejected_ticks(judged), f"{root}/quarantine")
    replace_table(cleaning.clean_ticks(judged), f"{root}/ticks")
    return read_table(spark, f"{root}/ticks")


def merge_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ticks of frames, topic, lake and envelope table into one history; rejected ones go to a quarantine table."""
    sources = {
        "frames": normalize.ingest_frames(_frames(spark, data_dir)),
        "topic": topic.decode_records(_records(spark, data_dir)),
        "lake": lake.read_lake(_lake_files(spark, data_dir)),
        "table": _envelopes(spark, data_dir),
    }
    root = session.run_dir(spark, "merged_captures")
    judged = captures.judged_captures(sources).withColumn("accepted", F.col("reason").isNull())
    judged.write.partitionBy("accepted").parquet(f"{root}/judged")
    judged = spark.read.schema(judged.schema).parquet(f"{root}/judged")
    replace_table(judged.where("NOT accepted").select("source", "t_ms", "pos", "symbol", "close", "raw", "reason"), f"{root}/quarantine")
    replace_table(captures.merged_history(judged.where("accepted"), list(sources)), f"{root}/history")
    return read_table(spark, f"{root}/history")


# -- movers -------------------------------------------------------------------

def symbol_window_stats(spark: SparkSession, data_dir: str, as_of_ms: int | None = None) -> DataFrame:
    env = _envelopes(spark, data_dir)
    return movers.symbol_window_stats(env, _as_of(env, as_of_ms))


def top_movers(spark: SparkSession, data_dir: str, as_of_ms: int | None = None, table: str | None = None) -> DataFrame:
    """Rank the movers of the last 10 minutes and replace the rankings ``table``."""
    env = _envelopes(spark, data_dir)
    root = table or session.run_dir(spark, "rankings")
    replace_table(movers.top_movers(env, _as_of(env, as_of_ms)), root)
    return read_table(spark, root)


def rolling_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    env = _envelopes(spark, data_dir)
    bounds = env.agg(F.min("t_ms"), F.max("t_ms")).first()
    if bounds[0] is None:
        return movers.rolling_top_movers(env.limit(0), 0, 0)
    return movers.rolling_top_movers(env, int(bounds[0]), int(bounds[1]))


def movers_24h(spark: SparkSession, data_dir: str, as_of_ms: int | None = None) -> DataFrame:
    env = _envelopes(spark, data_dir)
    return movers.movers_24h(env, _as_of(env, as_of_ms))


def movers_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What buying the five top gainers every five minutes would have earned, beside holding BTCUSDT."""
    return backtest.movers_backtest(_envelopes(spark, data_dir))


def price_alerts(spark: SparkSession, data_dir: str, change: float = alerts.CHANGE) -> DataFrame:
    """An alert whenever a symbol's price has moved by ``change`` since its last alert."""
    return alerts.price_alerts(_envelopes(spark, data_dir), change)


# -- features -----------------------------------------------------------------

def tick_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.tick_features(_envelopes(spark, data_dir))


def train_features(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Build the training rows and replace the training feature ``table`` with them."""
    root = table or session.run_dir(spark, "train_features")
    replace_table(features.train_features(_envelopes(spark, data_dir)), root)
    return read_table(spark, root)


def infer_features(spark: SparkSession, data_dir: str, as_of_ms: int | None = None, table: str | None = None) -> DataFrame:
    """Build the inference rows for the two days before the newest receipt and replace that ``table``."""
    env = _envelopes(spark, data_dir)
    root = table or session.run_dir(spark, "infer_features")
    replace_table(features.infer_features(env, _as_of(env, as_of_ms)), root)
    return read_table(spark, root)


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.label_balance(features.train_features(_envelopes(spark, data_dir)))


def feature_drift(spark: SparkSession, data_dir: str, as_of_ms: int | None = None) -> DataFrame:
    env = _envelopes(spark, data_dir)
    return features.feature_drift(features.train_features(env), features.infer_features(env, _as_of(env, as_of_ms)))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rolling_volatility(_envelopes(spark, data_dir))


def ewma_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.ewma_prices(_envelopes(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.volume_spikes(_envelopes(spark, data_dir))


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.price_jumps(_envelopes(spark, data_dir))


# -- feed frames --------------------------------------------------------------

def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    session.configure(spark)
    return spark.read.schema(FEED_FRAMES).parquet(f"{data_dir.rstrip('/')}/feed_frames.parquet")


def ingest_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every captured frame and write the envelope table; returns the table."""
    root = session.run_dir(spark, "envelopes")
    replace_table(normalize.ingest_frames(_frames(spark, data_dir)), root)
    return read_table(spark, root)


def quarantine_malformed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send good frames to the envelope table and malformed ones to the quarantine table."""
    good, bad = normalize.split_frames(_frames(spark, data_dir))
    root = session.run_dir(spark, "frames")
    replace_table(good, f"{root}/envelopes")
    replace_table(bad, f"{root}/quarantine")
    return read_table(spark, f"{root}/quarantine")


def recover_malformed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the envelope table, append the intact tickers of malformed frames to it, and return these."""
    frames = _frames(spark, data_dir)
    root = session.run_dir(spark, "recovery")
    replace_table(recovery.recovered_envelopes(frames), f"{root}/recovered")
    replace_table(normalize.ingest_frames(frames), f"{root}/envelopes")
    recovered = read_table(spark, f"{root}/recovered")
    append_table(recovered, f"{root}/envelopes")
    return recovery.recovered_tickers(recovered)


def frame_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames_ops.frame_quality_report(_frames(spark, data_dir))


def frame_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames_ops.frame_throughput(_frames(spark, data_dir))


def frame_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.frame_preview(normalize.ingest_frames(_frames(spark, data_dir)))


def publish_envelopes(spark: SparkSession, data_dir: str, connect: Callable | None = None) -> DataFrame:
    """The records the producer sends: one unkeyed JSON value per frame, in frame order.

    They are sent if ``connect`` makes a producer (see ``topic.send``); refused
    ones are written to a table.
    """
    env = normalize.ingest_frames(_frames(spark, data_dir))
    records = normalize.encode_envelopes(env).select("frame_seq", "record_key", "record_value")
    if connect:
        topic.send(records, connect, session.run_dir(spark, "refused_records"))
    return records.orderBy("frame_seq")


# -- topic --------------------------------------------------------------------

def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    session.configure(spark)
    return spark.read.schema(TOPIC_RECORDS).parquet(f"{data_dir.rstrip('/')}/topic_records.parquet")


def decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.decode_records(_records(spark, data_dir))


def topic_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_reports.topic_redeliveries(_records(spark, data_dir))


def dedupe_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_reports.dedupe_records(_records(spark, data_dir))


# -- lake ---------------------------------------------------------------------

def _lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    session.configure(spark)
    return spark.read.schema(LAKE_FILES).parquet(f"{data_dir.rstrip('/')}/lake_files.parquet")


def lake_partition_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_reports.partition_paths(_envelopes(spark, data_dir))


def land_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the decoded topic into a new lake folder and read the lake back."""
    root = session.run_dir(spark, "lake")
    lake.write_lake(topic.decode_records(_records(spark, data_dir)).drop("record_offset"), root)
    return lake.landed_envelopes(spark, root)


def read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every envelope line of the lake; undecodable lines go to a quarantine table."""
    objects = _lake_files(spark, data_dir)
    replace_table(lake.undecodable_lines(objects), session.run_dir(spark, "lake_quarantine"))
    return lake.read_lake(objects)


def restore_topic(spark: SparkSession, data_dir: str, connect: Callable | None = None) -> DataFrame:
    """Rebuild the topic's records from the lake, in their old order, with reports of what is missing or damaged.

    They are sent if ``connect`` makes a producer (see ``topic.send``).
    """
    root = session.run_dir(spark, "restored_topic")
    restoring.landed_lines(_lake_files(spark, data_dir)).write.parquet(f"{root}/lines")
    lines = spark.read.parquet(f"{root}/lines")
    restoring.counting_objects(lines).write.parquet(f"{root}/objects")
    counting = spark.read.parquet(f"{root}/objects")
    replace_table(lines.where("NOT decodable").select("object_path", "line_no", "line"), f"{root}/damaged")
    replace_table(restoring.missing_offsets(counting), f"{root}/missing")
    restoring.write_in_order(lines, counting, f"{root}/records")
    records = restoring.numbered(spark.read.parquet(f"{root}/records"))
    if connect:
        restoring.send_in_order(records, connect, f"{root}/refused")
    return records.drop("part")


def infer_lake_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake's envelope lines read with a schema inferred from the data.

    The lines are staged as text in a run folder and read by Spark's JSON
    reader with inference; the returned DataFrame's ``schema`` is the
    inferred envelope schema.
    """
    root = session.run_dir(spark, "lake_lines")
    lake.lake_lines(_lake_files(spark, data_dir)).select(F.col("line").alias("value")).write.text(root)
    return spark.read.json(root, lineSep="\n")


def reload_envelope_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Replace the envelope ``table`` with every decodable line of the lake."""
    objects = _lake_files(spark, data_dir)
    root = session.run_dir(spark, "reload")
    table = table or f"{root}/envelopes"
    replace_table(lake.undecodable_lines(objects), f"{root}/quarantine")
    replace_table(lake.read_lake(objects).select(*ENVELOPE_COLUMNS), table)
    return read_table(spark, table)


def lake_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_reports.file_inventory(_lake_files(spark, data_dir))


def lake_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_reports.late_files(_lake_files(spark, data_dir))


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    root = session.run_dir(spark, "compacted")
    compaction.compact_lake(_lake_files(spark, data_dir), root)
    return compaction.compacted_records(spark, root)


def repair_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a mended copy of the lake with what the topic still holds; returns its envelopes and where they came from."""
    root = session.run_dir(spark, "mended_lake")
    mending.write_mended_lake(_records(spark, data_dir), _lake_files(spark, data_dir), root)
    return spark.read.parquet(f"{root}/envelopes")


def refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every five-minute refresh of the lake's life; writes the rankings of each to a history table."""
    objects = _lake_files(spark, data_dir)
    root = session.run_dir(spark, "refresh_history")
    all_marks = history.marks(objects)
    replace_table(history.arrived_envelopes(objects), f"{root}/envelopes")
    arrived = read_table(spark, f"{root}/envelopes")
    last = all_marks.agg(F.max("mark_ms")).first()[0] or 0
    replace_table(history.window_movers(arrived, last), f"{root}/movers")
    movers_then = read_table(spark, f"{root}/movers")
    replace_table(history.rankings_history(movers_then), f"{root}/rankings")
    return history.refresh_history(arrived, all_marks, movers_then)


def topic_lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_reports.reconcile(_records(spark, data_dir), _lake_files(spark, data_dir))


# -- candles and market statistics ---------------------------------------------

def minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.minute_candles(_envelopes(spark, data_dir))


def candles_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.candles(_envelopes(spark, data_dir))


def candle_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each minute candle and return the table."""
    root = session.run_dir(spark, "candle_versions")
    replace_table(versions.candle_versions(_envelopes(spark, data_dir)), root)
    return read_table(spark, root)


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market's price index per minute, from clean ticks written once."""
    root = session.run_dir(spark, "market_index")
    replace_table(cleaning.clean_ticks(cleaning.judge_ticks(_envelopes(spark, data_dir))), root)
    return index.market_index(read_table(spark, root))


def minute_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.minute_price_grid(_envelopes(spark, data_dir))


def vwap_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.vwap_24h(_envelopes(spark, data_dir))


def coin_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return league.coin_league_table(_envelopes(spark, data_dir))


def ticks_with_btc_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.ticks_with_btc_price(_envelopes(spark, data_dir))


def symbol_base_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.symbol_base_quote(_envelopes(spark, data_dir))


def implied_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.implied_cross_rates(_envelopes(spark, data_dir))


def same_base_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.same_base_spreads(_envelopes(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.return_correlations(_envelopes(spark, data_dir))


def beta_to_btc(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.beta_to_btc(_envelopes(spark, data_dir))


def co_movement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    session.shared_dir(spark)
    return market.co_movement_groups(market.return_correlations(_envelopes(spark, data_dir)))


def symbol_return_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.symbol_return_clusters(_envelopes(spark, data_dir))


# -- activity, feed health, quality ---------------------------------------------

def symbol_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.symbol_universe(_envelopes(spark, data_dir))


def symbol_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.symbol_activity_daily(_envelopes(spark, data_dir))


def stale_symbols(spark: SparkSession, data_dir: str, as_of_ms: int | None = None) -> DataFrame:
    env = _envelopes(spark, data_dir)
    return activity.stale_symbols(env, _as_of(env, as_of_ms))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.feed_gaps(_envelopes(spark, data_dir))


def feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.feed_sessions(_envelopes(spark, data_dir))


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.ingest_latency(_envelopes(spark, data_dir))


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.late_ticks(_envelopes(spark, data_dir))


def approx_distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_distinct_symbols(_envelopes(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_latency_quantiles(_envelopes(spark, data_dir))


def heavy_hitter_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.heavy_hitter_symbols(_envelopes(spark, data_dir))


def sample_ticks(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each flat tick with the same chance; the same seed and files give the same rows, however they are read."""
    return ticks.sample_ticks(_envelopes(spark, data_dir), fraction, seed)


def envelope_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.envelope_quality_report(_envelopes(spark, data_dir))


def distinct_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the envelope table without exact repeats and return it."""
    root = session.run_dir(spark, "distinct_envelopes")
    replace_table(quality.distinct_envelopes(_envelopes(spark, data_dir)), root)
    return read_table(spark, root)


# -- direction model -------------------------------------------------------------

def _train_and_save(spark: SparkSession, flat: DataFrame) -> tuple[str, DataFrame]:
    """Fitting passes over the training rows many times, so they are written once."""
    path = session.run_dir(spark, "direction_model")
    rows = f"{path}-rows"
    replace_table(features.train_features_of(flat), rows)
    fit, held = model.holdout_split(read_table(spark, rows))
    model.save_model(model.fit_direction_model(fit), path)
    return path, held


def direction_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all but the last day of training rows, save the model, score the held-out day."""
    path, held = _train_and_save(spark, features.written_ticks(_envelopes(spark, data_dir)))
    return model.score(model.load_model(path), held, ["ts", "symbol", "target"])


def direction_model_score(spark: SparkSession, data_dir: str, as_of_ms: int | None = None, model_path: str | None = None) -> DataFrame:
    """Score the inference rows with the model saved at ``model_path``, or a new one, and write the scores table."""
    env = _envelopes(spark, data_dir)
    flat = features.written_ticks(env)
    path = model_path or _train_and_save(spark, flat)[0]
    rows = features.infer_features_of(flat, _as_of(env, as_of_ms))
    root = session.run_dir(spark, "direction_scores")
    replace_table(model.score(model.load_model(path), rows, ["ts", "symbol", "close_24h"]), root)
    return read_table(spark, root)


# -- streams ------------------------------------------------------------------
# Each stream job reads the captured table as a file stream, drains it with
# an available-now trigger, and returns the sink's contents.

def _drain(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def ingest_frames_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    session.configure(spark)
    root = session.run_dir(spark, "ingest_stream")
    frames = stream_sources.table_stream(spark, data_dir, "feed_frames", FEED_FRAMES)
    _drain(pipeline.ingest_stream(frames, f"{root}/envelopes", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/envelopes")


def publish_envelopes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    session.configure(spark)
    root = session.run_dir(spark, "publish_stream")
    frames = stream_sources.table_stream(spark, data_dir, "feed_frames", FEED_FRAMES)
    _drain(pipeline.publish_outbox_stream(frames, f"{root}/outbox", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/outbox")


def land_lake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    session.configure(spark)
    root = session.run_dir(spark, "land_stream")
    records = stream_sources.table_stream(spark, data_dir, "topic_records", TOPIC_RECORDS)
    _drain(pipeline.land_stream(records, f"{root}/lake", f"{root}/checkpoint", trigger={"availableNow": True}))
    return lake.landed_envelopes(spark, f"{root}/lake")


def refresh_envelope_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    session.configure(spark)
    root = session.run_dir(spark, "refresh_stream")
    objects = stream_sources.table_stream(spark, data_dir, "lake_files", LAKE_FILES)
    _drain(pipeline.refresh_stream(objects, f"{root}/envelopes", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/envelopes")


def minute_prices_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    session.configure(spark)
    root = session.run_dir(spark, "minute_prices_stream")
    env = stream_sources.table_stream(spark, data_dir, "ticker_envelopes", ENVELOPE)
    _drain(pipeline.minute_prices_stream(env, f"{root}/table", f"{root}/checkpoint"))
    return pipeline.minute_prices_table(spark, f"{root}/table")


def top_movers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    session.configure(spark)
    root = session.run_dir(spark, "top_movers_stream")
    env = stream_sources.table_stream(spark, data_dir, "ticker_envelopes", ENVELOPE)
    _drain(pipeline.top_movers_stream(env, f"{root}/table", f"{root}/checkpoint"))
    return pipeline.top_movers_table(spark, f"{root}/table")


def latest_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    session.configure(spark)
    root = session.run_dir(spark, "latest_prices")
    env = stream_sources.table_stream(spark, data_dir, "ticker_envelopes", ENVELOPE)
    _drain(pipeline.latest_price_upsert_stream(env, f"{root}/table", f"{root}/checkpoint"))
    return pipeline.latest_price_table(read_table(spark, f"{root}/table"))


# -- incremental and scheduled maintenance ------------------------------------------

def merge_train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from all but the last day of receipts, then merge in the rest."""
    env = _envelopes(spark, data_dir)
    cut = latest_receipt_ms(env) - 86_400_000
    old = env.where(F.col("t_ms") < cut)
    new = env.where(~(F.col("t_ms") < cut) | F.col("t_ms").isNull())
    root = session.run_dir(spark, "train_merge")
    upkeep.merge_envelopes(spark, old, root)
    upkeep.merge_envelopes(spark, new, root)
    return upkeep.training_table(spark, root)


def refresh_cycle(spark: SparkSession, data_dir: str, as_of_ms: int | None = None) -> DataFrame:
    """One scheduled cycle over the captured lake listing; returns the new rankings."""
    tables = cycle.CycleTables(session.run_dir(spark, "cycle"))
    return cycle.run_cycle(spark, _lake_files(spark, data_dir), tables, as_of_ms)
