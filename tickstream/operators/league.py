"""Daily league table of coins by dollar volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.symbols import base_asset, quote_asset
from tickstream.operators.candles import last_ticks_of_day
from tickstream.operators.ticks import FLAT_CTE


def coin_league_table(envelopes: DataFrame, dollars: tuple[str, ...] = ("USDT", "USD", "USDC"), coins: tuple[str, ...] = ("BTC", "ETH")) -> DataFrame:
    """Per UTC day: each coin's dollar price, dollar volume over all its pairs, market share and rank.

    Volumes are the exchange's own 24h totals in the day's last tick of a pair,
    so repeated ticks change nothing.  Pairs quoted in one of ``coins`` are
    converted at the day's last price of that coin in the first of ``dollars``.
    """
    last = last_ticks_of_day(envelopes).select(
        "day", "symbol", base_asset(F.col("symbol")).alias("base_asset"), quote_asset(F.col("symbol")).alias("quote"), "last.*"
    )
    markets = {coin: coin + dollars[0] for coin in coins}
    rates = last.where(F.col("symbol").isin(*markets.values())).groupBy("day").agg(
        *[F.max(F.when(F.col("symbol") == market, F.col("close_24h"))).alias(f"_{coin}") for coin, market in markets.items()]
    )
    worth = F.when(F.col("quote").isin(*dollars), F.lit(1.0))
    for coin in coins:
        worth = worth.when(F.col("quote") == coin, F.col(f"_{coin}"))
    pairs = last.where("quote IS NOT NULL").join(rates, "day", "left").select(
        "day", "base_asset", "symbol", (F.col("close_24h") * worth).alias("price"), (F.col("quote_volume_24h") * worth).alias("volume")
    ).where("price IS NOT NULL AND volume IS NOT NULL")
    table = pairs.groupBy("day", "base_asset").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.min_by("price", F.struct((-F.col("volume")).alias("least"), "symbol")).alias("price_usd"),
        F.sum("volume").alias("volume_usd"),
    )
    day = Window.partitionBy("day")  # one row for each coin
    total = F.sum("volume_usd").over(day)
    return table.select(
        "day",
        F.row_number().over(day.orderBy(F.desc("volume_usd"), "base_asset")).cast("bigint").alias("rank"),
        "base_asset",
        "n_pairs",
        "price_usd",
        "volume_usd",
        F.when(total != 0, 100 * F.col("volume_usd") / total).alias("share_pct"),
    )


COIN_LEAGUE_TABLE_SQL = "WITH " + FLAT_CTE + """,
last AS (
  SELECT CAST(epoch_ms(ts_ms) AS DATE) AS day, symbol,
         regexp_extract(symbol, '^.+?(USDT|USDC|USD|BTC|ETH)$', 1) AS quote,
         arg_max(struct_pack(close_24h, quote_volume_24h),
                 (ts_ms, t_ms, pos, close_24h, quote_volume_24h, base_volume_24h)) AS l
  FROM flat WHERE ts_ms IS NOT NULL GROUP BY 1, 2
),
worth AS (
  SELECT p.*, CASE p.quote WHEN 'BTC' THEN b.l.close_24h WHEN 'ETH' THEN e.l.close_24h ELSE 1 END AS worth
  FROM last p LEFT JOIN last b ON b.day = p.day AND b.symbol = 'BTCUSDT'
  LEFT JOIN last e ON e.day = p.day AND e.symbol = 'ETHUSDT' WHERE p.quote <> ''
),
pairs AS (
  SELECT day, symbol, left(symbol, length(symbol) - length(quote)) AS base_asset,
         l.close_24h * worth AS price, l.quote_volume_24h * worth AS volume FROM worth
),
coins AS (
  SELECT day, base_asset, count(*) AS n_pairs, first(price ORDER BY volume DESC, symbol) AS price_usd, sum(volume) AS volume_usd
  FROM pairs WHERE price IS NOT NULL AND volume IS NOT NULL GROUP BY 1, 2
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY volume_usd DESC, base_asset) AS rank, base_asset, n_pairs, price_usd, volume_usd,
       CASE WHEN sum(volume_usd) OVER (PARTITION BY day) <> 0 THEN 100 * volume_usd / sum(volume_usd) OVER (PARTITION BY day) END AS share_pct
FROM coins"""
