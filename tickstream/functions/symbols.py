"""Splitting exchange symbols into base and quote assets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quote assets the feed trades against, longest first so that USDT and USDC
# win over USD.
QUOTE_ASSETS = ["USDT", "USDC", "USD", "BTC", "ETH"]


def quote_asset(symbol: Column) -> Column:
    """The longest known quote asset the symbol ends with, leaving a non-empty base."""
    expr = None
    for quote in sorted(QUOTE_ASSETS, key=len, reverse=True):
        cond = symbol.endswith(quote) & (F.length(symbol) > len(quote))
        expr = F.when(cond, F.lit(quote)) if expr is None else expr.when(cond, F.lit(quote))
    return expr


def base_asset(symbol: Column) -> Column:
    """The symbol without its quote asset; NULL when no quote asset matches."""
    quote = quote_asset(symbol)
    return F.when(quote.isNotNull(), symbol.substr(F.lit(1), F.length(symbol) - F.length(quote)))
