"""tickstream: Spark jobs for a crypto mini-ticker market feed.

The feed arrives as JSON frames of ticker objects.  The jobs normalize the
frames into envelopes, move them through a message topic and a time-folder
data lake into an envelope table, and compute prices, candles, movers,
market statistics and machine-learning feature tables from that table.

Everything is a ``DataFrame -> DataFrame`` function so that the same code
serves batch jobs and Structured Streaming queries; reading and writing stay
in :mod:`tickstream.sources` and the end-to-end jobs in :mod:`tickstream.plans`.
"""

__all__ = ["session", "schemas"]
