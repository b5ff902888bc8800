"""The scheduled refresh: reload the envelope table from the lake, then rebuild features and rankings.

Each table is replaced by a new committed version, so a step that fails
leaves the tables of earlier steps (and the previous versions of its own
table) intact, and running the cycle twice over the same lake gives the
same contents.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream.operators import features, movers
from tickstream.schemas import ENVELOPE_COLUMNS
from tickstream.sources import lake
from tickstream.sources.tables import read_table, replace_table


@dataclass(frozen=True)
class CycleTables:
    """Where the cycle keeps its tables."""

    root: str

    @property
    def envelopes(self) -> str:
        return f"{self.root}/envelopes"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/lake_quarantine"

    @property
    def train(self) -> str:
        return f"{self.root}/train_features"

    @property
    def infer(self) -> str:
        return f"{self.root}/infer_features"

    @property
    def rankings(self) -> str:
        return f"{self.root}/rankings"


def reload_envelopes(objects: DataFrame, tables: CycleTables) -> None:
    """Replace the envelope table with every decodable line of the lake; quarantine the rest."""
    replace_table(lake.undecodable_lines(objects), tables.quarantine)
    replace_table(lake.read_lake(objects).select(*ENVELOPE_COLUMNS), tables.envelopes)


def run_cycle(spark: SparkSession, objects: DataFrame, tables: CycleTables, as_of_ms: int | None = None) -> DataFrame:
    """One refresh; returns the rankings table.  ``as_of`` defaults to the newest receipt."""
    reload_envelopes(objects, tables)
    env = read_table(spark, tables.envelopes)
    if as_of_ms is None:
        latest = env.agg(F.max("t_ms")).first()[0]
        as_of_ms = int(latest) if latest is not None else 0
    replace_table(features.train_features(env), tables.train)
    replace_table(features.infer_features(env, as_of_ms), tables.infer)
    replace_table(movers.top_movers(env, as_of_ms), tables.rankings)
    return read_table(spark, tables.rankings)


def cycle_stream(spark: SparkSession, lake_root: str, tables: CycleTables, checkpoint: str,
                 every: str = "5 minutes") -> StreamingQuery:
    """Run the cycle over the whole lake every ``every``, whether or not new objects have arrived.

    So rankings move on to an empty window during an outage.  Spark's rate
    source serves as the clock; its rows are not used.
    """

    def cycle(batch: DataFrame, batch_id: int) -> None:
        run_cycle(spark, lake.lake_objects(spark, lake_root), tables, int(time.time() * 1000))

    return (
        spark.readStream.format("rate")
        .load()
        .writeStream.option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
        .foreachBatch(cycle)
        .start()
    )
