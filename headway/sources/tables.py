"""Feed tables stored as parquet, one table per ``<name>.parquet`` path.

The five GTFS tables (``routes``, ``trips``, ``stops``, ``stop_times``,
``shapes``) carry ``feed_id`` naming the archive they came from, so one set of
tables holds many feeds.  ``stop_zones`` is the national stop register and
``feed_archives`` lists the received archives.  ``calendar`` and
``calendar_dates`` say on which dates each service of a feed runs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("routes", "trips", "stops", "stop_times", "shapes")
ALL_TABLES = FEED_TABLES + ("stop_zones", "feed_archives", "calendar", "calendar_dates")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass
class FeedTables:
    """Lazily opened tables of one data folder."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


def open_tables(spark: SparkSession, data_dir: str) -> FeedTables:
    return FeedTables(spark, data_dir)
