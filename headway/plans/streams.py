"""Streaming jobs run over a table until it is exhausted, for batch callers.

Each job reads its table as a stream (up to ``BATCH_SIZE`` bytes of files per micro-batch), keeps state
in a fresh checkpoint folder and returns the result table once all input
has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.session import new_scratch_dir
from headway.sources.tables import open_tables, table_path
from headway.streaming import jobs

#: Every batch has a fixed cost, so their number follows the size of a table, not how many files it has.
BATCH_SIZE = 256 << 20


def _source(data_dir: str, name: str) -> str:
    # A glob keeps the table's own folder as the stream's base path.
    path = table_path(data_dir, name)
    head, tail = path.rsplit("/", 1)
    return f"{head}/[{tail[0]}]{tail[1:]}"


def _run(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def stop_frequency_stream(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Weekday hourly arrivals per stop, maintained by a stream over the visits."""
    t = open_tables(spark, data_dir)
    visits = jobs.table_stream(spark, source or _source(data_dir, "stop_times"), t.stop_times.schema, batch_size=BATCH_SIZE)
    out, ck = new_scratch_dir(spark, "stop-frequency"), new_scratch_dir(spark, "stop-frequency-state")
    _run(jobs.start_stop_frequency(visits, t.trips, out, ck))
    return spark.read.parquet(out)


def zone_hours_stream(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Route-zone running hours, maintained by a stream over the visits."""
    t = open_tables(spark, data_dir)
    visits = jobs.table_stream(spark, source or _source(data_dir, "stop_times"), t.stop_times.schema, batch_size=BATCH_SIZE)
    out, ck = new_scratch_dir(spark, "zone-hours"), new_scratch_dir(spark, "zone-hours-state")
    _run(jobs.start_zone_hours(visits, t.trips, t.routes, t.stop_zones, out, ck))
    return jobs.zone_hours_table(spark, out)


def archive_stream_current(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Each operator's current archive, maintained by a stream over received archives."""
    t = open_tables(spark, data_dir)
    archives = jobs.table_stream(spark, source or _source(data_dir, "feed_archives"), t.feed_archives.schema, batch_size=BATCH_SIZE)
    out, ck = new_scratch_dir(spark, "current-versions"), new_scratch_dir(spark, "current-versions-state")
    _run(jobs.start_current_versions(archives, out, ck))
    return jobs.current_versions_table(spark, out)
