"""Streaming jobs: stop frequency, route-zone hours and current feed versions."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from headway.functions.keys import normalised_agency
from headway.operators.costing import labelled_segments
from headway.operators.frequency import assign_window
from headway.operators.rows import TRIP_KEY
from headway.operators.zones import zone_segments
from headway.session import ship_headway


def table_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 1,
                 batch_size: int | None = None) -> DataFrame:
    """A folder (or glob) of parquet files read as a stream, a few files per batch.

    With ``batch_size`` a batch takes files of up to that many bytes instead,
    so that a table of many small files needs few batches.
    """
    limit = ("maxBytesPerTrigger", batch_size) if batch_size else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def _visits_of_touched_trips(batch: DataFrame, batch_id: int, stored: str) -> DataFrame:
    """Keep a batch's visits in the folder ``stored``; return them with all earlier visits of the same trips.

    ``batch_id`` tells when a visit arrived.  A repeated batch replaces its own part.
    """
    schema = StructType([*batch.schema, StructField("batch_id", LongType())])
    batch.write.mode("overwrite").parquet(f"{stored}/batch_id={batch_id}")
    known = batch.sparkSession.read.schema(schema).parquet(stored)
    arrived = known.where(F.col("batch_id") == batch_id)
    # Visits arrive feed by feed, so the range of feeds lets the scan skip most earlier visits.
    first, last = arrived.agg(F.min("feed_id"), F.max("feed_id")).first()
    earlier = known.where((F.col("batch_id") < batch_id) & F.col("feed_id").between(first, last))
    if earlier.isEmpty():
        return arrived
    return arrived.unionByName(earlier.join(arrived.select(*TRIP_KEY).dropDuplicates(), TRIP_KEY, "left_semi"))


# --- stop frequency ------------------------------------------------------------------

def start_stop_frequency(visits: DataFrame, trips: DataFrame, out_dir: str, checkpoint: str,
                         span_minutes: int = 60, service_id: str = "1") -> StreamingQuery:
    """Keep ``out_dir`` holding the current counts per stop and window (rewritten each batch).

    Exact repeats count once even when they arrive in different batches: a batch
    adds only visits that no earlier one brought.  The visits and what each batch
    added are kept beside the stream's progress in ``checkpoint``.
    """
    stored, added = f"{checkpoint.rstrip('/')}/visits", f"{checkpoint.rstrip('/')}/counts"
    columns = visits.columns

    def count(batch: DataFrame, batch_id: int) -> None:
        known = _visits_of_touched_trips(batch, batch_id, stored)
        t = trips.where(F.col("service_id") == service_id).select(*TRIP_KEY)
        new = (known.join(t, TRIP_KEY, "left_semi").repartition(*TRIP_KEY)
               .groupBy(*columns).agg(F.min("batch_id").alias("_first")).where(F.col("_first") == batch_id))
        (assign_window(new, span_minutes).groupBy("feed_id", "stop_id", "window_id").agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(f"{added}/batch_id={batch_id}"))
        (batch.sparkSession.read.parquet(added).where(F.col("batch_id") <= batch_id)
         .groupBy("feed_id", "stop_id", "window_id").agg(F.sum("n").alias("n"))
         .write.mode("overwrite").parquet(out_dir))

    return visits.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint).start()


# --- route-zone hours ----------------------------------------------------------------

def _restated_trips(visits: DataFrame, trips: DataFrame, routes: DataFrame, stop_zones: DataFrame) -> DataFrame:
    """Minutes and unknown segments per trip, route name and zone, by the operators of the batch job.

    A trip that no longer charges any zone keeps one row without a zone, which replaces what it had.
    """
    totals = (labelled_segments(zone_segments(visits, stop_zones), trips, routes)
              .groupBy(*TRIP_KEY, "route_long_name", "TariffZoneDisplayName")
              .agg(F.sum("minutes").alias("minutes"), F.count_if(F.col("minutes").isNull()).alias("unknown")))
    return visits.select(*TRIP_KEY).dropDuplicates().join(totals, TRIP_KEY, "left")


def start_zone_hours(visits: DataFrame, trips: DataFrame, routes: DataFrame, stop_zones: DataFrame,
                     out_dir: str, checkpoint: str) -> StreamingQuery:
    """Keep route-zone hours current as visits arrive, in any order and over any number of batches.

    Each batch adds its visits to ``out_dir/visits``, reads back all visits of the
    trips it touches, and writes what these trips now charge to ``out_dir/trips``.
    A late visit can change its trip's breaks, so trips are restated, never added
    to.  Both are written per batch, and a repeated batch replaces its own part.
    """
    stored, restated = f"{out_dir.rstrip('/')}/visits", f"{out_dir.rstrip('/')}/trips"

    def restate(batch: DataFrame, batch_id: int) -> None:
        whole = _visits_of_touched_trips(batch, batch_id, stored).drop("batch_id")
        _restated_trips(whole, trips, routes, stop_zones).write.mode("overwrite").parquet(f"{restated}/batch_id={batch_id}")

    return visits.writeStream.foreachBatch(restate).option("checkpointLocation", checkpoint).start()


def zone_hours_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current route-zone hours, from what each trip charged when a batch last touched it."""
    trips = spark.read.parquet(f"{out_dir.rstrip('/')}/trips")
    latest = F.max("batch_id").over(Window.partitionBy(*TRIP_KEY))
    return (trips.withColumn("_latest", latest).where("batch_id = _latest AND unknown IS NOT NULL")
            .groupBy("feed_id", "route_long_name", "TariffZoneDisplayName")
            .agg(F.when(F.sum("unknown") == 0, F.sum("minutes") / 60.0).alias("travel_hours")))


# --- current feed versions -----------------------------------------------------------

VERSION_SCHEMA = ("agency_code string, feed_id string, feed_version string, received_micros long, "
                  "versions long")
VERSION_STATE_SCHEMA = "feed_id string, feed_version string, received_micros long, seen string"


def _version_state_update(key, batches, state):
    agency = key[0]
    rows = pd.concat(list(batches), ignore_index=True)
    if state.exists:
        feed_id, version, received, seen = state.get
        best = (version, received, feed_id)
        seen = set(json.loads(seen))
    else:
        best, seen = None, set()
    for r in rows.itertuples(index=False):
        seen.add(r.feed_version)
        cand = (r.feed_version, int(r.received_micros), r.feed_id)
        if best is None or cand[:2] > best[:2]:
            best = cand
    state.update((best[2], best[0], best[1], json.dumps(sorted(seen))))
    yield pd.DataFrame([(agency, best[2], best[0], best[1], len(seen))],
                       columns=["agency_code", "feed_id", "feed_version", "received_micros", "versions"])


def current_version_updates(archives: DataFrame) -> DataFrame:
    """Per operator, its current archive whenever a batch changes it.  A late
    older version never replaces a newer one; a re-delivery only moves
    ``received_at`` forward."""
    a = archives.select(normalised_agency("agency_code").alias("agency_code"), "feed_id", "feed_version",
                        F.unix_micros("received_at").alias("received_micros"))
    return a.groupBy("agency_code").applyInPandasWithState(
        _version_state_update, VERSION_SCHEMA, VERSION_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def start_current_versions(archives: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    ship_headway(archives.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return (current_version_updates(archives).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).start())


def current_versions_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each operator's row from the latest batch that updated it."""
    u = spark.read.parquet(out_dir)
    latest = u.groupBy("agency_code").agg(F.max_by(F.struct(*[c for c in u.columns if c != "agency_code"]),
                                                    "batch_id").alias("r"))
    return latest.select("agency_code", "r.feed_id", "r.feed_version",
                         F.timestamp_micros("r.received_micros").alias("received_at"), "r.versions")
