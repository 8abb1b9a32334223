"""Waiting times for a line at a stop, from the gaps between its buses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.clock import service_minute
from headway.operators.rows import TRIP_KEY, distinct_visits, unique_trips

LINE_AT_STOP = ["feed_id", "service_id", "stop_id", "route_id", "direction_id"]


def stop_waiting_times(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Per service, stop, line and direction: visits, the longest gap and the mean wait in minutes.

    Someone who comes at a random moment falls into a gap in proportion to its
    length and waits half of it on average, hence the sum of squared gaps over
    twice their sum.  Visits are counted per minute before gaps are formed, so a
    busy stop brings at most one row per minute of the service day to a group.
    """
    visits = distinct_visits(stop_times).withColumn("_minute", service_minute("arrival_time")).where("_minute IS NOT NULL")
    per_minute = (visits.join(unique_trips(trips, "service_id", "route_id", "direction_id"), TRIP_KEY)
                  .groupBy(*LINE_AT_STOP, "_minute").agg(F.count("*").alias("_visits")))
    before = F.lag("_minute").over(Window.partitionBy(*LINE_AT_STOP).orderBy("_minute"))
    gap, n = F.col("_gap"), F.sum("_visits")
    return (per_minute.withColumn("_gap", F.col("_minute") - before).groupBy(*LINE_AT_STOP)
            .agg(n.alias("n"),
                 # Several buses in one minute have gaps of 0 between them.
                 F.when(n > 1, F.coalesce(F.max(gap), F.lit(0))).alias("longest_gap"),
                 (F.sum(gap * gap) / (2 * F.sum(gap))).alias("mean_wait")))
