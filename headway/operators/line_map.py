"""Lines as map features: their most used shape and how often they run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.clock import clock_hour
from headway.operators.frequency import busiest_service_trips
from headway.operators.rows import ROUTE_KEY, TRIP_KEY, distinct_visits, unique_routes


def shape_paths(shapes: DataFrame) -> DataFrame:
    """``(feed_id, shape_id, path)``: each shape's points in order, as ``[longitude, latitude]``."""
    point = F.struct("shape_pt_sequence", F.array("shape_pt_lon", "shape_pt_lat").alias("position"))
    return (shapes.groupBy("feed_id", "shape_id").agg(F.sort_array(F.collect_set(point)).alias("_points"))
            .select("feed_id", "shape_id", F.col("_points.position").alias("path")))


def line_frequency_map(stop_times: DataFrame, trips: DataFrame, routes: DataFrame, shapes: DataFrame) -> DataFrame:
    """Each line with its busiest hour of trip starts and the path that most of them take.

    Starts are those of :func:`headway.operators.frequency.trips_per_hour`.  They
    are counted once per line, hour and shape; both choices are made from these
    counts, and only the chosen shapes' points are gathered.
    """
    t = busiest_service_trips(trips, "shape_id").where("direction_id = 0").select(*TRIP_KEY, "route_id", "shape_id")
    drawn = shapes.select("feed_id", "shape_id").dropDuplicates().withColumn("_drawn", F.col("shape_id"))
    counts = (distinct_visits(stop_times.where("stop_sequence = 1")).join(t, TRIP_KEY)
              .groupBy(*ROUTE_KEY, "shape_id", clock_hour("arrival_time").alias("hour")).agg(F.count("*").alias("n"))
              .join(drawn, ["feed_id", "shape_id"], "left"))

    def most(column: str, names: tuple[str, str]) -> DataFrame:
        # The least of (-count, value) is the largest count, and of equal ones the smallest value.
        totals = counts.groupBy(*ROUTE_KEY, column).agg(F.sum("n").alias("n"))
        best = F.min(F.when(F.col(column).isNotNull(), F.struct((-F.col("n")).alias("n"), F.col(column).alias("value"))))
        return totals.groupBy(*ROUTE_KEY).agg(best.alias("_best")).select(
            *ROUTE_KEY, F.col("_best.value").alias(names[0]), (-F.col("_best.n")).alias(names[1]))

    lines = most("hour", ("peak_hour", "peak_trips")).join(most("_drawn", ("shape_id", "_starts")), ROUTE_KEY)
    chosen = lines.select("feed_id", "shape_id").dropDuplicates()
    paths = shape_paths(shapes.join(chosen, ["feed_id", "shape_id"], "left_semi"))
    return (lines.join(unique_routes(routes, "route_short_name"), ROUTE_KEY, "left")
            .join(paths, ["feed_id", "shape_id"], "left")
            .select("feed_id", "route_id", "route_short_name", "peak_hour", "peak_trips", "shape_id", "path"))
