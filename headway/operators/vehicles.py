"""How many vehicles a timetable needs at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.clock import service_minute
from headway.operators.rows import TRIP_KEY, VISIT_ORDER_COLUMNS, unique_trips


def trip_ends(stop_times: DataFrame) -> DataFrame:
    """Each trip's first and last visit, as structs of the columns that order visits.

    Structs compare field by field with nulls first, as visits are ordered, so
    a partial minimum and maximum per task is all that is shuffled.
    """
    visit = F.struct(*VISIT_ORDER_COLUMNS)
    return stop_times.groupBy(*TRIP_KEY).agg(F.min(visit).alias("first_visit"), F.max(visit).alias("last_visit"))


def peak_vehicles(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Per service, the most trips under way in one minute, and the first minute with that many.

    A trip is under way from its first minute up to but not including its last.
    Starts and ends are summed per minute first, so the running sum sees at most
    one row per minute of the service day.  Trips without visits or without a
    known first or last minute are counted in ``trips_left_out``.
    """
    ends = trip_ends(stop_times).select(*TRIP_KEY, service_minute("first_visit.arrival_time").alias("_start"),
                                        service_minute("last_visit.arrival_time").alias("_end"))
    change = [F.struct(F.col(c).alias("minute"), F.lit(n).alias("change"), F.lit(0).alias("left_out"))
              for c, n in (("_start", 1), ("_end", -1))]
    known = F.col("_start").isNotNull() & F.col("_end").isNotNull()
    # Trips never under way still give their service a row, at no minute.
    idle = F.struct(F.lit(None).cast("int").alias("minute"), F.lit(0).alias("change"),
                    F.when(known, 0).otherwise(1).alias("left_out"))
    events = (unique_trips(trips, "service_id").join(ends, TRIP_KEY, "left")
              .select("feed_id", "service_id", F.explode(F.when(F.col("_end") > F.col("_start"), F.array(*change))
                                                         .otherwise(F.array(idle))).alias("_event"))
              .groupBy("feed_id", "service_id", F.col("_event.minute").alias("minute"))
              .agg(F.sum("_event.change").alias("_change"), F.sum("_event.left_out").alias("_left_out")))
    by_minute = Window.partitionBy("feed_id", "service_id").orderBy(F.col("minute").asc_nulls_first())
    under_way = events.withColumn("_vehicles", F.sum("_change").over(by_minute))
    peak = F.max("_vehicles")
    return (under_way.groupBy("feed_id", "service_id")
            .agg(peak.alias("peak_vehicles"),
                 F.when(peak > 0, F.max_by("minute", F.struct("_vehicles", -F.col("minute")))).alias("peak_minute"),
                 F.sum("_left_out").alias("trips_left_out")))
