"""How many buses serve a stop, or start on a line, in each time window.

Windows are a grid of equal half-open intervals over the service day (hours
0-24 by default).  A visit's window is computed arithmetically from its
wrapped minute, so no range join or window table is needed; a span that does
not divide the day leaves the remainder without a window, and visits there
(or with a missing clock) form their own null-window group.  Counts are
sparse: a window without buses has no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.clock import clock_hour, hour_label, window_label, wrapped_minute
from headway.functions.cost import day_type
from headway.operators.rows import ROUTE_KEY, TRIP_KEY, distinct_visits, join_trips, trips_with_route, unique_routes, unique_trips


# --- windows ---------------------------------------------------------------

def window_of_minute(minute, span_minutes: int = 60, day_start: int = 0, day_end: int = 24):
    """Window number (from 1) of a wrapped minute, or null outside whole windows."""
    m = (F.col(minute) if isinstance(minute, str) else minute) - F.lit(day_start * 60)
    idx = F.floor(m / F.lit(span_minutes))
    whole = (m >= 0) & ((idx + 1) * span_minutes <= (day_end - day_start) * 60)
    return F.when(whole, (idx + 1).cast("int"))


def assign_window(visits: DataFrame, span_minutes: int = 60, day_start: int = 0,
                  day_end: int = 24, clock: str = "arrival_time") -> DataFrame:
    """Add ``window_id`` for each row's wrapped arrival.

    The wrapped minute is materialised first so the clock is parsed once.
    """
    return (visits.withColumn("_wrapped_minute", wrapped_minute(clock))
            .withColumn("window_id", window_of_minute("_wrapped_minute", span_minutes, day_start, day_end))
            .drop("_wrapped_minute"))


def with_window_labels(counts: DataFrame, span_minutes: int = 60, day_start: int = 0) -> DataFrame:
    """Add ``x_axis`` (``H:MM``), ``starting_time`` and ``ending_time`` of each
    row's window, computed from the id; all null for the null window."""
    start = (F.col("window_id") - 1) * span_minutes + day_start * 60
    return (counts.withColumn("x_axis", window_label(start))
            .withColumn("starting_time", start / 60.0)
            .withColumn("ending_time", (start + span_minutes) / 60.0))


# --- services ----------------------------------------------------------------

def trips_per_service(trips: DataFrame) -> DataFrame:
    """Distinct trips per feed and service, both directions together."""
    return trips.groupBy("feed_id", "service_id").agg(F.count_distinct("trip_id").alias("n"))


def busiest_service(trips: DataFrame) -> DataFrame:
    """Per feed, the service with the most trips; ties go to the smallest id
    as text (``10`` before ``2``)."""
    w = Window.partitionBy("feed_id").orderBy(F.col("n").desc(), F.col("service_id").asc_nulls_first())
    return (trips_per_service(trips).withColumn("_rank", F.row_number().over(w))
            .where("_rank = 1").drop("_rank"))


def busiest_service_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """Trips of their feed's busiest service: keys, service, route, direction and any further ``columns``."""
    top = busiest_service(trips).select("feed_id", "service_id")
    return (unique_trips(trips, "service_id", "route_id", "direction_id", *columns)
            .join(top, ["feed_id", "service_id"], "left_semi"))


def for_busiest_service(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Visits of trips that run in their feed's busiest service, with the service id."""
    t = busiest_service_trips(trips).select(*TRIP_KEY, "service_id")
    return join_trips(stop_times, t).select(*stop_times.columns, "service_id")


# --- trip starts ---------------------------------------------------------------

def trip_origins(stop_times: DataFrame, trips: DataFrame, direction_id: int = 0) -> DataFrame:
    """First-stop visits (``stop_sequence`` literally 1) of trips in one
    direction, so a round trip counts once.

    A trip numbered from 0 or in steps of 10 is represented by its visit
    numbered 1, if any, and is otherwise absent.
    """
    starts = distinct_visits(stop_times.where(F.col("stop_sequence") == 1))
    t = (unique_trips(trips, "route_id", "service_id", "direction_id")
         .where(F.col("direction_id") == direction_id)
         .select(*TRIP_KEY, "route_id", "service_id", "direction_id"))
    return starts.join(t, TRIP_KEY, "inner")


def trips_per_hour(stop_times: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Direction-0 trip starts of each feed's busiest service, per route and
    wrapped arrival hour, with the hour's ``H:00`` label."""
    starts = distinct_visits(stop_times.where(F.col("stop_sequence") == 1))
    t = busiest_service_trips(trips).where(F.col("direction_id") == 0).select(*TRIP_KEY, "route_id")
    r = unique_routes(routes, "route_short_name")
    counted = (starts.join(t, TRIP_KEY, "inner")
               .select("feed_id", "route_id", clock_hour("arrival_time").alias("arrival_hour"))
               .groupBy("feed_id", "route_id", "arrival_hour").agg(F.count(F.lit(1)).alias("n")))
    return (counted.join(r, ROUTE_KEY, "left")
            .select("feed_id", "route_id", "route_short_name", "arrival_hour",
                    hour_label("arrival_hour").alias("time_window"), "n"))


def line_frequency(stop_times: DataFrame, trips: DataFrame, span_minutes: int = 60,
                   service_id: str = "1", direction_id: int = 0) -> DataFrame:
    """Trip starts per route and window for one service and direction."""
    starts = distinct_visits(stop_times.where(F.col("stop_sequence") == 1))
    t = (unique_trips(trips, "route_id", "service_id", "direction_id")
         .where((F.col("service_id") == service_id) & (F.col("direction_id") == direction_id))
         .select(*TRIP_KEY, "route_id"))
    return (assign_window(starts.join(t, TRIP_KEY, "inner"), span_minutes)
            .groupBy("feed_id", "route_id", "window_id").agg(F.count(F.lit(1)).alias("n")))


def peak_window_per_route(stop_times: DataFrame, trips: DataFrame, span_minutes: int = 15,
                          service_id: str = "1") -> DataFrame:
    """Each route's busiest window of trip starts; ties to the earliest window."""
    counts = line_frequency(stop_times, trips, span_minutes, service_id).where(
        F.col("window_id").isNotNull())
    w = Window.partitionBy("feed_id", "route_id").orderBy(F.col("n").desc(), F.col("window_id"))
    best = counts.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
    return with_window_labels(best, span_minutes).select("feed_id", "route_id", "window_id", "x_axis", "n")


def for_route_name(stop_times: DataFrame, trips: DataFrame, routes: DataFrame,
                   short_name: str = "16", service_id: str = "1", direction_id: int = 0) -> DataFrame:
    """Trip starts of every route carrying a short name (any number per feed)."""
    chosen = routes.where(F.col("route_short_name") == short_name).select(*ROUTE_KEY)
    t = (unique_trips(trips, "route_id", "service_id", "direction_id")
         .where((F.col("service_id") == service_id) & (F.col("direction_id") == direction_id))
         .select(*TRIP_KEY, "route_id").join(chosen, ROUTE_KEY, "left_semi"))
    starts = distinct_visits(stop_times.where(F.col("stop_sequence") == 1))
    return starts.join(t, TRIP_KEY, "inner").select("feed_id", "route_id", "trip_id", "arrival_time")


# --- stop counts ----------------------------------------------------------------

def service_visits(stop_times: DataFrame, trips: DataFrame, service_id: str = "1") -> DataFrame:
    """Distinct visits of trips in one service."""
    t = trips.where(F.col("service_id") == service_id).select(*TRIP_KEY)
    return distinct_visits(join_trips(stop_times, t, "left_semi"))


def stop_frequency(stop_times: DataFrame, trips: DataFrame, span_minutes: int = 60,
                   service_id: str = "1", stop_id: str | None = None) -> DataFrame:
    """Arrivals per stop and window for one service, all routes and directions
    together; a trip calling twice counts twice.  ``stop_id`` optionally
    restricts the count to one stop (filtered at the scan)."""
    if stop_id is not None:
        stop_times = stop_times.where(F.col("stop_id") == stop_id)
    visits = assign_window(service_visits(stop_times, trips, service_id), span_minutes)
    return visits.groupBy("feed_id", "stop_id", "window_id").agg(F.count(F.lit(1)).alias("n"))


def _visits_with_short_names(stop_times, trips, routes, service_id):
    named = trips_with_route(trips.where(F.col("service_id") == service_id), routes, [], ["route_short_name"])
    return distinct_visits(join_trips(stop_times, named))


def stop_route_frequency(stop_times: DataFrame, trips: DataFrame, routes: DataFrame,
                         span_minutes: int = 60, service_id: str = "1",
                         short_name: str | None = None) -> DataFrame:
    """``stop_frequency`` split by route short name (routes sharing a short
    name count together; an unknown route gives a null name)."""
    v = assign_window(_visits_with_short_names(stop_times, trips, routes, service_id), span_minutes)
    if short_name is not None:
        v = v.where(F.col("route_short_name") == short_name)
    return v.groupBy("feed_id", "stop_id", "window_id", "route_short_name").agg(
        F.count(F.lit(1)).alias("n"))


def stop_overlay(stop_times: DataFrame, trips: DataFrame, routes: DataFrame,
                 short_name: str = "16", span_minutes: int = 60, service_id: str = "1") -> DataFrame:
    """Per stop and whole window: all arrivals beside one line's arrivals, with
    the line's colour (that of its lowest route id in the feed)."""
    v = assign_window(_visits_with_short_names(stop_times, trips, routes, service_id), span_minutes)
    counts = (v.where(F.col("window_id").isNotNull())
              .groupBy("feed_id", "stop_id", "window_id")
              .agg(F.count(F.lit(1)).alias("n_all"),
                   F.count_if(F.col("route_short_name") == short_name).alias("n_line")))
    colours = (routes.where(F.col("route_short_name") == short_name)
               .groupBy("feed_id").agg(F.min_by("route_color", "route_id").alias("_color"))
               .select("feed_id", F.concat(F.lit("#"), F.col("_color")).alias("line_color")))
    return (with_window_labels(counts, span_minutes)
            .join(colours, "feed_id", "left")
            .select("feed_id", "stop_id", "window_id", "x_axis", "n_all", "n_line", "line_color"))


def busiest_stops(stop_times: DataFrame, trips: DataFrame, k: int = 10, service_id: str = "1") -> DataFrame:
    """Per feed, the ``k`` stops with the most arrivals (ties to the smaller id).

    The rank filter lets Spark keep only each task's own top ``k`` per feed
    before the final shuffle.
    """
    counts = service_visits(stop_times, trips, service_id).groupBy("feed_id", "stop_id").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("feed_id").orderBy(F.col("n").desc(), F.col("stop_id"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("feed_id", "rank", "stop_id", "n"))


def frequency_series(counts: DataFrame) -> DataFrame:
    """Each route's hourly counts (``trips_per_hour`` rows) in clock order, with
    a chart title, so ``6:00`` precedes ``10:00``."""
    kept = counts.where(F.col("arrival_hour").isNotNull())
    w = Window.partitionBy("feed_id", "route_id").orderBy("arrival_hour")
    return kept.select(
        "feed_id", "route_id",
        F.concat(F.lit("Trips per hour - route "),
                 F.coalesce(F.col("route_short_name"), F.col("route_id"))).alias("title"),
        F.row_number().over(w).cast("int").alias("position"),
        F.col("time_window").alias("label"), "n")


def trip_starts_by_day_type(stop_times: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Trip starts in direction 0 per route, day type and hour, over every service."""
    t = unique_trips(trips.where("direction_id = 0"), "route_id", "service_id")
    starts = (distinct_visits(stop_times.where("stop_sequence = 1")).join(t, TRIP_KEY)
              .groupBy(*ROUTE_KEY, day_type("service_id").alias("day_type"), clock_hour("arrival_time").alias("arrival_hour"))
              .agg(F.count("*").alias("n")))
    return (starts.join(unique_routes(routes, "route_short_name"), ROUTE_KEY, "left")
            .select("feed_id", "route_id", "route_short_name", "day_type", "arrival_hour",
                    hour_label("arrival_hour").alias("time_window"), "n"))
