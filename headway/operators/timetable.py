"""Joining visits with their trips and routes, filters and compact keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.clock import wrapped_hours
from headway.operators.rows import ROUTE_KEY, TRIP_KEY, number_rows, trips_with_route, unique_trips


def natural_left_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on every column name the two tables share.

    Two key values match when they are equal or both null, and a left row
    appears once per matching right row, as an untyped analysis notebook
    would join.  Output: all left columns, then the right's other columns.
    """
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("tables share no column to join on")
    l, r = left.alias("l"), right.alias("r")
    cond = reduce(lambda a, b: a & b, [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in shared])
    extra = [c for c in right.columns if c not in shared]
    return l.join(r, cond, "left").select(*[F.col(f"l.{c}") for c in left.columns],
                                          *[F.col(f"r.{c}") for c in extra])


def timetable(stop_times: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Every visit with its trip's route, service and direction and the
    route's short name; a visit without a known trip or route keeps nulls."""
    t = trips_with_route(trips, routes, ["route_id", "service_id", "direction_id"], ["route_short_name"])
    v = stop_times.select(*TRIP_KEY, "stop_sequence", "stop_id", "arrival_time", "departure_time")
    return (v.join(t, TRIP_KEY, "left")
            .select("feed_id", "trip_id", "stop_sequence", "stop_id", "arrival_time",
                    "departure_time", "route_id", "service_id", "direction_id", "route_short_name"))


def numbered_ids(df: DataFrame, id_col: str, name: str) -> DataFrame:
    """Number the distinct ids of each feed 1..N in text order of the id."""
    return number_rows(df.select("feed_id", id_col).dropDuplicates(), [id_col], name, ["feed_id"])


def surrogate_keys(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Compact integer keys: stops and routes numbered per feed."""
    s = numbered_ids(stops, "stop_id", "numeric_id").select(
        "feed_id", F.lit("stop").alias("kind"), F.col("stop_id").alias("id"), "numeric_id")
    r = numbered_ids(routes, "route_id", "numeric_id").select(
        "feed_id", F.lit("route").alias("kind"), F.col("route_id").alias("id"), "numeric_id")
    return s.unionByName(r)


def trips_with_routes(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Each trip with its route's numeric key; the route's text columns dropped."""
    keys = numbered_ids(routes, "route_id", "route_numeric_id")
    return (trips.select(*TRIP_KEY, "route_id", "service_id", "direction_id")
            .join(keys, ROUTE_KEY, "left")
            .select("feed_id", "trip_id", "route_id", "service_id", "direction_id",
                    "route_numeric_id"))


def compact_timetable(stop_times: DataFrame, trips: DataFrame, stops: DataFrame,
                      routes: DataFrame) -> DataFrame:
    """Visits with integer stop and route keys and wrapped decimal-hour clocks."""
    stop_keys = numbered_ids(stops, "stop_id", "stop_numeric_id")
    trip_keys = unique_trips(trips, "route_id").join(
        numbered_ids(routes, "route_id", "route_numeric_id"), ROUTE_KEY, "left")
    return (stop_times.select(*TRIP_KEY, "stop_sequence", "stop_id", "arrival_time", "departure_time")
            .join(stop_keys, ["feed_id", "stop_id"], "left")
            .join(trip_keys.select(*TRIP_KEY, "route_numeric_id"), TRIP_KEY, "left")
            .select("feed_id", "trip_id", "stop_sequence", "stop_numeric_id", "route_numeric_id",
                    wrapped_hours("arrival_time").alias("arrival_hours"),
                    wrapped_hours("departure_time").alias("departure_hours")))


def for_service(stop_times: DataFrame, trips: DataFrame, service_id: str = "1") -> DataFrame:
    """Visits of trips in one service (``1``, weekdays, by default); repeats kept."""
    t = trips.where(F.col("service_id") == service_id).select(*TRIP_KEY)
    return stop_times.join(t, TRIP_KEY, "left_semi")


def for_stop(stop_times: DataFrame, stop_id: str = "9000001") -> DataFrame:
    """Visits to one stop, by exact id text."""
    return stop_times.where(F.col("stop_id") == stop_id)


def for_route(trips: DataFrame, routes: DataFrame, value, by: str = "route_short_name") -> DataFrame:
    """Trips of the route(s) whose ``by`` column equals ``value``.

    ``by`` may be ``route_id``, ``route_numeric_id`` or any routes column such
    as ``route_short_name``; every matching route of a feed is kept.
    """
    if by == "route_id":
        return trips.where(F.col("route_id") == value)
    if by == "route_numeric_id":
        keys = numbered_ids(routes, "route_id", "route_numeric_id")
        chosen = keys.where(F.col("route_numeric_id") == value).select(*ROUTE_KEY)
    else:
        chosen = routes.where(F.col(by) == value).select(*ROUTE_KEY)
    return trips.join(chosen, ROUTE_KEY, "left_semi")


def route_colors(routes: DataFrame) -> DataFrame:
    """Each route's chart colour as ``#RRGGBB``; null when the feed gives none."""
    return routes.select("feed_id", "route_id", "route_short_name",
                         F.concat(F.lit("#"), F.col("route_color")).alias("color"))


def route_names(routes: DataFrame) -> DataFrame:
    """Distinct non-null route long names (the route filter's choices), numbered in
    code-point order."""
    names = routes.select("route_long_name").where(F.col("route_long_name").isNotNull()).dropDuplicates()
    return number_rows(names, [F.col("route_long_name")], "position").select("position", "route_long_name")


def preview(stop_times: DataFrame, n: int = 6) -> DataFrame:
    """The first ``n`` visits in key order, for a look at the data (a top-k,
    so each task keeps only its own first ``n``)."""
    return (stop_times.orderBy(*[F.col(c).asc_nulls_first() for c in
                                 ("feed_id", "trip_id", "stop_sequence", "stop_id", "arrival_time")])
            .limit(n)
            .select("feed_id", "trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"))


