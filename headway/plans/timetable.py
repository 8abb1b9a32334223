"""Timetable jobs: joins, filters, keys and per-visit clock columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions import clock, keys
from headway.operators import timetable as tt
from headway.operators.rows import TRIP_KEY, join_trips, unique_trips
from headway.plans import sql_parts as q
from headway.sources.tables import open_tables


def timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit with its trip's route, service and direction and the route's short name."""
    t = open_tables(spark, data_dir)
    return tt.timetable(t.stop_times, t.trips, t.routes)


def trips_with_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip with its route's compact numeric key."""
    t = open_tables(spark, data_dir)
    return tt.trips_with_routes(t.trips, t.routes)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact numeric keys of each feed's stops and routes, in id order."""
    t = open_tables(spark, data_dir)
    return tt.surrogate_keys(t.stops, t.routes)


def compact_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits with numeric stop and route keys and wrapped decimal-hour clocks."""
    t = open_tables(spark, data_dir)
    return tt.compact_timetable(t.stop_times, t.trips, t.stops, t.routes)


def natural_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips joined to routes on every shared column name, nulls matching nulls."""
    t = open_tables(spark, data_dir)
    left = t.trips.select("feed_id", "route_id", "service_id", "trip_id", "direction_id", "shape_id")
    right = t.routes.select("feed_id", "route_id", "route_short_name", "route_long_name", "route_color")
    return tt.natural_left_join(left, right)


def route_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct route long names, numbered in sorted order (the route filter's choices)."""
    return tt.route_names(open_tables(spark, data_dir).routes)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first six visits in key order, for a look at the data."""
    return tt.preview(open_tables(spark, data_dir).stop_times, 6)


def service_filter(spark: SparkSession, data_dir: str, service_id: str = "1") -> DataFrame:
    """Visits of trips in one service (weekday by default); repeats kept."""
    t = open_tables(spark, data_dir)
    return tt.for_service(t.stop_times, t.trips, service_id).select(
        "feed_id", "trip_id", "stop_id", "stop_sequence", "arrival_time")


def stop_filter(spark: SparkSession, data_dir: str, stop_id: str = "9000001") -> DataFrame:
    """Visits to one stop (the interchange by default), by exact id text."""
    t = open_tables(spark, data_dir)
    return tt.for_stop(t.stop_times, stop_id).select(
        "feed_id", "trip_id", "stop_id", "stop_sequence", "arrival_time")


def route_filter(spark: SparkSession, data_dir: str, value: str = "16",
                 by: str = "route_short_name") -> DataFrame:
    """Trips of every route whose chosen column equals the value."""
    t = open_tables(spark, data_dir)
    return tt.for_route(t.trips, t.routes, value, by).select(
        "feed_id", "route_id", "service_id", "trip_id", "direction_id")


def route_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's chart colour as a #-prefixed hex code."""
    return tt.route_colors(open_tables(spark, data_dir).routes)


def _visit_cols(spark, data_dir):
    return open_tables(spark, data_dir).stop_times


def clock_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit's arrival hour, wrapped once past 24."""
    st = _visit_cols(spark, data_dir)
    return st.select("feed_id", "trip_id", "stop_sequence", "arrival_time",
                     clock.clock_hour("arrival_time").alias("arrival_hour"))


def wrapped_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit's arrival as decimal hours, wrapped once past 24."""
    st = _visit_cols(spark, data_dir)
    return st.select("feed_id", "trip_id", "stop_sequence", "arrival_time",
                     clock.wrapped_hours("arrival_time").alias("arrival_hours"))


def service_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit's arrival as decimal service-day hours, never wrapped."""
    st = _visit_cols(spark, data_dir)
    return st.select("feed_id", "trip_id", "stop_sequence", "arrival_time",
                     clock.service_hours("arrival_time").alias("arrival_hours"))


def hour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit's arrival hour as an ``H:00`` label."""
    st = _visit_cols(spark, data_dir)
    return st.select("feed_id", "trip_id", "stop_sequence",
                     clock.hour_label(clock.clock_hour("arrival_time")).alias("label"))


def stop_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stop id read as a register stop number, or null."""
    stops = open_tables(spark, data_dir).stops
    return stops.select("feed_id", "stop_id", keys.stop_number("stop_id").alias("number"))


def stop_shape_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit's ``stop-shape`` key, with ``NA`` for a missing shape."""
    t = open_tables(spark, data_dir)
    shapes = unique_trips(t.trips, "shape_id")
    return (join_trips(t.stop_times.select(*TRIP_KEY, "stop_sequence", "stop_id"), shapes, "left")
            .select("feed_id", "trip_id", "stop_sequence",
                    keys.stop_shape_key("stop_id", "shape_id").alias("key")))




# --- expected-result SQL (DuckDB), used by the tests -------------------------------------

TIMETABLE_SQL = f"""WITH {q.UNIQUE_TRIPS}
SELECT s.feed_id, s.trip_id, s.stop_sequence, s.stop_id, s.arrival_time, s.departure_time,
       t.route_id, t.service_id, t.direction_id, r.route_short_name
FROM stop_times s
LEFT JOIN utrips t ON t.feed_id = s.feed_id AND t.trip_id = s.trip_id
LEFT JOIN uroutes r ON r.feed_id = t.feed_id AND r.route_id = t.route_id"""

_ROUTE_KEYS = """
route_keys AS (SELECT feed_id, route_id,
                      CAST(row_number() OVER (PARTITION BY feed_id ORDER BY route_id) AS INTEGER) AS route_numeric_id
               FROM (SELECT DISTINCT feed_id, route_id FROM routes)),
stop_keys AS (SELECT feed_id, stop_id,
                     CAST(row_number() OVER (PARTITION BY feed_id ORDER BY stop_id) AS INTEGER) AS stop_numeric_id
              FROM (SELECT DISTINCT feed_id, stop_id FROM stops))"""

TRIPS_WITH_ROUTES_SQL = f"""WITH {_ROUTE_KEYS}
SELECT t.feed_id, t.trip_id, t.route_id, t.service_id, t.direction_id, k.route_numeric_id
FROM trips t LEFT JOIN route_keys k ON k.feed_id = t.feed_id AND k.route_id = t.route_id"""

SURROGATE_KEYS_SQL = f"""WITH {_ROUTE_KEYS}
SELECT feed_id, 'stop' AS kind, stop_id AS id, stop_numeric_id AS numeric_id FROM stop_keys
UNION ALL
SELECT feed_id, 'route' AS kind, route_id AS id, route_numeric_id AS numeric_id FROM route_keys"""

COMPACT_TIMETABLE_SQL = f"""WITH {_ROUTE_KEYS}, {q.UNIQUE_TRIPS}
SELECT s.feed_id, s.trip_id, s.stop_sequence, sk.stop_numeric_id, rk.route_numeric_id,
       {q.wrapped_minute('s.arrival_time')} / 60::DOUBLE AS arrival_hours,
       {q.wrapped_minute('s.departure_time')} / 60::DOUBLE AS departure_hours
FROM stop_times s
LEFT JOIN stop_keys sk ON sk.feed_id = s.feed_id AND sk.stop_id = s.stop_id
LEFT JOIN utrips t ON t.feed_id = s.feed_id AND t.trip_id = s.trip_id
LEFT JOIN route_keys rk ON rk.feed_id = t.feed_id AND rk.route_id = t.route_id"""

NATURAL_LEFT_JOIN_SQL = """
SELECT t.feed_id, t.route_id, t.service_id, t.trip_id, t.direction_id, t.shape_id,
       r.route_short_name, r.route_long_name, r.route_color
FROM trips t LEFT JOIN routes r
  ON t.feed_id IS NOT DISTINCT FROM r.feed_id AND t.route_id IS NOT DISTINCT FROM r.route_id"""

ROUTE_NAMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY route_long_name) AS INTEGER) AS position, route_long_name
FROM (SELECT DISTINCT route_long_name FROM routes WHERE route_long_name IS NOT NULL)"""

PREVIEW_ROWS_SQL = """
SELECT feed_id, trip_id, arrival_time, departure_time, stop_id, stop_sequence FROM stop_times
ORDER BY feed_id NULLS FIRST, trip_id NULLS FIRST, stop_sequence NULLS FIRST, stop_id NULLS FIRST,
         arrival_time NULLS FIRST
LIMIT 6"""

SERVICE_FILTER_SQL = """
SELECT s.feed_id, s.trip_id, s.stop_id, s.stop_sequence, s.arrival_time FROM stop_times s
WHERE EXISTS (SELECT 1 FROM trips t WHERE t.feed_id = s.feed_id AND t.trip_id = s.trip_id
              AND t.service_id = '1')"""

STOP_FILTER_SQL = """
SELECT feed_id, trip_id, stop_id, stop_sequence, arrival_time FROM stop_times WHERE stop_id = '9000001'"""

ROUTE_FILTER_SQL = """
SELECT t.feed_id, t.route_id, t.service_id, t.trip_id, t.direction_id FROM trips t
WHERE EXISTS (SELECT 1 FROM routes r WHERE r.feed_id = t.feed_id AND r.route_id = t.route_id
              AND r.route_short_name = '16')"""

ROUTE_COLOR_SQL = """
SELECT feed_id, route_id, route_short_name, '#' || route_color AS color FROM routes"""

CLOCK_HOUR_SQL = f"""
SELECT feed_id, trip_id, stop_sequence, arrival_time, {q.wrapped_hour('arrival_time')} AS arrival_hour
FROM stop_times"""

WRAPPED_HOURS_SQL = f"""
SELECT feed_id, trip_id, stop_sequence, arrival_time, {q.wrapped_minute('arrival_time')} / 60::DOUBLE AS arrival_hours
FROM stop_times"""

SERVICE_HOURS_SQL = f"""
SELECT feed_id, trip_id, stop_sequence, arrival_time, {q.minute('arrival_time')} / 60::DOUBLE AS arrival_hours
FROM stop_times"""

HOUR_LABEL_SQL = f"""
SELECT feed_id, trip_id, stop_sequence, CAST({q.wrapped_hour('arrival_time')} AS VARCHAR) || ':00' AS label
FROM stop_times"""

STOP_NUMBER_SQL = f"""
SELECT feed_id, stop_id, {q.stop_number('stop_id')} AS number FROM stops"""

STOP_SHAPE_KEY_SQL = f"""WITH {q.UNIQUE_TRIPS}
SELECT s.feed_id, s.trip_id, s.stop_sequence, s.stop_id || '-' || coalesce(t.shape_id, 'NA') AS key
FROM stop_times s LEFT JOIN utrips t ON t.feed_id = s.feed_id AND t.trip_id = s.trip_id"""
