"""Frequency jobs: services, trip starts and arrivals per time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import frequency as fq
from headway.plans import sql_parts as q
from headway.sources.tables import open_tables


def trips_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips per feed and service, both directions together."""
    return fq.trips_per_service(open_tables(spark, data_dir).trips)


def busiest_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, the service with the most trips (ties to the smallest id as text)."""
    return fq.busiest_service(open_tables(spark, data_dir).trips)


def busiest_service_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of trips in their feed's busiest service, with the service id."""
    t = open_tables(spark, data_dir)
    return fq.for_busiest_service(t.stop_times, t.trips)


def trip_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-stop visits in direction 0, so a round trip counts once."""
    t = open_tables(spark, data_dir)
    return fq.trip_origins(t.stop_times, t.trips).select(
        "feed_id", "trip_id", "route_id", "service_id", "stop_id", "arrival_time")


def trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: direction-0 trip starts of the busiest service per route and hour."""
    t = open_tables(spark, data_dir)
    return fq.trips_per_hour(t.stop_times, t.trips, t.routes)


def assign_window(spark: SparkSession, data_dir: str, span_minutes: int = 60) -> DataFrame:
    """Every visit (repeats kept) with the window its wrapped arrival falls in."""
    t = open_tables(spark, data_dir)
    return fq.assign_window(t.stop_times, span_minutes).select(
        "feed_id", "trip_id", "stop_id", "stop_sequence", "arrival_time", "window_id")


def stop_frequency(spark: SparkSession, data_dir: str, span_minutes: int = 60,
                   service_id: str = "1") -> DataFrame:
    """Arrivals per stop and window for one service, all routes and directions together."""
    t = open_tables(spark, data_dir)
    return fq.stop_frequency(t.stop_times, t.trips, span_minutes, service_id)


def stop_route_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per stop, window and route short name for weekday service."""
    t = open_tables(spark, data_dir)
    return fq.stop_route_frequency(t.stop_times, t.trips, t.routes)


def line_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction-0 trip starts per route and hourly window for weekday service."""
    t = open_tables(spark, data_dir)
    return fq.line_frequency(t.stop_times, t.trips)


def labelled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weekday arrivals per stop with the window's clock label and bounds."""
    t = open_tables(spark, data_dir)
    counts = fq.stop_frequency(t.stop_times, t.trips, 60, "1")
    return fq.with_window_labels(counts, 60).select(
        "feed_id", "stop_id", "window_id", "n", "x_axis", "starting_time", "ending_time")


def peak_window_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's busiest quarter hour of weekday trip starts."""
    t = open_tables(spark, data_dir)
    return fq.peak_window_per_route(t.stop_times, t.trips, 15, "1")


def busiest_stops_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, the ten stops with the most weekday arrivals."""
    t = open_tables(spark, data_dir)
    return fq.busiest_stops(t.stop_times, t.trips, 10, "1")


def frequency_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's hourly trip-start counts in clock order with a chart title."""
    t = open_tables(spark, data_dir)
    return fq.frequency_series(fq.trips_per_hour(t.stop_times, t.trips, t.routes))


def stop_overlay_series(spark: SparkSession, data_dir: str, short_name: str = "16") -> DataFrame:
    """Per stop and hour, all weekday arrivals beside one line's arrivals and its colour."""
    t = open_tables(spark, data_dir)
    return fq.stop_overlay(t.stop_times, t.trips, t.routes, short_name)


def route_lookup(spark: SparkSession, data_dir: str, short_name: str = "16") -> DataFrame:
    """Weekday direction-0 trip starts of every route with the given short name."""
    t = open_tables(spark, data_dir)
    return fq.for_route_name(t.stop_times, t.trips, t.routes, short_name)


# --- expected-result SQL (DuckDB), used by the tests -------------------------------------

TRIPS_PER_SERVICE_SQL = """
SELECT feed_id, service_id, count(DISTINCT trip_id) AS n FROM trips GROUP BY feed_id, service_id"""

_BUSIEST = """
busiest AS (
  SELECT feed_id, service_id, n FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY n DESC, service_id NULLS FIRST) AS rk
    FROM (SELECT feed_id, service_id, count(DISTINCT trip_id) AS n FROM trips GROUP BY feed_id, service_id))
  WHERE rk = 1)"""

BUSIEST_SERVICE_SQL = f"WITH {_BUSIEST} SELECT feed_id, service_id, n FROM busiest"

BUSIEST_SERVICE_VISITS_SQL = f"""WITH {_BUSIEST}, {q.UNIQUE_TRIPS}
SELECT s.*, t.service_id FROM stop_times s
JOIN utrips t ON t.feed_id = s.feed_id AND t.trip_id = s.trip_id
JOIN busiest b ON b.feed_id = t.feed_id AND b.service_id = t.service_id"""

TRIP_ORIGINS_SQL = f"""WITH {q.UNIQUE_TRIPS}
SELECT s.feed_id, s.trip_id, t.route_id, t.service_id, s.stop_id, s.arrival_time
FROM (SELECT DISTINCT * FROM stop_times WHERE stop_sequence = 1) s
JOIN utrips t ON t.feed_id = s.feed_id AND t.trip_id = s.trip_id
WHERE t.direction_id = 0"""

TRIPS_PER_HOUR_SQL = f"""WITH {_BUSIEST}, {q.UNIQUE_TRIPS},
starts AS (
  SELECT s.feed_id, t.route_id, {q.wrapped_hour('s.arrival_time')} AS arrival_hour
  FROM (SELECT DISTINCT * FROM stop_times WHERE stop_sequence = 1) s
  JOIN utrips t ON t.feed_id = s.feed_id AND t.trip_id = s.trip_id
  JOIN busiest b ON b.feed_id = t.feed_id AND b.service_id = t.service_id
  WHERE t.direction_id = 0)
SELECT s.feed_id, s.route_id, r.route_short_name, s.arrival_hour,
       CAST(s.arrival_hour AS VARCHAR) || ':00' AS time_window, count(*) AS n
FROM starts s LEFT JOIN uroutes r ON r.feed_id = s.feed_id AND r.route_id = s.route_id
GROUP BY s.feed_id, s.route_id, r.route_short_name, s.arrival_hour"""

ASSIGN_WINDOW_SQL = f"""
SELECT feed_id, trip_id, stop_id, stop_sequence, arrival_time, {q.window('arrival_time', 60)} AS window_id
FROM stop_times"""

_SERVICE_VISITS = """
svisits AS (
  SELECT DISTINCT s.* FROM stop_times s
  WHERE EXISTS (SELECT 1 FROM trips t WHERE t.feed_id = s.feed_id AND t.trip_id = s.trip_id
                AND t.service_id = '1'))"""

STOP_FREQUENCY_SQL = f"""WITH {_SERVICE_VISITS}
SELECT feed_id, stop_id, {q.window('arrival_time', 60)} AS window_id, count(*) AS n
FROM svisits GROUP BY ALL"""

STOP_ROUTE_FREQUENCY_SQL = f"""WITH {_SERVICE_VISITS}, {q.UNIQUE_TRIPS}
SELECT v.feed_id, v.stop_id, {q.window('v.arrival_time', 60)} AS window_id, r.route_short_name,
       count(*) AS n
FROM svisits v
LEFT JOIN utrips t ON t.feed_id = v.feed_id AND t.trip_id = v.trip_id
LEFT JOIN uroutes r ON r.feed_id = t.feed_id AND r.route_id = t.route_id
GROUP BY ALL"""

_LINE_STARTS = f"""{q.UNIQUE_TRIPS},
lstarts AS (
  SELECT s.*, t.route_id FROM (SELECT DISTINCT * FROM stop_times WHERE stop_sequence = 1) s
  JOIN utrips t ON t.feed_id = s.feed_id AND t.trip_id = s.trip_id
  WHERE t.service_id = '1' AND t.direction_id = 0)"""

LINE_FREQUENCY_SQL = f"""WITH {_LINE_STARTS}
SELECT feed_id, route_id, {q.window('arrival_time', 60)} AS window_id, count(*) AS n
FROM lstarts GROUP BY ALL"""

LABELLED_WINDOWS_SQL = f"""WITH {_SERVICE_VISITS},
counts AS (SELECT feed_id, stop_id, {q.window('arrival_time', 60)} AS window_id, count(*) AS n
           FROM svisits GROUP BY ALL)
SELECT feed_id, stop_id, window_id, n, {q.window_label('(window_id - 1) * 60')} AS x_axis,
       (window_id - 1) * 60 / 60::DOUBLE AS starting_time, ((window_id - 1) * 60 + 60) / 60::DOUBLE AS ending_time
FROM counts"""

PEAK_WINDOW_PER_ROUTE_SQL = f"""WITH {_LINE_STARTS},
counts AS (SELECT feed_id, route_id, {q.window('arrival_time', 15)} AS window_id, count(*) AS n
           FROM lstarts GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY feed_id, route_id ORDER BY n DESC, window_id) AS rk
           FROM counts WHERE window_id IS NOT NULL)
SELECT feed_id, route_id, window_id, {q.window_label('(window_id - 1) * 15')} AS x_axis, n
FROM ranked WHERE rk = 1"""

BUSIEST_STOPS_TOP10_SQL = f"""WITH {_SERVICE_VISITS},
counts AS (SELECT feed_id, stop_id, count(*) AS n FROM svisits GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY feed_id ORDER BY n DESC, stop_id) AS INTEGER) AS rank
           FROM counts)
SELECT feed_id, rank, stop_id, n FROM ranked WHERE rank <= 10"""

FREQUENCY_SERIES_SQL = f"""WITH tph AS ({TRIPS_PER_HOUR_SQL.replace('WITH', 'WITH', 1)})
SELECT feed_id, route_id, 'Trips per hour - route ' || coalesce(route_short_name, route_id) AS title,
       CAST(row_number() OVER (PARTITION BY feed_id, route_id ORDER BY arrival_hour) AS INTEGER) AS position,
       time_window AS label, n
FROM tph WHERE arrival_hour IS NOT NULL"""

STOP_OVERLAY_SERIES_SQL = f"""WITH {_SERVICE_VISITS}, {q.UNIQUE_TRIPS},
named AS (
  SELECT v.feed_id, v.stop_id, {q.window('v.arrival_time', 60)} AS window_id, r.route_short_name
  FROM svisits v
  LEFT JOIN utrips t ON t.feed_id = v.feed_id AND t.trip_id = v.trip_id
  LEFT JOIN uroutes r ON r.feed_id = t.feed_id AND r.route_id = t.route_id),
colours AS (SELECT feed_id, '#' || arg_min(route_color, route_id) AS line_color
            FROM routes WHERE route_short_name = '16' GROUP BY feed_id)
SELECT n.feed_id, n.stop_id, n.window_id, {q.window_label('(n.window_id - 1) * 60')} AS x_axis,
       count(*) AS n_all, count(*) FILTER (WHERE n.route_short_name = '16') AS n_line, c.line_color
FROM named n LEFT JOIN colours c ON c.feed_id = n.feed_id
WHERE n.window_id IS NOT NULL
GROUP BY n.feed_id, n.stop_id, n.window_id, c.line_color"""

ROUTE_LOOKUP_SQL = f"""WITH {q.UNIQUE_TRIPS}
SELECT s.feed_id, t.route_id, s.trip_id, s.arrival_time
FROM (SELECT DISTINCT * FROM stop_times WHERE stop_sequence = 1) s
JOIN utrips t ON t.feed_id = s.feed_id AND t.trip_id = s.trip_id
WHERE t.direction_id = 0 AND t.service_id = '1'
  AND EXISTS (SELECT 1 FROM routes r WHERE r.feed_id = t.feed_id AND r.route_id = t.route_id
              AND r.route_short_name = '16')"""


def trips_per_hour_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per route and hour for every day type, to compare weekday and weekend timetables."""
    t = open_tables(spark, data_dir)
    return fq.trip_starts_by_day_type(t.stop_times, t.trips, t.routes)


TRIPS_PER_HOUR_BY_DAY_TYPE_SQL = """
WITH v AS (SELECT DISTINCT * FROM stop_times WHERE stop_sequence = 1),
t AS (SELECT DISTINCT feed_id, trip_id, route_id, service_id FROM trips WHERE direction_id = 0),
r AS (SELECT DISTINCT feed_id, route_id, route_short_name FROM routes),
s AS (SELECT t.feed_id, t.route_id,
             CASE service_id WHEN 'WK' THEN '1' WHEN 'SA' THEN '2' WHEN 'SU' THEN '3' WHEN 'HD' THEN '4'
                             ELSE service_id END AS day_type,
             CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                  THEN CAST(split_part(arrival_time, ':', 1) AS INTEGER) END AS h
      FROM v JOIN t USING (feed_id, trip_id)),
c AS (SELECT feed_id, route_id, day_type, CASE WHEN h >= 24 THEN h - 24 ELSE h END AS arrival_hour, count(*) AS n
      FROM s GROUP BY ALL)
SELECT c.feed_id, c.route_id, r.route_short_name, day_type, arrival_hour, arrival_hour || ':00' AS time_window, n
FROM c LEFT JOIN r USING (feed_id, route_id)"""
