"""Service jobs: vehicles needed, waiting times and the map of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import line_map, vehicles, waiting
from headway.plans import sql_parts as q
from headway.plans.frequency import TRIPS_PER_HOUR_SQL
from headway.session import new_scratch_dir
from headway.sources.geojson import read_features, write_features
from headway.sources.tables import open_tables


def peak_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many buses each service needs at once, and when: the fleet size behind the timetable."""
    t = open_tables(spark, data_dir)
    return vehicles.peak_vehicles(t.stop_times, t.trips)


def stop_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long passengers wait for each line at each stop, which counts per hour hide."""
    t = open_tables(spark, data_dir)
    return waiting.stop_waiting_times(t.stop_times, t.trips)


def line_frequency_map(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every line with its trips per hour as map features and return them as read back.

    Without ``out_path`` the features go to a new folder in the session's shared scratch storage.
    """
    t = open_tables(spark, data_dir)
    lines = line_map.line_frequency_map(t.stop_times, t.trips, t.routes, t.shapes)
    path = write_features(lines, out_path or new_scratch_dir(spark, "line-map"))
    return read_features(spark, path, lines.schema)


# --- expected-result SQL (DuckDB), used by the tests -------------------------------------

PEAK_VEHICLES_SQL = f"""
WITH marked AS (
  SELECT feed_id, trip_id, {q.minute('arrival_time')} AS minute,
         row_number() OVER (PARTITION BY feed_id, trip_id ORDER BY {q.VISIT_ORDER}) AS k,
         count(*) OVER (PARTITION BY feed_id, trip_id) AS visits
  FROM (SELECT DISTINCT * FROM stop_times)),
ends AS (SELECT feed_id, trip_id, max(minute) FILTER (WHERE k = 1) AS a, max(minute) FILTER (WHERE k = visits) AS b
         FROM marked GROUP BY feed_id, trip_id),
t AS (SELECT u.feed_id, u.service_id, u.trip_id, a, b
      FROM (SELECT DISTINCT feed_id, service_id, trip_id FROM trips) u LEFT JOIN ends USING (feed_id, trip_id)),
counts AS (SELECT feed_id, service_id, m.minute, count(*) AS n
           FROM t JOIN (SELECT unnest(range(0, 6000)) AS minute) m ON m.minute >= a AND m.minute < b GROUP BY ALL),
best AS (SELECT feed_id, service_id, max(n) AS n, arg_min(minute, (-n, minute)) AS minute FROM counts GROUP BY ALL)
SELECT t.feed_id, t.service_id, coalesce(any_value(best.n), 0) AS peak_vehicles,
       CAST(any_value(best.minute) AS INTEGER) AS peak_minute,
       count(*) FILTER (WHERE a IS NULL OR b IS NULL) AS trips_left_out
FROM t LEFT JOIN best ON best.feed_id = t.feed_id AND best.service_id = t.service_id
GROUP BY t.feed_id, t.service_id"""

STOP_WAITING_TIMES_SQL = f"""
WITH v AS (
  SELECT s.feed_id, service_id, stop_id, route_id, direction_id, {q.minute('arrival_time')} AS minute
  FROM (SELECT DISTINCT * FROM stop_times) s
  JOIN (SELECT DISTINCT feed_id, trip_id, service_id, route_id, direction_id FROM trips) USING (feed_id, trip_id)),
g AS (SELECT *, minute - lag(minute) OVER (PARTITION BY feed_id, service_id, stop_id, route_id, direction_id
                                           ORDER BY minute) AS gap
      FROM v WHERE minute IS NOT NULL)
SELECT feed_id, service_id, stop_id, route_id, direction_id, count(*) AS n, max(gap) AS longest_gap,
       sum(gap * gap) / nullif(2 * sum(gap), 0)::DOUBLE AS mean_wait
FROM g GROUP BY ALL"""

LINE_FREQUENCY_MAP_SQL = f"""
WITH hours AS ({TRIPS_PER_HOUR_SQL}),
peaks AS (SELECT feed_id, route_id, any_value(route_short_name) AS route_short_name,
                 arg_min(arrival_hour, (-n, arrival_hour)) FILTER (WHERE arrival_hour IS NOT NULL) AS peak_hour,
                 max(n) FILTER (WHERE arrival_hour IS NOT NULL) AS peak_trips
          FROM hours GROUP BY feed_id, route_id),
services AS (SELECT feed_id, arg_min(service_id, (-n, service_id)) AS service_id
             FROM (SELECT feed_id, service_id, count(DISTINCT trip_id) AS n FROM trips GROUP BY ALL) GROUP BY feed_id),
used AS (SELECT t.feed_id, t.route_id, t.shape_id, count(*) AS n
         FROM (SELECT DISTINCT * FROM stop_times WHERE stop_sequence = 1) s
         JOIN (SELECT DISTINCT feed_id, trip_id, route_id, service_id, direction_id, shape_id FROM trips) t
           ON t.feed_id = s.feed_id AND t.trip_id = s.trip_id AND t.direction_id = 0
         JOIN services b ON b.feed_id = t.feed_id AND b.service_id = t.service_id
         WHERE EXISTS (SELECT 1 FROM shapes p WHERE p.feed_id = t.feed_id AND p.shape_id = t.shape_id) GROUP BY ALL),
drawn AS (SELECT feed_id, route_id, arg_min(shape_id, (-n, shape_id)) AS shape_id FROM used GROUP BY ALL),
paths AS (SELECT feed_id, shape_id, list([shape_pt_lon, shape_pt_lat] ORDER BY shape_pt_sequence) AS path
          FROM (SELECT DISTINCT feed_id, shape_id, shape_pt_sequence, shape_pt_lon, shape_pt_lat FROM shapes) GROUP BY ALL)
SELECT feed_id, route_id, route_short_name, peak_hour, peak_trips, shape_id, path
FROM peaks LEFT JOIN drawn USING (feed_id, route_id) LEFT JOIN paths USING (feed_id, shape_id)"""
