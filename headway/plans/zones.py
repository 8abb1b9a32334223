"""Zone jobs: the register, zoned visits, breaks, segments and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import costing as cs
from headway.operators import distance
from headway.operators import zones as zn
from headway.operators.rows import TRIP_KEY, distinct_visits, join_trips, trips_with_route, unique_trips
from headway.plans import sql_parts as q
from headway.sources.tables import open_tables


def current_bus_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows that are current bus stops, without the two flags."""
    return zn.current_bus_stops(open_tables(spark, data_dir).stop_zones)


def zoned_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit (repeats kept) with its trip's route and service and its zone."""
    t = open_tables(spark, data_dir)
    trips = unique_trips(t.trips, "route_id", "service_id", "direction_id")
    visits = t.stop_times.select(*TRIP_KEY, "stop_sequence", "stop_id", "arrival_time")
    return (zn.zone_of_visits(join_trips(visits, trips, "left"), zn.zone_register(t.stop_zones))
            .select("feed_id", "trip_id", "stop_sequence", "stop_id", "arrival_time", "route_id",
                    "service_id", "direction_id", *zn.ZONE_COLUMNS))


def unmatched_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit: visited stops whose number has no current bus-stop zone key."""
    t = open_tables(spark, data_dir)
    return zn.unmatched_stops(t.stop_times, t.stop_zones)


def unzoned_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits without a zone number, with their real ids, for inspection."""
    t = open_tables(spark, data_dir)
    return zn.unzoned_visits(t.stop_times, t.stop_zones)


def _zoned(spark, data_dir):
    t = open_tables(spark, data_dir)
    return zn.zoned_visits(t.stop_times, t.stop_zones)


def trip_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct visit marked as first or last of its trip."""
    t = open_tables(spark, data_dir)
    return zn.with_trip_boundaries(distinct_visits(t.stop_times)).select(
        "feed_id", "trip_id", "stop_sequence", "stop_id", "is_first", "is_last")


def zone_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct visit's zone with its neighbours' zones (own zone when missing)."""
    return zn.with_zone_neighbours(_zoned(spark, data_dir)).select(
        "feed_id", "trip_id", "stop_sequence", "stop_id", F.col("TariffZoneNumber").alias("zone"),
        "prev_zone", "next_zone")


def zone_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zoned visits that start or end a trip or sit beside a zone change."""
    return zn.zone_breaks(_zoned(spark, data_dir)).select(
        "feed_id", "trip_id", "stop_sequence", "stop_id", "arrival_time", "TariffZoneNumber",
        "TariffZoneDisplayName")


def _segments(t):
    return zn.zone_segments(t.stop_times, t.stop_zones)


def segment_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running time from each zone break to its trip's next break."""
    t = open_tables(spark, data_dir)
    return _segments(t).select("feed_id", "trip_id", "stop_sequence", "TariffZoneDisplayName",
                               "minutes", "travel_hours")


def break_point_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct (feed, stop, shape) pairs among the breaks."""
    t = open_tables(spark, data_dir)
    shapes = unique_trips(t.trips, "shape_id")
    pairs = (_segments(t).select(*TRIP_KEY, "stop_id").join(shapes, TRIP_KEY, "left")
             .select("feed_id", "stop_id", F.coalesce("shape_id", F.lit("NA")).alias("shape")))
    return pairs.dropDuplicates().agg(F.count("*").alias("n"))


def labelled_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone segments with their trip's service and route names."""
    t = open_tables(spark, data_dir)
    return cs.labelled_segments(_segments(t), t.trips, t.routes).select(
        "feed_id", "trip_id", "TariffZoneDisplayName", "minutes", "service_id", "route_id",
        "route_short_name", "route_long_name")


def trip_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per trip and zone, unrounded, with route long name and service."""
    t = open_tables(spark, data_dir)
    per_trip = zn.trip_zone_minutes(_segments(t))
    return (per_trip.join(trips_with_route(t.trips, t.routes, ["service_id"], ["route_long_name"]), TRIP_KEY, "left")
            .select("feed_id", "route_long_name", "trip_id", "TariffZoneDisplayName",
                    (F.col("minutes") / 60.0).alias("travel_hours"), "service_id"))


def route_zone_hours_of(t) -> DataFrame:
    """Route-zone hours of already opened tables."""
    labelled = cs.labelled_segments(_segments(t), t.trips, t.routes)
    return zn.route_zone_minutes(labelled).select(
        "feed_id", "route_long_name", "TariffZoneDisplayName",
        (F.col("minutes") / 60.0).alias("travel_hours"))


def route_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per route long name and zone over all services (the costing script's total)."""
    return route_zone_hours_of(open_tables(spark, data_dir))


def zone_hours_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running hours per zone, day type and hour of day, to cost peak and off-peak service separately."""
    t = open_tables(spark, data_dir)
    return zn.minutes_by_hour(_segments(t), t.trips)


def route_zone_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle kilometres per route and zone: the distance side of costing."""
    t = open_tables(spark, data_dir)
    return distance.route_zone_km(t.stop_times, t.trips, t.routes, t.stops, t.stop_zones)


def register_zone_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops whose current zone differs from a retired register entry's zone."""
    return zn.register_zone_changes(open_tables(spark, data_dir).stop_zones)


def zone_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted register: one zone per stop number."""
    return zn.zone_register(open_tables(spark, data_dir).stop_zones)


# --- expected-result SQL (DuckDB), used by the tests -------------------------------------

CURRENT_BUS_STOPS_SQL = """
SELECT StopPointNumber, StopPointId, StopPointName, StopPointDisplayName, TariffZoneKey,
       TariffZoneNumber, TariffZoneDisplayName, MunicipalityCode, MunicipalityDisplayName
FROM stop_zones WHERE IsCurrent = 1 AND StopPointTypeCode = 'BUSSTOP'"""

ZONED_STOP_TIMES_SQL = f"""WITH {q.REGISTER}, {q.UNIQUE_TRIPS}
SELECT s.feed_id, s.trip_id, s.stop_sequence, s.stop_id, s.arrival_time, t.route_id, t.service_id,
       t.direction_id, r.TariffZoneKey, r.TariffZoneNumber, r.TariffZoneDisplayName
FROM stop_times s
LEFT JOIN utrips t ON t.feed_id = s.feed_id AND t.trip_id = s.trip_id
LEFT JOIN register r ON r.StopPointNumber = {q.stop_number('s.stop_id')}"""

UNMATCHED_STOPS_SQL = f"""WITH {q.REGISTER}
SELECT DISTINCT s.feed_id, s.stop_id FROM stop_times s
WHERE NOT EXISTS (SELECT 1 FROM register r WHERE r.TariffZoneKey IS NOT NULL
                  AND r.StopPointNumber = {q.stop_number('s.stop_id')})"""

UNZONED_VISITS_SQL = f"""WITH {q.REGISTER}
SELECT s.feed_id, s.trip_id, s.stop_sequence, s.stop_id, r.TariffZoneNumber
FROM stop_times s LEFT JOIN register r ON r.StopPointNumber = {q.stop_number('s.stop_id')}
WHERE r.TariffZoneNumber IS NULL"""

TRIP_BOUNDARIES_SQL = f"""
SELECT feed_id, trip_id, stop_sequence, stop_id,
       lag(1) OVER w IS NULL AS is_first, lead(1) OVER w IS NULL AS is_last
FROM (SELECT DISTINCT * FROM stop_times)
WINDOW w AS (PARTITION BY feed_id, trip_id ORDER BY {q.VISIT_ORDER})"""

ZONE_NEIGHBOURS_SQL = f"""WITH {q.SEGMENTS}
SELECT feed_id, trip_id, stop_sequence, stop_id, TariffZoneNumber AS zone, prev_zone, next_zone
FROM marked"""

ZONE_BREAKS_SQL = f"""WITH {q.SEGMENTS}
SELECT feed_id, trip_id, stop_sequence, stop_id, arrival_time, TariffZoneNumber, TariffZoneDisplayName
FROM breaks"""

SEGMENT_HOURS_SQL = f"""WITH {q.SEGMENTS}
SELECT feed_id, trip_id, stop_sequence, TariffZoneDisplayName, minutes, minutes / 60::DOUBLE AS travel_hours
FROM segments"""

BREAK_POINT_COUNT_SQL = f"""WITH {q.SEGMENTS}
SELECT count(*) AS n FROM (
  SELECT DISTINCT s.feed_id, s.stop_id, coalesce(t.shape_id, 'NA') AS shape
  FROM segments s LEFT JOIN utrips t ON t.feed_id = s.feed_id AND t.trip_id = s.trip_id)"""

LABELLED_SEGMENTS_SQL = f"""WITH {q.SEGMENTS}
SELECT feed_id, trip_id, TariffZoneDisplayName, minutes, service_id, route_id, route_short_name,
       route_long_name
FROM labelled"""

TRIP_ZONE_HOURS_SQL = f"""WITH {q.SEGMENTS}
SELECT feed_id, route_long_name, trip_id, TariffZoneDisplayName,
       {q.null_sum('minutes')} / 60::DOUBLE AS travel_hours, service_id
FROM labelled GROUP BY feed_id, route_long_name, trip_id, TariffZoneDisplayName, service_id"""

ROUTE_ZONE_HOURS_SQL = f"""WITH {q.SEGMENTS}
SELECT feed_id, route_long_name, TariffZoneDisplayName,
       {q.null_sum('minutes')} / 60::DOUBLE AS travel_hours
FROM labelled GROUP BY feed_id, route_long_name, TariffZoneDisplayName"""

REGISTER_ZONE_CHANGES_SQL = f"""WITH {q.REGISTER}
SELECT DISTINCT o.StopPointNumber, o.TariffZoneNumber AS old_zone, r.TariffZoneNumber AS current_zone
FROM stop_zones o JOIN register r ON r.StopPointNumber = o.StopPointNumber
WHERE o.IsCurrent = 0 AND o.StopPointTypeCode = 'BUSSTOP' AND o.TariffZoneNumber IS NOT NULL
  AND o.TariffZoneNumber <> r.TariffZoneNumber"""

ZONE_HOURS_BY_HOUR_SQL = f"""WITH {q.SEGMENTS},
typed AS (
  SELECT feed_id, TariffZoneDisplayName, minute AS start, minutes,
         CASE service_id WHEN 'WK' THEN '1' WHEN 'SA' THEN '2' WHEN 'SU' THEN '3' WHEN 'HD' THEN '4'
                         ELSE service_id END AS day_type
  FROM labelled),
each_minute AS (
  SELECT feed_id, TariffZoneDisplayName, day_type, sign(minutes) AS one,
         unnest(range(least(start, start + minutes), greatest(start, start + minutes))) // 60 AS h
  FROM typed WHERE minutes IS NOT NULL),
pieces AS (
  SELECT feed_id, TariffZoneDisplayName, day_type, CASE WHEN h >= 24 THEN h - 24 ELSE h END AS h, one FROM each_minute
  UNION ALL SELECT feed_id, TariffZoneDisplayName, day_type, NULL, NULL FROM typed WHERE minutes IS NULL)
SELECT feed_id, TariffZoneDisplayName, day_type, CAST(h AS INTEGER) AS hour, sum(one) / 60::DOUBLE AS travel_hours
FROM pieces GROUP BY ALL"""

ROUTE_ZONE_KM_SQL = f"""WITH {q.SEGMENTS},
placed AS (
  SELECT m.*, p.spot, (TariffZoneNumber IS NOT NULL AND (is_first OR is_last OR TariffZoneNumber <> prev_zone
                                                       OR TariffZoneNumber <> next_zone)) AS is_break
  FROM marked m LEFT JOIN (SELECT DISTINCT feed_id, stop_id, {{'lat': stop_lat, 'lon': stop_lon}} AS spot FROM stops
                           WHERE stop_lat <> 0 AND stop_lon <> 0) p USING (feed_id, stop_id)),
filled AS (
  SELECT *, coalesce(last_value(spot IGNORE NULLS) OVER past, first_value(spot IGNORE NULLS) OVER future) AS pos,
         count(*) FILTER (WHERE is_break) OVER past AS nth, count(*) FILTER (WHERE is_break) OVER trip AS breaks
  FROM placed
  WINDOW trip AS (PARTITION BY feed_id, trip_id),
         past AS (PARTITION BY feed_id, trip_id ORDER BY {q.VISIT_ORDER} ROWS UNBOUNDED PRECEDING),
         future AS (PARTITION BY feed_id, trip_id ORDER BY {q.VISIT_ORDER}
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
steps AS (
  SELECT *, lead(pos) OVER (PARTITION BY feed_id, trip_id ORDER BY {q.VISIT_ORDER}) AS nxt FROM filled),
legs AS (
  SELECT feed_id, trip_id, any_value(TariffZoneDisplayName) FILTER (WHERE is_break) AS TariffZoneDisplayName,
         CASE WHEN any_value(pos) IS NULL THEN NULL WHEN nth = any_value(breaks) THEN 0 ELSE
           sum(12742 * asin(sqrt(least(1, sin(radians(nxt.lat - pos.lat) / 2) ** 2 + cos(radians(pos.lat))
               * cos(radians(nxt.lat)) * sin(radians(nxt.lon - pos.lon) / 2) ** 2)))) END AS km
  FROM steps WHERE nth > 0 GROUP BY feed_id, trip_id, nth)
SELECT l.feed_id, r.route_long_name, l.TariffZoneDisplayName,
       CASE WHEN count(km) = count(*) THEN sum(km) END AS travel_km
FROM legs l LEFT JOIN utrips t ON t.feed_id = l.feed_id AND t.trip_id = l.trip_id
LEFT JOIN uroutes r ON r.feed_id = t.feed_id AND r.route_id = t.route_id
GROUP BY ALL"""
