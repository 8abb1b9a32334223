"""Costing jobs: the rounded fact table, daily and yearly hours and cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import calendars
from headway.operators import costing as cs
from headway.operators import zones as zn
from headway.plans import sql_parts as q
from headway.session import new_scratch_dir
from headway.sources.tables import open_tables

SEGMENT_COLUMNS = ["feed_id", "route", "trip", "zone", "hours", "day_type"]


def cost_segments_of(t) -> DataFrame:
    """The rounded costing fact table of already opened tables."""
    return cs.cost_segments(zn.zone_segments(t.stop_times, t.stop_zones), t.trips, t.routes)


def cost_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone segment's hours rounded to hundredths, with route, trip, zone and day type."""
    return cost_segments_of(open_tables(spark, data_dir)).select(*SEGMENT_COLUMNS)


def cost_selection(spark: SparkSession, data_dir: str, day_types=("1",), routes=None) -> DataFrame:
    """Cost segments of the chosen day types and, if any are given, routes."""
    seg = cost_segments_of(open_tables(spark, data_dir))
    return cs.select_segments(seg, day_types, routes).select(*SEGMENT_COLUMNS)


def daily_cost(spark: SparkSession, data_dir: str, by=("zone",), hourly_cost: float = 100,
               day_types=("1",), routes=None) -> DataFrame:
    """Daily hours and cost per feed and chosen keys (zone by default) for the chosen day types."""
    seg = cost_segments_of(open_tables(spark, data_dir))
    return cs.daily_cost(seg, by, hourly_cost, day_types, routes)


def zone_route_day_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hours and cost per zone, route and day type for weekday, Saturday and Sunday service."""
    seg = cost_segments_of(open_tables(spark, data_dir))
    return cs.daily_cost(seg, ("zone", "route", "day_type"), 100, ("1", "2", "3"))


def segment_cost(spark: SparkSession, data_dir: str, hourly_cost: float = 100) -> DataFrame:
    """Each cost segment priced at a flat hourly rate."""
    seg = cost_segments_of(open_tables(spark, data_dir))
    return seg.select("feed_id", "trip", "zone", "hours",
                      (F.col("hours") * F.lit(hourly_cost)).alias("cost"))


def annualised_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cost segment with its hours times the days per year of its day type."""
    seg = cost_segments_of(open_tables(spark, data_dir))
    return cs.annualised_segments(seg).select("feed_id", "trip", "zone", "day_type", "hours", "yearly")


def yearly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly hours per feed, route, zone and day type."""
    seg = cost_segments_of(open_tables(spark, data_dir))
    return cs.yearly_hours(seg).select("feed_id", "route", "zone", "day_type", "hours")


def yearly_cost(spark: SparkSession, data_dir: str, by=("zone",), hourly_cost: float = 100,
                day_types=("1",), routes=None) -> DataFrame:
    """Yearly hours and cost per feed and chosen keys for the chosen day types."""
    seg = cost_segments_of(open_tables(spark, data_dir))
    return cs.yearly_cost(cs.yearly_hours(seg), by, hourly_cost, day_types, routes)


def complete_trip_cost(spark: SparkSession, data_dir: str, hourly_cost: float = 100) -> DataFrame:
    """Daily and yearly hours and cost over trips with complete clocks, for every grouping, beside the trips left out."""
    return cs.complete_trip_cost(cost_segments_of(open_tables(spark, data_dir)), hourly_cost)


def calendar_zone_cost(spark: SparkSession, data_dir: str, hourly_cost: float = 100,
                       days_path: str | None = None) -> DataFrame:
    """Hours and cost per zone and month from the days that each service really runs.

    The running days per feed, service and year are written as parquet to
    ``days_path`` (by default a new folder in the session's shared scratch
    storage) and read back for the costs.
    """
    t = open_tables(spark, data_dir)
    path = days_path or new_scratch_dir(spark, "running-days")
    calendars.running_days(t.calendar, t.calendar_dates).write.mode("overwrite").parquet(path)
    return calendars.monthly_zone_cost(zn.zone_segments(t.stop_times, t.stop_zones), t.trips,
                                       spark.read.parquet(path), hourly_cost)


# --- expected-result SQL (DuckDB), used by the tests -------------------------------------

COST_SEGMENTS_SQL = f"""WITH {q.SEGMENTS}
SELECT feed_id, route, trip, zone, hours, day_type FROM cost_segments"""

COST_SELECTION_SQL = f"""WITH {q.SEGMENTS}
SELECT feed_id, route, trip, zone, hours, day_type FROM cost_segments WHERE day_type IN ('1')"""

DAILY_COST_SQL = f"""WITH {q.SEGMENTS}
SELECT feed_id, zone, {q.null_sum('cents')} / 100::DOUBLE AS hours,
       {q.null_sum('cents')} / 100::DOUBLE * 100 AS cost
FROM cost_segments WHERE day_type IN ('1') GROUP BY feed_id, zone"""

ZONE_ROUTE_DAY_COST_SQL = f"""WITH {q.SEGMENTS}
SELECT feed_id, zone, route, day_type, {q.null_sum('cents')} / 100::DOUBLE AS hours,
       {q.null_sum('cents')} / 100::DOUBLE * 100 AS cost
FROM cost_segments WHERE day_type IN ('1', '2', '3') GROUP BY feed_id, zone, route, day_type"""

SEGMENT_COST_SQL = f"""WITH {q.SEGMENTS}
SELECT feed_id, trip, zone, hours, hours * 100 AS cost FROM cost_segments"""

ANNUALISED_HOURS_SQL = f"""WITH {q.SEGMENTS}
SELECT feed_id, trip, zone, day_type, hours, hours * {q.days('day_type')} AS yearly FROM cost_segments"""

YEARLY_HOURS_SQL = f"""WITH {q.SEGMENTS}
SELECT feed_id, route, zone, day_type,
       {q.null_sum('cents * ' + q.days('day_type'))} / 100::DOUBLE AS hours
FROM cost_segments GROUP BY feed_id, route, zone, day_type"""

YEARLY_COST_SQL = f"""WITH {q.SEGMENTS}
SELECT feed_id, zone, {q.null_sum('cents * ' + q.days('day_type'))} / 100::DOUBLE AS hours,
       {q.null_sum('cents * ' + q.days('day_type'))} / 100::DOUBLE * 100 AS cost
FROM cost_segments WHERE day_type IN ('1') GROUP BY feed_id, zone"""

COMPLETE_TRIP_COST_SQL = f"""WITH {q.SEGMENTS},
typed AS (
  SELECT feed_id, trip, route, zone, cents,
         CASE day_type WHEN 'WK' THEN '1' WHEN 'SA' THEN '2' WHEN 'SU' THEN '3' ELSE day_type END AS day_type,
         count(*) FILTER (WHERE cents IS NULL) OVER (PARTITION BY feed_id, trip) > 0 AS left_out
  FROM cost_segments)
SELECT feed_id, concat_ws(',', CASE WHEN grouping(zone) = 0 THEN 'zone' END, CASE WHEN grouping(route) = 0 THEN 'route' END,
                          CASE WHEN grouping(day_type) = 0 THEN 'day_type' END) AS grouping, zone, route, day_type,
       count(DISTINCT trip) FILTER (WHERE NOT left_out) AS trips,
       count(DISTINCT trip) FILTER (WHERE left_out) AS trips_left_out,
       coalesce(sum(cents) FILTER (WHERE NOT left_out), 0) / 100::DOUBLE AS daily_hours,
       coalesce(sum(cents) FILTER (WHERE NOT left_out), 0)::DOUBLE AS daily_cost,
       coalesce(sum(cents * {q.days('day_type')}) FILTER (WHERE NOT left_out), 0) / 100::DOUBLE AS yearly_hours,
       coalesce(sum(cents * {q.days('day_type')}) FILTER (WHERE NOT left_out), 0)::DOUBLE AS yearly_cost
FROM typed WHERE day_type IN ('1', '2', '3')
GROUP BY GROUPING SETS ((feed_id, zone), (feed_id, route), (feed_id, day_type), (feed_id, zone, route),
                        (feed_id, zone, day_type), (feed_id, route, day_type), (feed_id, zone, route, day_type))"""

CALENDAR_ZONE_COST_SQL = f"""WITH {q.SEGMENTS},
days AS (
  SELECT DISTINCT feed_id, service_id, date FROM calendar_dates WHERE exception_type = 1
  UNION
  SELECT feed_id, service_id, date FROM (
    SELECT c.*, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date FROM calendar c) c
  WHERE [sunday, monday, tuesday, wednesday, thursday, friday, saturday][dayofweek(date) + 1] = 1
    AND NOT EXISTS (SELECT 1 FROM calendar_dates x WHERE x.feed_id = c.feed_id AND x.service_id = c.service_id
                    AND x.date = c.date AND x.exception_type = 2)),
months AS (SELECT feed_id, service_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days
           FROM days GROUP BY ALL),
whole AS (SELECT feed_id, trip_id, count(minutes) = count(*) AS complete FROM segments GROUP BY ALL),
parts AS (SELECT l.feed_id, l.trip_id, l.service_id, TariffZoneDisplayName AS zone, any_value(complete) AS complete,
                 sum(minutes) AS minutes
          FROM labelled l JOIN whole w ON w.feed_id = l.feed_id AND w.trip_id = l.trip_id GROUP BY ALL)
SELECT p.feed_id, zone, month, coalesce(sum(minutes * days) FILTER (WHERE complete), 0) / 60::DOUBLE AS travel_hours,
       coalesce(sum(minutes * days) FILTER (WHERE complete), 0) / 60::DOUBLE * 100 AS cost,
       count(*) FILTER (WHERE NOT complete) AS trips_left_out
FROM parts p JOIN months m ON m.feed_id = p.feed_id AND m.service_id = p.service_id
GROUP BY p.feed_id, zone, month"""
