"""Quality jobs: per-feed defect report and the timetable's column profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import quality as qa
from headway.plans import sql_parts as q
from headway.sources.tables import open_tables


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, counts of the defects that change frequency and cost results."""
    t = open_tables(spark, data_dir)
    return qa.feed_quality_report(t.stop_times, t.trips, t.stop_zones)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the visits: type, rows, nulls and, for numbers, min, quartiles, mean and max."""
    return qa.table_profile(open_tables(spark, data_dir).stop_times)


# --- expected-result SQL (DuckDB), used by the tests -------------------------------------

FEED_QUALITY_REPORT_SQL = f"""
WITH per_feed AS (
  SELECT feed_id, count(*) AS visits,
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(arrival_time, {q.CLOCK_RE}), false)) AS bad_clock,
         count(*) FILTER (WHERE {q.hour('arrival_time')} >= 24) AS past_midnight
  FROM stop_times GROUP BY feed_id),
rep_rows AS (SELECT feed_id, CAST(sum(c - 1) AS BIGINT) AS repeated
             FROM (SELECT *, count(*) AS c FROM stop_times GROUP BY ALL) GROUP BY feed_id),
orph AS (SELECT s.feed_id, count(*) AS orphan_visits FROM stop_times s
         WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.feed_id = s.feed_id AND t.trip_id = s.trip_id)
         GROUP BY s.feed_id),
noorig AS (SELECT t.feed_id, count(*) AS trips_without_origin
           FROM (SELECT DISTINCT feed_id, trip_id FROM trips) t
           WHERE NOT EXISTS (SELECT 1 FROM stop_times s WHERE s.feed_id = t.feed_id AND s.trip_id = t.trip_id
                             AND s.stop_sequence = 1)
           GROUP BY t.feed_id),
unz AS (SELECT s.feed_id, count(*) AS unzoned_stops FROM (SELECT DISTINCT feed_id, stop_id FROM stop_times) s
        WHERE NOT EXISTS (SELECT 1 FROM stop_zones z WHERE z.IsCurrent = 1 AND z.StopPointTypeCode = 'BUSSTOP'
                          AND z.StopPointNumber = {q.stop_number('s.stop_id')})
        GROUP BY s.feed_id)
SELECT p.feed_id, p.visits, coalesce(r.repeated, 0) AS repeated, p.bad_clock, p.past_midnight,
       coalesce(o.orphan_visits, 0) AS orphan_visits, coalesce(n.trips_without_origin, 0) AS trips_without_origin,
       coalesce(u.unzoned_stops, 0) AS unzoned_stops
FROM per_feed p LEFT JOIN rep_rows r ON r.feed_id = p.feed_id LEFT JOIN orph o ON o.feed_id = p.feed_id
LEFT JOIN noorig n ON n.feed_id = p.feed_id LEFT JOIN unz u ON u.feed_id = p.feed_id"""

_PROFILE_COLUMNS = [("feed_id", "string"), ("trip_id", "string"), ("arrival_time", "string"),
                    ("departure_time", "string"), ("stop_id", "string"), ("stop_sequence", "integer"),
                    ("stop_headsign", "string"), ("pickup_type", "integer"), ("drop_off_type", "integer"),
                    ("shape_dist_traveled", "double"), ("timepoint", "integer")]


def _profile_select(name: str, kind: str) -> str:
    if kind == "string":
        stats = ("NULL::DOUBLE AS min, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS mean, "
                 "NULL::DOUBLE AS q3, NULL::DOUBLE AS max")
    else:
        v = f"CAST({name} AS DOUBLE)"
        stats = (f"min({v}) AS min, quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.5) AS median, "
                 f"avg({v}) AS mean, quantile_cont({v}, 0.75) AS q3, max({v}) AS max")
    return (f"SELECT '{name}' AS column, '{kind}' AS type, count(*) AS n, count(*) - count({name}) AS nulls, "
            f"{stats} FROM stop_times")


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(_profile_select(n, k) for n, k in _PROFILE_COLUMNS)
