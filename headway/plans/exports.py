"""Export jobs: CSV round trips and the numbered cost reports."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import costing as cs
from headway.operators import zones as zn
from headway.plans.costing import DAILY_COST_SQL
from headway.plans.frequency import stop_frequency, trips_per_hour
from headway.plans.zones import route_zone_hours, unmatched_stops
from headway.plans.costing import cost_segments_of
from headway.operators.rows import sum_or_null
from headway.session import cut_lineage, new_scratch_dir
from headway.sources.sinks import read_csv, write_cost_report, write_csv
from headway.sources.tables import open_tables

TRIP_EXPORT_SCHEMA = ("feed_id string, route_id string, service_id string, trip_id string, "
                      "trip_headsign string, direction_id int, shape_id string")


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips as CSV and return what reading the files back gives."""
    trips = open_tables(spark, data_dir).trips.select(
        "feed_id", "route_id", "service_id", "trip_id", "trip_headsign", "direction_id", "shape_id")
    path = write_csv(trips, new_scratch_dir(spark, "trips-csv"))
    return read_csv(spark, path, TRIP_EXPORT_SCHEMA)


def export_daily_cost(spark: SparkSession, data_dir: str, directory: str,
                      stamp: datetime.date | str | None = None, **options) -> str:
    """Write the daily cost as a dated, numbered report.

    ``options`` are those of :func:`headway.operators.costing.daily_cost`: by default, weekday cost per zone.
    """
    daily = cs.daily_cost(cost_segments_of(open_tables(spark, data_dir)), **options)
    return write_cost_report(daily, directory, "daily", ["feed_id", *options.get("by", ("zone",))], stamp)


def export_yearly_cost(spark: SparkSession, data_dir: str, directory: str,
                       stamp: datetime.date | str | None = None, **options) -> str:
    """Write the yearly cost as a dated, numbered report, with the options of the daily one."""
    yearly = cs.yearly_cost(cs.yearly_hours(cost_segments_of(open_tables(spark, data_dir))), **options)
    return write_cost_report(yearly, directory, "yearly", ["feed_id", *options.get("by", ("zone",))], stamp)


def cost_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write today's daily cost report and return it as read back."""
    path = export_daily_cost(spark, data_dir, new_scratch_dir(spark, "reports"))
    return read_csv(spark, path, "row int, feed_id string, zone string, hours double, cost double")


# --- jobs that write their result and return it as read back ------------------------
# Without a path or folder, files go to the session's shared scratch storage.

def _through_csv(spark: SparkSession, table: DataFrame, path: str | None, name: str) -> DataFrame:
    return read_csv(spark, write_csv(table, path or new_scratch_dir(spark, name)), table.schema)


def written_trips_per_hour(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Trips per route and hour of the busiest service, written as CSV."""
    return _through_csv(spark, trips_per_hour(spark, data_dir), path, "trips-per-hour")


def written_stop_frequency(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Hourly weekday arrivals per stop, written as CSV."""
    return _through_csv(spark, stop_frequency(spark, data_dir), path, "stop-frequency")


def written_unmatched_stops(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Visited stops without a zone key, written as CSV for the register's owners."""
    return _through_csv(spark, unmatched_stops(spark, data_dir), path, "unmatched-stops")


def written_route_zone_hours(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Hours per route and zone, written as parquet beside the CSV of visited stops without a zone key."""
    out = (folder or new_scratch_dir(spark, "zone-costing")).rstrip("/")
    export_unmatched_stops(spark, data_dir, f"{out}/unmatched_stops.csv")
    route_zone_hours(spark, data_dir).write.mode("overwrite").parquet(f"{out}/route_zone_hours")
    return spark.read.parquet(f"{out}/route_zone_hours")


def _reported(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, "feed_id string, zone string, hours double, cost double")


def reported_daily_cost(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Weekday hours and cost per zone, written as a dated, numbered report."""
    return _reported(spark, export_daily_cost(spark, data_dir, folder or new_scratch_dir(spark, "reports")))


def reported_yearly_cost(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Yearly hours and cost per zone, written as a dated, numbered report."""
    return _reported(spark, export_yearly_cost(spark, data_dir, folder or new_scratch_dir(spark, "reports")))


# --- expected-result SQL (DuckDB), used by the tests -------------------------------

CSV_EXPORT_SQL = """
SELECT feed_id, route_id, service_id, trip_id, trip_headsign, direction_id, shape_id FROM trips"""


def _cost_report_sql() -> str:
    body = DAILY_COST_SQL.split("WITH", 1)[1]
    return (f"WITH daily AS (WITH{body}) SELECT CAST(row_number() OVER (ORDER BY feed_id, zone) AS INTEGER) AS row, "
            f"feed_id, zone, hours, cost FROM daily")


COST_REPORT_EXPORT_SQL = _cost_report_sql()


def export_trips_per_hour(spark: SparkSession, data_dir: str, path: str) -> str:
    """Write trips per route and hour as CSV (header, nulls as ``NA``)."""
    return write_csv(trips_per_hour(spark, data_dir), path)


def export_stop_frequency(spark: SparkSession, data_dir: str, path: str, span_minutes: int = 60,
                          service_id: str = "1") -> str:
    """Write arrivals per stop and window as CSV."""
    return write_csv(stop_frequency(spark, data_dir, span_minutes, service_id), path)


def export_unmatched_stops(spark: SparkSession, data_dir: str, path: str) -> str:
    """Write the visited stops without a zone key as CSV, for the register owners."""
    return write_csv(unmatched_stops(spark, data_dir), path)


def run_zone_costing(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The costing script end to end: export the unmatched-stop audit and write
    the route-zone hours (parquet) and the trip-zone hours (parquet).

    The labelled segments are computed once and checkpointed, and both totals
    are aggregated from them.
    """
    t = open_tables(spark, data_dir)
    out = out_dir.rstrip("/")
    paths = {"unmatched_stops": export_unmatched_stops(spark, data_dir, f"{out}/unmatched_stops.csv"),
             "route_zone_hours": f"{out}/route_zone_hours", "trip_zone_hours": f"{out}/trip_zone_hours"}
    labelled = cs.labelled_segments(zn.zone_segments(t.stop_times, t.stop_zones), t.trips, t.routes).transform(cut_lineage)
    hours = (F.col("minutes") / 60.0).alias("travel_hours")
    (zn.route_zone_minutes(labelled).select("feed_id", "route_long_name", "TariffZoneDisplayName", hours)
     .write.mode("overwrite").parquet(paths["route_zone_hours"]))
    per_trip = labelled.groupBy("feed_id", "trip_id", "TariffZoneDisplayName", "route_long_name", "service_id").agg(
        sum_or_null("minutes").alias("minutes"))
    (per_trip.select("feed_id", "route_long_name", "trip_id", "TariffZoneDisplayName", hours, "service_id")
     .write.mode("overwrite").parquet(paths["trip_zone_hours"]))
    return paths
