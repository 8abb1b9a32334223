"""Zone costing: segment hours rounded to hundredths, priced and annualised.

The costing report rounds *each* segment to 0.01 h before summing, so three
10-minute segments make 0.51 h where the unrounded script total is 0.50 h.
Sums run on integer hundredths of an hour (exact, independent of row order)
and are divided only at the end.  A null segment makes every total that
contains it null rather than silently smaller.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.cost import day_type, days_per_year, segment_cost
from headway.operators.rows import TRIP_KEY, sum_or_null, trips_with_route

# Grouping keys offered by the report and the segment columns they name.
GROUP_KEYS = ("zone", "route", "day_type")


def labelled_segments(segments: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Segments with their trip's service and route and the route's names;
    a missing trip or route gives nulls and never drops a segment."""
    return segments.join(trips_with_route(trips, routes, ["service_id", "route_id"], ["route_short_name", "route_long_name"]),
                         TRIP_KEY, "left")


def cost_segments(segments: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """The report's fact table: ``(feed_id, route, trip, zone, hours, day_type)``
    with hours rounded to hundredths, plus ``cents`` (integer hundredths)."""
    labelled = labelled_segments(segments, trips, routes)
    hours = F.round(F.col("minutes") / 60.0, 2)
    return labelled.select(
        "feed_id", F.col("route_long_name").alias("route"), F.col("trip_id").alias("trip"),
        F.col("TariffZoneDisplayName").alias("zone"), hours.alias("hours"),
        F.col("service_id").alias("day_type"),
        F.round(hours * 100).cast("long").alias("cents"))


def select_segments(segments: DataFrame, day_types: Sequence[str] = ("1",),
                    routes: Sequence[str] | None = None) -> DataFrame:
    """Keep the chosen day types and, if any are given, routes.  No day types
    keeps nothing; no routes keeps all routes."""
    kept = segments.where(F.col("day_type").isin(list(day_types)))
    if routes:
        kept = kept.where(F.col("route").isin(list(routes)))
    return kept


def _check_keys(by: Sequence[str]) -> list[str]:
    keys = list(by)
    unknown = [k for k in keys if k not in GROUP_KEYS]
    if unknown:
        raise ValueError(f"unknown grouping keys {unknown}; choose from {GROUP_KEYS}")
    return keys


def _priced(grouped_cents: DataFrame, keys: list[str], hourly_cost: float) -> DataFrame:
    hours = F.col("_cents") / 100.0
    return grouped_cents.select("feed_id", *keys, hours.alias("hours"),
                                segment_cost(hours, hourly_cost).alias("cost"))


def daily_cost(segments: DataFrame, by: Sequence[str] = ("zone",), hourly_cost: float = 100,
               day_types: Sequence[str] = ("1",), routes: Sequence[str] | None = None) -> DataFrame:
    """Daily hours and cost per feed and chosen keys (an empty ``by`` gives one
    total per feed)."""
    keys = _check_keys(by)
    grouped = select_segments(segments, day_types, routes).groupBy("feed_id", *keys).agg(
        sum_or_null("cents").alias("_cents"))
    return _priced(grouped, keys, hourly_cost)


def annualised_segments(segments: DataFrame, weekdays: int = 255, saturdays: int = 55,
                        sundays: int = 55) -> DataFrame:
    """Each segment with ``yearly`` = hours times its day type's days per year
    (null for other day types) and the exact ``year_cents``."""
    days = days_per_year("day_type", weekdays, saturdays, sundays)
    return (segments.withColumn("yearly", F.col("hours") * days)
            .withColumn("year_cents", F.col("cents") * days))


def yearly_hours(segments: DataFrame, weekdays: int = 255, saturdays: int = 55,
                 sundays: int = 55) -> DataFrame:
    """Yearly hours per feed, route, zone and day type; ``year_cents`` keeps
    the exact integer total for further sums."""
    a = annualised_segments(segments, weekdays, saturdays, sundays)
    return (a.groupBy("feed_id", "route", "zone", "day_type")
            .agg(sum_or_null("year_cents").alias("year_cents"))
            .withColumn("hours", F.col("year_cents") / 100.0))


def yearly_cost(yearly: DataFrame, by: Sequence[str] = ("zone",), hourly_cost: float = 100,
                day_types: Sequence[str] = ("1",), routes: Sequence[str] | None = None) -> DataFrame:
    """Yearly hours and cost per feed and chosen keys from ``yearly_hours`` rows."""
    keys = _check_keys(by)
    grouped = select_segments(yearly, day_types, routes).groupBy("feed_id", *keys).agg(
        sum_or_null("year_cents").alias("_cents"))
    return _priced(grouped, keys, hourly_cost)


def complete_trip_cost(segments: DataFrame, hourly_cost: float = 100, weekdays: int = 255, saturdays: int = 55,
                       sundays: int = 55) -> DataFrame:
    """Daily and yearly hours and cost over trips with complete clocks, for every grouping of the report.

    ``segments`` are those of :func:`cost_segments`.  ``grouping`` names the keys
    of a row, as in ``zone,day_type``; the other keys are null.  ``trips`` and
    ``trips_left_out`` count the complete and incomplete trips with a segment in
    the group.

    Segments shrink to one row per trip and zone, and those to one per zone,
    route and day type, before grouping sets total them in one pass.  A trip in
    several zones must count once where zones are not told apart, so counts of
    first rows of trips are kept beside counts of all rows.
    """
    trip = Window.partitionBy("feed_id", "trip")
    per_trip = (segments.withColumn("day_type", day_type("day_type")).where(F.col("day_type").isin("1", "2", "3"))
                .groupBy("feed_id", "trip", "route", "day_type", "zone")
                .agg(F.sum("cents").alias("cents"), F.bool_or(F.col("cents").isNull()).alias("_unknown"))
                .withColumn("_left_out", F.bool_or("_unknown").over(trip))
                .withColumn("_first", F.row_number().over(trip.orderBy("zone")) == 1))
    left_out, first = F.col("_left_out"), F.col("_first")
    cells = (per_trip.groupBy("feed_id", *GROUP_KEYS)
             .agg(F.count_if(~left_out).alias("_trips"), F.count_if(~left_out & first).alias("_first_trips"),
                  F.count_if(left_out).alias("_out"), F.count_if(left_out & first).alias("_first_out"),
                  F.coalesce(F.sum(F.when(~left_out, F.col("cents"))), F.lit(0)).alias("_day"))
             .withColumn("_year", F.col("_day") * days_per_year("day_type", weekdays, saturdays, sundays)))
    sets = [["feed_id", *keys] for n in (1, 2, 3) for keys in combinations(GROUP_KEYS, n)]
    by_zone = F.grouping("zone") == 0
    daily, yearly = F.sum("_day") / 100.0, F.sum("_year") / 100.0
    names = F.concat_ws(",", *[F.when(F.grouping(k) == 0, F.lit(k)) for k in GROUP_KEYS])
    return (cells.groupingSets(sets, "feed_id", *GROUP_KEYS)
            .agg(names.alias("grouping"),
                 F.when(by_zone, F.sum("_trips")).otherwise(F.sum("_first_trips")).alias("trips"),
                 F.when(by_zone, F.sum("_out")).otherwise(F.sum("_first_out")).alias("trips_left_out"),
                 daily.alias("daily_hours"), segment_cost(daily, hourly_cost).alias("daily_cost"),
                 yearly.alias("yearly_hours"), segment_cost(yearly, hourly_cost).alias("yearly_cost"))
            .select("feed_id", "grouping", *GROUP_KEYS, "trips", "trips_left_out", "daily_hours", "daily_cost",
                    "yearly_hours", "yearly_cost"))
