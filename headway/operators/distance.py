"""Distances driven, from the positions of the stops visited."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.rows import TRIP_KEY, VISIT_ORDER_COLUMNS, sum_or_null, trip_window, trips_with_route
from headway.operators.zones import with_breaks, zone_of_visits, zone_register

EARTH_RADIUS_KM = 6371


def great_circle_km(lat1, lon1, lat2, lon2) -> Column:
    """Distance in kilometres between two positions in degrees, on a sphere."""
    a, b = F.radians(lat1), F.radians(lat2)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon2) - F.radians(lon1)) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def stop_positions(stops: DataFrame) -> DataFrame:
    """``(feed_id, stop_id, lat, lon)`` of stops with a usable position: neither value null or 0."""
    return (stops.where("stop_lat <> 0 AND stop_lon <> 0")
            .select("feed_id", "stop_id", F.col("stop_lat").alias("lat"), F.col("stop_lon").alias("lon"))
            .dropDuplicates(["feed_id", "stop_id"]))


def driven_km(zoned: DataFrame, stops: DataFrame) -> DataFrame:
    """Kilometres from each visit to its trip's next one, charged as running time is.

    ``zoned`` are visits with their zones.  A visit without a usable position
    takes that of the nearest earlier visit with one, else of the nearest later.
    The result holds the trip key, the zone of the last break so far as
    ``TariffZoneDisplayName`` and ``km``: 0 at a trip's last break, after which
    nothing is charged, and null throughout a trip without any usable position.
    """
    at = F.when(F.col("lat").isNotNull(), F.struct("lat", "lon"))
    here = trip_window()
    so_far = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = here.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = (with_breaks(zoned).join(stop_positions(stops), ["feed_id", "stop_id"], "left")
              .withColumn("_at", F.coalesce(F.last(at, ignorenulls=True).over(so_far),
                                            F.first(at, ignorenulls=True).over(whole)))
              .withColumn("_break_zone", F.last(F.when(F.col("is_break"), F.struct("TariffZoneDisplayName")),
                                                ignorenulls=True).over(so_far))
              .withColumn("_goes_on", F.count_if("is_break").over(so_far) < F.count_if("is_break").over(whole))
              .withColumn("_next", F.lead("_at").over(here)))
    step = great_circle_km(F.col("_at.lat"), F.col("_at.lon"), F.col("_next.lat"), F.col("_next.lon"))
    return (placed.where(F.col("_break_zone").isNotNull() & (F.col("_goes_on") | F.col("is_break")))
            .select(*TRIP_KEY, F.col("_break_zone.TariffZoneDisplayName"),
                    F.when(F.col("_goes_on"), step).when(F.col("_at").isNotNull(), 0.0).alias("km")))


def route_zone_km(stop_times: DataFrame, trips: DataFrame, routes: DataFrame, stops: DataFrame,
                  stop_zones: DataFrame) -> DataFrame:
    """Vehicle kilometres per route long name and zone over all services; null if any part is unknown.

    Only the columns that order and place visits are read.  Repeated visits need
    not be removed: the way between a visit and its copy is 0.
    """
    visits = stop_times.select(*TRIP_KEY, *VISIT_ORDER_COLUMNS)
    per_trip = (driven_km(zone_of_visits(visits, zone_register(stop_zones)), stops)
                .groupBy(*TRIP_KEY, "TariffZoneDisplayName").agg(sum_or_null("km").alias("km")))
    return (per_trip.join(trips_with_route(trips, routes, [], ["route_long_name"]), TRIP_KEY, "left")
            .groupBy("feed_id", "route_long_name", "TariffZoneDisplayName").agg(sum_or_null("km").alias("travel_km")))
