"""Tariff zones of stop visits, zone breaks and the running time per zone.

Every visit gets the tariff zone of its stop from the stop register.  A
*break* is a zoned visit that starts or ends its trip or sits beside a zone
change; the running time from one break to the trip's next break is charged
to the zone being left.  Unzoned visits are kept until the neighbours are
known and dropped afterwards, so in ``A A ? B B`` the whole run goes to ``A``
and in ``? A A`` the time before the first zoned visit is not costed.

Plan shape: visits are shuffled once by ``(feed_id, trip_id)``; the
de-duplication, the join with ``trips`` and both per-trip windows reuse that
partitioning.  The register is joined by stop number; adaptive execution
broadcasts it when its measured size is under the threshold and otherwise
sort-merges it, splitting the partition of the busy interchange stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.clock import service_minute
from headway.functions.cost import day_type
from headway.functions.keys import stop_number
from headway.operators.rows import TRIP_KEY, distinct_visits, sum_or_null, trip_window, unique_trips

REGISTER_COLUMNS = ["StopPointNumber", "StopPointId", "StopPointName", "StopPointDisplayName",
                    "TariffZoneKey", "TariffZoneNumber", "TariffZoneDisplayName",
                    "MunicipalityCode", "MunicipalityDisplayName"]
ZONE_COLUMNS = ["TariffZoneKey", "TariffZoneNumber", "TariffZoneDisplayName"]


# --- the register ----------------------------------------------------------------

def current_bus_stops(stop_zones: DataFrame, stop_type: str = "BUSSTOP") -> DataFrame:
    """Register rows that are current and of the given type, without those two flags."""
    return (stop_zones.where((F.col("IsCurrent") == 1) & (F.col("StopPointTypeCode") == stop_type))
            .select(*REGISTER_COLUMNS))


def _distinct_current_rows(stop_zones: DataFrame, stop_type: str):
    """Distinct current rows of the type, with the number of distinct rows
    their stop number has."""
    rows = current_bus_stops(stop_zones, stop_type).dropDuplicates()
    counts = rows.groupBy("StopPointNumber").agg(F.count(F.lit(1)).alias("_rows"))
    return rows.join(counts, "StopPointNumber")


def zone_register(stop_zones: DataFrame, stop_type: str = "BUSSTOP") -> DataFrame:
    """One zone per stop number: numbers whose current bus-stop rows are all
    the same row (exact repeats count once).  Numbers with two different
    current rows are ambiguous and get no zone (see :func:`conflicting_numbers`)."""
    return (_distinct_current_rows(stop_zones, stop_type).where("_rows = 1")
            .select("StopPointNumber", *ZONE_COLUMNS))


def conflicting_numbers(stop_zones: DataFrame, stop_type: str = "BUSSTOP") -> DataFrame:
    """Stop numbers with two or more different current bus-stop rows, with all
    those rows and a reason, for quarantine."""
    return (_distinct_current_rows(stop_zones, stop_type).where("_rows > 1").drop("_rows")
            .withColumn("reason", F.lit("conflicting current rows for one stop number")))


# --- zoned visits ------------------------------------------------------------------

def zone_of_visits(visits: DataFrame, register: DataFrame) -> DataFrame:
    """Left join visits to the accepted register by stop number; unmatched
    visits keep null zone columns."""
    reg = register.select("StopPointNumber", *ZONE_COLUMNS)
    v = visits.withColumn("_stop_number", stop_number("stop_id"))
    return (v.join(reg, v["_stop_number"] == reg["StopPointNumber"], "left")
            .drop("_stop_number", "StopPointNumber"))


def zoned_visits(stop_times: DataFrame, stop_zones: DataFrame) -> DataFrame:
    """Distinct visits, partitioned by trip, with their stop's tariff zone."""
    return zone_of_visits(distinct_visits(stop_times), zone_register(stop_zones))


def with_trip_boundaries(zoned: DataFrame) -> DataFrame:
    """Add ``is_first`` / ``is_last``: the visit starts / ends its trip."""
    w = trip_window()
    return (zoned.withColumn("is_first", F.lag(F.lit(1)).over(w).isNull())
            .withColumn("is_last", F.lead(F.lit(1)).over(w).isNull()))


def with_zone_neighbours(zoned: DataFrame, zone: str = "TariffZoneNumber") -> DataFrame:
    """Add ``prev_zone`` / ``next_zone``: the neighbouring visit's zone in the
    same trip, falling back to the visit's own zone when that is null."""
    w = trip_window()
    return (zoned.withColumn("prev_zone", F.coalesce(F.lag(zone).over(w), F.col(zone)))
            .withColumn("next_zone", F.coalesce(F.lead(zone).over(w), F.col(zone))))


def with_breaks(zoned: DataFrame) -> DataFrame:
    """Add ``is_break`` (and what it is found from) to every visit, zoned or not."""
    z = F.col("TariffZoneNumber")
    return with_zone_neighbours(with_trip_boundaries(zoned)).withColumn(
        "is_break", z.isNotNull() & (F.col("is_first") | F.col("is_last")
                                     | (z != F.col("prev_zone")) | (z != F.col("next_zone"))))


def zone_breaks(zoned: DataFrame) -> DataFrame:
    """Zoned visits that start or end a trip or lie beside a zone change.

    Neighbours are found before unzoned visits are dropped, which is what
    lets an unzoned stop hide a border.
    """
    return with_breaks(zoned).where("is_break").drop("is_break")


def segment_hours(breaks: DataFrame) -> DataFrame:
    """Running minutes from each break to its trip's next break, charged to
    the earlier break's zone.

    Clocks are never wrapped and seconds are dropped before subtracting.  The
    trip's last break gets 0; a missing clock on either end gives null (and
    a negative time is passed on unchanged).
    """
    w = trip_window()
    minute = service_minute("arrival_time")
    with_minute = breaks.withColumn("_minute", minute)
    nxt = F.lead("_minute").over(w)
    last = F.lead(F.lit(1)).over(w).isNull()
    return (with_minute.withColumn("minutes", F.when(last, F.lit(0)).otherwise(nxt - F.col("_minute"))
                                   .cast("long"))
            .withColumn("travel_hours", F.col("minutes") / 60.0)
            .drop("_minute"))


def zone_segments(stop_times: DataFrame, stop_zones: DataFrame) -> DataFrame:
    """Breaks with their segment minutes: the costing fact rows."""
    return segment_hours(zone_breaks(zoned_visits(stop_times, stop_zones)))


# --- totals ------------------------------------------------------------------------

def trip_zone_minutes(segments: DataFrame) -> DataFrame:
    """Minutes per trip and zone name; separate passes through a zone add up;
    null when any member segment is null."""
    return segments.groupBy(*TRIP_KEY, "TariffZoneDisplayName").agg(
        sum_or_null("minutes").alias("minutes"))


def route_zone_minutes(labelled: DataFrame) -> DataFrame:
    """Minutes per route long name and zone name over all services; routes
    sharing a long name merge, a null long name is its own group."""
    return labelled.groupBy("feed_id", "route_long_name", "TariffZoneDisplayName").agg(
        sum_or_null("minutes").alias("minutes"))


def minutes_by_hour(segments: DataFrame, trips: DataFrame) -> DataFrame:
    """Running hours per zone, day type and clock hour.

    A segment's minutes go to the clock hours they lie in; those of a segment
    whose next break is earlier count as negative.  Hours of 24 or more lose 24
    once.  Segments without a known time only give their zone and day type one
    row with null hour and hours.
    """
    start = service_minute("arrival_time")
    known = (segments.join(unique_trips(trips, "service_id"), TRIP_KEY, "left")
             .select("feed_id", "TariffZoneDisplayName", day_type("service_id").alias("day_type"), "minutes",
                     F.least(start, start + F.col("minutes")).alias("_from"),
                     F.greatest(start, start + F.col("minutes")).alias("_to"))
             .where("minutes IS NULL OR minutes <> 0"))
    # A segment of unknown time gets the single hour null.
    hours = F.when(F.col("minutes").isNull(), F.array(F.lit(None).cast("long"))).otherwise(
        F.sequence(F.floor(F.col("_from") / 60), F.floor((F.col("_to") - 1) / 60)))
    inside = F.least("_to", (F.col("_hour") + 1) * 60) - F.greatest("_from", F.col("_hour") * 60)
    hour = F.when(F.col("_hour") >= 24, F.col("_hour") - 24).otherwise(F.col("_hour")).cast("int")
    return (known.withColumn("_hour", F.explode(hours))
            .groupBy("feed_id", "TariffZoneDisplayName", "day_type", hour.alias("hour"))
            .agg((F.sum(F.when(F.col("_hour").isNotNull(), F.signum("minutes").cast("long") * inside)) / 60.0)
                 .alias("travel_hours")))


# --- audits ------------------------------------------------------------------------

def unmatched_stops(stop_times: DataFrame, stop_zones: DataFrame) -> DataFrame:
    """Distinct visited stops without a zone key: no register zone, or a zone
    row whose ``TariffZoneKey`` is null.  Non-numeric ids never match."""
    keyed = zone_register(stop_zones).where(F.col("TariffZoneKey").isNotNull()).select("StopPointNumber")
    stops = stop_times.select("feed_id", "stop_id").dropDuplicates()
    s = stops.withColumn("_stop_number", stop_number("stop_id"))
    return (s.join(keyed, s["_stop_number"] == keyed["StopPointNumber"], "left_anti")
            .select("feed_id", "stop_id"))


def unzoned_visits(stop_times: DataFrame, stop_zones: DataFrame) -> DataFrame:
    """Visits (repeats kept) whose zone number is null, with their real ids."""
    z = zone_of_visits(stop_times.select(*TRIP_KEY, "stop_sequence", "stop_id"), zone_register(stop_zones))
    return z.where(F.col("TariffZoneNumber").isNull()).select(
        *TRIP_KEY, "stop_sequence", "stop_id", "TariffZoneNumber")


def register_zone_changes(stop_zones: DataFrame) -> DataFrame:
    """Stops whose current bus-stop zone differs from a retired entry's zone."""
    current = zone_register(stop_zones).select("StopPointNumber", F.col("TariffZoneNumber").alias("current_zone"))
    retired = (stop_zones.where((F.col("IsCurrent") == 0) & (F.col("StopPointTypeCode") == "BUSSTOP")
                                & F.col("TariffZoneNumber").isNotNull())
               .select("StopPointNumber", F.col("TariffZoneNumber").alias("old_zone")).dropDuplicates())
    return (retired.join(current, "StopPointNumber", "inner")
            .where(F.col("old_zone") != F.col("current_zone"))
            .select("StopPointNumber", "old_zone", "current_zone"))
