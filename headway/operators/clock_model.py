"""Fill clocks left blank at non-timepoint stops from learned running times.

Feeds often give clocks only at timepoints.  The model learns, from every
trip with clocks at two consecutive stops, the median running time between
each ordered pair of stops (stops keyed across feeds).  A blank clock is then
placed between the trip's surrounding timed visits in proportion to the
learned running times along the way (equal shares where a pair was never
seen); blanks before the first or after the last timed visit are
extrapolated with the learned times.  All steps are per-trip windows and
aggregations, so the work is spread by trip.  Trips with all their clocks need
no estimate, so only the others are ordered and meet the learned times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.clock import CLOCK_PATTERN, service_minute
from headway.functions.keys import stop_key
from headway.operators.rows import TRIP_KEY, distinct_in_order, join_trips, trip_window

FILLED_COLUMNS = [*TRIP_KEY, "stop_sequence", "stop_id", "arrival_time", "timepoint",
                  "estimated_minute", "estimated_time", "source"]


def _ordered_visits(stop_times: DataFrame) -> DataFrame:
    return (distinct_in_order(stop_times).withColumn("_stop", stop_key("stop_id"))
            .withColumn("_minute", service_minute("arrival_time")))


def learn_running_times(stop_times: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median minutes between consecutive timed visits, per ordered stop pair:
    ``(from_stop, to_stop, minutes, samples)``."""
    w = trip_window()
    v = _ordered_visits(stop_times)
    pairs = (v.withColumn("to_stop", F.lead("_stop").over(w))
             .withColumn("_next_minute", F.lead("_minute").over(w))
             .where(F.col("_minute").isNotNull() & F.col("_next_minute").isNotNull())
             .select(F.col("_stop").alias("from_stop"), "to_stop",
                     (F.col("_next_minute") - F.col("_minute")).alias("_run"))
             .where(F.col("_run") >= 0))
    return pairs.groupBy("from_stop", "to_stop").agg(
        F.percentile_approx("_run", 0.5, accuracy).cast("double").alias("minutes"),
        F.count(F.lit(1)).alias("samples"))


def _clock_text(minute: Column) -> Column:
    return F.when(minute.isNotNull(), F.format_string("%02d:%02d:00", F.floor(minute / 60), minute % 60))


def _with_gaps(stop_times: DataFrame) -> DataFrame:
    """Visits, partitioned by trip, with ``_gaps``: a clock may be missing in their trip."""
    no_clock = ~F.coalesce(F.col("arrival_time").rlike(CLOCK_PATTERN), F.lit(False))
    gaps = (stop_times.where(no_clock).select(*TRIP_KEY).dropDuplicates()
            .withColumn("_gaps", F.lit(True)))
    # A trip with a null in its key meets no row of ``gaps``.
    no_key = F.col("feed_id").isNull() | F.col("trip_id").isNull()
    return join_trips(stop_times.repartition(*TRIP_KEY), gaps, "left").withColumn("_gaps", F.coalesce("_gaps", no_key))


def fill_missing_clocks(stop_times: DataFrame, model: DataFrame) -> DataFrame:
    """Every distinct visit with ``estimated_minute`` / ``estimated_time`` and
    ``source`` (``given``, ``interpolated``, ``extrapolated`` or null when
    the trip has no clock at all)."""
    visits = _with_gaps(stop_times)
    complete = visits.where(~F.col("_gaps")).drop("_gaps").dropDuplicates()
    clock = F.col("arrival_time")
    given = (complete.withColumn("estimated_minute", service_minute(clock))
             .withColumn("estimated_time", F.concat(F.lpad(F.substring_index(clock, ":", 1), 2, "0"),
                                                    F.substring(clock, -6, 4), F.lit("00")))
             .withColumn("source", F.lit("given")))
    return given.select(*FILLED_COLUMNS).unionAll(_estimated(visits, model))


def _estimated(visits: DataFrame, model: DataFrame) -> DataFrame:
    """Distinct visits of trips with missing clocks, placed by the learned running times."""
    w = trip_window()
    v = _ordered_visits(visits.where("_gaps").drop("_gaps")).withColumn("_prev_stop", F.lag("_stop").over(w))
    # Learned time of the hop into each visit; the first visit's hop is 0.
    hop = (v.join(model.select(F.col("from_stop").alias("_prev_stop"), F.col("to_stop").alias("_stop"),
                               F.col("minutes").alias("_hop")), ["_prev_stop", "_stop"], "left")
           .withColumn("_hop", F.when(F.col("_prev_stop").isNull(), F.lit(0.0))
                       .otherwise(F.coalesce("_hop", F.lit(None).cast("double")))))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    hop = hop.withColumn("_hop_known", F.coalesce(F.col("_hop"), F.lit(1.0)))
    cum = hop.withColumn("_cum", F.sum("_hop_known").over(upto))
    timed = F.when(F.col("_minute").isNotNull(), F.struct(F.col("_minute").alias("m"), F.col("_cum").alias("c")))
    ctx = (cum.withColumn("_prev", F.last(timed, ignorenulls=True).over(upto))
           .withColumn("_next", F.first(timed, ignorenulls=True).over(after)))
    pm, pc = F.col("_prev.m"), F.col("_prev.c")
    nm, nc = F.col("_next.m"), F.col("_next.c")
    span = nc - pc
    inter = pm + (nm - pm) * F.when(span > 0, (F.col("_cum") - pc) / span).otherwise(F.lit(0.0))
    est = (F.when(F.col("_minute").isNotNull(), F.col("_minute").cast("double"))
           .when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(), inter)
           .when(F.col("_prev").isNotNull(), pm + (F.col("_cum") - pc))
           .when(F.col("_next").isNotNull(), nm - (nc - F.col("_cum"))))
    source = (F.when(F.col("_minute").isNotNull(), F.lit("given"))
              .when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(), F.lit("interpolated"))
              .when(F.col("_prev").isNotNull() | F.col("_next").isNotNull(), F.lit("extrapolated")))
    return (ctx.withColumn("estimated_minute", F.round(est).cast("int")).withColumn("source", source)
            .withColumn("estimated_time", _clock_text(F.col("estimated_minute"))).select(*FILLED_COLUMNS))


def with_filled_clocks(stop_times: DataFrame, model: DataFrame) -> DataFrame:
    """Visits whose blank arrival clocks are replaced by the model's estimates;
    given clocks, and text that is present but not a clock, stay as they are.
    Repeated visits may stay repeated."""
    visits = _with_gaps(stop_times)
    filled = _estimated(visits, model).withColumn("arrival_time", F.coalesce("arrival_time", "estimated_time"))
    columns = [*TRIP_KEY, "stop_sequence", "stop_id", "arrival_time", "timepoint"]
    return visits.where(~F.col("_gaps")).select(*columns).unionAll(filled.select(*columns))
