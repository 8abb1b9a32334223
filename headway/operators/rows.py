"""Row-level conventions shared by all operators.

* Exact repeated ``stop_times`` rows count once.  De-duplication is done after
  hash-partitioning the visits by trip, so the same shuffle also serves the
  join with ``trips`` and the per-trip windows that follow.
* ``trips`` and ``routes`` may list a key twice; such rows are copies, so one
  row per key is kept before joining, which keeps joins from multiplying visits.
* A trip's visits are ordered by ``stop_sequence``, then ``stop_id``, then
  ``arrival_time`` (nulls first), never by file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from headway.session import cut_lineage

TRIP_KEY = ["feed_id", "trip_id"]
ROUTE_KEY = ["feed_id", "route_id"]
VISIT_ORDER_COLUMNS = ("stop_sequence", "stop_id", "arrival_time")


def visit_order():
    """Sort expressions of a trip's visits (nulls first)."""
    return [F.col(c).asc_nulls_first() for c in VISIT_ORDER_COLUMNS]


def distinct_visits(stop_times: DataFrame) -> DataFrame:
    """Distinct ``stop_times`` rows, hash-partitioned by ``(feed_id, trip_id)``.

    Exact repeats are rare, so a map-side partial de-duplication would buy
    nothing; the rows are shuffled by trip once and de-duplicated there.  When
    the input already comes out of a shuffled join on the trip key, Spark
    drops the extra repartition and reuses the join's partitioning.
    """
    return stop_times.repartition(*TRIP_KEY).dropDuplicates()


def distinct_in_order(visits: DataFrame, *columns: str) -> DataFrame:
    """Visits that differ in ``columns`` (default: all), partitioned by trip and sorted in travel order.

    Repeats are found beside each other in the sorted rows, which the per-trip
    windows that follow need anyway, so no task keeps its visits in a hash table.
    Other columns must depend on ``columns``.
    """
    rest = [c for c in columns or visits.columns if c not in (*TRIP_KEY, *VISIT_ORDER_COLUMNS)]
    w = trip_window(*rest)
    visit = F.struct(*VISIT_ORDER_COLUMNS, *rest)
    return (visits.repartition(*TRIP_KEY).withColumn("_repeat", F.lag(visit).over(w).eqNullSafe(visit))
            .where(~F.col("_repeat")).drop("_repeat"))


def unique_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """One row per trip with the given columns.  Rows sharing a trip key are
    copies, so a hash de-duplication of just these columns is enough (and
    cheaper than keeping an arbitrary row per key)."""
    return trips.select(*TRIP_KEY, *columns).dropDuplicates()


def unique_routes(routes: DataFrame, *columns: str) -> DataFrame:
    """One row per route with the given columns (rows sharing a key are copies)."""
    return routes.select(*ROUTE_KEY, *columns).dropDuplicates()


def trips_with_route(trips: DataFrame, routes: DataFrame, trip_columns: list[str], route_columns: list[str]) -> DataFrame:
    """One row per trip with columns of its own and of its route (null if there is none).

    Joining these two first lets visits meet both in one join by trip, so visits
    are never shuffled by route, where a few lines are very busy.
    """
    return (unique_trips(trips, *dict.fromkeys(["route_id", *trip_columns]))
            .join(unique_routes(routes, *route_columns), ROUTE_KEY, "left").select(*TRIP_KEY, *trip_columns, *route_columns))


def join_trips(visits: DataFrame, trips: DataFrame, how: str = "inner") -> DataFrame:
    """Join visits to rows of ``trips`` by trip.

    There are far fewer trips than visits, so each task holds its share of the
    trips in a hash table and the visits pass by without being sorted.
    """
    return visits.join(trips.hint("shuffle_hash"), TRIP_KEY, how)


def trip_window(*then_by: str):
    """Visits of one trip in travel order."""
    return Window.partitionBy(*TRIP_KEY).orderBy(*visit_order(), *then_by)


def sum_or_null(c) -> Column:
    """Sum that is null when any member is null (Spark's ``sum`` skips nulls,
    which would silently understate hours and cost)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(col) == F.count(F.lit(1)), F.sum(col))


def number_rows(df: DataFrame, order_cols: list, name: str = "position", within: list[str] | None = None) -> DataFrame:
    """Add a dense 1..N position in a global order, or in each group of the columns ``within``.

    No task sorts more than its share, however large a group is.  Rows are
    range-partitioned and sorted, tagged with ``monotonically_increasing_id``
    (partition index in the upper bits, row index within the partition in the
    lower bits) and checkpointed so both uses below see the same rows.  A
    partition holds each of its groups in one run; the runs' sizes, one row per
    partition and group, give every run its offset.
    """
    groups = within or []
    order = [*groups, *order_cols]
    tagged = (df.repartitionByRange(*order)
              .sortWithinPartitions(*order)
              .withColumn("_rid", F.monotonically_increasing_id())
              .transform(cut_lineage)
              .withColumn("_part", F.shiftright("_rid", 33)))
    runs = tagged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_size"), F.min("_rid").alias("_start"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("_part", *groups, "_start", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    # Without groups there is one run per partition, which is few enough to send everywhere.
    return (tagged.join(runs if groups else F.broadcast(runs), ["_part", *groups])
            .withColumn(name, (F.col("_offset") + F.col("_rid") - F.col("_start") + 1).cast("int"))
            .drop("_part", "_offset", "_start", "_rid"))
