"""Data-quality audits: per-feed defect counts and per-column profiles."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions.clock import CLOCK_PATTERN, clock_raw_hour
from headway.functions.keys import stop_number
from headway.operators.rows import TRIP_KEY
from headway.operators.zones import current_bus_stops
from headway.session import cut_lineage, ship_headway


def _weighted(cond):
    """Visits (counting copies) that meet ``cond``."""
    return F.sum(F.when(cond, F.col("_copies")).otherwise(0))


def feed_quality_report(stop_times: DataFrame, trips: DataFrame, stop_zones: DataFrame) -> DataFrame:
    """Per feed: visits, exact repeats, bad and past-midnight clocks, visits of
    unknown trips, trips without a ``stop_sequence`` 1 and unzoned stops.

    The visits are shuffled once, by trip: exact copies are counted there, and
    the trip lookups reuse that partitioning; everything after works on the
    distinct rows with their copy counts.
    """
    copies = (stop_times.repartition(*TRIP_KEY).groupBy(*stop_times.columns)
              .agg(F.count(F.lit(1)).alias("_copies")))
    trip_keys = trips.select(*TRIP_KEY).dropDuplicates()
    known = copies.join(trip_keys.withColumn("_known", F.lit(True)), TRIP_KEY, "left")
    valid_clock = F.coalesce(F.col("arrival_time").rlike(CLOCK_PATTERN), F.lit(False))
    per_feed = known.groupBy("feed_id").agg(
        F.sum("_copies").alias("visits"),
        F.sum(F.col("_copies") - 1).alias("repeated"),
        _weighted(~valid_clock).alias("bad_clock"),
        _weighted(clock_raw_hour("arrival_time") >= 24).alias("past_midnight"),
        _weighted(F.col("_known").isNull()).alias("orphan_visits"))
    origins = copies.where(F.col("stop_sequence") == 1).select(*TRIP_KEY).dropDuplicates()
    no_origin = (trip_keys.join(origins, TRIP_KEY, "left_anti")
                 .groupBy("feed_id").agg(F.count(F.lit(1)).alias("trips_without_origin")))
    registered = current_bus_stops(stop_zones).select("StopPointNumber").dropDuplicates()
    stops = copies.select("feed_id", "stop_id").dropDuplicates().withColumn("_n", stop_number("stop_id"))
    unzoned = (stops.join(registered, stops["_n"] == registered["StopPointNumber"], "left_anti")
               .groupBy("feed_id").agg(F.count(F.lit(1)).alias("unzoned_stops")))
    out = per_feed.join(no_origin, "feed_id", "left").join(unzoned, "feed_id", "left")
    counts = ["visits", "repeated", "bad_clock", "past_midnight", "orphan_visits",
              "trips_without_origin", "unzoned_stops"]
    return out.select("feed_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)
QUARTILES = (0.25, 0.5, 0.75)


def order_statistics(df: DataFrame, ranks: dict[str, Sequence[int]]) -> dict[tuple[str, int], float]:
    """Exact values at 0-based ranks of several numeric columns' sorted
    non-null values, in one distributed pass.

    The columns are stacked as ``(column, value)``, collapsed to counts,
    range-partitioned by ``(column, value)`` and sorted.  Per-partition totals
    (one row per partition and column) give each partition's rank offset, and
    each partition then scans only its own rows for the ranks it holds.
    Nothing but the requested values reaches the driver.
    """
    if not ranks:
        return {}
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v")) for c in ranks])).alias("s"))
    values = (stacked.select("s.k", "s.v").where(F.col("v").isNotNull())
              .groupBy("k", "v").agg(F.count(F.lit(1)).alias("c")))
    staged = values.repartitionByRange("k", "v").sortWithinPartitions("k", "v").transform(cut_lineage)
    sizes = (staged.groupBy(F.spark_partition_id().alias("p"), "k").agg(F.sum("c").alias("size"))
             .orderBy("k", "p").collect())
    offsets, running = {}, {}
    for row in sizes:
        offsets[(row["p"], row["k"])] = running.get(row["k"], 0)
        running[row["k"]] = running.get(row["k"], 0) + row["size"]
    wanted = {k: sorted(set(r)) for k, r in ranks.items()}

    def pick(batches):
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        out = []
        for k, group in pdf.groupby("k", sort=False):
            start = offsets.get((part, k))
            if start is None:
                continue
            counts = group["c"].to_numpy()
            ends = start + counts.cumsum()
            begins = ends - counts
            vals = group["v"].to_numpy()
            for r in wanted.get(k, []):
                hit = (begins <= r) & (ends > r)
                if hit.any():
                    out.append((k, r, float(vals[hit.argmax()])))
        if out:
            yield pd.DataFrame(out, columns=["k", "rank", "value"])

    ship_headway(df.sparkSession)
    found = staged.mapInPandas(pick, "k string, rank long, value double").collect()
    return {(row["k"], row["rank"]): row["value"] for row in found}


def _quantile_positions(n: int, probs: Sequence[float]) -> list[tuple[int, int, float]]:
    out = []
    for p in probs:
        pos = (n - 1) * p
        lo = int(pos // 1)
        out.append((lo, min(lo + 1, n - 1), pos - lo))
    return out


def quantiles(df: DataFrame, column: str, n: int, probs: Sequence[float] = QUARTILES) -> list:
    """Exact quantiles by linear interpolation between order statistics at
    position ``(n - 1) * p`` (the common default of statistics packages)."""
    if n == 0:
        return [None for _ in probs]
    positions = _quantile_positions(n, probs)
    stats = order_statistics(df, {column: [r for lo, hi, _ in positions for r in (lo, hi)]})
    return [stats[(column, lo)] + (stats[(column, hi)] - stats[(column, lo)]) * f for lo, hi, f in positions]


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: Spark type name, rows, nulls and, for numeric
    columns, min, quartiles, mean and max of the non-null values.

    One aggregation gives counts, min, max and mean of every column; the
    quartiles of all numeric columns come from one distributed pass of exact
    order statistics.
    """
    spark = df.sparkSession
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        aggs.append(F.count(F.col(f.name)).alias(f"{f.name}__n"))
    for c in numeric:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}__min"),
                 F.max(F.col(c).cast("double")).alias(f"{c}__max"),
                 F.avg(F.col(c).cast("double")).alias(f"{c}__mean")]
    summary = df.agg(*aggs).collect()[0]
    positions = {c: _quantile_positions(summary[f"{c}__n"], QUARTILES) for c in numeric if summary[f"{c}__n"]}
    stats = order_statistics(df, {c: [r for lo, hi, _ in pos for r in (lo, hi)] for c, pos in positions.items()})
    rows = []
    for f in df.schema.fields:
        n_rows, present = summary["_rows"], summary[f"{f.name}__n"]
        row = [f.name, f.dataType.typeName(), n_rows, n_rows - present]
        if f.name in positions:
            q = [stats[(f.name, lo)] + (stats[(f.name, hi)] - stats[(f.name, lo)]) * frac
                 for lo, hi, frac in positions[f.name]]
            row += [summary[f"{f.name}__min"], q[0], q[1], summary[f"{f.name}__mean"], q[2],
                    summary[f"{f.name}__max"]]
        else:
            row += [None] * 6
        rows.append(tuple(row))
    schema = ("column string, type string, n bigint, nulls bigint, min double, q1 double, "
              "median double, mean double, q3 double, max double")
    return spark.createDataFrame(rows, schema)
