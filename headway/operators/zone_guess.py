"""Guess the tariff zone of a stop the register lacks from its nearest
registered neighbour.

The nearest labelled stop is found exactly without comparing all pairs.
Positions are points on a unit sphere, so the poles and the 180th meridian are
like any other place.  At each level space is cut into cubes, and a target is
compared only with labels in its own cube and the 26 around it.  Every other
label is at least one side away, so a candidate nearer than that is final.
Unresolved targets move to a level with cubes four times larger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from headway.session import cut_lineage

EARTH_RADIUS_M = 6371008.8
# Sides of the cubes in Earth radii, from about 2 km.  The last one's neighbourhood holds the
# whole globe, so a target still unresolved there is compared with every label.
SIDES = (0.0003, 0.0012, 0.005, 0.02, 0.08, 0.32, 4.0)
CUBE = ["_cx", "_cy", "_cz"]


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _with_cube(df: DataFrame, side: float) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return df.withColumns({c: F.floor(x / side) for c, x in zip(CUBE, point)})


def _nearest(pairs: DataFrame, key: list[str]) -> DataFrame:
    """The least distance ``_d`` of each target with its zone, the smaller one in a tie.

    The pairs are many: a minimum of plain numbers is kept in a hash table, one
    of structs needs its rows sorted.
    """
    return (pairs.groupBy(*key, "zone").agg(F.min("_d").alias("_d"))
            .groupBy(*key).agg(F.min(F.struct("_d", "zone")).alias("_best")))


def nearest_label(targets: DataFrame, labels: DataFrame, key: list[str]) -> DataFrame:
    """For each target ``(*key, lat, lon)``, the nearest label ``(lat, lon, zone)``:
    ``(*key, predicted_zone, distance_m)``; distance ties go to the smaller zone.
    Without any label both are null."""
    labels = labels.select("lat", "lon", "zone").dropDuplicates()
    remaining = targets.select(*key, "lat", "lon")
    found = None
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    for side in SIDES:
        near = _with_cube(labels, side).withColumnsRenamed({"lat": "_llat", "lon": "_llon"})
        probe = _with_cube(remaining, side)
        for c in CUBE:
            probe = probe.withColumn("_step", F.explode(around)).withColumn(c, F.col(c) + F.col("_step")).drop("_step")
        best = _nearest(probe.join(near, CUBE).withColumn(
            "_d", haversine_m(F.col("lat"), F.col("lon"), F.col("_llat"), F.col("_llon"))), key)
        # The straight way between two places is shorter than the one over the ground.
        straight = 2 * F.sin(F.col("_best._d") / (2 * EARTH_RADIUS_M))
        sure = F.lit(True) if side == SIDES[-1] else straight < side * (1 - 1e-9)
        done = (best.where(sure).select(*key, F.col("_best.zone").alias("predicted_zone"), F.col("_best._d").alias("distance_m"))
                .transform(cut_lineage))
        found = done if found is None else found.unionByName(done)
        remaining = remaining.join(done.select(*key), key, "left_anti").transform(cut_lineage)
        if remaining.isEmpty():
            break
    return targets.select(*key).join(found, key, "left")


def held_out_share(labels: DataFrame, key: list[str]) -> DataFrame:
    """How far guesses can be trusted: every fifth label is hidden and guessed from the others.

    One row with the number of hidden ``labels`` and the ``share`` guessed right.  Labels at
    one stop are hidden together.
    """
    hidden = F.pmod(F.xxhash64(key[-1]), F.lit(5)) == 0
    guessed = nearest_label(labels.where(hidden), labels.where(~hidden), key)
    return (labels.where(hidden).join(guessed, key)
            .agg(F.count("*").alias("labels"), F.avg(F.col("predicted_zone").eqNullSafe(F.col("zone")).cast("int")).alias("share")))
