"""Running days, fleet size, distances, waiting times and costs over complete trips, on rows made up for the tests."""

import datetime
import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from headway.operators import costing, distance, vehicles, waiting, zones
from headway.plans import costing as costing_jobs
from headway.plans import service
from headway.plans import zones as zone_jobs
from headway.sources import geojson
from headway.sources.tables import open_tables

VISIT = "feed_id string, trip_id string, stop_sequence int, stop_id string, arrival_time string"
SEGMENT = "feed_id string, trip_id string, TariffZoneDisplayName string, minutes long"


def _clock(minute):
    return f"{minute // 60:02d}:{minute % 60:02d}:30"


def test_peak_vehicles_minute_by_minute(spark):
    trips = {("s", f"t{i}"): (400 + 7 * i % 60, 430 + 11 * i % 90) for i in range(40)}
    trips |= {("s", "backwards"): (500, 450), ("s", "still"): (440, 440), ("night", "late"): (1430, 1500),
              ("idle", "same"): (300, 300)}
    rows = [("f", t, k, "x", _clock(m)) for (_, t), ends in trips.items() for k, m in enumerate(ends)]
    rows += rows[:3] + [("f", "t1", 0, "w", None), ("f", "unknown", 1, "x", "07:00:00"), ("f", "unknown", 2, "x", "09:00:00")]
    known = spark.createDataFrame([("f", t, s) for s, t in trips] + [("f", "unseen", "s"), ("f", "t1", "s")],
                                  "feed_id string, trip_id string, service_id string")
    got = {r.service_id: (r.peak_vehicles, r.peak_minute, r.trips_left_out)
           for r in vehicles.peak_vehicles(spark.createDataFrame(rows, VISIT), known).collect()}
    # The extra visit of t1 comes first by stop id and has no clock, so t1 is left out.
    under_way = defaultdict(Counter)
    for (s, t), (a, b) in trips.items():
        if t != "t1":
            under_way[s].update(range(a, b))
    want = {}
    for s in ("s", "night", "idle"):
        top = max(under_way[s].values(), default=0)
        want[s] = (top, min((m for m, n in under_way[s].items() if n == top), default=None), 2 if s == "s" else 0)
    assert got == want


def test_waiting_times_equal_a_plain_loop(spark):
    minutes = {"1": [420, 435, 435, 480, 1450], "2": [600], "3": [600, 600, 600]}
    rows = [("f", f"{line}-{k}", 1, "x", _clock(m)) for line, ms in minutes.items() for k, m in enumerate(ms)]
    trips = [("f", r[1], "s", r[1][0], None if r[1][0] == "2" else 0) for r in rows]
    rows += [rows[0], ("f", "1-0", 2, "x", "8:15"), ("f", "unknown", 1, "x", "07:01:00")]
    got = {r.route_id: (r.n, r.longest_gap, r.mean_wait) for r in waiting.stop_waiting_times(
        spark.createDataFrame(rows, VISIT),
        spark.createDataFrame(trips, "feed_id string, trip_id string, service_id string, route_id string, direction_id int"),
    ).collect()}
    for line, ms in minutes.items():
        gaps = [b - a for a, b in zip(ms, ms[1:])]
        wait = sum(g * g for g in gaps) / (2 * sum(gaps)) if sum(gaps) else None
        assert got[line] == (len(ms), max(gaps, default=None), wait)


def test_distance_equals_a_plain_loop(spark):
    positions = {"a": (55.0, 12.0), "b": (55.1, 12.0), "c": (55.1, 12.2), "d": (0.0, 12.0), "e": (None, None)}
    zone_of = {"a": 1, "b": 1, "c": 2, "d": 2, "e": None}
    routes = {"start missing": "dacb", "middle missing": "adec", "unzoned end": "ace", "nowhere": "dd", "there and back": "abcba"}
    visits = [("f", t, k, s, None, zone_of[s], zone_of[s] and f"Z{zone_of[s]}")
              for t, stops in routes.items() for k, s in enumerate(stops)]
    zoned = spark.createDataFrame(visits, VISIT + ", TariffZoneNumber int, TariffZoneDisplayName string")
    stops = spark.createDataFrame([("f", s, *p) for s, p in positions.items()],
                                  "feed_id string, stop_id string, stop_lat double, stop_lon double")
    got = defaultdict(list)
    for r in distance.driven_km(zoned, stops).collect():
        got[r.trip_id, r.TariffZoneDisplayName].append(r.km)

    def km(p, q):
        x, y = ([math.cos(math.radians(lat)) * math.cos(math.radians(lon)),
                 math.cos(math.radians(lat)) * math.sin(math.radians(lon)), math.sin(math.radians(lat))] for lat, lon in (p, q))
        return 2 * 6371 * math.asin(math.dist(x, y) / 2)

    want = defaultdict(list)
    for trip, path in routes.items():
        usable = [positions[s] if all(positions[s]) else None for s in path]
        filled = [next((p for p in usable[k::-1] if p), None) or next((p for p in usable[k:] if p), None) for k in range(len(path))]
        zs = [zone_of[s] for s in path]
        breaks = [k for k, z in enumerate(zs) if z and (k in (0, len(zs) - 1) or z != (zs[k - 1] or z) or z != (zs[k + 1] or z))]
        for k, b in enumerate(breaks):
            end = breaks[k + 1] if k + 1 < len(breaks) else b
            want[trip, f"Z{zs[b]}"].append(
                sum(km(filled[i], filled[i + 1]) for i in range(b, end)) if filled[b] else None)
    assert set(got) == set(want)
    for key, parts in want.items():
        if None in parts:
            assert set(got[key]) == {None}
        else:
            assert sum(got[key]) == pytest.approx(sum(parts), abs=1e-9), key


def test_hours_of_day_keep_the_total(spark, odd_dir):
    t = open_tables(spark, odd_dir)
    total = zones.zone_segments(t.stop_times, t.stop_zones).agg(F.sum("minutes")).first()[0]
    by_hour = zone_jobs.zone_hours_by_hour(spark, odd_dir)
    assert by_hour.agg(F.sum("travel_hours")).first()[0] == pytest.approx(total / 60)


def test_minutes_fall_into_their_clock_hours(spark):
    segments = spark.createDataFrame(
        [("f", "a", "A", "07:50:59", 30), ("f", "a", "A", "08:20:00", -25), ("f", "a", "A", "24:30:00", 90),
         ("f", "a", "B", "10:00:00", 0), ("f", "a", "B", None, None)],
        "feed_id string, trip_id string, TariffZoneDisplayName string, arrival_time string, minutes long")
    trips = spark.createDataFrame([("f", "a", "SA")], "feed_id string, trip_id string, service_id string")
    got = {(r.TariffZoneDisplayName, r.day_type, r.hour): r.travel_hours and round(r.travel_hours * 60)
           for r in zones.minutes_by_hour(segments, trips).collect()}
    assert got == {("A", "2", 7): 10 - 5, ("A", "2", 8): 20 - 20, ("A", "2", 0): 30, ("A", "2", 1): 60, ("B", "2", None): None}


def test_each_grouping_equals_its_own_grouping(spark, odd_dir):
    segments = costing_jobs.cost_segments_of(open_tables(spark, odd_dir)).withColumn(
        "day_type", F.expr("decode(day_type, 'WK', '1', 'SA', '2', 'SU', '3', day_type)")).where("day_type IN ('1', '2', '3')")
    bad = segments.where("cents IS NULL").select("feed_id", "trip").distinct()
    complete = segments.join(bad, ["feed_id", "trip"], "left_anti")
    got = costing.complete_trip_cost(segments).cache()
    assert got.where("trips > 0").count() > 0 and got.where("trips_left_out > 0").count() > 0
    for n in (1, 2, 3):
        for keys in combinations(costing.GROUP_KEYS, n):
            rows = got.where(F.col("grouping") == ",".join(keys)).collect()
            mine = {tuple(r[k] for k in ("feed_id", *keys)): (r.trips, round(r.daily_hours * 100)) for r in rows}
            assert len(mine) == len(rows) == segments.select("feed_id", *keys).distinct().count()
            plain = complete.groupBy("feed_id", *keys).agg(F.count_distinct("trip").alias("n"), F.sum("cents").alias("c"))
            assert {k: v for k, v in mine.items() if v != (0, 0)} == {
                tuple(r[k] for k in ("feed_id", *keys)): (r.n, r.c) for r in plain.collect()}


def test_map_features_read_back(spark, odd_dir, tmp_path):
    import json
    path = str(tmp_path / "lines")
    got = service.line_frequency_map(spark, odd_dir, path)
    features = [json.loads(r.value) for r in spark.read.text(path).collect()]
    assert {f["type"] for f in features} == {"Feature"}
    written = {(f["properties"]["feed_id"], f["properties"]["route_id"]): f["geometry"] and f["geometry"]["coordinates"]
               for f in features}
    assert written == {(r.feed_id, r.route_id): r.path for r in got.collect()}
    assert any(written.values())


def test_features_without_a_line(spark, tmp_path):
    rows = spark.createDataFrame([("none", None), ("point", [[8.5, 55.0]]), ("line", [[8.5, 55.0], [8.25, 0.1]])],
                                 "name string, path array<array<double>>")
    path = geojson.write_features(rows, str(tmp_path / "layer"))
    assert sorted(geojson.read_features(spark, path, rows.schema).collect()) == sorted(rows.collect())
