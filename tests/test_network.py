"""Graph jobs and models against brute-force versions on small made-up feeds."""

import heapq
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from headway.operators import clock_model as cm
from headway.operators import network as nw
from headway.operators.zone_guess import haversine_m, nearest_label


def _stop_times(spark, rows):
    return spark.createDataFrame(
        [(f, t, a, a, s, q, None, 0, 0, None, 1) for f, t, s, q, a in rows],
        "feed_id string, trip_id string, arrival_time string, departure_time string, stop_id string, "
        "stop_sequence int, stop_headsign string, pickup_type int, drop_off_type int, "
        "shape_dist_traveled double, timepoint int")


def test_components_match_union_find(spark, small_dir):
    from headway.sources.tables import open_tables
    st = open_tables(spark, small_dir).stop_times
    got = {r.stop: (r.component, r.size) for r in nw.stop_components(st).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    rows = st.dropDuplicates().collect()
    def key(s):
        return str(int(s)) if s.isdigit() else s
    trips = defaultdict(list)
    for r in rows:
        trips[(r.feed_id, r.trip_id)].append((r.stop_sequence, r.stop_id, r.arrival_time or "", key(r.stop_id)))
    for visits in trips.values():
        visits.sort()
        for v in visits:
            find(v[3])
        for a, b in zip(visits, visits[1:]):
            ra, rb = find(a[3]), find(b[3])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for s in parent:
        groups[find(s)].append(s)
    want = {s: (min(g), len(g)) for g in groups.values() for s in g}
    assert got == want


def test_earliest_arrival_matches_brute_force(spark):
    # A made-up feed: two lines meeting at stop 5 and a late trip.
    rows = [
        ("f", "A1", "1", 1, "07:05:00"), ("f", "A1", "2", 2, "07:10:00"), ("f", "A1", "5", 3, "07:20:00"),
        ("f", "B1", "5", 1, "07:25:00"), ("f", "B1", "6", 2, "07:40:00"), ("f", "B1", "7", 3, "07:50:00"),
        ("f", "B2", "5", 1, "07:15:00"), ("f", "B2", "6", 2, "07:30:00"),
        ("f", "C1", "1", 1, "06:00:00"), ("f", "C1", "7", 2, "06:30:00"),
        ("f", "D1", "2", 1, "07:12:00"), ("f", "D1", "8", 2, None), ("f", "D1", "6", 3, "07:35:00"),
    ]
    st = _stop_times(spark, rows)
    trips = spark.createDataFrame([("f", "r", "1", t) for t in ("A1", "B1", "B2", "C1", "D1")],
                                  "feed_id string, route_id string, service_id string, trip_id string")
    got = {r.stop_number: (r.arrival, r.rides) for r in nw.earliest_arrivals(st, trips, 1, 420).collect()}
    # Brute force: label-correcting search over (stop, time, rides).
    by_trip = defaultdict(list)
    for _, t, s, q, a in rows:
        if a:
            by_trip[t].append((q, int(s), int(a[:2]) * 60 + int(a[3:5])))
    best = {1: (420, 0)}
    heap = [(0, 420, 1)]
    while heap:
        rides, time, stop = heapq.heappop(heap)
        for visits in by_trip.values():
            visits = sorted(visits)
            for i, (q, s, m) in enumerate(visits):
                if s == stop and m >= time:
                    for q2, s2, m2 in visits[i + 1:]:
                        if q2 > q and (s2 not in best or (m2, rides + 1) < best[s2]):
                            best[s2] = (m2, rides + 1)
                            heapq.heappush(heap, (rides + 1, m2, s2))
    want = {s: v for s, v in best.items() if v[1] > 0}
    assert got == want


def test_nearest_label_is_exact_and_accurate(spark):
    import random
    rnd = random.Random(3)
    # Random stop positions and zones, made up for the test.
    labels = [(55 + rnd.random() * 0.5, 12 + rnd.random() * 0.8, 1 + int(rnd.random() * 4)) for _ in range(300)]
    targets = [(i, 55 + rnd.random() * 0.5, 12 + rnd.random() * 0.8) for i in range(60)]
    targets.append((999, -33.9, 151.2))  # far from every label
    lab = spark.createDataFrame(labels, "lat double, lon double, zone int")
    tgt = spark.createDataFrame(targets, "id int, lat double, lon double")
    got = {r.id: (r.predicted_zone, r.distance_m) for r in nearest_label(tgt, lab, ["id"]).collect()}
    pairs = spark.createDataFrame([(i, la, lo, l1, l2, z) for i, la, lo in targets for l1, l2, z in labels],
                                  "id int, lat double, lon double, llat double, llon double, zone int")
    import pyspark.sql.functions as F
    d = pairs.select("id", "zone", haversine_m(F.col("lat"), F.col("lon"), F.col("llat"), F.col("llon")).alias("d"))
    want = {}
    for r in d.collect():
        if r.id not in want or (r.d, r.zone) < want[r.id]:
            want[r.id] = (r.d, r.zone)
    assert set(got) == set(want)
    for k, (dist, zone) in want.items():
        assert got[k][0] == zone and got[k][1] == pytest.approx(dist)


def test_zone_guess_near_the_date_line_poles_and_without_labels(spark):
    rng = random.Random(2)
    places = [(rng.uniform(-20, 20), rng.choice([179.99, -179.99]) + rng.uniform(-0.01, 0.01)) for _ in range(60)]
    places += [(89.9 + rng.uniform(0, 0.09), rng.uniform(-180, 180)) for _ in range(40)] + [(0.5, 0.5), (-60.0, 100.0)]
    labels = [(*p, k) for k, p in enumerate(places[::2])]
    targets = [(str(k), *p) for k, p in enumerate(places[1::2])]
    wanted = spark.createDataFrame(targets, "stop_id string, lat double, lon double")
    known = spark.createDataFrame(labels, "lat double, lon double, zone int")

    def metres(p, q):
        x, y = ([math.cos(math.radians(a)) * math.cos(math.radians(b)), math.cos(math.radians(a)) * math.sin(math.radians(b)),
                 math.sin(math.radians(a))] for a, b in (p, q))
        return 2 * 6371008.8 * math.asin(min(1, math.dist(x, y) / 2))

    got = {r.stop_id: (r.predicted_zone, r.distance_m) for r in nearest_label(wanted, known, ["stop_id"]).collect()}
    for stop, *at in targets:
        distance, zone = min((metres(at, (a, b)), z) for a, b, z in labels)
        assert got[stop] == (zone, pytest.approx(distance, abs=0.01))
    assert {tuple(r)[1:] for r in nearest_label(wanted, known.limit(0), ["stop_id"]).collect()} == {(None, None)}


def test_clock_model_recovers_hidden_clocks(spark, small_dir):
    """Blank a share of known clocks and compare the estimates with them."""
    from pyspark.sql import functions as F
    from headway.functions.clock import service_minute
    from headway.sources.tables import open_tables
    st = open_tables(spark, small_dir).stop_times.where(F.col("arrival_time").rlike(r"^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]$"))
    hide = (F.pmod(F.xxhash64("trip_id", "stop_sequence"), F.lit(4)) == 0) & (F.col("stop_sequence") > 1)
    blanked = st.withColumn("arrival_time", F.when(hide, F.lit(None)).otherwise(F.col("arrival_time")))
    model = cm.learn_running_times(st)
    filled = cm.fill_missing_clocks(blanked, model).where("source = 'interpolated'")
    truth = st.select("feed_id", "trip_id", "stop_sequence", "stop_id",
                      service_minute("arrival_time").alias("true_minute")).dropDuplicates()
    cmp_rows = filled.join(truth, ["feed_id", "trip_id", "stop_sequence", "stop_id"]).select(
        F.abs(F.col("estimated_minute") - F.col("true_minute")).alias("err")).collect()
    assert cmp_rows
    errors = sorted(r.err for r in cmp_rows)
    assert errors[len(errors) // 2] <= 1


def test_only_trips_with_missing_clocks_are_placed(spark, small_dir, monkeypatch):
    """Visits of trips with all their clocks are given as they are, without meeting the learned times."""
    from pyspark.sql import functions as F
    placed = spark.sparkContext.accumulator(0)

    def seen(stop):
        placed.add(1)
        return stop

    monkeypatch.setattr(cm, "stop_key", F.udf(seen))
    columns = spark.read.parquet(f"{small_dir}/stop_times.parquet").schema
    clocks = {"full": ["7:00:59", "07:10:00", "26:05:00"], "gap": ["07:00:00", None, "07:10:00"]}
    rows = [{"feed_id": "f", "trip_id": f"{kind}{i}", "stop_id": str(n), "stop_sequence": n, "arrival_time": clock}
            for kind, copies in (("full", 50), ("gap", 1)) for i in range(copies) for n, clock in enumerate(clocks[kind])]
    visits = spark.createDataFrame([tuple(r.get(c) for c in columns.names) for r in rows + rows[:3]], columns)
    model = spark.createDataFrame([("0", "1", 2.0, 1), ("1", "2", 6.0, 1)], "from_stop string, to_stop string, minutes double, samples long")
    got = {(r.trip_id, r.stop_sequence): (r.estimated_minute, r.estimated_time, r.source)
           for r in cm.fill_missing_clocks(visits, model).collect()}
    assert len(got) == 153
    assert [got["full0", n] for n in range(3)] == [(420, "07:00:00", "given"), (430, "07:10:00", "given"), (1565, "26:05:00", "given")]
    assert got["gap0", 1] == (423, "07:03:00", "interpolated")
    assert placed.value <= 12


def test_repeated_visits_are_dropped_while_sorting(spark):
    """Learning running times sorts the visits anyway; a hash table of them all would not fit a task."""
    from headway.operators.rows import distinct_in_order
    columns = "feed_id string, trip_id string, stop_sequence int, stop_id string, arrival_time string, shape_dist_traveled double"
    rows = [("f", "t", 1, "1", "07:00:00", 0.0), ("f", "t", 1, "1", "07:00:00", -0.0), ("f", "t", 1, "1", "07:00:00", 5.0),
            ("f", "t", 2, "2", None, None), ("f", "t", 2, "2", None, None), ("f", None, 2, "2", None, None),
            ("f", "t", 3, "3", "07:09:00", float("nan")), ("f", "t", 3, "3", "07:09:00", float("nan"))]
    visits = spark.createDataFrame(rows + rows[:1], columns)
    assert distinct_in_order(visits).count() == visits.dropDuplicates().count() == 5
    assert distinct_in_order(visits, *visits.columns[:5]).count() == 4
    model = cm.learn_running_times(visits)
    assert [tuple(r) for r in model.collect()] == [("1", "1", 0.0, 1)]
    plan = model._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and " HashAggregate" not in plan and "-HashAggregate" not in plan


def test_earliest_arrival_on_tables_matches_brute_force(spark, small_dir):
    import re
    from headway.sources.tables import open_tables
    t = open_tables(spark, small_dir)
    got = {r.stop_number: (r.arrival, r.rides) for r in nw.earliest_arrivals(t.stop_times, t.trips).collect()}
    weekday = {(r.feed_id, r.trip_id) for r in t.trips.where("service_id = '1'").collect()}
    by_trip = defaultdict(set)
    for r in t.stop_times.collect():
        if (r.feed_id, r.trip_id) not in weekday or not (r.stop_id.isascii() and r.stop_id.isdigit()):
            continue
        m = re.fullmatch(r"([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])", r.arrival_time or "")
        if m:
            by_trip[(r.feed_id, r.trip_id)].add((r.stop_sequence, int(r.stop_id), int(m[1]) * 60 + int(m[2])))
    trips = [sorted(v) for v in by_trip.values()]
    best = {9000001: (420, 0)}
    heap = [(420, 0, 9000001)]
    while heap:
        time, rides, stop = heapq.heappop(heap)
        if best.get(stop) != (time, rides):
            continue
        for visits in trips:
            board = min((q for q, s, m in visits if s == stop and m >= time), default=None)
            if board is None:
                continue
            for q, s, m in visits:
                if q > board and (s not in best or (m, rides + 1) < best[s]):
                    best[s] = (m, rides + 1)
                    heapq.heappush(heap, (m, rides + 1, s))
    want = {s: v for s, v in best.items() if v[1] > 0}
    assert got == want


def test_components_find_links_once(spark):
    """Finding the links takes a pass over all visits, which rounds must not repeat."""
    found = spark.sparkContext.accumulator(0)

    def seen(stop):
        found.add(1)
        return stop

    chain = [(f"{i:02}", f"{i + 1:02}") for i in range(20)]
    links = spark.createDataFrame(chain + [(b, a) for a, b in chain], "src string, dst string")
    links = links.withColumn("dst", F.udf(seen)("dst"))
    nodes = spark.createDataFrame([(f"{i:02}",) for i in range(21)], "node string")
    assert {r.label for r in nw.connected_components(nodes, links).collect()} == {"00"}
    assert found.value <= 2 * 40
