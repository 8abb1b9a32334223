"""Properties of the frequency and zone jobs, including a comparison of the
zone segments with a plain-Python model on random feeds (made up for the test,
with junk clocks, repeated rows, unregistered and zero-padded stop ids)."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from headway.operators import costing as cs
from headway.operators import frequency as fq
from headway.operators import zones as zn
from headway.sources.tables import open_tables

STOPS = ["101", "0102", "103", "201", "202", "12D", "X9", "900"]
CLOCKS = ["07:00:00", "07:05:30", "7:15:00", "07:20:00", "23:55:00", "24:10:00", "25:00:00",
          "", "08:15", None, " 07:30:00", "26:61:00"]
REGISTER = [  # number, type, current, zone number, zone name
    (101, "BUSSTOP", 1, 1, "A"), (102, "BUSSTOP", 1, 1, "A"), (103, "BUSSTOP", 1, 2, "B"),
    (201, "BUSSTOP", 1, 2, "B"), (202, "BUSSTOP", 1, 3, "C"), (202, "BUSSTOP", 1, 3, "C"),
    (103, "BUSSTOP", 0, 1, "A"), (900, "PLATFORM", 1, 1, "A"), (201, "BUSSTOP", 1, None, "B"),
]

visit = st.tuples(st.sampled_from(["T1", "T2", "T3"]), st.integers(0, 6), st.sampled_from(STOPS),
                  st.sampled_from(CLOCKS))


def _number(stop_id):
    return int(stop_id) if stop_id.isascii() and stop_id.isdigit() else None


def model_segments(rows, register):
    """Breaks and segment minutes computed directly from the rules."""
    current = {r for r in register if r[2] == 1 and r[1] == "BUSSTOP"}
    by_number = {}
    for r in current:
        by_number.setdefault(r[0], set()).add(r)
    zone = {n: next(iter(rs)) for n, rs in by_number.items() if len(rs) == 1}
    trips = {}
    for r in set(rows):
        trips.setdefault(r[0], []).append(r)
    out = []
    for trip, visits in trips.items():
        visits.sort(key=lambda r: (r[1], r[2], (r[3] is not None, r[3] or "")))
        zs = [zone.get(_number(v[2])) for v in visits]
        nums = [z[3] if z else None for z in zs]
        breaks = []
        for i, v in enumerate(visits):
            z = nums[i]
            if z is None:
                continue
            prev = nums[i - 1] if i > 0 and nums[i - 1] is not None else z
            nxt = nums[i + 1] if i + 1 < len(visits) and nums[i + 1] is not None else z
            if i == 0 or i == len(visits) - 1 or z != prev or z != nxt:
                breaks.append((v, zs[i][4]))

        def minute(c):
            import re
            m = re.fullmatch(r"([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])", c or "")
            return int(m.group(1)) * 60 + int(m.group(2)) if m else None
        for j, (v, name) in enumerate(breaks):
            if j == len(breaks) - 1:
                m = 0
            else:
                a, b = minute(v[3]), minute(breaks[j + 1][0][3])
                m = None if a is None or b is None else b - a
            out.append((trip, v[1], name, m))
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(visit, min_size=1, max_size=25))
def test_segments_match_model(spark, rows):
    st_df = spark.createDataFrame([("f", t, a, a, s, q, None, 0, 0, None, 1) for t, q, s, a in rows],
                                  "feed_id string, trip_id string, arrival_time string, departure_time string, "
                                  "stop_id string, stop_sequence int, stop_headsign string, pickup_type int, "
                                  "drop_off_type int, shape_dist_traveled double, timepoint int")
    reg = spark.createDataFrame(
        [(n, "SP", "N", "D", ty, cur, z, z, name, "K", "M") for n, ty, cur, z, name in REGISTER],
        "StopPointNumber bigint, StopPointId string, StopPointName string, StopPointDisplayName string, "
        "StopPointTypeCode string, IsCurrent int, TariffZoneKey bigint, TariffZoneNumber int, "
        "TariffZoneDisplayName string, MunicipalityCode string, MunicipalityDisplayName string")
    got = sorted(((r.trip_id, r.stop_sequence, r.TariffZoneDisplayName, r.minutes)
                  for r in zn.zone_segments(st_df, reg).collect()), key=repr)
    model_rows = [(t, q, s, a) for t, q, s, a in rows]
    assert got == model_segments(model_rows, REGISTER)


def test_quarter_hours_add_up_to_hours(spark, small_dir):
    t = open_tables(spark, small_dir)
    quarter = fq.stop_frequency(t.stop_times, t.trips, 15).where(F.col("window_id").isNotNull())
    rolled = (quarter.groupBy("feed_id", "stop_id", ((F.col("window_id") - 1) / 4).cast("int").alias("h"))
              .agg(F.sum("n").alias("n")))
    hourly = (fq.stop_frequency(t.stop_times, t.trips, 60).where(F.col("window_id").isNotNull())
              .select("feed_id", "stop_id", (F.col("window_id") - 1).alias("h"), "n"))
    assert rolled.exceptAll(hourly).count() == 0 and hourly.exceptAll(rolled).count() == 0


def test_window_counts_add_up_to_visits(spark, small_dir):
    t = open_tables(spark, small_dir)
    counted = fq.stop_frequency(t.stop_times, t.trips, 60).agg(F.sum("n")).first()[0]
    visits = fq.service_visits(t.stop_times, t.trips, "1").count()
    assert counted == visits


def test_totals_equal_under_every_grouping(spark, small_dir):
    t = open_tables(spark, small_dir)
    seg = cs.cost_segments(zn.zone_segments(t.stop_times, t.stop_zones), t.trips, t.routes)
    complete = seg.where(F.col("hours").isNotNull())
    totals = set()
    for by in [(), ("zone",), ("route",), ("day_type",), ("zone", "route"), ("zone", "route", "day_type")]:
        d = cs.daily_cost(complete, by, day_types=("1", "2", "3"))
        totals.add(tuple(sorted((r.feed_id, round(r.h, 6))
                                for r in d.groupBy("feed_id").agg(F.sum("hours").alias("h")).collect())))
    assert len(totals) == 1


def test_feeds_with_same_ids_do_not_mix(spark, tmp_path):
    from golden_feed import write_golden_feed
    from headway.plans import zones
    one = write_golden_feed(spark, str(tmp_path / "one"))
    t = open_tables(spark, one)
    two = str(tmp_path / "two")
    for name in ("routes", "trips", "stop_times", "stops"):
        df = getattr(t, name)
        df.unionByName(df.withColumn("feed_id", F.lit("golden-2"))).write.parquet(os.path.join(two, f"{name}.parquet"))
    t.stop_zones.write.parquet(os.path.join(two, "stop_zones.parquet"))
    single = {(r.route_long_name, r.TariffZoneDisplayName): r.travel_hours
              for r in zones.route_zone_hours(spark, one).collect()}
    double = zones.route_zone_hours(spark, two).collect()
    assert len(double) == 2 * len(single)
    for r in double:
        assert r.travel_hours == single[(r.route_long_name, r.TariffZoneDisplayName)]
