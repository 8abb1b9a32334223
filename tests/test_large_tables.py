"""Visits are many: jobs neither sort them for a join nor read them more often than needed."""

import re

import pytest

from headway.operators import network as nw
from headway.operators.zone_guess import _nearest
from headway.plans import frequency, timetable, zones


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [frequency.busiest_service_visits, zones.zoned_stop_times, timetable.stop_shape_key])
def test_visits_meet_their_trips_without_a_sort(spark, small_dir, job):
    assert "ShuffledHashJoin" in plan(job(spark, small_dir))


def test_nearest_zone_is_found_without_sorting_pairs(spark):
    pairs = spark.createDataFrame([("a", 2, 5.0), ("a", 1, 5.0), ("a", 0, 6.0)], "stop string, zone int, _d double")
    found = _nearest(pairs, ["stop"])
    assert re.findall(r"(\w+Aggregate)", plan(found))[-1] == "HashAggregate"
    assert [tuple(r._best) for r in found.collect()] == [(5.0, 1)]


def test_arrival_rounds_read_numbers_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(nw, "new_scratch_dir", lambda *_: f"{tmp_path}/visits")
    visits = spark.createDataFrame([("f", "t", 1, "9000001", "07:10:00"), ("f", "t", 2, "5", "07:20:00")],
                                   "feed_id string, trip_id string, stop_sequence int, stop_id string, arrival_time string")
    trips = spark.createDataFrame([("f", "t", "1")], "feed_id string, trip_id string, service_id string")
    assert [tuple(r) for r in nw.earliest_arrivals(visits, trips).collect()] == [(5, 440, 1)]
    assert {t for _, t in spark.read.parquet(f"{tmp_path}/visits").dtypes} <= {"bigint", "int"}
