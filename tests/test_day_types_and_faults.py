"""Trips per day type, feed files with faults, and replaced feeds without visits."""

import datetime
import io

import pytest

from headway.plans import frequency
from headway.sources.publish import merge_archives, read_published
from headway.functions.clock import clock_hour
from headway.functions.keys import stop_number
from headway.testing import compare, duckdb_connection


def test_trips_per_hour_by_day_type(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        same, said = compare(frequency.trips_per_hour_by_day_type(spark, folder), duckdb_connection(folder),
                             frequency.TRIPS_PER_HOUR_BY_DAY_TYPE_SQL)
        assert same, said


def test_trailing_line_break_is_no_clock_and_no_number(spark):
    df = spark.createDataFrame([("07:05:00\n", "101\n"), ("07:05:00", "101")], "clock string, stop string")
    assert [tuple(r) for r in df.select(clock_hour("clock"), stop_number("stop")).collect()] == [(None, None), (7, 101)]


def test_newer_feed_without_visits_replaces_the_old_one(spark, tmp_path):
    archive = "agency_code string, feed_id string, feed_version string, received_at timestamp"
    visits = spark.createDataFrame(
        [("a-1", "t", "07:00:00", "07:00:00", "1", 1), ("b-1", "t", "07:00:00", "07:00:00", "1", 1)],
        "feed_id string, trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int")
    day = datetime.datetime(2026, 4, 1)
    merge_archives(spark, str(tmp_path), spark.createDataFrame([("a", "a-1", "1", day), ("b", "b-1", "1", day)], archive), visits)
    assert read_published(spark, str(tmp_path)).count() == 2
    merge_archives(spark, str(tmp_path), spark.createDataFrame([("a", "a-2", "2", day)], archive), visits)
    assert [r.feed_id for r in read_published(spark, str(tmp_path)).collect()] == ["b-1"]


def test_merge_stopped_before_its_manifest(spark, tmp_path, monkeypatch):
    """Readers keep the old feed until the merge is repeated (made-up feeds)."""
    day = datetime.datetime(2026, 1, 1)
    archive = "agency_code string, feed_id string, feed_version string, received_at timestamp"
    visits = spark.createDataFrame([("a-1", "t", "08:00:00", "08:00:00", "x", 1), ("a-2", "t", "09:00:00", "09:00:00", "x", 1)],
                                   "feed_id string, trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int")
    old, new = (spark.createDataFrame([("a", f"a-{n}", str(n), day)], archive) for n in (1, 2))

    def stop():
        raise KeyboardInterrupt

    merge_archives(spark, str(tmp_path), old, visits)
    with monkeypatch.context() as m:
        m.setattr("headway.sources.publish.time.time_ns", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_archives(spark, str(tmp_path), new, visits)
    assert [r.feed_id for r in read_published(spark, str(tmp_path)).collect()] == ["a-1"]
    merge_archives(spark, str(tmp_path), new, visits)
    assert [r.feed_id for r in read_published(spark, str(tmp_path)).collect()] == ["a-2"]
