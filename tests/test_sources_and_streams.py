"""CSV round trips, the publish merge, register workbooks and streaming jobs."""

import os

import pytest
from pyspark.sql import functions as F

from headway.plans import exports, frequency, zones
from headway.sources.tables import open_tables
from headway.streaming import jobs


def test_trips_csv_round_trip(spark, small_dir):
    back = exports.csv_export(spark, small_dir)
    orig = open_tables(spark, small_dir).trips.select(*back.columns)
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_cost_report_numbering(spark, small_dir, tmp_path):
    path = exports.export_daily_cost(spark, small_dir, str(tmp_path), stamp="2026-01-31")
    assert path.endswith("Daily_Costing-2026-01-31.csv")
    from headway.sources.sinks import read_csv
    rows = read_csv(spark, path, "row int, feed_id string, zone string, hours double, cost double").collect()
    rows.sort(key=lambda r: r.row)
    assert [r.row for r in rows] == list(range(1, len(rows) + 1))
    assert [(r.feed_id, r.zone) for r in rows] == sorted((r.feed_id, r.zone) for r in rows)


def _split_visits(spark, small_dir, folder, parts=4):
    """Write the visits as several files, the last holding the rows that come
    late, so a stream sees them over several batches."""
    st = open_tables(spark, small_dir).stop_times
    bucket = F.pmod(F.xxhash64("trip_id", "stop_sequence", "stop_id"), F.lit(parts))
    for i in range(parts):
        st.where(bucket == i).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    return st.schema


def test_stop_frequency_stream_with_restart(spark, small_dir, tmp_path):
    t = open_tables(spark, small_dir)
    src = str(tmp_path / "arriving")
    schema = _split_visits(spark, small_dir, src)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    first = jobs.table_stream(spark, f"{src}/part[01]", schema)
    q = jobs.start_stop_frequency(first, t.trips, out, ck)
    q.processAllAvailable()
    q.stop()
    rest = jobs.table_stream(spark, f"{src}/part*", schema)
    q = jobs.start_stop_frequency(rest, t.trips, out, ck)
    q.processAllAvailable()
    q.stop()
    got = spark.read.parquet(out)
    want = frequency.stop_frequency(spark, small_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_small_files_share_a_batch(spark, small_dir, tmp_path):
    t = open_tables(spark, small_dir)
    src, ck = str(tmp_path / "arriving"), tmp_path / "ck"
    schema = _split_visits(spark, small_dir, src)
    visits = jobs.table_stream(spark, f"{src}/part*", schema, batch_size=256 << 20)
    q = jobs.start_stop_frequency(visits, t.trips, str(tmp_path / "out"), str(ck))
    q.processAllAvailable()
    q.stop()
    assert [f.name for f in (ck / "commits").iterdir() if f.name.isdigit()] == ["0"]


def test_visit_repeated_in_a_later_batch_counts_once(spark, tmp_path):
    """The same made-up visits arrive twice, the second time with a new one whose clock is missing."""
    trips = spark.createDataFrame([("f", "t", "1")], "feed_id string, trip_id string, service_id string")
    columns = "feed_id string, trip_id string, stop_sequence int, stop_id string, arrival_time string"
    first = [("f", "t", 1, "a", "08:01:00"), ("f", "t", 2, "b", None)]
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    for i, rows in enumerate([first, [*first, ("f", "t", 3, "b", None)]]):
        arriving = spark.createDataFrame(rows, columns)
        arriving.coalesce(1).write.parquet(f"{src}/part{i}")
        q = jobs.start_stop_frequency(jobs.table_stream(spark, f"{src}/part*", arriving.schema), trips, out, str(tmp_path / "ck"))
        q.processAllAvailable()
        q.stop()
    assert {tuple(r) for r in spark.read.parquet(out).collect()} == {("f", "a", 9, 1), ("f", "b", None, 2)}


def test_zone_hours_stream_matches_batch(spark, small_dir, tmp_path):
    t = open_tables(spark, small_dir)
    src = str(tmp_path / "arriving")
    schema = _split_visits(spark, small_dir, src)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    # The stream stops after two batches and goes on from its checkpoint.
    for arrived in ("part[01]", "part*"):
        q = jobs.start_zone_hours(jobs.table_stream(spark, f"{src}/{arrived}", schema), t.trips, t.routes, t.stop_zones, out, ck)
        q.processAllAvailable()
        q.stop()
    got = {(r.feed_id, r.route_long_name, r.TariffZoneDisplayName): r.travel_hours
           for r in jobs.zone_hours_table(spark, out).collect()}
    want = {(r.feed_id, r.route_long_name, r.TariffZoneDisplayName): r.travel_hours
            for r in zones.route_zone_hours(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert (got[k] is None and v is None) or got[k] == pytest.approx(v)


def test_late_visit_takes_back_what_a_trip_charged(spark, tmp_path):
    """A lone zoned visit starts and ends its trip until visits around it arrive (made-up trip)."""
    columns = "feed_id string, trip_id string, stop_sequence int, stop_id string, arrival_time string"
    register = spark.createDataFrame(
        [(101, "p", "n", "n", "BUSSTOP", 1, 1, 1, "A", "K", "K")],
        "StopPointNumber long, StopPointId string, StopPointName string, StopPointDisplayName string, StopPointTypeCode string, "
        "IsCurrent int, TariffZoneKey long, TariffZoneNumber int, TariffZoneDisplayName string, MunicipalityCode string, "
        "MunicipalityDisplayName string")
    trips = spark.createDataFrame([("f", "t", "1", "r")], "feed_id string, trip_id string, service_id string, route_id string")
    routes = spark.createDataFrame([("f", "r", "1", "Long")],
                                   "feed_id string, route_id string, route_short_name string, route_long_name string")
    src, out, found = str(tmp_path / "in"), str(tmp_path / "out"), []
    for i, arriving in enumerate([[(2, "101")], [(1, "X"), (3, "Y")]]):
        rows = spark.createDataFrame([("f", "t", n, stop, f"08:0{n}:00") for n, stop in arriving], columns)
        rows.coalesce(1).write.parquet(f"{src}/part{i}")
        q = jobs.start_zone_hours(jobs.table_stream(spark, f"{src}/part*", rows.schema), trips, routes, register, out, str(tmp_path / "ck"))
        q.processAllAvailable()
        q.stop()
        found.append([tuple(r) for r in jobs.zone_hours_table(spark, out).collect()])
    assert found == [[("f", "Long", "A", 0.0)], []]


def test_trips_per_hour_csv_keeps_nulls(spark, odd_dir, tmp_path):
    from headway.sources.sinks import read_csv
    path = exports.export_trips_per_hour(spark, odd_dir, str(tmp_path / "tph.csv"))
    back = read_csv(spark, path, "feed_id string, route_id string, route_short_name string, arrival_hour int, "
                                 "time_window string, n long")
    want = frequency.trips_per_hour(spark, odd_dir)
    from headway.testing import canonical_rows
    assert canonical_rows(back.collect()) == canonical_rows(want.collect())
    text = "".join(open(p, encoding="utf-8").read() for p in (tmp_path / "tph.csv").glob("part-*"))
    assert text.startswith("feed_id,route_id,route_short_name,arrival_hour,time_window,n")


def test_zone_costing_job_writes_both_totals(spark, small_dir, tmp_path):
    from headway.testing import canonical_rows
    paths = exports.run_zone_costing(spark, small_dir, str(tmp_path / "costing"))
    assert canonical_rows(spark.read.parquet(paths["route_zone_hours"]).collect()) == \
        canonical_rows(zones.route_zone_hours(spark, small_dir).collect())
    assert canonical_rows(spark.read.parquet(paths["trip_zone_hours"]).collect()) == \
        canonical_rows(zones.trip_zone_hours(spark, small_dir).collect())
    assert spark.read.csv(paths["unmatched_stops"], header=True).count() == zones.unmatched_stops(spark, small_dir).count()
