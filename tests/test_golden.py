"""Hand-worked results on the seven-trip feed."""

import pytest

from headway.plans import costing, frequency, zones
from headway.operators import costing as cs
from headway.operators import frequency as fq
from headway.sources.tables import open_tables
from golden_feed import write_golden_feed


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden_feed(spark, str(tmp_path_factory.mktemp("golden")))


def test_segments(spark, golden):
    rows = zones.segment_hours(spark, golden).collect()
    got = sorted((r.trip_id, r.stop_sequence, r.TariffZoneDisplayName, r.minutes) for r in rows)
    want = sorted([
        ("T1", 1, "A", 10), ("T1", 3, "A", 10), ("T1", 4, "B", 10), ("T1", 5, "B", 0),
        ("T2", 1, "A", 30), ("T2", 5, "B", 0),
        ("T3", 1, "B", 15), ("T3", 2, "B", 15), ("T3", 3, "A", 0),
        ("T4", 1, "A", 20), ("T4", 2, "B", 0),
        ("T5", 4, "A", 0),
        ("T6", 1, "A", 30), ("T6", 2, "B", 15), ("T6", 3, "B", 0),
        ("T7", 1, "B", 40), ("T7", 2, "B", 0),
    ])
    assert got == want


def test_busiest_service_and_trips_per_hour(spark, golden):
    b = frequency.busiest_service(spark, golden).collect()
    assert [(r.service_id, r.n) for r in b] == [("1", 4)]
    tph = {(r.route_id, r.arrival_hour): r.n for r in frequency.trips_per_hour(spark, golden).collect()}
    assert tph == {("001", 7): 2, ("016", 1): 1}


def test_stop_frequency_wraps_past_midnight(spark, golden):
    t = open_tables(spark, golden)
    counts = fq.with_window_labels(fq.stop_frequency(t.stop_times, t.trips, 60, "1", stop_id="101"))
    assert {r.x_axis: r.n for r in counts.collect()} == {"0:00": 1, "1:00": 1, "7:00": 2}
    line = fq.stop_route_frequency(t.stop_times, t.trips, t.routes, short_name="16")
    assert {(r.stop_id, r.window_id): r.n for r in line.where("stop_id = '101'").collect()} == {("101", 2): 1}


def test_unmatched_and_break_points(spark, golden):
    assert sorted(r.stop_id for r in zones.unmatched_stops(spark, golden).collect()) == ["900", "X9"]
    assert zones.break_point_count(spark, golden).collect()[0].n == 13


def test_route_zone_minutes(spark, golden):
    got = {(r.route_long_name, r.TariffZoneDisplayName): round(r.travel_hours * 60)
           for r in zones.route_zone_hours(spark, golden).collect()}
    assert got == {("Harbour", "A"): 50, ("Harbour", "B"): 80, ("Airport", "A"): 50, ("Airport", "B"): 15}


def test_daily_and_yearly_cost(spark, golden):
    daily = {r.zone: (r.hours, r.cost) for r in costing.daily_cost(spark, golden).collect()}
    assert daily == {"A": (1.17, 117.0), "B": (0.67, 67.0)}
    yearly = costing.yearly_cost(spark, golden, day_types=("1", "2", "3")).collect()
    got = {r.zone: (round(r.hours, 2), round(r.cost, 2)) for r in yearly}
    assert got == {"A": (325.85, 32585.0), "B": (221.45, 22145.0)}


def test_empty_selections(spark, golden):
    t = open_tables(spark, golden)
    seg = costing.cost_segments_of(t)
    assert cs.daily_cost(seg, day_types=()).count() == 0
    totals = cs.daily_cost(seg, by=()).collect()
    by_zone = cs.daily_cost(seg).collect()
    assert len(totals) == 1
    assert round(totals[0].hours, 2) == round(sum(r.hours for r in by_zone), 2)
    assert cs.daily_cost(seg, routes=["Harbour"]).count() == 2


def test_visit_order_not_file_order(spark, golden):
    """Shuffling and repartitioning the visits changes nothing."""
    from pyspark.sql import functions as F
    from headway.operators import zones as zn
    t = open_tables(spark, golden)
    shuffled = t.stop_times.orderBy(F.rand(7)).repartition(5)
    a = sorted(tuple(r) for r in zn.zone_segments(t.stop_times, t.stop_zones)
               .select("trip_id", "stop_sequence", "minutes").collect())
    b = sorted(tuple(r) for r in zn.zone_segments(shuffled, t.stop_zones)
               .select("trip_id", "stop_sequence", "minutes").collect())
    assert a == b
