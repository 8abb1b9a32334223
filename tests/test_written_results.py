"""Jobs that write files: what is read back is the result, and the files are where they should be."""

import datetime

import pytest

from headway.plans import costing, exports, frequency, zones
from headway.testing import compare, duckdb_connection

JOBS = {
    "trips_per_hour": (exports.written_trips_per_hour, frequency.TRIPS_PER_HOUR_SQL),
    "stop_frequency": (exports.written_stop_frequency, frequency.STOP_FREQUENCY_SQL),
    "unmatched_stops": (exports.written_unmatched_stops, zones.UNMATCHED_STOPS_SQL),
    "route_zone_hours": (exports.written_route_zone_hours, zones.ROUTE_ZONE_HOURS_SQL),
    "daily_cost": (exports.reported_daily_cost, costing.DAILY_COST_SQL),
    "yearly_cost": (exports.reported_yearly_cost, costing.YEARLY_COST_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_result_survives_its_files(spark, odd_dir, tmp_path, name):
    job, sql = JOBS[name]
    out = tmp_path / "out"
    ok, message = compare(job(spark, odd_dir, str(out)), duckdb_connection(odd_dir), sql)
    assert ok, message
    if name == "route_zone_hours":
        assert list((out / "unmatched_stops.csv").glob("part-*"))
    if name.endswith("cost"):
        report = out / f"{name.split('_')[0].capitalize()}_Costing-{datetime.date.today()}.csv"
        lines = report.read_text(encoding="utf-8").splitlines()
        assert lines[0] == "row,feed_id,zone,hours,cost"
        assert [line.split(",")[0] for line in lines[1:]] == [str(i) for i in range(1, len(lines))]
