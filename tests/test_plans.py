"""Physical plan checks for the core jobs."""

import pytest

from headway.plans import costing, frequency, zones

CORE = [frequency.trips_per_hour, frequency.stop_frequency, frequency.stop_route_frequency,
        zones.segment_hours, zones.route_zone_hours, zones.trip_zone_hours, costing.daily_cost,
        costing.yearly_cost]


def _plan(df) -> str:
    """The physical plan text as ``explain`` prints it."""
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("job", CORE, ids=lambda j: j.__name__)
def test_no_python_or_nested_loops(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_visits_shuffled_once_in_zone_pipeline(spark, small_dir):
    df = zones.segment_hours(spark, small_dir)
    plan = _plan(df)
    # Exchanges above the stop_times scan: the final plan keeps one shuffle of the
    # visits (by trip); the window nodes reuse it.
    lines = plan.splitlines()
    scan = [i for i, l in enumerate(lines) if "stop_times" in l and "Scan" in l]
    assert scan
    depth = len(lines[scan[0]]) - len(lines[scan[0]].lstrip(" :+-"))
    exchanges = [l for l in lines[:scan[0]] if "Exchange hashpartitioning(feed_id" in l and "trip_id" in l]
    assert len(exchanges) == 1, plan
    assert plan.count("Window") >= 2 and depth > 0


def test_same_results_without_broadcasts(spark, odd_dir):
    """With automatic broadcasts off (a register or trips table too large to
    broadcast), the sort-merge plans give the same results."""
    from headway.testing import canonical_rows
    jobs = [zones.route_zone_hours, costing.daily_cost, frequency.stop_frequency]
    before = [canonical_rows(j(spark, odd_dir).collect()) for j in jobs]
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        after = [canonical_rows(j(spark, odd_dir).collect()) for j in jobs]
        plan = _plan(zones.route_zone_hours(spark, odd_dir))
        assert "SortMergeJoin" in plan
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert before == after
