"""Dense numbering per feed, with one feed that holds most rows and spreads over all partitions."""

from pyspark.sql import functions as F

from headway.operators.rows import number_rows
from headway.operators.timetable import surrogate_keys


def test_large_feed_is_numbered_across_partitions(spark):
    ids = [("big", f"{i}") for i in range(5000)] + [("a", "9"), ("a", "009"), ("a", "10"), ("z", "é"), ("z", "Z")]
    df = spark.createDataFrame(ids, "feed_id string, stop_id string")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        rows = number_rows(df, ["stop_id"], "n", ["feed_id"]).collect()
        spread = (df.repartitionByRange("feed_id", "stop_id").where("feed_id = 'big'")
                  .select(F.spark_partition_id()).distinct().count())
    finally:
        spark.conf.unset(key)
    want = {}
    for feed, stop in sorted(ids):
        want[feed, stop] = 1 + sum(f == feed for f, _ in want)
    assert {(r.feed_id, r.stop_id): r.n for r in rows} == want
    assert spread > 1


def test_keys_of_copies_and_empty_tables(spark):
    stops = spark.createDataFrame([("f", "2"), ("f", "10"), ("f", "2")], "feed_id string, stop_id string")
    routes = spark.createDataFrame([], "feed_id string, route_id string")
    got = {(r.kind, r.id, r.numeric_id) for r in surrogate_keys(stops, routes).collect()}
    assert got == {("stop", "10", 1), ("stop", "2", 2)}
