"""Clock, stop-number and cost expressions on odd inputs."""

from pyspark.sql import functions as F

from headway.functions import clock, keys
from headway.operators.frequency import window_of_minute


def _eval(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clock_hours(spark):
    values = ["24:00:00", "26:45:00", "49:00:00", "7:05:00", "", "abc", None, "08:15", "25:61:00",
              " 08:15:00", "--:--:--", "07:10:59"]
    assert _eval(spark, values, clock.clock_hour) == [0, 2, 25, 7, None, None, None, None, None, None, None, 7]
    assert _eval(spark, values[:3], clock.wrapped_hours) == [0.0, 2.75, 25.0]
    assert _eval(spark, values[:3], clock.service_hours) == [24.0, 26.75, 49.0]
    assert _eval(spark, ["07:10:59"], clock.service_minute) == [430]


def test_windows(spark):
    m = _eval(spark, ["07:15:00", "23:30:00", "23:59:00"], clock.wrapped_minute)
    df = spark.createDataFrame([(x,) for x in m], "m int")
    assert [r[0] for r in df.select(window_of_minute("m", 15)).collect()] == [30, 95, 96]
    assert [r[0] for r in df.select(window_of_minute("m", 50)).collect()] == [9, None, None]
    label = spark.range(1).select(clock.window_label(F.lit(435)), clock.hour_label(F.lit(6))).collect()[0]
    assert tuple(label) == ("7:15", "6:00")


def test_stop_numbers(spark):
    got = _eval(spark, ["007", "12D", "7.0", "009000001", " 7", "99999999999999999999", "10012345A"],
                keys.stop_number)
    assert got == [7, None, None, 9000001, None, None, None]
    key = spark.range(1).select(keys.stop_shape_key(F.lit("101"), F.lit(None).cast("string"))).collect()[0][0]
    assert key == "101-NA"
