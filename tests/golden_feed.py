"""A seven-trip feed small enough to work by hand (all rows made up for the tests).

Stops 101-103 are in zone 1 (``A``) and 201-202 in zone 2 (``B``); stop 900
is registered only as a platform and ``X9`` not at all.
"""

import os

ROUTES = [("001", "1", "Harbour", "0000FF"), ("016", "16", "Airport", "FF0000")]

TRIPS = [  # trip, route, service, direction, shape
    ("T1", "001", "1", 0, "s1"), ("T2", "001", "1", 0, "s1"), ("T3", "001", "1", 1, "s2"),
    ("T4", "016", "1", 0, "s3"), ("T5", "016", "2", 0, "s3"), ("T6", "016", "2", 0, "s3"),
    ("T7", "001", "3", 0, None),
]

VISITS = {  # trip: [(stop, arrival)] from stop_sequence 1
    "T1": [("101", "07:00:00"), ("102", "07:05:00"), ("103", "07:10:59"), ("201", "07:20:00"), ("202", "07:30:00")],
    "T2": [("101", "07:45:00"), ("102", "07:50:00"), ("900", "07:55:00"), ("201", "08:00:00"), ("202", "08:15:00")],
    "T3": [("202", "23:50:00"), ("201", "24:05:00"), ("101", "24:20:00")],
    "T4": [("101", "25:00:00"), ("201", "25:20:00")],
    "T5": [("X9", "09:00:00"), ("101", "09:10:00"), ("102", "09:20:00"), ("103", "09:30:00")],
    "T6": [("101", "10:00:00"), ("201", "10:30:00"), ("202", "10:45:00")],
    "T7": [("201", "12:00:00"), ("202", "12:40:00")],
}

REGISTER = [  # number, type, current, zone
    (101, "BUSSTOP", 1, 1), (102, "BUSSTOP", 1, 1), (103, "BUSSTOP", 1, 1),
    (201, "BUSSTOP", 1, 2), (202, "BUSSTOP", 1, 2),
    (101, "BUSSTOP", 0, 2), (900, "PLATFORM", 1, 2),
]

ZONE_NAMES = {1: "A", 2: "B"}
FEED = "golden-1"


def write_golden_feed(spark, folder: str) -> str:
    """Write the feed's tables as parquet under ``folder`` and return it."""
    routes = spark.createDataFrame(
        [(FEED, r, "ag", s, l, None, 3, c, None) for r, s, l, c in ROUTES],
        "feed_id string, route_id string, agency_id string, route_short_name string, "
        "route_long_name string, route_desc string, route_type int, route_color string, "
        "route_text_color string")
    trips = spark.createDataFrame(
        [(FEED, r, sv, t, None, d, None, sh, None) for t, r, sv, d, sh in TRIPS],
        "feed_id string, route_id string, service_id string, trip_id string, trip_headsign string, "
        "direction_id int, block_id string, shape_id string, wheelchair_accessible int")
    visits = [(FEED, t, a, a, s, i + 1, None, 0, 0, None, 1)
              for t, rows in VISITS.items() for i, (s, a) in enumerate(rows)]
    stop_times = spark.createDataFrame(
        visits, "feed_id string, trip_id string, arrival_time string, departure_time string, "
        "stop_id string, stop_sequence int, stop_headsign string, pickup_type int, drop_off_type int, "
        "shape_dist_traveled double, timepoint int")
    register = spark.createDataFrame(
        [(n, f"SP{n}", f"Stop {n}", f"Stop {n}", ty, cur, z, z, ZONE_NAMES[z], "K1", "Town")
         for n, ty, cur, z in REGISTER],
        "StopPointNumber bigint, StopPointId string, StopPointName string, StopPointDisplayName string, "
        "StopPointTypeCode string, IsCurrent int, TariffZoneKey bigint, TariffZoneNumber int, "
        "TariffZoneDisplayName string, MunicipalityCode string, MunicipalityDisplayName string")
    stops = spark.createDataFrame(
        [(FEED, s, None, f"Stop {s}", None, 55.0, 12.0, 0, None, 0)
         for s in ("101", "102", "103", "201", "202", "900", "X9")],
        "feed_id string, stop_id string, stop_code string, stop_name string, stop_desc string, "
        "stop_lat double, stop_lon double, location_type int, parent_station string, "
        "wheelchair_boarding int")
    for name, df in [("routes", routes), ("trips", trips), ("stop_times", stop_times),
                     ("stop_zones", register), ("stops", stops)]:
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
