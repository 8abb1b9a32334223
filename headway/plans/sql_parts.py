"""Shared pieces of the expected-result SQL used to test the jobs.

The expected-result queries are plain SQL (valid in DuckDB) over the tables as
views under their own names.  These helpers spell out the clock, stop-number
and zone rules once; each job module holds the full query text for its jobs.
"""

CLOCK_RE = "'[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]'"


def hour(c: str) -> str:
    """Hour digits of a valid clock, else NULL."""
    return f"(CASE WHEN regexp_full_match({c}, {CLOCK_RE}) THEN CAST(split_part({c}, ':', 1) AS INTEGER) END)"


def minute(c: str) -> str:
    """Service-day minute of a valid clock (never wrapped), else NULL."""
    return (f"(CASE WHEN regexp_full_match({c}, {CLOCK_RE}) THEN CAST(split_part({c}, ':', 1) AS INTEGER) * 60"
            f" + CAST(split_part({c}, ':', 2) AS INTEGER) END)")


def wrapped_minute(c: str) -> str:
    return f"(CASE WHEN {hour(c)} >= 24 THEN {minute(c)} - 1440 ELSE {minute(c)} END)"


def wrapped_hour(c: str) -> str:
    return f"(CASE WHEN {hour(c)} >= 24 THEN {hour(c)} - 24 ELSE {hour(c)} END)"


def window(c: str, span: int) -> str:
    """Window id of a clock's wrapped minute over hours 0-24, else NULL."""
    wm = wrapped_minute(c)
    return (f"(CASE WHEN {wm} IS NOT NULL AND ({wm} // {span} + 1) * {span} <= 1440"
            f" THEN CAST({wm} // {span} + 1 AS INTEGER) END)")


def stop_number(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END)"


def window_label(start: str) -> str:
    return f"(CASE WHEN {start} IS NOT NULL THEN printf('%d:%02d', ({start}) // 60, ({start}) % 60) END)"


VISIT_ORDER = "stop_sequence NULLS FIRST, stop_id NULLS FIRST, arrival_time NULLS FIRST"

# Accepted register: one distinct current bus-stop row per stop number.
REGISTER = """
register AS (
  SELECT StopPointNumber, any_value(TariffZoneKey) AS TariffZoneKey,
         any_value(TariffZoneNumber) AS TariffZoneNumber,
         any_value(TariffZoneDisplayName) AS TariffZoneDisplayName
  FROM (SELECT DISTINCT StopPointNumber, StopPointId, StopPointName, StopPointDisplayName,
               TariffZoneKey, TariffZoneNumber, TariffZoneDisplayName, MunicipalityCode,
               MunicipalityDisplayName
        FROM stop_zones WHERE IsCurrent = 1 AND StopPointTypeCode = 'BUSSTOP')
  GROUP BY StopPointNumber HAVING count(*) = 1
)"""

# Distinct visits with zones, neighbours, breaks and segment minutes.
SEGMENTS = REGISTER + f""",
visits AS (SELECT DISTINCT * FROM stop_times),
zoned AS (
  SELECT v.*, r.TariffZoneKey, r.TariffZoneNumber, r.TariffZoneDisplayName
  FROM visits v LEFT JOIN register r ON r.StopPointNumber = {stop_number('v.stop_id')}
),
marked AS (
  SELECT *,
    lag(1) OVER w IS NULL AS is_first,
    lead(1) OVER w IS NULL AS is_last,
    coalesce(lag(TariffZoneNumber) OVER w, TariffZoneNumber) AS prev_zone,
    coalesce(lead(TariffZoneNumber) OVER w, TariffZoneNumber) AS next_zone
  FROM zoned
  WINDOW w AS (PARTITION BY feed_id, trip_id ORDER BY {VISIT_ORDER})
),
breaks AS (
  SELECT * FROM marked
  WHERE TariffZoneNumber IS NOT NULL
    AND (is_first OR is_last OR TariffZoneNumber <> prev_zone OR TariffZoneNumber <> next_zone)
),
segments AS (
  SELECT *, CAST(CASE WHEN lead(1) OVER w IS NULL THEN 0 ELSE lead(minute) OVER w - minute END AS BIGINT) AS minutes
  FROM (SELECT *, {minute('arrival_time')} AS minute FROM breaks)
  WINDOW w AS (PARTITION BY feed_id, trip_id ORDER BY {VISIT_ORDER})
),
utrips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, trip_id) AS _k FROM trips) WHERE _k = 1),
uroutes AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, route_id) AS _k FROM routes) WHERE _k = 1),
labelled AS (
  SELECT s.*, t.service_id, t.route_id, r.route_short_name, r.route_long_name
  FROM segments s
  LEFT JOIN utrips t ON t.feed_id = s.feed_id AND t.trip_id = s.trip_id
  LEFT JOIN uroutes r ON r.feed_id = t.feed_id AND r.route_id = t.route_id
),
cost_segments AS (
  SELECT feed_id, route_long_name AS route, trip_id AS trip, TariffZoneDisplayName AS zone,
         round(minutes / 60::DOUBLE, 2) AS hours, service_id AS day_type,
         CAST(round(round(minutes / 60::DOUBLE, 2) * 100) AS BIGINT) AS cents
  FROM labelled
)"""

UNIQUE_TRIPS = """
utrips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, trip_id) AS _k FROM trips) WHERE _k = 1),
uroutes AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, route_id) AS _k FROM routes) WHERE _k = 1)"""


def null_sum(c: str) -> str:
    """Sum that is NULL when any member is NULL."""
    return f"(CASE WHEN count({c}) = count(*) THEN CAST(sum({c}) AS BIGINT) END)"


def days(c: str) -> str:
    return f"(CASE WHEN {c} = '1' THEN 255 WHEN {c} = '2' THEN 55 WHEN {c} = '3' THEN 55 END)"
