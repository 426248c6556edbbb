"""Reference SQL for the typed tables and data-quality reports, written for DuckDB."""

from pitwall.sources.tables import RESULT_COLUMNS

_CURRENT = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY resultId ORDER BY loaded_at DESC) AS rn FROM results
  ) WHERE rn = 1
),
curn AS (
  SELECT resultId, raceId, driverId, constructorId, nullif(position, '\\N') AS position,
         grid, positionOrder, points, loaded_at
  FROM cur
)"""

_INT = "'^[+-]?[0-9]+$'"
_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _long(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim(nullif({c}, '\\N')), {_INT}) THEN TRY_CAST(trim({c}) AS BIGINT) END AS {c}"


# Typed results: tokens to null, numeric text parsed, every row kept.
RESULTS_TYPED_SQL = f"""
SELECT resultId, raceId, driverId, constructorId, {_long('number')}, grid, {_long('position')},
  nullif(positionText, '\\N') AS positionText, positionOrder, points, laps, nullif("time", '\\N') AS "time",
  {_long('milliseconds')}, {_long('fastestLap')}, {_long('"rank"')},
  nullif(fastestLapTime, '\\N') AS fastestLapTime,
  CASE WHEN regexp_matches(trim(nullif(fastestLapSpeed, '\\N')), {_DEC}) THEN TRY_CAST(trim(fastestLapSpeed) AS DOUBLE) END
    AS fastestLapSpeed,
  statusId, loaded_at
FROM results"""

# Typed drivers: tokens to null, digit car numbers, real year-month-day birth dates.
DRIVERS_TYPED_SQL = r"""
SELECT driverId, nullif(driverRef, '\N') AS driverRef,
  CASE WHEN regexp_matches(trim(nullif(number, '\N')), '^[0-9]+$') THEN TRY_CAST(trim(number) AS BIGINT) END AS number,
  nullif(code, '\N') AS code, nullif(forename, '\N') AS forename, nullif(surname, '\N') AS surname,
  CASE WHEN regexp_matches(trim(dob), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
       THEN CAST(try_strptime(trim(dob), '%Y-%m-%d') AS DATE) END AS dob,
  nullif(nationality, '\N') AS nationality, nullif(url, '\N') AS url
FROM drivers"""

# Typed races: tokens to null, strict yyyy-MM-dd dates.
RACES_TYPED_SQL = r"""
SELECT raceId, series_id, year, "round", circuitId, nullif(name, '\N') AS name,
  CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
  nullif("time", '\N') AS "time", nullif(url, '\N') AS url
FROM races"""

# Latest version of every result, raw values.
RESULTS_CURRENT_SQL = "WITH " + _CURRENT + "\nSELECT * FROM cur"


def _quality_rows() -> str:
    parts = []
    for c in RESULT_COLUMNS:
        q = f'"{c}"'
        token = f"count(*) FILTER (WHERE TRY_CAST({q} AS VARCHAR) = '\\N')" if c not in (
            "resultId", "raceId", "driverId", "constructorId", "grid", "positionOrder", "points", "laps", "statusId", "loaded_at"
        ) else "0"
        parts.append(f"SELECT '{c}' AS \"column\", count(*) AS rows, count(*) FILTER (WHERE {q} IS NULL) AS n_null, "
                     f"CAST({token} AS BIGINT) AS n_token FROM results")
    return "\nUNION ALL ".join(parts)


# Nulls and tokens per raw results column.
RESULTS_QUALITY_REPORT_SQL = _quality_rows()

# Current results whose keys match no dimension row.
ORPHAN_RESULTS_SQL = "WITH " + _CURRENT + """
SELECT resultId, 'race' AS "check", raceId, driverId, constructorId FROM curn
  WHERE raceId NOT IN (SELECT raceId FROM races)
UNION ALL
SELECT resultId, 'driver', raceId, driverId, constructorId FROM curn
  WHERE driverId NOT IN (SELECT driverId FROM drivers)
UNION ALL
SELECT resultId, 'constructor', raceId, driverId, constructorId FROM curn
  WHERE constructorId IS NOT NULL AND constructorId NOT IN (SELECT constructorId FROM constructors)"""

# Results with more than one row.
RESULT_VERSIONS_SQL = """
SELECT resultId, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_versions,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
  count(DISTINCT (raceId, driverId, constructorId, number, grid, position, positionText, positionOrder, points, laps,
    "time", milliseconds, fastestLap, "rank", fastestLapTime, fastestLapSpeed, statusId)) > 1 AS changed
FROM results GROUP BY resultId HAVING count(*) > 1"""

# Current results loaded more than a week after race day.
LATE_RESULTS_SQL = "WITH " + _CURRENT + """,
r AS (
  SELECT raceId, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                      THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS race_date FROM races
)
SELECT resultId, c.raceId, race_date, loaded_at,
  CAST(floor((epoch(loaded_at) - epoch(CAST(race_date AS TIMESTAMP))) / 86400) AS BIGINT) AS days_late
FROM curn c JOIN r ON c.raceId = r.raceId
WHERE race_date IS NOT NULL AND epoch(loaded_at) - epoch(CAST(race_date AS TIMESTAMP)) > 7 * 86400"""

# Entrants, classified cars and podium places per race.
RACE_ENTRANT_COUNTS_SQL = "WITH " + _CURRENT + """
SELECT r.raceId, r.year, r."round",
  count(c.resultId) AS entrants, count(c.position) AS classified,
  count(*) FILTER (WHERE c.positionOrder <= 3) AS podium
FROM races r LEFT JOIN curn c ON c.raceId = r.raceId
GROUP BY r.raceId, r.year, r."round\""""

# Podium rate per starting position.
PODIUM_RATE_BY_GRID_SQL = "WITH " + _CURRENT + """
SELECT grid, count(*) AS entries, count(*) FILTER (WHERE positionOrder <= 3) AS podiums,
  count(*) FILTER (WHERE positionOrder <= 3) / count(*) AS rate
FROM curn GROUP BY grid"""

# Starts, wins, podiums, points and best finish per driver and season.
DRIVER_SEASON_SUMMARY_SQL = "WITH " + _CURRENT + """
SELECT driverId, r.year, count(*) AS starts, count(*) FILTER (WHERE positionOrder = 1) AS wins,
  count(*) FILTER (WHERE positionOrder <= 3) AS podiums, CAST(sum(points) AS DOUBLE) AS points,
  min(positionOrder) AS best
FROM curn c JOIN races r ON c.raceId = r.raceId GROUP BY driverId, r.year"""

# Entries, races and drivers per constructor and season.
CONSTRUCTOR_SEASON_ENTRIES_SQL = "WITH " + _CURRENT + """
SELECT constructorId, r.year, count(*) AS entries, count(DISTINCT c.raceId) AS races,
  count(DISTINCT driverId) AS drivers
FROM curn c JOIN races r ON c.raceId = r.raceId WHERE constructorId IS NOT NULL
GROUP BY constructorId, r.year"""
