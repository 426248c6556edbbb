"""Reference SQL for the prepare job's outputs, written for DuckDB.

Each constant states, over the raw tables registered as views under their own
names, what one prepare output holds. The tests compare the Spark jobs with
these statements; they are direct whole-table windows, the plain form of what
the Spark jobs compute in skew-safe pieces.
"""

# Current results (latest loaded_at per resultId), `\N` text as null, typed birth dates.
_CURRENT = r"""
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY resultId ORDER BY loaded_at DESC) AS rn FROM results
  ) WHERE rn = 1
),
dob AS (
  SELECT driverId,
         CASE WHEN regexp_matches(trim(dob), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN CAST(try_strptime(trim(dob), '%Y-%m-%d') AS DATE) END AS dob
  FROM drivers
),
ctx AS (
  SELECT c.resultId, c.raceId, c.driverId, c.constructorId, c.grid, c.laps, c.positionOrder,
         r.year, r."round", r.circuitId, d.dob
  FROM cur c
  LEFT JOIN (SELECT raceId, year, "round", circuitId FROM races) r ON c.raceId = r.raceId
  LEFT JOIN dob d ON c.driverId = d.driverId
  LEFT JOIN (SELECT constructorId FROM constructors) k ON c.constructorId = k.constructorId
)"""

_HISTORY = r"""
hist AS (
  SELECT *,
    CASE WHEN driverId IS NOT NULL THEN row_number() OVER (
      PARTITION BY driverId ORDER BY year NULLS LAST, "round" NULLS LAST, resultId) - 1 END AS driver_experience,
    CASE WHEN constructorId IS NOT NULL THEN row_number() OVER (
      PARTITION BY constructorId ORDER BY year NULLS LAST, "round" NULLS LAST, driverId NULLS LAST, resultId) - 1
    END AS constructor_experience,
    avg(grid) OVER (PARTITION BY driverId ORDER BY year NULLS LAST, "round" NULLS LAST,
      constructorId NULLS LAST, resultId ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS avg_grid_last_5,
    avg(positionOrder) OVER (PARTITION BY driverId ORDER BY year NULLS LAST, "round" NULLS LAST,
      constructorId NULLS LAST, resultId ROWS BETWEEN {finish_from} AND {finish_to}) AS avg_finish_last_5
  FROM ctx
),
rows_all AS (
  SELECT resultId, grid, laps, year, "round",
    CAST(year - year(dob) AS BIGINT) AS driver_age,
    CAST(driver_experience AS BIGINT) AS driver_experience,
    CAST(constructor_experience AS BIGINT) AS constructor_experience,
    constructorId, circuitId,
    CASE WHEN avg_grid_last_5 > 0 AND avg_grid_last_5 <= 5 THEN 'front'
         WHEN avg_grid_last_5 > 5 AND avg_grid_last_5 <= 10 THEN 'mid'
         WHEN avg_grid_last_5 > 10 AND avg_grid_last_5 <= 25 THEN 'back' END AS avg_grid_last_5_cat,
    CASE WHEN avg_finish_last_5 > 0 AND avg_finish_last_5 <= 5 THEN 'strong'
         WHEN avg_finish_last_5 > 5 AND avg_finish_last_5 <= 10 THEN 'average'
         WHEN avg_finish_last_5 > 10 AND avg_finish_last_5 <= 25 THEN 'weak' END AS avg_finish_last_5_cat,
    CAST(CASE WHEN positionOrder <= 3 THEN 1 ELSE 0 END AS INTEGER) AS podium_finish
  FROM hist
)"""

_COMPLETE = """
  grid IS NOT NULL AND laps IS NOT NULL AND year IS NOT NULL AND "round" IS NOT NULL
  AND driver_age IS NOT NULL AND driver_experience IS NOT NULL AND constructor_experience IS NOT NULL
  AND constructorId IS NOT NULL AND circuitId IS NOT NULL AND avg_grid_last_5_cat IS NOT NULL
  AND avg_finish_last_5_cat IS NOT NULL AND podium_finish IS NOT NULL"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_FEATURE_ROWS = _with(_CURRENT, _HISTORY.format(finish_from="4 PRECEDING", finish_to="CURRENT ROW"))
_FEATURE_ROWS_NO_LEAK = _with(_CURRENT, _HISTORY.format(finish_from="5 PRECEDING", finish_to="1 PRECEDING"))

# The labelled feature table: complete rows only.
FEATURE_TABLE_SQL = _FEATURE_ROWS + "\nSELECT * FROM rows_all WHERE" + _COMPLETE

# The feature table whose finish band reads only the five previous results.
FEATURE_TABLE_NO_LEAK_SQL = _FEATURE_ROWS_NO_LEAK + "\nSELECT * FROM rows_all WHERE" + _COMPLETE

# Current results the feature table drops, with their missing columns in column order.
INCOMPLETE_FEATURE_ROWS_SQL = (
    _FEATURE_ROWS
    + """
SELECT resultId, list_filter([
    CASE WHEN grid IS NULL THEN 'grid' END, CASE WHEN laps IS NULL THEN 'laps' END,
    CASE WHEN year IS NULL THEN 'year' END, CASE WHEN "round" IS NULL THEN 'round' END,
    CASE WHEN driver_age IS NULL THEN 'driver_age' END,
    CASE WHEN driver_experience IS NULL THEN 'driver_experience' END,
    CASE WHEN constructor_experience IS NULL THEN 'constructor_experience' END,
    CASE WHEN constructorId IS NULL THEN 'constructorId' END, CASE WHEN circuitId IS NULL THEN 'circuitId' END,
    CASE WHEN avg_grid_last_5_cat IS NULL THEN 'avg_grid_last_5_cat' END,
    CASE WHEN avg_finish_last_5_cat IS NULL THEN 'avg_finish_last_5_cat' END,
    CASE WHEN podium_finish IS NULL THEN 'podium_finish' END], lambda x: x IS NOT NULL) AS missing
FROM rows_all WHERE NOT (""" + _COMPLETE + ")"
)

# Current results with season, round, circuit and birth date.
RACE_CONTEXT_SQL = (
    _with(_CURRENT) + "\nSELECT resultId, raceId, driverId, constructorId, year, \"round\", circuitId, dob FROM ctx"
)

# Podium label of every current result.
PODIUM_LABEL_SQL = (
    _with(_CURRENT)
    + "\nSELECT resultId, positionOrder, CAST(CASE WHEN positionOrder <= 3 THEN 1 ELSE 0 END AS INTEGER) AS podium_finish FROM cur"
)

# Driver age in the season of every current result.
DRIVER_AGE_SQL = _with(_CURRENT) + "\nSELECT resultId, CAST(year - year(dob) AS BIGINT) AS driver_age FROM ctx"

# Earlier starts of the driver before every current result.
DRIVER_EXPERIENCE_SQL = _FEATURE_ROWS + (
    "\nSELECT resultId, driverId, CAST(driver_experience AS BIGINT) AS driver_experience FROM hist"
)

# Earlier car entries of the constructor before every current result.
CONSTRUCTOR_EXPERIENCE_SQL = _FEATURE_ROWS + (
    "\nSELECT resultId, constructorId, CAST(constructor_experience AS BIGINT) AS constructor_experience FROM hist"
)

# Mean grid over the driver's current and four previous results.
ROLLING_GRID_MEAN_SQL = _FEATURE_ROWS + "\nSELECT resultId, avg_grid_last_5 FROM hist"

# Mean finishing order over the driver's current and four previous results.
ROLLING_FINISH_MEAN_SQL = _FEATURE_ROWS + "\nSELECT resultId, avg_finish_last_5 FROM hist"

# Both rolling means banded.
FORM_BANDS_SQL = _FEATURE_ROWS + "\nSELECT resultId, avg_grid_last_5_cat, avg_finish_last_5_cat FROM rows_all"

# Positive share per season of the feature table.
LABEL_BALANCE_BY_YEAR_SQL = (
    _FEATURE_ROWS
    + """
SELECT year, count(*) AS rows, CAST(sum(podium_finish) AS BIGINT) AS positives,
       sum(podium_finish) / count(*) AS share
FROM rows_all WHERE"""
    + _COMPLETE
    + "\nGROUP BY year"
)

# Rolling finish mean of each driver's first and last result of a season.
DRIVER_FORM_TREND_SQL = _FEATURE_ROWS + """,
placed AS (
  SELECT driverId, year, avg_finish_last_5 AS mean,
    row_number() OVER (PARTITION BY driverId, year ORDER BY "round" NULLS LAST, constructorId NULLS LAST, resultId) AS place,
    count(*) OVER (PARTITION BY driverId, year) AS starts
  FROM hist WHERE year IS NOT NULL
),
ends AS (
  SELECT driverId, year, starts, max(mean) FILTER (WHERE place = 1) AS first_mean,
         max(mean) FILTER (WHERE place = starts) AS last_mean
  FROM placed GROUP BY ALL
)
SELECT *, last_mean - first_mean AS change FROM ends"""

# Feature rows added, removed or changed by results loaded since 1 July 2026.
_EARLIER_FEATURES = FEATURE_TABLE_SQL.replace("FROM results\n", "FROM results WHERE loaded_at < TIMESTAMP '2026-07-01'\n")
_DIFFERING = ", ".join(
    f"""CASE WHEN o."{c}" IS DISTINCT FROM n."{c}" THEN '{c}' END"""
    for c in (
        "grid",
        "laps",
        "year",
        "round",
        "driver_age",
        "driver_experience",
        "constructor_experience",
        "constructorId",
        "circuitId",
        "avg_grid_last_5_cat",
        "avg_finish_last_5_cat",
        "podium_finish",
    )
)
STALE_FEATURE_ROWS_SQL = f"""
WITH o AS ({_EARLIER_FEATURES}), n AS ({FEATURE_TABLE_SQL}),
both_sides AS (
  SELECT coalesce(o.resultId, n.resultId) AS resultId,
         CASE WHEN o.resultId IS NULL THEN 'added' WHEN n.resultId IS NULL THEN 'removed' ELSE 'changed' END AS status,
         list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) AS names
  FROM o FULL JOIN n ON o.resultId = n.resultId
)
SELECT resultId, status, CASE WHEN status = 'changed' THEN names ELSE [] END AS changed_columns
FROM both_sides WHERE status <> 'changed' OR len(names) > 0
"""
