"""Reference SQL for the upload parsing, validation and preview, written for DuckDB."""

_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_UDEC = r"'^([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_NUMBERS = ("grid", "laps", "year", "round", "driver_age", "driver_experience", "constructor_experience", "constructorId", "circuitId")


def _num(c: str) -> str:
    return f'CASE WHEN regexp_matches(trim("{c}"), {_DEC}) THEN TRY_CAST(trim("{c}") AS DOUBLE) END AS "{c}"'


_LABEL = (
    f"CASE WHEN trim(podium_finish) <> '' AND regexp_matches(trim(podium_finish), {_UDEC}) "
    "AND TRY_CAST(trim(podium_finish) AS DOUBLE) IN (0, 1) THEN CAST(TRY_CAST(trim(podium_finish) AS DOUBLE) AS INTEGER) END"
)

# Every uploaded line with its cells parsed.
UPLOAD_TYPED_SQL = (
    "SELECT upload_id, row_no, "
    + ", ".join(_num(c) for c in _NUMBERS)
    + f", avg_grid_last_5_cat, avg_finish_last_5_cat, {_LABEL} AS podium_finish FROM feature_uploads"
)

# Label check of every uploaded file.
UPLOAD_VALIDATION_SQL = f"""
WITH l AS (
  SELECT upload_id, podium_finish IS NULL OR trim(podium_finish) = '' AS missing, {_LABEL} AS label FROM feature_uploads
)
SELECT upload_id, count(*) AS n_rows, count(*) FILTER (WHERE missing) AS n_missing,
  count(*) FILTER (WHERE NOT missing AND label IS NULL) AS n_invalid,
  count(*) FILTER (WHERE label = 0) AS n_neg, count(*) FILTER (WHERE label = 1) AS n_pos,
  count(*) FILTER (WHERE missing) = 0 AND count(*) FILTER (WHERE NOT missing AND label IS NULL) = 0
    AND count(*) FILTER (WHERE label = 0) > 0 AND count(*) FILTER (WHERE label = 1) > 0 AS accepted
FROM l GROUP BY upload_id"""

# First five lines of every uploaded file.
UPLOAD_PREVIEW_SQL = """
SELECT * EXCLUDE (n) FROM (
  SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY row_no) AS n FROM feature_uploads
) WHERE n <= 5"""
