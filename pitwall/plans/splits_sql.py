"""Reference SQL for the split counts and the season split, written for DuckDB.

Which rows a stratified draw picks is open, but its row and positive counts
follow from the quota rule alone, so they are stated here exactly.
"""

from pitwall.plans.prepare_sql import FEATURE_TABLE_SQL

_FT = "ft AS (" + FEATURE_TABLE_SQL + ")"


def _quota(k: str, n0: str, n1: str) -> str:
    """Label-1 quota of k draws from n0 zeros and n1 ones: floor shares, leftover to the larger remainder (ties to 0)."""
    n = f"({n0} + {n1})"
    return (
        f"(({k}) * ({n1}) // {n} + CASE WHEN ({k}) - (({k}) * ({n0}) // {n}) - (({k}) * ({n1}) // {n}) > 0 "
        f"AND (({k}) * ({n1})) % {n} > (({k}) * ({n0})) % {n} THEN 1 ELSE 0 END)"
    )


# Rows and positives of the prepare job's sample, train and test outputs.
PREPARE_SPLIT_COUNTS_SQL = f"""
WITH {_FT},
c AS (SELECT count(*) FILTER (WHERE podium_finish = 0) AS n0, count(*) FILTER (WHERE podium_finish = 1) AS n1 FROM ft),
s AS (SELECT {_quota('1500', 'n0', 'n1')} AS s1 FROM c),
t AS (SELECT s1, {_quota('1000', '1500 - s1', 's1')} AS t1 FROM s)
SELECT 'sample' AS output, CAST(1500 AS BIGINT) AS rows, CAST(s1 AS BIGINT) AS positives FROM t
UNION ALL SELECT 'train', 1000, CAST(t1 AS BIGINT) FROM t
UNION ALL SELECT 'test', 500, CAST(s1 - t1 AS BIGINT) FROM t"""

# Each feature row's side of the 2024 season cutoff.
TEMPORAL_SPLIT_SQL = f"""
WITH {_FT}
SELECT resultId, year, podium_finish, CASE WHEN year < 2024 THEN 'train' ELSE 'test' END AS split FROM ft"""

# Rows and positives per side of the season cutoff.
TEMPORAL_SPLIT_COUNTS_SQL = f"""
WITH {_FT}
SELECT CASE WHEN year < 2024 THEN 'train' ELSE 'test' END AS split, count(*) AS rows,
  CAST(sum(podium_finish) AS BIGINT) AS positives
FROM ft GROUP BY 1"""
