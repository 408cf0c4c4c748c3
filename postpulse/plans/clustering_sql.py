"""DuckDB SQL equivalents of the queries in :mod:`postpulse.plans.clustering`."""

from postpulse.plans import sql_parts as sql

# The split threshold is computed on integers, so scale the pooled counts by 100.
_POOLED = f"""{sql.POINTS},
dense AS (SELECT 0 AS label, (n * 100)::BIGINT AS n FROM points), {sql.FLAGGED}"""

KMEANS_FIT = f"""
WITH {_POOLED}
SELECT is_burst::INT AS cluster, avg(n) / 100 AS center, count(*) AS n_points,
       sum(((n - flagged.center) / 100) ^ 2) AS cost
FROM flagged GROUP BY is_burst
"""

KMEANS_CENTERS = f"SELECT cluster, 0 AS dim, center AS value FROM ({KMEANS_FIT})"

_NEAREST_CENTER = """
LATERAL (SELECT cluster, center FROM centers ORDER BY abs(n - center), cluster LIMIT 1)"""

ASSIGN_SAVED_LEVELS = f"""
WITH centers AS ({KMEANS_FIT}), {sql.SUBTOTALS}, {sql.DENSE}
SELECT label, bin_start, n, cluster, center FROM dense, {_NEAREST_CENTER}
"""

KMEANS_ASSIGN = (
    f"WITH centers AS ({KMEANS_FIT}), {sql.POINTS} FROM points, {_NEAREST_CENTER}"
)

SILHOUETTE = f"WITH {_POOLED}, {sql.SILHOUETTES} SELECT max(silhouette) AS score FROM silhouettes"

CLUSTER_SERIES = f"""
SELECT file_name, count(*) AS n_bins, count(*) FILTER (cluster = 1) AS n_high_bins,
       min(bin_index) FILTER (cluster = 1) AS first_high_bin
FROM ({KMEANS_ASSIGN}) GROUP BY file_name
"""
