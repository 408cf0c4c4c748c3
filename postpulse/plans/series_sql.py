"""DuckDB SQL equivalents of the queries in :mod:`postpulse.plans.series`."""

from postpulse.plans import sql_parts as sql

REBIN = f"WITH {sql.SUBTOTALS} FROM hourly"

REBIN_SERIES = f"""
WITH {sql.SUBTOTALS}
SELECT label, duration_s,
       time_bucket(to_seconds(duration_s), bin_start, TIMESTAMP '1970-01-01') AS bin_start,
       sum(n)::BIGINT AS n
FROM (SELECT *, unnest([3600, 21600, 86400])::BIGINT AS duration_s FROM subtotals) GROUP BY ALL
"""

REBIN_LOCAL_DAYS = f"""
WITH {sql.SUBTOTALS}
SELECT label, local_day,
       timezone('UTC', timezone('Europe/Paris', local_day::TIMESTAMP)) AS day_start,
       (epoch(timezone('Europe/Paris', (local_day + 1)::TIMESTAMP)) - epoch(day_start))::BIGINT
           AS duration_s,
       sum(n)::BIGINT AS n, count(*)::INT AS n_hours
FROM (SELECT *, timezone('Europe/Paris', timezone('UTC', bin_start))::DATE AS local_day FROM hourly)
GROUP BY label, local_day
"""

_DENSE_BINS = """
SELECT label, bin_start, 3600::BIGINT AS duration_s, bin_index, n, is_filled FROM dense"""

FILL_SERIES_GAPS = f"WITH {sql.SUBTOTALS}, {sql.DENSE} {_DENSE_BINS}"

FILL_GAPS = (
    f"WITH {sql.POSTS}, {sql.hourly_tag_counts('dated')}, {sql.DENSE} {_DENSE_BINS}"
)

EXPORT_TOPIC_SERIES = (
    f"WITH {sql.HOURLY_TOPIC_COUNTS}, {sql.DENSE} SELECT label, bin_index, n FROM dense"
)

WRITE_LIBSVM = f"SELECT bin_index || ' 1:' || n AS line FROM ({FILL_GAPS})"

READ_LIBSVM = f"WITH {sql.POINTS} SELECT bin_index, n FROM points"

UPSERT_TOPIC_SERIES = f"""
WITH {sql.SUBTOTALS}, {sql.ARCHIVE}, {sql.topic_posts("archive")},
added AS (
    SELECT label, date_trunc('hour', created_at) AS bin_start, sum(n_tags)::BIGINT AS n
    FROM topic_posts GROUP BY ALL)
SELECT label, bin_start, coalesce(hourly.n, 0) AS n_stored, coalesce(added.n, 0) AS n_added,
       n_stored + n_added AS n
FROM hourly FULL JOIN added USING (label, bin_start)
"""

TRAILING_BASELINE_SCORES = f"""
WITH {sql.SUBTOTALS}, {sql.DENSE}
SELECT now.label, now.bin_start, now.n, avg(earlier.n) AS baseline,
       (now.n - baseline) / sqrt(greatest(baseline, 1)) AS score, score >= 5 AS is_alert
FROM dense AS now JOIN dense AS earlier
  ON now.label = earlier.label AND now.bin_index - earlier.bin_index BETWEEN 1 AND 24
GROUP BY now.label, now.bin_start, now.n HAVING count(*) = 24
"""

SEASONAL_BASELINE_BURSTS = f"""
WITH {sql.SUBTOTALS}, {sql.DENSE}
SELECT label, bin_start, n, median(n) OVER (PARTITION BY label, hour(bin_start)) AS expected,
       (n + 1) / (expected + 1) AS ratio
FROM dense QUALIFY n >= 10 AND ratio >= 3
"""
