"""DuckDB SQL equivalents of the queries in :mod:`postpulse.plans.archive`."""

from postpulse.plans import sql_parts as sql

INGEST_POST_ARCHIVE = f"""
WITH {sql.ARCHIVE}
SELECT line_id, post_id, created_at, created_at::DATE AS post_day, user_id, user_name, text
FROM archive
"""

MERGE_ARCHIVE_INTO_POSTS = f"""
WITH {sql.ARCHIVE}, {sql.POSTS},
kept AS (FROM all_posts QUALIFY {sql.rank("post_id", "arrival_id DESC")} = 1),
delivered AS (FROM archive WHERE post_id IS NOT NULL QUALIFY {sql.rank("post_id", "seq DESC")} = 1),
merged AS (
    SELECT post_id, created_at, user_id, user_name, text, 'stored' AS origin
    FROM kept ANTI JOIN delivered USING (post_id)
    UNION ALL
    SELECT post_id, created_at, user_id, user_name, text,
           if(post_id IN (SELECT post_id FROM kept), 'updated', 'inserted')
    FROM delivered)
FROM merged ANTI JOIN lines ON merged.post_id = deleted_id
"""

ARCHIVE_QUALITY_REPORT = f"""
WITH {sql.ARCHIVE},
kinds AS (
    SELECT *, CASE WHEN regexp_full_match(line, '[{sql.WHITE_SPACE}]*') THEN 'blank'
                   WHEN doc IS NULL THEN 'not_json'
                   WHEN json_type(doc, '$.delete') <> 'NULL' OR json_type(doc, '$.limit') <> 'NULL'
                        THEN 'notice'
                   WHEN text IS NULL THEN 'no_text'
                   WHEN created_at IS NULL THEN 'bad_time' ELSE 'post' END AS kind
    FROM lines),
copies AS (SELECT *, {sql.rank("kind, post_id", "seq")} AS copy_no FROM kinds),
days AS (
    SELECT unnest(generate_series(min(file_day), max(file_day), INTERVAL 1 DAY))::DATE AS file_day
    FROM post_lines)
SELECT file_day, count(kind) = 0 AS is_missing, count(kind) AS n_lines,
       count(*) FILTER (kind = 'blank') AS n_blank,
       count(*) FILTER (kind = 'not_json') AS n_not_json,
       count(*) FILTER (kind = 'notice') AS n_notices,
       count(*) FILTER (kind = 'no_text') AS n_no_text,
       count(*) FILTER (kind = 'bad_time') AS n_bad_time,
       count(*) FILTER (kind = 'post') AS n_posts,
       count(*) FILTER (kind = 'post' AND created_at::DATE < file_day) AS n_late,
       count(post_id) FILTER (kind = 'post' AND copy_no > 1) AS n_repeats
FROM days LEFT JOIN copies USING (file_day) GROUP BY file_day
"""

ASSIGN_ARCHIVE_BATCHES = """
SELECT line_id, (dense_rank() OVER (ORDER BY file_day) - 1)::INT AS source_no,
       row_number() OVER (PARTITION BY file_day ORDER BY line_id) AS line_no,
       row_number() OVER (ORDER BY file_day, line_id) AS seq,
       (seq - 1) // 1000 AS full_batch_id, seq // 1000 AS batch_id,
       batch_id = count(*) OVER () // 1000 AS is_tail
FROM post_lines
"""

ARRIVAL_LATENESS_PROFILE = f"""
WITH {sql.POSTS},
arrivals AS (
    SELECT created_at::DATE AS post_day,
           epoch_us(max(created_at) OVER earlier) - epoch_us(created_at) AS lateness_us,
           unnest([0, 60, 600, 3600, 7200, 86400])::BIGINT AS allowance_s
    FROM all_posts WHERE created_at IS NOT NULL
    WINDOW earlier AS (ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT post_day, allowance_s, count(*) AS n_posts,
       count(*) FILTER (lateness_us > allowance_s * 1000000) AS n_late,
       n_late / n_posts AS late_share
FROM arrivals GROUP BY post_day, allowance_s
"""

SCAN_LINES = r"""
SELECT file_day, row_number() OVER (PARTITION BY file_day ORDER BY line_id) AS line_no,
       regexp_replace(line, '[\r\n]', chr(9), 'g') AS line
FROM post_lines
"""

PARSE_POSTS = f"""
WITH {sql.ARCHIVE}
SELECT line_id, file_day, post_id, created_at, user_id, user_name, text FROM archive
"""

PARSE_CREATED_AT = f"""
WITH {sql.ARCHIVE}
SELECT line_id, doc ->> '$.created_at' AS written_time, created_at FROM lines
"""

UNION_ARCHIVES = f"""
WITH {sql.ARCHIVE}, {sql.POSTS}
SELECT 0 AS source_no, created_at::DATE AS post_day, count(*) AS n_posts FROM archive GROUP BY ALL
UNION ALL
SELECT 1, post_day, count(*) FROM dated GROUP BY ALL
"""

ASSIGN_BATCHES = """
SELECT arrival_id, row_number() OVER (ORDER BY arrival_id) AS seq, (seq - 1) // 300 AS batch_id,
       batch_id = (count(*) OVER () - 1) // 300 AS is_tail
FROM posts
"""
