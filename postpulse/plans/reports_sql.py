"""DuckDB SQL equivalents of the queries in :mod:`postpulse.plans.reports`."""

from postpulse.plans import sql_parts as sql

NIGHT_TRENDING_WORDS = f"""
WITH {sql.ARCHIVE}, {sql.STOP_WORDS},
night_words AS (
    SELECT seq // 300 AS batch_id, unnest({sql.words()}) AS word
    FROM archive WHERE hour(created_at) < 5),
counts AS (
    SELECT window_id, word, count(*) AS n
    FROM (SELECT *, unnest(range(batch_id // 2, batch_id // 2 + 3)) AS window_id FROM night_words)
    WHERE batch_id BETWEEN 2 * window_id - 3 AND 2 * window_id - 1 AND {sql.IS_CONTENT_WORD}
    GROUP BY ALL)
SELECT window_id, {sql.rank("window_id")} AS rank, word, n,
       '(' || n || ',' || word || ')' AS report_line
FROM counts QUALIFY rank <= 10
"""

TOPIC_TIMELINE = f"""
WITH {sql.ARCHIVE}
SELECT batch_id, hour_key, count(*) AS n, hour_key || ', 3600,' || n || ',#superbowl' AS report_line
FROM (SELECT seq // 1000 AS batch_id, strftime(created_at, '%Y%m%d%H') AS hour_key,
             unnest({sql.words()}) AS word
      FROM archive)
WHERE lower(word) IN {sql.TOPIC_TAGS}
GROUP BY batch_id, hour_key
"""

TOPIC_TOP_WORDS = f"""
WITH {sql.ARCHIVE}, {sql.STOP_WORDS},
counts AS (
    SELECT seq // 1000 AS batch_id, word, count(*) AS n,
           strftime(arg_min(created_at, seq), '%Y%m%d%H') AS hour_key
    FROM (SELECT *, unnest({sql.TOKENS}) AS word FROM archive WHERE {sql.IS_ABOUT_TOPIC})
    WHERE {sql.IS_NOT_STOP_WORD} GROUP BY ALL)
SELECT batch_id, {sql.rank("batch_id")} AS rank, word, n, hour_key,
       concat_ws(',  ', n, word, hour_key) AS report_line
FROM counts QUALIFY rank <= 10
"""

TOPIC_ENTITIES = f"""
WITH {sql.ARCHIVE}, about_topic AS (FROM archive WHERE {sql.IS_ABOUT_TOPIC}),
{sql.mentions("about_topic", "line_id")}
SELECT line_id, pos, seq // 200 AS batch_id, surface AS entity, entity_type, 0::DOUBLE AS sentiment,
       surface || ', ' || entity_type || ' 0.0' AS report_line
FROM mentions JOIN about_topic USING (line_id)
"""
