"""DuckDB SQL for the final results of the queries in :mod:`postpulse.plans.streams`."""

from postpulse.plans import sql_parts as sql

STREAM_INGEST_POSTS = f"""
WITH {sql.ARCHIVE}
SELECT DISTINCT post_id, created_at, text, created_at::DATE AS post_day
FROM archive WHERE post_id IS NOT NULL
"""

STREAM_TOPIC_TIMELINES = f"""
WITH {sql.ARCHIVE}, {sql.topic_posts("archive")}
SELECT label, time_bucket(INTERVAL 10 MINUTE, created_at) AS bin_start, 600::BIGINT AS duration_s,
       sum(n_tags)::BIGINT AS n, count(*) AS n_posts
FROM topic_posts GROUP BY ALL
"""

STREAM_TRENDING_WORDS = f"""
WITH {sql.POSTS}, {sql.STOP_WORDS},
windows AS (
    SELECT text, time_bucket(INTERVAL 10 MINUTE, created_at) + to_minutes(unnest([10, 20, 30]))
                 AS window_end
    FROM dated WHERE hour(created_at) < 5),
counts AS (
    SELECT window_end, word, count(*) AS n
    FROM (SELECT *, unnest({sql.words()}) AS word FROM windows)
    WHERE minute(window_end) % 20 = 0 AND {sql.IS_CONTENT_WORD} GROUP BY ALL)
SELECT window_end - INTERVAL 30 MINUTE AS window_start, window_end,
       {sql.rank("window_end")} AS rank,
       word, n
FROM counts QUALIFY rank <= 10
"""

STREAM_TOPIC_WORDS_PER_FILE = f"""
WITH {sql.ARCHIVE}, {sql.STOP_WORDS},
counts AS (
    SELECT file_day, word, count(*) AS n, min(strftime(created_at, '%Y%m%d%H')) AS hour_key
    FROM (SELECT *, unnest({sql.TOKENS}) AS word FROM archive WHERE {sql.IS_ABOUT_TOPIC})
    WHERE {sql.IS_NOT_STOP_WORD} GROUP BY ALL)
SELECT file_day, {sql.rank("file_day")} AS rank, word, n, hour_key FROM counts QUALIFY rank <= 10
"""

STREAM_ENTITY_SENTIMENT = f"""
WITH about_topic AS (FROM posts WHERE {sql.IS_ABOUT_TOPIC}), {sql.mentions("about_topic")},
{sql.SENTIMENT}
SELECT entity, entity_type, count(*) AS n_mentions, avg(sentiment) AS mean_sentiment
FROM mentions JOIN scores USING (arrival_id) GROUP BY ALL
"""

STREAM_TRACK_PHRASES = f"""
WITH {sql.PHRASE_MATCHES}
SELECT phrase, date_trunc('hour', created_at) AS bin_start, count(*) AS n_posts,
       max(created_at) AS last_at
FROM phrase_matches WHERE created_at IS NOT NULL GROUP BY ALL
"""

STREAM_BURST_ALERTS = f"""
WITH {sql.HOURLY_TOPIC_COUNTS}
SELECT now.*, coalesce(sum(earlier.n), 0)::BIGINT AS n_before
FROM hourly AS now LEFT JOIN hourly AS earlier
  ON now.label = earlier.label
     AND date_diff('hour', earlier.bin_start, now.bin_start) BETWEEN 1 AND 24
GROUP BY now.label, now.bin_start, now.n HAVING now.n >= 5 AND 4 * now.n >= n_before
"""

_HASHTAG_USES = f"""{sql.POSTS},
uses AS (SELECT user_id, created_at, unnest({sql.HASHTAGS}) AS hashtag FROM dated)"""

STREAM_HASHTAG_SPELLS = f"""
WITH {_HASHTAG_USES},
moments AS (
    SELECT hashtag, created_at, count(*) AS n,
           coalesce(created_at > lag(created_at) OVER in_time + INTERVAL 30 MINUTE, true) AS begins
    FROM uses
    GROUP BY hashtag, created_at WINDOW in_time AS (PARTITION BY hashtag ORDER BY created_at))
SELECT hashtag, min(created_at) AS first_at, max(created_at) AS last_at, sum(n)::BIGINT AS n
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY hashtag ORDER BY created_at) AS spell
      FROM moments)
GROUP BY hashtag, spell HAVING sum(n) >= 5
"""

STREAM_EMERGING_HASHTAGS = f"""
WITH {_HASHTAG_USES}
SELECT hashtag, min(first_use) AS first_at, list(first_use ORDER BY first_use)[10] AS reached_at,
       (epoch_us(reached_at) - epoch_us(first_at)) // 1000000 AS seconds_to_reach
FROM (SELECT hashtag, min(created_at) AS first_use FROM uses
      WHERE user_id IS NOT NULL GROUP BY hashtag, user_id)
GROUP BY hashtag HAVING count(*) >= 10
"""

STREAM_POSTS = f"""
WITH {sql.ARCHIVE}
SELECT file_day, count(*) AS n_posts FROM archive GROUP BY file_day
"""

PER_BATCH = f"WITH {sql.POSTS}, {sql.hourly_tag_counts('dated')} FROM hourly"
