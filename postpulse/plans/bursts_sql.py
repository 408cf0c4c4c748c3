"""DuckDB SQL equivalents of the queries in :mod:`postpulse.plans.bursts`."""

from postpulse.plans import sql_parts as sql

_SERIES = f"{sql.SUBTOTALS}, {sql.DENSE}, {sql.FLAGGED}"

_TOPICS = f"""{sql.HOURLY_TOPIC_COUNTS}, {sql.DENSE}, {sql.FLAGGED}, {sql.EPISODE_HOURS},
placed AS (SELECT topic_posts.*, is_burst FROM topic_posts JOIN flagged USING (label, bin_start)),
in_episodes AS (
    SELECT topic_posts.*, episode_start
    FROM topic_posts JOIN episode_hours USING (label, bin_start))"""

_FLAGGED_BINS_QUERY = f"""{sql.DENSE}, {sql.FLAGGED}
SELECT label, bin_start, bin_index, n, is_burst, center FROM flagged"""

DETECT_TOPIC_BURSTS = (
    f"WITH {sql.ARCHIVE}, {sql.hourly_tag_counts('archive')}, {_FLAGGED_BINS_QUERY}"
)

DETECT_BURSTS = (
    f"WITH {sql.POSTS}, {sql.hourly_tag_counts('dated')}, {_FLAGGED_BINS_QUERY}"
)

FLAG_SERIES_BURSTS = (
    f"WITH {_SERIES} SELECT label, bin_start, n, is_burst, center FROM flagged"
)

_LEVELS = """
levels AS (
    SELECT label, avg(n) FILTER (NOT is_burst) AS low_center,
           avg(n) FILTER (is_burst) AS high_center
    FROM flagged GROUP BY label)"""

FLAG_BURSTS = f"""
WITH {_SERIES}, {_LEVELS}
SELECT label, bin_start, n, low_center, high_center
FROM flagged JOIN levels USING (label) WHERE is_burst
"""

SERIES_SILHOUETTE = f"""
WITH {_SERIES}, {_LEVELS}, {sql.SILHOUETTES}
SELECT label, n_hours, n_burst_hours, low_center, high_center, silhouette
FROM levels JOIN silhouettes USING (label)
"""

BURST_EPISODES = f"""
WITH {_SERIES}, {_LEVELS}, {sql.EPISODE_HOURS}
SELECT label, {sql.rank("label", "episode_start")} AS episode_no, episode_start,
       max(bin_start) + INTERVAL 1 HOUR AS episode_end, sum(n)::BIGINT AS n, max(n) AS peak_n,
       first(bin_start ORDER BY n DESC, bin_start) AS peak_start, sum(n - low_center) AS excess
FROM episode_hours JOIN levels USING (label) GROUP BY label, episode_start
"""

_HASHTAGS = f"""{sql.POSTS},
hourly AS (
    SELECT label, bin_start, count(*) AS n
    FROM (SELECT bin_start, unnest({sql.HASHTAGS}) AS label FROM dated) GROUP BY label, bin_start
    QUALIFY sum(n) OVER (PARTITION BY label) >= 10),
{sql.DENSE_OVER_ALL_POSTS}, {sql.FLAGGED}"""

HASHTAG_BURST_SCAN = f"""
WITH {_HASHTAGS}
SELECT label AS hashtag, sum(n)::BIGINT AS n, count(*) FILTER (is_burst) AS n_burst_hours,
       sum(n) FILTER (is_burst) / sum(n) AS burst_share,
       min(bin_start) FILTER (is_burst) AS first_burst,
       max(n) AS peak_n, first(bin_start ORDER BY n DESC, bin_start) AS peak_start
FROM flagged GROUP BY label HAVING n_burst_hours > 0
"""

DISCOVER_EVENTS = f"""
WITH RECURSIVE {_HASHTAGS}, {sql.EPISODE_HOURS},
hours AS (
    SELECT *, dense_rank() OVER (ORDER BY label, episode_start) AS episode
    FROM episode_hours WHERE label <> '#'),
held AS (
    SELECT DISTINCT arrival_id, episode
    FROM (SELECT *, unnest({sql.HASHTAGS}) AS label FROM dated)
    JOIN hours USING (label, bin_start)),
links AS (
    SELECT a.episode, b.episode AS other FROM held AS a JOIN held AS b USING (arrival_id)
    GROUP BY ALL HAVING count(*) >= 2),
reachable AS (
    SELECT episode, episode AS target FROM hours
    UNION
    SELECT reachable.episode, other FROM reachable JOIN links ON target = links.episode),
episodes AS (
    SELECT label, episode_start, max(bin_start) AS last_hour, sum(n) AS size,
           (SELECT min(target) FROM reachable WHERE episode = hours.episode) AS event
    FROM hours GROUP BY label, episode_start, episode)
SELECT min(episode_start) AS event_start, max(last_hour) + INTERVAL 1 HOUR AS event_end,
       first(label ORDER BY size DESC, label) AS hashtag, count(DISTINCT label) AS n_hashtags,
       sum(size)::BIGINT AS n
FROM episodes GROUP BY event HAVING n >= 10
"""

BURST_TOP_WORDS = f"""
WITH {_TOPICS}, {sql.STOP_WORDS},
counts AS (
    SELECT label, episode_start, word, count(*) AS n
    FROM (SELECT *, unnest({sql.words()}) AS word FROM in_episodes)
    WHERE {sql.IS_CONTENT_WORD} AND NOT starts_with(word, '#') GROUP BY ALL)
SELECT label, episode_start, {sql.rank("label, episode_start")} AS rank, word, n
FROM counts QUALIFY rank <= 10
"""

BURST_ENTITIES = f"""
WITH {_TOPICS}, {sql.mentions("posts")}
SELECT label, entity, entity_type, count(*) FILTER (is_burst) AS n_burst,
       count(*) FILTER (NOT is_burst) AS n_calm
FROM placed JOIN mentions USING (arrival_id) GROUP BY ALL
"""

BURST_TOP_TEXTS = f"""
WITH {_TOPICS}
SELECT label, episode_start,
       {sql.rank("label, episode_start", "n_posts DESC, first_at, text")} AS rank,
       text, n_posts, first_at
FROM (SELECT label, episode_start, text, count(DISTINCT post_id) AS n_posts,
             min(created_at) AS first_at
      FROM in_episodes GROUP BY ALL)
QUALIFY rank <= 3
"""

BURST_AUTHOR_CONCENTRATION = f"""
WITH {_TOPICS}
SELECT label, episode_start, sum(n)::BIGINT AS n_posts, count(user_id) AS n_authors,
       first(user_id ORDER BY n DESC, user_id) FILTER (user_id IS NOT NULL) AS top_user_id,
       max(n) FILTER (user_id IS NOT NULL) / sum(n) AS top_share
FROM (SELECT label, episode_start, user_id, count(*) AS n
      FROM in_episodes GROUP BY ALL) GROUP BY ALL
"""

BURST_SENTIMENT_SHIFT = f"""
WITH {_TOPICS}, {sql.SENTIMENT}
SELECT label, is_burst, count(*) AS n_posts, avg(sentiment) AS mean_sentiment
FROM placed LEFT JOIN scores USING (arrival_id) GROUP BY ALL
"""
