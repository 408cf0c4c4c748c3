"""DuckDB SQL equivalents of the queries in :mod:`postpulse.plans.topics`."""

from postpulse.plans import sql_parts as sql

COUNT_BY_HOUR = f"""
WITH {sql.POSTS}, {sql.hourly_tag_counts("dated")}
SELECT label, bin_start, 3600::BIGINT AS duration_s, n FROM hourly
"""

MULTI_TOPIC_TIMELINES = f"""
WITH {sql.HOURLY_TOPIC_COUNTS}
SELECT label, bin_start, sum(n_tags)::BIGINT AS n, count(*) AS n_posts,
       count(DISTINCT post_id) AS n_distinct_posts, n_posts / n_all AS share
FROM topic_posts JOIN (SELECT bin_start, count(*) AS n_all
                       FROM dated GROUP BY ALL) USING (bin_start)
GROUP BY label, bin_start, n_all
"""

TAG_KEYWORD_COVERAGE = f"""
WITH {sql.POSTS},
marked AS (
    SELECT post_day, {sql.IS_ABOUT_TOPIC} AS has_keyword,
           len(list_filter({sql.words()}, lambda w: lower(w) IN {sql.TOPIC_TAGS})) > 0 AS has_tag,
           contains(translate(text, 'SUPERBOWL', 'superbowl'), '#superbowl') AS is_near
    FROM dated)
SELECT post_day, count(*) AS n_posts, count(*) FILTER (has_keyword) AS n_keyword,
       count(*) FILTER (has_keyword AND has_tag) AS n_tagged,
       count(*) FILTER (is_near AND NOT has_tag) AS n_near_tag,
       n_keyword - n_tagged - n_near_tag AS n_plain, n_tagged / nullif(n_keyword, 0) AS coverage
FROM marked GROUP BY post_day
"""

TOPIC_DISTINCTIVE_WORDS = f"""
WITH {sql.STOP_WORDS}, {sql.topic_posts("posts")},
held AS (
    SELECT DISTINCT *
    FROM (SELECT arrival_id, unnest({sql.words("lower(text)")}) AS word FROM posts)
    WHERE {sql.IS_CONTENT_WORD} AND NOT starts_with(word, '#')),
sizes AS (
    SELECT label, count(*) AS inside, (SELECT count(text) FROM posts) - count(*) AS outside
    FROM topic_posts GROUP BY label),
counts AS (
    SELECT label, word, count(*) AS n_topic, n_all - n_topic AS n_other,
           (n_topic + 1) / (n_other + 1) AS ratio
    FROM topic_posts JOIN held USING (arrival_id)
    JOIN (SELECT word, count(*) AS n_all FROM held GROUP BY word) USING (word)
    GROUP BY label, word, n_all HAVING n_topic >= 3)
SELECT label, {sql.rank("label", "ratio DESC, word")} AS rank, word, n_topic, n_other,
       ratio * (outside + 2) / (inside + 2) AS lift
FROM counts JOIN sizes USING (label) QUALIFY rank <= 20
"""

TOPIC_LEAD_LAG = f"""
WITH {sql.HOURLY_TOPIC_COUNTS}, {sql.DENSE_OVER_ALL_POSTS},
pairs AS (
    SELECT a.label AS label_a, b.label AS label_b, bin_start, a.n,
           unnest(range(-6, 7))::INT AS lag_hours
    FROM dense AS a JOIN dense AS b USING (bin_start) WHERE a.label < b.label)
SELECT label_a, label_b, lag_hours, count(later.n) AS n_hours,
       nullif(corr(pairs.n, later.n), 'NaN') AS correlation
FROM pairs LEFT JOIN dense AS later
  ON later.label = label_b AND later.bin_start = pairs.bin_start + to_hours(lag_hours)
GROUP BY ALL
"""

SAMPLE_TOPIC_POSTS = f"""
WITH {sql.POSTS}, latest AS (FROM dated QUALIFY {sql.rank("post_id", "arrival_id DESC")} = 1),
{sql.topic_posts("latest")}
SELECT label, bin_start, {sql.rank("label, bin_start", "sha256(post_id::VARCHAR)")} AS sample_no,
       post_id, text, count(*) OVER (PARTITION BY label, bin_start) AS n_posts
FROM topic_posts QUALIFY sample_no <= 5
"""

DAILY_HASHTAG_COUNTS = f"""
WITH {sql.POSTS}, {sql.STOP_WORDS}
SELECT post_day, word AS hashtag, count(*) AS n, count(DISTINCT arrival_id) AS n_posts
FROM (SELECT *, unnest({sql.words()}) AS word FROM dated)
WHERE starts_with(word, '#') AND {sql.IS_NOT_STOP_WORD} GROUP BY ALL
"""

HASHTAG_COOCCURRENCE = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS n
    FROM (SELECT DISTINCT arrival_id, unnest({sql.HASHTAGS}) AS tag FROM posts))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       n_both / (a.n + b.n - n_both) AS jaccard
FROM held AS a JOIN held AS b ON a.arrival_id = b.arrival_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n HAVING n_both >= 2
"""

HASHTAG_COMMUNITIES = f"""
WITH RECURSIVE
links AS (
    SELECT unnest([tag_a, tag_b]) AS hashtag, unnest([tag_b, tag_a]) AS other
    FROM ({HASHTAG_COOCCURRENCE}) WHERE 10 * n_both >= n_a + n_b - n_both),
reachable AS (
    SELECT hashtag, hashtag AS target FROM links
    UNION
    SELECT reachable.hashtag, other FROM reachable JOIN links ON target = links.hashtag)
SELECT hashtag, min(target) AS community, count(DISTINCT target) AS community_size, n_links
FROM reachable JOIN (SELECT hashtag, count(*) AS n_links FROM links GROUP BY ALL) USING (hashtag)
GROUP BY hashtag, n_links
"""
