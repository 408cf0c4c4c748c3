"""DuckDB SQL equivalents of the queries in :mod:`postpulse.plans.annotation`."""

from postpulse.plans import sql_parts as sql

ANNOTATE_POSTS = rf"""
WITH
terms AS (
    SELECT arrival_id, unnest(terms) AS term, unnest(range(len(terms)))::INT AS pos,
           unnest(regexp_split_to_array(replace(text, chr(10), ' '), '{sql.TERM}')) AS gap
    FROM (SELECT *, regexp_extract_all(text, '{sql.TERM}') AS terms FROM posts)),
capitalised AS (
    SELECT *, gap <> ' ' OR lag(pos) OVER in_post IS DISTINCT FROM pos - 1 AS begins
    FROM terms WHERE regexp_matches(term, '^\p{{Lu}}')
    WINDOW in_post AS (PARTITION BY arrival_id ORDER BY pos))
SELECT arrival_id, min(pos) AS pos, string_agg(term, ' ' ORDER BY pos) AS surface,
       count(*)::INT AS n_terms
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY arrival_id ORDER BY pos) AS run
      FROM capitalised)
GROUP BY arrival_id, run HAVING n_terms >= 2
"""

ANNOTATE = f"""
SELECT surface, count(*) AS n FROM ({ANNOTATE_POSTS})
WHERE lower(surface) NOT IN (SELECT lower(entity) FROM gazetteer) GROUP BY surface
"""

SPLIT_POST_SENTENCES = f"""
WITH {sql.SENTENCES} SELECT arrival_id, sentence_no, post_id, sentence FROM sentences
"""

SPLIT_SENTENCES = f"""
WITH {sql.POSTS}, {sql.SENTENCES}
SELECT post_day, count(*) AS n_sentences, avg(length(sentence)) AS mean_length
FROM sentences JOIN dated USING (arrival_id) GROUP BY post_day
"""

SENTENCE_SENTIMENT = f"""
WITH {sql.SENTIMENT} SELECT arrival_id, sentence_no, n_matches, sentiment_class FROM classes
"""

POST_SENTIMENT = f"WITH {sql.SENTIMENT} FROM scores"

MEAN_SENTIMENT = f"""
WITH {sql.SENTIMENT}
SELECT user_id, count(*) AS n_sentences, avg(sentiment_class) AS sentiment
FROM classes JOIN posts USING (arrival_id) WHERE user_id IS NOT NULL GROUP BY user_id
"""

TOPIC_SENTIMENT_TIMELINE = f"""
WITH {sql.POSTS}, {sql.SENTIMENT}
SELECT bin_start, count(*) AS n_posts, avg(sentiment) AS mean_sentiment,
       count(*) FILTER (sentiment > 2) AS n_positive, count(*) FILTER (sentiment < 2) AS n_negative
FROM dated JOIN scores USING (arrival_id) WHERE {sql.IS_ABOUT_TOPIC} GROUP BY bin_start
"""

ENTITY_MENTIONS = f"WITH {sql.mentions('posts')} FROM mentions"

MENTION_SENTIMENT = f"""
WITH {sql.mentions("posts")}, {sql.SENTIMENT}
SELECT arrival_id, pos, entity, entity_type, sentiment FROM mentions JOIN scores USING (arrival_id)
"""

DAILY_TOP_ENTITIES = f"""
WITH {sql.POSTS}, {sql.mentions("dated")}
SELECT post_day, entity_type,
       {sql.rank("post_day, entity_type", "n_mentions DESC, entity")} AS rank,
       entity, n_mentions, n_posts, n_authors
FROM (SELECT post_day, entity_type, entity, count(*) AS n_mentions,
             count(DISTINCT arrival_id) AS n_posts, count(DISTINCT user_id) AS n_authors
      FROM mentions JOIN dated USING (arrival_id) GROUP BY ALL)
QUALIFY rank <= 10
"""

ENTITY_COOCCURRENCE = f"""
WITH about_topic AS (FROM posts WHERE {sql.IS_ABOUT_TOPIC}), {sql.mentions("about_topic")},
held AS (
    SELECT *, count(*) OVER (PARTITION BY entity) AS n
    FROM (SELECT DISTINCT arrival_id, entity FROM mentions))
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(*) FROM about_topic) / (a.n * b.n) AS lift
FROM held AS a JOIN held AS b ON a.arrival_id = b.arrival_id AND a.entity < b.entity
GROUP BY a.entity, b.entity, a.n, b.n
"""
