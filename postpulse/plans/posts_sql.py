"""DuckDB SQL equivalents of the queries in :mod:`postpulse.plans.posts`."""

from postpulse.plans import sql_parts as sql

TOKENIZE_POSTS = f"""
WITH {sql.POST_TOKENS}
SELECT arrival_id, pos, post_id, word, strftime(created_at, '%Y%m%d%H') AS hour_key FROM tokens
"""

DESCRIBE_POSTS = f"""
WITH {sql.POSTS}
SELECT arrival_id, post_id,
       coalesce(user_name, 'null') || ' says at ' || strftime(created_at, '%-d %b %Y %H:%M:%S GMT')
       || ' the following: ' || replace(text, chr(10), ' ') AS description
FROM all_posts
"""

TRACK_PHRASE_POSTS = f"""
WITH {sql.PHRASE_MATCHES}
SELECT arrival_id, post_id, created_at, text, count(*)::INT AS n_phrases,
       min(phrase) AS first_phrase
FROM phrase_matches GROUP BY ALL
"""

FILTER_TRACK = (
    f"WITH {sql.PHRASE_MATCHES} SELECT arrival_id, phrase FROM phrase_matches"
)

PROJECT_POSTS = """
SELECT arrival_id, replace(text, chr(10), ' ') AS text,
       strftime(timezone('Europe/Paris', created_at), '%Y%m%d%H') AS hour_key
FROM posts
"""

FILTER_HOURS = f"WITH {sql.POSTS} FROM all_posts WHERE hour(created_at) < 5"

FILTER_KEYWORD = f"WITH {sql.POSTS} FROM all_posts WHERE {sql.IS_ABOUT_TOPIC}"

FLATTEN_NEWLINES = """
SELECT arrival_id, replace(text, chr(10), ' ') AS text
FROM posts WHERE contains(posts.text, chr(10))
"""

HOUR_KEY = f"""
WITH {sql.POSTS}
SELECT strftime(created_at, '%Y%m%d%H') AS hour_key, count(*) AS n_posts FROM all_posts GROUP BY ALL
"""

SPLIT_WORDS = f"""
SELECT n_tokens, count(*) AS n_posts
FROM (SELECT len({sql.TOKENS})::INT AS n_tokens FROM posts WHERE text IS NOT NULL) GROUP BY ALL
"""

TOKENIZE = f"""
WITH {sql.POST_TOKENS}
SELECT arrival_id, pos, word, created_at FROM tokens
"""

WRITE_RESULTS = "FROM posts"
