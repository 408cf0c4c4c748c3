"""DuckDB SQL equivalents of the queries in :mod:`postpulse.plans.words`."""

from postpulse.plans import sql_parts as sql

_WORDS = f"""{sql.POST_TOKENS}, {sql.STOP_WORDS},
dated_words AS (SELECT *, unnest({sql.words()}) AS word FROM dated),
content AS (FROM dated_words WHERE {sql.IS_CONTENT_WORD}),
lowered AS (SELECT * REPLACE (lower(word) AS word) FROM content)"""

VOCABULARY_RANKING = f"""
WITH {_WORDS}
SELECT word, n, row_number() OVER ranked AS rank,
       sum(n) OVER ranked / sum(n) OVER () AS cumulative_share
FROM (SELECT word, count(*) AS n FROM tokens WHERE {sql.IS_CONTENT_WORD} GROUP BY word)
WINDOW ranked AS (ORDER BY n DESC, word)
"""

SLIDING_WORD_COUNTS = f"""
WITH {_WORDS}
SELECT window_end - INTERVAL 3 HOUR AS window_start, window_end, word, count(*) AS n
FROM (SELECT word, bin_start + to_hours(unnest([1, 2, 3])) AS window_end FROM content)
WHERE hour(window_end) % 2 = 0 GROUP BY ALL
"""

LOCAL_NIGHT_WORDS = f"""
WITH {_WORDS},
counts AS (
    SELECT (in_paris + INTERVAL 1 HOUR)::DATE AS night, word, count(*) AS n,
           strftime(arg_min(in_paris, created_at), '%Y%m%d%H') AS first_hour_key
    FROM (SELECT *, timezone('Europe/Paris', timezone('UTC', created_at)) AS in_paris FROM content)
    WHERE hour(in_paris) IN (23, 0, 1, 2, 3, 4) GROUP BY ALL)
SELECT night, {sql.rank("night")} AS rank, word, n, first_hour_key FROM counts QUALIFY rank <= 10
"""

TOPIC_TOP_PHRASES = f"""
WITH {_WORDS},
runs AS (
    SELECT post_day, n_words, words[start : start + n_words - 1] AS run
    FROM (SELECT *, unnest(range(1, len(words) - n_words + 2)) AS start
          FROM (SELECT post_day, {sql.words("lower(text)")} AS words, unnest([2, 3]) AS n_words
                FROM dated WHERE {sql.IS_ABOUT_TOPIC}))),
counts AS (
    SELECT post_day, n_words, array_to_string(run, ' ') AS phrase, count(*) AS n FROM runs
    WHERE run[1] NOT IN (FROM stop_and_noise) AND run[-1] NOT IN (FROM stop_and_noise)
    GROUP BY post_day, n_words, run)
SELECT post_day, n_words, {sql.rank("post_day, n_words", "n DESC, phrase")} AS rank, phrase, n
FROM counts QUALIFY rank <= 10
"""

RISING_WORDS = f"""
WITH {_WORDS},
counts AS (SELECT bin_start, word, count(*) AS n FROM lowered GROUP BY ALL),
changes AS (
    SELECT now.*, coalesce(earlier.n, 0) AS n_before, (now.n + 1) / (n_before + 1) AS growth
    FROM counts AS now LEFT JOIN counts AS earlier
      ON earlier.word = now.word AND earlier.bin_start = now.bin_start - INTERVAL 1 HOUR)
SELECT bin_start, {sql.rank("bin_start", "growth DESC, n DESC, word")} AS rank, word, n, n_before,
       growth
FROM changes WHERE n >= 3 AND n > n_before QUALIFY rank <= 10
"""

NIGHT_DAY_WORD_CONTRAST = f"""
WITH {_WORDS}
SELECT *, ((n_night + 1) / (sum(n_night) OVER () + 2)) / ((n_day + 1) / (sum(n_day) OVER () + 2))
          AS night_lift
FROM (SELECT word, count(*) FILTER (hour(created_at) < 5) AS n_night,
             count(*) FILTER (hour(created_at) >= 5) AS n_day
      FROM lowered GROUP BY word)
QUALIFY n_night + n_day >= 10
"""

STOP_WORD_CANDIDATES = f"""
WITH {_WORDS}
SELECT row_number() OVER (ORDER BY n_hours DESC, n DESC, word)::INT AS rank, *,
       n_hours / (SELECT count(DISTINCT bin_start) FROM dated) AS hour_share
FROM (SELECT word, count(*) AS n, count(DISTINCT bin_start) AS n_hours
      FROM lowered WHERE word[1] NOT IN ('#', '@') GROUP BY word)
QUALIFY rank <= 100
"""

TOPIC_WORDS = f"""
WITH {_WORDS},
counts AS (
    SELECT created_at::DATE AS post_day, word, count(*) AS n,
           strftime(min(created_at), '%Y%m%d%H') AS hour_key
    FROM tokens WHERE {sql.IS_ABOUT_TOPIC} AND created_at IS NOT NULL AND {sql.IS_NOT_STOP_WORD}
    GROUP BY ALL)
SELECT post_day, {sql.rank("post_day")} AS rank, word, n, hour_key FROM counts QUALIFY rank <= 10
"""

TRENDING_WORDS = f"""
WITH {_WORDS},
batches AS (SELECT arrival_id, row_number() OVER (ORDER BY arrival_id) // 300 AS batch_id
            FROM posts),
windows AS (SELECT *, unnest(range(batch_id // 2, batch_id // 2 + 3)) AS window_id FROM batches),
counts AS (
    SELECT window_id, word, count(*) AS n FROM content JOIN windows USING (arrival_id)
    WHERE batch_id BETWEEN 2 * window_id - 3 AND 2 * window_id - 1 AND hour(created_at) < 5
    GROUP BY ALL)
SELECT window_id, {sql.rank("window_id")} AS rank, word, n FROM counts QUALIFY rank <= 10
"""

COUNT_WORDS = (
    f"WITH {_WORDS} SELECT post_day, word, count(*) AS n FROM dated_words GROUP BY ALL"
)

COUNT_WORDS_WITH_HOUR = f"""
WITH {_WORDS}
SELECT word, count(*) AS n, strftime(arg_min(created_at, arrival_id), '%Y%m%d%H') AS hour_key
FROM dated_words GROUP BY word
"""

SORT_BY_COUNT = f"""
WITH {_WORDS} SELECT word, count(*) AS n FROM tokens GROUP BY word ORDER BY n DESC, word
"""

TOP_K = f"""
WITH {_WORDS}
SELECT post_day, {sql.rank("post_day")} AS rank, word, n
FROM (SELECT post_day, word, count(*) AS n FROM content GROUP BY ALL) QUALIFY rank <= 10
"""

FORMAT_REPORT = f"""
SELECT post_day, rank, concat_ws(',  ', n, word, hour_key) AS report_line FROM ({TOPIC_WORDS})
"""

DROP_WORDS = f"""
WITH {_WORDS} SELECT word, count(*) AS n FROM tokens WHERE {sql.IS_NOT_STOP_WORD} GROUP BY word
"""

KEEP_WORDS = f"""
WITH {_WORDS}
SELECT arrival_id, pos, word FROM tokens WHERE lower(word) IN (SELECT lower(tag) FROM topic_tags)
"""

FILTER_HASHTAGS = f"""
WITH {_WORDS}
SELECT arrival_id, pos, word FROM tokens WHERE starts_with(word, '#') AND {sql.IS_NOT_STOP_WORD}
"""

EQUALS_IGNORE_CASE = f"""
WITH {_WORDS} SELECT word, count(*) AS n FROM tokens WHERE lower(word) = '#superbowl' GROUP BY word
"""

_LISTED_WORD_COUNTS = """
SELECT word, coalesce(n, 0) AS n
FROM (SELECT DISTINCT lower(word) AS word FROM listed)
LEFT JOIN (SELECT lower(word) AS word, count(*) AS n FROM tokens GROUP BY ALL) USING (word)
"""

READ_WORD_LIST = f"WITH {_WORDS}, listed(word) AS (FROM stop) {_LISTED_WORD_COUNTS}"

WORD_LIST = f"WITH {_WORDS}, listed(word) AS (SELECT unnest({sql.NOISE_TOKENS})) {_LISTED_WORD_COUNTS}"

UNION_WORD_LISTS = (
    f"WITH {_WORDS}, listed(word) AS (FROM stop_and_noise) {_LISTED_WORD_COUNTS}"
)
