"""Shared SQL expressions and common table expressions (CTEs) for the DuckDB queries.

The queries specify the expected results and favour clarity over scalability. They read the
standard tables as views and return timezone-naive UTC timestamps.
"""

TERM = r"[\p{L}\p{N}]+"
WHITE_SPACE = r" \t\n\v\f\r"
IS_ABOUT_TOPIC = "contains(translate(text, 'SUPERBOWL', 'superbowl'), 'superbowl')"
TOPIC_TAGS = """
    ('#superbowl2020', '#superbowl', '#superbowlliv', '#superbowlnaespn', '#superbowltf1')"""
NOISE_TOKENS = "['rt', 'c''est', 'c’est', ',', ':', '-', '?', '!', '', '&', '(', ')']"

TOKENS = """
    CASE WHEN text <> '' AND trim(text, ' ' || chr(10)) = '' THEN []
         ELSE string_split(rtrim(replace(text, chr(10), ' '), ' '), ' ') END"""


def words(text_expr: str = "text") -> str:
    """Build an expression that splits ``text_expr`` into a list of non-empty words."""
    return f"list_filter(string_split(replace({text_expr}, chr(10), ' '), ' '), lambda w: w <> '')"


def rank(partition_by: str, order_by: str = "n DESC, word") -> str:
    """Build a window expression for the 1-based row number within each partition."""
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})::INT"


HASHTAGS = f"list_filter({words('lower(text)')}, lambda w: starts_with(w, '#'))"

POSTS = """
all_posts AS (SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at) FROM posts),
dated AS (
    SELECT *, created_at::DATE AS post_day, date_trunc('hour', created_at) AS bin_start
    FROM all_posts WHERE text IS NOT NULL AND created_at IS NOT NULL)"""

POST_TOKENS = f"""{POSTS},
tokens AS (
    SELECT *, unnest(pieces) AS word, unnest(range(len(pieces)))::INT AS pos
    FROM (SELECT *, {TOKENS} AS pieces FROM all_posts))"""

PHRASE_MATCHES = f"""{POSTS},
phrase_matches AS (
    FROM (SELECT *, {words("lower(text)")} AS held FROM all_posts)
    JOIN (SELECT DISTINCT phrase, {words("lower(phrase)")} AS needed FROM track_phrases)
      ON len(needed) > 0 AND list_has_all(held, needed))"""

STOP_WORDS = f"""
stop AS (SELECT lower(unnest(regexp_extract_all(line, '[^{WHITE_SPACE}]+'))) AS word
         FROM stop_words),
stop_and_noise AS (SELECT word FROM stop UNION SELECT unnest({NOISE_TOKENS}))"""

IS_NOT_STOP_WORD = "lower(word) NOT IN (FROM stop)"
IS_CONTENT_WORD = "lower(word) NOT IN (FROM stop_and_noise)"


def _json_field(path: str, sql_type: str) -> str:
    json_types = "'VARCHAR'" if sql_type == "VARCHAR" else "'BIGINT', 'UBIGINT'"
    return (
        f"CASE WHEN json_type(doc, '$.{path}') IN ({json_types})"
        f" THEN try_cast(doc ->> '$.{path}' AS {sql_type}) END"
    )


ARCHIVE = rf"""
numbered AS (
    SELECT *, row_number() OVER (ORDER BY file_day, line_id) AS seq,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*[{{]') THEN line END AS doc
    FROM post_lines),
lines AS (
    SELECT *, {_json_field("id", "BIGINT")} AS post_id, {_json_field("text", "VARCHAR")} AS text,
           {_json_field("user.id", "BIGINT")} AS user_id, {_json_field("user.name", "VARCHAR")} AS user_name,
           {_json_field("delete.status.id", "BIGINT")} AS deleted_id,
           make_timestamp(epoch_us(try_strptime(
               regexp_extract(
                   doc ->> '$.created_at',
                   '^[A-Za-z]{{3}} (\w{{3}} \d\d \d\d:\d\d:\d\d [+-]\d{{4}} \d{{4}})$', 1),
               '%b %d %H:%M:%S %z %Y'))) AS created_at
    FROM numbered),
archive AS (FROM lines WHERE text IS NOT NULL AND created_at IS NOT NULL)"""


def topic_posts(source: str) -> str:
    """Build the ``topic_posts`` CTE: one row per post and matching label, with tag count ``n_tags``."""
    return f"""
topic_posts AS (
    SELECT source.*, label,
           len(list_filter({words("lower(text)")}, lambda w: list_contains(tags, w))) AS n_tags
    FROM {source} AS source
    JOIN (SELECT label, list(lower(tag)) AS tags FROM topic_tags GROUP BY label)
      ON list_has_any({words("lower(text)")}, tags))"""


HOURLY_TOPIC_COUNTS = f"""{POSTS}, {topic_posts("dated")},
hourly AS (SELECT label, bin_start, sum(n_tags)::BIGINT AS n FROM topic_posts GROUP BY ALL)"""


def hourly_tag_counts(source: str) -> str:
    """Build the ``hourly`` CTE: hourly counts of the default topic's tags in ``source``."""
    return f"""
hourly AS (
    SELECT '#superbowl' AS label, date_trunc('hour', created_at) AS bin_start, count(*) AS n
    FROM (SELECT created_at, unnest({words()}) AS word FROM {source})
    WHERE lower(word) IN {TOPIC_TAGS} GROUP BY ALL)"""


SUBTOTALS = """
subtotals AS (
    SELECT label, make_timestamp(epoch_us(bin_start)) AS bin_start, greatest(coalesce(n, 0), 0) AS n
    FROM series_counts),
hourly AS (
    SELECT label, date_trunc('hour', bin_start) AS bin_start, sum(n)::BIGINT AS n
    FROM subtotals GROUP BY ALL)"""

DENSE = """
dense AS (
    SELECT label, bin_start, date_diff('hour', first_hour, bin_start) AS bin_index,
           coalesce(n, 0) AS n, hourly.n IS NULL AS is_filled
    FROM (SELECT label, min(bin_start) AS first_hour,
                 unnest(generate_series(min(bin_start), max(bin_start), INTERVAL 1 HOUR))
                     AS bin_start
          FROM hourly GROUP BY label)
    LEFT JOIN hourly USING (label, bin_start))"""

DENSE_OVER_ALL_POSTS = """
dense AS (
    SELECT label, bin_start, epoch(bin_start) // 3600 AS bin_index, coalesce(n, 0) AS n
    FROM (SELECT label,
                 unnest((SELECT generate_series(min(bin_start), max(bin_start), INTERVAL 1 HOUR)
                                FROM dated)) AS bin_start
          FROM (SELECT DISTINCT label FROM hourly))
    LEFT JOIN hourly USING (label, bin_start))"""

# Each split threshold is scored as gain / spread. Cross-multiply to compare scores as exact integers.
FLAGGED = """
tallies AS (SELECT label, n, count(*)::HUGEINT AS weight FROM dense GROUP BY ALL),
sides AS (
    SELECT cut.label, cut.n AS cut,
           sum(bin.weight) FILTER (bin.n <= cut.n) AS low_size,
           sum(bin.weight * bin.n) FILTER (bin.n <= cut.n) AS low_sum,
           sum(bin.weight) FILTER (bin.n > cut.n) AS high_size,
           sum(bin.weight * bin.n) FILTER (bin.n > cut.n) AS high_sum
    FROM tallies AS cut JOIN tallies AS bin USING (label) GROUP BY ALL),
cuts AS (
    SELECT label, cut, high_sum * low_size - low_sum * high_size AS gap, gap * gap AS gain,
           low_size * high_size AS spread
    FROM sides WHERE high_size > 0),
best AS (
    SELECT label, max(cut) AS cut FROM cuts AS own
    WHERE NOT EXISTS (FROM cuts WHERE label = own.label AND gain * own.spread > own.gain * spread)
    GROUP BY label),
flagged AS (
    SELECT *, avg(n) OVER (PARTITION BY label, is_burst) AS center
    FROM (SELECT dense.*, coalesce(n > cut, false) AS is_burst
          FROM dense LEFT JOIN best USING (label)))"""

SILHOUETTES = """
groups AS (SELECT label, n, is_burst, count(*) AS weight FROM flagged GROUP BY ALL),
distances AS (
    SELECT own.*,
           sum(other.weight * (own.n - other.n) ^ 2) FILTER (own.is_burst = other.is_burst)
               / nullif(sum(other.weight) FILTER (own.is_burst = other.is_burst) - 1, 0) AS a,
           sum(other.weight * (own.n - other.n) ^ 2) FILTER (own.is_burst <> other.is_burst)
               / sum(other.weight) FILTER (own.is_burst <> other.is_burst) AS b
    FROM groups AS own JOIN groups AS other USING (label) GROUP BY ALL),
silhouettes AS (
    SELECT label, sum(weight)::BIGINT AS n_hours,
           sum(if(is_burst, weight, 0))::BIGINT AS n_burst_hours,
           sum(weight * if(a IS NULL, 0, (b - a) / greatest(a, b))) FILTER (b IS NOT NULL)
               / sum(weight) AS silhouette
    FROM distances GROUP BY label)"""

EPISODE_HOURS = """
episode_hours AS (
    SELECT label, bin_start, n, min(bin_start) OVER (PARTITION BY label, run) AS episode_start
    FROM (SELECT *, bin_index - row_number() OVER (PARTITION BY label ORDER BY bin_index) AS run
          FROM flagged WHERE is_burst))"""


def mentions(source: str, key: str = "arrival_id") -> str:
    """Build the ``mentions`` CTE: gazetteer entities matched in the text column of ``source``."""
    return f"""
names AS (
    SELECT list_transform(regexp_extract_all(entity, '{TERM}'), lambda t: lower(t)) AS name,
           entity, entity_type
    FROM gazetteer WHERE len(name) > 0
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY entity, entity_type) = 1),
term_runs AS (
    SELECT {key}, pos, terms[pos + 1 : pos + n_terms] AS run, n_terms
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(name)) FROM names)) AS n_terms
          FROM (SELECT {key}, regexp_extract_all(text, '{TERM}') AS terms,
                       unnest(range(len(terms)))::INT AS pos
                FROM {source}))
    WHERE pos + n_terms <= len(terms)),
matches AS (FROM term_runs JOIN names ON list_transform(run, lambda t: lower(t)) = name),
mentions AS (
    SELECT {key}, pos, array_to_string(run, ' ') AS surface, entity, entity_type FROM matches AS own
    WHERE NOT EXISTS (
        FROM matches
        WHERE {key} = own.{key} AND pos < own.pos + own.n_terms AND own.pos < pos + n_terms
          AND (n_terms > own.n_terms OR n_terms = own.n_terms AND pos < own.pos)))"""


SENTENCES = f"""
sentences AS (
    SELECT arrival_id, post_id, unnest(pieces) AS sentence,
           unnest(range(len(pieces)))::INT AS sentence_no
    FROM (SELECT *, list_filter(
                        list_transform(regexp_split_to_array(text, '[.!?]'), lambda piece:
                            regexp_replace(piece, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')),
                        lambda piece: piece <> '') AS pieces
          FROM posts))"""

SENTIMENT = f"""{SENTENCES},
weights AS (SELECT lower(word) AS term, max(weight) AS weight FROM lexicon GROUP BY ALL),
classes AS (
    SELECT arrival_id, post_id, sentence_no, count(weight)::INT AS n_matches,
           least(greatest(2 + coalesce(sum(weight), 0), 0), 4)::INT AS sentiment_class
    FROM sentences
    LEFT JOIN (SELECT arrival_id, sentence_no,
                      lower(unnest(regexp_extract_all(sentence, '{TERM}'))) AS term
               FROM sentences) USING (arrival_id, sentence_no)
    LEFT JOIN weights USING (term)
    GROUP BY ALL),
scores AS (
    SELECT arrival_id, post_id, count(*)::INT AS n_sentences, avg(sentiment_class) AS sentiment
    FROM classes GROUP BY ALL)"""

POINTS = r"""
points AS (
    SELECT line_id, file_name, split_part(trim(line, ' '), ' ', 1)::DOUBLE AS bin_index,
           coalesce(try_cast(split_part(trim(line, ' '), ':', 2) AS DOUBLE), 0) AS n
    FROM series_lines
    WHERE regexp_full_match(trim(line, ' '), '[0-9]+(\.[0-9]+)?( 1:[0-9]+(\.[0-9]+)?)?'))"""
