"""Parse raw JSON lines into typed posts, assigning a rejection reason to all other lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.clock import parse_created_at

POST_COLUMNS = ("post_id", "created_at", "user_id", "user_name", "text")

LINE_SCHEMA = """
    id: BIGINT, created_at: STRING, text: STRING, user: STRUCT<id: BIGINT, name: STRING>,
    delete: VARIANT, limit: STRING
"""
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A STRING field coerces any JSON value to text, so the few values that look like non-string JSON
# are reparsed as VARIANT to check their type. The VARIANT value itself is never used, because
# Spark decodes VARIANT strings with the platform's default charset.
_NON_STRING_JSON_PATTERN = r'\A([\[{]|(true|false|[-+.eE0-9]+|"-?Infinity")\z)'
_VARIANT_SCHEMA = "text VARIANT, user STRUCT<name: VARIANT>"


def _string_field_sql(field: str) -> str:
    return f"""
        CASE WHEN _record.{field} IS NULL THEN NULL
             WHEN _record.{field} NOT RLIKE r'{_NON_STRING_JSON_PATTERN}'
               OR schema_of_variant(from_json(line, '{_VARIANT_SCHEMA}').{field}) = 'STRING'
             THEN _record.{field} END"""


_FIELDS = f"""
    _record.id AS post_id,
    _record.created_at AS written_time,
    _time AS created_at,
    _record.user.id AS user_id,
    {_string_field_sql("user.name")} AS user_name,
    {_string_field_sql("text")} AS text,
    _record.delete IS NOT NULL AND NOT is_variant_null(_record.delete)
        OR _record.limit IS NOT NULL AS is_notice,
    from_json(to_json(_record.delete), 'status STRUCT<id: BIGINT>').status.id AS deleted_id
"""

_REJECT_REASON = r"""
    CASE WHEN text IS NOT NULL AND created_at IS NOT NULL THEN NULL
         WHEN line RLIKE r'\A\s*\z' THEN 'blank'
         WHEN _record IS NULL THEN 'not_json'
         WHEN is_notice THEN 'notice'
         WHEN text IS NULL THEN 'no_text'
         ELSE 'bad_time' END
"""


def classify_lines(lines_df: DataFrame, require_id: bool = False) -> DataFrame:
    """Parse the ``line`` column of a batch or streaming DataFrame, keeping all rows.

    A valid post is one complete JSON object with a string ``text`` and a parseable ``created_at``.
    Adds :data:`POST_COLUMNS`, ``written_time`` (the raw timestamp), ``is_notice``, ``deleted_id``
    (for delete notices) and ``reason``: null for a valid post, otherwise blank, not_json, notice,
    no_text or bad_time. With ``require_id``, posts without an ID are also rejected, as no_id.
    """
    # Spark's JSON parser ignores anything after the first value. To detect trailing text, wrap the
    # line in an array with a final sentinel element and check that the sentinel is parsed too.
    wrapped_line = F.concat(F.lit("["), "line", F.lit(',{"end_of_line":true}]'))
    schema = f"ARRAY<STRUCT<{LINE_SCHEMA}, end_of_line: BOOLEAN>>"
    record = F.expr(
        "if(size(_items) = 2 AND get(_items, 1).end_of_line, get(_items, 0), NULL)"
    )
    reject_reason = F.expr(_REJECT_REASON)
    if require_id:
        reject_reason = F.coalesce(
            reject_reason, F.when(F.col("post_id").isNull(), "no_id")
        )
    # The explode and inline generators block predicate pushdown, so both parsing steps are
    # evaluated once per line regardless of how their columns are used downstream.
    return (
        lines_df.withColumn(
            "_items",
            F.explode(F.array(F.from_json(wrapped_line, schema, _STRICT_JSON))),
        )
        .withColumn("_record", record)
        .withColumn("_time", parse_created_at("_record.created_at"))
        .selectExpr("*", f"inline(array(struct({_FIELDS})))")
        .withColumn("reason", reject_reason)
        .drop("_items", "_record", "_time")
    )


def is_post() -> Column:
    """Return whether a classified line is a valid post."""
    return F.col("reason").isNull()


def is_malformed() -> Column:
    """Return whether a classified line is malformed. Blank keep-alive lines and notices are not."""
    return F.coalesce(~F.col("reason").isin("blank", "notice"), F.lit(False))


def parse_posts(lines_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return valid posts with typed columns. With ``strict``, a malformed line fails the job."""
    predicate = is_post()
    if strict:
        error_message = F.concat(
            F.lit("malformed line ("), "reason", F.lit("): "), "line"
        )
        predicate = F.when(is_malformed(), F.raise_error(error_message)).otherwise(
            predicate
        )
    passthrough_cols = [name for name in lines_df.columns if name != "line"]
    return (
        classify_lines(lines_df)
        .where(predicate)
        .select(*passthrough_cols, *POST_COLUMNS)
    )


def parse_reposts(lines_df: DataFrame) -> DataFrame:
    """Parse reposts, adding the embedded original post as a ``source`` struct.

    Both the repost and the original must be valid posts with an ID.
    """

    def parse_retweeted_status(sql_type: str) -> Column:
        return F.from_json("line", f"retweeted_status {sql_type}")["retweeted_status"]

    passthrough_cols = [name for name in lines_df.columns if name != "line"]
    reposts_df = (
        classify_lines(lines_df, require_id=True)
        .where(
            is_post() & parse_retweeted_status("STRUCT<id: BIGINT>")["id"].isNotNull()
        )
        .select(
            F.struct(*passthrough_cols, *POST_COLUMNS).alias("repost"),
            parse_retweeted_status("STRING").alias("line"),
        )
    )
    return parse_posts(reposts_df).select(
        "repost.*", F.struct(*POST_COLUMNS).alias("source")
    )


def rejected_line() -> Column:
    """Return the raw line for rejected rows, and null for posts to avoid duplicating their data."""
    return F.when(~is_post(), F.col("line")).alias("line")
