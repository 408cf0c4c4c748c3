"""Format templates for report lines."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Downstream tools parse these lines, so whitespace is significant. Placeholders are column names.
TRENDING_WORDS = "({n},{word})"
TIMELINE = "{hour_key}, {duration_s},{n},{label}"
TOPIC_WORDS = "{n},  {word},  {hour_key}"
MENTIONS = "{entity}, {entity_type} {sentiment}"
POST = "{user_name} says at {time} the following: {text}"


def render(layout: str, **fields: Column) -> Column:
    """Render a template from ``fields``, falling back to named columns. Nulls render as empty."""
    parts = []
    for literal, field_name, _, _ in Formatter().parse(layout):
        if literal:
            parts.append(F.lit(literal))
        if field_name:
            parts.append(fields.get(field_name, F.col(field_name)).cast("string"))
    return F.concat_ws("", *parts)
