"""Format results as text report lines and parse timeline reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import layouts
from postpulse.functions.clock import parse_hour_key

_TIMELINE_START = r"\A[0-9]{10}, [0-9]+,[0-9]+,"


def format_report(df: DataFrame, layout: str) -> DataFrame:
    """Add a ``report_line`` column rendered with one of the :mod:`~postpulse.functions.layouts`."""
    return df.withColumn("report_line", layouts.render(layout))


def parse_timeline_lines(lines_df: DataFrame) -> DataFrame:
    """Parse timeline report lines, adding label, bin_start, duration_s, n and ``is_valid``."""
    # Limit the split to four parts because the label comes last and may contain commas.
    parts = F.when(F.col("line").rlike(_TIMELINE_START), F.split("line", ",", 4))
    hour_key, duration, count, label = (F.get("_pieces", index) for index in range(4))
    fields = F.struct(
        label.alias("label"),
        parse_hour_key(hour_key).alias("bin_start"),
        duration.try_cast("long").alias("duration_s"),
        count.try_cast("long").alias("n"),
    )
    return (
        lines_df.withColumn("_pieces", parts)
        .select("*", F.inline(F.array(fields)))
        .withColumn("is_valid", F.col("bin_start").isNotNull() & F.col("n").isNotNull())
        .drop("_pieces")
    )
