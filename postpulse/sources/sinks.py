"""Plain writers. None of them touches a path that already exists."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from postpulse.runtime import create_local_dataframe

FILE_FORMATS = ("parquet", "orc", "json", "csv", "text")

# Preserve line breaks, quotes, surrounding whitespace and empty strings in a CSV round trip.
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_results(
    df: DataFrame, path: str, file_format: str = "parquet", split_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a new folder and return a DataFrame that reads the output back.

    ``split_by`` is an optional low-cardinality column to partition the output by.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file_format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    options = _CSV_OPTIONS if file_format == "csv" else {}
    df.write.save(path, file_format, partitionBy=split_by, **options)
    written_df = df.sparkSession.read.load(path, file_format, df.schema, **options)
    return written_df.select(*df.columns)


def preview(df: DataFrame, n_rows: int = 20) -> None:
    """Print the first ``n_rows`` rows without truncating values."""
    df.show(n_rows, truncate=False)


def metrics_table(
    spark: SparkSession, metrics: Mapping[str, float | None]
) -> DataFrame:
    """Convert model evaluation metrics to a DataFrame with ``metric`` and ``value`` columns."""
    return create_local_dataframe(spark, metrics.items(), "metric STRING, value DOUBLE")
