"""Read and write count series in LIBSVM format, with one ``{bin} 1:{count}`` line per bin."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.layouts import render
from postpulse.runtime import broadcast_if_small

POINT_LAYOUT = "{bin_index} 1:{n}"
_NUMBER = r"([0-9]+(?:\.[0-9]+)?)"
# The format is sparse, so the feature may be omitted when the count is 0.
POINT_PATTERN = rf"\A *{_NUMBER}(?: 1:{_NUMBER})? *\z"
_SKIPPED_PATTERN = r"\A\s*(#|\z)"


def classify_points(lines_df: DataFrame) -> DataFrame:
    """Parse the ``line`` column, keeping all rows, even those Spark's LIBSVM reader fails on.

    Adds ``bin_index`` and ``n``, which are null unless the line is a valid data point, and
    ``is_malformed``, which is false for valid points, blank lines and comments.
    """
    bin_index, count = (
        F.regexp_extract("line", POINT_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    is_point = F.col("bin_index").isNotNull()
    return lines_df.withColumn("bin_index", bin_index).withColumns(
        {
            "n": F.when(is_point, F.coalesce(count, F.lit(0.0))),
            "is_malformed": ~is_point & ~F.col("line").rlike(_SKIPPED_PATTERN),
        }
    )


def parse_points(lines_df: DataFrame) -> DataFrame:
    """Parse valid data points into ``bin_index`` and ``n``, dropping all other lines."""
    return classify_points(lines_df.where(F.col("line").rlike(POINT_PATTERN))).drop(
        "line", "is_malformed"
    )


def read_libsvm(
    spark: SparkSession, path: str, num_features: int | None = None
) -> DataFrame:
    """Read well-formed LIBSVM files as ``label``, a ``features`` array and ``file_path``.

    Any number of features is supported. Passing ``num_features`` avoids an extra scan.
    """
    reader = spark.read.format("libsvm").option("recursiveFileLookup", True)
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path).select(
        "label",
        vector_to_array("features").alias("features"),
        F.col("_metadata.file_path").alias("file_path"),
    )


def points_path(folder: str) -> str:
    """Return the path where :func:`write_series` writes the LIBSVM files."""
    return f"{folder}/points"


def write_series(series_df: DataFrame, folder: str) -> None:
    """Write dense series (label, bin_index, n) as LIBSVM files, with one partition per label.

    Labels may contain any character, so the partition key is the sanitized label plus its MD5
    hash. A separate ``labels`` lookup table maps the keys back to the original labels.
    """
    sanitized_label = F.substring(F.regexp_replace("label", "[^A-Za-z0-9]+", ""), 1, 40)
    keyed_df = series_df.withColumn(
        "series", F.concat_ws("-", sanitized_label, F.md5("label"))
    )
    keyed_df.select("series", "label").distinct().write.parquet(f"{folder}/labels")
    (
        keyed_df.hint("rebalance", "series")
        .sortWithinPartitions("series", "bin_index")
        .select("series", render(POINT_LAYOUT))
        .write.partitionBy("series")
        .text(points_path(folder))
    )


def read_series(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_series` as label, bin_index and n."""
    labels_df = spark.read.schema("series STRING, label STRING").parquet(
        f"{folder}/labels"
    )
    points_df = read_libsvm(spark, points_path(folder), num_features=1).select(
        F.regexp_extract("file_path", r"series=([^/]*)/[^/]*\z", 1).alias("series"),
        F.col("label").cast("long").alias("bin_index"),
        F.col("features")[0].cast("long").alias("n"),
    )
    return points_df.join(broadcast_if_small(labels_df), "series").select(
        "label", "bin_index", "n"
    )
