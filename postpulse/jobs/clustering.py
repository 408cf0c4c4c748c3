"""Jobs that cluster stored counts and vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.learning import kmeans, levels
from postpulse.operators.ordering import natural_sort_key, number_chunks
from postpulse.operators.series import to_dense_hourly
from postpulse.sources.libsvm import classify_points, parse_points
from postpulse.sources.sinks import metrics_table
from postpulse.sources.text_files import SPLIT_COLUMNS, Paths, scan_text
from postpulse.sources.versions import VersionedOutput


def cluster_series(
    spark: SparkSession, series_files: Paths, output: str, k: int = 2, seed: int = 1
) -> DataFrame:
    """Cluster the bins of LIBSVM count series by count; cluster 0 is the lowest level.

    All files are clustered together. Publishes ``assignments``, ``centers`` and ``quarantine``
    (malformed lines). ``line_id`` is the global line number, with files in natural sort order.
    """
    classified = classify_points(scan_text(spark, series_files))
    lines, _ = number_chunks(classified, SPLIT_COLUMNS, [natural_sort_key("file_path")])
    lines = lines.withColumnRenamed("seq", "line_id")
    lineage_columns = ("line_id", "file_path", "line_no")
    points = lines.where(F.col("n").isNotNull()).select(
        *lineage_columns, "bin_index", "n"
    )
    centers = levels.fit_level_centers(levels.build_histogram(points), k, seed)
    return VersionedOutput(spark, output).publish(
        "assignments",
        levels.assign_levels(points, centers),
        centers=kmeans.centers_to_dataframe(spark, centers),
        quarantine=lines.where("is_malformed").select(*lineage_columns, "line"),
    )


def cluster_vectors(
    vectors: DataFrame,
    output: str,
    width: int,
    k: int = 10,
    seed: int = 1,
    restarts: int = 3,
) -> DataFrame:
    """Run k-means on rows whose ``features`` array consists of ``width`` finite values.

    Publishes ``assignments``, ``centers`` and ``metrics`` (cost and silhouette score).
    """
    spark = vectors.sparkSession
    is_finite = F.forall("features", lambda value: F.abs(value) < float("inf"))
    valid_vectors = vectors.withColumn(
        "features", F.col("features").cast("array<double>")
    ).where((F.size("features") == width) & is_finite)
    points = kmeans.to_weighted_points(valid_vectors)
    clusters = kmeans.fit(points, k, seed, restarts, min_gain=1e-3)
    centers = kmeans.get_centers(clusters)
    metrics = {
        "cost": kmeans.cost_of(clusters),
        "silhouette": kmeans.silhouette(points, clusters),
    }
    return VersionedOutput(spark, output).publish(
        "assignments",
        kmeans.assign(valid_vectors, centers).drop("features"),
        centers=kmeans.centers_to_dataframe(spark, centers),
        metrics=metrics_table(spark, metrics),
    )


def fit_two_levels(series_lines: DataFrame, output: str) -> DataFrame:
    """Fit optimal low and high levels to LIBSVM lines, and publish their ``centers`` as a model."""
    spark = series_lines.sparkSession
    centers = levels.find_optimal_two_centers(
        levels.build_histogram(parse_points(series_lines))
    )
    return VersionedOutput(spark, output).publish(
        "centers", kmeans.centers_to_dataframe(spark, centers)
    )


def score_levels(series_counts: DataFrame, model: str, output: str) -> DataFrame:
    """Assign each hourly count to the nearest level of a published model, without refitting."""
    spark = series_counts.sparkSession
    centers = kmeans.load_centers(
        spark, VersionedOutput(spark, model).latest("centers")
    )
    hourly_counts = to_dense_hourly(series_counts).select("label", "bin_start", "n")
    return VersionedOutput(spark, output).publish(
        "levels", levels.assign_levels(hourly_counts, centers)
    )
