"""Queries for clustering activity counts, embeddings and daily profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.jobs import clustering as jobs
from postpulse.learning import kmeans, levels, rhythms
from postpulse.plans import inputs
from postpulse.runtime import create_local_dataframe, scratch_folder
from postpulse.sources import replay
from postpulse.sources.tables import read_table


def cluster_count_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full clustering job to label each bin of the stored series files as low or high."""
    with replay.as_series_files(
        read_table(spark, data_dir, "series_lines")
    ) as series_files:
        assignments = jobs.cluster_series(
            spark, series_files.folder, scratch_folder(spark, "clusters")
        )
        return series_files.with_stored_ids(
            assignments.drop("file_path", "line_no"), "file_name"
        )


def kmeans_activity_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four activity levels to all stored counts, using evenly spaced initial centers."""
    return levels.fit_levels_uniform_init(inputs.read_count_histogram(spark, data_dir))


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare silhouette scores on the stored counts for k from 2 to 6."""
    return levels.evaluate_k_values(inputs.read_count_histogram(spark, data_dir))


def assign_saved_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a two-level model on ``series_lines``, then score ``series_counts`` by hour."""
    model_dir = scratch_folder(spark, "level-model")
    jobs.fit_two_levels(read_table(spark, data_dir, "series_lines"), model_dir)
    series_counts = read_table(spark, data_dir, "series_counts")
    return jobs.score_levels(series_counts, model_dir, scratch_folder(spark, "levels"))


def cluster_wide_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each 64-dimensional embedding to one of ten clusters, with its distance to center."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.col("embedding").alias("features")
    )
    assignments = jobs.cluster_vectors(
        vectors, scratch_folder(spark, "clusters"), width=64
    )
    return assignments.select("vec_id", "cluster", "center", "distance")


def cluster_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster labels by their time-of-day activity profiles."""
    return rhythms.cluster_daily_profiles(read_table(spark, data_dir, "series_counts"))


def _fit_two_levels(spark: SparkSession, data_dir: str) -> list[kmeans.Vector]:
    return levels.find_optimal_two_centers(inputs.read_count_histogram(spark, data_dir))


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit seeded k-means (k=2) to the stored counts and return cluster centers, sizes and costs."""
    clusters = levels.fit_levels(inputs.read_count_histogram(spark, data_dir))
    rows = (
        (idx, *cluster.center, cluster.size, cluster.cost)
        for idx, cluster in enumerate(clusters)
    )
    return create_local_dataframe(
        spark, rows, "cluster INT, center DOUBLE, n_points BIGINT, cost DOUBLE"
    )


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two optimal cluster centers of the stored counts in the saved model format."""
    return kmeans.centers_to_dataframe(spark, _fit_two_levels(spark, data_dir))


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored point to the nearer of the two optimal cluster centers."""
    points = inputs.read_series_points(spark, data_dir)
    return levels.assign_levels(points, _fit_two_levels(spark, data_dir))


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score for the optimal two-cluster split of the stored counts."""
    histogram = inputs.read_count_histogram(spark, data_dir)
    clusters = kmeans.compute_cluster_stats(
        histogram, levels.find_optimal_two_centers(histogram)
    )
    return create_local_dataframe(
        spark, [[kmeans.silhouette(histogram, clusters)]], "score DOUBLE"
    )


def cluster_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and high-activity bins per series file and find the first high-activity bin."""
    is_high = F.col("cluster") == 1
    return (
        kmeans_assign(spark, data_dir)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_bins"),
            F.count_if(is_high).alias("n_high_bins"),
            F.min(F.when(is_high, F.col("bin_index"))).alias("first_high_bin"),
        )
    )
