"""Test clustering against reference implementations and the optimal cost."""

import numpy as np
import pytest

from postpulse.jobs import clustering as jobs
from postpulse.learning import kmeans, levels
from postpulse.plans import clustering
from postpulse.plans import sql_parts as sql
from postpulse.runtime import create_local_dataframe
from postpulse.sources.versions import VersionedOutput
from tests.support import assert_rows, rows, run_sql, write_lines

# Hourly counts around one event. K-means can converge to two solutions here: the global optimum,
# with the two largest counts in the high cluster, and a worse local optimum with three.
EVENT_COUNTS = "1 0 1 0 4 5 2 4 3 16 21 76 82 36 15 14 17 7 4 8 8 4 1 4 2 1 1 0 2 1 1 3 3 1 1".split()


def load_counts(data_dir):
    return run_sql(data_dir, f"WITH {sql.POINTS} SELECT n FROM points")["n"].to_numpy()


def histogram_of(spark, counts):
    return levels.build_histogram(
        create_local_dataframe(spark, ([float(n)] for n in counts), "n DOUBLE")
    )


def compute_squared_distances(points, centers):
    points, centers = (
        np.reshape(vectors, (len(vectors), -1)) for vectors in (points, centers)
    )
    return ((points[:, None] - centers[None]) ** 2).sum(axis=2)


def run_lloyd_kmeans(points, centers, max_iterations, tie=0.0):
    """Run Lloyd's algorithm and return the final assignments and the centers updated from them."""
    centers = np.array(centers, dtype=float)
    for _ in range(max_iterations):
        distances = compute_squared_distances(points, centers)
        assignments = (distances <= distances.min(axis=1, keepdims=True) + tie).argmax(
            axis=1
        )
        for cluster in set(assignments):
            centers[cluster] = points[assignments == cluster].mean(axis=0)
    return assignments, centers


def compute_optimal_cost(counts, k):
    values, weights = np.unique(counts, return_counts=True)
    costs = np.full((len(values) + 1,) * 2, np.inf)
    for start in range(len(values)):
        shifted = values[start:] - values[start]
        tail_weights = weights[start:]
        sums = np.cumsum(shifted * tail_weights)
        square_sums = np.cumsum(shifted**2 * tail_weights)
        costs[start, start + 1 :] = square_sums - sums**2 / np.cumsum(tail_weights)
    min_costs = costs[0]
    for _ in range(k - 1):
        min_costs = (min_costs[:, None] + costs).min(axis=0)
    return min_costs[-1]


def compute_pairwise_silhouette(points, assignments):
    distances = compute_squared_distances(points, points)
    scores = []
    for row, cluster in zip(distances, assignments, strict=True):
        intra_distances = row[assignments == cluster]
        a = intra_distances.sum() / max(len(intra_distances) - 1, 1)
        b = min(
            row[assignments == other].mean()
            for other in np.unique(assignments)
            if other != cluster
        )
        scores.append((b - a) / max(a, b) if len(intra_distances) > 1 else 0.0)
    return np.mean(scores)


def test_series_job_finds_optimal_split_and_quarantines_malformed_lines(
    spark, tmp_path
):
    lines = [
        "# bin and count",
        *(f"{index} 1:{n}\r" for index, n in enumerate(EVENT_COUNTS)),
        "",
        "35 1:n/a",
    ]
    output = str(tmp_path / "out")
    assignments_df = jobs.cluster_series(
        spark, write_lines(tmp_path / "series.txt", lines), output
    )
    assert_rows(
        assignments_df.where("cluster = 1").select("bin_index", "center"),
        [(11, 79), (12, 79)],
    )
    assert_rows(
        VersionedOutput(spark, output).read("centers"), [(0, 0, 191 / 33), (1, 0, 79.0)]
    )
    assert_rows(
        VersionedOutput(spark, output).read("quarantine").select("line_no", "line"),
        [(38, "35 1:n/a")],
    )


def test_cluster_count_series_finds_two_optimal_clusters(spark, data_dir):
    actual = rows(clustering.cluster_count_series(spark, data_dir))
    assert_rows(
        run_sql(data_dir, f"WITH {sql.POINTS} FROM points"), [row[:4] for row in actual]
    )
    counts, assignments, centers = np.array([row[3:] for row in actual]).T
    means = [counts[assignments == cluster].mean() for cluster in (0, 1)]
    assert sorted(set(centers)) == pytest.approx(means)
    assert (
        compute_squared_distances(counts, means).argmin(axis=1) == assignments
    ).all()
    assert ((counts - centers) ** 2).sum() == pytest.approx(
        compute_optimal_cost(counts, 2)
    )


def test_identical_counts_form_single_cluster(spark):
    histogram = histogram_of(spark, [4, 4, 4])
    assert kmeans.get_centers(levels.fit_levels(histogram)) == [(4.0,)]
    assert levels.find_optimal_two_centers(histogram) == [(4.0,)]
    assert levels.evaluate_k_values(histogram).isEmpty()
    empty_clusters = [(cluster, 4.0, 0, None, None) for cluster in (1, 2, 3)]
    assert_rows(
        levels.fit_levels_uniform_init(histogram),
        [(0, 4.0, 3, 4.0, 4.0), *empty_clusters],
    )


@pytest.mark.parametrize("unit", [0.1, 1, 1e12])
def test_tied_splits_resolve_to_higher_threshold(spark, unit):
    centers = levels.find_optimal_two_centers(
        histogram_of(spark, [unit, 2 * unit, 3 * unit])
    )
    assert np.ravel(centers) == pytest.approx([1.5 * unit, 3 * unit])


def test_activity_levels_match_lloyd_with_uniform_init(spark, data_dir):
    counts = load_counts(data_dir)
    initial_centers = [
        counts.min() + np.ptp(counts) * (2 * index + 1) / 8 for index in range(4)
    ]
    assignments, centers = run_lloyd_kmeans(counts, initial_centers, 50)
    groups = [counts[assignments == cluster].tolist() for cluster in range(4)]
    expected = [
        (
            cluster,
            centers[cluster],
            len(group),
            min(group, default=None),
            max(group, default=None),
        )
        for cluster, group in enumerate(groups)
    ]
    assert_rows(clustering.kmeans_activity_levels(spark, data_dir), expected)


def test_each_k_has_optimal_cost_and_exact_silhouette(spark, data_dir):
    counts = load_counts(data_dir)
    actual = rows(clustering.choose_cluster_count(spark, data_dir))
    assert [row[0] for row in actual] == [2, 3, 4, 5, 6]
    for k, centers, cost, silhouette, is_best in actual:
        assignments = compute_squared_distances(counts, centers).argmin(axis=1)
        assert centers == sorted(centers) and len(set(assignments)) == k
        assert cost == pytest.approx(
            compute_squared_distances(counts, centers).min(axis=1).sum()
        )
        assert cost == pytest.approx(compute_optimal_cost(counts, k))
        assert silhouette == pytest.approx(
            compute_pairwise_silhouette(counts, assignments)
        )
        assert is_best == (silhouette == max(row[3] for row in actual))


def test_cost_is_near_optimal_when_distinct_counts_exceed_bins(spark):
    counts = np.append(np.random.default_rng(1).lognormal(2, 1, 2500), [1e4, 1e9])
    for k, _, cost, _, _ in rows(levels.evaluate_k_values(histogram_of(spark, counts))):
        assert cost <= 1.01 * compute_optimal_cost(counts, k)


def test_daily_profile_clusters_match_lloyd(spark, data_dir):
    totals = {}
    for label, bin_start, n in rows(
        run_sql(data_dir, f"WITH {sql.SUBTOTALS} FROM hourly WHERE n > 0")
    ):
        totals.setdefault(label, np.zeros(24))[bin_start.hour] += n
    profiles = np.array(
        [hourly_counts / hourly_counts.sum() for hourly_counts in totals.values()]
    )
    assignments, _ = run_lloyd_kmeans(
        profiles, np.eye(4).repeat(6, axis=1) / 6, 30, tie=1e-12
    )
    expected = [
        (label, cluster, (assignments == cluster).sum(), hourly_counts.argmax())
        for (label, hourly_counts), cluster in zip(
            totals.items(), assignments, strict=True
        )
    ]
    assert_rows(clustering.cluster_daily_profiles(spark, data_dir), expected)


def test_high_dimensional_clustering_converges_to_low_cost(spark, data_dir):
    valid_filter = "len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64"
    ids, vectors = zip(
        *rows(
            run_sql(
                data_dir,
                f"SELECT vec_id, embedding FROM embeddings WHERE {valid_filter}",
            )
        ),
        strict=True,
    )
    actual = rows(clustering.cluster_wide_vectors(spark, data_dir))
    assert tuple(row[0] for row in actual) == ids
    vectors = np.array(vectors)
    assignments = np.array([row[1] for row in actual])
    centers = [
        center for _, center in sorted({row[1]: row[2] for row in actual}.items())
    ]
    assert len(centers) == 10 and centers == sorted(centers)

    distances = compute_squared_distances(vectors, centers)
    assert (distances.argmin(axis=1) == assignments).all()
    assert [row[3] for row in actual] == pytest.approx(distances.min(axis=1))
    cost = distances.min(axis=1).sum()
    _, means = run_lloyd_kmeans(vectors, centers, 1)
    assert ((vectors - means[assignments]) ** 2).sum() > 0.995 * cost
    _, reference_centers = run_lloyd_kmeans(vectors, vectors[:10], 100)
    assert (
        cost
        <= 1.05
        * compute_squared_distances(vectors, reference_centers).min(axis=1).sum()
    )


def test_vector_job_caps_k_at_distinct_vector_count(spark, tmp_path):
    vectors = [[0.1, 0.7]] * 3 + [[0.1, 0.2]] * 2 + [[-5.0, 0.0]]
    vectors_df = create_local_dataframe(
        spark, enumerate(vectors), "id INT, features ARRAY<DOUBLE>"
    )
    assignments_df = jobs.cluster_vectors(
        vectors_df, str(tmp_path), width=2, restarts=1
    )
    assert_rows(assignments_df.select("id", "cluster"), enumerate([2, 2, 2, 1, 1, 0]))
    assert_rows(
        VersionedOutput(spark, str(tmp_path)).read("metrics"),
        [("cost", 0.0), ("silhouette", 5 / 6)],
    )
    assert VersionedOutput(spark, str(tmp_path)).read("centers").count() == 6
