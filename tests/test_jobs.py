"""Test batch jobs across reruns and failures. The posts and malformed lines are synthetic."""

import datetime
import gzip
import json
import logging
import random
from contextlib import suppress
from pathlib import Path

import pytest

from postpulse.jobs import archive, series
from postpulse.plans.archive_sql import MERGE_ARCHIVE_INTO_POSTS
from postpulse.plans.series_sql import UPSERT_TOPIC_SERIES
from postpulse.runtime import create_local_dataframe
from postpulse.sources import libsvm
from postpulse.sources.archive import write_day_files
from postpulse.sources.tables import SCHEMAS, read_table
from postpulse.sources.text_files import list_input_files
from postpulse.sources.versions import VersionedOutput
from tests.support import (
    assert_rows,
    assert_same_table,
    failing_publication,
    make_post_line,
    rows,
    run_sql,
    write_lines,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="module")
def days(spark, awkward, tmp_path_factory):
    """Write the edge-case archive and return the paths of its three daily partitions."""
    archive_dir = tmp_path_factory.mktemp("archive") / "days"
    write_day_files(read_table(spark, awkward, "post_lines"), str(archive_dir))
    return sorted(str(path) for path in archive_dir.glob("file_day=*"))


def test_ingestion_accounts_for_every_line_and_is_idempotent(
    spark, awkward, days, tmp_path, output
):
    ingested = rows(
        archive.ingest_archive(spark, [*days, str(tmp_path / "2019-10-27")], output)
    )
    assert rows(archive.ingest_archive(spark, days, output)) == ingested
    quarantined = rows(VersionedOutput(spark, output).read("quarantine"))
    n_lines = read_table(spark, awkward, "post_lines").count()
    assert sorted(row[0] for row in ingested + quarantined) == list(
        range(1, n_lines + 1)
    )
    assert (tmp_path / "out/v00000002/posts/post_day=2019-10-26").is_dir()


def test_strict_ingestion_reports_first_malformed_line(spark, tmp_path, output):
    day_file = write_lines(
        tmp_path / "2020-02-03", [make_post_line(1, "2020-02-03", "a"), "", "{", "["]
    )
    with pytest.raises(
        archive.MalformedArchiveError, match="line 3 of 2020-02-03: not_json"
    ):
        archive.ingest_archive(spark, day_file, output, strict=True)
    assert VersionedOutput(spark, output).versions == []


def test_quality_report_flags_missing_input_day(spark, tmp_path, output, caplog):
    input_paths = [
        write_lines(tmp_path / "2020-02-03", [""]),
        str(tmp_path / "2020-02-04"),
    ]
    with caplog.at_level(logging.WARNING):
        report_df = archive.report_quality(spark, input_paths, output)
    assert_rows(
        report_df.select("file_day", "is_missing", "n_blank"),
        [(datetime.date(2020, 2, 3), False, 1), (datetime.date(2020, 2, 4), True, 0)],
    )
    assert "no lines for 2020-02-04" in caplog.text


def test_merge_is_order_independent_idempotent_and_recovers_from_failure(
    spark, awkward, days, output
):
    posts_df = read_table(spark, awkward, "posts")
    rows_before = rows(archive.merge_archive(spark, days[2], output, posts_df))
    with failing_publication():
        archive.merge_archive(spark, days[0], output, posts_df)
    assert rows(archive.read_merged_posts(spark, output)) == rows_before
    archive.merge_archive(spark, days[:2], output)
    merged_df = archive.merge_archive(spark, days[0], output, posts_df)
    assert_same_table(merged_df, run_sql(awkward, MERGE_ARCHIVE_INTO_POSTS))


def test_tombstones_persist_across_merges(spark, tmp_path, output):
    delete_event = json.dumps({"delete": {"status": {"id": 2**60}}})
    archive.merge_archive(
        spark, write_lines(tmp_path / "2020-02-03", [delete_event, "[]"]), output
    )
    lines = [
        make_post_line(post_id, "2020-02-03", "a")
        for post_id in (2**60, 2**60 + 2**50, None)
    ]
    merged_df = archive.merge_archive(
        spark, write_lines(tmp_path / "2020-02-04", lines), output
    )
    assert_rows(merged_df.select("post_id", "origin"), [(2**60 + 2**50, "inserted")])
    quarantine_df = VersionedOutput(spark, output).read_all("quarantine")
    assert_rows(quarantine_df.select("reason"), [["no_id"], ["not_json"]])


def get_shuffle_file_sizes(spark):
    local_dirs = spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    sizes = {}
    for path in (
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    ):
        # Spark may delete shuffle files from an earlier test at any time.
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes


def test_non_duplicate_posts_are_shuffled_once_per_version(spark, tmp_path, output):
    texts = [random.Random(seed).randbytes(2000).hex() for seed in range(1000)]
    existing_rows = [
        (post_id, post_id, None, None, None, text) for post_id, text in enumerate(texts)
    ]
    updates = [
        make_post_line(post_id, "2020-02-03", "edited")
        for post_id in range(0, 1000, 15)
    ]
    day_file = write_lines(tmp_path / "2020-02-03", updates)
    sizes_before = get_shuffle_file_sizes(spark)
    merged_df = archive.merge_archive(
        spark,
        day_file,
        output,
        create_local_dataframe(spark, existing_rows, SCHEMAS["posts"]),
    )
    shuffle_bytes = sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in sizes_before
    )
    assert shuffle_bytes < 1.25 * len(VersionedOutput(spark, output).versions) * sum(
        map(len, texts)
    )
    expected = [
        (post_id, text if post_id % 15 else "edited")
        for post_id, text in enumerate(texts)
    ]
    assert_rows(merged_df.select("post_id", "text"), expected)


def test_merge_is_exact_when_duplicate_bitmap_is_saturated(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(archive, "_BITMAP_WORDS", 1)
    lines = [
        make_post_line(post_id, "2020-02-03", "first") for post_id in range(-500, 500)
    ]
    lines += [make_post_line(post_id, "2020-02-03", "second") for post_id in range(500)]
    merged_df = archive.merge_archive(
        spark, write_lines(tmp_path / "2020-02-03", lines), output
    )
    expected = [
        (post_id, "first" if post_id < 0 else "second") for post_id in range(-500, 500)
    ]
    assert_rows(merged_df.select("post_id", "text"), expected)


def test_series_upsert_applies_each_day_file_exactly_once(spark, awkward, days, output):
    tags_df, existing_df = (
        read_table(spark, awkward, name) for name in ("topic_tags", "series_counts")
    )
    with failing_publication(after=2):
        series.upsert_topic_series(
            spark, days, tags_df, output, existing_df, files_per_step=1
        )
    assert VersionedOutput(spark, output).notes["applied_files"] == list_input_files(
        spark, days[0]
    )
    series.upsert_topic_series(spark, [days[2], days[2]], tags_df, output, existing_df)
    result_df = series.upsert_topic_series(spark, days, tags_df, output, existing_df)
    assert_same_table(result_df, run_sql(awkward, UPSERT_TOPIC_SERIES))


def test_burst_detection_writes_series_and_replaces_it_on_rerun(
    spark, tmp_path, output
):
    lines = [
        make_post_line(1, "2020-02-03 00:30", "#a"),
        "{",
        make_post_line(2, "2020-02-03 02:00", "#A " * 9 + "#b"),
    ]
    day_file = write_lines(tmp_path / "2020-02-03", lines)
    series.detect_bursts(spark, day_file, output, ["#b"], "b")
    flagged_df = series.detect_bursts(spark, day_file, output, ["#a"], "a")
    assert_rows(
        flagged_df.drop("bin_start"),
        [("a", 0, 1, False, 0.5), ("a", 1, 0, False, 0.5), ("a", 2, 9, True, 9)],
    )
    versioned_output = VersionedOutput(spark, output)
    series_df = libsvm.read_series(spark, versioned_output.latest("libsvm"))
    assert_rows(series_df, [("a", 0, 1), ("a", 1, 0), ("a", 2, 9)])
    assert_rows(versioned_output.read("quarantine").select("line"), [["{"]])


def test_same_named_day_files_and_late_part_files_are_all_processed(
    spark, tmp_path, output
):
    archive_dir, line = tmp_path / "the archive", make_post_line(1, "2020-02-03", "#a")
    tags_df = spark.sql("SELECT 'a' AS label, '#a' AS tag")
    day_file = write_lines(archive_dir / "a" / "2020-02-03", [line])
    write_lines(archive_dir / "b" / "2020-02-03" / "part-0", [line] * 2)
    input_paths = [str(archive_dir), day_file]
    assert (
        archive.ingest_archive(
            spark, input_paths, f"{output}-posts", strict=True
        ).count()
        == 3
    )
    assert (
        series.upsert_topic_series(spark, input_paths, tags_df, output).first().n == 3
    )
    write_lines(archive_dir / "b" / "2020-02-03" / "part-1", [line] * 4)
    assert (
        series.upsert_topic_series(spark, input_paths, tags_df, output).first().n == 7
    )


def test_truncated_file_is_skipped_entirely_and_reported(
    spark, tmp_path, output, caplog
):
    lines = [
        make_post_line(post_id, "2020-02-03", "#SuperBowl") for post_id in range(20_000)
    ]
    write_lines(tmp_path / "archive" / "2020-02-03", lines[:2])
    compressed = gzip.compress("\n".join(lines).encode())
    archive_dir = str(tmp_path / "archive")
    truncated_path = tmp_path / "archive" / "2020-02-04.gz"
    truncated_path.write_bytes(compressed[: len(compressed) // 2])
    for job, column, expected in [
        (archive.ingest_archive, "post_id", [0, 1]),
        (archive.report_quality, "is_missing", [False, True]),
        (series.detect_bursts, "n", [2]),
    ]:
        assert_rows(job(spark, archive_dir, output).select(column), zip(expected))
        assert_rows(
            VersionedOutput(spark, output).read("skipped_files"),
            [[f"file:{truncated_path}"]],
        )
    assert f"unreadable file file:{truncated_path}" in caplog.text
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        archive.ingest_archive(spark, archive_dir, output, strict=True)


def test_small_merge_rewrites_only_affected_partitions(
    spark, standard, tmp_path, output
):
    posts_df = read_table(spark, standard, "posts")
    updates = [
        make_post_line(row.post_id, "2020-02-03", "edited") for row in posts_df.take(3)
    ]
    day_file = write_lines(tmp_path / "2020-02-03", updates)
    assert (
        archive.merge_archive(spark, day_file, output, posts_df)
        .where("text = 'edited'")
        .count()
        == 3
    )
    partition_versions = list(
        VersionedOutput(spark, output).notes["partitions"].values()
    )
    assert len(partition_versions) > 50 and partition_versions.count(["v00000002"]) <= 3
    with pytest.raises(ValueError, match="was started with ranges"):
        archive.merge_archive(spark, day_file, output, id_range=7)
