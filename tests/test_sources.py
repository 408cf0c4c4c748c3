"""Tests for readers and writers. All malformed lines and files are synthetic."""

import datetime
import gzip
import logging

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from postpulse.runtime import create_local_dataframe, settings
from postpulse.sources import archive, files, libsvm, replay, sinks, word_lists
from postpulse.sources.post_json import classify_lines, parse_posts
from postpulse.sources.tables import read_posts, read_table
from postpulse.sources.text_files import scan_text, read_skipping_unreadable
from postpulse.sources.versions import (
    VersionedOutput,
    VersionedTable,
    sum_by_key,
    read_current,
    upsert_by_key,
    list_superseded_folders,
)
from tests.support import assert_rows, make_post_line, rows, get_data_dir, write_lines

POST = make_post_line(1, "2020-02-03 00:05", "")


def make_lines_df(spark, lines):
    return create_local_dataframe(spark, ([line] for line in lines), "line STRING")


def test_non_post_lines_get_rejection_reason(spark):
    expected_reasons = {
        POST: None,
        make_post_line(None, "2020-02-03 00:05", "a"): "no_id",
        " \t": "blank",
        POST[:-1]: "not_json",
        POST + POST: "not_json",
        f"[{POST}]": "not_json",
        '{"limit":{"track":3}}': "notice",
        make_post_line(1, "2020-02-03 00:05", None): "no_text",
        POST.replace('""', "7"): "no_text",
        f'{{"retweeted_status":{POST}}}': "no_text",
        POST.replace("Feb 03", "Feb 31"): "bad_time",
    }
    classified_df = classify_lines(
        make_lines_df(spark, expected_reasons), require_id=True
    )
    assert dict(rows(classified_df.select("line", "reason"))) == expected_reasons


def test_string_fields_are_decoded_regardless_of_content(spark):
    texts = ["été 🔥", "12", "true", "[é]", '"Infinity"', ""]
    lines = [
        make_post_line(1, "2020-02-03", text, user={"name": text}) for text in texts
    ]
    posts_df = parse_posts(make_lines_df(spark, lines))
    assert_rows(posts_df.select("text", "user_name"), [(text, text) for text in texts])


def test_strict_parsing_fails_only_on_malformed_lines(spark):
    valid_lines = [POST, "", '{"limit":{"track":3}}']
    assert parse_posts(make_lines_df(spark, valid_lines), strict=True).count() == 1
    with pytest.raises(PySparkException, match=r"malformed line \(not_json\)"):
        parse_posts(make_lines_df(spark, [*valid_lines, "{"]), strict=True).count()


def test_lines_are_numbered_across_splits_parts_and_days(spark, tmp_path):
    write_lines(tmp_path / "b" / "2020-02-01", range(1, 3001))
    write_lines(tmp_path / "2020-02-02" / "part-10", range(3501, 4001))
    write_lines(tmp_path / "2020-02-02" / "part-9", range(3001, 3501))
    (tmp_path / "a 2020-02-04.json.gz").write_bytes(gzip.compress(b"4001\r\n4002"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        lines_df = archive.scan_lines(spark, str(tmp_path))
        assert lines_df.select("file_path", "split_start").distinct().count() > 15
        numbered_df, total = archive.number_lines(lines_df)
    assert total == 4002
    assert numbered_df.where(F.col("line").cast("long") != F.col("seq")).isEmpty()
    assert_rows(
        numbered_df.groupBy(F.day("file_day"), "source_no").agg(
            F.min("line_no"), F.max("line_no")
        ),
        [(1, 0, 1, 3000), (2, 1, 1, 1000), (4, 2, 1, 2)],
    )


def test_lines_round_trip_through_multipart_day_files(spark, tmp_path):
    days = [datetime.date(2020, 2, 1 + (i > 20)) for i in range(500)]
    records = [(i * 7, day, str(i + 1)) for i, day in enumerate(days)]
    df = create_local_dataframe(
        spark, reversed(records), "line_id BIGINT, file_day DATE, line STRING"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        archive.write_day_files(df, str(tmp_path / "days"))
    assert len(list(tmp_path.glob("days/*02-02/part-*"))) > 4
    numbered_df, _ = archive.number_lines(
        archive.scan_lines(spark, str(tmp_path / "days"))
    )
    assert_rows(
        numbered_df.select("seq", "file_day", "line"),
        [(int(n), day, n) for _, day, n in records],
    )


def test_missing_and_unreadable_files_fail_unless_skipped(spark, tmp_path, caplog):
    readable = write_lines(tmp_path / "2020-02-01", ["a"])
    missing = str(tmp_path / "2020-02-02")
    unreadable = write_lines(tmp_path / "2020-02-03.gz", ["not compressed"])
    with pytest.raises(FileNotFoundError):
        archive.scan_lines(spark, [readable, missing])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        archive.scan_lines(spark, [readable, unreadable]).collect()
    with caplog.at_level(logging.WARNING):
        n_lines, skipped = read_skipping_unreadable(
            spark,
            [readable, missing, unreadable],
            lambda paths: scan_text(spark, paths).count(),
        )
    assert n_lines == 1 and missing in caplog.text and unreadable in caplog.text
    assert_rows(skipped["skipped_files"], [[f"file:{missing}"], [f"file:{unreadable}"]])


def test_day_file_path_requires_date(spark, tmp_path):
    undated_path = write_lines(tmp_path / "posts.json", ["a"])
    with pytest.raises(ValueError, match="needs its date"):
        archive.find_day_files(spark, undated_path)
    with pytest.raises(PySparkException, match="needs its date"):
        archive.scan_lines(spark, undated_path).collect()


def test_replay_cleans_up_temporary_files(spark, awkward):
    with replay.as_day_files(read_table(spark, awkward, "post_lines")) as day_files:
        assert len(archive.find_day_files(spark, day_files.folder)) == 3
    assert not files.exists(spark, day_files.folder)


def test_compressed_replay_reduces_size_and_preserves_order(spark):
    lines_df = spark.range(1, 250_001).selectExpr(
        "id AS line_id",
        "DATE '2020-02-03' AS file_day",
        "concat(id, repeat(' été', 20)) AS line",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        with replay.as_day_files(lines_df, compress=True) as day_files:
            scanned_df = archive.scan_lines(spark, day_files.folder)
            assert len(scanned_df.inputFiles()) == 3
            assert files.total_bytes(spark, day_files.folder) < 250_000 * 40
            numbered_df, total = archive.number_lines(scanned_df)
    assert (
        numbered_df.where("line = concat(seq, repeat(' été', 20))").count()
        == total
        == 250_000
    )


def test_only_large_single_partition_table_is_repartitioned(spark, awkward):
    def count_partitions(data_dir):
        return (
            read_posts(spark, data_dir)
            .select(F.spark_partition_id())
            .distinct()
            .count()
        )

    cores = spark.sparkContext.defaultParallelism
    assert count_partitions(awkward) == 1
    assert count_partitions(get_data_dir("sf0.1")) >= min(cores, 16) // 2


def test_reads_stop_words_from_file_or_defaults(spark, tmp_path):
    (tmp_path / "stop.txt").write_bytes("le\r\n\r\nété \tla\r\nles".encode())
    stop_words_df = word_lists.read_stop_words(spark, str(tmp_path / "stop.txt"))
    assert_rows(stop_words_df, [["le"], ["été"], ["la"], ["les"]])
    assert ("",) in rows(word_lists.with_noise_tokens(stop_words_df))
    assert ("le",) in rows(word_lists.read_stop_words(spark, None))


def test_series_round_trip_through_libsvm_with_any_label(spark, tmp_path):
    labels = ["#a", "#A", "", "../é b, c", "x" * 400]
    series = [
        (label, index, n) for label in labels for index, n in enumerate([0, 7, 0])
    ]
    libsvm.write_series(
        create_local_dataframe(
            spark, series, "label STRING, bin_index BIGINT, n BIGINT"
        ),
        str(tmp_path),
    )
    assert_rows(libsvm.read_series(spark, str(tmp_path)), series)
    contents = [part.read_text() for part in tmp_path.glob("points/*/part-*")]
    assert contents == ["0 1:0\n1 1:7\n2 1:0\n"] * len(labels)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_results_round_trip_in_each_format(spark, tmp_path, file_format):
    records = [(1, ' a,"b"\nç '), (2, ""), (3, None)]
    result_df = create_local_dataframe(spark, records, "id BIGINT, text STRING")
    assert_rows(
        sinks.write_results(result_df, str(tmp_path / "out"), file_format), records
    )
    with pytest.raises(PySparkException, match="already exists"):
        sinks.write_results(result_df, str(tmp_path / "out"), file_format)


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    VersionedOutput(spark, str(tmp_path)).publish("numbers", spark.range(3))
    failing_df = spark.range(1).select(F.raise_error("stop").cast("int"))
    with pytest.raises(Exception, match="stop"):
        VersionedOutput(spark, str(tmp_path)).publish(
            "numbers", spark.range(9), more=failing_df
        )
    assert VersionedOutput(spark, str(tmp_path)).read("numbers").count() == 3
    assert (
        VersionedOutput(spark, str(tmp_path)).publish("numbers", spark.range(5)).count()
        == 5
    )


def test_reader_has_snapshot_isolation(spark, tmp_path):
    writer = VersionedOutput(spark, str(tmp_path))
    writer.publish("numbers", spark.range(1))
    reader = VersionedOutput(spark, str(tmp_path))
    writer.publish("numbers", spark.range(2))
    assert reader.read_all("numbers").count() == 1
    assert writer.read_all("numbers").count() == 3


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first = VersionedOutput(spark, str(tmp_path))
    second = VersionedOutput(spark, str(tmp_path))
    first.publish("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        second.publish("numbers", spark.range(2))


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    schema = "key BIGINT, n BIGINT"

    def open_table():
        return VersionedTable(spark, str(tmp_path), schema, F.floor(F.col("key") / 10))

    open_table().merge(
        create_local_dataframe(spark, [(1, 1), (2, 1), (11, 1)], schema),
        sum_by_key(["key"]),
        step=1,
    )
    open_table().merge(
        create_local_dataframe(spark, [(11, 5), (21, 1)], schema), sum_by_key(["key"])
    )
    open_table().merge(
        create_local_dataframe(spark, [(21, 9)], schema), upsert_by_key(["key"])
    )
    assert_rows(open_table().read(), [(1, 1), (2, 1), (11, 6), (21, 9)])
    assert open_table().partitions == {
        "0": ["v00000001"],
        "1": ["v00000002"],
        "2": ["v00000003"],
    }
    assert open_table().notes["step"] == 1
    assert list_superseded_folders(spark, str(tmp_path)) == [
        f"{tmp_path}/v00000001/rows/part=1",
        f"{tmp_path}/v00000002/rows/part=2",
    ]
    open_table().write(create_local_dataframe(spark, [], schema), replace=["0"])
    assert "0" not in open_table().partitions
    assert_rows(read_current(spark, str(tmp_path)), [(11, 6), (21, 9)])


def test_partition_is_compacted_after_repeated_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("postpulse.sources.versions.MAX_PIECES", 3)
    table = VersionedTable(spark, str(tmp_path), "id BIGINT")
    for i in range(5):
        table.write(spark.range(i, i + 1))
    assert table.partitions == {"0": ["v00000004", "v00000005"]}
    assert_rows(table.read(), zip(range(5)))
