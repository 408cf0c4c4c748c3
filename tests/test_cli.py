"""Tests for the command-line interface."""

import pytest

from postpulse import cli
from postpulse.plans.catalog import all_queries
from postpulse.plans.series_sql import REBIN
from postpulse.plans.streams_sql import STREAM_TOPIC_TIMELINES
from postpulse.sources.tables import table_path
from tests.support import (
    assert_rows,
    assert_same_table,
    make_post_line,
    run_sql,
    write_lines,
)


def run_cli(spark, *args):
    return cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for command in cli.JOBS | cli.LIVE_JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command, "--help"])
        assert "--output" in capsys.readouterr().out


def test_list_prints_all_queries_with_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()


def test_job_accepts_parameters_as_cli_options(tmp_path, capsys):
    day_file = write_lines(
        tmp_path / "2020-02-03", [make_post_line(1, "2020-02-03 00:30", "#a #B #c")]
    )
    options = [
        "--tags",
        "#a",
        "#b",
        "--label",
        "ab",
        "--batch-size",
        "5",
        "--zone",
        "Europe/Paris",
    ]
    cli.main(
        [
            "timeline",
            "--day-files",
            day_file,
            "--output",
            str(tmp_path / "out"),
            *options,
        ]
    )
    assert "2020020301, 3600,2,ab" in capsys.readouterr().out


def test_query_writes_result_to_parquet(spark, awkward, tmp_path):
    run_cli(spark, "query", "rebin", awkward, "--output", tmp_path / "out")
    assert_same_table(
        spark.read.parquet(str(tmp_path / "out")), run_sql(awkward, REBIN)
    )


def test_streaming_job_reads_day_files_and_lookup_table(spark, awkward, tmp_path):
    for day, lines in (
        run_sql(awkward, "SELECT file_day, list(line) FROM post_lines GROUP BY ALL")
        .to_pandas()
        .values
    ):
        write_lines(
            tmp_path / "archive" / str(day), (line.replace("\r", " ") for line in lines)
        )
    input_args = (
        "--day-files",
        tmp_path / "archive",
        "--topic-tags",
        table_path(awkward, "topic_tags"),
    )
    timelines_df = run_cli(
        spark,
        "live-timelines",
        *input_args,
        "--files-per-trigger",
        2,
        "--output",
        tmp_path / "out"
    )
    assert_same_table(timelines_df, run_sql(awkward, STREAM_TOPIC_TIMELINES))


def test_clusters_libsvm_vectors_of_any_dimension(spark, tmp_path):
    vectors_path = write_lines(
        tmp_path / "vectors.txt", ["1 1:9 3:9", "2 2:1", "3 1:8 3:9", "4"]
    )
    options = ("--width", 3, "--k", 2, "--restarts", 1, "--output", tmp_path / "out")
    assignments_df = run_cli(
        spark, "cluster-vectors", "--vectors", vectors_path, *options
    )
    assert_rows(
        assignments_df.select("label", "cluster"), [(1, 1), (2, 0), (3, 1), (4, 0)]
    )
