"""Tests for batch reports on twelve synthetic posts, including restarts and invalid input."""

import datetime
import logging

import pytest

from postpulse.jobs import reports
from postpulse.jobs.series import consolidate_reports
from postpulse.runtime import create_local_dataframe
from postpulse.sources.versions import VersionedOutput
from postpulse.streaming.batch_reports import read_report
from postpulse.streaming.burst_replay import replay_bursts
from postpulse.streaming.runner import TriggerConfig
from tests.support import (
    assert_rows,
    at,
    failing_publication,
    delete_last_commit,
    make_post_line,
    rows,
    write_lines,
)

POSTS = [
    ("2020-02-03 00:05:00", "RT #SuperBowl le match"),
    ("2020-02-03 00:10:00", "#superbowl #SUPERBOWL match"),
    ("2020-02-03 00:50:00", "Match\n#SuperBowlLIV"),
    ("2020-02-03 01:00:00", "#SuperBowl! match  fou "),
    ("2020-02-03 01:30:00", "ÉTÉ c'est fou"),
    ("2020-02-03 04:59:59", "fou #superbowltf1"),
    ("2020-02-03 05:00:00", "superbowl matin"),
    ("2020-02-03 23:30:00", "superbowl soir"),
    ("2020-02-04 00:15:00", "   "),
    ("2020-02-04 00:20:00", ""),
    ("2020-02-04 00:40:00", "match #SuperBowl2020"),
    ("2020-02-04 00:45:00", "#SuperBowl fin"),
]
LINES = [make_post_line(post_id, *post) for post_id, post in enumerate(POSTS, start=1)]

# With a batch size of 3, the closed batches hold posts 1-2, 3-5, 6-8 and 9-11; 12 is in the open one.
TRENDING = [
    *("(3,match)", "(2,fou)", "(1,#SUPERBOWL)", "(1,#SuperBowl)", "(1,#SuperBowl!)"),
    *("(1,#SuperBowlLIV)", "(1,#superbowl)", "(1,Match)"),
    *(
        "(3,fou)",
        "(2,match)",
        "(1,#SuperBowl!)",
        "(1,#SuperBowl2020)",
        "(1,#SuperBowlLIV)",
    ),
    *("(1,#superbowltf1)", "(1,Match)"),
    *("(1,#SuperBowl)", "(1,#SuperBowl2020)", "(1,fin)", "(1,match)"),
]


@pytest.fixture
def archive(tmp_path):
    write_lines(tmp_path / "archive" / "2020-02-03", LINES[:7])
    write_lines(tmp_path / "archive" / "2020-02-04", LINES[7:])
    return str(tmp_path / "archive")


@pytest.fixture
def stop_word_file(tmp_path):
    return write_lines(tmp_path / "stop.txt", ["le\r", "été"])


def read_report_lines(output_dir):
    """Read the report lines of all closed batches, followed by those of the open batches."""
    parts = [
        *sorted(output_dir.glob("v*/report/part-*")),
        *sorted(max(output_dir.glob("v*")).glob("open_report/part-*")),
    ]
    return [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]


def test_timeline_subtotals_consolidate_into_series(spark, archive, tmp_path):
    reports.topic_timeline(spark, archive, str(tmp_path / "out"), batch_size=3)
    assert read_report_lines(tmp_path / "out") == [
        "2020020300, 3600,3,#superbowl",
        "2020020300, 3600,1,#superbowl",
        "2020020304, 3600,1,#superbowl",
        "2020020400, 3600,1,#superbowl",
        "2020020400, 3600,1,#superbowl",
    ]
    assert read_report(spark, str(tmp_path / "out"), include_open=False).count() == 4

    report_dirs = [str(path) for path in tmp_path.glob("out/v*/*report")]
    invalid_file = write_lines(
        tmp_path / "stray.txt", ["2020023100, 3600,1,#superbowl"]
    )
    series = consolidate_reports(
        spark, [*report_dirs, invalid_file], str(tmp_path / "series")
    )
    assert_rows(
        series.drop("label"),
        [
            (at("2020-02-03 00:00"), 4, 2),
            (at("2020-02-03 04:00"), 1, 1),
            (at("2020-02-04"), 2, 2),
        ],
    )
    assert (
        VersionedOutput(spark, str(tmp_path / "series")).read("quarantine").count() == 1
    )


def test_top_words_include_noise_tokens_and_first_seen_hour(
    spark, archive, stop_word_file, tmp_path
):
    options = {"stop_word_file": stop_word_file, "batch_size": 3, "k": 2}
    trigger = TriggerConfig(files_per_trigger=1)
    reports.topic_top_words(
        spark, archive, str(tmp_path / "out"), pace=trigger, **options
    )
    assert len(VersionedOutput(spark, str(tmp_path / "out")).versions) == 2
    assert read_report_lines(tmp_path / "out") == [
        *("2,  match,  2020020300", "1,  #SUPERBOWL,  2020020300"),
        *("1,  ,  2020020301", "1,  #SuperBowl!,  2020020301"),
        *("2,  superbowl,  2020020305", "1,  #superbowltf1,  2020020304"),
        *("1,  #SuperBowl2020,  2020020400", "1,  match,  2020020400"),
        *("1,  #SuperBowl,  2020020400", "1,  fin,  2020020400"),
    ]


def test_windows_are_emitted_exactly_once_across_restarts(
    spark, stop_word_file, tmp_path
):
    archive_dir = tmp_path / "archive [a,b]"
    output_dir = tmp_path / "out"

    def run():
        return reports.night_trending_words(
            spark, str(archive_dir), str(output_dir), stop_word_file, 3
        )

    write_lines(archive_dir / "2020-02-02", LINES[:4])
    run()
    write_lines(archive_dir / "2020-02-03", LINES[4:10])
    with failing_publication():
        run()
    run()
    delete_last_commit(output_dir)
    write_lines(archive_dir / "2020-02-04", LINES[10:])
    assert [row[-1] for row in rows(run())] == read_report_lines(output_dir) == TRENDING


def test_malformed_lines_are_counted_and_quarantined(spark, tmp_path):
    day_file = write_lines(tmp_path / "2020-02-03", ["", "{", LINES[0]])
    gazetteer = create_local_dataframe(
        spark, [("Le Match", "MISC")], "entity STRING, entity_type STRING"
    )
    mentions = reports.topic_entities(
        spark, day_file, str(tmp_path / "out"), gazetteer, batch_size=3
    )
    assert_rows(mentions, [(3, 2, 1, "le match", "MISC", 0.0, "le match, MISC 0.0")])
    quarantine = VersionedOutput(spark, str(tmp_path / "out")).read_all("quarantine")
    assert_rows(
        quarantine.select("line_id", "reason", "line"),
        [(1, "blank", ""), (2, "not_json", "{")],
    )


def test_entities_and_sentiment_from_custom_model(spark, archive, tmp_path):
    def load_model():
        return lambda text: [(0, "fou", "PER", 3.5 if "!" in text else None)] * (
            "fou" in text
        )

    reports.topic_entities_by_text_model(
        spark, archive, str(tmp_path / "out"), load_model
    )
    assert read_report_lines(tmp_path / "out") == ["fou, PER 3.5", "fou, PER 0.0"]


def test_missing_file_fails_trending_words_but_is_skipped_by_timeline(
    spark, archive, tmp_path, caplog
):
    corrupt_file = write_lines(
        tmp_path / "elsewhere" / "2020-02-06.gz", ["not compressed"]
    )
    paths = [f"{archive}/2020-02-03", f"{archive}/2020-02-05", corrupt_file]
    with pytest.raises(FileNotFoundError, match="2020-02-05"):
        reports.night_trending_words(spark, paths, str(tmp_path / "trending"))
    with caplog.at_level(logging.WARNING):
        timeline = reports.topic_timeline(
            spark, paths, str(tmp_path / "out"), ["FOU"], "#fou"
        )
    assert "2020-02-05" in caplog.text
    skipped = VersionedOutput(spark, str(tmp_path / "out")).read("skipped_files")
    assert_rows(skipped, [[f"file:{corrupt_file}"]])
    assert_rows(
        timeline.select("report_line"),
        [["2020020301, 3600,2,#fou"], ["2020020304, 3600,1,#fou"]],
    )


def test_resume_rejects_different_batch_size(spark, archive, tmp_path):
    reports.topic_timeline(spark, archive, str(tmp_path / "out"))
    with pytest.raises(ValueError, match="batches of 1000"):
        reports.topic_timeline(spark, archive, str(tmp_path / "out"), batch_size=3)


@pytest.mark.parametrize(
    "job",
    ["night_trending_words", "topic_timeline", "topic_top_words", "topic_entities"],
)
def test_rate_limited_run_preserves_archive_order_regardless_of_mtime(
    spark, tmp_path, job
):
    write_lines(tmp_path / "archive" / "2020-02-04" / "part-10", LINES[9:])
    write_lines(tmp_path / "archive" / "2020-02-04" / "part-9", LINES[7:9])
    write_lines(tmp_path / "archive" / "2020-02-03", LINES[:7])
    combined_file = write_lines(tmp_path / "2020-02-03", LINES)
    options = {"batch_size": 3}
    if job == "topic_entities":
        options["gazetteer"] = spark.sql(
            "SELECT 'match' AS entity, 'MISC' AS entity_type"
        )
    run = getattr(reports, job)
    trigger = TriggerConfig(files_per_trigger=1)
    actual = run(
        spark,
        str(tmp_path / "archive"),
        str(tmp_path / "paced"),
        pace=trigger,
        **options,
    )
    assert (
        rows(actual)
        == rows(run(spark, combined_file, str(tmp_path / "once"), **options))
        != []
    )
    assert len(VersionedOutput(spark, str(tmp_path / "paced")).versions) == 2


def test_backfilled_file_fails_report_until_removed(spark, archive, tmp_path):
    expected = rows(reports.topic_timeline(spark, archive, str(tmp_path / "out")))
    write_lines(tmp_path / "archive" / "2020-02-02", LINES)
    with pytest.raises(Exception, match="2020-02-02 belongs before"):
        reports.topic_timeline(spark, archive, str(tmp_path / "out"))
    (tmp_path / "archive" / "2020-02-02").unlink()
    assert (
        rows(reports.topic_timeline(spark, archive, str(tmp_path / "out"))) == expected
    )


def test_replay_emits_each_burst_flag_change_once(spark, tmp_path):
    posts_by_day = {
        3: [(0, 1), (1, 1), (2, 5)],
        4: [(0, 0), (0, 0), (3, 40)],
        5: [(2, 1), (2, 40)],
    }
    for day, posts in reversed(posts_by_day.items()):
        lines = [
            make_post_line(1, f"2020-02-03 0{hour}:30", "#a " * n) for hour, n in posts
        ]
        write_lines(tmp_path / "archive" / f"2020-02-0{day}", lines)

    def run():
        return replay_bursts(
            spark, str(tmp_path / "archive"), str(tmp_path / "out"), ["#a"], 2
        )

    with failing_publication(after=2):
        run()
    assert read_report(spark, str(tmp_path / "out"), include_open=False).count() == 1
    # After each batch, the series is [1], then [1, 1, 5] twice, [1, 1, 6, 40] and [1, 1, 46, 40].
    changes = [
        (1, 2, 3, True, 5),
        (3, 2, 5, False, 6),
        (3, 3, 5, True, 40),
        (4, 2, 5, True, 46),
    ]
    assert_rows(
        run(),
        [
            (
                batch,
                at(f"2020-02-03 0{hour}:00"),
                datetime.date(2020, 2, day),
                is_burst,
                n,
            )
            for batch, hour, day, is_burst, n in changes
        ],
    )
