"""Check multi-batch streams with late data and restarts against batch results for all posts."""

import datetime
import threading
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest

from postpulse.functions import clock
from postpulse.operators.words import count_in_time_windows, explode_words
from postpulse.plans import inputs, streams_sql
from postpulse.plans import sql_parts as sql
from postpulse.plans.streams import stream_hourly_counts
from postpulse.runtime import create_local_dataframe
from postpulse.sources.tables import read_table, stream_post_table
from postpulse.sources.versions import VersionedOutput
from postpulse.streaming import day_files, live_tables, runner
from postpulse.streaming.final_counts import publish_hourly_counts
from tests.support import (
    assert_rows,
    assert_same_table,
    at,
    failing_publication,
    delete_last_commit,
    make_post_line,
    rows,
    run_sql,
    write_lines,
    write_table,
)

LIVE_TABLES = {
    "topic_timelines": (["topic_tags"], None),
    "phrase_counts": (["track_phrases"], streams_sql.STREAM_TRACK_PHRASES),
    "burst_alerts": (["topic_tags"], streams_sql.STREAM_BURST_ALERTS),
    "trending_words": (["stop_words"], streams_sql.STREAM_TRENDING_WORDS),
    "entity_sentiment": (["gazetteer", "lexicon"], streams_sql.STREAM_ENTITY_SENTIMENT),
    "hashtag_spells": ([], streams_sql.STREAM_HASHTAG_SPELLS),
    "emerging_hashtags": ([], streams_sql.STREAM_EMERGING_HASHTAGS),
}

POST_TIMELINES_SQL = f"""
    WITH {sql.HOURLY_TOPIC_COUNTS}
    SELECT label, time_bucket(INTERVAL 10 MINUTE, created_at) AS bin_start,
           600::BIGINT AS duration_s, sum(n_tags)::BIGINT AS n, count(*) AS n_posts
    FROM topic_posts GROUP BY ALL"""


class LandingDirectory:
    """A streaming source directory that receives Parquet files of posts."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.n_files = 0

    def add_rows(self, posts):
        self.n_files += 1
        write_table(self.folder / f"{self.n_files}.parquet", "posts", posts)

    def add(self, *posts):
        self.add_rows(
            [(0, 0, at(created_at), 1, "", text) for created_at, text in posts]
        )

    def stream(self):
        return stream_post_table(self.spark, str(self.folder), files_per_trigger=1)


@pytest.fixture
def deliveries(spark, tmp_path):
    return LandingDirectory(spark, tmp_path / "posts")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_live_table_handles_late_data_and_restarts(
    spark, awkward, deliveries, tmp_path, output, name
):
    table_names, statement = LIVE_TABLES[name]
    lookup_dfs = [
        (
            inputs.read_stop_words_with_noise(spark, awkward)
            if table_name == "stop_words"
            else read_table(spark, awkward, table_name)
        )
        for table_name in table_names
    ]

    def run_query():
        return getattr(live_tables, name)(deliveries.stream(), *lookup_dfs, output)

    posts = rows(run_sql(awkward, "FROM posts"))
    deliveries.add_rows(posts[500::2])
    run_query()
    deliveries.add_rows(posts[1::2])
    writes_two_tables = name not in (
        "topic_timelines",
        "phrase_counts",
        "entity_sentiment",
    )
    with failing_publication(after=1 if writes_two_tables else 0):
        run_query()
    run_query()
    delete_last_commit(tmp_path)
    deliveries.add_rows(posts[:500:2])
    assert_same_table(run_query(), run_sql(awkward, statement or POST_TIMELINES_SQL))


@pytest.mark.parametrize(
    ("name", "listed", "rows_written"),
    [
        ("topic_timelines", "'a' AS label, '#a' AS tag", {"out": 2}),
        ("phrase_counts", "'#a' AS phrase", {"out": 2}),
        ("burst_alerts", "'a' AS label, '#a' AS tag", {"out": 4, "counts": 1}),
        ("trending_words", "'le' AS word", {"out": 20, "counts": 1}),
        ("hashtag_spells", None, {"out": 2, "history": 1}),
        ("emerging_hashtags", None, {"out": 1, "authors": 1}),
    ],
)
def test_late_post_writes_only_affected_partitions(
    spark, deliveries, tmp_path, output, name, listed, rows_written
):
    def run_and_list_files():
        lookup_dfs = [spark.sql(f"SELECT {listed}")] if listed else []
        getattr(live_tables, name)(deliveries.stream(), *lookup_dfs, output)
        return set(tmp_path.glob("out/**/*.parquet"))

    deliveries.add_rows(
        (0, 0, at(f"2020-02-{day:02} 0{hour}:01"), user, "", f"#a #b{user} #c{user}")
        for day in range(1, 21)
        for hour in (1, 3)
        for user in range(2, 22)
    )
    existing_files = run_and_list_files()
    deliveries.add(("2020-02-01 01:00", "#a"))
    row_counts = Counter()
    for path in run_and_list_files() - existing_files:
        row_counts[path.parents[3].name] += pq.read_metadata(path).num_rows
    assert row_counts == rows_written
    assert not list(tmp_path.glob("**/_checkpoint/state"))


def test_alert_is_raised_updated_and_retracted(spark, deliveries, output):
    tags_df = create_local_dataframe(
        spark, [("rain", "#pluie")], "label STRING, tag STRING"
    )

    def add_post_and_get_alerts(created_at, n_tags):
        deliveries.add((created_at, "#pluie " * n_tags))
        alerts = rows(live_tables.burst_alerts(deliveries.stream(), tags_df, output))
        return {start.day: (n, n_before) for _, start, n, n_before in alerts}

    assert add_post_and_get_alerts("2020-02-03 01:00", 5) == {3: (5, 0)}
    assert add_post_and_get_alerts("2020-02-02 01:00", 20) == {2: (20, 0), 3: (5, 20)}
    assert add_post_and_get_alerts("2020-02-02 01:59", 1) == {2: (21, 0)}


def test_late_post_merges_two_sessions_across_midnight(deliveries, output):
    deliveries.add(("2020-02-02 23:40", "#a " * 4), ("2020-02-03 00:40", "#a " * 5))
    assert live_tables.hashtag_spells(deliveries.stream(), output).first().n == 5
    deliveries.add(("2020-02-03 00:10", "#A"), ("2020-02-03 01:10:01", "#a"))
    sessions_df = live_tables.hashtag_spells(deliveries.stream(), output)
    assert_rows(
        sessions_df, [("#a", at("2020-02-02 23:40"), at("2020-02-03 00:40"), 10)]
    )


def test_hourly_window_is_published_once_when_closed(deliveries, tmp_path, output):
    def publish_counts(**options):
        hourly_rows = rows(
            publish_hourly_counts(deliveries.stream(), output, ["#a"], **options)
        )
        return [(start.hour, n) for _, start, _, n in hourly_rows]

    deliveries.add(("2020-02-03 00:10", "#a #a"), ("2020-02-03 02:50", "#a"))
    assert publish_counts() == []
    deliveries.add(("2020-02-03 00:55", "#a"), ("2020-02-03 03:05", "another subject"))
    assert publish_counts() == [(0, 3)]
    delete_last_commit(tmp_path)
    deliveries.add(("2020-02-03 00:30", "#a too late"), ("2020-02-03 01:30", "#a"))
    assert publish_counts() == [(0, 3)]
    assert (
        publish_counts(input_ends=True)
        == publish_counts(input_ends=True)
        == [(0, 3), (1, 1), (2, 1)]
    )
    deliveries.add(("2020-02-03 03:10", "#a"))
    assert publish_counts(input_ends=True) == [(0, 3), (1, 1), (2, 1), (3, 1)]


def test_final_counts_drop_only_late_posts(spark, data_dir):
    def get_reference_counts(condition):
        statement = f"""
            WITH {sql.POSTS}, kept AS (
                SELECT *, max(created_at) OVER (ORDER BY arrival_id) AS latest FROM dated
                QUALIFY {condition}),
            {sql.hourly_tag_counts("kept")} SELECT bin_start, n FROM hourly"""
        return dict(rows(run_sql(data_dir, statement)))

    on_time = get_reference_counts("created_at >= latest - INTERVAL 2 HOUR")
    complete = get_reference_counts("true")
    actual = rows(stream_hourly_counts(spark, data_dir).select("bin_start", "n"))
    assert len(actual) == len(dict(actual)) and on_time.keys() <= dict(actual).keys()
    assert all(on_time.get(hour, 1) <= n <= complete[hour] for hour, n in actual)


def test_final_counts_read_source_files_in_one_micro_batch(
    spark, standard, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "postpulse.plans.streams.scratch_folder", lambda *_: str(tmp_path)
    )
    actual_df = stream_hourly_counts(spark, standard).select("bin_start", "n")
    (source_log,) = tmp_path.glob("*/sources/0/[0-9]*")
    _, *entries = source_log.read_text().splitlines()
    assert entries and all(f"{standard}/posts.parquet" in entry for entry in entries)
    reference_sql = f"WITH {sql.POSTS}, {sql.hourly_tag_counts('dated')} SELECT bin_start, n FROM hourly"
    assert rows(actual_df) == rows(run_sql(standard, reference_sql))


def test_watermark_closes_sliding_windows(spark, deliveries, output):
    deliveries.add(("2020-02-03 01:30", "a a"), ("2020-02-03 05:30", "b"))
    words_df = explode_words(deliveries.stream().withWatermark("created_at", "1 hour"))
    counts_df = count_in_time_windows(words_df, 3 * clock.HOUR, 2 * clock.HOUR)
    runner.run_stream(counts_df.writeStream.option("path", f"{output}/counts"), output)
    closed_df = spark.read.parquet(f"{output}/counts").drop("window_start")
    assert_rows(
        closed_df, [(at("2020-02-03 02:00"), "a", 2), (at("2020-02-03 04:00"), "a", 2)]
    )


def test_ingestion_deduplicates_regardless_of_lateness(spark, tmp_path, output):
    def ingest(day, *posts):
        lines = [
            make_post_line(post_id, "2020-02-03 01:00", text) for post_id, text in posts
        ]
        write_lines(tmp_path / "archive" / day, lines)
        return day_files.ingest_posts(spark, str(tmp_path / "archive"), output)

    ingest("2020-02-03", (1, "a"), (1, "a"), (None, "no id"))
    delete_last_commit(tmp_path)
    with failing_publication():
        ingest("2020-02-04", (2, "b"))
    stored_df = ingest("2021-06-01", (1, "a"), (1, "edited"), (2, "b"))
    assert_rows(
        stored_df.select("post_id", "text"), [(1, "a"), (1, "edited"), (2, "b")]
    )
    assert_rows(
        VersionedOutput(spark, output).read_all("quarantine").select("reason"),
        [["no_id"]],
    )


def test_each_day_is_queried_separately_and_overwritten_on_rerun(
    spark, tmp_path, output
):
    def run_query():
        folder = str(tmp_path / "archive")
        return day_files.query_each_day(
            spark, folder, lambda df: df.groupBy().count(), output
        )

    post = make_post_line(1, "2020-01-01", "a")
    write_lines(tmp_path / "archive" / "2020-02-03", [post] * 2)
    for part in range(4):
        write_lines(tmp_path / "archive" / "2020-02-04" / f"part-{part}", [post])
    write_lines(tmp_path / "archive" / "2020-02-02", [post])
    run_query()
    partitions = [
        (path.parts[-3], path.name)
        for path in sorted(tmp_path.glob("out/v*/rows/part=*"))
    ]
    assert partitions == [(f"v0000000{i}", f"part=2020-02-0{i + 1}") for i in (1, 2, 3)]
    delete_last_commit(tmp_path)
    write_lines(tmp_path / "archive" / "2020-02-04" / "part-4", [post])
    assert_rows(
        run_query(),
        [(datetime.date(2020, 2, day), n) for day, n in {2: 1, 3: 2, 4: 5}.items()],
    )


def test_each_micro_batch_is_printed_separately(deliveries, output, capsys):
    deliveries.add(("2020-02-03", "first"))
    deliveries.add(("2020-02-03", "second"))
    runner.print_each_batch(deliveries.stream(), lambda df: df.select("text"), output)
    cells = [
        line.strip("| ") for line in capsys.readouterr().out.splitlines() if "|" in line
    ]
    assert cells == ["text", "first", "text", "second"]


def test_stream_with_trigger_interval_keeps_running(spark, deliveries, output):
    def wait_for_versions(count):
        deadline = time.monotonic() + 120
        while len(VersionedOutput(spark, output).versions) < count:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    deliveries.add(("2020-02-03", "first"))
    stream_args = (
        deliveries.stream(),
        lambda df: df.select("text"),
        output,
        "1 second",
    )
    stream_thread = threading.Thread(target=runner.append_each_batch, args=stream_args)
    stream_thread.start()
    try:
        wait_for_versions(1)
        deliveries.add(("2020-02-03", "second"))
        wait_for_versions(2)
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()
    assert_rows(
        runner.append_each_batch(*stream_args[:3]), [(0, "first"), (1, "second")]
    )
