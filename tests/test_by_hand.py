"""Tests for queries on small synthetic inputs, against hand-computed results."""

import datetime
import hashlib
import json

import pytest

from postpulse.defaults import NOISE_TOKENS
from postpulse.plans.catalog import all_queries
from tests.support import assert_rows, at, make_post_line, rows, write_tables

DAY = datetime.date(2020, 2, 3)
NEXT_DAY = datetime.date(2020, 2, 4)
LOOKUP_TABLES = {
    "stop_words": [["LE\r"], ["jamais"]],
    "topic_tags": [
        ("a", "#a"),
        ("a", "#A"),
        ("a", "#aa"),
        ("b", "#b"),
        ("b", "#c "),
        ("b", None),
    ],
    "gazetteer": [
        ("Kansas", "LOC"),
        ("Kansas City", "ORG"),
        ("kansas city", "LOC"),
        ("Nice", "LOC"),
    ],
    "lexicon": [("bien", 1), ("BIEN", 2), ("nul", -1)],
}


def hour(offset):
    return at("2020-02-03") + datetime.timedelta(hours=offset)


def posts(*specs):
    """Yield post rows from ``(hour_offset, text[, post_id[, user_id]])`` tuples."""
    for arrival_id, (offset, text, *optional_ids) in enumerate(specs):
        post_id, user_id = [
            *optional_ids,
            *(arrival_id + 100, None)[len(optional_ids) :],
        ]
        yield arrival_id, post_id, (
            None if offset is None else hour(offset)
        ), user_id, None, text


def series(**counts):
    return [
        (label, hour(offset), 3600, n)
        for label, bins in counts.items()
        for offset, n in bins
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        return all_queries()[name](
            spark, write_tables(tmp_path, **LOOKUP_TABLES, **tables)
        )

    return run_query


def test_rising_words_require_three_occurrences_and_growth(run):
    post_rows = posts(
        (0, "x same same same"), (1, "X " * 7 + "y y y two two same same same le le le")
    )
    assert_rows(
        run("rising_words", posts=[*post_rows, *posts((3, "x x x"))]),
        [
            (hour(0), 1, "same", 3, 0, 4.0),
            (hour(1), 1, "x", 7, 1, 4.0),
            (hour(1), 2, "y", 3, 0, 4.0),
            (hour(3), 1, "x", 3, 0, 4.0),
        ],
    )


def test_night_lift_includes_rare_words_in_totals(run):
    post_rows = posts(
        (4.99, "nuit " * 8 + "rare RT"), (5, "Nuit"), (23, "nuit " + "jour " * 9)
    )
    expected = [("nuit", 8, 2, (9 / 11) / (3 / 13))]
    assert_rows(run("night_day_word_contrast", posts=post_rows), expected)


def test_stop_word_candidates_rank_by_distinct_hours_then_frequency(run):
    post_rows = posts(
        (0, "euh bof ah oui oui oui #t @u"),
        (24, "Euh euh bof ah"),
        (5, "le"),
        (6, None),
    )
    assert_rows(
        run("stop_word_candidates", posts=post_rows),
        [(1, "euh", 3, 2, 2 / 3), (2, "ah", 2, 2, 2 / 3), (3, "bof", 2, 2, 2 / 3)]
        + [(4, "oui", 3, 1, 1 / 3)],
    )


def test_phrases_allow_overlap_and_interior_stop_words(run):
    post_rows = posts((0, "go go  go le SuperBowl"), (1, "go go"))
    assert_rows(
        run("topic_top_phrases", posts=post_rows),
        [
            (DAY, 2, 1, "go go", 2),
            (DAY, 3, 1, "go go go", 1),
            (DAY, 3, 2, "go le superbowl", 1),
        ],
    )


def test_distinctive_words_require_document_frequency_of_three(run):
    repeated_posts = [(0, "#a own own both two")] * 2
    post_rows = posts(*repeated_posts, (None, "#AA own both le"), (0, "both"), (0, ""))
    assert_rows(
        run("topic_distinctive_words", posts=post_rows),
        [("a", 1, "own", 3, 0, 4 * 4 / 5), ("a", 2, "both", 3, 1, 2 * 4 / 5)],
    )


def test_lead_lag_correlation_with_one_hour_lag(run):
    # The hourly counts are [2, 0, 1, 0] for topic a and [0, 2, 0, 1] for topic b.
    post_rows = posts((0, "#a #a"), (1, "#b #b"), (2, "#a"), (3, "#b"))
    correlations = {-2: -1.0, -1: 1.0, 0: -9 / 11, 1: 1.0, 2: -1.0}
    assert_rows(
        run("topic_lead_lag", posts=post_rows),
        [
            ("a", "b", lag, max(4 - abs(lag), 0), correlations.get(lag))
            for lag in range(-6, 7)
        ],
    )


def test_sample_returns_latest_record_of_five_posts(run):
    post_rows = posts(
        *((0, "#a old", post_id) for post_id in range(8)),
        (0, "#a new", 3),
        (0, "untagged", 4),
    )
    sampled_ids = sorted(
        {*range(8)} - {4},
        key=lambda post_id: hashlib.sha256(b"%d" % post_id).hexdigest(),
    )[:5]
    assert_rows(
        run("sample_topic_posts", posts=post_rows),
        [
            ("a", hour(0), rank, post_id, "#a new" if post_id == 3 else "#a old", 7)
            for rank, post_id in enumerate(sampled_ids, start=1)
        ],
    )


def test_keyword_coverage_categories_are_mutually_exclusive(run):
    texts = [
        "#SuperBowlLIV #SuperBowl!",
        "#SuperBowl!",
        "le SUPERBOWL",
        "superbowls",
        "autre",
    ]
    post_rows = posts(*((0, text) for text in texts), (24, ""))
    assert_rows(
        run("tag_keyword_coverage", posts=post_rows),
        [(DAY, 5, 4, 1, 1, 2, 0.25), (NEXT_DAY, 1, 0, 0, 0, 0, None)],
    )


def test_timelines_count_occurrences_rows_and_distinct_posts(run):
    post_rows = posts(
        (0, "#A #aa #b", 1), (0.5, "#a", 1), (0, "#c #a!"), (0, ""), (0, None)
    )
    assert_rows(
        run("multi_topic_timelines", posts=post_rows),
        [("a", hour(0), 3, 2, 1, 0.5), ("b", hour(0), 1, 1, 1, 0.25)],
    )


def test_phrases_match_whole_words_in_any_order(run):
    phrases = [["red alert"], ["red alert"], [" Red"], [" "], [None]]
    post_rows = posts(
        (0, "ALERT\nred"), (None, "red alert!"), (0, "redalert"), (0, None)
    )
    actual = run("track_phrase_posts", posts=post_rows, track_phrases=phrases)
    expected = [(0, 2, " Red"), (1, 1, " Red")]
    assert_rows(actual.select("arrival_id", "n_phrases", "first_phrase"), expected)


def test_score_of_exactly_five_triggers_alert(run):
    counts = series(a=[(0, 96), (24, 14), (25, 5), (25, -3)], short=[(0, 1), (23, 99)])
    assert_rows(
        run("trailing_baseline_scores", series_counts=counts),
        [
            ("a", hour(24), 14, 4.0, 5.0, True),
            ("a", hour(25), 5, 14 / 24, 5 - 14 / 24, False),
        ],
    )


def test_seasonal_bursts_meet_both_thresholds(run):
    counts = series(a=[(0, 2), (24, 3), (48, 5), (72, 14), (1, 9), (2, 10)])
    counts += series(flat=[(0, 50), (24, 50)])
    assert_rows(
        run("seasonal_baseline_bursts", series_counts=counts),
        [("a", hour(72), 14, 4.0, 3.0), ("a", hour(2), 10, 0.0, 11.0)],
    )


def test_local_day_has_25_hours_when_dst_ends(run):
    bins = {
        "26 21:45": 1,
        "26 22:00": 2,
        "27 00:00": 4,
        "27 01:00": 8,
        "27 01:15": None,
    }
    counts = [
        ("a", at(f"2019-10-{time}"), 900, n)
        for time, n in (bins | {"27 22:45": 16}).items()
    ]
    assert_rows(
        run("rebin_local_days", series_counts=counts),
        [
            ("a", datetime.date(2019, 10, 26), at("2019-10-25 22:00"), 86_400, 1, 1),
            ("a", datetime.date(2019, 10, 27), at("2019-10-26 22:00"), 90_000, 30, 4),
        ],
    )


def test_silhouette_scores_for_single_burst_and_constant_series(run):
    counts = series(a=[(0, 2), (2, 10)], flat=[(0, 3), (1, 3)])
    assert_rows(
        run("series_silhouette", series_counts=counts),
        [
            ("a", 3, 1, 1.0, 10.0, (60 / 64 + 96 / 100 + 0) / 3),
            ("flat", 2, 0, 3.0, None, None),
        ],
    )


def test_post_is_late_only_beyond_allowed_lateness(run):
    post_rows = posts((3, "a"), (2, None), (None, "a"), (3, "a"), (0.5, "a"))
    n_late = {0: 2, 60: 2, 600: 2, 3600: 1, 7200: 1, 86_400: 0}
    assert_rows(
        run("arrival_lateness_profile", posts=post_rows),
        [
            (DAY, allowed_lateness, 4, n, n / 4)
            for allowed_lateness, n in n_late.items()
        ],
    )


def test_top_entities_prefer_longest_match_and_break_ties_by_name(run):
    post_rows = posts(
        (0, "nice NICE", 1, 7), (1, "kansas-city, Kansas", 2, 7), (2, "kansas", 3, None)
    )
    assert_rows(
        run("daily_top_entities", posts=post_rows),
        [
            (DAY, "LOC", 1, "Kansas", 2, 2, 1),
            (DAY, "LOC", 2, "Nice", 2, 1, 1),
            (DAY, "ORG", 1, "Kansas City", 1, 1, 1),
        ],
    )


# Label a has counts [1, 4, 4, 0, 4], with bursts starting at hours 1 and 4. Label b is constant.
BURST_POSTS = [
    (0, "#a nul Nice", 1, 5),
    *((1.5, "#a #a bien. nul", 2, 9), (1.6, "#a #a bien. nul", 2, 9)),
    *(
        (2.0, "#a Nice", 3, 8),
        (2.1, "#a Nice", 4, 8),
        (2.2, "#a z", 5, None),
        (2.2, "#a y", 6, 7),
    ),
    (4, "#a #a #a #a #b Kansas", 7, None),
]
EXPECTED_BURST_RESULTS = {
    "burst_top_texts": [
        ("a", hour(1), 1, "#a Nice", 2, hour(2)),
        ("a", hour(1), 2, "#a #a bien. nul", 1, hour(1.5)),
        ("a", hour(1), 3, "#a y", 1, hour(2.2)),
        ("a", hour(4), 1, "#a #a #a #a #b Kansas", 1, hour(4)),
    ],
    "burst_author_concentration": [
        ("a", hour(1), 6, 3, 8, 2 / 6),
        ("a", hour(4), 1, 0, None, None),
    ],
    "burst_entities": [
        ("a", "Nice", "LOC", 2, 1),
        ("a", "Kansas", "LOC", 1, 0),
        ("b", "Kansas", "LOC", 0, 1),
    ],
    "burst_sentiment_shift": [
        ("a", False, 1, 1.0),
        ("a", True, 7, 15 / 7),
        ("b", False, 1, 2.0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_BURST_RESULTS)
def test_burst_drilldown_queries(run, name):
    assert_rows(run(name, posts=posts(*BURST_POSTS)), EXPECTED_BURST_RESULTS[name])


def test_cascades_deduplicate_reposts_by_first_arrival(run):
    source = json.loads(
        make_post_line(1, "2020-02-03 01:00", "le SuperBowl", user={"id": 5})
    )

    def make_repost(post_id, minute, embedded_post, user_id=None):
        time = f"{hour(minute / 60):%F %R}"
        return make_post_line(
            post_id, time, "RT", user={"id": user_id}, retweeted_status=embedded_post
        )

    lines = [
        (NEXT_DAY, make_repost(10, 600, source)),
        (DAY, make_repost(10, 59, source, 7)),
        (DAY, make_repost(11, 62, source | {"text": "edited", "user": None}, 7)),
        (DAY, make_repost(12, 63, source, 8)),
        (DAY, make_repost(13, 70, source)),
        (
            DAY,
            make_repost(14, 50, source | {"id": 2, "text": "é", "user": {"id": "5"}}),
        ),
        (DAY, make_repost(None, 99, source)),
        *(
            (DAY, make_repost(15, 99, source | invalid_field))
            for invalid_field in ({"text": 3}, {"created_at": ""})
        ),
        *(
            (DAY, make_repost(16, 99, payload))
            for payload in (source | {"id": "1"}, json.dumps(source), None)
        ),
    ]
    assert_rows(
        run(
            "repost_cascades",
            post_lines=[(line_id, *line) for line_id, line in enumerate(lines)],
        ),
        [
            (1, hour(1), 5, True, 4, 2, 120, 600),
            (2, hour(1), None, False, 1, 0, -600, -600),
        ],
    )


def test_row_level_and_word_list_queries_drop_no_records(run):
    tables = {
        "posts": list(posts((0, "Le chat le"), (None, "RT"), (0, None))),
        "post_lines": [(1, DAY, "{"), (2, DAY, make_post_line(1, "2020-02-03", ""))],
    }
    assert run("tokenize", **tables).count() == 4
    assert rows(run("write_results", **tables)) == tables["posts"]
    assert_rows(
        run("parse_created_at", **tables).drop("written_time"),
        [(1, None), (2, hour(0))],
    )
    assert_rows(run("read_word_list", **tables), [("le", 2), ("jamais", 0)])
    noise_counts = [(token.lower(), int(token == "RT")) for token in NOISE_TOKENS]
    assert_rows(
        run("union_word_lists", **tables), [("le", 2), ("jamais", 0), *noise_counts]
    )
