"""Test column expressions against known examples and pure Python implementations."""

import datetime
import re
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions import clock, layouts, text
from postpulse.runtime import create_local_dataframe
from tests.support import UTC, at, rows


def evaluate(spark, expression, values, sql_type="STRING"):
    """Load the values into a ``value`` column and return the expression's result for each."""
    df = create_local_dataframe(
        spark, enumerate(values), f"place INT, value {sql_type}"
    )
    return [
        result for _, result in rows(df.select("place", expression.alias("result")))
    ]


def assert_evaluates_to(spark, expression, examples, sql_type="STRING"):
    assert evaluate(spark, expression, examples, sql_type) == list(examples.values())


def test_split_words_drops_only_trailing_empty_tokens(spark):
    examples = {
        " a  b \n": ["", "a", "", "b"],
        "a\tb\r\nc": ["a\tb\r", "c"],
        "a ": ["a "],
        "": [""],
        " \n ": [],
        None: None,
    }
    assert_evaluates_to(spark, text.split_words("value"), examples)


@settings(max_examples=5, deadline=None, database=None)
@given(texts=st.lists(st.text("aÉ7# \n\t\r\x0b ́.!?…-🔥", max_size=12), min_size=60))
def test_tokenization_matches_python(spark, texts):
    def tokenize(value):
        words = [word for word in re.split("[ \n]", value) if word]
        sentences = (
            sentence.strip(" \t\n\x0b\f\r") for sentence in re.split("[.!?]", value)
        )
        return [
            words,
            [word for word in words if word.startswith("#")],
            re.findall("[aÉ7]+", value),
            [sentence for sentence in sentences if sentence],
        ]

    tokenizers = (text.words, text.hashtags, text.terms, text.sentences)
    actual = evaluate(
        spark, F.array(*(tokenizer("value") for tokenizer in tokenizers)), texts
    )
    assert actual == [tokenize(value) for value in texts]


def test_tags_match_whole_words_and_keywords_match_substrings(spark):
    texts = ["#SUPERBOWL\n#superbowl", "#SuperBowl!", "lesuperBOWL", "ſuperbowl", None]
    assert evaluate(spark, text.count_tags("value", ["#SuperBowl"]), texts) == [
        2,
        0,
        0,
        0,
        0,
    ]
    assert evaluate(spark, text.count_tags("value", ["LeSuperbowl"]), texts) == [
        0,
        0,
        1,
        0,
        0,
    ]
    actual = evaluate(spark, text.has_keyword("value", "superbowl"), texts)
    assert actual == [True, True, True, False, None]


def test_has_keyword_treats_newlines_as_spaces(spark):
    assert_evaluates_to(
        spark,
        text.has_keyword("value", "super bowl"),
        {"Super\nBowl": True, "super\tbowl": False},
    )


def test_equals_ignore_case_is_accent_sensitive(spark):
    examples = {"ÉTÉ": True, "ete": False, "été": False}
    assert_evaluates_to(spark, text.equals_ignore_case("value", F.lit("été")), examples)


def test_created_at_is_parsed_strictly(spark):
    examples = {
        "Mon Feb 03 00:05:00 +0000 2020": at("2020-02-03 00:05"),
        "Fri Feb 29 23:30:00 -0530 2020": at("2020-03-01 05:00"),
        "Sat Feb 29 00:00:00 +0000 2019": None,
        "Mon Feb 03 24:00:00 +0000 2020": None,
        "Mon Feb 3 00:05:00 +0000 2020": None,
        "Mon Feb 03 00:05:00 +0000 2020\n": None,
        "2020-02-03T00:05:00Z": None,
        "": None,
    }
    assert_evaluates_to(spark, clock.parse_created_at("value"), examples)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris", "Asia/Kolkata"])
def test_datetime_functions_match_python_across_dst_transitions(spark, zone):
    starts = [
        "1969-12-31 20:00",
        "2019-10-26 20:00",
        "2020-03-07 22:00",
        "2020-03-28 20:00",
    ]
    step = datetime.timedelta(seconds=1799.5)
    timestamps = [at(start) + step * index for start in starts for index in range(20)]
    fields = F.struct(
        clock.hour_key("value", zone),
        clock.to_local_date("value", zone),
        clock.is_in_hour_range("value", 23, 5, zone),
        clock.format_gmt("value"),
        F.unix_seconds(clock.floor_time("value")),
        F.unix_seconds(clock.parse_hour_key(clock.hour_key("value"))),
    )
    for ts, actual in zip(
        timestamps, evaluate(spark, fields, timestamps, "TIMESTAMP"), strict=True
    ):
        local_ts = ts.astimezone(ZoneInfo(zone))
        hour_start = ts.timestamp() // 3600 * 3600
        assert list(actual.values()) == [
            f"{local_ts:%Y%m%d%H}",
            local_ts.date(),
            local_ts.hour >= 23 or local_ts.hour < 5,
            f"{ts.day} {ts.astimezone(UTC):%b %Y %H:%M:%S} GMT",
            hour_start,
            hour_start,
        ]


def test_report_layouts(spark):
    report_df = create_local_dataframe(
        spark,
        [(3, "fou", "2020020300", None, "#a, b", "Miami", "LOC", 0.0)],
        "n BIGINT, word STRING, hour_key STRING, duration_s BIGINT, label STRING,"
        " entity STRING, entity_type STRING, sentiment DOUBLE",
    )
    report_layouts = (
        layouts.TRENDING_WORDS,
        layouts.TIMELINE,
        layouts.TOPIC_WORDS,
        layouts.MENTIONS,
    )
    assert rows(report_df.select(*map(layouts.render, report_layouts))) == [
        ("(3,fou)", "2020020300, ,3,#a, b", "3,  fou,  2020020300", "Miami, LOC 0.0")
    ]
