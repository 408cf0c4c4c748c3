"""Check every query that has an equivalent SQL statement against DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from postpulse.plans.catalog import all_queries, all_statements
from tests.support import assert_same_table, run_sql

QUERIES = all_queries()
STATEMENTS = all_statements()

# These queries have steps that could fail on empty input: file I/O, totals or iterative algorithms.
QUERIES_WITH_EAGER_STEPS = [
    *sorted(QUERIES.keys() - STATEMENTS.keys()),
    *(
        "topic_entities",
        "ingest_post_archive",
        "merge_archive_into_posts",
        "archive_quality_report",
    ),
    *(
        "arrival_lateness_profile",
        "vocabulary_ranking",
        "night_day_word_contrast",
        "topic_lead_lag",
    ),
    *(
        "hashtag_communities",
        "export_topic_series",
        "upsert_topic_series",
        "detect_topic_bursts",
    ),
    *("stream_burst_alerts", "stream_hashtag_spells", "stream_topic_words_per_file"),
    *("assign_saved_levels", "discover_events"),
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected tests' query results, keyed by query name and dataset.

    Planning dominates the runtime of queries this small, so they run concurrently.
    """

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "standard"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables), STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_table(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_EAGER_STEPS)
def test_empty_input_returns_no_rows(results, name, tables):
    assert results[name, tables].result().num_rows == 0
