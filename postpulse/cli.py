"""Command-line interface. Each job is a subcommand, and its parameters are exposed as options."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from postpulse.jobs import archive, clustering, models, reports, series, summaries
from postpulse.plans.catalog import all_queries
from postpulse.runtime import build_session
from postpulse.sources import sinks
from postpulse.sources.libsvm import read_libsvm
from postpulse.sources.tables import SCHEMAS, read_with_schema, stream_post_table
from postpulse.sources.text_files import Paths
from postpulse.sources.word_lists import read_stop_words, with_noise_tokens
from postpulse.streaming import burst_replay, day_files, final_counts, live_tables
from postpulse.streaming.runner import TriggerConfig

JobFunction = Callable[..., DataFrame]

JOBS: dict[str, JobFunction] = {
    "trending-words": reports.night_trending_words,
    "timeline": reports.topic_timeline,
    "top-words": reports.topic_top_words,
    "top-words-per-day": reports.topic_words_per_day,
    "entities": reports.topic_entities,
    "entities-by-model": reports.topic_entities_by_model,
    "entities-by-text-model": reports.topic_entities_by_text_model,
    "ingest": archive.ingest_archive,
    "ingest-stream": day_files.ingest_posts,
    "merge": archive.merge_archive,
    "quality": archive.report_quality,
    "tokenize": archive.build_token_table,
    "detect-bursts": series.detect_bursts,
    "replay-bursts": burst_replay.replay_bursts,
    "export-series": series.export_topic_series,
    "consolidate-reports": series.consolidate_reports,
    "upsert-series": series.upsert_topic_series,
    "cluster-series": clustering.cluster_series,
    "cluster-vectors": clustering.cluster_vectors,
    "fit-levels": clustering.fit_two_levels,
    "score-levels": clustering.score_levels,
    "train-sentiment": models.train_sentiment,
    "train-tagger": models.train_tagger,
    "train-topic": models.train_topic_classifier,
    "score-sentiment": models.score_sentiment,
    "score-topic": models.score_topic,
    "summarize-authors": summaries.summarize_authors,
    "summarize-words": summaries.summarize_words,
}

# Streaming jobs, which read posts from either Parquet files or day files.
LIVE_JOBS: dict[str, JobFunction] = {
    "live-hourly-counts": final_counts.publish_hourly_counts,
    "live-timelines": live_tables.topic_timelines,
    "live-phrases": live_tables.phrase_counts,
    "live-alerts": live_tables.burst_alerts,
    "live-trending-words": live_tables.trending_words,
    "live-entities": live_tables.entity_sentiment,
    "live-spells": live_tables.hashtag_spells,
    "live-emerging": live_tables.emerging_hashtags,
}

_OPTION_HELP = {
    **{
        name: f"Parquet data with the columns {schema}"
        for name, schema in SCHEMAS.items()
    },
    "day_files": "day files, or folders that hold them",
    "output": "the folder to publish in; the same folder again resumes or replaces",
    "model": "the output folder of the job that fitted the model",
    "stop_words": "a text file of words to leave out",
    "stop_word_file": "a text file of words to leave out (default: Spark's French list)",
    "vectors": "LIBSVM files",
    "text_model": "a function that loads the model, as module:function",
    "files_per_trigger": "the most files to take at once (default: all new ones)",
    "interval": "keep running, and look for input this often, as in '9 seconds'",
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_option(parser, name: str, **kwargs: Any) -> None:
    default_help = None if kwargs.get("default") is None else "default: %(default)s"
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        help=_OPTION_HELP.get(name, default_help),
        **kwargs,
    )


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    is_required = parameter.default is parameter.empty
    kwargs: dict[str, Any] = (
        {"required": True} if is_required else {"default": parameter.default}
    )
    if parameter.annotation is bool:
        kwargs["action"] = "store_true"
    elif parameter.annotation in (int, float):
        kwargs["type"] = parameter.annotation
    elif parameter.annotation == int | None:
        kwargs["type"] = int
    elif parameter.annotation in (Paths, Sequence[str]):
        kwargs["nargs"] = "+"
    _add_option(parser, parameter.name, **kwargs)


def _add_job(subparsers, name: str, job: JobFunction) -> None:
    description = inspect.getdoc(job).replace("``", "")
    job_parser = subparsers.add_parser(
        name, help=_get_docstring_summary(job), description=description
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.name == "pace":
            default = parameter.default.files_per_trigger
            _add_option(job_parser, "files_per_trigger", type=int, default=default)
            _add_option(job_parser, "interval")
        elif parameter.name == "posts" and name in LIVE_JOBS:
            source_group = job_parser.add_mutually_exclusive_group(required=True)
            _add_option(source_group, "posts")
            _add_option(source_group, "day_files", nargs="+")
            _add_option(job_parser, "files_per_trigger", type=int)
        elif parameter.name != "spark":
            _add_parameter(job_parser, parameter)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="postpulse", description="Find and explain bursts in posts."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument("data_dir", help="the folder of the standard tables")
    query_parser.add_argument("--output", help="a new folder to write the result to")
    query_parser.add_argument("--format", choices=sinks.FILE_FORMATS, default="parquet")
    for name, job in (JOBS | LIVE_JOBS).items():
        _add_job(subparsers, name, job)
    return parser


def _resolve_argument(
    spark: SparkSession, name: str, options: argparse.Namespace
) -> Any:
    """Resolve a job parameter to its raw option value, or load the input that the option names."""
    if name == "spark":
        return spark
    if name == "pace":
        return TriggerConfig(options.files_per_trigger, options.interval)
    value = getattr(options, name)
    if name == "posts" and options.command in LIVE_JOBS:
        if value is None:
            return day_files.stream_posts(
                spark, options.day_files, options.files_per_trigger
            )
        return stream_post_table(spark, value, options.files_per_trigger)
    if name == "stop_words":
        return with_noise_tokens(read_stop_words(spark, value))
    if name == "vectors":
        return read_libsvm(spark, value, options.width)
    if name == "text_model":
        return pkgutil.resolve_name(value)
    return read_with_schema(spark, value, name) if name in SCHEMAS and value else value


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the job or query selected by the parsed options."""
    if options.command == "query":
        result = all_queries()[options.name](spark, options.data_dir)
        if options.output:
            return sinks.write_results(result, options.output, options.format)
        return result
    job = (JOBS | LIVE_JOBS)[options.command]
    return job(
        **{
            name: _resolve_argument(spark, name, options)
            for name in inspect.signature(job).parameters
        }
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print a preview of its result."""
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("postpulse").setLevel(logging.INFO)
    result = run(build_session(options.master), options)
    if options.show:
        sinks.preview(result, options.show)
