"""Run a corpus query over a folder of Parquet tables, and store its result."""

import argparse
from collections.abc import Sequence

from postpulse.llm import queries
from postpulse.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in queries.ALL}
    parser = argparse.ArgumentParser(
        prog="python -m postpulse.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and embeddings"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
