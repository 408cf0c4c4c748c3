"""Helpers for building small inputs and comparing results."""

import datetime
import itertools
import json
import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postpulse.sources import files
from postpulse.sources.tables import SCHEMAS, table_path

UTC = datetime.timezone.utc


def get_data_dir(name: str) -> str:
    """Return the directory of the standard tables for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(time: str) -> datetime.datetime:
    """The UTC instant written like ``2020-02-03 00:05``."""
    return datetime.datetime.fromisoformat(time).replace(tzinfo=UTC)


def make_post_line(post_id: int | None, time: str, text: str | None, **fields) -> str:
    """Serialize a post as a JSON line for a daily archive file."""
    created_at = at(time).strftime("%a %b %d %H:%M:%S +0000 %Y")
    return json.dumps({"id": post_id, "created_at": created_at, "text": text, **fields})


def write_lines(path: Path, lines) -> str:
    """Write a text file and give it the latest modification time in its directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    _set_latest_mtime(path)
    return str(path)


def write_table(path: Path | str, name: str, records) -> None:
    """Write rows as one Parquet file with the schema of a standard table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in records], schema
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    temp_path = Path(path).with_name("_incomplete")
    pq.write_table(table, temp_path)
    temp_path.rename(path)
    _set_latest_mtime(Path(path))


def _set_latest_mtime(path: Path) -> None:
    latest_mtime = max(entry.stat().st_mtime for entry in path.parent.iterdir())
    os.utime(path, (latest_mtime + 1, latest_mtime + 1))


def write_tables(data_dir: Path, **tables) -> str:
    """Write all standard tables, leaving unspecified ones empty, and return the directory."""
    for name in SCHEMAS:
        write_table(table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _to_utc(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = (
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect sorted rows, with timestamps in UTC regardless of the system time zone."""
    return _sort_rows([tuple(row.values()) for row in _to_utc(result).to_pylist()])


def _sort_rows(records) -> list[tuple]:
    def sort_key(record: tuple) -> list:
        return [
            (
                value is None,
                float(f"{value:.6g}") if isinstance(value, float) else value,
            )
            for value in record
        ]

    return sorted(records, key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(result: DataFrame | pa.Table, expected) -> None:
    """Assert that rows match in any order, within floating-point tolerance."""
    actual_rows = rows(result)
    expected_rows = _sort_rows(map(tuple, expected))
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if not _values_match(*pair)
    ]
    assert not mismatches, f"found and expected differ first at {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match the expected table."""
    actual_utc = _to_utc(result)
    expected_utc = _to_utc(expected)
    assert (
        actual_utc.schema == expected_utc.schema
    ), f"{actual_utc.schema}\nexpected\n{expected_utc.schema}"
    assert_rows(actual_utc, rows(expected_utc))


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash just after a micro-batch write."""
    (commits_dir,) = output_dir.glob("**/_checkpoint/commits")
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def failing_publication(after: int = 0) -> Iterator[None]:
    """Inject a publish failure once ``after`` versions succeed, and assert the job raises it."""
    original_rename = files.rename
    call_counter = itertools.count()

    def rename_or_fail(*args) -> None:
        if next(call_counter) >= after:
            raise OSError("stopped by the test")
        original_rename(*args)

    with mock.patch.object(files, "rename", rename_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
