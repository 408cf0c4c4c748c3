"""Versioned job outputs with atomic commits.

A job writes to a hidden draft directory and commits it by renaming it to the next version:
``v00000001``, ``v00000002`` and so on. Readers never see partial results, an interrupted job leaves
the previous version current, and a rerun replaces a result without deleting any files. Like Spark's
streaming checkpoints, this requires atomic renames and a single writer per output.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.runtime import create_local_dataframe, materialize
from postpulse.sources import files
from postpulse.sources.sinks import write_results

_NOTES_FILE = "_notes.json"
# A partition spread across this many versions is compacted by the next write.
MAX_PIECES = 32

# Merge function: takes the existing rows and the updates, and returns the replacement rows.
Combine = Callable[[DataFrame, DataFrame], DataFrame]


class DraftVersion(NamedTuple):
    """An uncommitted version: its staging directory and the metadata to commit with it."""

    folder: str
    notes: dict[str, Any]


class VersionedOutput:
    """Tracks an output directory's versions: those present when opened, plus its own commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        names = files.list_names(spark, self.path)
        self.versions = [name for name in names if re.fullmatch(r"v\d{8}", name)]
        self.notes: dict[str, Any] = {}
        if self.versions:
            self.notes = json.loads(files.read_bytes(spark, self.latest(_NOTES_FILE)))

    @property
    def next_version(self) -> str:
        """The version name that the next draft will be committed under."""
        return f"v{int(self.versions[-1][1:]) + 1 if self.versions else 1:08d}"

    def latest(self, subpath: str = "") -> str:
        """Return the path of the latest version, or of ``subpath`` within it."""
        if not self.versions:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return f"{self.path}/{self.versions[-1]}/{subpath}".rstrip("/")

    def read(self, table_name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a Parquet table from the latest version, using the schema of ``like`` if given."""
        if like is None:
            return self.spark.read.parquet(self.latest(table_name))
        return (
            self.spark.read.schema(like.schema)
            .parquet(self.latest(table_name))
            .select(*like.columns)
        )

    def read_all(self, table_name: str) -> DataFrame:
        """Read an append-only Parquet table, such as a stream's quarantine, across all versions."""
        # As in read(), exclude versions that a running stream has committed since this was opened.
        known_versions = set(self.versions)
        paths = files.glob_paths(self.spark, self.path, f"v*/{table_name}")
        return self.spark.read.parquet(
            *(path for path in paths if path.split("/")[-2] in known_versions)
        )

    def publish(
        self,
        table_name: str,
        rows: DataFrame,
        split_by: str | None = None,
        **extra_tables: DataFrame,
    ) -> DataFrame:
        """Commit Parquet tables as the next version and return ``rows`` read back from storage."""
        with self.draft() as draft:
            write_results(rows, f"{draft.folder}/{table_name}", split_by=split_by)
            for name, df in extra_tables.items():
                df.write.parquet(f"{draft.folder}/{name}")
        return self.read(table_name, like=rows)

    @contextmanager
    def draft(self) -> Iterator[DraftVersion]:
        """Stage the next version and commit it if the block exits without an exception."""
        draft = DraftVersion(f"{self.path}/_draft-{uuid.uuid4().hex}", dict(self.notes))
        yield draft
        version = self.next_version
        metadata_json = json.dumps(draft.notes).encode()
        files.write_bytes(self.spark, f"{draft.folder}/{_NOTES_FILE}", metadata_json)
        files.rename(self.spark, draft.folder, f"{self.path}/{version}")
        self.versions.append(version)
        self.notes = draft.notes


class VersionedTable:
    """A Parquet table with atomic partition-level updates.

    Each version contains only the partitions it changed, and its metadata maps every partition to
    the versions holding its data. Caller metadata, such as the last applied batch ID, is committed
    atomically with the rows, which allows updates to be idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
    ):
        """``partition`` is a date or integer expression; if omitted, a single partition is used."""
        self.output = VersionedOutput(spark, path)
        self.schema = schema
        self._partition = (F.lit(0) if partition is None else partition).cast("string")
        self._empty = create_local_dataframe(spark, [], schema)

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata of the latest version."""
        return self.output.notes

    @property
    def partitions(self) -> dict[str, list[str]]:
        """A mapping from each partition to the versions that contain its rows."""
        return self.notes.get("partitions", {})

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of ``rows``."""
        return sorted(
            row[0] for row in rows.select(self._partition).distinct().collect()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        paths = [
            _partition_folder(self.output, version, partition)
            for partition, versions in self.partitions.items()
            if partitions is None or partition in partitions
            for version in versions
        ]
        return (
            self.output.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else self._empty
        )

    def write(
        self,
        rows: DataFrame,
        replace: Collection[str] = (),
        quarantine: DataFrame | None = None,
        **metadata: Any,
    ) -> None:
        """Drop the partitions in ``replace`` and append ``rows`` in a single commit."""
        if to_compact := {
            key
            for key, versions in self.partitions.items()
            if len(versions) >= MAX_PIECES
        }:
            rows = self.read(to_compact - {*replace}).union(
                rows.select(*self._empty.columns)
            )
            replace = to_compact.union(replace)
        with self.output.draft() as draft:
            (
                rows.select(*self._empty.columns, self._partition.alias("part"))
                .hint("rebalance", "part")
                .write.partitionBy("part")
                .parquet(f"{draft.folder}/rows", compression="zstd")
            )
            if quarantine is not None:
                quarantine.write.parquet(f"{draft.folder}/quarantine")
            partitions = {
                key: versions
                for key, versions in self.partitions.items()
                if key not in replace
            }
            for partition in _list_partitions(self.output.spark, draft.folder):
                partitions[partition] = [
                    *partitions.get(partition, []),
                    self.output.next_version,
                ]
            draft.notes.update(metadata, schema=self.schema, partitions=partitions)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Combine,
        quarantine: DataFrame | None = None,
        **metadata: Any,
    ) -> None:
        """Overwrite the partitions affected by ``updates`` with ``merge_fn(existing, updates)``."""
        if not self.partitions:
            self.write(merge_fn(self._empty, updates), (), quarantine, **metadata)
            return
        updates = materialize(updates)
        affected_partitions = self.partitions_of(updates)
        self.write(
            merge_fn(self.read(affected_partitions), updates),
            affected_partitions,
            quarantine,
            **metadata,
        )


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the :class:`VersionedTable` at ``path``."""
    metadata = VersionedOutput(spark, path).notes
    if "schema" not in metadata:
        raise FileNotFoundError(f"no table has been published in {path}")
    return VersionedTable(spark, path, metadata["schema"]).read()


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List directories a :class:`VersionedTable` no longer references, for retention cleanup."""
    output = VersionedOutput(spark, path)
    return [
        _partition_folder(output, version, partition)
        for version in output.versions
        for partition in _list_partitions(spark, f"{output.path}/{version}")
        if version not in output.notes["partitions"].get(partition, [])
    ]


def _partition_folder(output: VersionedOutput, version: str, partition: str) -> str:
    return f"{output.path}/{version}/rows/part={partition}"


def _list_partitions(spark: SparkSession, version_dir: str) -> list[str]:
    return [
        name.removeprefix("part=")
        for name in files.list_names(spark, f"{version_dir}/rows")
    ]


def upsert_by_key(key_cols: Sequence[str]) -> Combine:
    """Return a merge function that upserts rows by ``key_cols``."""
    return lambda existing, updates: existing.join(
        updates, list(key_cols), "anti"
    ).unionByName(updates)


def sum_by_key(key_cols: Sequence[str]) -> Combine:
    """Return a merge function that groups by ``key_cols`` and sums all other columns."""

    def merge_sums(existing: DataFrame, updates: DataFrame) -> DataFrame:
        agg_exprs = [
            F.sum(name).alias(name) for name in existing.columns if name not in key_cols
        ]
        return existing.unionByName(updates).groupBy(*key_cols).agg(*agg_exprs)

    return merge_sums
