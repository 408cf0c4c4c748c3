"""Spark session setup and helpers for checkpointing, broadcasting and scratch storage."""

import atexit
import io
import shutil
import tempfile
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postpulse.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_applications_with_package: set[str] = set()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. The settings applied here do not affect job results."""
    builder = (
        SparkSession.builder.appName("postpulse")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Recording the call site of every Column operation triples the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(config or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(
    spark: SparkSession, changes: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors for checkpoints and intermediate tables.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local sessions fall back to a
    temporary folder, which is deleted when the process exits.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_folder or _create_temp_folder(sc.master))
    return (configured_folder or sc.getCheckpointDir()).rstrip("/")


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="postpulse-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint that survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast row and size limits.

    A single task scans up to the row limit, so the cost is bounded regardless of input size.
    This triggers a Spark action, so materialize an expensive DataFrame first.
    """
    row_sizes_df = df.select(F.octet_length(F.to_json(F.struct("*"))).alias("size"))
    limited_df = row_sizes_df.coalesce(1).limit(MAX_BROADCAST_ROWS + 1)
    n_rows, n_bytes = limited_df.agg(F.count("*"), F.sum("size")).first()
    return n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if(can_broadcast: bool, df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``can_broadcast`` is true, otherwise materialize it.

    ``can_broadcast`` is the result of :func:`fits_broadcast` on a DataFrame at least as large.
    Without the hint, the join shuffles and adaptive query execution (AQE) splits the other side's
    skewed keys across tasks. AQE only does this when both sides come directly from a shuffle
    rather than an aggregate, which is why an oversized DataFrame is materialized.
    """
    return F.broadcast(df) if can_broadcast else materialize(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast limits, otherwise materialize it."""
    return broadcast_if(fits_broadcast(df), df)


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Like :func:`broadcast_if_small`, but materialize ``df`` first to avoid recomputing it."""
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small collection of Python rows.

    Using Arrow gives the planner a size estimate and avoids starting Python workers.
    """
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def broadcast_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Like :func:`create_local_dataframe`, but add a broadcast hint if the data is small enough."""
    table = _to_arrow_table(rows, schema)
    return broadcast_if(
        table.nbytes <= MAX_BROADCAST_BYTES, spark.createDataFrame(table)
    )


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    spark_schema = StructType.fromDDL(schema).toNullable()
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers when it runs from a source checkout."""
    sc = spark.sparkContext
    package_path = Path(__file__).parent
    if sc.applicationId in _applications_with_package or not package_path.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_path.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_path.parent))
    zip_path = f"{scratch_folder(spark, package_path.name)}.zip"
    files.write_bytes(spark, zip_path, buffer.getvalue())
    sc.addPyFile(zip_path)
    _applications_with_package.add(sc.applicationId)
