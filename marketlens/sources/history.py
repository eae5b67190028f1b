"""The append-only history table.

History is a Parquet table partitioned by ``extract_date`` at a path the
caller chooses (a shared file system or object store on a cluster).  Loads only
append, so readers see a consistent set of committed files, and queries that
filter on the extraction day prune partitions.  Maintenance writes a whole new
version of the table beside the old one; readers take the newest finished
version, and queries already running keep the files they started with.

One job at a time may write to a history: a load completes whatever load it
finds unfinished, so two at once would store rows twice.

The table is path-based on purpose: no metastore service is needed, and a
SQL report reads it through a temporary view named ``coins``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.schemas import HISTORY_COLUMNS, HISTORY_DDL
from marketlens.sources.listing import few_listing_tasks

HISTORY_VIEW = "coins"


def _has_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def history_exists(spark: SparkSession, path: str) -> bool:
    """True when a history table has been created at ``path``."""
    return _has_files(spark, os.path.join(path, "_SUCCESS")) or _has_files(spark, path)


def empty_history(spark: SparkSession) -> DataFrame:
    """An empty DataFrame with the history schema."""
    return spark.createDataFrame([], HISTORY_DDL)


VERSIONS = "_versions"


def _numbered_folders(spark: SparkSession, folder: str, finished: bool = True) -> list[int]:
    """Numbers n of the folders ``v=<n>``, by default only of those whose write finished."""
    fs, hp = _file_system(spark, folder)
    if not fs.exists(hp):
        return []
    found = []
    for status in fs.listStatus(hp):
        name = status.getPath().getName()
        if name.startswith("v=") and (not finished or _has_files(spark, f"{status.getPath()}/_SUCCESS")):
            found.append(int(name[2:]))
    return sorted(found)


def data_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the current rows: the newest finished version, or ``path`` itself."""
    versions = _numbered_folders(spark, os.path.join(path, VERSIONS))
    return os.path.join(path, VERSIONS, f"v={versions[-1]}") if versions else path


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history rows with the declared schema (partition column typed DATE)."""
    folder = data_folder(spark, path)
    with few_listing_tasks(spark):
        rows = spark.read.schema(HISTORY_DDL).option("basePath", folder).parquet(folder)
    return rows.select(*HISTORY_COLUMNS)


def replace_history(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Make ``rows`` the whole history.

    They are written as a new version, which counts once it is complete; a run that breaks off
    leaves the old version in place.  Old versions are kept until the owner of the table
    removes them.
    """
    versions = _numbered_folders(spark, os.path.join(path, VERSIONS), finished=False)
    _write_rows(rows, os.path.join(path, VERSIONS, f"v={versions[-1] + 1 if versions else 1}"), "errorifexists")
    refresh_times_index(spark, path)


def create_history_table(spark: SparkSession, path: str, seed: DataFrame | None = None) -> DataFrame:
    """Create the history table at ``path`` when it is absent; never touch stored rows.

    ``seed`` optionally gives rows to start a new table with (for instance an
    export of an existing history); it is ignored when the table exists.
    Returns the table's rows after the step.  Running it twice changes nothing.
    """
    if not history_exists(spark, path):
        rows = seed.select(*HISTORY_COLUMNS) if seed is not None else empty_history(spark)
        write_history_rows(rows, path, mode="errorifexists")
        if seed is not None:
            refresh_times_index(spark, path)
    return read_history(spark, path)


def write_history_rows(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Add rows to the current version of the history at ``path``."""
    _write_rows(rows, data_folder(rows.sparkSession, path), mode)


def _write_rows(rows: DataFrame, folder: str, mode: str) -> None:
    """Write rows in history column order, partitioned by extraction day.

    The ``rebalance`` hint lets adaptive execution split a heavy day across
    tasks and merge light ones, so files stay evenly sized.
    """
    (
        rows.select(*HISTORY_COLUMNS)
        .hint("rebalance", "extract_date")
        .write.mode(mode)
        .partitionBy("extract_date")
        .parquet(folder)
    )


def scan_history(spark: SparkSession, path: str, view: str = HISTORY_VIEW) -> DataFrame:
    """Register the stored history as temporary view ``view`` (default ``coins``)."""
    history = read_history(spark, path)
    history.createOrReplaceTempView(view)
    return spark.table(view)


def register_history(history: DataFrame, view: str = HISTORY_VIEW) -> DataFrame:
    """Register any history DataFrame under ``view`` for SQL reports."""
    history.createOrReplaceTempView(view)
    return history.sparkSession.table(view)


def max_stored_id(history: DataFrame) -> int:
    """Largest stored id, 0 for an empty history (a single scalar to the driver)."""
    value = history.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


# ---------------------------------------------------------------------------
# Index of stored snapshots.
# ---------------------------------------------------------------------------
# Beside the history rows (under a folder Spark's readers skip because its name
# starts with an underscore) each load adds its snapshots: extraction times, row
# counts, missing prices and the largest id they cover.  Later loads read these plus only
# the history rows with larger ids, which Parquet statistics on the increasing ids
# let Spark skip to, instead of every stored row.  Rows must be added through this
# package: rows added another way, with ids already covered, would be missed.
TIMES_INDEX = "_loaded_snapshots"
INDEX_DDL = "batch_id STRING, extracted_at TIMESTAMP_NTZ, stored_rows BIGINT, null_prices BIGINT, upto_id BIGINT"


def _indexed(spark: SparkSession, folder: str) -> tuple[DataFrame, int, int]:
    """The index of a version's folder, the largest id that it covers and its newest part."""
    parts = _numbered_folders(spark, os.path.join(folder, TIMES_INDEX))
    if not parts:
        return spark.createDataFrame([], INDEX_DDL), 0, 0
    index = spark.read.schema(INDEX_DDL).parquet(*[os.path.join(folder, TIMES_INDEX, f"v={part}") for part in parts])
    return index, int(index.agg(F.max("upto_id")).first()[0] or 0), parts[-1]


def _snapshots_of(rows: DataFrame) -> DataFrame:
    return rows.groupBy("batch_id", "extracted_at").agg(
        F.count(F.lit(1)).alias("stored_rows"), F.count_if(F.col("current_price").isNull()).alias("null_prices")
    )


def stored_snapshots(spark: SparkSession, history_path: str) -> DataFrame:
    """Rows and missing prices stored for snapshots and extraction times, in one or more parts each."""
    index, covered, _ = _indexed(spark, data_folder(spark, history_path))
    recent = read_history(spark, history_path).filter(F.col("id") > F.lit(covered))
    return index.drop("upto_id").unionByName(_snapshots_of(recent))


def stored_times(spark: SparkSession, history_path: str) -> DataFrame:
    """Distinct stored extraction times (NULL once if stored), read through the index."""
    return stored_snapshots(spark, history_path).select("extracted_at").distinct()


def refresh_times_index(spark: SparkSession, history_path: str) -> None:
    """Add the snapshots of rows that the index does not cover yet."""
    folder = data_folder(spark, history_path)
    _, covered, part = _indexed(spark, folder)
    recent = read_history(spark, history_path).filter(F.col("id") > F.lit(covered))
    upto = recent.agg(F.max("id")).first()[0]
    if upto is None:
        return
    (
        _snapshots_of(recent)
        .withColumn("upto_id", F.lit(int(upto)).cast("bigint"))
        .write.mode("errorifexists")
        .parquet(os.path.join(folder, TIMES_INDEX, f"v={part + 1}"))
    )


# ---------------------------------------------------------------------------
# Loads under way.
# ---------------------------------------------------------------------------
# A load first writes its rows, ids included, to a folder of its own under this
# one.  If it breaks off while adding them to history, the next load adds those
# that are missing.
LOADS = "_loads"
FINISHED = "_FINISHED"


def _file_system(spark: SparkSession, path: str):
    hp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hp


def record_load(rows: DataFrame, history_path: str) -> str:
    """Write a load's rows before they are added to history; returns their folder."""
    folder = os.path.join(history_path, LOADS, uuid.uuid4().hex)
    rows.select(*HISTORY_COLUMNS).write.parquet(folder)
    return folder


def read_load(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(HISTORY_DDL).parquet(folder)


def drop_load(spark: SparkSession, folder: str) -> None:
    """Remove the record of a load that this run made and finished."""
    fs, hp = _file_system(spark, folder)
    fs.delete(hp, True)


def complete_loads(spark: SparkSession, history_path: str) -> None:
    """Add the missing rows of earlier loads that broke off; their records stay, marked as finished."""
    fs, loads = _file_system(spark, os.path.join(history_path, LOADS))
    if not fs.exists(loads):
        return
    for status in fs.listStatus(loads):
        folder = status.getPath().toString()
        (_, written), (_, finished) = (_file_system(spark, f"{folder}/{name}") for name in ("_SUCCESS", FINISHED))
        if not fs.exists(written) or fs.exists(finished):
            continue
        rows = read_load(spark, folder)
        first, last = rows.agg(F.min("id"), F.max("id")).first()
        if first is not None:
            stored = read_history(spark, history_path).where(F.col("id").between(first, last)).select("id")
            write_history_rows(rows.join(stored, "id", "left_anti"), history_path)
        fs.create(finished).close()


def stored_max_id(spark: SparkSession, history_path: str) -> int:
    """Largest stored id, reading only rows newer than the index (0 when empty)."""
    _, covered, _ = _indexed(spark, data_folder(spark, history_path))
    newer = read_history(spark, history_path).filter(F.col("id") > F.lit(covered))
    value = newer.agg(F.max("id")).first()[0]
    return int(value) if value is not None else covered


# Cross-check SQL (DuckDB): the stored rows, unchanged.
STORED_HISTORY_SQL = "SELECT * FROM coin_history"
