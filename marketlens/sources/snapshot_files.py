"""Raw and processed snapshot files (CSV with a header row).

Raw snapshots are written one file set per ``batch_id`` (a ``batch_id=...``
directory under the raw folder).  Existing snapshots are never overwritten:
a batch whose directory already holds rows is skipped, so re-running an
extraction adds nothing.  Processed output is replaced by runs: each write
goes to a new ``run=<n>`` folder and readers take the newest run, so a reader
never sees a half-written output and nothing already written is deleted.

CSV options are set for an exact round trip: quotes inside values are
doubled, leading and trailing blanks are kept, NULL is written as ``\\N`` so
that it stays distinct from an empty string (``""``), a text that is itself
``\\N`` gets one more backslash, timestamps use ``yyyy-MM-dd HH:mm:ss``, and
doubles are written with every significant digit.  Files landed by an outside
extractor are read with an empty field meaning NULL.  Reads always pass the
declared schema, so a date-like ``batch_id`` never turns into a date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import nan_to_null
from marketlens.functions.schemas import (
    CLEAN_COLUMNS,
    ENRICHED_COLUMNS,
    PROCESSED_FILE_DDL,
    RAW_FILE_DDL,
    RAW_TEXT_DDL,
)
from marketlens.sources.listing import few_listing_tasks
from marketlens.sources.small_files import local_folder, partition_folder, write_text_files

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# How our own snapshot files spell NULL.
NULL_MARK = "\\N"

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
    "encoding": "UTF-8",
    "nullValue": NULL_MARK,
}
# Reading files landed by an outside extractor: an empty field is NULL.
_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "encoding": "UTF-8",
    # The parser allocates its buffers anew for every file; by default they take 2 MB, a thousand
    # times a snapshot.  Longer files and values still fit: the buffer is refilled.
    "inputBufferSize": "16384",
    "maxColumns": "512",
}
# Reading files this package wrote.
OWN_READ_OPTIONS = {**_READ_OPTIONS, "nullValue": NULL_MARK}


_TEXT_COLUMNS = ["coin_id", "symbol", "name"]


def _with_marks(rows: DataFrame) -> DataFrame:
    """Texts as written: one more backslash before what would read as NULL."""
    return rows.withColumns({c: F.regexp_replace(c, r"^(\\+N)\z", r"\\$1") for c in _TEXT_COLUMNS})


def without_marks(rows: DataFrame) -> DataFrame:
    """Texts read from a file of this package as they were before writing."""
    return rows.withColumns({c: F.regexp_replace(c, r"^\\(\\+N)\z", "$1") for c in _TEXT_COLUMNS})


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    return hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hp)


def ddl_without(ddl: str, name: str) -> str:
    return ", ".join(p for p in ddl.split(", ") if not p.startswith(f"{name} "))


def read_raw_snapshots(spark: SparkSession, raw_dir: str, as_text: bool = False) -> DataFrame:
    """Every raw snapshot under ``raw_dir`` with declared types.

    ``as_text`` reads price, cap, rank, volume and time as text, so that
    cleaning parses them leniently.
    """
    ddl = RAW_TEXT_DDL if as_text else RAW_FILE_DDL
    if not _path_exists(spark, raw_dir):
        return spark.createDataFrame([], ddl)
    file_ddl = ddl_without(ddl, "batch_id") + ", batch_id STRING"
    with few_listing_tasks(spark):
        rows = spark.read.options(**OWN_READ_OPTIONS).option("basePath", raw_dir).schema(file_ddl).csv(raw_dir)
    return without_marks(rows).select(*CLEAN_COLUMNS)


_FLAT_TEXTS = {
    "coin_id", "symbol", "name", "extracted_at", "momentum_signal", "coin_category", "price_position",
}
# The flat raw file layout of an outside extractor: one CSV per snapshot, no
# snapshot id or row number columns, number columns as text.
FLAT_RAW_DDL = (
    "coin_id STRING, symbol STRING, name STRING, current_price STRING, market_cap STRING, "
    "market_cap_rank STRING, total_volume STRING, high_24h DOUBLE, low_24h DOUBLE, "
    "price_change_24h DOUBLE, pct_change_1h DOUBLE, pct_change_24h DOUBLE, "
    "pct_change_7d DOUBLE, circulating_supply DOUBLE, ath DOUBLE, ath_change_pct DOUBLE, "
    "extracted_at STRING"
)


FLAT_ENRICHED_DDL = ", ".join(
    f"{c} {'STRING' if c in _FLAT_TEXTS else 'DOUBLE'}" for c in ENRICHED_COLUMNS[2:]
)


def number_file_rows(rows: DataFrame) -> DataFrame:
    """Add ``batch_id``, the name of the row's ``_file``, and ``src_pos``, its 0-based place there.

    ``rows`` must come straight from whole files, so that rows are still in file order.
    """
    ordered = rows.withColumn("_order", F.monotonically_increasing_id())
    in_file = Window.partitionBy("_file").orderBy("_order")
    name = F.regexp_extract(F.col("_file"), r"([^/]+?)(\.[^./]*)?$", 1)
    return ordered.select(
        F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("batch_id"),
        (F.row_number().over(in_file) - 1).cast("bigint").alias("src_pos"),
        *[c for c in rows.columns if c != "_file"],
    )


def _read_flat(spark: SparkSession, folder: str, glob: str, ddl: str) -> DataFrame:
    """One snapshot per file.  Files are read whole, as quoted values may span lines."""
    files = spark.read.options(**_READ_OPTIONS).option("pathGlobFilter", glob).schema(ddl).csv(folder)
    return number_file_rows(files.withColumn("_file", F.col("_metadata.file_path")))


def read_flat_raw_csv(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Raw snapshot files in the flat layout; ``batch_id`` is the file name without extension."""
    return _read_flat(spark, folder, glob, FLAT_RAW_DDL)


def read_flat_enriched_csv(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Enriched snapshot files in the flat layout: the raw columns, then the seven indicators."""
    rows = _read_flat(spark, folder, glob, FLAT_ENRICHED_DDL)
    return rows.withColumns({c: nan_to_null(F.col(c)) for c, kind in rows.dtypes if kind == "double"})


# Spark's columns for listed files, and the folder's snapshot id, kept as text.
_FILE_DDL = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY, batch_id STRING"


def written_batches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ``batch_id`` values that already have a raw file set; lists the files, opens none."""
    if not _path_exists(spark, raw_dir):
        return spark.createDataFrame([], "batch_id STRING")
    files = spark.read.format("binaryFile").schema(_FILE_DDL).option("basePath", raw_dir)
    with few_listing_tasks(spark):
        return files.load(raw_dir).select("batch_id").distinct()


def _write_per_batch(rows: DataFrame, folder: str) -> None:
    """Write each ``batch_id`` as a file in its own folder, by ``src_pos``; ``_SUCCESS`` comes last."""
    spark = rows.sparkSession
    local = local_folder(spark, folder)
    if local is None:
        # ``rebalance`` groups a snapshot's rows into few files while adaptive
        # execution splits an oversized snapshot across tasks and merges small ones.
        rows = rows.hint("rebalance", "batch_id").sortWithinPartitions("batch_id", "src_pos")
        rows.write.mode("append").options(**_WRITE_OPTIONS).partitionBy("batch_id").csv(folder)
        return
    values = [c for c in rows.columns if c != "batch_id"]
    name = F.udf(lambda batch: f"{partition_folder('batch_id', batch)}/part-00000.csv")
    write_text_files(rows, local, name("batch_id"), F.to_csv(F.struct(*values), _WRITE_OPTIONS), ["src_pos"], ",".join(values))
    open(f"{local}/_SUCCESS", "w").close()


def write_raw_snapshots(rows: DataFrame, raw_dir: str) -> None:
    """Write each new ``batch_id`` as its own raw file set; never touch existing ones."""
    spark = rows.sparkSession
    new = rows.join(written_batches(spark, raw_dir), "batch_id", "left_anti")
    _write_per_batch(_with_marks(new.select(*CLEAN_COLUMNS)), raw_dir)


def _runs(spark: SparkSession, path: str, finished: bool = True) -> list[int]:
    """Numbers of the runs under ``path``; a run that broke off has no ``_SUCCESS`` file."""
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hp):
        return []
    runs = []
    for status in fs.listStatus(hp):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("run="):
            if not finished or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                runs.append(int(name[len("run="):]))
    return sorted(runs)


def finished_run_paths(spark: SparkSession, path: str) -> list[str]:
    """Folders of the completed runs under ``path``, oldest first."""
    return [f"{path.rstrip('/')}/run={run}" for run in _runs(spark, path)]


def latest_run_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest completed run under ``path`` (None when there is none)."""
    runs = finished_run_paths(spark, path)
    return runs[-1] if runs else None


def next_run_path(spark: SparkSession, path: str) -> str:
    """Folder for a new run under ``path``, after all earlier ones, finished or not."""
    runs = _runs(spark, path, finished=False)
    return f"{path.rstrip('/')}/run={(runs[-1] + 1) if runs else 1}"


def write_processed(enriched: DataFrame, path: str, per_batch: bool = False) -> str:
    """Write ``enriched`` rows as the new processed output under ``path``.

    With ``per_batch`` the run holds one file set per ``batch_id``.  Returns
    the run folder written.
    """
    target = next_run_path(enriched.sparkSession, path)
    rows = _with_marks(enriched.select(*ENRICHED_COLUMNS))
    if per_batch:
        _write_per_batch(rows, target)
    else:
        rows.sortWithinPartitions("batch_id", "src_pos").write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(target)
    return target


def _has_batch_folders(spark: SparkSession, run: str) -> bool:
    hp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run, "batch_id=*")
    found = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hp)
    return bool(found)


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """The newest processed output with declared types; raises when there is none.

    Reads both layouts of ``write_processed``: one file set, or one per ``batch_id``.
    """
    run = latest_run_path(spark, path)
    if run is None:
        raise FileNotFoundError(f"no processed snapshot at {path}")
    ddl = PROCESSED_FILE_DDL
    reader = spark.read.options(**OWN_READ_OPTIONS)
    if _has_batch_folders(spark, run):
        ddl = ddl_without(ddl, "batch_id") + ", batch_id STRING"
        reader = reader.option("basePath", run)
    with few_listing_tasks(spark):
        rows = reader.schema(ddl).csv(run)
    return without_marks(rows).select(*ENRICHED_COLUMNS)
