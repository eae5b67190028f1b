"""Written intermediate tables, in the folder that a cluster shares, and small Arrow batches."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SETTING = "spark.checkpoint.dir"
#: Batches of texts that Python tasks get. Larger ones cost more time to allocate than they save.
BATCH_BYTES = 1 << 20


def bound_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python in batches of about ``BATCH_BYTES``, however long texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``.

    A session on one machine that has none gets a new temporary folder; on a
    cluster, whose machines do not see each other's disks, that is an error.
    """
    context = spark.sparkContext
    if folder := spark.conf.get(SETTING, None):
        return folder
    if not context.getCheckpointDir():
        if not context.master.startswith("local["):
            raise ValueError(f"set {SETTING} to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for files of this run, which does not exist yet."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows and read them back, so that later jobs start from files
    that outlive any executor instead of repeating the work before them."""
    path = new_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
