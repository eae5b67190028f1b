"""Listing and scanning of many files or folders.

By default Spark lists up to 10,000 paths in a task each, which takes far longer to start
those tasks than to list.  It also counts every file as 4 MB when it fills its scan tasks, so
that snapshots of a few KB come 32 to a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FOLDERS = "spark.sql.sources.parallelPartitionDiscovery.threshold"
_OPEN_COST = "spark.sql.files.openCostInBytes"
#: What opening a small file costs, in bytes read meanwhile.
SMALL_FILE_COST = 65536
#: More folders than this are listed by tasks, not one after another by the driver.
FOLDERS_LISTED_IN_TURN = 4


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let reads and streams list their files in at most four tasks a core meanwhile."""
    before = spark.conf.get(_TASKS)
    spark.conf.set(_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(_TASKS, before)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Let what runs meanwhile list files in few tasks and scan up to about 2,000 small ones in a task."""
    meanwhile = {_OPEN_COST: SMALL_FILE_COST, _FOLDERS: FOLDERS_LISTED_IN_TURN}
    before = {name: spark.conf.get(name) for name in meanwhile}
    for name, value in meanwhile.items():
        spark.conf.set(name, str(value))
    try:
        with few_listing_tasks(spark):
            yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
