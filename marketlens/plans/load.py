"""Load jobs: enriched snapshots -> the append-only history table.

``append_history``     all new rows of the input in one append.
``load_all_batches``   the same, plus per-snapshot validation figures.
``load_job``           only the newest landed snapshot.
``sequential_load``    snapshots applied in order, a step at a time, so each
                       sees what earlier ones stored; progress is recorded per
                       step and a restart resumes after the last finished step.

Each append first materialises its new rows (the id assignment checkpoints
them), so the rows written, counted and returned never re-read the table they
are being appended to.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.ids import assign_dense_ids
from marketlens.operators.loading import (
    INCOMING_ROWS_SQL,
    LOAD_ORDER,
    as_history_rows,
    first_claims,
    unloaded_rows,
)
from marketlens.operators.reports import all_reports
from marketlens.plans.outputs import write_named_results
from marketlens.sources.history import (
    complete_loads,
    create_history_table,
    drop_load,
    read_history,
    read_load,
    record_load,
    refresh_times_index,
    stored_max_id,
    stored_snapshots,
    stored_times,
    write_history_rows,
)


def utc_now() -> _dt.datetime:
    """Current UTC time as a naive datetime, whole seconds."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


class IncompleteAppendError(RuntimeError):
    """Stored history holds fewer rows of a load than the load wrote."""


def _append(rows: DataFrame, history_path: str) -> int:
    """Append rows (ids already assigned) and verify that all of them are stored.

    The rows are recorded first, so that the next load can complete this one
    if it breaks off.  Verification reads back only the id range of this load.
    """
    spark = rows.sparkSession
    obs = Observation("appended")
    observed = rows.observe(
        obs, F.count(F.lit(1)).alias("rows"), F.min("id").alias("lo"), F.max("id").alias("hi")
    )
    record = record_load(observed, history_path)
    figures = obs.get
    added = int(figures["rows"])
    if added:
        write_history_rows(read_load(spark, record), history_path)
        stored = read_history(spark, history_path).filter(
            F.col("id").between(figures["lo"], figures["hi"])
        ).count()
        if stored != added:
            raise IncompleteAppendError(
                f"history at {history_path} holds {stored} of {added} rows just appended; "
                "the next load adds the rest"
            )
    drop_load(spark, record)
    return added


def open_history(spark: SparkSession, history_path: str) -> int:
    """Create history if absent and complete earlier loads; returns the largest stored id."""
    create_history_table(spark, history_path)
    complete_loads(spark, history_path)
    return stored_max_id(spark, history_path)


def append_history(
    spark: SparkSession,
    history_path: str,
    incoming: DataFrame,
    load_time: _dt.datetime | None = None,
    order: Sequence[str] = LOAD_ORDER,
) -> tuple[DataFrame, int]:
    """Append incoming typed enriched rows whose time is not yet stored.

    Returns the appended rows (ids after the largest stored id, in ``order``)
    and their count.  A replay of the same input appends nothing.
    """
    load_time = load_time or utc_now()
    base = open_history(spark, history_path)
    new = unloaded_rows(incoming, stored_times(spark, history_path))
    rows = as_history_rows(new, base, load_time, order)
    added = _append(rows, history_path)
    refresh_times_index(spark, history_path)
    return rows, added


def load_in_turn(
    spark: SparkSession,
    history_path: str,
    enriched: DataFrame,
    turn: Sequence[str],
    load_time: _dt.datetime | None = None,
) -> DataFrame:
    """Append enriched rows as if snapshots were loaded one at a time, ordered by ``turn``."""
    base = open_history(spark, history_path)
    # Kept for the steps that follow, each of which would compute these rows anew.
    new = unloaded_rows(enriched, stored_times(spark, history_path)).persist()
    try:
        rows = as_history_rows(first_claims(new, turn), base, load_time or utc_now(), [*turn, "src_pos"])
    finally:
        new.unpersist()
    _append(rows, history_path)
    refresh_times_index(spark, history_path)
    return rows


def load_report(incoming: DataFrame, appended: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per incoming snapshot: incoming, appended, stored rows, NULL prices, passed.

    ``snapshots`` has the stored figures (``stored_snapshots``), so that no history is scanned.
    """
    inc = incoming.groupBy("batch_id").agg(F.count(F.lit(1)).alias("incoming_rows"))
    add = appended.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_added"))
    stored = snapshots.join(inc.select("batch_id"), "batch_id", "left_semi").groupBy("batch_id").agg(
        F.sum("stored_rows").alias("stored_rows"), F.sum("null_prices").alias("null_prices")
    )
    out = inc.join(add, "batch_id", "left").join(stored, "batch_id", "left")
    out = out.fillna(0, ["rows_added", "stored_rows", "null_prices"])
    return out.select(
        "batch_id", "incoming_rows", "rows_added", "stored_rows", "null_prices",
        ((F.col("stored_rows") > 0) & (F.col("null_prices") == 0)).alias("passed"),
    )


def write_reports(reports: dict[str, DataFrame], reports_dir: str) -> dict[str, str]:
    """Run each report into a new ``<reports_dir>/<name>/run=<n>`` folder."""
    return write_named_results(reports, reports_dir)


def load_all_batches(
    spark: SparkSession,
    history_path: str,
    incoming: DataFrame,
    load_time: _dt.datetime | None = None,
    reports_dir: str | None = None,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Append every new incoming row, validate per snapshot, then run the reports.

    With ``reports_dir`` the five reports are computed right after the load
    and written there; otherwise they are returned for the caller to run.
    """
    appended, _ = append_history(spark, history_path, incoming, load_time)
    history = read_history(spark, history_path)
    report = load_report(incoming, appended, stored_snapshots(spark, history_path))
    reports = all_reports(history)
    if reports_dir:
        write_reports(reports, reports_dir)
    return report, reports


def latest_batch(rows: DataFrame, what: str = "processed snapshot") -> DataFrame:
    """Rows of the greatest ``batch_id``; raises when there are none."""
    newest = rows.agg(F.max("batch_id")).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no {what} found")
    return rows.filter(F.col("batch_id") == F.lit(newest))


def load_job(
    spark: SparkSession,
    history_path: str,
    incoming: DataFrame,
    load_time: _dt.datetime | None = None,
    reports_dir: str | None = None,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Load only the newest incoming snapshot, validate it, then run the reports."""
    return load_all_batches(spark, history_path, latest_batch(incoming), load_time, reports_dir)


# ---------------------------------------------------------------------------
# Ordered, resumable loading.
# ---------------------------------------------------------------------------
#: A run takes about this many steps at most: the more snapshots wait, the more each step holds.
STEPS_PER_RUN = 16
PROGRESS_DDL = "step BIGINT, batch_id STRING, rows_added BIGINT, finished_at TIMESTAMP_NTZ"


def _read_progress(spark: SparkSession, progress_path: str) -> DataFrame:
    try:
        return spark.read.schema(PROGRESS_DDL).parquet(progress_path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], PROGRESS_DDL)
        raise


def step_boundaries(incoming: DataFrame, batches_per_step: int) -> list[str]:
    """The last ``batch_id`` of each step, in order.

    A step holds ``batches_per_step`` snapshots, or a ``STEPS_PER_RUN``-th of them if that is
    more, since every step starts a number of Spark jobs however few rows it has.
    Batch ids are ranked in Spark; only one id per step reaches the driver.
    """
    batches = incoming.select("batch_id").distinct()
    ranked = assign_dense_ids(batches, [F.col("batch_id").asc()], 0, "_rank")
    total = ranked.count()
    size = max(batches_per_step, -(-total // STEPS_PER_RUN))
    ends = ranked.filter(
        (F.col("_rank") % size == 0) | (F.col("_rank") == total)
    )
    return [r[0] for r in ends.orderBy("_rank").select("batch_id").collect()]


def sequential_load(
    spark: SparkSession,
    history_path: str,
    progress_path: str,
    incoming: DataFrame,
    batches_per_step: int = 64,
    max_steps: int | None = None,
    load_time: _dt.datetime | None = None,
) -> int:
    """Apply incoming snapshots in ``batch_id`` order, a step of snapshots at a time (``step_boundaries``).

    The first snapshot holding a time that is not stored wins it (``first_claims``), in the same
    step or a later one.
    Each finished step appends a progress row for every batch in it; a restart skips every
    batch up to the last recorded one.  A step cut off between its append and its
    progress row is redone harmlessly: its times are stored, so it adds 0.
    ``max_steps`` stops early (for staged runs).  Returns the steps run.
    """
    base, stamp = open_history(spark, history_path), load_time or utc_now()
    progress = _read_progress(spark, progress_path)
    done = progress.agg(F.max("batch_id"), F.max("step")).first()
    last_done, last_step = done[0], done[1] or 0
    todo = incoming if last_done is None else incoming.filter(F.col("batch_id") > F.lit(last_done))
    ends = step_boundaries(todo, batches_per_step)
    if not ends or max_steps == 0:
        return 0
    # Which snapshot wins a time and the ids follow from the order alone, so they are found once for all steps.
    winners = first_claims(unloaded_rows(todo, stored_times(spark, history_path)), ["batch_id"])
    rows = as_history_rows(winners, base, stamp).persist()
    # Marks every snapshot, also those without a new row.
    batches = todo.select("batch_id", F.lit(0).alias("one")).unionByName(rows.select("batch_id", F.lit(1).alias("one")))
    counts = batches.groupBy("batch_id").agg(F.sum("one").cast("bigint").alias("rows_added")).checkpoint()
    lower = last_done
    ends = ends[:max_steps]
    for step, end in enumerate(ends, last_step + 1):
        in_step = F.col("batch_id") <= F.lit(end)
        if lower is not None:
            in_step &= F.col("batch_id") > F.lit(lower)
        _append(rows.where(in_step), history_path)
        counts.where(in_step).select(
            F.lit(step).cast("bigint").alias("step"), "batch_id", "rows_added", F.lit(utc_now()).cast("timestamp_ntz").alias("finished_at")
        ).coalesce(1).write.mode("append").parquet(progress_path)
        lower = end
    rows.unpersist()
    refresh_times_index(spark, history_path)
    return len(ends)


def report_job(history: DataFrame) -> dict[str, DataFrame]:
    """The five fixed reports over a history DataFrame."""
    return all_reports(history)


# ---------------------------------------------------------------------------
# Cross-check SQL (DuckDB) over ``processed_quotes`` and ``coin_history``: the
# per-snapshot load figures.
# ---------------------------------------------------------------------------
def _load_report_sql(only_latest: bool) -> str:
    latest = ("WHERE batch_id = (SELECT max(batch_id) FROM processed_quotes)"
              if only_latest else "")
    return f"""
WITH inc AS (SELECT * FROM {INCOMING_ROWS_SQL} i {latest}),
new AS (SELECT * FROM inc WHERE NOT EXISTS (
          SELECT 1 FROM coin_history h WHERE h.extracted_at IS NOT DISTINCT FROM inc.extracted_at)),
b AS (SELECT batch_id, count(*) AS incoming_rows FROM inc GROUP BY batch_id),
a AS (SELECT batch_id, count(*) AS rows_added,
             count(*) FILTER (WHERE current_price IS NULL) AS null_added
      FROM new GROUP BY batch_id),
s AS (SELECT batch_id, count(*) AS stored, count(*) FILTER (WHERE current_price IS NULL) AS null_stored
      FROM coin_history GROUP BY batch_id)
SELECT b.batch_id, incoming_rows, coalesce(rows_added, 0) AS rows_added,
       coalesce(stored, 0) + coalesce(rows_added, 0) AS stored_rows,
       coalesce(null_stored, 0) + coalesce(null_added, 0) AS null_prices,
       coalesce(stored, 0) + coalesce(rows_added, 0) > 0
         AND coalesce(null_stored, 0) + coalesce(null_added, 0) = 0 AS passed
FROM b LEFT JOIN a USING (batch_id) LEFT JOIN s USING (batch_id)
"""


LOAD_ALL_BATCHES_SQL = _load_report_sql(only_latest=False)
LOAD_JOB_SQL = _load_report_sql(only_latest=True)
