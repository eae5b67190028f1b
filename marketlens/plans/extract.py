"""Extract job: landed market responses -> raw snapshot files.

Every accepted, non-empty response becomes one raw snapshot of its ``top_n``
largest caps, stamped with its request time.  Rejected and empty responses
write nothing.  Returns the rows written and a preview of the first rows of
each snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.operators.summaries import snapshot_preview
from marketlens.plans.outputs import write_named_results
from marketlens.sources.payload import raw_snapshot_rows
from marketlens.sources.snapshot_files import write_raw_snapshots


def extract_job(
    responses: DataFrame, raw_dir: str, top_n: int = 50, preview_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write one raw file set per new snapshot; return (rows, preview of 10 per snapshot).

    With ``preview_dir`` the preview is also written there.
    """
    rows = raw_snapshot_rows(responses, top_n)
    write_raw_snapshots(rows, raw_dir)
    preview = snapshot_preview(rows)
    if preview_dir:
        write_named_results({"snapshot_preview": preview}, preview_dir)
    return rows, preview
