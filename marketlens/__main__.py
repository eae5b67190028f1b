"""Command-line runner for the jobs.

    python -m marketlens extract   --responses R --raw-dir D [--top-n 50]
    python -m marketlens transform --raw R --processed D [--all] [--quarantine Q]
    python -m marketlens load      --processed P --history H [--latest-only]
    python -m marketlens report    --history H
    python -m marketlens etl       --responses R --raw-dir D --processed-dir P --history H
    python -m marketlens ingest    --landing L --history H --checkpoint C [--layout L]
    python -m marketlens import    --history H [--enriched E] [--raw R]

``--responses`` is a Parquet table of landed responses or a folder of landed
JSON files; ``--raw`` is a Parquet table of raw rows, a raw folder written by
``extract``, or with ``--flat`` a folder of one-CSV-per-snapshot files; ``--processed`` is a Parquet table of enriched rows or a processed
output folder written by ``transform``.  The session comes from the
environment (``spark-submit`` settings); ``spark.checkpoint.dir`` must name a
shared folder for jobs that assign ids.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.loading import typed_enriched
from marketlens.plans import daily, etl, extract, load, transform
from marketlens.sources.history import read_history
from marketlens.sources.payload import read_landed_responses
from marketlens.sources.snapshot_files import (
    read_flat_raw_csv,
    read_processed,
    read_raw_snapshots,
)
from marketlens.streaming import ingest


def _responses(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_landed_responses(spark, path)


def _raw(spark: SparkSession, path: str, flat: bool) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    if flat:
        return read_flat_raw_csv(spark, path)
    return read_raw_snapshots(spark, path, as_text=True)


def _processed(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return typed_enriched(spark.read.parquet(path))
    return typed_enriched(read_processed(spark, path))


def _show(frames: dict[str, DataFrame]) -> None:
    for name, df in frames.items():
        print(f"== {name}")
        df.show(50, truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlens")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("extract")
    p.add_argument("--responses", required=True)
    p.add_argument("--raw-dir", required=True)
    p.add_argument("--top-n", type=int, default=50)
    p.add_argument("--preview-dir", help="also write the preview here")
    p = sub.add_parser("transform")
    p.add_argument("--raw", required=True)
    p.add_argument("--processed", required=True)
    p.add_argument("--all", action="store_true")
    p.add_argument("--flat", action="store_true", help="raw folder holds flat CSV files")
    p.add_argument("--summary-dir", help="also write the snapshot summaries here")
    p.add_argument("--quarantine")
    p = sub.add_parser("load")
    p.add_argument("--processed", required=True)
    p.add_argument("--history", required=True)
    p.add_argument("--latest-only", action="store_true")
    p.add_argument("--reports-dir", help="also write the five reports here")
    p = sub.add_parser("report")
    p.add_argument("--history", required=True)
    p = sub.add_parser("etl")
    for name in ("--responses", "--raw-dir", "--processed-dir", "--history"):
        p.add_argument(name, required=True)
    p.add_argument("--reports-dir", help="also write the five reports here")
    p = sub.add_parser("ingest")
    for name in ("--landing", "--history", "--checkpoint"):
        p.add_argument(name, required=True)
    p.add_argument("--layout", choices=["full", "extracted", "flat"], default="full",
                   help="what the landed CSV files hold")
    p = sub.add_parser("import")
    p.add_argument("--history", required=True)
    p.add_argument("--enriched", help="folder of flat enriched CSV files")
    p.add_argument("--raw", help="folder of flat raw CSV files")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"marketlens-{args.job}").getOrCreate()
    if args.job == "extract":
        rows, preview = extract.extract_job(_responses(spark, args.responses), args.raw_dir,
                                            args.top_n, args.preview_dir)
        _show({"preview": preview})
    elif args.job == "transform":
        run = transform.transform_all_batches if args.all else transform.transform_job
        _, summary = run(spark, _raw(spark, args.raw, args.flat), args.processed, args.quarantine,
                         args.summary_dir)
        _show(summary)
    elif args.job == "load":
        run = load.load_job if args.latest_only else load.load_all_batches
        report, reports = run(spark, args.history, _processed(spark, args.processed),
                              reports_dir=args.reports_dir)
        _show({"load": report, **reports})
    elif args.job == "report":
        _show(load.report_job(read_history(spark, args.history)))
    elif args.job == "etl":
        counts, reports = etl.etl_job(spark, _responses(spark, args.responses), args.raw_dir,
                                      args.processed_dir, args.history,
                                      reports_dir=args.reports_dir)
        _show({"snapshots": counts, **reports})
    elif args.job == "ingest":
        ingest.incremental_ingest(spark, args.landing, args.history, args.checkpoint,
                                  layout=args.layout)
    elif args.job == "import":
        daily.import_existing_files(spark, args.history, args.enriched, args.raw)


if __name__ == "__main__":
    main()
