"""marketlens: Spark-native analytics for market snapshots of traded assets.

The package turns landed market-listing responses into raw snapshots, cleans
them, derives seven indicators per asset, appends each snapshot once to an
append-only history table and answers ranking, screening and summary queries
over that history.  Every step is a DataFrame -> DataFrame function built from
native Spark expressions, so Catalyst and whole-stage codegen do the work.

Subpackages:

* ``functions``  column expressions: rounding rules, lenient number parsing,
  strict time parsing, schemas.
* ``sources``    readers and writers: landed responses, raw and processed
  snapshot files, the history table.
* ``operators``  cleaning, indicators, snapshot summaries, history reports and
  history analytics.
* ``plans``      composite jobs (extract, transform, load, report, whole ETL)
  and the per-query entry points that read a folder of Parquet tables.
* ``streaming``  Structured Streaming versions of ingest and summaries.
"""

__version__ = "0.1.0"
