"""barlake: market-data archive ingestion and data-quality jobs on Apache Spark.

Every job is a plain function that takes DataFrames (or a folder of Parquet
tables) and returns a DataFrame, so it runs over all symbols and markets at once
and lets Catalyst plan the scans, shuffles and joins.

Subpackages:

* ``functions``  column expressions shared by the jobs: lenient number parsing,
  time units, archive-path parsing, symbol parsing.
* ``sources``    decoders for landed inputs: listings, zips, CSVs, REST pages,
  exchange-information snapshots.
* ``operators``  batch jobs: normalization, bars, health, gaps, integrity,
  contracts, lineage, symbols, analytic views.
* ``plans``      jobs that write: idempotent table loads, exports, filled CSVs,
  dead letters, the end-to-end backfill.
* ``streaming``  Structured Streaming jobs over landed stream messages.
"""

__version__ = "0.1.0"
