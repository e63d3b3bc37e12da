"""Writing the outcome of a verify run: the ledger and the quarantine list.

The ledger replaces marker files: one row per zip with the time it was last
verified. Failed pairs and orphan sidecars are listed for quarantine; input
files are never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import integrity
from barlake.plans.sink import path_exists
from barlake.session import run_dir

LEDGER_DDL = "path string, verified_at_s bigint"


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Entries of earlier runs as (zip_path, marker_s); none before the first run."""
    stored = spark.read.schema(LEDGER_DDL).parquet(ledger_dir) if path_exists(spark, ledger_dir) \
        else spark.createDataFrame([], LEDGER_DDL)
    return stored.select(F.col("path").alias("zip_path"), F.col("verified_at_s").alias("marker_s"))


def verify_run(spark: SparkSession, local_files: DataFrame, ledger_dir: str, quarantine_dir: str,
               as_of_s: int = integrity.DEFAULT_AS_OF_S, entries: DataFrame | None = None,
               counts_dir: str | None = None) -> DataFrame:
    """Verify what is new, changed or has not passed since the stored ledger (or
    since ``entries``), then write the new ledger and the quarantine list, and add
    the run's number of files per status to the table in ``counts_dir``. Returns
    every file's status."""
    entries = read_ledger(spark, ledger_dir) if entries is None else entries
    staged = run_dir(spark, "verify")
    integrity.verify_files(local_files, entries, as_of_s).write.parquet(staged)
    result = spark.read.parquet(staged)
    integrity.ledger_of(result).write.mode("overwrite").parquet(ledger_dir)
    integrity.quarantine_list(result).write.mode("overwrite").parquet(quarantine_dir)
    if counts_dir:
        run_counts(result).withColumn("verified_at_s", F.lit(as_of_s).cast("bigint")).write.mode("append").parquet(counts_dir)
    return result


def verify_twice(spark: SparkSession, local_files: DataFrame, first_s: int, second_s: int, run: str) -> DataFrame:
    """Verify the files that were there at ``first_s``, then all at ``second_s`` with
    the ledger of the first run. Returns the second run's files with their status in
    the first."""
    early = local_files.where(F.unix_micros("mtime") <= first_s * 1_000_000)
    first = verify_run(spark, early, run + "/ledger", run + "/first-quarantine", first_s)
    second = verify_run(spark, local_files, run + "/ledger", run + "/quarantine", second_s)
    return second.join(first.select("path", F.col("status").alias("first_status")), "path", "left").select(
        "path", "first_status", "status", "detail", "verified_at_s")


def run_counts(result: DataFrame) -> DataFrame:
    """Files per status."""
    return result.groupBy("status").agg(F.count(F.lit(1)).alias("files"))
