"""Reports from a shell: ``python -m barlake health|symbols TABLES_DIR``."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from barlake import jobs
from barlake.operators.health import health_exit_status
from barlake.operators.symbols import bucket_counts, matched_symbols
from barlake.session import build_session


def print_rows(rows: DataFrame) -> None:
    """All rows as lines of text, fetched one part after another."""
    print("\t".join(rows.columns))
    for row in rows.toLocalIterator():
        print("\t".join("" if value is None else str(value) for value in row))


def health(spark: SparkSession, tables_dir: str) -> int:
    """Print the mirror's summary and its unhealthy series; 2 if there are any."""
    report = jobs.archive_health_check(spark, tables_dir)
    jobs.health_summary(spark, tables_dir).show(truncate=False)
    print_rows(report.where("not healthy").select("trade_type", "data_type", "symbol", "interval", "missing_days", "age_days"))
    return health_exit_status(report)


def symbols(spark: SparkSession, tables_dir: str) -> int:
    """Print how many symbols each market's filter keeps, and which."""
    labeled = jobs.symbol_filter(spark, tables_dir)
    print_rows(bucket_counts(labeled))
    print_rows(matched_symbols(labeled))
    return 0


def main(arguments: list[str], spark: SparkSession | None = None) -> int:
    reports = {"health": health, "symbols": symbols}
    if len(arguments) != 2 or arguments[0] not in reports:
        print(__doc__, file=sys.stderr)
        return 64
    return reports[arguments[0]](spark or build_session(), arguments[1])


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
