"""Mirror planning and integrity: which files to fetch, which zips to verify,
their SHA-256 checks, and the verification ledger.

File contents are hashed where they are scanned; only the 64-character digest
travels through joins and shuffles, never the file bytes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.values import col

# Default run time, 2025-05-01T00:00:00Z.
DEFAULT_AS_OF_S = 1_746_057_600
DEFAULT_LOOKBACK_DAYS = 30

SIDECAR_SUFFIX = ".CHECKSUM"
MARKER_PATTERN = r"^(.+\.zip)\.([0-9]+)\.verified$"


def ceil_seconds(ts: str | Column) -> Column:
    """Whole seconds of a timestamp, rounded up."""
    us = F.unix_micros(col(ts))
    return F.ceil(us / F.lit(1_000_000)).cast("bigint")


def first_token(text: str | Column) -> Column:
    """The first white-space-separated token, '' when there is none."""
    return F.regexp_extract(F.coalesce(col(text), F.lit("")), r"^\s*(\S*)", 1)


def zip_digests(local_files: DataFrame) -> DataFrame:
    """``path, mtime, actual``: every local zip with the lowercase hex SHA-256
    of its bytes, computed in the scanning task."""
    return local_files.where(F.col("path").endswith(".zip")).select(
        "path", "mtime", F.sha2(F.col("content"), 256).alias("actual"))


def sidecars(local_files: DataFrame) -> DataFrame:
    """``zip_path, sidecar_mtime, expected``: every local '<zip>.CHECKSUM'."""
    return local_files.where(F.col("path").endswith(".zip" + SIDECAR_SUFFIX)).select(
        F.expr(f"substring(path, 1, length(path) - {len(SIDECAR_SUFFIX)})").alias("zip_path"),
        F.col("mtime").alias("sidecar_mtime"),
        first_token(F.col("content").cast("string")).alias("expected"),
    )


def newest_markers(local_files: DataFrame) -> DataFrame:
    """``zip_path, marker_s``: the newest '<zip>.<seconds>.verified' marker per
    zip. Markers without a time never count."""
    m = local_files.select(
        F.regexp_extract("path", MARKER_PATTERN, 1).alias("zip_path"),
        F.regexp_extract("path", MARKER_PATTERN, 2).try_cast("bigint").alias("marker_s"),
    ).where((F.col("zip_path") != "") & F.col("marker_s").isNotNull())
    return m.groupBy("zip_path").agg(F.max("marker_s").alias("marker_s"))


def checksum_verify(local_files: DataFrame) -> DataFrame:
    """Every zip that has a sidecar, checked against the sidecar's first token.
    Case matters, so an upper-case digest fails. Never raises."""
    z = zip_digests(local_files)
    s = sidecars(local_files)
    j = z.join(s, z["path"] == s["zip_path"], "inner")
    passed = F.col("actual") == F.col("expected")
    return j.select(
        "path", "expected", "actual", passed.alias("passed"),
        F.when(passed, F.lit("")).otherwise(F.lit("checksum mismatch")).alias("detail"),
    )


def digests_of(local_files: DataFrame, wanted: DataFrame, part_paths: int = 5_000_000) -> DataFrame:
    """``path, actual`` of the wanted zips; no other zip is hashed and no file's
    bytes are moved. The tasks that scan the files get the 64-bit hashes of the
    wanted paths, at most ``part_paths`` of them at once; each further part takes
    another pass over the files."""
    prints = wanted.select(F.xxhash64("path").alias("wanted_hash"))
    parts = max(1, -(-prints.count() // part_paths))

    def of(part: int) -> DataFrame:
        own = prints.where(F.pmod("wanted_hash", F.lit(parts)) == part)
        return local_files.join(F.broadcast(own), F.xxhash64(local_files["path"]) == own["wanted_hash"], "left_semi")

    return zip_digests(reduce(DataFrame.unionByName, map(of, range(parts)))).select("path", "actual")


def verify_files(local_files: DataFrame, entries: DataFrame, as_of_s: int = DEFAULT_AS_OF_S) -> DataFrame:
    """Verification status of every zip and of every sidecar without a zip.

    ``entries`` (zip_path, marker_s) tells when zips last passed.
    ``orphan_checksum``: a sidecar alone; ``orphan_zip``: a zip alone;
    ``skipped``: it passed since the newer of the two files changed, in seconds
    rounded up; else ``passed`` or ``failed`` by SHA-256. What to check is decided
    from paths and times; only then are those zips read and hashed.
    """
    z = local_files.where(F.col("path").endswith(".zip")).select("path", "mtime")
    s = sidecars(local_files)
    pairs = z.join(s, z["path"] == s["zip_path"], "full_outer").select(
        F.coalesce(z["path"], s["zip_path"]).alias("zip_key"), "mtime", "sidecar_mtime", "expected")
    m = entries.select(F.col("zip_path").alias("zip_key"), "marker_s")
    source_s = ceil_seconds(F.greatest("mtime", "sidecar_mtime"))
    planned = pairs.join(m, "zip_key", "left").withColumn("_source_s", source_s).withColumn(
        "plan", F.when(F.col("mtime").isNull(), F.lit("orphan_checksum"))
        .when(F.col("sidecar_mtime").isNull(), F.lit("orphan_zip"))
        .when(F.col("marker_s") >= F.col("_source_s"), F.lit("skipped")).otherwise(F.lit("check")))
    wanted = planned.where(F.col("plan") == "check").select(F.col("zip_key").alias("path"))
    found = digests_of(local_files, wanted).select(F.col("path").alias("zip_key"), "actual")
    status = F.when(F.col("plan") != "check", F.col("plan")).when(
        F.col("actual") == F.col("expected"), F.lit("passed")).otherwise(F.lit("failed"))
    return planned.join(found, "zip_key", "left").withColumn("status", status).select(
        F.when(F.col("status") == "orphan_checksum", F.concat("zip_key", F.lit(SIDECAR_SUFFIX)))
        .otherwise(F.col("zip_key")).alias("path"), "status",
        F.when(F.col("status") == "passed", F.lit(""))
        .when(F.col("status") == "failed", F.lit("checksum mismatch")).alias("detail"),
        F.when(F.col("status") == "passed", F.greatest(F.lit(as_of_s).cast("bigint"), F.col("_source_s")))
        .when(F.col("status") == "skipped", F.col("marker_s")).alias("verified_at_s"),
    )


def archive_verify(local_files: DataFrame, as_of_s: int = DEFAULT_AS_OF_S) -> DataFrame:
    """Verification status of every file, where marker files tell what passed before."""
    return verify_files(local_files, newest_markers(local_files), as_of_s)


def quarantine_list(verify_result: DataFrame) -> DataFrame:
    """Files to quarantine after a verify run: failed zips with their sidecars,
    and sidecars without a zip. Nothing is deleted."""
    failed = verify_result.where(F.col("status") == "failed")
    pairs = failed.select("path", F.lit("failed").alias("reason")).unionByName(
        failed.select(F.concat("path", F.lit(SIDECAR_SUFFIX)).alias("path"), F.lit("failed").alias("reason")))
    orphans = verify_result.where(F.col("status") == "orphan_checksum").select(
        "path", F.lit("orphan_checksum").alias("reason"))
    return pairs.unionByName(orphans)


def current_entries(local_files: DataFrame, remote_files: DataFrame) -> DataFrame:
    """The newest marker per zip, without zips that have been updated upstream
    since (remote newer than the local copy)."""
    newer = local_files.select("path", "mtime").join(
        remote_files.select(F.col("key").alias("path"), "last_modified"), "path").where("last_modified > mtime")
    return newest_markers(local_files).join(newer.select(F.col("path").alias("zip_path")), "zip_path", "left_anti")


def ledger_of(verify_result: DataFrame) -> DataFrame:
    """The ledger ``(path, verified_at_s)`` after a verify run: passed and skipped
    zips keep an entry, a failure or a missing partner clears it."""
    return verify_result.where(F.col("status").isin("passed", "skipped")).select("path", "verified_at_s")


def verify_ledger(local_files: DataFrame, remote_files: DataFrame, as_of_s: int = DEFAULT_AS_OF_S) -> DataFrame:
    """The ledger after a verify run that starts from the markers still current."""
    return ledger_of(verify_files(local_files, current_entries(local_files, remote_files), as_of_s))


def file_date(key: str | Column) -> Column:
    """The date a file covers: YYYY-MM-DD in its name, else the last day of YYYY-MM."""
    k = col(key)
    day = F.try_to_date(F.nullif(F.regexp_extract(k, r"-([0-9]{4}-[0-9]{2}-[0-9]{2})\.zip", 1), F.lit("")), "yyyy-MM-dd")
    month = F.try_to_date(F.nullif(F.regexp_extract(k, r"-([0-9]{4}-[0-9]{2})\.zip", 1), F.lit("")), "yyyy-MM")
    return F.coalesce(day, F.last_day(month))


def archive_download_plan(remote_files: DataFrame, local_files: DataFrame, as_of_s: int = DEFAULT_AS_OF_S,
                          lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Per remote zip or sidecar: 'skipped' when older than the lookback or the
    local copy is at least as new, 'updated' when a local copy exists, else 'new'.
    Sizes are not compared."""
    remote = remote_files.where(F.col("key").endswith(".zip") | F.col("key").endswith(SIDECAR_SUFFIX))
    local = local_files.select(F.col("path"), F.col("mtime").alias("local_mtime"))
    j = remote.join(local, remote["key"] == local["path"], "left")
    cutoff_us = (as_of_s - lookback_days * 86_400) * 1_000_000
    day_start_us = F.unix_date(file_date("key")).cast("bigint") * F.lit(86_400_000_000)
    too_old = F.coalesce(day_start_us < F.lit(cutoff_us), F.lit(False))
    fresh = F.coalesce(F.col("local_mtime") >= F.col("last_modified"), F.lit(False))
    action = (F.when(too_old | fresh, F.lit("skipped"))
              .when(F.col("path").isNotNull(), F.lit("updated"))
              .otherwise(F.lit("new")))
    return j.select("key", "size", "last_modified", "local_mtime", action.alias("action"))


def sync_verify_summary(plan: DataFrame, verify_result: DataFrame) -> DataFrame:
    """One row of counts for a mirror run, from one aggregate over both inputs."""
    rows = plan.select("action", F.lit(None).cast("string").alias("status")).unionByName(
        verify_result.select(F.lit(None).cast("string").alias("action"), "status"))
    a, s = F.col("action"), F.col("status")
    return rows.agg(
        F.count_if(a.isNotNull()).alias("total_remote"),
        F.count_if(a == "skipped").alias("skipped"),
        F.count_if(a.isin("new", "updated")).alias("to_fetch"),
        F.count_if(s.isNotNull() & (s != "orphan_checksum")).alias("total_zips"),
        F.count_if(s == "passed").alias("verified"),
        F.count_if(s == "failed").alias("failed"),
        F.count_if(s == "skipped").alias("skipped_verify"),
        F.count_if(s == "orphan_zip").alias("orphan_zips"),
        F.count_if(s == "orphan_checksum").alias("orphan_checksums"),
    )


# ---- reference SQL (DuckDB) -------------------------------------------------------

_PAIRS_CTE = """
z AS (SELECT path, mtime, sha256(content) AS actual FROM local_files WHERE ends_with(path, '.zip')),
s AS (SELECT left(path, length(path) - 9) AS zip_path, mtime AS sidecar_mtime,
        regexp_extract(coalesce(decode(content), ''), '^\\s*(\\S*)', 1) AS expected
      FROM local_files WHERE ends_with(path, '.zip.CHECKSUM')),
m AS (SELECT regexp_extract(path, '^(.+\\.zip)\\.([0-9]+)\\.verified$', 1) AS zip_path,
        max(TRY_CAST(regexp_extract(path, '^(.+\\.zip)\\.([0-9]+)\\.verified$', 2) AS BIGINT)) AS marker_s
      FROM local_files WHERE regexp_matches(path, '^(.+\\.zip)\\.([0-9]+)\\.verified$') GROUP BY 1)
"""

CHECKSUM_VERIFY_SQL = "WITH " + _PAIRS_CTE + """
SELECT z.path, s.expected, z.actual, z.actual = s.expected AS passed,
  CASE WHEN z.actual = s.expected THEN '' ELSE 'checksum mismatch' END AS detail
FROM z JOIN s ON z.path = s.zip_path
"""

_CEIL_S = "CAST(ceil(epoch_us(greatest(z.mtime, s.sidecar_mtime)) / 1000000.0) AS BIGINT)"

ARCHIVE_VERIFY_SQL = "WITH " + _PAIRS_CTE + f""",
v AS (
  SELECT coalesce(z.path, s.zip_path) AS zip_key, z.path IS NOT NULL AS has_zip, s.zip_path IS NOT NULL AS has_sidecar,
    {_CEIL_S} AS src_s, m.marker_s, z.actual = s.expected AS ok
  FROM z FULL OUTER JOIN s ON z.path = s.zip_path LEFT JOIN m ON m.zip_path = coalesce(z.path, s.zip_path)),
st AS (
  SELECT CASE WHEN has_zip THEN zip_key ELSE zip_key || '.CHECKSUM' END AS path,
    CASE WHEN NOT has_zip THEN 'orphan_checksum' WHEN NOT has_sidecar THEN 'orphan_zip'
         WHEN marker_s IS NOT NULL AND marker_s >= src_s THEN 'skipped'
         WHEN ok THEN 'passed' ELSE 'failed' END AS status, src_s, marker_s
  FROM v)
SELECT path, status,
  CASE status WHEN 'passed' THEN '' WHEN 'failed' THEN 'checksum mismatch' END AS detail,
  CASE status WHEN 'passed' THEN greatest(1746057600, src_s) WHEN 'skipped' THEN marker_s END AS verified_at_s
FROM st
"""

VERIFY_LEDGER_SQL = "WITH " + _PAIRS_CTE + f""",
v AS (
  SELECT z.path, {_CEIL_S} AS src_s,
    CASE WHEN r.last_modified > z.mtime THEN NULL ELSE m.marker_s END AS entry, z.actual = s.expected AS ok
  FROM z JOIN s ON z.path = s.zip_path LEFT JOIN m ON m.zip_path = z.path
  LEFT JOIN remote_files r ON r.key = z.path)
SELECT path, CASE WHEN entry IS NOT NULL AND entry >= src_s THEN entry
                  WHEN ok THEN greatest(1746057600, src_s) END AS verified_at_s
FROM v WHERE (entry IS NOT NULL AND entry >= src_s) OR ok
"""

ARCHIVE_DOWNLOAD_PLAN_SQL = """
WITH r AS (
  SELECT key, size, last_modified,
    coalesce(TRY_CAST(nullif(regexp_extract(key, '-([0-9]{4}-[0-9]{2}-[0-9]{2})\\.zip', 1), '') AS DATE),
             last_day(TRY_CAST(nullif(regexp_extract(key, '-([0-9]{4}-[0-9]{2})\\.zip', 1), '') || '-01' AS DATE)))
      AS d
  FROM remote_files WHERE ends_with(key, '.zip') OR ends_with(key, '.CHECKSUM'))
SELECT r.key, r.size, r.last_modified, l.mtime AS local_mtime,
  CASE WHEN coalesce(r.d < DATE '2025-05-01' - INTERVAL 30 DAY, false) OR coalesce(l.mtime >= r.last_modified, false)
       THEN 'skipped' WHEN l.path IS NOT NULL THEN 'updated' ELSE 'new' END AS action
FROM r LEFT JOIN local_files l ON l.path = r.key
"""

SYNC_VERIFY_SUMMARY_SQL = f"""
WITH p AS ({ARCHIVE_DOWNLOAD_PLAN_SQL}), v AS ({ARCHIVE_VERIFY_SQL})
SELECT (SELECT count(*) FROM p) AS total_remote,
  (SELECT count(*) FROM p WHERE action = 'skipped') AS skipped,
  (SELECT count(*) FROM p WHERE action IN ('new', 'updated')) AS to_fetch,
  (SELECT count(*) FROM v WHERE status <> 'orphan_checksum') AS total_zips,
  (SELECT count(*) FROM v WHERE status = 'passed') AS verified,
  (SELECT count(*) FROM v WHERE status = 'failed') AS failed,
  (SELECT count(*) FROM v WHERE status = 'skipped') AS skipped_verify,
  (SELECT count(*) FROM v WHERE status = 'orphan_zip') AS orphan_zips,
  (SELECT count(*) FROM v WHERE status = 'orphan_checksum') AS orphan_checksums
"""
