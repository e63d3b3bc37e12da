"""Lines that many documents repeat: menus, footers, notices, banners.

Each line is compared by a key: the line without ASCII white space at its ends
and with A-Z in lower case. Keys are hashed to 128 bits, the documents of each
hash are counted, and where there are enough of them the line stays in one
document only, the one with the greatest id. The other lines are put together
again by position. Everything is built from Spark SQL functions.

Only hashes and positions are grouped and joined; a text moves once, to meet the
positions that it loses. A line that stands in a third of all documents is counted
in each task first, and its matches are dealt out by adaptive execution.

Defined results: a NULL or empty text is one empty line. Rows with equal ids count
as one document, and so do those without an id, which come before all others; each
row loses its own lines. A document whose lines all go has an empty text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.common import staged

WHITE_SPACE = " \t\n\x0b\x0c\r"

# The same result in DuckDB's SQL, for documents(doc_id, text) with distinct ids.
REPEATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM numbered),
repeated AS (SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
             GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
marked AS (SELECT k.*, keeper IS NOT NULL AND keeper <> doc_id AS gone FROM keyed k LEFT JOIN repeated USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def line_key(line: Column) -> Column:
    """What makes two lines the same."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # For ASCII text, which is most of it, lower() does the same and is faster.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _without(text: Column, gone: Column) -> Column:
    """``text`` without the lines at the sorted positions ``gone``: the stretches
    between them, joined. The work is linear in the number of lines."""
    def stretches(own: Column) -> Column:
        lines, gone = own["lines"], own["gone"]
        return F.transform(F.sequence(F.lit(0), F.size(gone)), lambda i: F.slice(
            lines, F.coalesce(F.get(gone, i - 1), F.lit(-1)) + 2,
            F.coalesce(F.get(gone, i), F.size(lines)) - F.coalesce(F.get(gone, i - 1), F.lit(-1)) - 1))

    # An array of one struct names the split lines, so that they are split once and not for each stretch.
    once = F.array(F.struct(_lines(text).alias("lines"), gone.alias("gone")))
    return F.array_join(F.flatten(F.flatten(F.transform(once, stretches))), "\n")


def drop_repeated_lines(docs: DataFrame, least_docs: int = 3, least_chars: int = 20, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """Every row's doc_id, its text without the lines that at least ``least_docs``
    documents share, its lines before that (n_lines), and those it lost (n_dropped).
    Lines with a key of fewer than ``least_chars`` characters always stay."""
    docs = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    lines = docs.select("doc_id", "text_hash", F.posexplode(_lines(F.col("text"))).alias("at", "line"))
    keyed = lines.select("doc_id", "text_hash", "at", line_key(F.col("line")).alias("key")).where(F.length("key") >= least_chars)
    keyed = staged(keyed.select("doc_id", "text_hash", "at", F.xxhash64("key").alias("key"),
                                F.xxhash64(F.lit(1), "key").alias("key_2")), "lines")

    repeated = (keyed.select("key", "key_2", "doc_id").distinct().groupBy("key", "key_2")
                .agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper"))
                .where(F.col("docs") >= least_docs).drop("docs"))
    repeated = staged(repeated, "repeated-lines")  # a plain table, so that a frequent line's matches can be split up
    gone = (keyed.join(repeated, ["key", "key_2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
            .agg(F.sort_array(F.collect_set("at")).alias("gone")))

    met = docs.join(gone, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    return met.select(
        "doc_id", F.when(F.col("gone").isNull(), F.coalesce("text", F.lit(""))).otherwise(
            _without(F.col("text"), F.col("gone"))).alias("text"),
        F.size(_lines(F.col("text"))).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias("n_dropped"))
