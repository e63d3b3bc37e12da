"""Listing pages: the Spark XML decode against a plain ElementTree walk of every page."""

import datetime as dt
import xml.etree.ElementTree as ET

from barlake.functions.symbols import spot_fields
from barlake.operators import symbols
from barlake.sources import listing
from barlake.sources.tables import read_table


def brute_force(pages):
    out = []
    for p in pages:
        root = ET.fromstring(p.body.encode())
        truncated = (root.findtext("IsTruncated") or "") == "true"
        for c in root.findall("Contents"):
            lm = dt.datetime.fromisoformat(c.findtext("LastModified").replace("Z", "+00:00"))
            out.append((p.page_id, "file", c.findtext("Key"), int(c.findtext("Size")),
                        lm.astimezone(dt.timezone.utc).replace(tzinfo=None), truncated))
        for c in root.findall("CommonPrefixes"):
            out.append((p.page_id, "prefix", c.findtext("Prefix"), None, None, truncated))
    return sorted(out, key=str)


def test_listing_decode_matches_element_tree(spark, sf001):
    pages = read_table(spark, sf001, "listing_pages")
    got = sorted((tuple(r) for r in listing.listing_decode(pages).collect()), key=str)
    assert got == brute_force(pages.collect())


def test_list_symbols_filtered_matches_a_plain_parse(spark, sf001):
    pages = read_table(spark, sf001, "listing_pages")
    prefix = "data/spot/daily/klines/"
    names = {e[2].rstrip("/").rsplit("/", 1)[1] for e in brute_force(pages.where(f"prefix = '{prefix}'").collect())
             if e[1] == "prefix"}
    df = spark.createDataFrame([(n,) for n in names], "symbol string")
    f = spot_fields("symbol")
    parsed = {r.symbol: r for r in df.select("symbol", f["quote_asset"].alias("q"), f["is_leverage"].alias("lev"),
                                             f["is_stable_pair"].alias("st")).collect()}
    want = {s: ("unmatched" if r.q is None else "matched" if (r.q == "USDT" and not r.lev and not r.st)
                else "filtered_out") for s, r in parsed.items()}
    got = {r.symbol: r.bucket for r in symbols.list_symbols_filtered(pages).collect()}
    assert got == want
