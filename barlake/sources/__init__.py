"""Decoders for landed inputs: listings, zips, CSVs, REST pages, snapshots."""

from barlake.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
