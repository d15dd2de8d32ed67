"""Reading the source extracts and writing published tables."""

from revbridge.sources.tables import read_source
from revbridge.sources.sinks import publish_table, publish_view
from revbridge.sources.csv import read_csv, write_csv

__all__ = ["read_source", "publish_table", "publish_view", "read_csv", "write_csv"]
