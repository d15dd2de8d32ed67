"""Full scans of the source tables with fixed schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revbridge.schemas import SOURCE_SCHEMAS


def source_path(location: str, entity: str) -> str:
    """Path of ``entity`` under ``location``: ``<location>/<entity>.parquet``."""
    return f"{location.rstrip('/')}/{entity}.parquet"


def read_source(spark: SparkSession, entity: str, location: str) -> DataFrame:
    """Scan one source table as Parquet with its fixed schema.

    ``location`` is the folder holding ``<entity>.parquet`` (a file or a folder of
    part files).  Supplying the schema skips inference and makes a type drift in
    the extract fail the read instead of silently changing results.
    """
    schema = SOURCE_SCHEMAS[entity]
    return spark.read.schema(schema).parquet(source_path(location, entity))
