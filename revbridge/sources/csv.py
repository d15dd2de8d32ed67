"""Headered CSV extracts: distributed write and a strict, fixed-schema load.

The format keeps every value as it is: NULL is an empty field, empty text a
quoted empty string, quotes are doubled, leading and trailing spaces and line
breaks inside values survive, dates are ``yyyy-MM-dd`` and decimals are plain.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


class ExtractLoadError(ValueError):
    """A CSV extract whose header or values do not fit the table's schema."""


def write_csv(df: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write ``df`` as a folder of headered CSV files, replacing ``path``.

    Values may hold line breaks, so a file can't be split when it is read.  No file has more
    than ``rows_per_file`` rows, and loading uses as many tasks as there are files.
    """
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "false")
    writer.option("maxRecordsPerFile", rows_per_file).csv(path)


def read_csv(spark: SparkSession, table: str, schema: T.StructType, path: str) -> DataFrame:
    """Load a headered CSV extract with a fixed schema.

    Every file's header is checked against the schema's names and order, and any
    value that does not parse fails the load (``FAILFAST``).  Errors surface when
    the result is evaluated; :func:`load_checked` evaluates and names the table.

    An unquoted empty field is NULL and a quoted one empty text.  Spark marks the former
    with a text that then reads as NULL, so every load draws one that no value has.
    """
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("nullValue", uuid4().hex)
        .option("emptyValue", "")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .schema(schema)
        .csv(path)
    )


def load_checked(spark: SparkSession, table: str, schema: T.StructType, path: str) -> DataFrame:
    """Load and fully validate an extract, raising an error that names the table.

    Header names are compared case-sensitively.  The table is materialised in the
    shared checkpoint folder, so later steps read the validated copy.
    """
    previous = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        loaded = read_csv(spark, table, schema, path).checkpoint(eager=True)
    except Exception as exc:
        raise ExtractLoadError(f"loading table {table} from {path} failed: {exc}") from exc
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)
    return loaded
