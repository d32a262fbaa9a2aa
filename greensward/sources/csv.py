"""Attribute table I/O as CSV with a header. Empty fields, including empty strings, read as null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greensward.sources.files import replace_folder

# Use RFC 4180 quoting and disable trimming to preserve whitespace and line breaks.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> str:
    """Overwrite the directory ``path`` with ``df`` as CSV and return the path."""
    return replace_folder(df.sparkSession, path, df.write.options(**_DIALECT).csv)


def read_attributes_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV with an explicit schema to preserve leading zeros. The header must match it."""
    reader = spark.read.options(
        **_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(str(path), schema)
