"""Semicolon-separated CSV exchange files, with header and byte-order mark.

Files are written by Spark as several part files under one folder. Every part
starts with the header line; the first header name carries U+FEFF so that
spreadsheet tools detect UTF-8. Reading back strips the mark and types the
columns with the given schema, so a written table reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BOM = "\ufeff"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}
# A quoted text may hold line breaks, so a file is read by one task, whatever its size.
FILE_ROWS = 250_000
# Null is written as nothing and empty text as two quotes. The reader must not take
# both for null, so the text it calls null is one that no file holds.
_WRITE = _OPTIONS | {"nullValue": "", "emptyValue": '""'}
_READ = _OPTIONS | {"nullValue": "\u0000", "emptyValue": "", "multiLine": "true"}


def write_semicolon_csv(df: DataFrame, path: str, file_rows: int = FILE_ROWS) -> str:
    """Write ``df`` as semicolon CSV under ``path`` (overwriting it), at most ``file_rows`` a file, and return the path."""
    first = df.columns[0]
    marked = df.withColumnRenamed(first, BOM + first)
    marked.write.mode("overwrite").options(**_WRITE, maxRecordsPerFile=file_rows).csv(path)
    return path


def read_semicolon_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read semicolon CSV written by :func:`write_semicolon_csv` with the given schema."""
    return spark.read.options(**_READ).schema(schema).csv(path)
