"""Headered UTF-8 CSV with declared schemas.

Writing quotes a field with ``"`` when it needs quoting and doubles inner
quotes, so JSON text with commas, quotes and tabs survives; NULL is an
empty unquoted field and an empty string a quoted one (quoting every field
would write NULL as a quoted empty string too, so it is only an option). Reading never infers types and
fails on a malformed record instead of turning it into NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"

_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, quote_all: bool = False) -> None:
    """Write ``df`` as a folder of headered CSV part files, replacing ``path``.

    Parts are written in parallel, one per partition; readers take the
    folder as one export.
    """
    writer = df.write.mode("overwrite").options(**_OPTIONS)
    if quote_all:
        writer = writer.option("quoteAll", "true")
    writer.csv(path)


# Read-side NULL marker. The parser hands back this marker for an unquoted
# empty field and "" for a quoted one; with "" as the marker both would read
# as NULL. It is a control character that never occurs in the exports' text.
_READ_NULL = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = False) -> DataFrame:
    """Read headered CSV with a declared schema; a malformed record fails the read, whatever columns are used.

    An unquoted empty field reads as NULL and a quoted empty field as an
    empty string, mirroring ``write_csv``. With ``line_breaks``, quoted text
    may hold line breaks; each file is then read by one task, which suits the
    part files of ``write_csv`` but not one huge file. Without it, such text
    fails the read.
    """
    options = {k: v for k, v in _OPTIONS.items() if k not in ("emptyValue", "nullValue")}
    rows = (
        spark.read.schema(schema)
        .options(**options)
        .option("nullValue", _READ_NULL)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .option("multiLine", line_breaks)
        .csv(path)
    )
    # Always true, but it needs every column, so the parser checks fields that the query does not select.
    return rows.where(F.pmod(F.xxhash64(*schema.fieldNames()), F.lit(2)) < 2)
