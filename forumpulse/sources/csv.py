"""Headed CSV folders that round-trip text exactly.

Fields holding a quote, separator or line break are quoted, quotes are
escaped by doubling, nothing is trimmed, and records may span lines, so
commas, double quotes, CR, LF, tabs and outer spaces survive.
Empty strings and nulls are written differently (``""`` versus nothing) and
read back as they were; NaN is written as ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# On read, Spark maps an unquoted empty field to the reader's null marker and
# a quoted "" to the empty string; matching fields become null. The writer
# writes nulls as unquoted empty fields and never writes this marker, so only
# those fields read back as null.
_NULL_MARKER = "\u0000null\u0000"

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "nullValue": None,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headed CSV folder of ``df``."""
    opts = {k: v for k, v in _OPTIONS.items() if v is not None and k != "lineSep"}
    df.write.mode("overwrite").options(**opts).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a headed CSV folder, with an explicit schema when given.

    Without a schema the types are inferred, which costs an extra pass over
    the data. Records may span lines, so each file is read by one task.
    """
    reader = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nanValue", "NaN")
        .option("nullValue", _NULL_MARKER)
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
    )
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
