"""Read and write quoted CSV files with headers, using options that round-trip values losslessly.

Null is written as an empty field and an empty string as ``""``. Leading and trailing whitespace, commas,
quotes and line breaks in strings are preserved, as are microseconds and full numeric precision.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmill.operators.columns import replace_nan_with_null

_DIALECT = {
    "header": "true",
    "escape": '"',
    # If unset, this defaults to NUL, which would drop NUL characters from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {**_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory."""
    df.write.options(**WRITE_OPTIONS).csv(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Export CSV for external tools, overwriting ``path``. Nulls, NaNs and empty strings become empty fields."""
    replace_nan_with_null(df).write.options(**WRITE_OPTIONS, emptyValue="").mode(
        "overwrite"
    ).csv(path)


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType
) -> DataFrame:
    """Read plain or gzipped CSV with headers, applying ``schema`` by position. Malformed values fail the job.

    Quoted fields may span lines, so each file is read by a single task.
    """
    # Spark reads "" as null unless nullValue is overridden, so use a sentinel that never occurs in the data.
    null_sentinel = f"null-{uuid.uuid4().hex}"
    reader = spark.read.schema(schema).options(
        **_DIALECT, nullValue=null_sentinel, multiLine=True, mode="FAILFAST"
    )
    return reader.csv([paths] if isinstance(paths, str) else list(paths))
