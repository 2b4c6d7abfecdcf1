"""CSV files that read back exactly as they were written.

A missing value is an empty field and an empty text is ``""``. Text with commas,
quotes or line breaks is quoted, with inner quotes doubled. Nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What a quoted empty text is read as, until it becomes '' (Spark itself would read null). Unicode sets this code
#: point aside for use inside programs, so files never hold it.
_EMPTY = "\ufdd0"
_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, never_null: tuple[str, ...] = ()) -> DataFrame:
    """The columns of ``schema`` from CSV files with a header (plain or gzip).

    Columns are found by their header names, so their order and further columns do not matter. All
    files under ``path`` must share one header. A missing column is an error. A malformed value becomes
    null, for validation to count. An empty field of a ``never_null`` column is an empty text.
    """
    raw = spark.read.options(**_FORMAT, multiLine=True, enforceSchema=False, emptyValue=_EMPTY).csv(path)
    missing = [f.name for f in schema if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")

    def typed(field: T.StructField):
        value = F.col(f"`{field.name}`")
        if not isinstance(field.dataType, T.StringType):
            return F.when(value != _EMPTY, value).try_cast(field.dataType).alias(field.name)
        value = F.when(value == _EMPTY, "").otherwise(value)
        return (F.coalesce(value, F.lit("")) if field.name in never_null else value).alias(field.name)

    return raw.select(*[typed(f) for f in schema])


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a folder of CSV files with a header each, replacing earlier output."""
    df.write.mode("overwrite").options(**_FORMAT, nullValue="", emptyValue='""', compression=compression).csv(path)
