"""Saving and reading Parquet catalog tables, and reporting schemas.

Tables are registered in the session catalog with an explicit location, so
the files live in shared storage chosen by the caller and the catalog entry
is only a name for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


def table_create(df: DataFrame, name: str, path: str) -> DataFrame:
    """Save ``df`` as a new Parquet table ``name`` at ``path``; fails if the
    table already exists.  Returns the table read back."""
    df.write.format("parquet").mode("errorifexists").option("path", path).saveAsTable(name)
    return df.sparkSession.read.table(name)


def table_overwrite(df: DataFrame, name: str, path: str) -> DataFrame:
    """Save ``df`` as Parquet table ``name`` at ``path``, replacing the table
    if it exists.  Returns the table read back."""
    df.write.format("parquet").mode("overwrite").option("path", path).saveAsTable(name)
    return df.sparkSession.read.table(name)


def table_scan(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A catalog table, whole or only the given columns (pruned at the scan)."""
    df = spark.read.table(name)
    return df.select(*columns) if columns else df


_SCHEMA_REPORT = StructType([
    StructField("position", IntegerType(), False),
    StructField("column_name", StringType(), False),
    StructField("data_type", StringType(), False),
])


def schema_report(df: DataFrame) -> DataFrame:
    """``(position, column_name, data_type)`` of a DataFrame's columns, 1-based
    and in order, with Spark's short lower-case type names.  It reads only
    the schema, never rows."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, _SCHEMA_REPORT)


def row_count(df: DataFrame) -> int:
    """Number of rows, for checks after a save."""
    return df.agg(F.count(F.lit(1))).first()[0]
