"""Delimited text stages for interchange: header row, declared schema on read.

A stage is a folder of CSV parts written with a header. Reading it back uses the
declared schema and checks the header against it, so a stage written with other or
reordered columns fails instead of being read by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_stage(df: DataFrame, path: str) -> None:
    """Write `df` as CSV with a header, replacing any earlier stage at `path`.

    Dates and decimals are written in their plain text forms; nulls are empty fields.
    """
    df.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)


def read_stage(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stage with a declared schema; a header that does not match it fails."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
