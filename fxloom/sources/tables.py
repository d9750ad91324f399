"""Reading the warehouse tables of one root folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fxloom.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table `name` under `root`: a Parquet file or a folder of parts."""
    return os.path.join(root, f"{name}.parquet")


class SchemaMismatch(ValueError):
    """A stored table's columns differ from its declared schema."""


def check_schema(spark: SparkSession, path: str, declared: StructType) -> None:
    """Fail unless the files at `path` hold exactly the declared columns and types.

    Only Parquet footers are read, those of every part of a folder. Nullability is not compared: the declared schema
    keeps every column nullable and the checks find nulls where they matter.
    """
    stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    have = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if sorted(have) != sorted(want):
        raise SchemaMismatch(f"{path}: stored columns {have} do not match declared {want}")


def read_table(spark: SparkSession, root: str, name: str, verify: bool = True) -> DataFrame:
    """Read one table by name with its declared schema.

    The schema is declared, not inferred, and (with `verify`) checked against the
    files, so a renamed, missing or retyped column fails the read instead of coming
    back as nulls. Filters and projections applied afterwards are pushed into the
    Parquet scan by Catalyst.
    """
    path = table_path(root, name)
    if verify:
        check_schema(spark, path, TABLES[name])
    return spark.read.schema(TABLES[name]).parquet(path)
