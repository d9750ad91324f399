"""Building blocks of the streams: sources, changelog sinks and running to completion."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def source_pattern(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob
    that matches only that file (the source lists folders, not files)."""
    if _is_dir(spark, path):
        return path
    head, name = os.path.split(path.rstrip("/"))
    return os.path.join(head, f"{name[:-1]}[{name[-1]}]")


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema; files are taken in arrival order."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source_pattern(spark, path))


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function appending each micro-batch to `path` as partition
    batch_id=N; replaying batch N overwrites exactly that partition."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    return write


def latest_by_batch(changelog: DataFrame, key: list[str]) -> DataFrame:
    """The newest logged row of every key: the current state the changelog describes."""
    values = [c for c in changelog.columns if c not in key and c != "batch_id"]
    agg = changelog.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return agg.select(*key, "_v.*")


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now (in as many micro-batches as the source
    allows), record progress in `checkpoint`, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
