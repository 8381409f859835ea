"""Feed sources and the helpers shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadra.session import fresh_path
from cuadra.sources.schemas import SCHEMAS
from cuadra.sources.tables import table_path


def _file_glob(path: str) -> str:
    """The file source lists folders; a single file is named through a one-file glob."""
    folder, name = os.path.split(path.rstrip("/"))
    return os.path.join(folder, "{" + name + "}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def read_feed(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of ``path`` (a folder, or one file) with ``table``'s declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    source = path if fs.getFileStatus(p).isDirectory() else _file_glob(path)
    return reader.parquet(source)


def feed_of(folder: str, table: str, feed: str | None) -> str:
    """The feed to read: an explicit landing folder, else the table file in ``folder``."""
    return feed or table_path(folder, table)


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def paths(spark: SparkSession, name: str, target: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Target and checkpoint folders of a job; fresh ones when not given (a new run)."""
    return target or fresh_path(spark, "streams", name), checkpoint or fresh_path(spark, "streams", name + "-checkpoint")
