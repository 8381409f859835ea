"""Physical layouts that replace database indexes on Parquet.

A Parquet table has no index, but readers skip files and row groups whose min/max
statistics exclude a filter. Clustering a table on a key keeps each file's key range
narrow, so filters and joins on that key read less.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_count(df: DataFrame, rows_per_file: int) -> int:
    """Files needed for ``rows_per_file`` rows each (one count action)."""
    return max(1, math.ceil(df.count() / rows_per_file))


def cluster_by(df: DataFrame, key: str, path: str, files: int, tie_break: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` range-clustered on ``key`` into ``files`` files and read it back.

    Range partitioning on (key, tie-break columns) spreads a hot key over consecutive
    files of about equal size instead of one oversized file, while every file still
    covers a narrow key range. Rows within a file are sorted, so row groups prune too.
    """
    order = [F.col(key).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tie_break]]
    df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def with_expression_key(df: DataFrame, name: str, expr) -> DataFrame:
    """Store an expression (e.g. ``upper(name)``) as a column so filters on it prune."""
    return df.withColumn(name, expr)


def file_audit(df: DataFrame, key: str) -> DataFrame:
    """Rows and key range per data file of a stored table."""
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(key).cast("bigint").alias("min_key"), F.max(key).cast("bigint").alias("max_key")
    )


def bucketed_table(df: DataFrame, name: str, key: str, buckets: int, path: str) -> DataFrame:
    """Store ``df`` as a catalog table hashed into ``buckets`` on ``key`` and sorted within
    buckets. Two tables bucketed alike on the join key join without a shuffle; use it for
    keys with no hot value (a hot key fills one bucket), else prefer ``cluster_by``."""
    df.write.bucketBy(buckets, key).sortBy(key).option("path", path).mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)
