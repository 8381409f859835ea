"""Reading the raw tables.

Every table is one Parquet dataset named ``<table>.parquet`` inside a folder. Reads
are lazy, so Catalyst prunes columns and pushes filters into the scan. In place of a
folder, reports also take the lasting names of ``cuadra.operators.names``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, declared: bool = False) -> DataFrame:
    """Scan one table. With ``declared`` the declared schema is imposed instead of inferred,
    as loads from raw files do, so a file with a drifting type fails loudly."""
    if not isinstance(folder, (str, os.PathLike)):
        return folder.table(name)
    reader = spark.read
    if declared:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def codes(spark: SparkSession, folder: str, code_set: str, cols: tuple[str, ...] = ("code_id", "code", "name", "parent_code")) -> DataFrame:
    """Rows of one list of the shared code book (units, positions, insurers, ...).

    The code book is a fixed-size lookup (a few hundred rows at every data size), so joins
    against it are broadcast by the planner without a size check of our own.
    """
    book = read_table(spark, folder, "code_book")
    return book.where(F.col("code_set") == code_set).select(*cols)
