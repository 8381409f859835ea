"""Erasing persons from the stored tables."""

from __future__ import annotations

import uuid
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.sinks import _fs
from cuadra.session import fresh_path
from cuadra.sources.tables import read_table, table_path

# The tables that describe persons lose their rows; those that only name them lose the id.
PERSON_TABLES = {"patient": "patient_id", "debtor": "debtor_id"}
NAMING_TABLES = {"voucher": "patient_id", "card": "debtor_id", "lease": "tenant_id"}


def without_persons(rows: DataFrame, column: str, persons: DataFrame, keep_rows: bool) -> DataFrame:
    """``rows`` without those whose ``column`` is in ``persons`` (one column, ``person_id``, no
    repeats), or with that id made null; all else stays, repeated rows included."""
    named = F.col(column) == F.col("person_id")
    if not keep_rows:
        return rows.join(persons, named, "left_anti")
    return rows.join(persons, named, "left").withColumn(column, F.when(F.col("person_id").isNull(), F.col(column))).drop("person_id")


def person_erasure(spark: SparkSession, folder: str, persons: DataFrame | Iterable[int | None], target: str | None = None) -> DataFrame:
    """Store the clinic, card and rental tables that hold persons anew, without ``persons``.

    ``persons`` are ids, or a DataFrame whose first column has them, for any number; repeated,
    null and unknown ids do no harm. All tables are written to a draft folder, which becomes
    ``target`` (a new folder) in one step: a run that fails leaves no partial table, and can be
    repeated. ``target`` can be read like ``folder``, which stays as it is: delete it once its readers have moved.

    Returns per table the rows it has now, and how many were removed or lost their id.
    """
    if not isinstance(persons, DataFrame):
        persons = spark.createDataFrame([(p,) for p in persons], "person_id long")
    gone = persons.select(F.col(persons.columns[0]).cast("long").alias("person_id")).where("person_id is not null").distinct()
    target = (target or fresh_path(spark, "tables", "without_persons")).rstrip("/")
    fs, final = _fs(spark, target)
    if fs.exists(final):
        raise FileExistsError(target)
    draft = f"{target}-draft-{uuid.uuid4().hex[:12]}"
    report = []
    try:
        for name, column in (PERSON_TABLES | NAMING_TABLES).items():
            source = read_table(spark, folder, name)
            without_persons(source, column, gone, name in NAMING_TABLES).write.parquet(table_path(draft, name))
            counts = [F.count(F.lit(1)), F.count(column)]
            rows, ids = spark.read.parquet(table_path(draft, name)).agg(*counts).first()
            report.append((name, rows, source.agg(*counts).first()[1] - ids))  # an erased id is a row less, or a null more
        fs.mkdirs(final.getParent())
        if not fs.rename(_fs(spark, draft)[1], final):
            raise OSError(f"could not publish {target}")
    except BaseException:
        fs.delete(_fs(spark, draft)[1], True)
        raise
    return spark.createDataFrame(report, "table_name string, rows long, erased long")
