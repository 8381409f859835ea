"""Table layouts that stand in for indexes: clustered copies and a per-file audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.layout import cluster_by, file_audit, file_count, with_expression_key
from cuadra.session import fresh_path
from cuadra.sources import read_table


def voucher_layout_by_doctor(spark: SparkSession, folder: str, target: str | None = None, rows_per_file: int = 1_000_000, files: int | None = None) -> DataFrame:
    """Rewrite the voucher table clustered on doctor id and read it back.

    Range partitioning on (doctor_id, voucher_id, recorded_at) gives files of about equal
    size; the doctor holding a tenth of the rows spans several consecutive files instead
    of one oversized file, and every file covers a narrow doctor range.
    """
    v = read_table(spark, folder, "voucher")
    n = files or file_count(v, rows_per_file)
    path = target or fresh_path(spark, "layouts", "voucher_by_doctor")
    return cluster_by(v, "doctor_id", path, n, tie_break=("voucher_id", "recorded_at"))


def layout_by_expression(spark: SparkSession, folder: str, target: str | None = None, rows_per_file: int = 1_000_000, files: int | None = None) -> DataFrame:
    """Store the upper-cased code-book name as a column and cluster the table on it, so
    prefix filters on upper-case text skip files by their statistics."""
    book = read_table(spark, folder, "code_book")
    keyed = with_expression_key(book, "name_upper", F.upper("name"))
    n = files or file_count(keyed, rows_per_file)
    path = target or fresh_path(spark, "layouts", "code_book_by_name_upper")
    return cluster_by(keyed, "name_upper", path, n, tie_break=("code_id",))


def layout_audit(spark: SparkSession, folder: str, table: DataFrame | None = None, key: str = "doctor_id") -> DataFrame:
    """Rows and key range per data file of a stored table (by default the voucher table as it
    lies in ``folder``), which shows whether it is clustered on ``key``."""
    return file_audit(table if table is not None else read_table(spark, folder, "voucher"), key)


def patient_layout_by_name(spark: SparkSession, folder: str, target: str | None = None, rows_per_file: int = 1_000_000, files: int | None = None) -> DataFrame:
    """The patient table with ``surname_upper`` (upper-cased first surname) stored and the
    table clustered on it, so surname prefix searches skip files; read back."""
    patients = read_table(spark, folder, "patient")
    keyed = with_expression_key(patients, "surname_upper", F.upper("surname1"))
    n = files or file_count(keyed, rows_per_file)
    path = target or fresh_path(spark, "layouts", "patient_by_surname")
    return cluster_by(keyed, "surname_upper", path, n, tie_break=("patient_id",))
