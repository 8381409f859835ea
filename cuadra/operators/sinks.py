"""Sinks: stored tables, truncate-and-reload, typed loads with constraint checks.

A stored table is a folder of versions. Each write goes to a new version folder and is
only made visible by a commit marker written after the data, so a run that stops midway
leaves the previous version in place and a rerun starts clean. Readers pick the newest
committed version. Older versions are left for the operator's retention policy.
"""

from __future__ import annotations

import json
import time
import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, VarcharType

COMMIT_MARKER = "_COMMITTED"


class ConstraintViolation(ValueError):
    """Raised when rows break a rule of the target table; nothing has been written."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def read_text(spark: SparkSession, path: str) -> str:
    fs, file = _fs(spark, path)
    stream = fs.open(file)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file; one that exists is an error."""
    fs, file = _fs(spark, path)
    out = fs.create(file, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _committed_versions(spark: SparkSession, table: str) -> list[str]:
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    names = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v-") and fs.exists(st.getPath().suffix("/" + COMMIT_MARKER)):
            names.append(name)
    return sorted(names)


def current_version(spark: SparkSession, table: str) -> str | None:
    versions = _committed_versions(spark, table)
    return f"{table.rstrip('/')}/{versions[-1]}" if versions else None


def read_stored(spark: SparkSession, table: str) -> DataFrame:
    """The newest committed version of a stored table."""
    version = current_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"no committed version of {table}")
    return spark.read.parquet(version)


def stored_schema(spark: SparkSession, table: str) -> StructType | None:
    version = current_version(spark, table)
    return spark.read.parquet(version).schema if version else None


def replace_table(df: DataFrame, table: str, meta: dict | None = None) -> DataFrame:
    """Replace a stored table with ``df`` (drop-and-create semantics) and read it back.

    ``meta`` is kept in the commit marker, e.g. the last stream batch applied.
    """
    spark = df.sparkSession
    version = f"{table.rstrip('/')}/v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    write_text(spark, version + "/" + COMMIT_MARKER, json.dumps(meta or {}))
    return spark.read.parquet(version)


def version_meta(spark: SparkSession, table: str) -> dict:
    """The metadata committed with the newest version of a table ({} if none)."""
    version = current_version(spark, table)
    if version is None:
        return {}
    text = read_text(spark, version + "/" + COMMIT_MARKER)
    return json.loads(text) if text else {}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in its order and cast to its types (insert by column list)."""
    cols = []
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, VarcharType):
            t = StringType()
        cols.append(F.col(f.name).cast(t).alias(f.name))
    return df.select(*cols)


def truncate_reload(df: DataFrame, table: str, schema: StructType | None = None) -> DataFrame:
    """Empty a stored table and insert ``df``'s rows, keeping the table's existing schema.

    A table that does not exist yet is created with ``schema`` (or ``df``'s own).
    """
    target = stored_schema(df.sparkSession, table) or schema or df.schema
    return replace_table(conform(df, target), table)


def digits(c) -> F.Column:
    """Number of decimal digits of a whole number (sign excluded)."""
    return F.length(F.abs(c.cast("decimal(38,0)")).cast("string"))


def constraint_violations(df: DataFrame, key: str, key_rule: str, rules: Sequence[tuple[str, F.Column]]) -> DataFrame:
    """One row per rule with the number of rows breaking it (0 when none).

    ``key_rule`` names the uniqueness rule of ``key`` (rows whose key occurs more than
    once); ``rules`` are (name, condition that marks a breaking row). All row rules are
    counted in one pass; the uniqueness rule is one aggregation on the key.
    """
    dup = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit(key_rule).alias("rule"), "violations")
    )
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_c{i}") for i, (_, cond) in enumerate(rules)])
    stack = ", ".join(f"'{name}', _c{i}" for i, (name, _) in enumerate(rules))
    per_rule = counts.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)")
    return dup.unionByName(per_rule.select("rule", F.col("violations").cast("bigint")))


def ensure_valid(violations: DataFrame) -> None:
    """Raise ``ConstraintViolation`` when any rule has violations."""
    bad = violations.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['rule']}={r['violations']}" for r in bad)
        raise ConstraintViolation(f"rows break the target's rules: {detail}")


def typed_load(df: DataFrame, table: str, schema: StructType, violations: DataFrame) -> DataFrame:
    """Check every rule on all rows, then replace ``table`` with the rows cast to ``schema``.

    On any violation nothing is written and ``ConstraintViolation`` is raised.
    """
    ensure_valid(violations)
    return replace_table(conform(df, schema), table)
