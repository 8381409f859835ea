"""Stored tables and clustered layouts."""

import pytest
from pyspark.sql import functions as F

from cuadra.operators import merge
from cuadra.operators.merge import append_batch, live_parts, read_merged, upsert_latest
from cuadra.operators.layout import file_audit
from cuadra.operators.sinks import read_stored, replace_table, truncate_reload
from cuadra.plans import layouts


def test_replace_keeps_the_last_good_version_when_a_write_fails(spark, tmp_path):
    table = str(tmp_path / "t")
    replace_table(spark.range(3), table)
    failing = spark.range(5).withColumn("x", F.when(F.col("id") == 4, F.raise_error(F.lit("stop"))).otherwise(F.lit(1)))
    with pytest.raises(Exception):
        replace_table(failing, table)
    assert sorted(r.id for r in read_stored(spark, table).collect()) == [0, 1, 2]
    replace_table(spark.range(2), table)
    assert read_stored(spark, table).count() == 2


def test_truncate_reload_keeps_the_table_schema(spark, tmp_path):
    table = str(tmp_path / "t")
    replace_table(spark.createDataFrame([(1, "a")], "n int, s string"), table)
    truncate_reload(spark.createDataFrame([(7, "b", 9)], "n long, s string, extra long"), table)
    out = read_stored(spark, table)
    assert out.dtypes == [("n", "int"), ("s", "string")]
    assert [tuple(r) for r in out.collect()] == [(7, "b")]


def test_voucher_layout_laws(spark, sf001, tmp_path):
    stored = layouts.voucher_layout_by_doctor(spark, sf001, target=str(tmp_path / "v"), files=8)
    source = spark.read.parquet(f"{sf001}/voucher.parquet")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, source.collect()))
    audit = file_audit(stored, "doctor_id").collect()
    total = sum(r["rows"] for r in audit)
    assert total == source.count()
    mean = total / len(audit)
    assert all(r["rows"] <= 2 * mean for r in audit)
    assert all(r["min_key"] is None or r["min_key"] <= r["max_key"] for r in audit)
    truth = stored.groupBy(F.col("_metadata.file_path").alias("f")).agg(F.min("doctor_id").alias("lo"), F.max("doctor_id").alias("hi")).collect()
    assert {(r["f"], r["lo"], r["hi"]) for r in truth} == {(r["file_path"], r["min_key"], r["max_key"]) for r in audit}
    # ranges only touch at file boundaries: sorted by min, each file starts at or after the previous maximum
    ranges = sorted((r["min_key"], r["max_key"]) for r in audit if r["min_key"] is not None)
    assert all(b[0] >= a[1] for a, b in zip(ranges, ranges[1:]))


def test_expression_layout_prunes_prefix_filters(spark, sf001, tmp_path):
    stored = layouts.layout_by_expression(spark, sf001, target=str(tmp_path / "c"), files=8)
    book = spark.read.parquet(f"{sf001}/code_book.parquet")
    assert stored.count() == book.count()
    assert stored.where(F.col("name_upper") != F.upper("name")).count() == 0
    hits = stored.where(F.col("name_upper").startswith("AV"))
    assert "StringStartsWith(name_upper,AV)" in hits._jdf.queryExecution().executedPlan().toString()
    files = hits.select(F.input_file_name()).distinct().count()
    assert files < stored.select(F.input_file_name()).distinct().count()


def test_bucketed_tables_join_without_a_shuffle(spark, sf001, tmp_path):
    from cuadra.operators.layout import bucketed_table

    v = bucketed_table(spark.read.parquet(f"{sf001}/voucher.parquet"), "voucher_by_id", "voucher_id", 8, str(tmp_path / "v"))
    p = bucketed_table(spark.read.parquet(f"{sf001}/payment.parquet"), "payment_by_voucher", "voucher_id", 8, str(tmp_path / "p"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = v.join(p, "voucher_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_patient_layout_keeps_rows_and_prunes(spark, sf001, tmp_path):
    stored = layouts.patient_layout_by_name(spark, sf001, target=str(tmp_path / "p"), files=6)
    source = spark.read.parquet(f"{sf001}/patient.parquet")
    assert sorted(map(tuple, stored.drop("surname_upper").collect())) == sorted(map(tuple, source.collect()))
    hits = stored.where(F.col("surname_upper").startswith("M"))
    assert "StringStartsWith(surname_upper,M)" in hits._jdf.queryExecution().executedPlan().toString()
    assert hits.select(F.input_file_name()).distinct().count() < 6
    assert hits.count() == source.where(F.upper("surname1").startswith("M")).count()


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), "k long, t long, v string")


def test_upsert_writes_only_the_batch_and_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "current")
    upsert_latest(_rows(spark, *[(i, 1, f"v{i}") for i in range(200)]), table, "k", "t")
    before = {p.path for p in live_parts(spark, table)}
    batch = _rows(spark, (5, 2, "new"), (5, 0, "old"), (500, 1, "added"))
    upsert_latest(batch, table, "k", "t")
    (added,) = {p.path for p in live_parts(spark, table)} - before
    assert spark.read.parquet(added).count() == 2
    again = upsert_latest(batch, table, "k", "t")
    rows = {r["k"]: r["v"] for r in again.collect()}
    assert len(rows) == 201 and rows[5] == "new" and rows[500] == "added" and rows[6] == "v6"


def test_a_merge_stopped_at_any_step_leaves_the_old_or_the_new_table(spark, tmp_path, monkeypatch):
    table, rule = str(tmp_path / "current"), merge.latest("k", "t")
    append_batch(_rows(spark, (1, 1, "a"), (2, 1, "b")), table, rule)
    old, new = {(1, 1, "a"), (2, 1, "b")}, {(1, 1, "a"), (2, 2, "c"), (3, 1, "d")}
    batch, read = _rows(spark, (2, 2, "c"), (3, 1, "d")), lambda: set(map(tuple, merge.read_merged(spark, table, rule).collect()))
    find, calls = merge._fs, []

    def stops_at(step):
        def fs(session, path):
            calls.append(path)
            if len(calls) == step:
                raise InterruptedError(path)
            return find(session, path)
        return fs

    for step in range(1, 12):  # every look at the folder, and every commit, of a delta and a base
        calls.clear()
        monkeypatch.setattr(merge, "_fs", stops_at(step))
        try:
            append_batch(batch, table, rule, batch=1, compact_after=1)
            stopped = False
        except InterruptedError:
            stopped = True
        monkeypatch.setattr(merge, "_fs", find)
        assert read() in ((old, new) if stopped else (new,))
        old = read()
    assert not stopped and live_parts(spark, table)[0].tier == 1


def test_a_batch_written_again_counts_once(spark, tmp_path):
    table = str(tmp_path / "sums")
    total = lambda rows: rows.groupBy("k").agg(F.sum("t").alias("t"))
    for number in (0, 1, 1, 2, 3, 3, 1):
        append_batch(spark.createDataFrame([(7, 10 ** number)], "k long, t long"), table, total, number, compact_after=2)
    assert [tuple(r) for r in merge.read_merged(spark, table, total).collect()] == [(7, 1111)]


def test_commit_metadata_travels_with_the_version(spark, tmp_path):
    from cuadra.operators.sinks import version_meta

    table = str(tmp_path / "t")
    assert version_meta(spark, table) == {}
    replace_table(spark.range(1), table, meta={"batch": 7})
    replace_table(spark.range(2), table, meta={"batch": 8})
    assert version_meta(spark, table) == {"batch": 8}


def test_many_small_batches_are_rewritten_once_per_tier(spark, tmp_path):
    table, total = str(tmp_path / "sums"), lambda rows: rows.groupBy("k").agg(F.sum("t").alias("t"))
    for number in range(30):
        append_batch(spark.createDataFrame([(number, 1), (-1, 1)], "k long, t long").coalesce(1), table, total, number, compact_after=2)
    append_batch(spark.createDataFrame([(0, 99)], "k long, t long"), table, total, 5, compact_after=2)  # written before
    assert {r.k: r.t for r in read_merged(spark, table, total).collect()} == {-1: 30} | {k: 1 for k in range(30)}
    parts = live_parts(spark, table)
    assert [(p.first, p.last, p.tier) for p in parts] == [(0, 26, 3), (27, 29, 1)]
    written = spark.read.parquet(*[str(p) for p in tmp_path.glob("sums/batches-*")]).where("k >= 0").count()
    assert written == 30 + 30 + 27 + 27  # each row once by itself and once per tier
