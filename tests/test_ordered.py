import random
import statistics

import pandas as pd
from pyspark.sql import functions as F

from cuadra.operators.ordered import exact_medians, number_rows, segmented_scan


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # key 5 is hot (about a third of the rows); some keys and values are null
        key = 5 if rnd.random() < 0.35 else (None if rnd.random() < 0.03 else rnd.randint(0, 40))
        val = None if rnd.random() < 0.1 else rnd.randint(-50, 1000)
        rows.append((i, key, rnd.randint(0, 30), val))
    return rows


def test_segmented_scan_matches_brute_force(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        df = spark.createDataFrame(_rows(), "id long, k long, t long, v long")
        out = segmented_scan(df, ["k"], ["t", "id"], [("v", "sum", "s"), ("v", "max", "m"), ("v", "last", "l")], partitions=13)
        got = out.toPandas().set_index("id").sort_index()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    pdf = pd.DataFrame(_rows(), columns=["id", "k", "t", "v"])
    pdf["kk"] = pdf["k"].fillna(-1)
    pdf = pdf.sort_values(["kk", "t", "id"])
    exp = {}
    for _, g in pdf.groupby("kk", sort=False):
        s, m, pos, last = 0, None, 0, None
        for r in g.itertuples():
            before, earlier = (s, m, pos), last
            if not pd.isna(r.v):
                s += int(r.v)
                m = int(r.v) if m is None else max(m, int(r.v))
                last = int(r.v)
            exp[r.id] = (before[0], s, before[1], m, pos)
            row = got.loc[r.id]
            for found, want in ((row["l_before"], earlier), (row["l_through"], last)):
                assert (pd.isna(found) and want is None) or found == want, r.id
            pos += 1
    assert len(got) == len(exp)
    for i, (sb, st, mb, mt, pos) in exp.items():
        row = got.loc[i]
        assert row["s_before"] == sb and row["s_through"] == st, i
        assert (pd.isna(row["m_before"]) and mb is None) or row["m_before"] == mb, i
        assert (pd.isna(row["m_through"]) and mt is None) or row["m_through"] == mt, i
        assert row["seg_pos"] == pos, i


def test_number_rows_consecutive_in_order(spark):
    df = spark.createDataFrame(_rows(2000), "id long, k long, t long, v long")
    out = number_rows(df, [F.col("t").asc(), F.col("id").asc()], start=10, step=3, partitions=9)
    pdf = out.toPandas().sort_values("seq")
    assert list(pdf["seq"]) == [10 + 3 * i for i in range(2000)]
    assert list(pdf["id"]) == list(pd.DataFrame(_rows(2000), columns=["id", "k", "t", "v"]).sort_values(["t", "id"])["id"])


def test_exact_medians_match_sorted_values(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([None, 1, 1, 1, 2]), rnd.choice([None, *range(-5, 40)])) for _ in range(999)] + [(3, 7), (4, 7), (4, 8), (5, None)]
    got = {r["k"]: r["m"] for r in exact_medians(spark.createDataFrame(rows, "k long, v long"), "k", "v", "m").collect()}
    want = {k: statistics.median(v for key, v in rows if key == k and v is not None) for k in (None, 1, 2, 3, 4)}
    assert got == want
