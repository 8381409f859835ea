"""Approximate answers against exact ones, sampling laws and model quality."""

import json
import os

from pyspark.sql import functions as F

from cuadra.plans import analytics, cards, models, quality
from tests.compare import sql_engine


def test_distinct_patients_within_five_percent(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in analytics.distinct_patients_per_doctor_approx(spark, sf001).collect()}
    exact = sql_engine(sf001).execute("SELECT doctor_id, year(voucher_date), count(DISTINCT patient_id) FROM voucher GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for d, y, n in exact:
        est = got[(d, y)]
        assert (n == 0 and est == 0) or abs(est - n) <= 0.05 * n, (d, y, n, est)


def _rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_cost_quantiles_within_one_percent_of_rank(spark, sf001):
    got = analytics.cost_quantiles_by_specialty_approx(spark, sf001).collect()
    con = sql_engine(sf001)
    rows = con.execute(
        """WITH cur AS (SELECT * FROM voucher QUALIFY row_number() OVER (PARTITION BY voucher_id ORDER BY recorded_at DESC) = 1)
           SELECT ds.specialty_id, c.cost FROM cur c JOIN (SELECT DISTINCT * FROM doctor_specialty) ds ON ds.doctor_id = c.doctor_id
           WHERE c.cost IS NOT NULL"""
    ).fetchall()
    groups = {}
    for s, c in rows:
        groups.setdefault(s, []).append(c)
    for r in got:
        vals = groups[r["specialty_id"]]
        assert r["n"] == len(vals)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            assert _rank_ok(vals, r[col], q), (r["specialty_id"], col)


def test_txn_quantiles_within_one_percent_of_rank(spark, sf001):
    got = cards.txn_amount_quantiles_approx(spark, sf001).collect()
    rows = sql_engine(sf001).execute("SELECT branch_id, year(txn_date), amount FROM (SELECT DISTINCT * FROM card_txn) WHERE amount IS NOT NULL").fetchall()
    groups = {}
    for b, y, a in rows:
        groups.setdefault((b, y), []).append(a)
    for r in got:
        vals = groups[(r["branch_id"], r["year"])]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["p50"], 0.5) and _rank_ok(vals, r["p99"], 0.99)


def test_audit_sample_laws(spark, sf001):
    a = analytics.voucher_audit_sample(spark, sf001)
    rows = a.collect()
    again = {r["voucher_id"] for r in analytics.voucher_audit_sample(spark, sf001).collect()}
    ids = [r["voucher_id"] for r in rows]
    assert len(ids) == len(set(ids)) and set(ids) == again
    con = sql_engine(sf001)
    strata = con.execute(
        """WITH cur AS (SELECT * FROM voucher QUALIFY row_number() OVER (PARTITION BY voucher_id ORDER BY recorded_at DESC) = 1)
           SELECT d.unit_id, CAST(date_trunc('month', c.voucher_date) AS DATE), count(*) FROM cur c LEFT JOIN doctor d ON d.doctor_id = c.doctor_id GROUP BY ALL"""
    ).fetchall()
    picked = {}
    for r in rows:
        picked[(r["unit_id"], r["month"])] = picked.get((r["unit_id"], r["month"]), 0) + 1
    for unit, month, size in strata:
        k = picked.get((unit, month), 0)
        sd = (size * 0.01 * 0.99) ** 0.5
        assert k >= 1 and (k == 1 or abs(k - 0.01 * size) <= 3 * sd), (unit, month, size, k)


def test_payment_risk_model_quality(spark, sf001, tmp_path):
    path = str(tmp_path / "risk")
    risk = models.voucher_payment_risk(spark, sf001, model_path=path)
    stats = risk.agg(F.min("risk"), F.max("risk"), F.count("*"), F.countDistinct("voucher_id")).first()
    assert 0 <= stats[0] <= stats[1] <= 1 and stats[2] == stats[3] > 0
    metrics = json.loads(spark.read.text(path + "/metrics").first()[0])
    assert metrics["held_out_auc"] >= 0.60
    assert os.path.isdir(path + "/model")


def test_segments_and_forecast(spark, sf001, tmp_path):
    seg = models.debtor_segments(spark, sf001, k=4, model_path=str(tmp_path / "seg"))
    debtors = spark.read.parquet(f"{sf001}/debtor.parquet").count()
    assert seg.count() == debtors and seg.select("debtor_id").distinct().count() == debtors
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}
    path = str(tmp_path / "forecast")
    fc = models.instalment_default_forecast(spark, sf001, model_path=path)
    assert fc.where((F.col("probability_miss") < 0) | (F.col("probability_miss") > 1)).count() == 0
    assert json.loads(spark.read.text(path + "/metrics").first()[0])["held_out_auc"] >= 0.60


def test_person_names_one_row_per_person(spark, sf001):
    out = quality.person_name_clean(spark, sf001)
    people = spark.read.parquet(f"{sf001}/patient.parquet").count() + spark.read.parquet(f"{sf001}/doctor.parquet").count()
    assert out.count() == people
    assert out.where(F.col("full_name").contains("  ") | (F.col("full_name") != F.trim("full_name"))).count() == 0


def test_person_names_match_a_plain_python_normalisation(spark, sf001):
    import unicodedata

    def expected(*parts):
        text = " ".join(p for p in parts if p is not None)
        return " ".join(unicodedata.normalize("NFC", text).split()).upper()

    got = {(r["source"], r["person_id"]): r["full_name"] for r in quality.person_name_clean(spark, sf001).collect()}
    for source, id_col in (("patient", "patient_id"), ("doctor", "doctor_id")):
        for r in spark.read.parquet(f"{sf001}/{source}.parquet").collect():
            assert got[(source, r[id_col])] == expected(r["first_name"], r["surname1"], r["surname2"]), (source, r[id_col])


def test_payment_risk_is_repeatable(spark, sf0001, tmp_path):
    first = {r["voucher_id"]: r["risk"] for r in models.voucher_payment_risk(spark, sf0001, model_path=str(tmp_path / "a"), seed=3).collect()}
    again = {r["voucher_id"]: r["risk"] for r in models.voucher_payment_risk(spark, sf0001, model_path=str(tmp_path / "b"), seed=3).collect()}
    assert first and first == again
