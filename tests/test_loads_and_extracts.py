"""The research extract, the demand forecast and the quarantine tables of the loads."""

import datetime as dt
import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from cuadra.functions.dates import day_first_date
from cuadra.operators.sinks import read_stored
from cuadra.plans import analytics, clinic, ingest
from tests.compare import assert_same_rows, sql_engine
from tests.conftest import data_root

SECRET = "made up for the test"


def test_research_extract_withholds_rare_groups_and_hides_ids(spark, sf001):
    got = clinic.voucher_research_extract(spark, sf001, SECRET).collect()
    rows = sql_engine(sf001).execute(
        """
        WITH v AS (SELECT DISTINCT ON (voucher_id) * FROM voucher ORDER BY voucher_id, recorded_at DESC),
        r AS (SELECT v.patient_id, year(p.birth_date) // 10 * 10 AS decade, c.parent_code AS system, d.unit_id, date_trunc('month', voucher_date)::date AS month, cost
              FROM v LEFT JOIN patient p USING (patient_id) LEFT JOIN doctor d USING (doctor_id)
              LEFT JOIN code_book c ON c.code_set = 'insurer' AND c.code_id = p.insurer_id WHERE v.patient_id IS NOT NULL),
        g AS (SELECT decade, system, unit_id FROM r GROUP BY ALL HAVING count(DISTINCT patient_id) >= 5)
        SELECT r.* FROM r JOIN g ON r.decade IS NOT DISTINCT FROM g.decade AND r.system IS NOT DISTINCT FROM g.system AND r.unit_id IS NOT DISTINCT FROM g.unit_id
        """
    ).fetchall()
    want = [(hmac.new(SECRET.encode(), str(r[0]).encode(), hashlib.sha256).hexdigest(), *r[1:]) for r in rows]
    assert got and len(got) < spark.read.parquet(f"{sf001}/voucher.parquet").select("voucher_id").distinct().count()
    assert_same_rows(got, want)


def test_research_extract_needs_a_secret(spark, sf001):
    with pytest.raises(ValueError):
        clinic.voucher_research_extract(spark, sf001, "")


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_last_year(spark, size):
    folder = os.path.join(data_root(), size)
    con = sql_engine(folder)
    monthly = """
        SELECT d.unit_id, month(voucher_date), count(*), coalesce(sum(cost), 0)
        FROM (SELECT DISTINCT ON (voucher_id) * FROM voucher WHERE recorded_at < '{before}' ORDER BY voucher_id, recorded_at DESC) v
        JOIN doctor d USING (doctor_id) WHERE year(voucher_date) = {year} AND d.unit_id IS NOT NULL GROUP BY ALL
    """
    truth = {r[:2]: r[2:] for r in con.execute(monthly.format(before="9999-01-01", year=2026)).fetchall()}
    last = {r[:2]: r[2:] for r in con.execute(monthly.format(before="2026-01-01", year=2025)).fetchall()}
    forecast = {(r["unit_id"], r["month"].month): (r["vouchers"], r["revenue"]) for r in analytics.unit_demand_forecast(spark, folder).collect()}
    assert len(forecast) == 12 * len({unit for unit, _ in forecast}) and min(min(v) for v in forecast.values()) >= 0
    for i in (0, 1):
        off = sum(abs(v[i] - truth.get(k, (0, 0))[i]) for k, v in forecast.items())
        naive = sum(abs(last.get(k, (0, 0))[i] - truth.get(k, (0, 0))[i]) for k in forecast)
        assert off <= 0.9 * naive, (off, naive)


def test_day_first_dates(spark):
    cases = {
        "5-3-2024": dt.date(2024, 3, 5), " 31-12-2025 ": dt.date(2025, 12, 31), "31-02-2025": None, "15-08-24": None,
        "2024-11-05": None, "": None, "1-1-0000": None, "1-1-12345": None, "1-1-2024\n": None, "1-1-0001": dt.date(1, 1, 1), None: None,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", day_first_date(F.col("t")).cast("string").alias("d")).collect()
    assert {r["t"]: r["d"] for r in rows} == {t: d and d.isoformat() for t, d in cases.items()}


@pytest.mark.parametrize(
    "load, table, keys",
    [
        (ingest.voucher_ingest, "voucher", ["voucher_id"]),
        (ingest.lease_ingest, "lease", ["lease_id", "property_id", "tenant_id", "start_date", "end_date"]),
        (ingest.card_txn_ingest, "card_txn", ["txn_id"]),
        (ingest.txn_instalment_ingest, "txn_instalment", ["txn_id", "instalment_no"]),
    ],
)
def test_clean_and_quarantined_rows_are_the_input(spark, sf001, scratch_dir, load, table, keys):
    clean = load(spark, sf001, f"{scratch_dir}/clean", f"{scratch_dir}/quarantine").select(*keys)
    rejected = read_stored(spark, f"{scratch_dir}/quarantine")
    assert rejected.where("reason is null").isEmpty() and not rejected.isEmpty()
    both = clean.unionByName(rejected.select(*keys))
    want = spark.read.parquet(f"{sf001}/{table}.parquet").select(*keys).distinct()
    assert both.exceptAll(want).isEmpty() and want.exceptAll(both).isEmpty()
