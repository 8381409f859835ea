"""Learned reports: voucher non-payment risk, debtor segments and instalment defaults.

Features are built with DataFrame aggregations and the models are Spark MLlib pipelines,
so training and scoring run distributed. Fitted models and their held-out metrics are
stored under the shared folder (or a given path).
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.dates import completed_years, date_literal
from cuadra.plans.clinic import current_vouchers, insurers_with_system, visit_hour
from cuadra.session import ensure_checkpoint_dir, work_path
from cuadra.sources import codes, read_table


def _save_metrics(spark: SparkSession, path: str, metrics: dict) -> None:
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").coalesce(1).write.mode("overwrite").text(path)


def voucher_features(spark: SparkSession, folder: str) -> DataFrame:
    """Current vouchers with what is known at visit time (voucher, patient, insurer) and
    the label: 1 when no payment names the voucher."""
    cur = current_vouchers(spark, folder)
    paid = read_table(spark, folder, "payment").where(F.col("voucher_id").isNotNull()).select("voucher_id").distinct().withColumn("_paid", F.lit(1))
    p = read_table(spark, folder, "patient").select("patient_id", "birth_date", "insurer_id")
    ins = insurers_with_system(spark, folder, "left").select("insurer_id", "system_code")
    v = cur.join(paid, "voucher_id", "left").join(p, "patient_id", "left").join(F.broadcast(ins), "insurer_id", "left")
    return v.select(
        "voucher_id",
        "voucher_date",
        F.when(F.col("_paid").isNull(), 1.0).otherwise(0.0).alias("label"),
        F.coalesce(F.col("cost"), F.lit(0)).cast("double").alias("cost"),
        F.col("cost").isNull().cast("double").alias("cost_missing"),
        F.coalesce(visit_hour(F.col("visit_time")), F.lit(-1)).cast("double").alias("hour"),
        F.dayofweek("voucher_date").cast("double").alias("weekday"),
        F.month("voucher_date").cast("double").alias("month"),
        F.coalesce(completed_years(F.col("birth_date"), F.col("voucher_date")), F.lit(-1)).cast("double").alias("age"),
        F.col("birth_date").isNull().cast("double").alias("patient_unknown"),
        F.when(F.col("system_code").isNotNull(), F.col("insurer_id").cast("string")).otherwise("none").alias("insurer"),
        F.coalesce(F.col("system_code"), F.lit("none")).alias("system"),
    )


def _fixed_order(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` stored in partitions and an order that depend on ``key`` alone, so that a model fitted to them comes out the same again."""
    ensure_checkpoint_dir(rows.sparkSession)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, key).sortWithinPartitions(key).checkpoint()


def voucher_payment_risk(
    spark: SparkSession, folder: str, train_before: str = "2025-07-01", score_from: str = "2025-07-01", score_to: str = "2026-06-30",
    model_path: str | None = None, seed: int = 42,
) -> DataFrame:
    """Probability that a voucher stays unpaid, for the vouchers dated in the scoring
    window, learned from the vouchers before ``train_before``.

    Gradient-boosted trees over visit-time attributes only (never payment data). Categories
    come from the code book, so their number doesn't grow with the clinic. The
    fitted pipeline and the area under the ROC curve on the scored rows are stored under
    ``model_path``.
    """
    feats = _fixed_order(voucher_features(spark, folder).where(F.col("voucher_date") <= date_literal(max(train_before, score_to))), "voucher_id")
    train = feats.where(F.col("voucher_date") < date_literal(train_before))
    score = feats.where((F.col("voucher_date") >= date_literal(score_from)) & (F.col("voucher_date") <= date_literal(score_to)))
    cats = ["insurer", "system"]
    stages = [StringIndexer(inputCol=c, outputCol=c + "_ix", handleInvalid="keep", stringOrderType="alphabetAsc") for c in cats]
    stages.append(OneHotEncoder(inputCols=[c + "_ix" for c in cats], outputCols=[c + "_oh" for c in cats], handleInvalid="keep"))
    numeric = ["cost", "cost_missing", "hour", "weekday", "month", "age", "patient_unknown"]
    stages.append(VectorAssembler(inputCols=numeric + [c + "_oh" for c in cats], outputCol="features"))
    encoder = Pipeline(stages=stages).fit(train)
    # the trees read their input several times, so it is encoded once
    encoded = encoder.transform(train).select("label", "features").checkpoint()
    trees = GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4, seed=seed).fit(encoded)
    model = PipelineModel(stages=[*encoder.stages, trees])
    scored = model.transform(score).select("voucher_id", "label", "rawPrediction", vector_to_array("probability")[1].alias("risk")).checkpoint()
    path = model_path or work_path(spark, "models", "voucher_payment_risk")
    model.write().overwrite().save(path + "/model")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC").evaluate(scored)
    _save_metrics(spark, path + "/metrics", {"held_out_auc": auc, "train_before": train_before, "score_from": score_from, "score_to": score_to})
    return scored.select("voucher_id", F.col("risk").cast("double"))


def debtor_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Per debtor: cards, limits, spend and instalment payment habits."""
    card = read_table(spark, folder, "card").select("card_no", "debtor_id", "credit_limit")
    txn = read_table(spark, folder, "card_txn").distinct().groupBy("card_no").agg(F.count(F.lit(1)).alias("_txns"), F.sum("amount").alias("_spend"))
    inst = read_table(spark, folder, "instalment").distinct().groupBy("card_no").agg(
        F.count(F.lit(1)).alias("_inst"),
        F.count_if(F.col("paid_on") > F.col("due_date")).alias("_late"),
        F.count_if(F.col("paid_on").isNull()).alias("_open"),
    )
    per_card = card.join(txn, "card_no", "left").join(inst, "card_no", "left")
    g = per_card.groupBy("debtor_id").agg(
        F.count(F.lit(1)).alias("cards"),
        F.coalesce(F.sum("credit_limit"), F.lit(0)).alias("total_limit"),
        F.coalesce(F.sum("_txns"), F.lit(0)).alias("txns"),
        F.coalesce(F.sum("_spend"), F.lit(0)).alias("spend"),
        F.coalesce(F.sum("_inst"), F.lit(0)).alias("instalments"),
        F.coalesce(F.sum("_late"), F.lit(0)).alias("late"),
        F.coalesce(F.sum("_open"), F.lit(0)).alias("open"),
    )
    debtors = read_table(spark, folder, "debtor").select("debtor_id")
    g = debtors.join(g, "debtor_id", "left").fillna(0)
    share = lambda a: F.when(F.col("instalments") > 0, F.col(a) / F.col("instalments")).otherwise(F.lit(0.0))
    return g.select(
        "debtor_id",
        F.col("cards").cast("double"),
        F.log1p(F.col("total_limit").cast("double")).alias("log_limit"),
        F.log1p(F.col("spend").cast("double")).alias("log_spend"),
        F.col("txns").cast("double"),
        share("late").alias("late_share"),
        share("open").alias("open_share"),
    )


def debtor_segments(spark: SparkSession, folder: str, k: int = 4, seed: int = 7, model_path: str | None = None) -> DataFrame:
    """Debtors clustered into ``k`` behaviour segments (k-means on standardised features)."""
    feats = debtor_behaviour(spark, folder)
    cols = ["cards", "log_limit", "log_spend", "txns", "late_share", "open_share"]
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipe.fit(feats)
    model.write().overwrite().save((model_path or work_path(spark, "models", "debtor_segments")) + "/model")
    return model.transform(feats).select("debtor_id", F.col("segment").cast("int"), *cols)


def _default_features(spark: SparkSession, folder: str, cutoff: dt.date, horizon_days: int) -> DataFrame:
    """Debtor features from history before ``cutoff`` and the label: an instalment due in
    [cutoff, cutoff + horizon) that was not paid by its due date."""
    day = date_literal(cutoff)
    end = F.date_add(day, horizon_days)
    inst = read_table(spark, folder, "instalment").distinct()
    card = read_table(spark, folder, "card").select("card_no", "debtor_id", "credit_limit")
    past = inst.where(F.col("due_date") < day)
    hist = past.groupBy("card_no").agg(
        F.count(F.lit(1)).alias("_due"),
        F.count_if(F.col("paid_on").isNull() | (F.col("paid_on") > F.col("due_date"))).alias("_missed"),
        F.count_if(F.col("paid_on").isNull() | (F.col("paid_on") >= day)).alias("_open"),
        F.sum(F.when(F.col("paid_on").isNull() | (F.col("paid_on") >= day), F.col("amount"))).alias("_owed"),
    )
    upcoming = inst.where((F.col("due_date") >= day) & (F.col("due_date") < end)).groupBy("card_no").agg(
        F.count(F.lit(1)).alias("_upcoming"),
        F.count_if(F.col("paid_on").isNull() | (F.col("paid_on") > F.col("due_date"))).alias("_will_miss"),
    )
    txn = read_table(spark, folder, "card_txn").distinct().where((F.col("txn_date") < day) & (F.col("txn_date") >= F.date_sub(day, 365)))
    spend = txn.groupBy("card_no").agg(F.count(F.lit(1)).alias("_txns"), F.sum("amount").alias("_spend"))
    per_card = card.join(hist, "card_no", "left").join(upcoming, "card_no", "left").join(spend, "card_no", "left").fillna(0)
    g = per_card.groupBy("debtor_id").agg(
        F.count(F.lit(1)).alias("cards"), F.sum("credit_limit").alias("limit"), F.sum("_due").alias("due"), F.sum("_missed").alias("missed"),
        F.sum("_open").alias("open"), F.sum("_owed").alias("owed"), F.sum("_upcoming").alias("upcoming"), F.sum("_will_miss").alias("will_miss"),
        F.sum("_txns").alias("txns"), F.sum("_spend").alias("spend"),
    )
    work = codes(spark, folder, "occupation", ("code_id", "code"))
    debtors = read_table(spark, folder, "debtor").join(F.broadcast(work), F.col("occupation_id") == F.col("code_id"), "left")
    g = g.where(F.col("upcoming") > 0).join(debtors.select("debtor_id", F.coalesce("code", F.lit("none")).alias("occupation")), "debtor_id")
    return g.select(
        "debtor_id",
        "occupation",
        (F.col("will_miss") > 0).cast("double").alias("label"),
        F.col("cards").cast("double"),
        F.log1p(F.col("limit").cast("double")).alias("log_limit"),
        F.when(F.col("due") > 0, F.col("missed") / F.col("due")).otherwise(F.lit(0.0)).alias("missed_share"),
        F.col("open").cast("double"),
        F.log1p(F.greatest(F.col("owed"), F.lit(0)).cast("double")).alias("log_owed"),
        F.when(F.col("limit") > 0, F.col("owed") / F.col("limit")).otherwise(F.lit(0.0)).alias("utilization"),
        F.col("txns").cast("double"),
        F.log1p(F.greatest(F.col("spend"), F.lit(0)).cast("double")).alias("log_spend"),
        F.col("upcoming").cast("double"),
    )


def instalment_default_forecast(
    spark: SparkSession, folder: str, as_of: str = "2026-01-01", horizon_days: int = 90, model_path: str | None = None, seed: int = 11
) -> DataFrame:
    """Probability that a debtor misses an instalment due in the ``horizon_days`` after
    ``as_of``. The model learns from the same features one year earlier, whose outcomes are
    known; the held-out AUC at ``as_of`` is stored with the model."""
    cutoff = dt.date.fromisoformat(as_of)
    train = _fixed_order(_default_features(spark, folder, cutoff - dt.timedelta(days=365), horizon_days), "debtor_id")
    test = _fixed_order(_default_features(spark, folder, cutoff, horizon_days), "debtor_id")
    cols = ["cards", "log_limit", "missed_share", "open", "log_owed", "utilization", "txns", "log_spend", "upcoming"]
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCol="occupation", outputCol="occupation_ix", handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCol="occupation_ix", outputCol="occupation_oh"),
            VectorAssembler(inputCols=[*cols, "occupation_oh"], outputCol="features"),
            GBTClassifier(labelCol="label", maxIter=30, maxDepth=3, seed=seed),
        ]
    )
    model = pipe.fit(train)
    scored = model.transform(test).withColumn("probability_miss", vector_to_array("probability")[1])
    path = model_path or work_path(spark, "models", "instalment_default_forecast")
    model.write().overwrite().save(path + "/model")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    _save_metrics(spark, path + "/metrics", {"held_out_auc": auc, "as_of": as_of, "horizon_days": horizon_days})
    return scored.select("debtor_id", F.col("probability_miss").cast("double"), F.col("prediction").cast("int").alias("predicted_miss"))
