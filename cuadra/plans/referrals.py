"""How patients move on from one doctor to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.graph import walk_shares
from cuadra.operators.ordered import segmented_scan
from cuadra.plans.clinic import current_vouchers, visit_minute


def doctor_steps(visits: DataFrame) -> DataFrame:
    """``(previous_doctor_id, doctor_id, moves)``: how often a visit to one doctor came right after one to another or the same.

    The previous doctor is null for a patient's first visit. It comes from a running scan over all
    visits in order, so a patient of any number of visits spreads over tasks.
    """
    timed = visits.select("patient_id", "voucher_date", F.coalesce(visit_minute(F.col("visit_time")), F.lit(1440)).alias("minute"), "voucher_id", "doctor_id")
    placed = segmented_scan(timed, ["patient_id"], ["voucher_date", "minute", "voucher_id"], [("doctor_id", "last", "doctor")])
    return placed.groupBy(F.col("doctor_before").alias("previous_doctor_id"), "doctor_id").agg(F.count(F.lit(1)).alias("moves"))


def doctor_referral_rank(spark: SparkSession, folder: str, follow: float = 0.85) -> DataFrame:
    """Doctors by how much care converges on them, with the moves of patients to and from each.

    ``score`` is the doctor's share of the steps of an endless walk that follows the patients'
    moves with probability ``follow`` and else starts again at any doctor. The scores add up to 1.
    """
    steps = doctor_steps(current_vouchers(spark, folder).where("doctor_id is not null and patient_id is not null")).checkpoint()
    moves = steps.where("previous_doctor_id != doctor_id")
    scores = walk_shares(steps.select(F.col("doctor_id").alias("previous_doctor_id")).distinct(), moves, "previous_doctor_id", "doctor_id", "moves", follow)
    left = moves.groupBy(F.col("previous_doctor_id").alias("doctor_id")).agg(F.sum("moves").alias("moves_out"))
    came = moves.groupBy("doctor_id").agg(F.sum("moves").alias("moves_in"))
    return scores.withColumnRenamed("previous_doctor_id", "doctor_id").join(came, "doctor_id", "left").join(left, "doctor_id", "left").select(
        "doctor_id", F.coalesce("moves_in", F.lit(0)).alias("moves_in"), F.coalesce("moves_out", F.lit(0)).alias("moves_out"), "score"
    )
