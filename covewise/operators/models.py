"""Claim outcome model: predict a claim's status and score the open ones.

Features come from the claim (amounts, payout ratio, days in hospital, days
since cover start, claim and treatment type, diagnosis group) and its insured
object (insurance type). Decided claims train a multinomial logistic
regression (Spark MLlib); a deterministic fifth of them is held out to
measure accuracy; open (pending) claims are scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covewise.functions.labels import diagnosis_group

OPEN_STATUS = 0
CATEGORICAL = ["claim_type_s", "treatment_type_s", "diagnosis_group", "insurance_type_s"]
NUMERIC = ["log_claimed", "log_paid", "payout_ratio", "hospital_days_f", "days_from_start_f"]


def claim_features(stg_claims: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per claim with model features; ``objects`` has contract_object_id, insurance_type, start_date."""
    obj = objects.groupBy("contract_object_id").agg(
        F.min("insurance_type").alias("insurance_type"), F.min("start_date").alias("start_date"))
    j = stg_claims.join(obj, "contract_object_id", "left")
    c = F.col
    claimed = c("amount_claim").cast("double")
    paid = c("compensation_amount").cast("double")
    return j.select(
        "claim_id", c("status").alias("status"),
        F.log1p(F.greatest(F.coalesce(claimed, F.lit(0.0)), F.lit(0.0))).alias("log_claimed"),
        F.log1p(F.greatest(F.coalesce(paid, F.lit(0.0)), F.lit(0.0))).alias("log_paid"),
        F.coalesce(F.try_divide(paid, claimed), F.lit(0.0)).alias("payout_ratio"),
        F.coalesce(F.datediff("hospital_discharge_date", "hospitalized_date"), F.lit(0)).cast("double").alias("hospital_days_f"),
        F.coalesce(F.datediff(F.to_date("created_at"), F.to_date("start_date")), F.lit(0)).cast("double").alias("days_from_start_f"),
        F.coalesce(c("claim_type").cast("string"), F.lit("none")).alias("claim_type_s"),
        F.coalesce(c("treatment_type"), F.lit("none")).alias("treatment_type_s"),
        diagnosis_group(c("diagnostic")).alias("diagnosis_group"),
        F.coalesce(c("insurance_type"), F.lit("none")).alias("insurance_type_s"),
    )


def _role(claim_id, status):
    holdout = (F.abs(F.xxhash64(claim_id)) % 5) == 0
    return F.when(status == OPEN_STATUS, "open").when(holdout, "holdout").otherwise("train")


def pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=c + "_i", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[c + "_i" for c in CATEGORICAL], outputCols=[c + "_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    num = VectorAssembler(inputCols=NUMERIC, outputCol="num_raw")
    scale = StandardScaler(inputCol="num_raw", outputCol="num")
    feats = VectorAssembler(inputCols=["num"] + [c + "_v" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(labelCol="label", featuresCol="features", family="multinomial", maxIter=100, regParam=0.01)
    return Pipeline(stages=[*idx, ohe, num, scale, feats, lr])


def claim_outcome_model(features: DataFrame) -> DataFrame:
    """Train on decided claims, evaluate on the held-out fifth, score open claims.

    Returns every claim with its role (train, holdout or open), the predicted
    status and the model's confidence in it.
    """
    data = features.withColumn("role", _role(F.col("claim_id"), F.col("status"))).withColumn(
        "label", F.col("status").cast("double"))
    model = pipeline().fit(data.where(F.col("role") == "train"))
    scored = model.transform(data)
    return scored.select(
        "claim_id", "status", "role",
        F.col("prediction").cast("int").alias("predicted_status"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def holdout_accuracy(scored: DataFrame) -> float:
    row = scored.where(F.col("role") == "holdout").agg(
        F.avg((F.col("predicted_status") == F.col("status")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else float("nan")
