"""Facts: the contract fact (one row per de-duplicated object) and the claim fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covewise.functions.keys import date_from_key, date_key, hash_key
from covewise.functions.labels import DIAGNOSIS_GROUPS, DIAGNOSIS_OTHER, diagnosis_group
from covewise.operators.dedup import DEDUP_OBJECTS_SQL
from covewise.operators.staging import STG_CLAIMS_SQL, STG_CONTRACTS_SQL

FCT_CONTRACTS_COLUMNS = [
    "contract_object_id", "contract_id", "customer_key", "insured_person_key", "product_key",
    "channel_key", "start_date_key", "end_date_key", "created_date_key", "fee_insurance",
    "contract_amount", "contract_commission", "contract_amount_pay", "source_type",
    "insurance_type", "contract_id_display", "created_at", "modified_at",
]
FCT_CLAIMS_COLUMNS = [
    "claim_id", "contract_object_id", "contract_id", "customer_key", "insured_person_key",
    "product_key", "amount_claim", "compensation_amount", "payout_rate", "hospital_days",
    "days_from_start", "claim_month", "claim_year", "claim_date_key", "claim_status",
    "diagnosis_group",
]


def payout_rate(claimed: Column, paid: Column) -> Column:
    """Paid ÷ claimed × 100, half-up to 2 places; 0 when nothing was claimed."""
    rate = F.round(F.try_divide(paid, claimed) * 100, 2)
    return (
        F.when(claimed.isNull() | paid.isNull(), None)
        .when(claimed > 0, rate.try_cast("decimal(10,2)"))
        .otherwise(F.lit(0).cast("decimal(10,2)"))
    )


def fct_contracts(dedup: DataFrame, stg_contracts: DataFrame) -> DataFrame:
    """De-duplicated objects joined to their header; keys are hashed, not looked up.

    Hashing the dimension keys here lets facts and dimensions build
    independently. Header amounts repeat on every object of the contract.
    """
    headers = stg_contracts.select(
        F.col("contract_id").alias("_hid"), "buyer_name", "buyer_dob", "buyer_phone",
        "company_sale_name", "branch_sale_name", "amount", "commission", "amount_pay",
        "contract_id_display",
    )
    joined = dedup.join(headers, dedup["contract_id"] == headers["_hid"], "left")
    c = F.col
    return joined.select(
        "contract_object_id", "contract_id",
        hash_key(c("buyer_name"), c("buyer_dob"), c("buyer_phone")).alias("customer_key"),
        hash_key(c("people_name"), c("people_dob"), c("people_phone")).alias("insured_person_key"),
        hash_key(c("insurance_type"), c("major_name"), c("program_name"), c("company_provider_name")).alias("product_key"),
        hash_key(c("company_sale_name"), c("branch_sale_name")).alias("channel_key"),
        date_key(c("start_date")).alias("start_date_key"),
        date_key(c("end_date")).alias("end_date_key"),
        date_key(c("created_at")).alias("created_date_key"),
        "fee_insurance",
        c("amount").alias("contract_amount"),
        c("commission").alias("contract_commission"),
        c("amount_pay").alias("contract_amount_pay"),
        "source_type", "insurance_type", "contract_id_display", "created_at", "modified_at",
    )


def claim_measures(claims: DataFrame) -> DataFrame:
    """Per landing claim: payout rate, days in hospital, claim month and year."""
    c = F.col
    return claims.select(
        "id",
        payout_rate(c("amountClaim"), c("compensationAmount")).alias("payout_rate"),
        F.datediff(c("hospitalDischargeDate"), c("hospitalizedDate")).alias("hospital_days"),
        F.month("createdAt").alias("claim_month"),
        F.year("createdAt").alias("claim_year"),
    )


def classify_diagnosis(stg_claims: DataFrame) -> DataFrame:
    """Diagnosis text to one of fifteen groups (first keyword group that matches)."""
    return stg_claims.select(
        "claim_id", "diagnostic", diagnosis_group(F.col("diagnostic")).alias("diagnosis_group")
    )


def fct_claims(stg_claims: DataFrame, fct: DataFrame) -> DataFrame:
    """Claims joined (inner) to the contract fact on the object id.

    An object id present on several fact rows (one per channel) gives one claim
    row per match; claims whose object is unknown drop out.
    """
    facts = fct.select(
        F.col("contract_object_id").alias("_oid"), "contract_id", "customer_key",
        "insured_person_key", "product_key", "start_date_key",
    )
    cl = stg_claims.drop("contract_id")
    joined = cl.join(facts, cl["contract_object_id"] == facts["_oid"], "inner")
    c = F.col
    return joined.select(
        "claim_id", "contract_object_id", "contract_id", "customer_key", "insured_person_key",
        "product_key", "amount_claim", "compensation_amount",
        payout_rate(c("amount_claim"), c("compensation_amount")).alias("payout_rate"),
        F.datediff(c("hospital_discharge_date"), c("hospitalized_date")).alias("hospital_days"),
        F.datediff(F.to_date(c("created_at")), date_from_key(c("start_date_key"))).alias("days_from_start"),
        F.month("created_at").alias("claim_month"),
        F.year("created_at").alias("claim_year"),
        date_key(c("created_at")).alias("claim_date_key"),
        c("status").alias("claim_status"),
        diagnosis_group(c("diagnostic")).alias("diagnosis_group"),
        # carried for the claim mart
        "treatment_type", "diagnostic", "hospitalized_date", "hospital_discharge_date",
        "place_of_treatment", "tpa_id", "created_at", "modified_at",
    )


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL.


def _k(*cols: str) -> str:
    return "md5(" + " || '||' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols) + ")"


def _dk(x: str) -> str:
    return f"CAST(strftime({x}, '%Y%m%d') AS INTEGER)"


def _rate_sql(claimed: str, paid: str) -> str:
    # integer cents keep the division exact before rounding half up
    return (
        f"CASE WHEN {claimed} IS NULL OR {paid} IS NULL THEN NULL "
        f"WHEN {claimed} > 0 THEN CAST(round(CAST({paid} AS DECIMAL(38,10)) * 100 / {claimed}, 2) AS DECIMAL(10,2)) "
        f"ELSE CAST(0 AS DECIMAL(10,2)) END"
    )


FCT_CONTRACTS_SQL = f"""
WITH d AS ({DEDUP_OBJECTS_SQL}), h AS ({STG_CONTRACTS_SQL})
SELECT d.contract_object_id, d.contract_id,
  {_k('h.buyer_name', 'h.buyer_dob', 'h.buyer_phone')} AS customer_key,
  {_k('d.people_name', 'd.people_dob', 'd.people_phone')} AS insured_person_key,
  {_k('d.insurance_type', 'd.major_name', 'd.program_name', 'd.company_provider_name')} AS product_key,
  {_k('h.company_sale_name', 'h.branch_sale_name')} AS channel_key,
  {_dk('d.start_date')} AS start_date_key, {_dk('d.end_date')} AS end_date_key,
  {_dk('d.created_at')} AS created_date_key, d.fee_insurance,
  h.amount AS contract_amount, h.commission AS contract_commission, h.amount_pay AS contract_amount_pay,
  d.source_type, d.insurance_type, h.contract_id_display, d.created_at, d.modified_at
FROM d LEFT JOIN h ON d.contract_id = h.contract_id
"""

CLAIM_MEASURES_SQL = f"""
SELECT id, {_rate_sql('"amountClaim"', '"compensationAmount"')} AS payout_rate,
  CAST("hospitalDischargeDate" - "hospitalizedDate" AS INTEGER) AS hospital_days,
  CAST(month("createdAt") AS INTEGER) AS claim_month, CAST(year("createdAt") AS INTEGER) AS claim_year
FROM claims
"""


def _diagnosis_sql(x: str) -> str:
    whens = []
    for label, words in DIAGNOSIS_GROUPS:
        cond = " OR ".join(f"contains(lower({x}), '{w}')" for w in words)
        whens.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(whens) + f" ELSE '{DIAGNOSIS_OTHER}' END"


FCT_CLAIMS_SQL = f"""
WITH f AS ({FCT_CONTRACTS_SQL}), c AS ({STG_CLAIMS_SQL})
SELECT c.claim_id, c.contract_object_id, f.contract_id, f.customer_key, f.insured_person_key,
  f.product_key, c.amount_claim, c.compensation_amount,
  {_rate_sql('c.amount_claim', 'c.compensation_amount')} AS payout_rate,
  CAST(c.hospital_discharge_date - c.hospitalized_date AS INTEGER) AS hospital_days,
  CAST(CAST(c.created_at AS DATE) - strptime(CAST(f.start_date_key AS VARCHAR), '%Y%m%d')::DATE AS INTEGER) AS days_from_start,
  CAST(month(c.created_at) AS INTEGER) AS claim_month, CAST(year(c.created_at) AS INTEGER) AS claim_year,
  {_dk('c.created_at')} AS claim_date_key, c.status AS claim_status,
  {_diagnosis_sql('c.diagnostic')} AS diagnosis_group
FROM c JOIN f ON c.contract_object_id = f.contract_object_id
"""
