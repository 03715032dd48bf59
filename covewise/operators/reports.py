"""Business reports: loss ratio, sales channels, overlap of the two channels, buyers' portfolios.

Amounts are summed per object, contract or claim before anything is joined, so that
no amount counts twice and a busy product or sales company is no hot join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covewise.functions.keys import hash_key
from covewise.operators.dedup import BUSINESS_KEY, DEDUP_OBJECTS_SQL, winner_order
from covewise.operators.facts import FCT_CLAIMS_SQL, FCT_CONTRACTS_SQL
from covewise.operators.staging import STG_CLAIMS_SQL, STG_CONTRACTS_SQL, STG_OBJECTS_SQL


def _count(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)


def _amount(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast("decimal(30,2)").alias(name)


def _percent(part: Column, whole: Column, result: str) -> Column:
    """Share in per cent, rounded half up to 2 places; NULL if the whole is 0."""
    # 24 digits leave room for 14 decimal places of the quotient
    return F.round(F.try_divide(part.cast("decimal(24,2)"), whole.cast("decimal(24,2)")) * 100, 2).cast(result)


def product_loss_ratio(dedup: DataFrame, stg_claims: DataFrame) -> DataFrame:
    """Premium against claims paid per insurance type, provider and year of cover start.

    A claim counts once in every group that holds an object with its object id.
    """
    group = ["insurance_type", "company_provider_name", "start_year"]
    objects = dedup.withColumn("start_year", F.year("start_date")).groupBy(*group, "contract_object_id").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("fee_insurance").alias("premium"))
    claims = stg_claims.distinct().groupBy("contract_object_id").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("amount_claim").alias("claimed"), F.sum("compensation_amount").alias("paid"))
    totals = objects.join(claims, "contract_object_id", "left").groupBy(*group).agg(
        _count("objects"), _amount("premium"), _count("claims"), _amount("claimed"), _amount("paid"))
    return totals.withColumn("loss_ratio", _percent(F.col("paid"), F.col("premium"), "decimal(30,2)"))


def sales_channel_performance(dedup: DataFrame, stg_contracts: DataFrame) -> DataFrame:
    """Contracts, objects, premium and contract amounts per sales company, branch and start quarter.

    Objects without a contract header count in the group whose columns are all NULL.
    """
    group = ["company_sale_name", "branch_sale_name", "start_year", "start_quarter"]
    start = F.col("contract_start_date")
    headers = stg_contracts.withColumns({"start_year": F.year(start), "start_quarter": F.quarter(start)}).groupBy(*group, "contract_id").agg(
        F.count(F.lit(1)).alias("contracts"), *[F.sum(c).alias(c) for c in ("amount", "commission", "amount_pay")])
    objects = dedup.groupBy("contract_id").agg(F.count(F.lit(1)).alias("objects"), F.sum("fee_insurance").alias("premium"))
    return headers.join(objects, "contract_id", "full").groupBy(*group).agg(
        _count("contracts"), _count("objects"), _amount("premium"), _amount("amount"), _amount("commission"), _amount("amount_pay"))


def channel_overlap(stg_objects: DataFrame) -> DataFrame:
    """What becomes of the offline rows of each insurance type and provider in de-duplication.

    A row gives way to an online row with its business key, is kept, or repeats
    another offline row.
    """
    online = F.col("source_type") == "online"
    per_type = stg_objects.groupBy(*BUSINESS_KEY, "insurance_type").agg(
        F.count_if(online).alias("online"), F.count_if(~online).alias("offline_rows"), F.min(F.struct(*winner_order())).alias("first"))
    same_key = Window.partitionBy(*BUSINESS_KEY)  # one row per insurance type by now
    wins = F.max("online").over(same_key) > 0
    kept = F.when(~wins & F.col("first").eqNullSafe(F.min("first").over(same_key)), 1).otherwise(0)
    fates = per_type.select("insurance_type", "company_provider_name", "offline_rows", F.when(wins, F.col("offline_rows")).otherwise(0).alias("online_wins"),
                            kept.alias("kept")).where("offline_rows > 0")
    totals = fates.groupBy("insurance_type", "company_provider_name").agg(_count("offline_rows"), _count("online_wins"), _count("kept"))
    return totals.select(
        "insurance_type", "company_provider_name", "offline_rows", "online_wins", "kept",
        (F.col("offline_rows") - F.col("online_wins") - F.col("kept")).alias("repeated"),
        _percent(F.col("online_wins"), F.col("offline_rows"), "decimal(5,2)").alias("overlap_rate"))


def customer_portfolio(stg_contracts: DataFrame, contract_fact: DataFrame, claim_fact: DataFrame) -> DataFrame:
    """Contracts, insured objects, premium, claims and payouts of every named buyer."""
    buyers = stg_contracts.where(F.col("buyer_name").isNotNull()).groupBy(
        hash_key(F.col("buyer_name"), F.col("buyer_dob"), F.col("buyer_phone")).alias("customer_key")).agg(F.count(F.lit(1)).alias("contracts"))
    objects = contract_fact.groupBy("customer_key", "insurance_type").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("fee_insurance").alias("premium"), F.max("end_date_key").alias("last_end_date_key"),
    ).groupBy("customer_key").agg(
        _count("objects"), _amount("premium"), F.count("insurance_type").alias("lines"), F.max("last_end_date_key").alias("last_end_date_key"))
    claims = claim_fact.groupBy("customer_key", "claim_id").agg(F.max("compensation_amount").alias("paid")).groupBy("customer_key").agg(
        F.count("claim_id").alias("claims"), _amount("paid"))
    none = F.lit(0)
    return buyers.join(objects, "customer_key", "left").join(claims, "customer_key", "left").select(
        "customer_key", "contracts", F.coalesce("objects", none).alias("objects"), F.coalesce("premium", none.cast("decimal(30,2)")).alias("premium"),
        F.coalesce("lines", none).alias("lines"), "last_end_date_key", F.coalesce("claims", none).alias("claims"),
        F.coalesce("paid", none.cast("decimal(30,2)")).alias("paid"))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL.

PRODUCT_LOSS_RATIO_SQL = f"""
WITH d AS (SELECT *, CAST(year(start_date) AS INTEGER) AS start_year FROM ({DEDUP_OBJECTS_SQL})), c AS (SELECT DISTINCT * FROM ({STG_CLAIMS_SQL})),
o AS (SELECT insurance_type, company_provider_name, start_year, count(*) AS objects,
        CAST(coalesce(sum(fee_insurance), 0) AS DECIMAL(30,2)) AS premium FROM d GROUP BY ALL),
p AS (SELECT DISTINCT insurance_type, company_provider_name, start_year, contract_object_id FROM d),
l AS (SELECT p.insurance_type, p.company_provider_name, p.start_year, count(*) AS claims, sum(amount_claim) AS claimed, sum(compensation_amount) AS paid
      FROM p JOIN c ON p.contract_object_id = c.contract_object_id GROUP BY ALL)
SELECT o.*, coalesce(l.claims, 0) AS claims, CAST(coalesce(l.claimed, 0) AS DECIMAL(30,2)) AS claimed, CAST(coalesce(l.paid, 0) AS DECIMAL(30,2)) AS paid,
  CASE WHEN o.premium <> 0 THEN CAST(round(coalesce(l.paid, 0) * 100 / o.premium, 2) AS DECIMAL(30,2)) END AS loss_ratio
FROM o LEFT JOIN l ON o.insurance_type IS NOT DISTINCT FROM l.insurance_type AND o.start_year IS NOT DISTINCT FROM l.start_year
  AND o.company_provider_name IS NOT DISTINCT FROM l.company_provider_name
"""

SALES_CHANNEL_PERFORMANCE_SQL = f"""
WITH d AS ({DEDUP_OBJECTS_SQL}),
h AS (SELECT *, CAST(year(contract_start_date) AS INTEGER) AS start_year, CAST(quarter(contract_start_date) AS INTEGER) AS start_quarter
      FROM ({STG_CONTRACTS_SQL})),
p AS (SELECT DISTINCT company_sale_name, branch_sale_name, start_year, start_quarter, contract_id FROM h),
r AS (SELECT company_sale_name, branch_sale_name, start_year, start_quarter, 1 AS contracts, 0 AS objects, NULL AS fee, amount, commission, amount_pay FROM h
      UNION ALL
      SELECT p.company_sale_name, p.branch_sale_name, p.start_year, p.start_quarter, 0, 1, d.fee_insurance, NULL, NULL, NULL
      FROM d LEFT JOIN p ON d.contract_id = p.contract_id)
SELECT company_sale_name, branch_sale_name, start_year, start_quarter, sum(contracts) AS contracts, sum(objects) AS objects,
  CAST(coalesce(sum(fee), 0) AS DECIMAL(30,2)) AS premium, CAST(coalesce(sum(amount), 0) AS DECIMAL(30,2)) AS amount,
  CAST(coalesce(sum(commission), 0) AS DECIMAL(30,2)) AS commission, CAST(coalesce(sum(amount_pay), 0) AS DECIMAL(30,2)) AS amount_pay
FROM r GROUP BY ALL
"""

CHANNEL_OVERLAP_SQL = f"""
WITH s AS (
  SELECT *, max(CASE WHEN source_type = 'online' THEN 1 ELSE 0 END) OVER (PARTITION BY {", ".join(BUSINESS_KEY)}) AS online,
    row_number() OVER (PARTITION BY {", ".join(BUSINESS_KEY)}
      ORDER BY CASE WHEN source_type = 'online' THEN 0 ELSE 1 END, modified_at DESC NULLS FIRST, contract_object_id, insurance_type) AS place
  FROM ({STG_OBJECTS_SQL}))
SELECT insurance_type, company_provider_name, count(*) AS offline_rows, count(*) FILTER (online = 1) AS online_wins,
  count(*) FILTER (online = 0 AND place = 1) AS kept, count(*) FILTER (online = 0 AND place > 1) AS repeated,
  CAST(round(count(*) FILTER (online = 1) * 100.0 / count(*), 2) AS DECIMAL(5,2)) AS overlap_rate
FROM s WHERE source_type = 'offline' GROUP BY ALL
"""

CUSTOMER_PORTFOLIO_SQL = f"""
WITH f AS ({FCT_CONTRACTS_SQL}), c AS ({FCT_CLAIMS_SQL}),
b AS (SELECT md5(buyer_name || '||' || coalesce(CAST(buyer_dob AS VARCHAR), '') || '||' || coalesce(buyer_phone, '')) AS customer_key, count(*) AS contracts
      FROM ({STG_CONTRACTS_SQL}) WHERE buyer_name IS NOT NULL GROUP BY 1),
o AS (SELECT customer_key, count(*) AS objects, sum(fee_insurance) AS premium, count(DISTINCT insurance_type) AS lines,
        max(end_date_key) AS last_end_date_key FROM f GROUP BY 1),
l AS (SELECT customer_key, count(*) AS claims, sum(paid) AS paid
      FROM (SELECT customer_key, claim_id, max(compensation_amount) AS paid FROM c WHERE claim_id IS NOT NULL GROUP BY ALL) GROUP BY 1)
SELECT b.customer_key, contracts, coalesce(objects, 0) AS objects, CAST(coalesce(premium, 0) AS DECIMAL(30,2)) AS premium, coalesce(lines, 0) AS lines,
  last_end_date_key, coalesce(claims, 0) AS claims, CAST(coalesce(paid, 0) AS DECIMAL(30,2)) AS paid
FROM b LEFT JOIN o USING (customer_key) LEFT JOIN l USING (customer_key)
"""
