"""Staging: landing tables cleaned into the warehouse's common shapes.

``stg_contracts`` and ``stg_claims`` clean one landing table each;
``stg_objects`` brings the eight kinds of insured object (seven online tables
and the offline table) into one 21-column shape tagged ``online``/``offline``.
All are narrow projections, so they fuse into the scan's code-generated stage
and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covewise.functions.text import clean_email, clean_name, localize_phone, repair_modified_at

OBJECT_COLUMNS = [
    "contract_object_id", "contract_id", "insurance_type", "source_type", "people_name",
    "people_dob", "people_gender", "people_phone", "people_email", "people_address",
    "people_relationship", "people_city_code", "program_id", "program_name", "major_name",
    "company_provider_name", "start_date", "end_date", "fee_insurance", "created_at", "modified_at",
]


def _c(name: str) -> Column:
    return F.col(name)


def stg_contracts(headers: DataFrame) -> DataFrame:
    """Contract header landing rows in staging shape (names, phones, e-mails cleaned)."""
    return headers.select(
        _c("contractId").alias("contract_id"),
        _c("contractIdDisplay").alias("contract_id_display"),
        clean_name(_c("name")).alias("buyer_name"),
        _c("dob").alias("buyer_dob"),
        _c("gender").alias("buyer_gender"),
        localize_phone(_c("phone")).alias("buyer_phone"),
        clean_email(_c("email")).alias("buyer_email"),
        _c("address").alias("buyer_address"),
        _c("contractType").alias("contract_type"),
        _c("customerType").alias("customer_type"),
        _c("companySaleName").alias("company_sale_name"),
        _c("branchSaleName").alias("branch_sale_name"),
        _c("contractStartDate").alias("contract_start_date"),
        _c("contractEndDate").alias("contract_end_date"),
        _c("contractObjectType").alias("contract_object_type"),
        _c("amount"),
        _c("commission"),
        _c("amountPay").alias("amount_pay"),
        _c("source"),
        _c("createdAt").alias("created_at"),
        repair_modified_at(_c("modifiedAt"), _c("createdAt")).alias("modified_at"),
    )


def stg_claims(claims: DataFrame) -> DataFrame:
    """Claim landing rows in staging shape; a missing note reads ``No note``."""
    return claims.select(
        _c("id").alias("claim_id"),
        _c("contractId").alias("contract_id"),
        _c("contractObjectId").alias("contract_object_id"),
        _c("amountClaim").alias("amount_claim"),
        _c("compensationAmount").alias("compensation_amount"),
        F.coalesce(_c("note"), F.lit("No note")).alias("note"),
        _c("claimType").alias("claim_type"),
        _c("hospitalizedDate").alias("hospitalized_date"),
        _c("hospitalDischargeDate").alias("hospital_discharge_date"),
        _c("placeOfTreatment").alias("place_of_treatment"),
        F.trim(_c("diagnostic")).alias("diagnostic"),
        clean_name(_c("name")).alias("claimant_name"),
        localize_phone(_c("phone")).alias("claimant_phone"),
        clean_email(_c("email")).alias("claimant_email"),
        _c("status"),
        _c("tpaId").alias("tpa_id"),
        _c("treatmentType").alias("treatment_type"),
        _c("createdAt").alias("created_at"),
        repair_modified_at(_c("modifiedAt"), _c("createdAt")).alias("modified_at"),
    )


def _people(name, dob, gender, phone, email, address, relationship, city) -> list[Column]:
    return [
        clean_name(name).alias("people_name"),
        dob.alias("people_dob"),
        gender.alias("people_gender"),
        localize_phone(phone).alias("people_phone"),
        clean_email(email).alias("people_email"),
        address.alias("people_address"),
        relationship.alias("people_relationship"),
        city.cast("string").alias("people_city_code"),
    ]


def _product(program_id: Column) -> list[Column]:
    return [
        program_id.alias("program_id"),
        _c("programName").alias("program_name"),
        _c("majorName").alias("major_name"),
        _c("companyProviderName").alias("company_provider_name"),
    ]


def _tail() -> list[Column]:
    return [
        _c("feeInsurance").alias("fee_insurance"),
        _c("createdAt").alias("created_at"),
        repair_modified_at(_c("modifiedAt"), _c("createdAt")).alias("modified_at"),
    ]


def stg_person_objects(person_objects: DataFrame) -> DataFrame:
    """HEALTH, VEHICLE, SOCIAL and MEDICAL objects (``people*`` columns)."""
    return person_objects.select(
        _c("contractObjectId").alias("contract_object_id"),
        _c("contractId").alias("contract_id"),
        _c("objectTable").alias("insurance_type"),
        F.lit("online").alias("source_type"),
        *_people(_c("peopleName"), _c("peopleDob"), _c("peopleGender"), _c("peoplePhone"),
                 _c("peopleEmail"), _c("peopleAddress"), _c("peopleRelationship"), _c("peopleCityCode")),
        *_product(_c("programId")),
        _c("contractObjectStartDate").alias("start_date"),
        _c("contractObjectEndDate").alias("end_date"),
        *_tail(),
    )


def stg_plain_objects(plain_objects: DataFrame) -> DataFrame:
    """TRAVEL, MOTO and HOUSE objects; HOUSE keeps its dates in ``contractObject*``."""
    house = _c("objectTable") == "HOUSE"
    return plain_objects.select(
        _c("id").alias("contract_object_id"),
        _c("contractId").alias("contract_id"),
        _c("objectTable").alias("insurance_type"),
        F.lit("online").alias("source_type"),
        *_people(_c("name"), _c("dob"), _c("gender"), _c("phone"), _c("email"), _c("address"),
                 F.lit(None).cast("int"), _c("cityCode")),
        *_product(_c("programId")),
        F.when(house, _c("contractObjectStartDate")).otherwise(_c("startDate")).alias("start_date"),
        F.when(house, _c("contractObjectEndDate")).otherwise(_c("endDate")).alias("end_date"),
        *_tail(),
    )


def stg_offline_objects(offline_objects: DataFrame) -> DataFrame:
    """Offline rows: object dates, else the contract dates at midnight."""
    return offline_objects.select(
        _c("offline_id").cast("string").alias("contract_object_id"),
        _c("contractId").alias("contract_id"),
        _c("insuranceType").alias("insurance_type"),
        F.lit("offline").alias("source_type"),
        *_people(_c("peopleName"), _c("peopleDob"), _c("peopleGender"), _c("peoplePhone"),
                 _c("peopleEmail"), _c("peopleAddress"), _c("peopleRelationship"),
                 F.lit(None).cast("string")),
        *_product(F.lit(None).cast("string")),
        F.coalesce(_c("contractObjectStartDate"), _c("contractStartDate").cast("timestamp_ntz")).alias("start_date"),
        F.coalesce(_c("contractObjectEndDate"), _c("contractEndDate").cast("timestamp_ntz")).alias("end_date"),
        *_tail(),
    )


def stg_objects(person_objects: DataFrame, plain_objects: DataFrame, offline_objects: DataFrame) -> DataFrame:
    """All insured objects of both channels in one shape (a plain UNION ALL)."""
    return (
        stg_person_objects(person_objects)
        .unionByName(stg_plain_objects(plain_objects))
        .unionByName(stg_offline_objects(offline_objects))
    )


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL, stating what each staging query returns; the tests
# compare the DataFrame results with these.

INITCAP_SQL = (
    "array_to_string(list_transform(regexp_extract_all({x}, '([\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+)', 1),"
    " lambda p: upper(p[1]) || lower(p[2:])), '')"
)


def _name_sql(x: str) -> str:
    return f"trim(CASE WHEN {x} IS NULL THEN NULL ELSE {INITCAP_SQL.format(x=x)} END)"


def _phone_sql(x: str) -> str:
    return (
        f"CASE WHEN starts_with({x}, '+84') THEN '0' || {x}[4:] "
        f"WHEN starts_with({x}, '84') THEN '0' || {x}[3:] ELSE trim({x}) END"
    )


def _modified_sql(m: str = '"modifiedAt"', c: str = '"createdAt"') -> str:
    return f"CASE WHEN {m} IS NULL OR {m} < {c} THEN {c} ELSE {m} END"


STG_CONTRACTS_SQL = f"""
SELECT "contractId" AS contract_id, "contractIdDisplay" AS contract_id_display,
  {_name_sql('name')} AS buyer_name, dob AS buyer_dob, gender AS buyer_gender,
  {_phone_sql('phone')} AS buyer_phone, trim(lower(email)) AS buyer_email, address AS buyer_address,
  "contractType" AS contract_type, "customerType" AS customer_type,
  "companySaleName" AS company_sale_name, "branchSaleName" AS branch_sale_name,
  "contractStartDate" AS contract_start_date, "contractEndDate" AS contract_end_date,
  "contractObjectType" AS contract_object_type, amount, commission, "amountPay" AS amount_pay,
  source, "createdAt" AS created_at, {_modified_sql()} AS modified_at
FROM contract_headers
"""

STG_CLAIMS_SQL = f"""
SELECT id AS claim_id, "contractId" AS contract_id, "contractObjectId" AS contract_object_id,
  "amountClaim" AS amount_claim, "compensationAmount" AS compensation_amount,
  coalesce(note, 'No note') AS note, "claimType" AS claim_type,
  "hospitalizedDate" AS hospitalized_date, "hospitalDischargeDate" AS hospital_discharge_date,
  "placeOfTreatment" AS place_of_treatment, trim(diagnostic) AS diagnostic,
  {_name_sql('name')} AS claimant_name, {_phone_sql('phone')} AS claimant_phone,
  trim(lower(email)) AS claimant_email, status, "tpaId" AS tpa_id, "treatmentType" AS treatment_type,
  "createdAt" AS created_at, {_modified_sql()} AS modified_at
FROM claims
"""

STG_OBJECTS_SQL = f"""
SELECT "contractObjectId" AS contract_object_id, "contractId" AS contract_id,
  "objectTable" AS insurance_type, 'online' AS source_type,
  {_name_sql('"peopleName"')} AS people_name, "peopleDob" AS people_dob, "peopleGender" AS people_gender,
  {_phone_sql('"peoplePhone"')} AS people_phone, trim(lower("peopleEmail")) AS people_email,
  "peopleAddress" AS people_address, "peopleRelationship" AS people_relationship,
  CAST("peopleCityCode" AS VARCHAR) AS people_city_code, "programId" AS program_id,
  "programName" AS program_name, "majorName" AS major_name,
  "companyProviderName" AS company_provider_name,
  "contractObjectStartDate" AS start_date, "contractObjectEndDate" AS end_date,
  "feeInsurance" AS fee_insurance, "createdAt" AS created_at, {_modified_sql()} AS modified_at
FROM person_objects
UNION ALL
SELECT id, "contractId", "objectTable", 'online',
  {_name_sql('name')}, dob, gender, {_phone_sql('phone')}, trim(lower(email)), address,
  CAST(NULL AS INTEGER), CAST("cityCode" AS VARCHAR), "programId", "programName", "majorName",
  "companyProviderName",
  CASE WHEN "objectTable" = 'HOUSE' THEN "contractObjectStartDate" ELSE "startDate" END,
  CASE WHEN "objectTable" = 'HOUSE' THEN "contractObjectEndDate" ELSE "endDate" END,
  "feeInsurance", "createdAt", {_modified_sql()}
FROM plain_objects
UNION ALL
SELECT CAST(offline_id AS VARCHAR), "contractId", "insuranceType", 'offline',
  {_name_sql('"peopleName"')}, "peopleDob", "peopleGender", {_phone_sql('"peoplePhone"')},
  trim(lower("peopleEmail")), "peopleAddress", "peopleRelationship", CAST(NULL AS VARCHAR),
  CAST(NULL AS VARCHAR), "programName", "majorName", "companyProviderName",
  coalesce("contractObjectStartDate", CAST("contractStartDate" AS TIMESTAMP)),
  coalesce("contractObjectEndDate", CAST("contractEndDate" AS TIMESTAMP)),
  "feeInsurance", "createdAt", {_modified_sql()}
FROM offline_objects
"""
