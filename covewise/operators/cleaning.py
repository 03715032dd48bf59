"""Per-layout repairs of uploaded sheet rows into typed offline records.

Input is the wide raw record of :func:`covewise.operators.sheets.map_headers`
after :func:`~covewise.operators.sheets.fill_merged_cells`. Each field is a
``struct(kind, text, header)``; the output keeps the raw texts (``raw_*``)
next to the typed values, because validation tests the raw cell while storage
takes the typed value.

Layout rules (who copies from whom, which e-mails are lower-cased, which
dates are the cover dates) are expressed as ``when(layout == ...)`` columns,
so every layout is cleaned by the same few projections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covewise.functions import codes
from covewise.functions.text import clean_email, collapse_spaces, initcap_words, strip_all
from covewise.functions.literals import literal_map
from covewise.operators import sheets as sh
from covewise.operators.layouts import DEFAULT_MAJOR_NAME
from covewise.operators.vocabulary import Vocabulary

H, T, M, V, MS = "HEALTH", "TRAVEL", "MOTO", "VEHICLE", "MEDICAL_SOCIAL"

TEXT_FIELDS = ["contractId", "saleId", "peopleAddress", "payerAddress", "packageName", "maker", "destination_text",
               "domesticOrInternational_text", "vehicleType", "brand", "usagePurpose", "note", "invoiceInfo",
               "certificateNumberProvider", "contactName", "passport"]
DATE_FIELDS = ["peopleDob", "payerDob", "payment_date", "contractStartDate", "contractEndDate",
               "startDateJourney", "endDateJourney", "issue_date", "upload_date"]


def _text(f: str) -> Column:
    return F.col(f)["text"]


def _blank_null(c: Column) -> Column:
    s = strip_all(c)
    return F.when(s == "", None).otherwise(s)


def _name(f: str) -> Column:
    collapsed = collapse_spaces(_text(f))
    titled = initcap_words(collapsed)
    out = F.when(F.col("layout").isin(H, T), titled).when(F.col("layout").isin(M, V), collapsed).otherwise(strip_all(_text(f)))
    return F.when(out == "", None).otherwise(out)


def _at_time(date_field: str, time_field: str) -> Column:
    """The cover date as a timestamp; VEHICLE adds its separate time cell (midnight if none)."""
    d = F.col(date_field)["d"]
    secs = F.coalesce(F.col(time_field)["i"], F.lit(0))
    at = F.timestamp_seconds(F.unix_date(d).cast("long") * 86400 + F.when(F.col("layout") == V, secs).otherwise(0))
    return F.when(d.isNotNull(), at.cast("timestamp_ntz"))


def _email(f: str, lower_in: list[str]) -> Column:
    t = F.col(f)["t"]
    return F.when(F.col("layout").isin(*lower_in), clean_email(t)).otherwise(t) if lower_in else t


# Keywords that resolve a MEDICAL_SOCIAL row to its sub-type, tried in this order
# on the lower-cased line and program.
SUBTYPE_KEYWORDS = [
    ("SOCIAL", ["bhxh", "bảo hiểm xã hội", "xã hội"]),
    ("MEDICAL", ["bhyt", "bảo hiểm y tế", "y tế"]),
]


def _resolve_subtype(major: Column, program: Column) -> Column:
    """MEDICAL_SOCIAL rows become SOCIAL or MEDICAL by keywords in line and program."""
    text = F.lower(F.concat_ws(" ", F.coalesce(strip_all(major), F.lit("")), F.coalesce(strip_all(program), F.lit(""))))
    expr = None
    for subtype, words in SUBTYPE_KEYWORDS:
        cond = None
        for w in words:
            cond = text.contains(w) if cond is None else cond | text.contains(w)
        expr = F.when(cond, subtype) if expr is None else expr.when(cond, subtype)
    return expr.otherwise("MEDICAL_SOCIAL")


def clean_sheet(filled: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Typed offline records for every sheet row of a known layout."""
    raw_cols = [F.col(c) for c in ("upload_id", "file_name", "sheet_row", "layout", "layout_error",
                                    "uploaded_by", "uploaded_at", "n_cells")]
    # stage 1: texts, numbers, dates, codes
    s1 = [
        *raw_cols,
        *[F.col(f).alias(f"raw_{f}") for f in filled.columns if f not in
          ("upload_id", "file_name", "sheet_row", "layout", "layout_error", "uploaded_by", "uploaded_at", "n_cells",
           "major_name", "provider", "payment", "channel")],
        F.col("major_name").alias("fill_major_name"), F.col("provider").alias("fill_provider"),
        F.col("payment").alias("fill_payment"), F.col("channel").alias("fill_channel"),
        *[F.col(f)["t"].alias(f) for f in TEXT_FIELDS],
        _name("peopleName").alias("peopleName"), _name("payerName").alias("payerName"),
        *[F.col(f)["n"].alias(f) for f in sh.MONEY_FIELDS],
        *[F.col(f)["s"].alias(f) for f in sh.PHONE_FIELDS],
        *[F.col(f)["s"].alias(f) for f in sh.ID_KINDS],
        *[F.col(f)["d"].alias(f) for f in DATE_FIELDS],
        _email("peopleEmail", [V, MS]).alias("peopleEmail"),
        _email("payerEmail", [M, V, MS]).alias("payerEmail"),
        codes.gender_code(_text("peopleGender"), F.col("layout")).alias("peopleGender"),
        codes.relationship_code(_text("peopleRelationship"), F.col("layout")).alias("peopleRelationship"),
        codes.renewal_code(_text("renewal")).alias("renewal"),
        codes.status_code(_text("contractStatus")).alias("contractStatus"),
        *[F.col(f)["i"].alias(f) for f in ["contractPeriodValue", "seatNumber", "journey_days", "insurance_days",
                                           "manufactureYear"]],
        _at_time("contractObjectStartDate", "start_time").alias("objStart"),
        _at_time("contractObjectEndDate", "end_time").alias("objEnd"),
        F.col("modifiedAt")["d"].cast("timestamp_ntz").alias("modifiedAt"),
    ]
    a = filled.select(*s1)

    # stage 2: party copy, defaults, vocabularies, date swap
    c = F.col
    both_ways = F.col("layout") == T
    people_name = F.when(F.col("layout").isin(H, T, M, V, MS), F.coalesce(c("peopleName"), c("payerName")))
    payer_name = F.when(both_ways, F.coalesce(c("payerName"), c("peopleName"))).otherwise(c("payerName"))
    name_copied = c("peopleName").isNull() & c("payerName").isNotNull()
    self_rel = (
        F.when(F.col("layout").isin(M, V), F.lit(True))
        .when(F.col("layout") == H, name_copied | (c("peopleName") == c("payerName")))
        .when(F.col("layout") == MS, name_copied)
        .otherwise(F.lit(False))
    )
    relationship = F.when(c("peopleRelationship").isNull() & c("raw_peopleRelationship").isNull() & self_rel, F.lit(0)) \
        .otherwise(c("peopleRelationship"))
    payer_phone = F.when(F.col("layout") == H, F.coalesce(c("payerPhone"), c("customerPhone"), c("leadPhone"))).otherwise(c("payerPhone"))
    copy_phone = F.col("layout").isin(H, T, M, V, MS)
    people_phone = F.when(copy_phone, F.coalesce(c("peoplePhone"), payer_phone))
    people_email = F.when(F.col("layout").isin(H, M, V, MS), F.coalesce(c("peopleEmail"), c("payerEmail"))).otherwise(c("peopleEmail"))
    people_dob = F.when(F.col("layout").isin(H, T, MS), F.coalesce(c("peopleDob"), c("payerDob"))).otherwise(c("peopleDob"))
    payer_dob = F.when(both_ways, F.coalesce(c("payerDob"), c("peopleDob"))).otherwise(c("payerDob"))
    people_lic = F.when(F.col("layout").isin(H, T, MS), F.coalesce(c("peopleLicense"), c("payerLicense"))).otherwise(c("peopleLicense"))
    payer_lic = F.when(both_ways, F.coalesce(c("payerLicense"), c("peopleLicense"))).otherwise(c("payerLicense"))
    people_addr = F.when(F.col("layout").isin(H, V, MS), F.coalesce(c("peopleAddress"), c("payerAddress"))).otherwise(c("peopleAddress"))
    payer_phone2 = F.when(both_ways, F.coalesce(payer_phone, c("peoplePhone"))).otherwise(payer_phone)

    major_raw = _blank_null(c("fill_major_name"))
    default_major = F.try_element_at(literal_map(DEFAULT_MAJOR_NAME), F.col("layout"))
    major = F.coalesce(major_raw, default_major)
    program_raw = _blank_null(c("raw_programName")["text"])
    program_in = F.when((F.col("layout") == MS) & program_raw.isNull(), major).otherwise(program_raw)
    payment = vocab.payment(c("fill_payment"))
    payment = F.when((F.col("layout") == H) & payment.isNull(), F.lit(vocab.payments.get(5))).otherwise(payment)
    swap = (F.col("layout") == M) & (c("objStart") > c("objEnd"))
    b = a.select(
        "*",
        people_name.alias("_peopleName"), payer_name.alias("_payerName"), relationship.alias("_rel"),
        payer_phone2.alias("_payerPhone"), people_phone.alias("_peoplePhone"), people_email.alias("_peopleEmail"),
        people_dob.alias("_peopleDob"), payer_dob.alias("_payerDob"), people_lic.alias("_peopleLicense"),
        payer_lic.alias("_payerLicense"), people_addr.alias("_peopleAddress"),
        major.alias("majorName"),
        vocab.program(program_in, F.col("layout")).alias("programName"),
        vocab.provider(c("fill_provider"), F.col("layout")).alias("companyProviderName"),
        payment.alias("termsFeePaymentMethod"),
        vocab.channel(c("fill_channel")).alias("programCodeMiningChannel"),
        F.when(swap, c("objEnd")).otherwise(c("objStart")).alias("contractObjectStartDate"),
        F.when(swap, c("objStart")).otherwise(c("objEnd")).alias("contractObjectEndDate"),
    )
    for f in ["peopleName", "payerName", "peoplePhone", "payerPhone", "peopleEmail", "peopleDob", "payerDob",
              "peopleLicense", "payerLicense", "peopleAddress"]:
        b = b.drop(f).withColumnRenamed(f"_{f}", f)
    b = b.drop("peopleRelationship").withColumnRenamed("_rel", "peopleRelationship")
    insurance_type = F.when(F.col("layout") == MS, _resolve_subtype(F.col("fill_major_name"), F.col("raw_programName")["text"])).otherwise(F.col("layout"))
    return b.withColumn("insuranceType", insurance_type).drop("objStart", "objEnd")


CLEAN_COLUMNS = [
    "upload_id", "file_name", "sheet_row", "layout", "insuranceType", "contractId", "majorName", "programName",
    "companyProviderName", "saleId", "programCodeMiningChannel", "termsFeePaymentMethod", "modifiedAt",
    "feeInsurance", "feeMainBenefit", "feeSideBenefit", "feeAdjustment", "amountPay", "payment_date",
    "contractObjectStartDate", "contractObjectEndDate", "contractStartDate", "contractEndDate",
    "contractPeriodValue", "contractStatus", "peopleName", "peopleDob", "peopleGender", "peopleLicense",
    "passport", "peoplePhone", "peopleEmail", "peopleAddress", "peopleRelationship", "payerName", "payerDob",
    "payerLicense", "payerPhone", "payerEmail", "payerAddress", "licensePlates", "licensePlate", "chassisNumber",
    "engineNumber", "vehicleType", "brand", "vehicleValue", "usagePurpose", "manufactureYear", "seatNumber",
    "insurance_days", "packageName", "maker", "issue_date", "startDateJourney", "endDateJourney", "journey_days",
    "destination_text", "domesticOrInternational_text", "upload_date", "socialId", "renewal", "leadPhone",
    "customerPhone", "contactName", "invoiceInfo", "certificateNumberProvider", "note",
]
