"""Validation of cleaned sheet rows.

Every rule adds at most one entry to an ``errors`` array of
``struct(field, excel_column, error_type, message, current_value)``; a row
collects all its errors in one projection (``array_compact`` over ``when``).
Rules test the raw cell where presence matters (an unreadable value counts as
present) and the typed value where its meaning matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covewise.functions.literals import literal_map
from covewise.operators.layouts import COMMON_REQUIRED, HEADER_MAPS, LAYOUT_REQUIRED
from covewise.operators.vocabulary import Vocabulary

H, T, M, V, MS = "HEALTH", "TRAVEL", "MOTO", "VEHICLE", "MEDICAL_SOCIAL"
PHONE_PATTERN = r"^0\d{9,10}$"
MIN_AMOUNT = 1000

# Typed column that answers for a required raw field when names differ.
TYPED_FOR = {"contractObjectStartDate": "contractObjectStartDate", "contractObjectEndDate": "contractObjectEndDate"}
PHONES_CHECKED = {"payerPhone": [H, T, M, V, MS], "leadPhone": [H], "customerPhone": [H], "peoplePhone": [MS]}
EMAILS_CHECKED = {"peopleEmail": [H, MS], "payerEmail": [H, M, V, MS]}
COVER_DATES = {H: ("contractStartDate", "contractEndDate"), T: ("startDateJourney", "endDateJourney"),
               MS: ("contractObjectStartDate", "contractObjectEndDate"), M: ("contractObjectStartDate", "contractObjectEndDate"),
               V: ("contractObjectStartDate", "contractObjectEndDate")}
DATE_FIELDS = ["peopleDob", "payerDob", "payment_date", "contractStartDate", "contractEndDate", "startDateJourney",
               "endDateJourney", "contractObjectStartDate", "contractObjectEndDate"]


def _header(field: str) -> Column:
    """The sheet's own header for a field, else the layout's first header for it."""
    first = {}
    for lay, m in HEADER_MAPS.items():
        for h, f in m.items():
            if f == field and lay not in first:
                first[lay] = h
    fallback = F.lit(field)
    if first:
        fallback = F.coalesce(F.try_element_at(literal_map(first), F.col("layout")), F.lit(field))
    raw = f"raw_{field}"
    return F.coalesce(F.col(raw)["header"], fallback)


def _raw_text(field: str) -> Column:
    return F.col(f"raw_{field}")["text"]


def _err(cond: Column, field: str, error_type: str, message: Column | str, value: Column | None = None) -> Column:
    msg = message if isinstance(message, Column) else F.lit(message)
    val = value if value is not None else _raw_text(field)
    return F.when(F.coalesce(cond, F.lit(False)), F.struct(
        F.lit(field).alias("field"), _header(field).alias("excel_column"), F.lit(error_type).alias("error_type"),
        msg.alias("message"), val.cast("string").alias("current_value"),
    ))


def _layouts_requiring(field: str) -> list[str]:
    if field in COMMON_REQUIRED:
        return [H, T, M, V, MS]
    return [lay for lay, fs in LAYOUT_REQUIRED.items() if field in fs]


def row_errors(clean: DataFrame, vocab: Vocabulary) -> Column:
    c = F.col
    as_of = F.to_date(c("uploaded_at"))
    rules: list[Column] = []
    # required values (raw presence; a default or copied value also counts)
    fields = list(dict.fromkeys(COMMON_REQUIRED + [f for fs in LAYOUT_REQUIRED.values() for f in fs]))
    for f in fields:
        lays = _layouts_requiring(f)
        typed = c(TYPED_FOR.get(f, f)) if f in clean.columns else F.lit(None)
        raw = _raw_text(f)
        empty = raw.isNotNull() & (F.trim(F.regexp_replace(raw, r"\s", " ")) == "") & typed.isNull()
        missing = raw.isNull() & typed.isNull()
        rules.append(_err(F.col("layout").isin(*lays) & empty, f, "EMPTY", f"{f} is empty"))
        rules.append(_err(F.col("layout").isin(*lays) & missing, f, "MISSING", f"{f} is required"))
    # at least one of / two of
    rules.append(_err((F.col("layout") == H) & c("peopleLicense").isNull() & c("passport").isNull(), "peopleLicense", "MISSING",
                      "an ID card or passport number is required"))
    ids = sum(c(x).isNotNull().cast("int") for x in ("licensePlates", "chassisNumber", "engineNumber"))
    rules.append(_err((F.col("layout") == M) & (ids < 2), "licensePlates", "MISSING_VEHICLE_IDENTIFIER",
                      "at least two of plate, chassis and engine number are required"))
    rules.append(_err((F.col("layout") == M) & c("feeMainBenefit").isNull() & c("feeSideBenefit").isNull(), "feeMainBenefit",
                      "MISSING", "at least one part fee is required"))
    # vocabularies
    pay_terms = vocab.payment_terms
    rules.append(_err(c("programCodeMiningChannel").isNotNull() & ~c("programCodeMiningChannel").isin(*vocab.channels),
                      "programCodeMiningChannel", "INVALID_VALUE", "channel is not listed", c("programCodeMiningChannel")))
    rules.append(_err(c("termsFeePaymentMethod").isNotNull() & ~c("termsFeePaymentMethod").isin(*pay_terms),
                      "termsFeePaymentMethod", "INVALID_VALUE", "payment method is not listed", c("termsFeePaymentMethod")))
    for field, table in (("companyProviderName", vocab.providers), ("programName", vocab.programs)):
        # a layout without listed terms accepts any
        refused = F.lit(False)
        for lay, terms in table.items():
            refused = refused | ((F.col("layout") == lay) & ~c(field).isin(*terms))
        rules.append(_err(c(field).isNotNull() & refused, field, "INVALID_VALUE", f"{field} is not listed for the layout", c(field)))
    # codes
    for field, lays in (("peopleGender", [H, MS]), ("peopleRelationship", [H, MS]), ("renewal", [MS])):
        rules.append(_err(F.col("layout").isin(*lays) & _raw_text(field).isNotNull() & c(field).isNull(), field, "INVALID_ENUM",
                          f"{field} has an unknown label"))
    # contacts
    for field, lays in PHONES_CHECKED.items():
        rules.append(_err(F.col("layout").isin(*lays) & c(field).isNotNull() & ~c(field).rlike(PHONE_PATTERN), field, "FORMAT_PHONE",
                          "phone must be 0 followed by 9 or 10 digits", c(field)))
    for field, lays in EMAILS_CHECKED.items():
        rules.append(_err(F.col("layout").isin(*lays) & c(field).isNotNull() & ~c(field).contains("@"), field, "FORMAT_EMAIL",
                          "e-mail must contain @", c(field)))
    # amounts
    fee, raw_fee = c("feeInsurance"), _raw_text("feeInsurance")
    rules.append(_err(raw_fee.isNotNull() & (F.trim(raw_fee) != "") & fee.isNull(), "feeInsurance", "INVALID_AMOUNT",
                      "fee is not a number"))
    rules.append(_err(fee.isNotNull() & (fee < MIN_AMOUNT), "feeInsurance", "INVALID_AMOUNT",
                      F.format_string("fee %s is below %d; did you mean %s?", fee.cast("string"), F.lit(MIN_AMOUNT),
                                      (fee * 1000).cast("decimal(20,2)").cast("string"))))
    rules.append(_err((F.col("layout") == H) & (c("amountPay") > fee), "amountPay", "INVALID_AMOUNT", "amount paid exceeds the fee"))
    paid, raw_paid = c("amountPay"), _raw_text("amountPay")
    rules.append(_err((F.col("layout") == H) & ((paid < MIN_AMOUNT) | ((F.trim(raw_paid) != "") & paid.isNull())), "amountPay", "INVALID_AMOUNT",
                      f"amount paid must be a number of at least {MIN_AMOUNT}"))
    for part in ("feeMainBenefit", "feeSideBenefit"):
        rules.append(_err((F.col("layout") == M) & (F.trim(_raw_text(part)) != "") & c(part).isNull(), part, "INVALID_AMOUNT",
                          f"{part} is not a number"))
        rules.append(_err((F.col("layout") == M) & (c(part) != 0) & (c(part) < MIN_AMOUNT), part, "INVALID_AMOUNT",
                          f"{part} must be 0 or at least {MIN_AMOUNT}"))
    # dates: unreadable values, cover order, payment timing, minimum age
    for field in DATE_FIELDS:
        raw = _raw_text(field)
        rules.append(_err(raw.isNotNull() & (F.trim(raw) != "") & c(field).isNull(), field, "INVALID_DATE",
                          f"{field} is not a readable date"))
    for lay, (s, e) in COVER_DATES.items():
        if lay in (M, V):
            bad = F.to_date(c(e)) < F.to_date(c(s))
        else:
            bad = c(e) <= c(s)
        rules.append(_err((F.col("layout") == lay) & bad, e, "INVALID_DATE", "the cover must end after it starts", c(e)))
    rules.append(_err(F.col("layout").isin(H, T) & (c("payment_date") > as_of), "payment_date", "INVALID_DATE",
                      "payment date is in the future", c("payment_date")))
    rules.append(_err((F.col("layout") == H) & (c("contractStartDate") < c("payment_date")), "contractStartDate", "INVALID_DATE",
                      "cover starts before payment", c("contractStartDate")))
    rules.append(_err((F.col("layout") == H) & (F.datediff(c("contractStartDate"), c("peopleDob")) < 30), "peopleDob", "INVALID_DATE",
                      "the insured must be at least 30 days old at cover start", c("peopleDob")))
    # ranges
    year_max = F.year(as_of) + 1
    for field, lays, cond in (
        ("seatNumber", [V], c("seatNumber").isNull()),
        ("contractPeriodValue", [M], c("contractPeriodValue").isNull()),
        ("journey_days", [T], c("journey_days").isNull()),
        ("manufactureYear", [V], c("manufactureYear").isNull()),
        ("insurance_days", [V], c("insurance_days").isNull() | (c("insurance_days") <= 0)),
    ):
        raw = _raw_text(field)
        rules.append(_err(F.col("layout").isin(*lays) & raw.isNotNull() & (F.trim(raw) != "") & cond, field, "INVALID_VALUE",
                          f"{field} must be a positive number"))
    rules.append(_err((F.col("layout") == V) & c("manufactureYear").isNotNull() & ~c("manufactureYear").between(F.lit(1900), year_max),
                      "manufactureYear", "INVALID_VALUE", "build year out of range", c("manufactureYear")))
    return F.array_compact(F.array(*rules))


def validate(clean: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Adds ``errors`` and ``error_count`` to each cleaned row."""
    return clean.withColumn("errors", row_errors(clean, vocab)).withColumn("error_count", F.size("errors"))


def preview() -> Column:
    """The few values by which a reader of an error report recognises the record."""
    return F.struct("contractId", "peopleName", "majorName", "programName", "companyProviderName")


def validation_errors(validated: DataFrame) -> DataFrame:
    """One row per error, with the true sheet row and the sheet's own header."""
    return validated.where(F.col("error_count") > 0).select(
        "upload_id", "file_name", "sheet_row", F.posexplode("errors").alias("error_index", "e"),
    ).select("upload_id", "file_name", "sheet_row", "error_index", "e.field", "e.excel_column", "e.error_type",
             "e.message", "e.current_value")
