"""Landing-table schemas and readers.

Every job receives a base folder and reads ``<base>/<name>.parquet``; nothing
here names a particular data set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L = T.StringType(), T.IntegerType(), T.LongType()
D, TS = T.DateType(), T.TimestampNTZType()
MONEY = T.DecimalType(20, 2)


def _schema(spec: str) -> T.StructType:
    kinds = {"s": S, "i": I, "l": L, "d": D, "t": TS, "m": MONEY, "z": T.TimestampType()}
    fields = []
    for item in spec.split():
        name, kind = item.rsplit(":", 1)
        fields.append(T.StructField(name, kinds[kind], True))
    return T.StructType(fields)


CHANGE_EVENTS = _schema("topic:s partition:i offset:l timestamp:z key:s value:s")

CONTRACT_HEADERS = _schema(
    "contractId:s contractIdDisplay:s customerType:i name:s dob:d gender:i phone:s email:s "
    "address:s contractType:i branchSaleName:s companySaleName:s contractStartDate:t "
    "contractEndDate:t contractObjectType:i amount:m commission:m amountPay:m source:i "
    "createdAt:t modifiedAt:t modifiedDate:t"
)

PERSON_OBJECTS = _schema(
    "contractObjectId:s objectTable:s contractObjectStartDate:t contractObjectEndDate:t "
    "contractId:s programId:s programName:s majorName:s feeInsurance:m companyProviderName:s "
    "peopleRelationship:i peopleName:s peopleDob:d peopleGender:i peoplePhone:s peopleEmail:s "
    "peopleAddress:s peopleCityCode:i createdAt:t modifiedAt:t modifiedDate:t"
)

PLAIN_OBJECTS = _schema(
    "id:s objectTable:s startDate:t endDate:t contractObjectStartDate:t contractObjectEndDate:t "
    "contractId:s programId:s programName:s majorName:s feeInsurance:m companyProviderName:s "
    "name:s dob:d gender:i phone:s email:s address:s cityCode:i createdAt:t modifiedAt:t "
    "modifiedDate:t"
)

CLAIMS = _schema(
    "id:s contractId:s contractObjectId:s amountClaim:m compensationAmount:m note:s claimType:i "
    "hospitalizedDate:d hospitalDischargeDate:d placeOfTreatment:s diagnostic:s name:s phone:s "
    "email:s status:i tpaId:s createdAt:t modifiedAt:t treatmentType:s modifiedDate:t"
)

OFFLINE_OBJECTS = _schema(
    "offline_id:l insuranceType:s contractId:s majorName:s programName:s companyProviderName:s "
    "saleId:s programCodeMiningChannel:s termsFeePaymentMethod:s modifiedAt:t feeInsurance:m "
    "feeMainBenefit:m feeSideBenefit:m amountPay:m payment_date:d contractObjectStartDate:t "
    "contractObjectEndDate:t contractStartDate:d contractEndDate:d contractPeriodValue:i "
    "contractStatus:i peopleName:s peopleDob:d peopleGender:i peopleLicense:s peoplePhone:s "
    "peopleEmail:s peopleAddress:s peopleRelationship:i payerName:s payerPhone:s payerEmail:s "
    "licensePlates:s chassisNumber:s engineNumber:s seatNumber:i manufactureYear:i "
    "insurance_days:i startDateJourney:d endDateJourney:d journey_days:i destination_text:s "
    "socialId:s renewal:i createdAt:t createdBy:s modifiedDate:t"
)

OFFSET_SAMPLES = _schema(
    "ts:z consumer_group:s topic:s partition:i end_offset:l committed_offset:l"
)

VOCAB_TERMS = _schema("layout:s field:s term:s code:i alias:s")

SHEET_ROWS = T.StructType(
    [
        T.StructField("upload_id", L),
        T.StructField("file_name", S),
        T.StructField("sheet_row", I),
        T.StructField(
            "cells",
            T.ArrayType(
                T.StructType(
                    [T.StructField("header", S), T.StructField("kind", S), T.StructField("text", S)]
                )
            ),
        ),
        T.StructField("layout_override", S),
        T.StructField("uploaded_by", S),
        T.StructField("uploaded_at", TS),
    ]
)

SCHEMAS = {
    "change_events": CHANGE_EVENTS,
    "contract_headers": CONTRACT_HEADERS,
    "person_objects": PERSON_OBJECTS,
    "plain_objects": PLAIN_OBJECTS,
    "claims": CLAIMS,
    "offline_objects": OFFLINE_OBJECTS,
    "offset_samples": OFFSET_SAMPLES,
    "vocab_terms": VOCAB_TERMS,
    "sheet_rows": SHEET_ROWS,
    "partner_uploads": SHEET_ROWS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landing table stored as Parquet under ``base_dir``; jobs on them reckon in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, d).claims``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
