import pytest
from covewise.operators import dedup


def test_dedup_prefers_online_and_keeps_distinct_start_times(spark):
    from datetime import datetime as D
    from decimal import Decimal

    from covewise.operators.staging import OBJECT_COLUMNS

    base = dict.fromkeys(OBJECT_COLUMNS)
    rows = []
    for oid, src, start, mod in [
        ("1", "online", D(2024, 1, 1), D(2024, 1, 1)),
        ("2", "offline", D(2024, 1, 1), D(2024, 6, 1)),   # newer but offline: loses
        ("3", "offline", D(2024, 1, 1, 8), D(2024, 6, 1)),  # 08:00 start: its own key
        ("4", "online", D(2024, 2, 1), None),             # NULL modified ranks first
        ("5", "online", D(2024, 2, 1), D(2024, 3, 1)),
    ]:
        r = dict(base, contract_object_id=oid, source_type=src, start_date=start, modified_at=mod,
                 contract_id="C1", people_name="A", fee_insurance=Decimal("10.00"))
        rows.append(r)
    df = spark.createDataFrame(rows, schema=_object_schema())
    kept = sorted(r.contract_object_id for r in dedup.dedup_objects(df).collect())
    assert kept == ["1", "3", "4"]


def _object_schema():
    return (
        "contract_object_id string, contract_id string, insurance_type string, source_type string, "
        "people_name string, people_dob date, people_gender int, people_phone string, people_email string, "
        "people_address string, people_relationship int, people_city_code string, program_id string, "
        "program_name string, major_name string, company_provider_name string, start_date timestamp_ntz, "
        "end_date timestamp_ntz, fee_insurance decimal(20,2), created_at timestamp_ntz, modified_at timestamp_ntz"
    )


def test_initcap_and_phone_cases(spark):
    from pyspark.sql import functions as F

    from covewise.functions.text import clean_name, localize_phone

    df = spark.createDataFrame([(" o'neil ANNE-marie ", "+84912345678"), ("x", "84 91 234 5678"), (None, "n/a")],
                               "n string, p string")
    got = [(r.a, r.b) for r in df.select(clean_name(F.col("n")).alias("a"), localize_phone(F.col("p")).alias("b")).collect()]
    assert got == [("O'Neil Anne-Marie", "0912345678"), ("X", "0 91 234 5678"), (None, "n/a")]
