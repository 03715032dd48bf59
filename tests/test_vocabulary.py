"""Matching of uploaded values with the vocabulary, on made-up terms."""

import pytest
from pyspark.sql import functions as F

from covewise.operators.vocabulary import Vocabulary

TERMS = [
    (None, "payment_method", "Transfer", 5, None), (None, "payment_method", "Online wallet", 2, None), (None, "payment_method", "Cash", 1, None),
    (None, "payment_method", "Voucher", None, None), (None, "channel", "Bank-Partner", None, None), (None, "channel", "Agency", None, None),
    ("MOTO", "provider", "Alpha", None, None), ("MOTO", "provider", "Alpha General", None, None), ("HEALTH", "provider", "Beta", None, None),
    ("MOTO", "program", "Care Plus", None, "cp"), ("MOTO", "program", "Basic", None, None), ("HEALTH", "program", "Gold", None, "au"),
]

CASES = [
    ("payment", None, " 5.0 ", "Transfer"), ("payment", None, "7", "7"), ("payment", None, "CHUYỂN KHOẢN nhanh", "Transfer"), ("payment", None, "pay ONLINE", "Online wallet"),
    ("payment", None, "voucher", "Voucher"), ("payment", None, "cheque ", "cheque"), ("payment", None, "  ", None),
    ("provider", "MOTO", "alpha", "Alpha"), ("provider", "MOTO", "the  Alpha General Co", "Alpha General"), ("provider", "MOTO", "Gen", "Alpha General"),
    ("provider", "HEALTH", "alpha", "alpha"), ("provider", "MOTO", " ", None),
    ("program", "MOTO", "CP", "Care Plus"), ("program", "MOTO", "care plus", "Care Plus"), ("program", "MOTO", "care-PLUS", "Care Plus"), ("program", "HEALTH", "cp", "cp"),
    ("program", "MOTO", "basic.", "Basic"), ("program", "MOTO", "", None),
    ("channel", None, "bank partner", "Bank-Partner"), ("channel", None, "CTV agency", "Agency"), ("channel", None, "Ctv nobody ", "Ctv nobody"), ("channel", None, " ", None),
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.from_table(spark.createDataFrame(TERMS, "layout string, field string, term string, code int, alias string"))


@pytest.mark.parametrize("field", ["payment", "provider", "program", "channel"])
def test_values_become_terms(spark, vocabulary, field):
    cases = [c for c in CASES if c[0] == field]
    df = spark.createDataFrame([(k, *c[1:3]) for k, c in enumerate(cases)], "k int, layout string, value string")
    by_layout = [F.col("layout")] if field in ("provider", "program") else []
    got = {r.k: r.term for r in df.select("k", getattr(vocabulary, field)(F.col("value"), *by_layout).alias("term")).collect()}
    assert [got[k] for k in range(len(cases))] == [c[3] for c in cases]
