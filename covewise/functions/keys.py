"""Surrogate keys, date keys and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "||"


def hash_key(*cols: Column) -> Column:
    """MD5 hex of the parts as text joined by ``||``; a NULL part counts as ''."""
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def date_key(col: Column) -> Column:
    """``yyyyMMdd`` as an integer for a date or timestamp; NULL stays NULL."""
    return F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)


def date_from_key(col: Column) -> Column:
    return F.try_to_date(col.cast("string"), "yyyyMMdd")


def age_years(dob: Column, as_of: dt.date) -> Column:
    """Completed years from the date keys; NULL when unknown or negative."""
    as_of_key = as_of.year * 10000 + as_of.month * 100 + as_of.day
    age = F.floor((F.lit(as_of_key) - date_key(dob)) / 10000).cast("int")
    return F.when(dob.isNull() | (age < 0), None).otherwise(age)


def band(age: Column, bands: list[tuple[int, int | None, str]], default: str = "Unknown") -> Column:
    """Label an age with the first ``(low, high, label)`` band containing it."""
    expr = None
    for low, high, label in bands:
        cond = age >= low if high is None else age.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


BUYER_BANDS = [(0, 17, "0-17"), (18, 35, "18-35"), (36, 55, "36-55"), (56, None, "56+")]
INSURED_BANDS = [(0, 6, "0-6"), (7, 17, "7-17"), (18, 35, "18-35"), (36, 55, "36-55"), (56, None, "56+")]
