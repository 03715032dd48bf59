"""Decoding of epoch numbers and date text found in change images.

Producers send times in whatever unit their column happened to use, so the
unit is inferred from the magnitude:

* timestamps: below 1e5 (and every negative number) is days since 1970-01-01,
  above 1e14 microseconds, above 1e11 milliseconds, otherwise seconds; ISO text
  is parsed; anything out of range is NULL;
* dates: up to 1e5 is days, larger numbers are read as a timestamp and cut to
  the day; text is ``y-M-d``, ``yyyyMMdd`` or ``d/M/y`` (day first) with a
  four-digit year, otherwise NULL.

All inputs are VARIANT values taken from a parsed JSON image.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_MICROS = -62135596800000000  # 0001-01-01 00:00:00
MAX_MICROS = 253402300799999999  # 9999-12-31 23:59:59.999999
MIN_DAYS, MAX_DAYS = -719162, 2932896
DAY_MICROS = 86400 * 1000000


def json_lead(v: Column) -> Column:
    """First character of a VARIANT value's compact JSON: ``"`` for text, a digit or
    ``-`` for a number, ``{``/``[`` for objects and arrays, ``n``/``t``/``f`` otherwise.

    Computed once per value and passed to the decoders, which is much cheaper
    than asking for the value's full schema at every test.
    """
    return F.substring(F.to_json(v), 1, 1)


def _is_number(lead: Column) -> Column:
    return lead.rlike(r"^[-0-9]$")


def _is_text(lead: Column) -> Column:
    return lead == '"'


def as_number(v: Column) -> Column:
    return F.try_variant_get(v, "$", "decimal(38,6)")


def as_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _micros_to_ts(micros: Column) -> Column:
    m = F.bround(micros, 0)
    ok = m.between(MIN_MICROS, MAX_MICROS)
    return F.when(ok, F.timestamp_micros(m.cast("long")).cast("timestamp_ntz"))


def _days_to_ts(days: Column) -> Column:
    d = F.when(days < 0, F.ceil(days)).otherwise(F.floor(days))  # truncate toward zero
    return F.when(d.between(MIN_DAYS, MAX_DAYS), F.date_from_unix_date(d.cast("int")).cast("timestamp_ntz"))


def _epoch_to_ts(n: Column) -> Column:
    return (
        F.when(n > 1e14, _micros_to_ts(n))
        .when(n > 1e11, _micros_to_ts(n * 1000))
        .otherwise(_micros_to_ts(n * 1000000))
    )


def number_to_timestamp(n: Column) -> Column:
    return F.when(n < 100000, _days_to_ts(n)).otherwise(_epoch_to_ts(n))


def text_to_timestamp(t: Column) -> Column:
    iso = t.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:?\d{2})?\s*$")
    return F.when(iso, F.try_to_timestamp(F.trim(t)).cast("timestamp_ntz"))


def decode_timestamp(v: Column, lead: Column | None = None) -> Column:
    """VARIANT number or ISO text to a timestamp (UTC wall clock).

    ``lead`` is :func:`json_lead` of ``v`` when already computed.
    """
    lead = json_lead(v) if lead is None else lead
    return (
        F.when(_is_number(lead), number_to_timestamp(as_number(v)))
        .when(_is_text(lead), text_to_timestamp(as_text(v)))
    )


def text_to_date(t: Column) -> Column:
    return (
        F.when(t.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(t, "y-M-d"))
        .when(t.rlike(r"^\d{8}$"), F.try_to_date(t, "yyyyMMdd"))
        .when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(t, "d/M/y"))
    )


def number_to_date(n: Column) -> Column:
    return F.when(n <= 100000, F.to_date(_days_to_ts(n))).otherwise(F.to_date(_epoch_to_ts(n)))


def decode_date(v: Column, lead: Column | None = None) -> Column:
    """VARIANT number (days, or an epoch cut to the day) or date text to a date."""
    lead = json_lead(v) if lead is None else lead
    return F.when(_is_number(lead), number_to_date(as_number(v))).when(_is_text(lead), text_to_date(as_text(v)))
