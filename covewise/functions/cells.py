"""Parsers for spreadsheet cells.

A cell arrives as ``(kind, text)``: ``kind`` is ``text``, ``number`` or
``date``; numbers are the decimal rendering of a double (may end ``.0``) and
dates read ``yyyy-MM-dd HH:mm:ss``. Every parser is a Column expression, so a
whole sheet is cleaned inside one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from covewise.functions.text import strip_all

PLAIN_NUMBER = r"^-?\d+(\.\d+)?$"


def small(v: Column) -> Column:
    """Strictly between 0 and 1000: an amount written in thousands."""
    return (v > 0) & (v < 1000)


def year2(y: Column) -> Column:
    """A two-digit year means 20yy; four digits stay; anything else is invalid."""
    return F.when(F.length(y) == 2, F.concat(F.lit("20"), y)).when(F.length(y) == 4, y)


def drop_point_zero(text: Column) -> Column:
    return F.regexp_replace(text, r"\.0$", "")


def amount_text(text: Column) -> Column:
    """Money text with ``.`` thousand groups removed and ``,`` read as the decimal mark."""
    return F.regexp_replace(F.regexp_replace(strip_all(text), r"\.", ""), ",", ".")


def amount_from(kind: Column, text: Column, t: Column, layout: Column) -> Column:
    """:func:`amount` from its precomputed normalized text ``t``."""
    num = F.coalesce(text.try_cast("decimal(38,10)"), text.try_cast("double").try_cast("decimal(38,10)"))
    txt = F.when(t.rlike(PLAIN_NUMBER), t.try_cast("decimal(38,10)"))
    value = (
        F.when(kind == "number", F.when(small(num), num * 1000).otherwise(num))
        .when(layout == "MEDICAL_SOCIAL", F.when(small(txt), txt * 1000).otherwise(txt))
        .otherwise(txt)
    )
    return F.round(value, 2).try_cast("decimal(20,2)")


def amount(kind: Column, text: Column, layout: Column) -> Column:
    """Money cell to decimal(20,2), rounded half up.

    A number cell strictly between 0 and 1000 is read as thousands. Text uses
    ``.`` to group thousands and ``,`` as the decimal mark; it is read as
    thousands only in MEDICAL_SOCIAL sheets.
    """
    return amount_from(kind, text, amount_text(text), layout)


def _date_cell(text: Column) -> Column:
    return F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def sheet_date(kind: Column, text: Column) -> Column:
    """Date cell, or ``d/M/yyyy`` / ``yyyy-MM-dd`` text with an optional time; else NULL."""
    t = strip_all(text)
    time = r"( \d{1,2}:\d{1,2}(:\d{1,2}(\.\d+)?)?)?$"
    dmy = F.regexp_extract(t, r"^(\d{1,2}/\d{1,2}/\d{4})" + time, 1)
    ymd = F.regexp_extract(t, r"^(\d{4}-\d{2}-\d{2})" + time, 1)
    parsed = F.when(dmy != "", F.try_to_date(dmy, "d/M/yyyy")).when(ymd != "", F.try_to_date(ymd, "yyyy-MM-dd"))
    return F.when(kind == "date", F.coalesce(_date_cell(text), parsed)).otherwise(parsed)


def salvage_text(text: Column) -> Column:
    """Vehicle date text with a trailing time cut and ``-`` read as ``/``."""
    return F.regexp_replace(F.regexp_replace(strip_all(text), r"\s+[\d:]+$", ""), "-", "/")


def salvage_from(kind: Column, text: Column, t: Column, parts: Column) -> Column:
    """:func:`salvage_date` from its precomputed pieces (``t`` = :func:`salvage_text`,
    ``parts`` = ``split(t, '/')``)."""
    n = F.size(parts)
    p = [F.try_element_at(parts, F.lit(i)) for i in (1, 2, 3, 4)]
    digits = t.rlike(r"^\d+(/\d+)*$")
    y = (
        F.when((n == 3) & (F.length(p[0]) == 4), p[0])
        .when(n == 3, year2(p[2]))
        .when((n == 4) & (F.length(p[3]) == 4), p[3])
    )
    m = F.when(n == 3, p[1]).when(n == 4, F.concat(p[1], p[2]))
    d = F.when((n == 3) & (F.length(p[0]) == 4), p[2]).otherwise(p[0])
    parsed = F.when(digits & y.isNotNull(), F.try_to_date(F.concat_ws("-", y, m, d), "y-M-d"))
    return F.when(kind == "date", F.coalesce(_date_cell(text), parsed)).otherwise(parsed)


def salvage_date(kind: Column, text: Column) -> Column:
    """Vehicle-sheet dates: also ``d-M-y``, 2-digit years (20yy) and ``d/a/b/yyyy`` (month ``ab``).

    Each value is parsed exactly once, so ``21/12/24`` is 21 December 2024.
    """
    t = salvage_text(text)
    return salvage_from(kind, text, t, F.split(t, "/"))


def time_of_day(text: Column) -> Column:
    """Seconds after midnight for ``H:MM``/``HH:MM`` with a valid hour and minute, else 0."""
    t = strip_all(text)
    h = F.regexp_extract(t, r"^(\d{1,2}):(\d{2})$", 1)
    mi = F.regexp_extract(t, r"^(\d{1,2}):(\d{2})$", 2)
    ok = (h != "") & (h.try_cast("int") <= 23) & (mi.try_cast("int") <= 59)
    return F.when(F.coalesce(ok, F.lit(False)), h.try_cast("int") * 3600 + mi.try_cast("int") * 60).otherwise(0)


def date_at_time(date: Column, time_text: Column) -> Column:
    return F.when(date.isNotNull(), F.timestamp_seconds(
        F.unix_date(date).cast("long") * 86400 + time_of_day(time_text)).cast("timestamp_ntz"))


def phone_digits(text: Column) -> Column:
    """Digits only (after dropping a trailing ``.0``), with the leading 0 restored on 9 digits."""
    d = F.regexp_replace(drop_point_zero(text), r"[^0-9]", "")
    return F.when(d == "", None).when(F.length(d) == 9, F.concat(F.lit("0"), d)).otherwise(d)


def identifier(kind: Column, text: Column, kind_of_id: Column) -> Column:
    """Plates keep A-Z, 0-9 and '-' (upper-cased); chassis and engine A-Z and 0-9;
    identity numbers ASCII letters and digits with case kept."""
    t = F.when(kind == "number", drop_point_zero(text)).otherwise(text)
    out = (
        F.when(kind_of_id == "plate", F.regexp_replace(F.upper(t), r"[^A-Z0-9-]", ""))
        .when(kind_of_id.isin("chassis", "engine"), F.regexp_replace(F.upper(t), r"[^A-Z0-9]", ""))
        .otherwise(F.regexp_replace(t, r"[^A-Za-z0-9]", ""))
    )
    return F.when(out == "", None).otherwise(out)


def first_number(text: Column) -> Column:
    n = F.regexp_extract(text, r"(\d+(\.\d+)?)", 1)
    return F.when(n != "", n.try_cast("decimal(38,10)"))


def positive_count(text: Column) -> Column:
    """First number in the text, truncated; NULL when absent or not positive."""
    n = F.floor(first_number(text)).try_cast("int")
    return F.when(n > 0, n)


def duration_days(text: Column) -> Column:
    """``1 năm`` → 365, ``6 tháng`` → 180, ``30 ngày`` → 30; rounded half to even."""
    t = F.lower(strip_all(text))
    n = first_number(t)
    days = F.when(t.contains("năm"), n * 365).when(t.contains("tháng"), n * 30).otherwise(n)
    return F.bround(days, 0).try_cast("int")
