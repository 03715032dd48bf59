"""Encoding of free-text labels (gender, relationship, renewal, status) as codes.

Texts are compared trimmed, lower-cased and in Unicode NFC form, so composed
and decomposed spellings give the same code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from covewise.functions.literals import literal_map
from covewise.functions.text import nfc, strip_all

# Relationship labels of the HEALTH layout and their codes.
HEALTH_RELATIONSHIP_CODES = {
    "bản thân": 0, "bố": 1, "mẹ": 1, "vợ": 2, "chồng": 2, "anh": 3, "chị": 3, "em": 3,
    "con": 4, "khác": 5, "bố/mẹ của vợ/chồng": 6, "cháu": 7, "nhân viên": 8,
}
# Keyword rules tried in order when no label matches exactly: (keywords, code).
HEALTH_RELATIONSHIP_RULES = [
    (["mẹ", "má"], 1), (["bố", "ba", "cha"], 1), (["chồng"], 2), (["vợ"], 2), (["chị"], 3),
    (["anh"], 3), (["em"], 3), (["con"], 4), (["cháu"], 7),
    (["nhân viên", "nv", "staff", "employee"], 8), (["khác", "other"], 5), (["bản thân", "bt", "self"], 0),
]
# Relationship labels of the MEDICAL_SOCIAL layout.
MEDICAL_SOCIAL_RELATIONSHIP_CODES = {
    "bản thân": 0, "bố/mẹ": 1, "vợ/chồng": 2, "anh/chị/em": 3, "con": 4, "khác": 5, "bố/mẹ vợ/chồng": 6,
}
RENEWAL_CODES = {"tái tục": 0, "tai tuc": 0, "mua mới": 1, "mua moi": 1}
STATUS_CODES = {"chờ duyệt": 0, "đã duyệt": 1, "từ chối": 2, "đã hủy": 3}


def label_text(text: Column) -> Column:
    return F.lower(strip_all(nfc(text)))


def _map(d: dict) -> Column:
    return literal_map(d)


def gender_code(text: Column, layout: Column) -> Column:
    """1 for male, 0 for female; HEALTH also accepts short forms and substrings."""
    t = label_text(text)
    health = (
        F.when(t.isin("nam", "m"), 1)
        .when(t.isin("nữ", "n", "f", "female", "woman"), 0)
        .when(t.contains("nam") | t.contains("m"), 1)
        .when(t.contains("nữ") | t.contains("n") | t.contains("f"), 0)
    )
    ms = F.when(t == "nam", 1).when(t.isin("nữ", "nu"), 0)
    return F.when(layout == "HEALTH", health).when(layout == "MEDICAL_SOCIAL", ms).cast("int")


def relationship_code(text: Column, layout: Column) -> Column:
    """HEALTH: exact label, then exact keyword, then ordered keyword rules; MS: exact label."""
    t = label_text(text)
    exact_kw = None
    contains_kw = None
    for words, code in HEALTH_RELATIONSHIP_RULES:
        eq = t.isin(*words)
        ct = None
        for w in words:
            ct = t.contains(w) if ct is None else ct | t.contains(w)
        exact_kw = F.when(eq, code) if exact_kw is None else exact_kw.when(eq, code)
        contains_kw = F.when(ct, code) if contains_kw is None else contains_kw.when(ct, code)
    health = F.coalesce(F.try_element_at(_map(HEALTH_RELATIONSHIP_CODES), t), exact_kw, contains_kw)
    ms = F.try_element_at(_map(MEDICAL_SOCIAL_RELATIONSHIP_CODES), t)
    return F.when(layout == "HEALTH", health).when(layout == "MEDICAL_SOCIAL", ms).cast("int")


def renewal_code(text: Column) -> Column:
    return F.try_element_at(_map(RENEWAL_CODES), label_text(text)).cast("int")


def status_code(text: Column) -> Column:
    t = label_text(text)
    return F.coalesce(
        F.try_element_at(_map(STATUS_CODES), t),
        F.when(t.rlike(r"^\d+$"), t.try_cast("int")),
    ).cast("int")
