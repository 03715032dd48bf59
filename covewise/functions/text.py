"""Column expressions for names, phones, e-mails and folded text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A word is a maximal run of Unicode letters and digits; everything between
# words is kept as it is.
_WORD_OR_GAP = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"


def initcap_words(col: Column) -> Column:
    """Upper-case the first character of every letter/digit run, lower-case the rest.

    Unlike Spark's ``initcap`` (which starts a word only after a space), a word
    also starts after an apostrophe or hyphen: `` o'neil ANNE-marie`` becomes
    `` O'Neil Anne-Marie``.
    """
    pieces = F.regexp_extract_all(col, F.lit(_WORD_OR_GAP), 1)
    capped = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.when(col.isNull(), None).otherwise(F.array_join(capped, ""))


def clean_name(col: Column) -> Column:
    """Staging rule for person names: word-capitalised, surrounding spaces trimmed."""
    return F.trim(initcap_words(col))


def localize_phone(col: Column) -> Column:
    """A leading ``+84`` or ``84`` becomes ``0`` (rest untouched); otherwise trim."""
    return (
        F.when(col.startswith("+84"), F.concat(F.lit("0"), F.substring(col, 4, 1 << 30)))
        .when(col.startswith("84"), F.concat(F.lit("0"), F.substring(col, 3, 1 << 30)))
        .otherwise(F.trim(col))
    )


def clean_email(col: Column) -> Column:
    return F.trim(F.lower(col))


def repair_modified_at(modified: Column, created: Column) -> Column:
    """Use the creation time when the modification time is missing or earlier."""
    return F.when(modified.isNull() | (modified < created), created).otherwise(modified)


# Whitespace as Python's str.strip() sees it: ASCII space and controls, the
# information separators, NEL and every Unicode space separator.
_WS = r"[\s\p{Z}\x1c-\x1f\x85]"


def strip_all(col: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (not only spaces)."""
    return F.regexp_replace(col, "^" + _WS + "+|" + _WS + "+$", "")


def collapse_spaces(col: Column) -> Column:
    """Strip, then turn every inner run of whitespace into one space."""
    return F.regexp_replace(strip_all(col), _WS + "+", " ")


def fold(col: Column) -> Column:
    """Lower-case and keep only letters and digits; used for tolerant matching."""
    return F.regexp_replace(F.lower(col), r"[^\p{L}\p{N}]", "")



@F.pandas_udf(T.StringType())
def _nfc(values):
    import unicodedata

    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(col: Column) -> Column:
    """Unicode NFC form, so composed and decomposed spellings compare equal.

    Spark SQL has no normalisation function; this is an Arrow-batched helper.
    """
    return _nfc(col)
