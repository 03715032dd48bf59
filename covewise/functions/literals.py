"""Literal maps and arrays built as one SQL expression each.

Building a 150-entry map from ``F.lit`` calls costs hundreds of round trips
between Python and the JVM; a single SQL literal costs one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_value(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    s = str(v)
    escaped = (s.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n")
               .replace("\r", "\\r").replace("\t", "\\t"))
    return "'" + escaped + "'"


def literal_map(mapping: dict) -> Column:
    """``map(k1, v1, ...)`` as one expression."""
    body = ", ".join(f"{sql_value(k)}, {sql_value(v)}" for k, v in mapping.items())
    return F.expr(f"map({body})")


def literal_array(values) -> Column:
    body = ", ".join(sql_value(v) for v in values)
    return F.expr(f"array({body})")
