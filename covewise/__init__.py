"""covewise: an insurance data warehouse built on Spark.

Two inputs feed one warehouse:

* a change log captured from the online policy system, applied by key to the
  online landing tables (batch or Structured Streaming), and
* rows of partner spreadsheets, cleaned, validated, de-duplicated and appended
  to the offline landing table.

Staging, online-wins de-duplication, dimensions, facts, marts and data checks
are then built from the landing tables with DataFrame code only.
"""

__all__ = ["session"]
