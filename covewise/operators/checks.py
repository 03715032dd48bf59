"""Data checks: unique, not null, accepted values and references.

Each check returns its failing rows (an empty result passes). ``run_checks``
evaluates a whole suite and reports one row per check; all not-null and
accepted-value checks of a stored table are answered by a single aggregate over it,
also when its rows are checked in several parts, and so are all unique checks of a column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def check_unique(df: DataFrame, table: str | Column, column: str) -> DataFrame:
    """Non-null values seen more than once, with their counts; ``table`` may be a column that names each row's table."""
    v = F.col(column).cast("string")
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.lit(table).alias("table_name"), v.alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select("table_name", F.lit(column).alias("column_name"), "value", "occurrences")
    )


def check_not_null(df: DataFrame, table: str, column: str, key: str) -> DataFrame:
    """Rows whose column is NULL, identified by the table's key."""
    return df.where(F.col(column).isNull()).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(key).cast("string").alias("row_key"),
    )


def check_accepted(df: DataFrame, table: str, column: str, values: list[str]) -> DataFrame:
    """Non-null values outside the accepted list (exact text), with counts."""
    v = F.col(column).cast("string")
    return (
        df.where(v.isNotNull() & ~v.isin(*values))
        .groupBy(v.alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def check_references(child: DataFrame, table: str, column: str, key: str,
                     parent_keys: DataFrame) -> DataFrame:
    """Child rows whose non-null reference has no parent (``parent_keys`` has one column ``_ref``)."""
    c = child.where(F.col(column).isNotNull()).select(
        F.col(key).cast("string").alias("row_key"), F.col(column).cast("string").alias("missing_value")
    )
    parents = parent_keys.select(F.col("_ref").cast("string").alias("_ref")).distinct()
    return c.join(parents, c["missing_value"] == parents["_ref"], "left_anti").select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "row_key", "missing_value"
    )


# -- suites ---------------------------------------------------------------------------


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str  # unique | not_null | accepted | relationship
    values: tuple = ()
    parent: tuple[str, str] | None = None
    severity: str = "error"

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.table}_{self.column}"


@dataclass(frozen=True)
class Part:
    """Rows of a stored table that are checked as a table of their own; no row lies in two parts."""

    table: str
    where: Column


@dataclass
class Suite:
    checks: list[Check] = field(default_factory=list)

    def unique_not_null(self, table, column):
        self.checks += [Check(table, column, "unique"), Check(table, column, "not_null")]
        return self

    def not_null(self, table, *columns):
        self.checks += [Check(table, c, "not_null") for c in columns]
        return self

    def accepted(self, table, column, values):
        self.checks.append(Check(table, column, "accepted", tuple(values)))
        return self

    def relationship(self, table, column, parent_table, parent_column, severity="warn"):
        self.checks.append(Check(table, column, "relationship", parent=(parent_table, parent_column), severity=severity))
        return self


def warehouse_suite() -> Suite:
    """The declared checks (101) over the landing, staging and warehouse tables."""
    s = Suite()
    s.unique_not_null("landing_contract_headers", "contractId").unique_not_null("landing_claims", "id")
    s.unique_not_null("stg_contracts", "contract_id").not_null("stg_contracts", "buyer_name", "contract_type", "created_at")
    s.unique_not_null("stg_claims", "claim_id").not_null("stg_claims", "contract_object_id", "status", "created_at")
    for t in ["HEALTH", "VEHICLE", "SOCIAL", "MEDICAL", "TRAVEL", "MOTO", "HOUSE"]:
        name = f"stg_objects_{t.lower()}"
        s.unique_not_null(name, "contract_object_id").not_null(name, "contract_id")
        s.accepted(name, "insurance_type", [t]).accepted(name, "source_type", ["online"])
        s.not_null(name, "people_name", "fee_insurance")
    s.unique_not_null("stg_objects_offline", "contract_object_id")
    s.not_null("stg_objects_offline", "contract_id", "insurance_type")
    s.accepted("stg_objects_offline", "source_type", ["offline"])
    s.not_null("stg_objects_offline", "people_name", "fee_insurance")
    s.unique_not_null("dim_date", "date_key").unique_not_null("dim_date", "full_date")
    s.unique_not_null("dim_customer", "customer_key").not_null("dim_customer", "buyer_name")
    s.accepted("dim_customer", "age_band", ["0-17", "18-35", "36-55", "56+", "Unknown"])
    s.unique_not_null("dim_insured_person", "insured_person_key").not_null("dim_insured_person", "people_name")
    s.accepted("dim_insured_person", "age_band", ["0-6", "7-17", "18-35", "36-55", "56+", "Unknown"])
    s.unique_not_null("dim_product", "product_key").not_null("dim_product", "insurance_type")
    s.unique_not_null("dim_sales_channel", "channel_key")
    s.unique_not_null("fct_contracts", "contract_object_id")
    s.relationship("fct_contracts", "customer_key", "dim_customer", "customer_key")
    s.relationship("fct_contracts", "insured_person_key", "dim_insured_person", "insured_person_key")
    s.relationship("fct_contracts", "product_key", "dim_product", "product_key")
    s.accepted("fct_contracts", "source_type", ["online", "offline"])
    s.unique_not_null("fct_claims", "claim_id").not_null("fct_claims", "contract_object_id")
    s.relationship("fct_claims", "contract_object_id", "fct_contracts", "contract_object_id")
    s.unique_not_null("dm_profiling_analysis", "claim_id")
    s.unique_not_null("dm_contract_summary", "contract_object_id")
    return s


def _checked_rows(tables: dict[str, DataFrame | Part], names: list[str]) -> DataFrame:
    """The rows of a table, or of several parts of one, with the name that each is checked under."""
    views = {name: tables[name] for name in names}
    parts = [(name, view) for name, view in views.items() if isinstance(view, Part)]
    if not parts:
        return views[names[0]].withColumn("_checked", F.lit(names[0]))
    name = F.coalesce(*[F.when(part.where, F.lit(name)) for name, part in parts])
    return tables[parts[0][1].table].withColumn("_checked", name).where(F.col("_checked").isNotNull())


def run_checks(spark: SparkSession, tables: dict[str, DataFrame | Part], suite: Suite) -> DataFrame:
    """One row per check: failures and pass, warn or fail by severity."""
    row_checks: dict[tuple, list[Check]] = {}
    unique_checks: dict[tuple, list[Check]] = {}
    frames = []
    for chk in suite.checks:
        view = tables[chk.table]
        stored = ("parts of", view.table) if isinstance(view, Part) else (chk.table,)
        if chk.kind in ("not_null", "accepted"):
            row_checks.setdefault(stored, []).append(chk)
        elif chk.kind == "unique":
            unique_checks.setdefault((*stored, chk.column), []).append(chk)
        else:
            ptable, pcol = chk.parent
            f = check_references(_checked_rows(tables, [chk.table]), chk.table, chk.column, chk.column,
                                 _checked_rows(tables, [ptable]).select(F.col(pcol).alias("_ref"))).agg(F.count(F.lit(1)).alias("failures"))
            frames.append(f.select(F.lit(chk.name).alias("check_name"), "failures"))
    for same_table in row_checks.values():
        exprs = []
        for i, chk in enumerate(same_table):
            col = F.col(chk.column)
            cond = col.isNull() if chk.kind == "not_null" else (col.isNotNull() & ~col.cast("string").isin(*chk.values))
            exprs.append(F.count_if((F.col("_checked") == chk.table) & cond).alias(f"c{i}"))
        agg = _checked_rows(tables, [chk.table for chk in same_table]).agg(*exprs)
        stacked = agg.select(F.explode(F.array(*[
            F.struct(F.lit(chk.name).alias("check_name"), F.col(f"c{i}").alias("failures"))
            for i, chk in enumerate(same_table)
        ])).alias("r")).select("r.*")
        frames.append(stacked)
    for same_column in unique_checks.values():
        column = same_column[0].column
        repeated = check_unique(_checked_rows(tables, [chk.table for chk in same_column]), F.col("_checked"), column)
        f = repeated.groupBy("table_name").agg(F.count(F.lit(1)).alias("failures"))
        frames.append(f.select(F.concat(F.lit("unique_"), "table_name", F.lit(f"_{column}")).alias("check_name"), "failures"))
    counts = frames[0]
    for f in frames[1:]:
        counts = counts.unionByName(f)
    meta = spark.createDataFrame(
        [(c.name, c.table, c.column, c.kind, c.severity) for c in suite.checks],
        "check_name string, table_name string, column_name string, check_type string, severity string",
    )
    failures = F.coalesce("failures", F.lit(0))  # a unique check without repeats has no row
    status = F.when(failures == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail")
    return meta.join(counts, "check_name", "left").select(
        "check_name", "table_name", "column_name", "check_type", "severity",
        failures.cast("long").alias("failures"), status.alias("status"),
    )


# -- checks on the landing tables -------------------------------------------------------


def landing_unique(t) -> DataFrame:
    return (
        check_unique(t.contract_headers, "contract_headers", "contractId")
        .unionByName(check_unique(t.claims, "claims", "id"))
        .unionByName(check_unique(t.person_objects, "person_objects", "contractObjectId"))
        .unionByName(check_unique(t.plain_objects, "plain_objects", "id"))
        .unionByName(check_unique(t.offline_objects, "offline_objects", "offline_id"))
    )


def landing_not_null(t) -> DataFrame:
    return (
        check_not_null(t.claims, "claims", "diagnostic", "id")
        .unionByName(check_not_null(t.claims, "claims", "amountClaim", "id"))
        .unionByName(check_not_null(t.person_objects, "person_objects", "peopleName", "contractObjectId"))
        .unionByName(check_not_null(t.person_objects, "person_objects", "contractObjectStartDate", "contractObjectId"))
    )


def landing_accepted(t) -> DataFrame:
    return (
        check_accepted(t.person_objects, "person_objects", "objectTable", ["HEALTH", "VEHICLE", "SOCIAL", "MEDICAL"])
        .unionByName(check_accepted(t.plain_objects, "plain_objects", "objectTable", ["TRAVEL", "MOTO", "HOUSE"]))
        .unionByName(check_accepted(t.offline_objects, "offline_objects", "insuranceType",
                                    ["HEALTH", "TRAVEL", "MOTO", "VEHICLE", "MEDICAL_SOCIAL", "SOCIAL", "MEDICAL"]))
        .unionByName(check_accepted(t.person_objects, "person_objects", "peopleGender", ["0", "1"]))
    )


def landing_references(t) -> DataFrame:
    headers = t.contract_headers.select(F.col("contractId").alias("_ref"))
    objects = t.person_objects.select(F.col("contractObjectId").alias("_ref")).unionByName(
        t.plain_objects.select(F.col("id").alias("_ref")))
    return (
        check_references(t.person_objects, "person_objects", "contractId", "contractObjectId", headers)
        .unionByName(check_references(t.plain_objects, "plain_objects", "contractId", "id", headers))
        .unionByName(check_references(t.claims, "claims", "contractObjectId", "id", objects))
        .unionByName(check_references(t.claims, "claims", "contractId", "id", headers))
    )


CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(\"{c}\" AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {t} WHERE \"{c}\" IS NOT NULL GROUP BY 3 HAVING count(*) > 1"
    for t, c in [("contract_headers", "contractId"), ("claims", "id"), ("person_objects", "contractObjectId"),
                 ("plain_objects", "id"), ("offline_objects", "offline_id")]
)

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(\"{k}\" AS VARCHAR) AS row_key FROM {t} WHERE \"{c}\" IS NULL"
    for t, c, k in [("claims", "diagnostic", "id"), ("claims", "amountClaim", "id"),
                    ("person_objects", "peopleName", "contractObjectId"),
                    ("person_objects", "contractObjectStartDate", "contractObjectId")]
)


def _acc(t, c, vals):
    lst = ", ".join(f"'{v}'" for v in vals)
    return (f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(\"{c}\" AS VARCHAR) AS value, count(*) AS occurrences "
            f"FROM {t} WHERE \"{c}\" IS NOT NULL AND CAST(\"{c}\" AS VARCHAR) NOT IN ({lst}) GROUP BY 3")


CHECK_ACCEPTED_SQL = " UNION ALL ".join([
    _acc("person_objects", "objectTable", ["HEALTH", "VEHICLE", "SOCIAL", "MEDICAL"]),
    _acc("plain_objects", "objectTable", ["TRAVEL", "MOTO", "HOUSE"]),
    _acc("offline_objects", "insuranceType", ["HEALTH", "TRAVEL", "MOTO", "VEHICLE", "MEDICAL_SOCIAL", "SOCIAL", "MEDICAL"]),
    _acc("person_objects", "peopleGender", ["0", "1"]),
])

CHECK_REFERENCES_SQL = """
SELECT 'person_objects' AS table_name, 'contractId' AS column_name, "contractObjectId" AS row_key, "contractId" AS missing_value
FROM person_objects WHERE "contractId" IS NOT NULL AND "contractId" NOT IN (SELECT "contractId" FROM contract_headers WHERE "contractId" IS NOT NULL)
UNION ALL
SELECT 'plain_objects', 'contractId', id, "contractId"
FROM plain_objects WHERE "contractId" IS NOT NULL AND "contractId" NOT IN (SELECT "contractId" FROM contract_headers WHERE "contractId" IS NOT NULL)
UNION ALL
SELECT 'claims', 'contractObjectId', id, "contractObjectId"
FROM claims WHERE "contractObjectId" IS NOT NULL AND "contractObjectId" NOT IN (
  SELECT "contractObjectId" FROM person_objects WHERE "contractObjectId" IS NOT NULL
  UNION SELECT id FROM plain_objects WHERE id IS NOT NULL)
UNION ALL
SELECT 'claims', 'contractId', id, "contractId"
FROM claims WHERE "contractId" IS NOT NULL AND "contractId" NOT IN (SELECT "contractId" FROM contract_headers WHERE "contractId" IS NOT NULL)
"""
