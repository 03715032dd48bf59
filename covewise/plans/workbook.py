"""The partner spreadsheet flow, for all five layouts at once.

rows → layout → header map → merged-cell fill → completeness → per-layout
repairs → validation → file gate → business keys → stored and in-upload
duplicates → serial ids → append → per-file summary.

Every step is a DataFrame transformation over all uploaded files together;
files are told apart by ``upload_id``, never processed one by one.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covewise.functions.literals import literal_map
from covewise.operators import ingest
from covewise.operators import sheets as sh
from covewise.operators.cleaning import CLEAN_COLUMNS, clean_sheet
from covewise.operators.layouts import HEADER_MAPS
from covewise.operators.validation import validate, validation_errors
from covewise.operators.vocabulary import Vocabulary
from covewise.plans.offline_table import OfflineTable
from covewise.session import ensure_checkpoint_dir
from covewise.sources.tables import OFFLINE_OBJECTS

# What the offline table demands of a record beyond its column types.
REQUIRED_TO_INSERT = ["insuranceType", "contractId"]
LONGEST = {"insuranceType": 50, "peoplePhone": 15, "payerPhone": 15}


def prepare(rows: DataFrame, vocab: Vocabulary, raw: DataFrame | None = None, custom: CustomLayout | None = None) -> DataFrame:
    """Cleaned and validated rows of every supported file (persisted: several steps reuse it).

    ``raw`` may pass the already mapped rows (:func:`sheets.map_headers`).
    """
    raw = raw if raw is not None else _cut(sh.map_headers(rows))
    raw = raw.where(F.col("layout").isNotNull() & F.col("layout_error").isNull())
    filled = sh.fill_merged_cells(raw)
    complete = filled if custom else filled.where(sh.is_complete(filled))
    clean = clean_sheet(complete, vocab)
    validated = custom.validate(clean) if custom else validate(clean, vocab)
    return _cut(custom.after(validated) if custom and custom.after else validated)


def _cut(df: DataFrame) -> DataFrame:
    """Materialize into the shared checkpoint folder and continue from there.

    The cleaned and validated rows are read by several later steps; cutting
    the lineage here keeps those steps from re-planning the whole parse.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def file_table(rows: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Every upload with its layout, error and raw and dropped row counts."""
    raw = raw if raw is not None else sh.map_headers(rows)
    counts = sh.drop_incomplete_rows(raw)
    files = sh.detect_layout(rows)
    return files.join(counts, "upload_id", "left")


@dataclass
class IngestResult:
    rows: DataFrame
    files: DataFrame
    decided: DataFrame
    appended: DataFrame

    @property
    def errors(self) -> DataFrame:
        """Every error of every row, with those of inserts that the table refused."""
        refused = self.decided.where(accepted() & (F.size("failures") > 0)).withColumns(
            {"errors": F.col("failures"), "error_count": F.size("failures")})
        return validation_errors(self.decided).unionByName(validation_errors(refused))

    @property
    def summary(self) -> DataFrame:
        return ingest.upload_summary(self.decided, self.files)

    @property
    def by_status(self) -> DataFrame:
        return ingest.rows_by_status(self.decided, self.rows, self.files)


def accepted() -> Column:
    """Valid rows of accepted files that nothing stored or earlier in the upload repeats."""
    return (F.col("error_count") == 0) & F.col("file_accepted") & ~F.col("existing") & ~F.col("repeat")


def decide(validated: DataFrame, index: DataFrame) -> DataFrame:
    """Gate files, look business keys up in ``index`` and mark the rows to insert."""
    keyed = ingest.upload_keys(ingest.gate_files(validated))
    flagged = ingest.flag_repeats(ingest.flag_existing(keyed, index))
    failures = ingest.insert_failures(flagged, OFFLINE_OBJECTS, REQUIRED_TO_INSERT, LONGEST)
    return flagged.withColumn("failures", failures).withColumn("inserted", accepted() & (F.size("failures") == 0))


def offline_rows(decided: DataFrame, stored_max: int, created_by: str = "upload") -> DataFrame:
    """Accepted rows in the offline table's shape, with serial ids after ``stored_max``, their key and origin."""
    new = ingest.assign_ids(decided.where(F.col("inserted")), stored_max)
    given = {
        "createdAt": F.col("uploaded_at"),
        "createdBy": F.coalesce(F.col("uploaded_by"), F.lit(created_by)),
        "modifiedDate": F.col("uploaded_at"),
        "licensePlates": F.coalesce(F.col("licensePlates"), F.col("licensePlate")),
    }
    cols = [(given[f.name] if f.name in given else F.col(f.name) if f.name in new.columns else F.lit(None))
            .cast(f.dataType).alias(f.name) for f in OFFLINE_OBJECTS.fields]
    return new.select(*cols, F.col("bkey").alias("business_key"), "upload_id", "sheet_row")


def ingest_workbooks(rows: DataFrame, table: OfflineTable, vocab: Vocabulary, custom: CustomLayout | None = None) -> IngestResult:
    """Run the whole flow and append the accepted rows to the offline table.

    Rows of one upload with the same sheet row are copies and count once. Taking an upload in again inserts nothing.
    """
    rows = rows.dropDuplicates(["upload_id", "sheet_row"])
    raw = sh.map_headers(rows)
    raw = _cut(custom.before(raw) if custom and custom.before else raw)
    index = table.index()
    decided = _cut(ingest.first_upload_wins(decide(prepare(rows, vocab, raw, custom), index)))
    last = index.agg(F.max("offline_id")).first()[0] or 0
    return IngestResult(rows, file_table(rows, raw), decided, table.append(offline_rows(decided, last)))


# -- user-defined layouts ------------------------------------------------------------------


@dataclass
class CustomLayout:
    """A user's own sheet, told as data.

    ``headers`` maps its headers to fields of ``like``, the built-in layout whose cleaning it shares;
    ``required`` fields must hold a readable value. ``rules`` are ``(field, failing condition, error type,
    message)`` over the cleaned columns and stand in place of the built-in rules. ``before`` changes or
    drops mapped rows, whose fields are the cells; ``after`` changes validated rows.
    """

    name: str
    like: str
    headers: dict[str, str]
    required: list[str]
    rules: list[tuple[str, Callable[[], Column], str, str]]
    before: Callable[[DataFrame], DataFrame] | None = None
    after: Callable[[DataFrame], DataFrame] | None = None

    def take(self, rows: DataFrame) -> DataFrame:
        """Rows of the uploads that have a column for every required field, under the built-in layout's headers.

        Rows without any of the user's columns are left out.
        """
        builtin = {field: header for header, field in reversed(HEADER_MAPS[self.like].items())}
        unknown = sorted(set(self.headers.values()) - set(builtin))
        if unknown:
            raise ValueError(f"{self.like} sheets have no {', '.join(unknown)}")
        fields = literal_map(self.headers)
        found = rows.select("upload_id", F.explode("cells.header").alias("header")).select(
            "upload_id", F.try_element_at(fields, F.col("header")).alias("field")).where(F.col("field").isin(*self.required))
        complete = found.distinct().groupBy("upload_id").count().where(F.col("count") == len(set(self.required)))
        renamed = literal_map({header: builtin[field] for header, field in self.headers.items()})
        cells = F.transform("cells", lambda c: F.struct(
            F.try_element_at(renamed, c["header"]).alias("header"), c["kind"].alias("kind"), c["text"].alias("text")))
        taken = rows.join(complete, "upload_id", "left_semi").withColumns({
            "cells": F.filter(cells, lambda c: c["header"].isNotNull()), "layout_override": F.lit(self.like)})
        return _cut(taken.where(F.size("cells") > 0))

    def validate(self, clean: DataFrame) -> DataFrame:
        header = {field: h for h, field in reversed(self.headers.items())}

        def error(field: str, failed: Column, kind: str, message: str) -> Column:
            return F.when(F.coalesce(failed, F.lit(False)), F.struct(
                F.lit(field).alias("field"), F.lit(header.get(field, field)).alias("excel_column"),
                F.lit(kind).alias("error_type"), F.lit(message).alias("message"),
                F.col(field).cast("string").alias("current_value")))

        checks = [error(f, F.col(f).isNull(), "MISSING", f"{header[f]} is required") for f in self.required]
        checks += [error(f, failed(), kind, message) for f, failed, kind, message in self.rules]
        return clean.withColumn("errors", F.array_compact(F.array(*checks))).withColumn("error_count", F.size("errors"))


def ingest_custom_layout(rows: DataFrame, layout: CustomLayout, table: OfflineTable, vocab: Vocabulary) -> IngestResult:
    """The whole flow, from mapping to append, for every upload that has the user's headers."""
    result = ingest_workbooks(layout.take(rows), table, vocab, layout)
    return replace(result, files=result.files.withColumns(
        {"layout": F.lit(layout.name), "kept": F.col("rows"), "dropped": F.lit(0)}))


__all__ = ["prepare", "decide", "ingest_workbooks", "IngestResult", "CustomLayout", "ingest_custom_layout",
           "offline_rows", "file_table", "CLEAN_COLUMNS"]
