"""Upload decisions and reports: gate files, business keys, duplicates, ids, summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StructType
from pyspark.sql.window import Window

from covewise.functions.text import strip_all
from covewise.operators.ordered import first_n, positions
from covewise.operators.validation import preview

KEY_PARTS = ["contract_id", "people_name", "major_name", "provider", "start_date", "end_date", "fee"]


def fee_text(fee: Column) -> Column:
    """A decimal written with at most 6 decimals and no trailing zeros or point."""
    s = F.round(fee, 6).cast("decimal(38,6)").cast("string")
    return F.when(fee.isNull(), None).otherwise(F.regexp_replace(F.regexp_replace(s, r"0+$", ""), r"\.$", ""))


def _trimmed(c: Column) -> Column:
    return strip_all(c)


def key_columns(contract_id, people_name, major_name, provider, journey_start, object_start, contract_start,
                journey_end, object_end, contract_end, fee) -> list[Column]:
    return [
        _trimmed(contract_id).alias("contract_id"), _trimmed(people_name).alias("people_name"),
        _trimmed(major_name).alias("major_name"), _trimmed(provider).alias("provider"),
        F.coalesce(journey_start, F.to_date(object_start), F.to_date(contract_start)).alias("start_date"),
        F.coalesce(journey_end, F.to_date(object_end), F.to_date(contract_end)).alias("end_date"),
        fee_text(fee).alias("fee"),
    ]



def business_keys(offline: DataFrame) -> DataFrame:
    """The seven-part business key of every stored offline record."""
    c = F.col
    return offline.select(
        "offline_id",
        *key_columns(c("contractId"), c("peopleName"), c("majorName"), c("companyProviderName"),
                     c("startDateJourney"), c("contractObjectStartDate"), c("contractStartDate"),
                     c("endDateJourney"), c("contractObjectEndDate"), c("contractEndDate"), c("feeInsurance")),
    )


def upload_keys(validated: DataFrame) -> DataFrame:
    c = F.col
    parts = key_columns(c("contractId"), c("peopleName"), c("majorName"), c("companyProviderName"),
                        c("startDateJourney"), c("contractObjectStartDate"), c("contractStartDate"),
                        c("endDateJourney"), c("contractObjectEndDate"), c("contractEndDate"), c("feeInsurance"))
    keyed = validated.select("*", F.struct(*parts).alias("bk"))
    return keyed.withColumn("bkey", key_hash(F.col("bk")))


def key_hash(key: Column) -> Column:
    return F.sha2(F.to_json(key, {"ignoreNullFields": "false"}), 256)


def key_index(offline: DataFrame) -> DataFrame:
    """``business_key, offline_id``: the hashed key of every stored record."""
    return business_keys(offline).select(key_hash(F.struct(*KEY_PARTS)).alias("business_key"), "offline_id")


def gate_files(validated: DataFrame) -> DataFrame:
    """Rows of files in which any row failed validation (or the file itself failed) are rejected."""
    bad_files = validated.groupBy("upload_id").agg(
        F.count_if((F.col("error_count") > 0) | F.col("layout_error").isNotNull()).alias("_bad_rows"))
    return validated.join(bad_files, "upload_id", "left").withColumn(
        "file_accepted", F.coalesce(F.col("_bad_rows"), F.lit(0)) == 0).drop("_bad_rows")


def flag_existing(keyed: DataFrame, index: DataFrame) -> DataFrame:
    """``existing`` when a row's business key is already stored (``index`` as of :func:`key_index`)."""
    stored = index.select(F.col("business_key").alias("_stored")).distinct()
    return keyed.join(stored, keyed["bkey"] == stored["_stored"], "left").withColumn(
        "existing", F.col("_stored").isNotNull()).drop("_stored")


def flag_repeats(keyed: DataFrame) -> DataFrame:
    """Within one upload, the first row of each business key is new, later ones repeat it.

    The first row is found with an aggregate (``min``), which combines map-side
    even when one key repeats on many rows.
    """
    first = keyed.groupBy("upload_id", "bkey").agg(F.min("sheet_row").alias("_first_row"))
    return keyed.join(first, ["upload_id", "bkey"], "left").withColumn(
        "repeat", F.col("sheet_row") != F.col("_first_row")).drop("_first_row")


def first_upload_wins(decided: DataFrame) -> DataFrame:
    """Of uploads taken in together, only the first inserts a business key; later rows count as ``existing``."""
    first = decided.where("inserted").groupBy("bkey").agg(F.min("upload_id").alias("_first"))
    late = F.coalesce(F.col("upload_id") > F.col("_first"), F.lit(False))
    return decided.join(first, "bkey", "left").withColumns(
        {"existing": F.col("existing") | late, "inserted": F.col("inserted") & ~late}).drop("_first")


def insert_failures(rows: DataFrame, table: StructType, required: list[str], longest: dict[str, int]) -> Column:
    """Errors, as validation writes them, for values that the table to insert into refuses."""
    def failure(field: str, refused: Column, message: str) -> Column:
        return F.when(refused, F.struct(
            F.lit(field).alias("field"), F.lit(field).alias("excel_column"), F.lit("INSERT_FAILED").alias("error_type"),
            F.lit(message).alias("message"), F.col(field).cast("string").alias("current_value")))

    checks = [failure(f, F.col(f).isNull(), f"{f} must have a value") for f in required]
    checks += [failure(f, F.length(f) > n, f"{f} is longer than {n} characters") for f, n in longest.items()]
    checks += [failure(f.name, F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), f"{f.name} is out of range")
               for f in table.fields if f.name in rows.columns and isinstance(f.dataType, (DecimalType, IntegerType))]
    return F.array_compact(F.array(*checks))


def rows_by_status(decided: DataFrame, rows: DataFrame, files: DataFrame) -> DataFrame:
    """Per upload and outcome, the number of its rows; the numbers add up to the rows of the file.

    ``unsupported_file``: the file has no known layout; ``incomplete``: too few values to be a record;
    ``invalid``: breaks a rule; ``refused_file``: valid, but another row of the file is not;
    ``duplicate_stored`` and ``duplicate_in_upload``; ``insert_failed``: the table refused it; ``inserted``.
    """
    outcome = (
        F.when(F.col("error_count") > 0, "invalid").when(~F.col("file_accepted"), "refused_file")
        .when(F.col("existing"), "duplicate_stored").when(F.col("repeat"), "duplicate_in_upload")
        .when(F.col("inserted"), "inserted").otherwise("insert_failed")
    )
    judged = decided.groupBy("upload_id", outcome.alias("status")).agg(F.count(F.lit(1)).alias("row_count"))
    rest = rows.groupBy("upload_id").agg(F.count(F.lit(1)).alias("_all")).join(
        judged.groupBy("upload_id").agg(F.sum("row_count").alias("_judged")), "upload_id", "left").join(
        files.select("upload_id", "error"), "upload_id").select(
        "upload_id", F.when(F.col("error").isNotNull(), "unsupported_file").otherwise("incomplete").alias("status"),
        (F.col("_all") - F.coalesce("_judged", F.lit(0))).alias("row_count")).where(F.col("row_count") > 0)
    return files.select("upload_id", "file_name", "layout").join(judged.unionByName(rest), "upload_id")


def assign_ids(new_rows: DataFrame, stored_max: int) -> DataFrame:
    """Serial ids after ``stored_max``: uploads in id order, rows in sheet order.

    Per-upload counts give each upload's offset (one small row per upload in
    the batch) and a chunked position gives the row's place in its upload, so
    no single task orders a whole file or the whole batch.
    """
    counts = new_rows.groupBy("upload_id").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "upload_id",
        F.coalesce(F.sum("_n").over(Window.orderBy("upload_id").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    placed = positions(new_rows, "upload_id", "sheet_row")
    return (
        placed.join(offsets, "upload_id")
        .withColumn("offline_id", F.lit(stored_max) + F.col("_offset") + F.col("position"))
        .drop("_offset", "position")
    )


def upload_summary(decided: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: totals, rates and a status.

    ``decided`` holds the processed rows with ``error_count``, ``file_accepted``,
    ``existing``, ``repeat`` and ``inserted``; ``files`` lists every upload with
    its layout error and raw row counts.
    """
    c = F.col
    valid = c("error_count") == 0
    dup = valid & (c("existing") | c("repeat"))
    per = decided.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(valid).alias("valid"), F.count_if(~valid).alias("invalid"),
        F.count_if(valid & ~(c("existing") | c("repeat"))).alias("new"), F.count_if(dup).alias("duplicate"),
        F.count_if(c("inserted")).alias("inserted"),
    )
    j = files.join(per, "upload_id", "left").na.fill(0, ["total", "valid", "invalid", "new", "duplicate", "inserted"])
    status = (
        F.when(c("error").isNotNull() | (c("invalid") > 0), "validation_error")
        .when(c("duplicate") > 0, "partial_success")
        .otherwise("success")
    )
    return j.select(
        "upload_id", "file_name", "layout", "error", "rows", "dropped", "total", "valid", "invalid", "new",
        "duplicate", "inserted",
        F.round(F.try_divide(c("valid") * 100.0, c("total")), 1).alias("success_rate"),
        F.round(F.try_divide(c("duplicate") * 100.0, c("valid")), 2).alias("duplicate_rate"),
        status.alias("status"),
    )


def readable(field: Column) -> Column:
    """A field's name in words: ``contractStartDate`` reads ``Contract start date``."""
    words = F.lower(F.regexp_replace(F.regexp_replace(field, "([a-z0-9])([A-Z])", "$1 $2"), "_", " "))
    return F.concat(F.upper(F.substring(words, 1, 1)), F.substring(words, 2, 1 << 30))


def errors_by_field(errors: DataFrame) -> DataFrame:
    """Per file and field: error count, the sheet's header and the first five rows in error.

    Only five rows per group are kept before collecting, so the list stays
    bounded whatever the file size.
    """
    rows = errors.select("upload_id", "field", "excel_column", "sheet_row").dropDuplicates(["upload_id", "field", "sheet_row"])
    first5 = first_n(rows, ["upload_id", "field"], "sheet_row", 5).groupBy("upload_id", "field").agg(
        F.sort_array(F.collect_list("sheet_row")).alias("first_rows"), F.min("excel_column").alias("excel_column"))
    counts = errors.groupBy("upload_id", "field").agg(F.count(F.lit(1)).alias("error_count"))
    return counts.join(first5, ["upload_id", "field"]).select(
        "upload_id", "field", readable(F.col("field")).alias("display_name"), "excel_column", "error_count", "first_rows")


def first_errors(validated: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` invalid rows of each file by sheet row, and whether more exist."""
    bad = validated.where(F.col("error_count") > 0)
    totals = bad.groupBy("upload_id").agg(F.count(F.lit(1)).alias("_invalid"))
    ranked = first_n(bad, ["upload_id"], "sheet_row", n)
    return ranked.join(totals, "upload_id").select(
        "upload_id", "sheet_row", "rank", "error_count", "errors", (F.col("_invalid") > n).alias("has_more"),
        preview().alias("record"))


def page_report(validated: DataFrame, page: int = 1, size: int = 50, term: str | None = None) -> DataFrame:
    """One page of each file's error rows (optionally filtered), ordered by sheet row."""
    bad = validated.where(F.col("error_count") > 0)
    if term:
        bad = bad.where(search_condition(term))
    ranked = positions(bad, "upload_id", "sheet_row")
    lo, hi = (page - 1) * size + 1, page * size
    return ranked.where(F.col("position").between(lo, hi)).select(
        "upload_id", "sheet_row", "position", F.lit(page).alias("page"), "error_count", "errors", preview().alias("record"))


def search_condition(term: str) -> Column:
    t = term.lower()
    rec = None
    for f in ("contractId", "peopleName", "majorName", "programName", "companyProviderName"):
        c = F.coalesce(F.lower(F.col(f)).contains(t), F.lit(False))
        rec = c if rec is None else rec | c
    in_errors = F.exists(F.col("errors"), lambda e: F.lower(e["message"]).contains(t) | F.lower(e["excel_column"]).contains(t))
    return rec | F.coalesce(in_errors, F.lit(False)) | F.col("sheet_row").cast("string").contains(t)


def search_report(validated: DataFrame, term: str) -> DataFrame:
    """Rows whose preview fields or errors contain ``term`` (case-blind)."""
    t = term.lower()
    rec = None
    for f in ("contractId", "peopleName", "majorName", "programName", "companyProviderName"):
        c = F.coalesce(F.lower(F.col(f)).contains(t), F.lit(False))
        rec = c if rec is None else rec | c
    err = F.coalesce(F.exists(F.col("errors"), lambda e: F.lower(e["message"]).contains(t)
                              | F.lower(e["excel_column"]).contains(t)), F.lit(False))
    hit = validated.where(rec | err | F.col("sheet_row").cast("string").contains(t))
    return hit.select("upload_id", "sheet_row", "contractId", "peopleName", "majorName", "programName",
                      rec.alias("in_record"), err.alias("in_errors"), "error_count")
