"""Uploaded spreadsheet rows: layout, header mapping, merged cells, completeness.

Input rows are ``(upload_id, file_name, sheet_row, cells, layout_override, ...)``
where ``cells`` is the row's list of ``(header, kind, text)``. Header mapping
is row-local (array functions over ``cells``), so it never shuffles; only the
merged-cell fill orders rows within a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covewise.functions import cells as cl
from covewise.functions.literals import literal_map
from covewise.functions.text import strip_all
from covewise.operators.layouts import HEADER_MAPS, LAYOUT_KEYWORDS, all_fields
from covewise.operators.ordered import fill_down_up

FIELDS = all_fields()
FILL_FIELDS = {
    "major_name": "majorName", "provider": "companyProviderName",
    "payment": "termsFeePaymentMethod", "channel": "programCodeMiningChannel",
}
COMPLETENESS_FIELDS = ["payment_date", "feeInsurance", "contractStartDate", "contractObjectStartDate",
                       "payerPhone", "peoplePhone"]
_SEP = "\u0001"


def layout_of(file_name: Column, override: Column) -> Column:
    """The override, else the first layout whose keyword occurs in the lower-cased name."""
    name = F.lower(file_name)
    detected = None
    for layout, words in LAYOUT_KEYWORDS:
        cond = None
        for w in words:
            c = name.contains(w)
            cond = c if cond is None else cond | c
        detected = F.when(cond, layout) if detected is None else detected.when(cond, layout)
    return F.coalesce(override, detected)


def layout_error(file_name: Column, layout: Column) -> Column:
    name = F.lower(file_name)
    supported = name.endswith(".xlsx") | name.endswith(".xls")
    return F.when(~supported, "UNSUPPORTED_FILE").when(layout.isNull(), "UNKNOWN_LAYOUT")


def with_layout(rows: DataFrame) -> DataFrame:
    layout = layout_of(F.col("file_name"), F.col("layout_override"))
    return rows.withColumn("layout", layout).withColumn("layout_error", layout_error(F.col("file_name"), F.col("layout")))


def detect_layout(rows: DataFrame) -> DataFrame:
    """One row per upload: its file name, layout and error (if any)."""
    files = rows.select("upload_id", "file_name", "layout_override").dropDuplicates(["upload_id"])
    return with_layout(files).select("upload_id", "file_name", "layout", F.col("layout_error").alias("error"))


def _header_field_map() -> Column:
    return literal_map({layout + _SEP + header: field
                        for layout, m in HEADER_MAPS.items() for header, field in m.items()})


# Field categories: each decides which parser reads the cell.
DATE_FIELDS = ["peopleDob", "payerDob", "payment_date", "contractStartDate", "contractEndDate", "startDateJourney",
               "endDateJourney", "issue_date", "upload_date", "modifiedAt", "contractObjectStartDate",
               "contractObjectEndDate"]
MONEY_FIELDS = ["feeInsurance", "amountPay", "feeMainBenefit", "feeSideBenefit", "feeAdjustment", "vehicleValue"]
PHONE_FIELDS = ["peoplePhone", "payerPhone", "leadPhone", "customerPhone"]
ID_KINDS = {"peopleLicense": "identity", "payerLicense": "identity", "socialId": "identity",
            "licensePlates": "plate", "licensePlate": "plate", "chassisNumber": "chassis", "engineNumber": "engine"}
COUNT_FIELDS = ["contractPeriodValue", "seatNumber", "journey_days"]
TIME_FIELDS = ["start_time", "end_time"]


ROW_COLUMNS = ["upload_id", "file_name", "sheet_row", "layout", "layout_error", "uploaded_by", "uploaded_at", "n_cells"]


def _readings(cells: Column, layout: Column) -> Column:
    """Every typed reading that a cell's field needs, for an array of cells that have a field.

    Readings: ``t`` stripped text (NULL when blank), ``d`` date, ``n`` amount,
    ``s`` cleaned digits or identifier, ``i`` integer (count, duration, year
    or seconds of the day). Normalized texts are kept in the array between two
    steps, so that each is computed once.
    """
    id_kinds, vehicle = literal_map(ID_KINDS), layout == "VEHICLE"

    def normalize(c: Column) -> Column:
        text, field = c["text"], c["field"]
        return F.struct(
            field.alias("field"), c["kind"].alias("kind"), text.alias("text"), c["header"].alias("header"),
            strip_all(F.when(c["kind"] == "number", cl.drop_point_zero(text)).otherwise(text)).alias("plain"),
            F.when(field.isin(*DATE_FIELDS) & vehicle, cl.salvage_text(text)).alias("date_text"),
            F.when(field.isin(*DATE_FIELDS) & vehicle, F.split(cl.salvage_text(text), "/")).alias("date_parts"),
            F.when(field.isin(*MONEY_FIELDS), cl.amount_text(text)).alias("money_text"),
            F.try_element_at(id_kinds, field).alias("id_kind"),
        )

    def read(c: Column) -> Column:
        kind, text, field = c["kind"], c["text"], c["field"]
        date = F.when(field.isin(*DATE_FIELDS), F.when(
            vehicle, cl.salvage_from(kind, text, c["date_text"], c["date_parts"])).otherwise(cl.sheet_date(kind, text)))
        integer = (
            F.when(field.isin(*COUNT_FIELDS), cl.positive_count(text))
            .when(field == "insurance_days", cl.duration_days(text))
            .when(field == "manufactureYear", F.floor(cl.first_number(text)).try_cast("int"))
            .when(field.isin(*TIME_FIELDS), cl.time_of_day(text))
        )
        digits = F.when(field.isin(*PHONE_FIELDS), cl.phone_digits(text)).when(
            c["id_kind"].isNotNull(), cl.identifier(kind, text, c["id_kind"]))
        return F.struct(
            kind.alias("kind"), text.alias("text"), c["header"].alias("header"),
            F.when(c["plain"] != "", c["plain"]).alias("t"), date.alias("d"),
            F.when(field.isin(*MONEY_FIELDS), cl.amount_from(kind, text, c["money_text"], layout)).alias("n"),
            digits.alias("s"), integer.alias("i"),
        )

    return F.transform(F.transform(cells, normalize), read)


def map_headers(rows: DataFrame) -> DataFrame:
    """One wide raw record per sheet row: each field is a struct of the cell and its readings.

    Cells are mapped and parsed by array functions inside their row, so nothing
    is shuffled. When two headers of a layout map to one field, the first in the
    row wins.
    """
    with_l = with_layout(rows) if "layout" not in rows.columns else rows
    fields = _header_field_map()
    named = F.transform("cells", lambda c: F.struct(
        F.try_element_at(fields, F.concat(F.col("layout"), F.lit(_SEP), c["header"])).alias("field"),
        c["kind"].alias("kind"), c["text"].alias("text"), c["header"].alias("header")))
    known = with_l.select(
        *[c for c in ROW_COLUMNS if c != "n_cells"], F.coalesce(F.size("cells"), F.lit(0)).alias("n_cells"),
        F.filter(named, lambda c: c["field"].isNotNull()).alias("_known"),
    )
    read = known.select(*ROW_COLUMNS, F.col("_known.field").alias("_fields"), _readings(F.col("_known"), F.col("layout")).alias("_cells"))
    return read.select(*ROW_COLUMNS, *[
        F.get("_cells", (F.array_position("_fields", F.lit(f)) - 1).cast("int")).alias(f) for f in FIELDS])


def cells_long(rows: DataFrame) -> DataFrame:
    """One row per cell, with the row's layout (a narrow explode, no shuffle)."""
    with_l = with_layout(rows) if "layout" not in rows.columns else rows
    return with_l.select(
        "upload_id", "file_name", "sheet_row", "layout", F.posexplode("cells").alias("pos", "c")
    ).select("upload_id", "file_name", "sheet_row", "layout", "pos", "c.header", "c.kind", "c.text")


def fill_merged_cells(raw: DataFrame) -> DataFrame:
    """Fill merged line, provider, payment and channel cells down, then up, within each file.

    Adds ``major_name``, ``provider``, ``payment`` and ``channel`` (texts as
    given). The fill is chunked by sheet row, so one very large file is still
    spread over many tasks.
    """
    texts = raw.select("*", *[F.col(field)["text"].alias(f"_src_{name}") for name, field in FILL_FIELDS.items()])
    filled = fill_down_up(texts, "upload_id", "sheet_row", {name: f"_src_{name}" for name in FILL_FIELDS})
    return filled.drop(*[f"_src_{name}" for name in FILL_FIELDS])


def is_complete(raw: DataFrame) -> Column:
    present = sum(F.col(f).isNotNull().cast("int") for f in COMPLETENESS_FIELDS)
    return (F.col("n_cells") > 0) & F.col("contractId").isNotNull() & (present >= 2)


def drop_incomplete_rows(raw: DataFrame) -> DataFrame:
    """Per upload: all rows, rows complete enough to process, and rows dropped."""
    return raw.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_complete(raw)).alias("kept"),
    ).withColumn("dropped", F.col("rows") - F.col("kept"))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL for the per-cell jobs; the tests compare with these.

_WS_SQL = r"[\s\p{Z}\x1c-\x1f\x85]"


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"


def _layout_case_sql() -> str:
    whens = []
    for layout, words in LAYOUT_KEYWORDS:
        cond = " OR ".join(f"contains(lower(file_name), '{w}')" for w in words)
        whens.append(f"WHEN {cond} THEN '{layout}'")
    return "coalesce(layout_override, CASE " + " ".join(whens) + " END)"


FILES_SQL = f"""
SELECT upload_id, any_value(file_name) AS file_name, any_value(layout_override) AS layout_override,
  {_layout_case_sql().replace('file_name', 'any_value(file_name)').replace('layout_override', 'any_value(layout_override)')} AS layout
FROM sheet_rows GROUP BY upload_id
"""

DETECT_LAYOUT_SQL = f"""
SELECT upload_id, file_name, layout,
  CASE WHEN NOT (ends_with(lower(file_name), '.xlsx') OR ends_with(lower(file_name), '.xls')) THEN 'UNSUPPORTED_FILE'
       WHEN layout IS NULL THEN 'UNKNOWN_LAYOUT' END AS error
FROM ({FILES_SQL})
"""

CELLS_SQL = f"""
SELECT s.upload_id, s.sheet_row, f.layout, c.header AS header, c.kind AS kind, c.text AS text
FROM (SELECT upload_id, sheet_row, unnest(cells) AS c FROM sheet_rows) s
JOIN ({FILES_SQL}) f USING (upload_id)
"""

REPAIR_PHONES_SQL = f"""
WITH c AS ({CELLS_SQL}),
d AS (SELECT *, regexp_replace(regexp_replace(text, '\\.0$', ''), '[^0-9]', '', 'g') AS digits FROM c
      WHERE {" OR ".join(f"contains(header, '{p}')" for p in ["điện thoại", "ĐIỆN THOẠI", "ĐIẸN THOẠI", "Điện thoại", "SĐT", "Phone"])})
SELECT upload_id, sheet_row, header, text AS raw,
  CASE WHEN digits = '' THEN NULL WHEN length(digits) = 9 THEN '0' || digits ELSE digits END AS phone
FROM d
"""

_ID_HEADERS = {"BIỂN SỐ XE": "plate", "Biển số": "plate", "SỐ KHUNG": "chassis", "Số Khung": "chassis",
               "SỐ MÁY": "engine", "Số Máy": "engine", "CCCD": "identity", "CCCD.1": "identity",
               "CCCD/Passport": "identity", "Passport": "identity", "Mã BHXH": "identity"}

CLEAN_IDENTIFIERS_SQL = f"""
WITH c AS ({CELLS_SQL}),
k AS (SELECT *, CASE WHEN starts_with(header, 'CCCD/CMND/') THEN 'identity'
                {" ".join(f"WHEN header = '{h}' THEN '{k}'" for h, k in _ID_HEADERS.items())} END AS kind_of_id,
             CASE WHEN kind = 'number' THEN regexp_replace(text, '\\.0$', '') ELSE text END AS t FROM c),
o AS (SELECT *, CASE WHEN kind_of_id = 'plate' THEN regexp_replace(upper(t), '[^A-Z0-9-]', '', 'g')
                     WHEN kind_of_id IN ('chassis', 'engine') THEN regexp_replace(upper(t), '[^A-Z0-9]', '', 'g')
                     ELSE regexp_replace(t, '[^A-Za-z0-9]', '', 'g') END AS out FROM k WHERE kind_of_id IS NOT NULL)
SELECT upload_id, sheet_row, header, kind_of_id, text AS raw, CASE WHEN out = '' THEN NULL ELSE out END AS cleaned FROM o
"""

EXTRACT_COUNTS_SQL = f"""
WITH c AS ({CELLS_SQL}),
n AS (SELECT *, CAST(floor(TRY_CAST(nullif(regexp_extract(text, '(\\d+(\\.\\d+)?)', 1), '') AS DECIMAL(38,10))) AS INTEGER) AS cnt
      FROM c WHERE (header = 'Số chỗ ngồi' AND layout = 'VEHICLE') OR (header = 'SỐ NĂM' AND layout = 'MOTO')
                OR (header = 'Số ngày' AND layout = 'TRAVEL'))
SELECT upload_id, sheet_row, header, text AS raw, CASE WHEN cnt > 0 THEN cnt END AS count FROM n
"""

_MONEY_HEADERS = ["Phí bảo hiểm", "Phí Bảo hiểm", "Số tiền\nthanh toán", "Phí điều chỉnh", "TỔNG PHÍ BẢO HIỂM",
                  "PHÍ BẢO HIỂM TNDS BẮT BUỘC", "PHÍ BẢO HIỂM TAI NẠN NNTX", "Số tiền", "Giá trị xe"]

STANDARDIZE_AMOUNTS_SQL = f"""
WITH c AS ({CELLS_SQL}),
p AS (SELECT *, TRY_CAST(text AS DOUBLE) AS num,
        replace(replace({_strip_sql('text')}, '.', ''), ',', '.') AS t FROM c
      WHERE layout IS NOT NULL AND header IN ({", ".join(chr(39) + h.replace(chr(10), "' || chr(10) || '") + chr(39) for h in _MONEY_HEADERS)})),
v AS (SELECT *, CASE WHEN regexp_full_match(t, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(t AS DECIMAL(38,10)) END AS txt FROM p)
SELECT upload_id, sheet_row, header, kind, text AS raw,
  CAST(round(CASE WHEN kind = 'number' THEN CASE WHEN num > 0 AND num < 1000 THEN CAST(num AS DECIMAL(38,10)) * 1000 ELSE CAST(num AS DECIMAL(38,10)) END
             WHEN layout = 'MEDICAL_SOCIAL' THEN CASE WHEN txt > 0 AND txt < 1000 THEN txt * 1000 ELSE txt END
             ELSE txt END, 2) AS DECIMAL(20,2)) AS amount
FROM v
"""


def _fill_source(headers: list[str], layouts: list[str] | None) -> str:
    cond = " OR ".join(f"c.header = {chr(39)}{h.replace(chr(10), chr(39) + ' || chr(10) || ' + chr(39))}{chr(39)}" for h in headers)
    lay = f" AND f.layout IN ({', '.join(repr(x) for x in layouts)})" if layouts else ""
    return f"(SELECT c.text FROM (SELECT unnest(s.cells) AS c) WHERE ({cond}){lay} LIMIT 1)"


FILL_MERGED_CELLS_SQL = f"""
WITH r AS (
  SELECT s.upload_id, s.sheet_row,
    {_fill_source(["Sản phẩm"], ["HEALTH", "MOTO", "VEHICLE"])} AS m1,
    {_fill_source(["Loại sản phẩm"], ["MEDICAL_SOCIAL"])} AS m2,
    {_fill_source(["Nhà bảo hiểm", "Đối tác nhà BH", "Đối tác nhà bảo hiểm", "Đối tác NBH"], None)} AS pv,
    {_fill_source(["Hình thức \nthanh toán", "Hình thức thanh toán"], None)} AS pm,
    {_fill_source(["Channel"], None)} AS ch
  FROM sheet_rows s JOIN ({FILES_SQL}) f USING (upload_id) WHERE f.layout IS NOT NULL),
v AS (SELECT upload_id, sheet_row, coalesce(m1, m2) AS major_name, pv AS provider, pm AS payment, ch AS channel FROM r)
SELECT upload_id, sheet_row,
  coalesce(last_value(major_name IGNORE NULLS) OVER w, first_value(major_name IGNORE NULLS) OVER u) AS major_name,
  coalesce(last_value(provider IGNORE NULLS) OVER w, first_value(provider IGNORE NULLS) OVER u) AS provider,
  coalesce(last_value(payment IGNORE NULLS) OVER w, first_value(payment IGNORE NULLS) OVER u) AS payment,
  coalesce(last_value(channel IGNORE NULLS) OVER w, first_value(channel IGNORE NULLS) OVER u) AS channel
FROM v
WINDOW w AS (PARTITION BY upload_id ORDER BY sheet_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       u AS (PARTITION BY upload_id ORDER BY sheet_row ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""
