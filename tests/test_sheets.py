import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from covewise import jobs
from covewise.functions import cells as cl
from covewise.functions import codes
from covewise.operators import sheets
from covewise.sources.tables import SHEET_ROWS
from tests.compare import assert_same

CASES = [
    ("detect_layout", jobs.detect_layout, sheets.DETECT_LAYOUT_SQL),
    ("repair_phones", jobs.repair_phones, sheets.REPAIR_PHONES_SQL),
    ("clean_identifiers", jobs.clean_identifiers, sheets.CLEAN_IDENTIFIERS_SQL),
    ("extract_counts", jobs.extract_counts, sheets.EXTRACT_COUNTS_SQL),
    ("standardize_amounts", jobs.standardize_amounts, sheets.STANDARDIZE_AMOUNTS_SQL),
    ("fill_merged_cells", jobs.fill_merged_cells, sheets.FILL_MERGED_CELLS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, base_dir, duck, name, job, sql):
    assert_same(job(spark, base_dir), duck, sql)


def sheet(spark, file_name, rows, upload_id=7, override=None):
    """Rows of one made-up upload: each row is a list of (header, kind, text)."""
    data = [(upload_id, file_name, i + 2, [dict(header=h, kind=k, text=t) for h, k, t in cells], override,
             "tester@example.invalid", dt.datetime(2024, 7, 1, 9, 0)) for i, cells in enumerate(rows)]
    return spark.createDataFrame(data, SHEET_ROWS)


def _one(spark, col, *values):
    df = spark.createDataFrame([tuple(v) for v in values], ", ".join(f"c{i} string" for i in range(len(values[0]))))
    return [r[0] for r in df.select(col).collect()]


def test_amount_cases(spark):
    got = _one(spark, cl.amount(F.col("c0"), F.col("c1"), F.col("c2")),
               ("text", "1.250.000,50", "HEALTH"), ("number", "66.0", "HEALTH"), ("text", "66", "HEALTH"),
               ("text", "66", "MEDICAL_SOCIAL"), ("text", "  ", "HEALTH"), ("text", "150,000 VNĐ", "TRAVEL"))
    assert got == [Decimal("1250000.50"), Decimal("66000.00"), Decimal("66.00"), Decimal("66000.00"), None, None]


def test_salvaged_vehicle_dates(spark):
    got = _one(spark, cl.salvage_date(F.col("c0"), F.col("c1")),
               ("text", "21/1/2/2024"), ("text", "21/12/24"), ("text", "21-12-2024 08:30"), ("text", "2024-12-21"),
               ("date", "2024-12-21 00:00:00"), ("text", "31/02/2024"), ("text", "soon"))
    assert got == [dt.date(2024, 12, 21)] * 5 + [None, None]


def test_sheet_dates_day_first(spark):
    got = _one(spark, cl.sheet_date(F.col("c0"), F.col("c1")),
               ("text", "5/8/2024"), ("text", "2024-08-05 10:00"), ("text", "17/07/24"), ("text", "31/02/2024"))
    assert got == [dt.date(2024, 8, 5), dt.date(2024, 8, 5), None, None]


def test_time_of_day_and_timestamps(spark):
    got = _one(spark, cl.date_at_time(F.lit(dt.date(2024, 3, 1)), F.col("c0")), ("08:30",), ("25:00",), ("",))
    assert [str(x) for x in got] == ["2024-03-01 08:30:00", "2024-03-01 00:00:00", "2024-03-01 00:00:00"]


def test_counts_durations_phones_identifiers(spark):
    assert _one(spark, cl.positive_count(F.col("c0")), ("12 tháng",), ("0",), ("-",), ("5.0",)) == [12, None, None, 5]
    assert _one(spark, cl.duration_days(F.col("c0")), ("1 năm",), ("6 tháng",), ("30 ngày",), ("12 tháng",)) == [365, 180, 30, 360]
    assert _one(spark, cl.phone_digits(F.col("c0")), ("912345678.0",), ("091-234-5678",), ("+84912345678",)) == \
        ["0912345678", "0912345678", "84912345678"]
    assert _one(spark, cl.identifier(F.col("c0"), F.col("c1"), F.col("c2")), ("text", "51a-123.45", "plate")) == ["51A-12345"]


def test_label_codes(spark):
    g = _one(spark, codes.gender_code(F.col("c0"), F.col("c1")), ("nam", "HEALTH"), ("F", "HEALTH"), ("female", "HEALTH"),
             ("Nũ", "HEALTH"), ("nu", "MEDICAL_SOCIAL"), ("male", "MEDICAL_SOCIAL"))
    assert g == [1, 0, 0, 0, 0, None]
    r = _one(spark, codes.relationship_code(F.col("c0"), F.col("c1")), ("MẸ", "HEALTH"), ("chị gái", "HEALTH"),
             ("Con đẻ", "HEALTH"), ("employee", "HEALTH"), ("Con đẻ", "MEDICAL_SOCIAL"), ("con", "MEDICAL_SOCIAL"))
    assert r == [1, 3, 4, 8, None, 4]
    assert _one(spark, codes.status_code(F.col("c0")), ("Đã duyệt",), ("2",), ("xong",)) == [1, 2, None]


def test_detect_layout_cases(spark):
    rows = sheet(spark, "MOTO_q1.xlsx", [[("Số hợp đồng", "text", "X")]], 1).unionByName(
        sheet(spark, "xe_oto.xlsx", [[("Số GCN", "text", "Y")]], 2)).unionByName(
        sheet(spark, "report.xlsx", [[("A", "text", "Z")]], 3)).unionByName(
        sheet(spark, "health.csv", [[("A", "text", "Z")]], 4))
    got = {r.upload_id: (r.layout, r.error) for r in sheets.detect_layout(rows).collect()}
    assert got == {1: ("MOTO", None), 2: ("VEHICLE", None), 3: (None, "UNKNOWN_LAYOUT"), 4: ("HEALTH", "UNSUPPORTED_FILE")}


def test_fill_merged_cells_down_then_up(spark):
    values = [None, "A", None, "B", None]
    rows = [[("Channel", "text", v)] if v else [("Số hợp đồng", "text", f"C{i}")] for i, v in enumerate(values)]
    raw = sheets.map_headers(sheet(spark, "MOTO_1.xlsx", rows))
    got = [r.channel for r in sheets.fill_merged_cells(raw).orderBy("sheet_row").collect()]
    assert got == ["A", "A", "A", "B", "B"]


def test_drop_incomplete_rows(spark):
    rows = [
        [("Số hợp đồng", "text", "C1"), ("TỔNG PHÍ BẢO HIỂM", "number", "100000.0")],
        [("Số hợp đồng", "text", "C2"), ("TỔNG PHÍ BẢO HIỂM", "number", "100000.0"), ("NGÀY BẮT ĐẦU", "text", " ")],
        [],
    ]
    got = sheets.drop_incomplete_rows(sheets.map_headers(sheet(spark, "moto.xlsx", rows))).collect()[0]
    assert (got.rows, got.kept, got.dropped) == (3, 1, 2)
