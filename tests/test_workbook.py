import datetime as dt

import pytest
from pyspark.sql import functions as F

from covewise.operators import ingest
from covewise.operators.vocabulary import Vocabulary
from covewise.plans import workbook as wb
from covewise.plans.offline_table import OfflineTable
from covewise.session import new_run_dir
from covewise.sources.tables import OFFLINE_OBJECTS, SHEET_ROWS, read_table


@pytest.fixture(scope="module")
def vocab(spark, base_dir):
    return Vocabulary.from_table(read_table(spark, base_dir, "vocab_terms"))


def moto_row(i, contract=None, start="1/2/2024", end="31/1/2025"):
    """A made-up MOTO row that passes every rule."""
    return [
        ("Số hợp đồng", "text", contract or f"XM{i:09d}"), ("Đối tác nhà bảo hiểm", "text", "Phu An"),
        ("Code sale", "text", "S1"), ("Chương trình", "text", "Moto Liability"), ("Channel", "text", "WEB"),
        ("Hình thức thanh toán", "text", "Tiền mặt"), ("TỔNG PHÍ BẢO HIỂM", "number", "500000.0"),
        ("BIỂN SỐ XE", "text", f"51A-{i:05d}"), ("SỐ KHUNG", "text", f"RL{i:07d}"),
        ("TÊN KHÁCH HÀNG", "text", f"Nguyen Van {i}"), ("SỐ ĐIỆN THOẠI", "text", f"09{i:08d}"),
        ("Email", "text", f"user{i}@example.invalid"), ("PHÍ BẢO HIỂM TNDS BẮT BUỘC", "number", "66000.0"),
        ("NGÀY BẮT ĐẦU", "text", start), ("NGÀY KẾT THÚC", "text", end),
    ]


def upload(spark, file_name, rows, upload_id):
    data = [(upload_id, file_name, i + 2, [dict(header=h, kind=k, text=t) for h, k, t in cells], None,
             "tester@example.invalid", dt.datetime(2024, 7, 1, 9, 0)) for i, cells in enumerate(rows)]
    return spark.createDataFrame(data, SHEET_ROWS)


def empty_offline(spark):
    return OfflineTable(spark, new_run_dir(spark, "offline"), spark.createDataFrame([], OFFLINE_OBJECTS))


def test_one_bad_row_rejects_the_whole_file(spark, vocab):
    rows = [moto_row(i) for i in range(99)] + [moto_row(99, contract="  ")]
    res = wb.ingest_workbooks(upload(spark, "moto_a.xlsx", rows, 1), empty_offline(spark), vocab)
    s = res.summary.collect()[0]
    assert (s.valid, s.invalid, s.inserted, s.status) == (99, 1, 0, "validation_error")
    assert res.appended.count() == 0


def test_repeats_in_upload_are_duplicates(spark, vocab):
    rows = [moto_row(i) for i in range(85)] + [moto_row(i) for i in range(15)]
    res = wb.ingest_workbooks(upload(spark, "moto_b.xlsx", rows, 2), empty_offline(spark), vocab)
    s = res.summary.collect()[0]
    assert (s.valid, s.new, s.duplicate, s.inserted) == (100, 85, 15, 85)
    assert s.duplicate_rate == 15.0 and s.status == "partial_success"
    ids = sorted(r.offline_id for r in res.appended.collect())
    assert ids == list(range(1, 86))


def test_taking_an_upload_in_again_inserts_nothing_and_ids_continue(spark, vocab):
    table = empty_offline(spark)
    rows = [moto_row(i) for i in range(10)]
    assert wb.ingest_workbooks(upload(spark, "moto_c.xlsx", rows, 3), table, vocab).appended.count() == 10
    again = wb.ingest_workbooks(upload(spark, "moto_c.xlsx", rows, 3), table, vocab)
    s = again.summary.collect()[0]
    assert (s.valid, s.duplicate, s.inserted) == (10, 10, 0)
    # two more uploads together: both hold row 10, the first of them inserts it
    both = upload(spark, "moto_d.xlsx", [moto_row(10), moto_row(11)], 5).unionByName(
        upload(spark, "moto_e.xlsx", [moto_row(12), moto_row(10), moto_row(0)], 6))
    res = wb.ingest_workbooks(both.unionByName(both), table, vocab)  # every row twice
    assert {(r.upload_id, r.status): r.row_count for r in res.by_status.collect()} == {
        (5, "inserted"): 2, (6, "inserted"): 1, (6, "duplicate_stored"): 2}
    assert sorted(r.offline_id for r in table.records().collect()) == list(range(1, 14))


def test_rows_that_the_table_refuses_are_reported_and_left_out(spark, vocab):
    rows = upload(spark, "moto_f.xlsx", [moto_row(1), moto_row(2)], 7)
    # a made-up phone that no rule looks at but the table has no room for
    validated = wb.prepare(rows, vocab).withColumn("peoplePhone", F.when(F.col("sheet_row") == 3, "0" * 16))
    table = empty_offline(spark)
    decided = wb.decide(validated, table.index())
    res = wb.IngestResult(rows, wb.file_table(rows), decided, table.append(wb.offline_rows(decided, 0)))
    assert [(r.sheet_row, r.field, r.error_type) for r in res.errors.collect()] == [(3, "peoplePhone", "INSERT_FAILED")]
    assert {r.status: r.row_count for r in res.by_status.collect()} == {"inserted": 1, "insert_failed": 1}
    assert [r.sheet_row for r in res.appended.collect()] == [2]


def test_partner_uploads_of_all_layouts_end_in_the_table(spark, base_dir, vocab):
    rows, first = read_table(spark, base_dir, "partner_uploads"), read_table(spark, base_dir, "offline_objects")
    table = OfflineTable(spark, new_run_dir(spark, "offline"), first)
    res = wb.ingest_workbooks(rows, table, vocab)
    status = res.by_status.toPandas()
    per_file = {r.upload_id: r["count"] for r in rows.groupBy("upload_id").count().collect()}
    assert status.groupby("upload_id").row_count.sum().to_dict() == per_file
    inserted = status[status.status == "inserted"]
    assert set(inserted.layout) == {"HEALTH", "TRAVEL", "MOTO", "VEHICLE", "MEDICAL_SOCIAL"}
    last = max(r.offline_id for r in first.select("offline_id").collect())
    assert sorted(r.offline_id for r in res.appended.select("offline_id").collect()) == list(
        range(last + 1, last + 1 + inserted.row_count.sum()))


def test_end_equal_to_start_is_valid_for_moto(spark, vocab):
    rows = [moto_row(1, start="1/2/2024", end="1/2/2024")]
    res = wb.ingest_workbooks(upload(spark, "moto_d.xlsx", rows, 5), empty_offline(spark), vocab)
    assert res.summary.collect()[0].valid == 1


def test_reversed_moto_dates_are_swapped(spark, vocab):
    rows = [moto_row(1, start="31/1/2025", end="1/2/2024")]
    res = wb.ingest_workbooks(upload(spark, "moto_e.xlsx", rows, 6), empty_offline(spark), vocab)
    r = res.appended.collect()[0]
    assert r.contractObjectStartDate < r.contractObjectEndDate


def test_custom_layout_runs_the_whole_flow_on_files_with_its_headers(spark, vocab):
    def row(contract, plate, price="500000"):
        return [("Policy", "text", contract), ("Client", "text", "Le Thi  Hoa"), ("Plate", "text", plate), ("Price", "text", price)]

    layout = wb.CustomLayout(
        "BIKES", "MOTO", {"Policy": "contractId", "Client": "payerName", "Plate": "licensePlates", "Price": "feeInsurance"},
        ["contractId", "feeInsurance"],
        [("feeInsurance", lambda: F.col("feeInsurance") > 900000, "TOO_HIGH", "price is too high")],
        before=lambda df: df.where(F.col("licensePlates")["text"] != "skip"),
        after=lambda df: df.withColumn("saleId", F.lit("S9")))
    rows = (
        upload(spark, "a.xlsx", [row("B1", "51A-11111"), row("B2", "51A-22222"), row("B1", "51A-11111"), row("B3", "skip", "")], 1)
        .unionByName(upload(spark, "b.xlsx", [row("B4", "51A-44444"), row("B5", "51A-55555", "950000")], 2))
        .unionByName(upload(spark, "moto_c.xlsx", [moto_row(1)], 3)))
    table = empty_offline(spark)
    res = wb.ingest_custom_layout(rows, layout, table, vocab)
    assert {(r.upload_id, r.layout, r.valid, r.invalid, r.duplicate, r.inserted) for r in res.summary.collect()} == {
        (1, "BIKES", 3, 0, 1, 2), (2, "BIKES", 1, 1, 0, 0)}
    assert [(r.sheet_row, r.excel_column, r.error_type) for r in res.errors.collect()] == [(3, "Price", "TOO_HIGH")]
    assert {(r.contractId, r.peopleName, r.saleId, r.offline_id) for r in table.records().collect()} == {
        ("B1", "Le Thi Hoa", "S9", 1), ("B2", "Le Thi Hoa", "S9", 2)}
    first = ingest.first_errors(res.decided).collect()[0]
    assert (first.sheet_row, first.has_more, first.record.contractId) == (3, False, "B5")
    assert [r.display_name for r in ingest.errors_by_field(res.errors).collect()] == ["Fee insurance"]
