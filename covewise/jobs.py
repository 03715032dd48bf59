"""Runnable jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is a folder holding the landing tables as ``<name>.parquet``.
Jobs that write tables or checkpoints do so under the session's shared
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covewise.operators import dedup as dd
from covewise.operators import dimensions as dims
from covewise.operators import facts
from covewise.operators import marts
from covewise.operators import reports
from covewise.operators import staging
from covewise.sources.tables import Tables
from covewise.operators import changes as ch
from covewise.operators.history import row_versions
from covewise.plans import sync
from covewise.session import ensure_checkpoint_dir, new_run_dir
from covewise.sources.tables import table_path
from covewise.streaming import change_stream as cs
from covewise.operators import checks as chk
from covewise.operators import monitoring as mon
from covewise.plans import warehouse as wh
from covewise.streaming import counts as sc
from covewise.functions import cells as cl
from covewise.functions import codes
from covewise.functions.literals import literal_map
from covewise.functions.text import strip_all
from covewise.operators import sheets as sh
from covewise.operators.vocabulary import Vocabulary
from covewise.operators import ingest
from covewise.operators.cleaning import CLEAN_COLUMNS
from covewise.operators.validation import validation_errors
from covewise.plans import workbook as wb
from covewise.plans.offline_table import OfflineTable
from covewise.operators import analytics, models


def _stg_objects(t: Tables) -> DataFrame:
    return staging.stg_objects(t.person_objects, t.plain_objects, t.offline_objects)


def _dedup(t: Tables, columns: list[str] | None = None) -> DataFrame:
    return dd.dedup_objects(_stg_objects(t), columns)


# -- staging -----------------------------------------------------------------

def stg_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract headers in staging shape."""
    return staging.stg_contracts(Tables(spark, base_dir).contract_headers)


def stg_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims in staging shape."""
    return staging.stg_claims(Tables(spark, base_dir).claims)


def stg_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """All online and offline insured objects in one shape."""
    return _stg_objects(Tables(spark, base_dir))


def dedup_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """One object per business key, online first, then newest; the set is stored once and read from there."""
    return _stored(spark, _dedup(Tables(spark, base_dir)), "dedup_objects")


# -- dimensions ----------------------------------------------------------------

def dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return dims.dim_customer(staging.stg_contracts(t.contract_headers)).select(*dims.CUSTOMER_COLUMNS)


def dim_insured_person(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_insured_person(_dedup(Tables(spark, base_dir))).select(*dims.INSURED_COLUMNS)


def dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_product(_dedup(Tables(spark, base_dir))).select(*dims.PRODUCT_COLUMNS)


def dim_sales_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return dims.dim_sales_channel(staging.stg_contracts(t.contract_headers))


def customers_by_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.customers_by_birth_year(_dedup(Tables(spark, base_dir)))


# -- facts and marts -------------------------------------------------------------

def _fct_contracts(t: Tables) -> DataFrame:
    return facts.fct_contracts(_dedup(t), staging.stg_contracts(t.contract_headers))


def fct_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per de-duplicated object with its keys and amounts; the table is stored with its load time."""
    loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stored = _stored(spark, wh.stamp(_fct_contracts(Tables(spark, base_dir)), loaded_at), "fct_contracts")
    return stored.select(*facts.FCT_CONTRACTS_COLUMNS)


def fct_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return facts.fct_claims(staging.stg_claims(t.claims), _fct_contracts(t)).select(*facts.FCT_CLAIMS_COLUMNS)


def claim_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return facts.claim_measures(Tables(spark, base_dir).claims)


def classify_diagnosis(spark: SparkSession, base_dir: str) -> DataFrame:
    return facts.classify_diagnosis(staging.stg_claims(Tables(spark, base_dir).claims))


def dm_contract_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    stg_c = staging.stg_contracts(t.contract_headers)
    d = _dedup(t)
    return marts.dm_contract_summary(
        facts.fct_contracts(d, stg_c), dims.dim_customer(stg_c), dims.dim_insured_person(d),
        dims.dim_product(d), dims.dim_sales_channel(stg_c), dims.dim_date(spark),
    )


def dm_profiling_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    stg_c = staging.stg_contracts(t.contract_headers)
    d = _dedup(t)
    claim_fact = facts.fct_claims(staging.stg_claims(t.claims), facts.fct_contracts(d, stg_c))
    return marts.dm_profiling_analysis(claim_fact, dims.dim_insured_person(d), dims.dim_product(d), dims.dim_date(spark))


def premium_by_type_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Premium and insured-object count by type, start quarter and channel."""
    cols = ["insurance_type", "start_date", "source_type", "fee_insurance"]
    return marts.premium_by_type_quarter(_dedup(Tables(spark, base_dir), cols))


def claim_loss_by_diagnosis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims, amounts and payout rate per diagnosis group and insurance type."""
    t = Tables(spark, base_dir)
    fct = _fct_contracts(t)
    return marts.claim_loss_by_diagnosis(facts.fct_claims(staging.stg_claims(t.claims), fct), fct)


def contracts_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return marts.contracts_wide(_dedup(t), staging.stg_contracts(t.contract_headers))


def claim_profile_direct(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return marts.claim_profile_direct(t.claims, t.contract_headers, t.person_objects)


# -- reports ------------------------------------------------------------------------

def product_loss_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Premium against claims paid per insurance type, provider and start year."""
    t = Tables(spark, base_dir)
    cols = ["insurance_type", "company_provider_name", "start_date", "fee_insurance", "contract_object_id"]
    return reports.product_loss_ratio(_dedup(t, cols), staging.stg_claims(t.claims))


def sales_channel_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contracts, objects, premium and commission per sales company, branch and quarter."""
    t = Tables(spark, base_dir)
    return reports.sales_channel_performance(_dedup(t, ["contract_id", "fee_insurance"]), staging.stg_contracts(t.contract_headers))


def channel_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of the offline data the online system already holds."""
    return reports.channel_overlap(_stg_objects(Tables(spark, base_dir)))


def customer_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contracts, objects, premium, claims and payouts per buyer. The contract fact is stored, as it is read twice."""
    t = Tables(spark, base_dir)
    fact = _stored(spark, _fct_contracts(t), "fct_contracts")
    return reports.customer_portfolio(staging.stg_contracts(t.contract_headers), fact, facts.fct_claims(staging.stg_claims(t.claims), fact))


# -- change capture ---------------------------------------------------------------

def route_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each routed change message with its landing table and key column."""
    return ch.route_topics(Tables(spark, base_dir).change_events, spark)


def _parsed_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = ch.with_routes(ch.distinct_messages(Tables(spark, base_dir).change_events), spark)
    return ch.parse_envelopes(msgs.where(F.col("target_table").isNotNull()))


def unwrap_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable routed message as one operation with key and image."""
    return ch.unwrap_envelopes(_parsed_distinct(spark, base_dir))


def dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed messages that cannot be applied, with the reason."""
    ensure_checkpoint_dir(spark)
    # repeats are dropped last, so that only the few messages that cannot be applied are shuffled
    dead = ch.dead_letters(sync.parse_log(spark, Tables(spark, base_dir).change_events))
    dead = dead.dropDuplicates(["original_topic", "partition", "offset"]).checkpoint()
    dead.write.json(f"{new_run_dir(spark, 'dead-letters')}/messages")
    return dead


def refused_inserts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserts and snapshots that a landing table refuses; they also go to the dead-letter store."""
    ensure_checkpoint_dir(spark)
    # parsed once: the check of each required column would otherwise repeat the parsing
    refused = ch.refused_messages(_parsed_distinct(spark, base_dir).checkpoint()).checkpoint()
    store = f"{new_run_dir(spark, 'dead-letters')}/messages"
    refused.withColumn("error_type", F.lit("refused_insert")).write.json(store)
    return refused


def change_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of change messages per topic by operation and failure."""
    msgs = ch.with_routes(ch.distinct_messages(Tables(spark, base_dir).change_events), spark)
    parsed = ch.parse_envelopes(msgs.where(F.col("target_table").isNotNull()))
    return ch.change_stats(msgs, parsed)


def decode_event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every time field of usable images decoded to a timestamp or date."""
    return ch.decode_event_times(_parsed_distinct(spark, base_dir))


def enforce_landing_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract images checked against the landing table's types and NOT NULL rules."""
    landing = ch.LANDINGS["contract_headers"]
    typed = ch.typed_changes(_parsed_distinct(spark, base_dir), landing)
    checked = ch.refusal_reasons(typed, landing, {"contractId": 255, "name": 256})
    return checked.select(
        "partition", "offset", "op", F.col("contractId").alias("contract_id"),
        F.col("reason").isNotNull().alias("refused"), "reason",
    )


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a landing table to a new folder of the shared storage and read it back."""
    path = f"{new_run_dir(spark, 'landing')}/{name}.parquet"
    df.write.parquet(path)
    return spark.read.parquet(path)


def claim_landing_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """The claim landing table after applying every claim change message."""
    t = Tables(spark, base_dir)
    changes, rejected = sync.read_changes(spark, t.change_events, "claims")
    rejected.write.json(f"{new_run_dir(spark, 'dead-letters')}/messages")
    return _stored(spark, ch.apply_changes(t.claims, changes, ch.LANDINGS["claims"]), "claims")


def object_landing_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """HEALTH, VEHICLE, SOCIAL and MEDICAL object tables after applying their messages."""
    t = Tables(spark, base_dir)
    return _stored(spark, sync.apply_family(spark, t.change_events, t.person_objects, "person_objects"), "person_objects")


def plain_object_landing_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """TRAVEL, MOTO and HOUSE object tables after applying their messages."""
    t = Tables(spark, base_dir)
    return _stored(spark, sync.apply_family(spark, t.change_events, t.plain_objects, "plain_objects"), "plain_objects")


def contract_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every contract header, with the messages that opened and closed it."""
    t, landing = Tables(spark, base_dir), ch.LANDINGS["contract_headers"]
    topic = next(r.topic for r in ch.ROUTES if r.landing == landing.name)
    ensure_checkpoint_dir(spark)
    parsed = sync.parse_log(spark, ch.distinct_messages(t.change_events.where(F.col("topic") == topic)))
    typed = ch.typed_changes(parsed, landing, ("timestamp",)).drop(*[f"_bad_{f}" for f in landing.fields])
    return row_versions(t.contract_headers, typed.checkpoint(), landing)


# -- streaming ----------------------------------------------------------------------



def change_stream_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the whole change log as a stream; returns the final contract header table.

    All nine landing tables, the dead-letter store and per-topic counts are
    written under a fresh folder in the session's shared folder.
    """
    t = Tables(spark, base_dir)
    root = new_run_dir(spark, "landing")
    start = {f: getattr(t, f) for f in cs.FAMILIES}
    sink = cs.LandingSink(root, start)
    stream = cs.read_change_stream(spark, table_path(base_dir, "change_events").replace(".parquet", "*.parquet"))
    query = cs.run_change_stream(stream, sink, f"{root}/_checkpoint")
    query.awaitTermination()
    return sink.store_tables(spark)["contract_headers"]


# -- checks, refreshes, monitoring -------------------------------------------------


LANDING_TABLES = ["contract_headers", "claims", "person_objects", "plain_objects", "offline_objects"]


def landing_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, base_dir)
    return {name: getattr(t, name) for name in LANDING_TABLES}


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing keys that occur more than once."""
    return chk.landing_unique(Tables(spark, base_dir))


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing rows missing a required value."""
    return chk.landing_not_null(Tables(spark, base_dir))


def check_accepted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing values outside their accepted lists."""
    return chk.landing_accepted(Tables(spark, base_dir))


def check_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing rows whose reference has no parent row."""
    return chk.landing_references(Tables(spark, base_dir))


def warehouse_full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild staging, dedup, dimensions, facts and marts; run the checks; report row counts."""
    return wh.full_refresh(spark, landing_tables(spark, base_dir), new_run_dir(spark, "warehouse"))


def sync_to_contract_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the whole change log to the landing tables, rebuild the warehouse on them, and return the contract fact."""
    events = Tables(spark, base_dir).change_events
    return wh.refresh_from_log(spark, landing_tables(spark, base_dir), events, new_run_dir(spark, "warehouse"))


def run_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the warehouse, then run the declared check suite over it."""
    root = new_run_dir(spark, "warehouse")
    wh.full_refresh(spark, landing_tables(spark, base_dir), root)
    return wh.Warehouse(spark, root).read("run_checks")


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest lag per consumer topic partition, banded, with topic totals."""
    return mon.consumer_lag(Tables(spark, base_dir).offset_samples)


def ingest_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Produce and commit rates between consecutive offset samples."""
    return mon.ingest_rate(Tables(spark, base_dir).offset_samples)


def stream_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly change-message counts per topic, computed as a checkpointed stream."""
    root = new_run_dir(spark, "counts")
    stream = cs.read_change_stream(spark, table_path(base_dir, "change_events").replace(".parquet", "*.parquet"))
    sink = sc.WindowCountSink(root)
    sc.run_counts(stream, sink, f"{root}/_checkpoint").awaitTermination()
    return sink.result(spark)


# -- spreadsheet cells ----------------------------------------------------------------

def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return sh.with_layout(Tables(spark, base_dir).sheet_rows)


def _cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return sh.cells_long(_rows(spark, base_dir))


def _vocab(spark: SparkSession, base_dir: str) -> Vocabulary:
    return Vocabulary.from_table(Tables(spark, base_dir).vocab_terms)


MONEY_HEADERS = ["Phí bảo hiểm", "Phí Bảo hiểm", "Số tiền\nthanh toán", "Phí điều chỉnh", "TỔNG PHÍ BẢO HIỂM",
                 "PHÍ BẢO HIỂM TNDS BẮT BUỘC", "PHÍ BẢO HIỂM TAI NẠN NNTX", "Số tiền", "Giá trị xe"]
PHONE_HEADER_PARTS = ["điện thoại", "ĐIỆN THOẠI", "ĐIẸN THOẠI", "Điện thoại", "SĐT", "Phone"]
IDENTIFIER_HEADERS = {
    "BIỂN SỐ XE": "plate", "Biển số": "plate", "SỐ KHUNG": "chassis", "Số Khung": "chassis",
    "SỐ MÁY": "engine", "Số Máy": "engine", "CCCD": "identity", "CCCD.1": "identity",
    "CCCD/Passport": "identity", "Passport": "identity", "Mã BHXH": "identity",
}
VEHICLE_DATE_HEADERS = ["Ngày thanh toán", "Ngày bắt đầu hiệu lực", "Ngày kết thúc hiệu lực", " "]
COUNT_HEADERS = [("Số chỗ ngồi", "VEHICLE"), ("SỐ NĂM", "MOTO"), ("Số ngày", "TRAVEL")]
PROGRAM_HEADERS = [("Chương trình\nbảo hiểm", "HEALTH"), ("Sản phẩm", "TRAVEL"), ("Sản phẩm", "MEDICAL_SOCIAL"),
                   ("Chương trình", "MOTO"), ("Chương trình", "VEHICLE")]


def _pairs(pairs):
    cond = None
    for header, layout in pairs:
        c = (F.col("header") == header) & (F.col("layout") == layout)
        cond = c if cond is None else cond | c
    return cond


def standardize_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money cells as decimal amounts, with the thousands rule applied by cell kind."""
    c = _cells(spark, base_dir).where(F.col("layout").isNotNull() & F.col("header").isin(*MONEY_HEADERS))
    return c.select("upload_id", "sheet_row", "header", "kind", F.col("text").alias("raw"),
                    cl.amount(F.col("kind"), F.col("text"), F.col("layout")).alias("amount"))


def standardize_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date cells of non-vehicle sheets parsed day first."""
    h = F.col("header")
    c = _cells(spark, base_dir).where(
        F.col("layout").isin("HEALTH", "TRAVEL", "MOTO", "MEDICAL_SOCIAL")
        & (h.contains("Ngày") | h.contains("NGÀY") | h.contains("ngày")))
    return c.select("upload_id", "sheet_row", "header", F.col("text").alias("raw"),
                    cl.sheet_date(F.col("kind"), F.col("text")).alias("value"))


def salvage_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicle-sheet dates recovered from the extra formats partners type."""
    c = _cells(spark, base_dir).where((F.col("layout") == "VEHICLE") & F.col("header").isin(*VEHICLE_DATE_HEADERS))
    return c.select("upload_id", "sheet_row", "header", F.col("text").alias("raw"),
                    cl.salvage_date(F.col("kind"), F.col("text")).alias("value"))


def combine_date_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicle cover start and end timestamps from a date cell and a time cell."""
    raw = sh.map_headers(_rows(spark, base_dir)).where(F.col("layout") == "VEHICLE")

    def ts(date_field, time_field):
        d = cl.salvage_date(F.col(date_field)["kind"], F.col(date_field)["text"])
        return cl.date_at_time(d, F.col(time_field)["text"])

    return raw.select("upload_id", "sheet_row",
                      ts("contractObjectStartDate", "start_time").alias("start_ts"),
                      ts("contractObjectEndDate", "end_time").alias("end_ts"))


def repair_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phone cells as digit strings with the leading zero restored."""
    h = F.col("header")
    cond = None
    for part in PHONE_HEADER_PARTS:
        cond = h.contains(part) if cond is None else cond | h.contains(part)
    c = _cells(spark, base_dir).where(cond)
    return c.select("upload_id", "sheet_row", "header", F.col("text").alias("raw"),
                    cl.phone_digits(F.col("text")).alias("phone"))


def clean_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plates, chassis and engine numbers and identity numbers, cleaned."""
    kinds = literal_map(IDENTIFIER_HEADERS)
    kind_of_id = F.when(F.col("header").startswith("CCCD/CMND/"), F.lit("identity")).otherwise(
        F.try_element_at(kinds, F.col("header")))
    c = _cells(spark, base_dir).withColumn("kind_of_id", kind_of_id).where(F.col("kind_of_id").isNotNull())
    return c.select("upload_id", "sheet_row", "header", "kind_of_id", F.col("text").alias("raw"),
                    cl.identifier(F.col("kind"), F.col("text"), F.col("kind_of_id")).alias("cleaned"))


def extract_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seat, period and journey-day counts read from free text."""
    c = _cells(spark, base_dir).where(_pairs(COUNT_HEADERS))
    return c.select("upload_id", "sheet_row", "header", F.col("text").alias("raw"),
                    cl.positive_count(F.col("text")).alias("count"))


def durations_to_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicle insurance durations with units converted to days."""
    c = _cells(spark, base_dir).where((F.col("layout") == "VEHICLE") & (F.col("header") == "Số ngày bảo hiểm"))
    return c.select("upload_id", "sheet_row", F.col("text").alias("raw"), cl.duration_days(F.col("text")).alias("days"))


def encode_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gender cells of health and medical-social sheets as 1 (male) or 0 (female)."""
    c = _cells(spark, base_dir).where(F.col("layout").isin("HEALTH", "MEDICAL_SOCIAL") & (F.col("header") == "Giới tính"))
    return c.select("upload_id", "sheet_row", F.col("text").alias("raw"),
                    codes.gender_code(F.col("text"), F.col("layout")).alias("gender"))


def encode_relationship(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relationship-to-buyer cells as codes by the layout's rules."""
    raw = sh.map_headers(_rows(spark, base_dir)).where(F.col("peopleRelationship").isNotNull())
    t = F.col("peopleRelationship")["text"]
    return raw.select("upload_id", "sheet_row", "layout", t.alias("raw"),
                      codes.relationship_code(t, F.col("layout")).alias("relationship"))


def encode_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medical-social renewal and status labels as codes."""
    raw = sh.map_headers(_rows(spark, base_dir)).where(F.col("layout") == "MEDICAL_SOCIAL")
    return raw.select("upload_id", "sheet_row",
                      codes.renewal_code(F.col("renewal")["text"]).alias("renewal"),
                      codes.status_code(F.col("contractStatus")["text"]).alias("status"))


def detect_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each upload's layout, from its override or a keyword in its file name."""
    return sh.detect_layout(Tables(spark, base_dir).sheet_rows)


def map_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide raw record per sheet row under its layout's field names."""
    return sh.map_headers(_rows(spark, base_dir))


def _filled(spark: SparkSession, base_dir: str) -> DataFrame:
    return sh.fill_merged_cells(sh.map_headers(_rows(spark, base_dir)).where(F.col("layout").isNotNull()))


def fill_merged_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line, provider, payment and channel filled down then up within each file."""
    return _filled(spark, base_dir).select("upload_id", "sheet_row", "major_name", "provider", "payment", "channel")


def drop_incomplete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload: rows, rows kept for processing and rows dropped."""
    return sh.drop_incomplete_rows(sh.map_headers(_rows(spark, base_dir)))


def canonicalize_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment-method values mapped to the vocabulary's payment terms."""
    v = _vocab(spark, base_dir)
    f = _filled(spark, base_dir).where(F.col("payment").isNotNull())
    return f.select("upload_id", "sheet_row", F.col("payment").alias("raw"), v.payment(F.col("payment")).alias("payment_method"))


def canonicalize_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider values mapped to the provider terms of the file's layout."""
    v = _vocab(spark, base_dir)
    f = _filled(spark, base_dir).where(F.col("provider").isNotNull())
    return f.select("upload_id", "sheet_row", F.col("provider").alias("raw"),
                    v.provider(F.col("provider"), F.col("layout")).alias("provider"))


def canonicalize_program(spark: SparkSession, base_dir: str) -> DataFrame:
    """Program cells mapped to the program terms of the file's layout."""
    v = _vocab(spark, base_dir)
    c = _cells(spark, base_dir).where(_pairs(PROGRAM_HEADERS) & (strip_all(F.col("text")) != ""))
    return c.select("upload_id", "sheet_row", F.col("text").alias("raw"),
                    v.program(F.col("text"), F.col("layout")).alias("program"))


def canonicalize_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales channel values mapped to the channel terms by folded matching."""
    v = _vocab(spark, base_dir)
    f = _filled(spark, base_dir).where(F.col("channel").isNotNull())
    return f.select("upload_id", "sheet_row", F.col("channel").alias("raw"), v.channel(F.col("channel")).alias("channel"))


# -- spreadsheet flow -----------------------------------------------------------------

def _validated(spark: SparkSession, base_dir: str) -> DataFrame:
    return wb.prepare(Tables(spark, base_dir).sheet_rows, _vocab(spark, base_dir))


def _clean_layout(spark: SparkSession, base_dir: str, layout: str) -> DataFrame:
    return _validated(spark, base_dir).where(F.col("layout") == layout).select(*CLEAN_COLUMNS)


def clean_health_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """HEALTH rows after names, phones, party copy, defaults, codes, vocabularies, dates and amounts."""
    return _clean_layout(spark, base_dir, "HEALTH")


def clean_travel_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """TRAVEL rows after repairs, including two-way buyer/insured copy and journey days."""
    return _clean_layout(spark, base_dir, "TRAVEL")


def clean_moto_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """MOTO rows after repairs, including the date swap, identifiers and part fees."""
    return _clean_layout(spark, base_dir, "MOTO")


def clean_vehicle_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """VEHICLE rows after repairs, including salvaged dates, times, durations and identifiers."""
    return _clean_layout(spark, base_dir, "VEHICLE")


def clean_medical_social_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """MEDICAL_SOCIAL rows after repairs, including sub-type, status and renewal codes."""
    return _clean_layout(spark, base_dir, "MEDICAL_SOCIAL")


def upload_validation_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field error of every cleaned sheet row, with its true sheet row."""
    return validation_errors(_validated(spark, base_dir))


def gate_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each processed row with whether its file was accepted (no invalid row in the file)."""
    g = ingest.gate_files(_validated(spark, base_dir))
    return g.select("upload_id", "sheet_row", "error_count", "file_accepted")


def _decided(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return wb.decide(wb.prepare(t.sheet_rows, _vocab(spark, base_dir)), ingest.key_index(t.offline_objects))


def flag_existing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid upload rows marked when their business key is already stored offline."""
    d = _decided(spark, base_dir).where(F.col("error_count") == 0)
    return d.select("upload_id", "sheet_row", "bk.*", "existing")


def flag_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid upload rows marked new (first of their key in the upload) or duplicate."""
    d = _decided(spark, base_dir).where(F.col("error_count") == 0)
    return d.select("upload_id", "sheet_row", "bk.*", F.when(F.col("repeat"), "duplicate").otherwise("new").alias("flag"))


def _ingest(spark: SparkSession, base_dir: str, uploads: str = "sheet_rows") -> tuple[OfflineTable, wb.IngestResult]:
    t = Tables(spark, base_dir)
    table = OfflineTable(spark, new_run_dir(spark, "offline"), t.offline_objects)
    return table, wb.ingest_workbooks(getattr(t, uploads), table, _vocab(spark, base_dir))


def append_offline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted rows appended to the offline table with serial ids after the stored maximum."""
    return _ingest(spark, base_dir)[1].appended


def workbook_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole spreadsheet flow; returns the per-file summary."""
    return _ingest(spark, base_dir)[1].summary


def upload_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: valid, invalid, new, duplicate and inserted rows, rates and status."""
    return _ingest(spark, base_dir)[1].summary


def upload_rows_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partner upload and outcome (invalid, duplicate, inserted and so on), the number of rows."""
    return _ingest(spark, base_dir, "partner_uploads")[1].by_status


def uploads_to_contract_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append partner uploads to the offline table, rebuild the warehouse on it, and return the contract fact."""
    table, _ = _ingest(spark, base_dir, "partner_uploads")
    landing = dict(landing_tables(spark, base_dir), offline_objects=table.records())
    root = new_run_dir(spark, "warehouse")
    wh.full_refresh(spark, landing, root)
    return wh.Warehouse(spark, root).read("fct_contracts").select(*facts.FCT_CONTRACTS_COLUMNS)


def errors_by_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file and field: error count, the sheet's header and the first five rows in error."""
    return ingest.errors_by_field(validation_errors(_validated(spark, base_dir)))


def first_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten invalid rows of each file and whether more exist."""
    return ingest.first_errors(_validated(spark, base_dir))


def page_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first page (fifty rows) of each file's error rows."""
    return ingest.page_report(_validated(spark, base_dir), page=1, size=50)


def search_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose preview or errors mention a phone problem (case-blind search for 'phone')."""
    return ingest.search_report(_validated(spark, base_dir), "phone")


def business_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven-part business key of every stored offline record."""
    return ingest.business_keys(Tables(spark, base_dir).offline_objects)


def custom_layout_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole flow with a user-defined layout, a short motorbike sheet with its own rules and hooks; returns the summary per file."""
    t = Tables(spark, base_dir)
    table = OfflineTable(spark, new_run_dir(spark, "offline"), t.offline_objects)
    return wb.ingest_custom_layout(t.sheet_rows, short_moto_layout(), table, _vocab(spark, base_dir)).summary


def short_moto_layout() -> wb.CustomLayout:
    """A user layout: contract number, customer, plate and total fee only.

    Its before hook drops rows without a plate; its rule requires a plate of at
    least five letters and digits; its after hook marks the sale as a partner's own.
    """
    headers = {"Số hợp đồng": "contractId", "TÊN KHÁCH HÀNG": "payerName", "BIỂN SỐ XE": "licensePlates",
               "TỔNG PHÍ BẢO HIỂM": "feeInsurance"}

    def before(df: DataFrame) -> DataFrame:
        return df.where(F.col("licensePlates").isNotNull())

    def after(df: DataFrame) -> DataFrame:
        return df.withColumn("saleId", F.coalesce("saleId", F.lit("PARTNER")))

    def short_plate():
        return F.length(F.regexp_replace("licensePlates", "[^A-Za-z0-9]", "")) < 5

    return wb.CustomLayout("SHORT_MOTO", "MOTO", headers, ["contractId", "payerName", "feeInsurance"],
                           [("licensePlates", short_plate, "INVALID_VALUE", "plate is too short")], before, after)


# -- analytics --------------------------------------------------------------------------

def approx_distinct_insured(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate count of distinct insured people per product line and channel."""
    return analytics.approx_distinct_insured(_stg_objects(Tables(spark, base_dir)))


def approx_fee_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate premium quartiles and 95th percentile per insurance type."""
    return analytics.approx_fee_quantiles(_dedup(Tables(spark, base_dir), ["insurance_type", "fee_insurance"]))


def customer_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers and insured people linked into clusters by shared phones or e-mails."""
    t = Tables(spark, base_dir)
    return analytics.customer_identity_clusters(staging.stg_contracts(t.contract_headers), _stg_objects(t))


def claim_outcome_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted status of every claim (trained on decided claims), open claims scored."""
    t = Tables(spark, base_dir)
    feats = models.claim_features(staging.stg_claims(t.claims), _stg_objects(t))
    return models.claim_outcome_model(feats)
