"""Change capture: route, unwrap, decode and apply change messages by key.

A change message carries a JSON envelope ``{"payload": {"op", "before",
"after"}}`` (or a bare row, read as a snapshot). Messages are routed by topic
to one of nine landing tables, decoded to the table's types and applied by
key: ``c``/``r`` insert or overwrite non-null fields, ``u`` patches non-null
fields of an existing row, ``d`` deletes.

Applying is written as aggregates, not as a per-key window: a contract that
receives a large share of all messages is combined map-side like any other.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covewise.functions.times import decode_date, decode_timestamp, json_lead
from covewise.sources import tables as tb

TOPIC_PREFIX = "source.source."


@dataclass(frozen=True)
class Route:
    """Where the messages of one topic land."""

    source_table: str
    key_column: str
    landing: str
    object_table: str | None = None

    @property
    def topic(self) -> str:
        return TOPIC_PREFIX + self.source_table

    @property
    def target_table(self) -> str:
        return "stg" + self.source_table[0].upper() + self.source_table[1:]


# The nine routed topics: source table, key column, landing table family and
# the object-table label stored with object rows.
ROUTES = [
    Route("insuranceContract", "contractId", "contract_headers"),
    Route("insuranceContractObject", "contractObjectId", "person_objects", "HEALTH"),
    Route("insuranceContractObjectVehicle", "contractObjectId", "person_objects", "VEHICLE"),
    Route("insuranceContractObjectTravel", "id", "plain_objects", "TRAVEL"),
    Route("insuranceContractObjectMoto", "id", "plain_objects", "MOTO"),
    Route("insuranceContractObjectSocialInsurance", "contractObjectId", "person_objects", "SOCIAL"),
    Route("insuranceContractObjectMedicalInsurance", "contractObjectId", "person_objects", "MEDICAL"),
    Route("insuranceContractObjectHouse", "id", "plain_objects", "HOUSE"),
    Route("insuranceClaim", "id", "claims"),
]


@dataclass(frozen=True)
class Landing:
    """A landing table family and its apply rules."""

    name: str
    schema: T.StructType
    key: str
    required: tuple[str, ...]
    group: str | None = None  # column telling the member tables of a family apart
    excluded: tuple[tuple[str, tuple[str, ...]], ...] = ()  # fields a member table lacks
    defaults: tuple[tuple[str, int], ...] = ()  # of columns that a created row leaves empty

    @property
    def keys(self) -> list[str]:
        return ([self.group] if self.group else []) + [self.key]

    @property
    def fields(self) -> list[str]:
        return [f for f in self.schema.fieldNames() if f not in self.keys and f != "modifiedDate"]


_OBJECT_REQUIRED = ("contractId", "programId", "programName", "majorName", "feeInsurance",
                    "companyProviderName", "createdAt", "modifiedAt")

LANDINGS = {
    "contract_headers": Landing(
        "contract_headers", tb.CONTRACT_HEADERS, "contractId",
        ("customerType", "name", "contractType", "companySaleName", "contractObjectType", "source"),
        defaults=(("commission", 0),),
    ),
    "person_objects": Landing("person_objects", tb.PERSON_OBJECTS, "contractObjectId", _OBJECT_REQUIRED, "objectTable"),
    "plain_objects": Landing(
        "plain_objects", tb.PLAIN_OBJECTS, "id", _OBJECT_REQUIRED, "objectTable",
        excluded=(("HOUSE", ("startDate", "endDate")),
                  ("TRAVEL", ("contractObjectStartDate", "contractObjectEndDate")),
                  ("MOTO", ("contractObjectStartDate", "contractObjectEndDate"))),
    ),
    "claims": Landing(
        "claims", tb.CLAIMS, "id",
        ("contractId", "contractObjectId", "claimType", "status", "createdAt", "modifiedAt"),
    ),
}

# Fields decoded as times when they appear in an image.
TIMESTAMP_FIELDS = ["contractStartDate", "contractEndDate", "contractObjectStartDate",
                    "contractObjectEndDate", "startDate", "endDate", "createdAt", "modifiedAt"]
DATE_FIELDS = ["dob", "peopleDob", "hospitalizedDate", "hospitalDischargeDate"]

DEAD_LETTER_REASONS = ["empty_value", "malformed_json", "unknown_op", "empty_image", "missing_key"]


def routes_frame(spark: SparkSession) -> DataFrame:
    """The routing table as a DataFrame (nine rows, fixed by this module)."""
    rows = [(r.topic, r.target_table, r.key_column, r.landing, r.object_table) for r in ROUTES]
    return spark.createDataFrame(
        rows, "topic string, target_table string, key_column string, landing string, object_table string"
    )


def distinct_messages(events: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): a replayed read counts once."""
    return events.dropDuplicates(["topic", "partition", "offset"])


def with_routes(events: DataFrame, spark: SparkSession) -> DataFrame:
    """Attach the route of each message; unrouted topics get NULL route columns.

    The routing table has nine rows by construction, so broadcasting it is safe.
    """
    return events.join(F.broadcast(routes_frame(spark)), "topic", "left")


def route_topics(events: DataFrame, spark: SparkSession) -> DataFrame:
    """Messages of routed topics with their landing table and key column."""
    routed = with_routes(distinct_messages(events), spark).where(F.col("target_table").isNotNull())
    return routed.select("topic", "partition", "offset", "target_table", "key_column")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _present(v: Column) -> Column:
    """A VARIANT that exists and is not JSON null."""
    return v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(False))


def parse_envelopes(routed: DataFrame) -> DataFrame:
    """Parse each routed message once: op, image, key and the reason it is unusable.

    ``routed`` comes from :func:`with_routes` restricted to routed topics.
    """
    value = F.col("value")
    v, op, img, img_json, key_value = F.col("_v"), F.col("op"), F.col("image"), F.col("_img_json"), F.col("key_value")
    # in stages, so that nothing is parsed or read more than once
    parsed = routed.withColumn("_v", F.try_parse_json(value))
    is_object = v.isNotNull() & F.coalesce(value.rlike(r"^\s*\{"), F.lit(False))
    parsed = parsed.select("*", is_object.alias("_is_object"), _field(v, "payload").isNotNull().alias("_has_payload"))
    parsed = parsed.withColumn("op", F.when(F.col("_has_payload"), F.try_variant_get(v, "$.payload.op", "string")).otherwise(F.lit("r")))
    image = (
        F.when(~F.col("_has_payload"), v)
        .when(op.isin("c", "r", "u"), F.try_variant_get(v, "$.payload.after", "variant"))
        .when(op == "d", F.try_variant_get(v, "$.payload.before", "variant"))
    )
    parsed = parsed.withColumn("image", image)
    key = (
        F.when(F.col("key_column") == "contractId", F.try_variant_get(img, "$.contractId", "string"))
        .when(F.col("key_column") == "contractObjectId", F.try_variant_get(img, "$.contractObjectId", "string"))
        .when(F.col("key_column") == "id", F.try_variant_get(img, "$.id", "string"))
    )
    parsed = parsed.select("*", F.to_json("image").alias("_img_json"), key.alias("key_value"))
    empty_image = img_json.isNull() | ~img_json.startswith("{") | (img_json == "{}")
    reason = (
        F.when(value.isNull() | (value == ""), "empty_value")
        .when(~F.col("_is_object"), "malformed_json")
        .when(~F.coalesce(op.isin("c", "r", "u", "d"), F.lit(False)), "unknown_op")
        .when(empty_image, "empty_image")
        .when(key_value.isNull() | (F.trim(key_value) == ""), "missing_key")
    )
    # an outer explode keeps a filter on the reason from repeating the parsing below
    parsed = parsed.select("*", F.explode_outer(F.array(reason)).alias("error_type"))
    return parsed.drop("_img_json", "_v", "_is_object", "_has_payload")


def unwrap_envelopes(parsed: DataFrame) -> DataFrame:
    """Usable operations: key, op and the chosen image as compact JSON."""
    return parsed.where(F.col("error_type").isNull()).select(
        "topic", "partition", "offset", "op", "key_value", F.to_json("image").alias("image")
    )


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Messages on routed topics that cannot be applied, with the reason."""
    return parsed.where(F.col("error_type").isNotNull()).select(
        F.col("topic").alias("original_topic"), "partition", "offset", "error_type",
        F.col("value").alias("message_value"),
    )


def change_stats(messages: DataFrame | None, parsed: DataFrame) -> DataFrame:
    """Per topic: messages, usable inserts/updates/deletes/snapshots, errors, unrouted.

    ``messages`` are the distinct messages with route columns attached;
    ``parsed`` is :func:`parse_envelopes` over the routed ones, or over all: then ``messages`` is None.
    """
    allm = parsed.select(
        "topic",
        F.when(F.col("target_table").isNull(), "unrouted").when(F.col("error_type").isNotNull(), "error").otherwise(F.col("op")).alias("outcome"),
    )
    if messages is not None:
        allm = allm.unionByName(messages.where(F.col("target_table").isNull()).select("topic", F.lit("unrouted").alias("outcome")))
    o = F.col("outcome")
    return allm.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(o == "c").alias("inserts"),
        F.count_if(o == "u").alias("updates"),
        F.count_if(o == "d").alias("deletes"),
        F.count_if(o == "r").alias("snapshots"),
        F.count_if(o == "error").alias("errors"),
        F.count_if(o == "unrouted").alias("unrouted"),
    )


def decode_event_times(parsed: DataFrame) -> DataFrame:
    """One row per time field present in a usable image, decoded to a timestamp or date."""
    usable = parsed.where(F.col("error_type").isNull())
    entries = [
        F.struct(F.lit(f).alias("field"), F.lit(True).alias("is_ts"), _field(F.col("image"), f).alias("raw"))
        for f in TIMESTAMP_FIELDS
    ] + [
        F.struct(F.lit(f).alias("field"), F.lit(False).alias("is_ts"), _field(F.col("image"), f).alias("raw"))
        for f in DATE_FIELDS
    ]
    exploded = usable.select("topic", "partition", "offset", F.explode(F.array(*entries)).alias("e")).select(
        "topic", "partition", "offset", "e.field", "e.is_ts", "e.raw"
    )
    raw = F.col("raw")
    present = exploded.where(_present(raw)).withColumn("_lead", json_lead(raw))
    lead = F.col("_lead")
    return present.select(
        "topic", "partition", "offset", "field",
        F.coalesce(F.try_variant_get(raw, "$", "string"), F.to_json(raw)).alias("raw"),
        F.when(F.col("is_ts"), decode_timestamp(raw, lead)).alias("ts_value"),
        F.when(~F.col("is_ts"), decode_date(raw, lead)).alias("date_value"),
    )


def decode_field(v: Column, dtype: T.DataType, lead: Column | None = None) -> Column:
    """Decode one VARIANT image field to the landing column's type."""
    if isinstance(dtype, T.TimestampNTZType):
        return decode_timestamp(v, lead)
    if isinstance(dtype, T.DateType):
        return decode_date(v, lead)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        # a number with a fraction is no integer; reading it as one would cut it off
        whole = F.try_variant_get(v, "$", "decimal(38,10)")
        return F.when(whole == F.floor(whole), F.try_variant_get(v, "$", dtype.simpleString()))
    return F.try_variant_get(v, "$", dtype.simpleString())


def typed_changes(parsed: DataFrame, landing: Landing, extra: tuple[str, ...] = ()) -> DataFrame:
    """Usable messages of one landing family decoded to its column types.

    Adds ``seq`` (log order), ``refused`` (an insert lacking a required value)
    and, per field, ``_bad_<field>`` when a present value does not decode;
    ``extra`` names further columns of the message to keep.
    """
    usable = parsed.where(F.col("error_type").isNull() & (F.col("landing") == landing.name))
    img = F.col("image")
    base = [
        F.col("topic"), F.col("partition"), F.col("offset"), F.col("op"),
        F.struct(F.col("offset"), F.col("partition")).alias("seq"),
        F.col("key_value").alias(landing.key), *extra,
    ]
    if landing.group:
        base.append(F.col("object_table").alias(landing.group))
    excluded = dict(landing.excluded)
    # stage 1: each field's raw value, dropped where its member table lacks it
    raws = []
    for f in landing.fields:
        raw = _field(img, f)
        drop = [t for t, names in excluded.items() if f in names]
        if drop:
            raw = F.when(~F.col("object_table").isin(*drop), raw)
        raws.append(raw.alias(f"_r_{f}"))
    staged = usable.select(*base, *raws)
    # stage 2: the JSON lead character of time fields
    times = [f for f in landing.fields
             if isinstance(landing.schema[f].dataType, (T.TimestampNTZType, T.DateType))]
    staged = staged.select("*", *[json_lead(F.col(f"_r_{f}")).alias(f"_l_{f}") for f in times])
    # stage 3: typed values and decode failures
    cols = [F.col(c) for c in ["topic", "partition", "offset", "op", "seq", landing.key, *extra] + ([landing.group] if landing.group else [])]
    for f in landing.fields:
        dtype = landing.schema[f].dataType
        raw = F.col(f"_r_{f}")
        value = decode_field(raw, dtype, F.col(f"_l_{f}") if f in times else None)
        cols.append(value.alias(f))
        cols.append((_present(raw) & value.isNull()).alias(f"_bad_{f}"))
    typed = staged.select(*cols)
    missing = F.lit(False)
    for f in landing.required:
        missing = missing | F.col(f).isNull()
    # an outer explode keeps a filter on this column from repeating the decoding below
    return typed.select("*", F.explode_outer(F.array(F.col("op").isin("c", "r") & missing)).alias("refused"))


def refused_inserts(typed: DataFrame, landing: Landing) -> DataFrame:
    """Inserts and snapshots that lack a required value, with the first column that refuses them."""
    missing = F.coalesce(*[F.when(F.col(f).isNull(), F.lit(f)) for f in landing.required])
    return typed.where("refused").select("topic", "partition", "offset", F.lit("refused_insert").alias("error_type"), missing.alias("refused_column"))


def refused_messages(parsed: DataFrame) -> DataFrame:
    """The messages behind :func:`refused_inserts`, for all landing tables in one pass.

    ``missing_column`` is the first required column that is absent, NULL or does not decode.
    """
    kinds = {f: landing.schema[f].dataType for landing in LANDINGS.values() for f in landing.required}
    times = [f for f, kind in kinds.items() if isinstance(kind, (T.TimestampNTZType, T.DateType))]
    message = [F.col("topic").alias("original_topic"), "partition", "offset", "op", "key_value"]
    usable = parsed.where(F.col("error_type").isNull() & F.col("op").isin("c", "r"))
    # in stages, so that no field is read or decoded more than once
    raw = usable.select(*message, "landing", F.col("value").alias("message_value"), *[_field(F.col("image"), f).alias(f"_r_{f}") for f in kinds])
    led = raw.select("*", *[json_lead(F.col(f"_r_{f}")).alias(f"_l_{f}") for f in times])
    lacks = [F.when(decode_field(F.col(f"_r_{f}"), kind, F.col(f"_l_{f}") if f in times else None).isNull(), F.lit(f)).alias(f"_m_{f}")
             for f, kind in kinds.items()]
    checked = led.select("original_topic", "partition", "offset", "op", "key_value", "landing", "message_value", *lacks)
    missing = F.coalesce(*[F.when(F.col("landing") == x.name, F.coalesce(*[F.col(f"_m_{f}") for f in x.required])) for x in LANDINGS.values()])
    # an outer explode keeps the filter above it from repeating the decoding below
    found = checked.select("original_topic", "partition", "offset", "op", "key_value", F.explode_outer(F.array(missing)).alias("missing_column"), "message_value")
    return found.where(F.col("missing_column").isNotNull())


def with_default(value: Column, field: str, landing: Landing) -> Column:
    """A created row's value, or the column's default where it has none."""
    default = dict(landing.defaults).get(field)
    return value if default is None else F.coalesce(value, F.lit(default).cast(landing.schema[field].dataType))


def apply_changes(state: DataFrame, changes: DataFrame, landing: Landing,
                  loaded_at: dt.datetime | None = None, stamp_created: bool = True) -> DataFrame:
    """Apply typed changes to a landing table; returns the new table.

    Per key, in log order: the last delete discards the stored row and every
    earlier event; without a stored row, events before the first remaining
    ``c``/``r`` are discarded and the key is absent if there is none; each
    column is then its last non-null value, else the stored value or, in a
    created row, the column's default. Refused events have no effect. ``modifiedDate`` is stamped with ``loaded_at`` on
    rows touched by ``c``/``r``.

    Exact repeats of a message change nothing: every step is a max/min.
    """
    keys = landing.keys
    fields = landing.fields
    ch = changes.where(~F.col("refused"))
    seq = F.col("seq")
    last_delete = ch.where(F.col("op") == "d").groupBy(*keys).agg(F.max(seq).alias("_last_d"))
    ev = ch.join(last_delete, keys, "left")
    live = F.col("_last_d").isNull() | (seq > F.col("_last_d"))
    is_cr = F.col("op").isin("c", "r")
    aggs = [
        F.max("_last_d").alias("_last_d"),
        F.min(F.when(live & is_cr, seq)).alias("_first_cr"),
        F.max(F.when(live & is_cr, seq)).alias("_last_cr"),
    ]
    for f in fields:
        order = F.when(live & F.col(f).isNotNull(), seq)
        aggs += [F.max(order).alias(f"_s_{f}"), F.max_by(F.col(f), order).alias(f"_v_{f}")]
    stamp = F.when(F.col("_last_cr").isNotNull(), F.lit(loaded_at if stamp_created else None).cast("timestamp_ntz"))
    return lay_over(state, ev.groupBy(*keys).agg(*aggs).withColumn("_loaded", stamp), landing)


def lay_over(state: DataFrame, per_key: DataFrame, landing: Landing) -> DataFrame:
    """The landing table ``state`` with what the log says about each key.

    ``per_key`` has the last delete, the first create after it, the load time to stamp and, per
    field, the last value after that delete with its place in the log.
    """
    keys = landing.keys
    stored = state.select(
        *keys, *[F.col(f).alias(f"_o_{f}") for f in landing.fields + ["modifiedDate"]], F.lit(True).alias("_stored")
    )
    merged = stored.join(per_key, keys, "full")
    alive = F.col("_stored").isNotNull() & F.col("_last_d").isNull()
    created = F.col("_first_cr").isNotNull()
    out = []
    for name in landing.schema.fieldNames():
        if name in keys:
            out.append(F.col(name))
        elif name == "modifiedDate":
            out.append(F.coalesce("_loaded", F.when(alive, F.col("_o_modifiedDate"))).alias(name))
        else:
            new_value = with_default(F.when(F.col(f"_s_{name}") >= F.col("_first_cr"), F.col(f"_v_{name}")), name, landing)
            out.append(
                F.when(alive, F.coalesce(F.col(f"_v_{name}"), F.col(f"_o_{name}")))
                .otherwise(new_value)
                .cast(landing.schema[name].dataType)
                .alias(name)
            )
    return merged.where(alive | created).select(*out)


def record_updates(changes: DataFrame, landing: Landing) -> DataFrame:
    """What typed changes amount to, one row per record; :func:`merge_updates` joins such rows of several parts of a log.

    Keeps the last delete, the places of the creates after it and each field's last value with
    its place. All are aggregates that Spark combines before the shuffle.
    """
    seq, op = F.col("seq"), F.col("op")
    last = [F.max(F.when(F.col(f).isNotNull(), F.struct(seq.alias("seq"), F.col(f).alias("value")))).alias(f) for f in landing.fields]
    per_key = changes.where(~F.col("refused")).groupBy(*landing.keys).agg(
        F.max(F.when(op == "d", seq)).alias("_last_d"), F.collect_set(F.when(op.isin("c", "r"), seq)).alias("_creates"), *last)
    return per_key.withColumn("_creates", _after("_creates", "_last_d"))


def _after(places: str, delete: str) -> Column:
    return F.when(F.col(delete).isNull(), F.col(places)).otherwise(F.filter(places, lambda at: at > F.col(delete)))


def merge_updates(updates: DataFrame, landing: Landing) -> DataFrame:
    """Rows for :func:`lay_over` from :func:`record_updates` of several parts of a log, in any order and also repeated.

    ``loaded`` is the time at which a part was read; a record gets that of its last part with a create.
    """
    parts = F.collect_list(F.when(F.size("_creates") > 0, F.struct("loaded", F.array_max("_creates").alias("last"), F.col("_creates").alias("all"))))
    merged = updates.groupBy(*landing.keys).agg(F.max("_last_d").alias("_last_d"), parts.alias("_parts"), *[F.max(f).alias(f) for f in landing.fields])
    deleted = F.col("_last_d")
    live = F.filter("_parts", lambda part: deleted.isNull() | (part["last"] > deleted))
    merged = merged.withColumn("_parts", live).withColumn("_creates", F.flatten("_parts.all"))
    values = []
    for f in landing.fields:
        kept = deleted.isNull() | (F.col(f"{f}.seq") > deleted)
        values += [F.when(kept, F.col(f"{f}.seq")).alias(f"_s_{f}"), F.when(kept, F.col(f"{f}.value")).alias(f"_v_{f}")]
    return merged.select(*landing.keys, "_last_d", F.array_min(_after("_creates", "_last_d")).alias("_first_cr"),
                         F.array_max("_parts.loaded").alias("_loaded"), *values)


def refusal_reasons(typed: DataFrame, landing: Landing, max_length: dict[str, int]) -> DataFrame:
    """Check typed images against NOT NULL, type and length rules.

    ``c``/``r`` images fail when a required value is missing, when a present
    value does not decode to its column type, or when a text is too long;
    ``u``/``d`` images are checked for types only. A date or time that does not
    decode is NULL and no failure. ``reason`` names the first failing column: the
    required ones in the order the rules list them, then the others in column order.
    """
    is_insert = F.col("op").isin("c", "r")
    others = [f for f in landing.schema.fieldNames() if f in [landing.key, *landing.fields] and f not in landing.required]
    reason = F.lit(None).cast("string")
    for f in reversed([*landing.required, *others]):
        fails = is_insert & F.col(f).isNull() if f in landing.required else F.lit(False)
        if f in landing.fields and not isinstance(landing.schema[f].dataType, (T.TimestampNTZType, T.DateType)):
            fails = fails | F.col(f"_bad_{f}")
        if f in max_length:
            fails = fails | (is_insert & (F.length(f) > max_length[f]))
        reason = F.when(F.coalesce(fails, F.lit(False)), F.lit(f)).otherwise(reason)
    return typed.select("*", reason.alias("reason"))
