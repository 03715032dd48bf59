"""Analytical jobs: approximate counts and quantiles, identity clusters, claim outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covewise.session import ensure_checkpoint_dir

PLACEHOLDER_EMAILS = ["none@none.example"]


def approx_distinct_insured(stg_objects: DataFrame) -> DataFrame:
    """Distinct insured people per product line and channel.

    People are made distinct before they are counted, so a group of any size is
    counted in the same way and small groups are exact.
    """
    groups = ["major_name", "source_type"]
    people = stg_objects.where(F.col("people_name").isNotNull()).select(*groups, "people_name", "people_dob", "people_phone").distinct()
    return people.groupBy(*groups).agg(F.count("*").alias("approx_people"))


def approx_fee_quantiles(dedup: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 95th percentile of premium per insurance type (rank error 1/accuracy)."""
    fees = dedup.where(F.col("fee_insurance").isNotNull())
    q = F.percentile_approx(F.col("fee_insurance").cast("double"), [0.25, 0.5, 0.75, 0.95], accuracy)
    return fees.groupBy("insurance_type").agg(F.count(F.lit(1)).alias("objects"), q.alias("q")).select(
        "insurance_type", "objects",
        *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])],
    )


# -- identity clusters ---------------------------------------------------------------


def usable_phone(phone: Column) -> Column:
    d = F.regexp_replace(phone, r"[^0-9]", "")
    return F.when(d.rlike(r"^0\d{9}$"), d)


def usable_email(email: Column) -> Column:
    e = F.trim(F.lower(email))
    return F.when(e.contains("@") & ~e.isin(*PLACEHOLDER_EMAILS), e)


def identity_records(stg_contracts: DataFrame, stg_objects: DataFrame) -> DataFrame:
    """Buyers and insured people with their usable contact tokens (``rec``, ``tokens``)."""
    buyers = stg_contracts.select(
        F.lit("buyer").alias("record_type"), F.col("contract_id").alias("record_id"),
        usable_phone(F.col("buyer_phone")).alias("phone"), usable_email(F.col("buyer_email")).alias("email"),
    )
    insured = stg_objects.select(
        F.lit("insured").alias("record_type"),
        F.concat_ws(":", "source_type", "contract_object_id").alias("record_id"),
        usable_phone(F.col("people_phone")).alias("phone"), usable_email(F.col("people_email")).alias("email"),
    )
    recs = buyers.unionByName(insured)
    return recs.select(
        "record_type", "record_id", F.concat_ws(":", "record_type", "record_id").alias("rec"),
        F.array_compact(F.array(F.concat(F.lit("phone:"), "phone"), F.concat(F.lit("email:"), "email"))).alias("tokens"),
    )


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Smallest node label of each node's component in a node–token graph.

    ``edges`` is ``(rec, tok)``; ``nodes`` is ``(rec)``. Labels spread through
    shared tokens (minimum per token, then minimum per node) and are then
    shortcut through the label's own label (pointer jumping), so long chains
    resolve in a logarithmic number of rounds. Each round is checkpointed to
    the shared folder, cutting lineage. Min-aggregates combine map-side, so a
    token shared by a large share of nodes is no hot spot.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.dropDuplicates(["rec", "tok"]).checkpoint()
    labels = nodes.select("rec", F.col("rec").alias("lab")).dropDuplicates(["rec"]).checkpoint()
    while True:
        tok_min = edges.join(labels, "rec").groupBy("tok").agg(F.min("lab").alias("tlab"))
        cand = edges.join(tok_min, "tok").groupBy("rec").agg(F.min("tlab").alias("nlab"))
        step = labels.join(cand, "rec", "left").select(
            "rec", F.least("lab", F.coalesce("nlab", "lab")).alias("lab"))
        jump = step.alias("a").join(step.alias("b"), F.col("a.lab") == F.col("b.rec"), "left").select(
            F.col("a.rec").alias("rec"), F.least(F.col("a.lab"), F.coalesce(F.col("b.lab"), F.col("a.lab"))).alias("lab"))
        new = jump.checkpoint()
        changed = new.join(labels.withColumnRenamed("lab", "old"), "rec").where(F.col("lab") != F.col("old")).count()
        labels = new
        if changed == 0:
            return labels


def customer_identity_clusters(stg_contracts: DataFrame, stg_objects: DataFrame) -> DataFrame:
    """Buyers and insured people linked through shared phones or e-mails, as clusters."""
    recs = identity_records(stg_contracts, stg_objects)
    edges = recs.select("rec", F.explode("tokens").alias("tok"))
    labels = connected_components(edges, recs.select("rec"))
    return recs.join(labels, "rec").select("record_type", "record_id", F.col("lab").alias("cluster_id"))
