import math

from pyspark.sql import functions as F

from covewise import jobs
from covewise.operators import analytics, models
from covewise.operators.dedup import DEDUP_OBJECTS_SQL
from covewise.operators.staging import STG_OBJECTS_SQL


def test_approx_distinct_insured_within_error(spark, base_dir, duck):
    got = {(r.major_name, r.source_type): r.approx_people for r in jobs.approx_distinct_insured(spark, base_dir).collect()}
    exact = duck.execute(f"""
        WITH s AS ({STG_OBJECTS_SQL})
        SELECT major_name, source_type, count(DISTINCT (people_name, people_dob, people_phone))
        FROM s WHERE people_name IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    within = 0
    for m, s, n in exact:
        est = got[(m, s)]
        if n < 100:
            assert est == n
        within += abs(est - n) <= 0.05 * n
    assert within >= 0.95 * len(exact)


def test_approx_fee_quantiles_rank_error(spark, base_dir, duck):
    got = {r.insurance_type: r for r in jobs.approx_fee_quantiles(spark, base_dir).collect()}
    fees = {}
    for t, fee in duck.execute(f"WITH d AS ({DEDUP_OBJECTS_SQL}) SELECT insurance_type, fee_insurance FROM d "
                               "WHERE fee_insurance IS NOT NULL").fetchall():
        fees.setdefault(t, []).append(float(fee))
    assert set(got) == set(fees)
    for t, values in fees.items():
        values.sort()
        n = len(values)
        assert got[t].objects == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            v = getattr(got[t], name)
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (t, name)


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_identity_clusters_match_union_find(spark, base_dir):
    from covewise.operators import staging
    from covewise.sources.tables import Tables

    t = Tables(spark, base_dir)
    recs = analytics.identity_records(staging.stg_contracts(t.contract_headers),
                                      staging.stg_objects(t.person_objects, t.plain_objects, t.offline_objects)).collect()
    by_token = {}
    for r in recs:
        for tok in r.tokens:
            by_token.setdefault(tok, []).append(r.rec)
    pairs = [(members[0], m) for members in by_token.values() for m in members[1:]]
    want = _union_find(pairs, [r.rec for r in recs])
    got = {f"{r.record_type}:{r.record_id}": r.cluster_id for r in jobs.customer_identity_clusters(spark, base_dir).collect()}
    assert got == want


def test_connected_components_long_chain(spark):
    # made-up chain a0 - a1 - ... - a40 through shared tokens
    edges = [(f"n{i:02d}", f"t{i}") for i in range(40)] + [(f"n{i + 1:02d}", f"t{i}") for i in range(40)]
    e = spark.createDataFrame(edges, "rec string, tok string")
    nodes = spark.createDataFrame([(f"n{i:02d}",) for i in range(41)] + [("z",)], "rec string")
    got = {r.rec: r.lab for r in analytics.connected_components(e, nodes).collect()}
    assert all(v == "n00" for k, v in got.items() if k != "z") and got["z"] == "z"


def test_claim_model_learns_a_clear_rule(spark):
    # made-up claims: status follows the claimed amount exactly
    rows = []
    for i in range(600):
        amount = 1000 * (i % 30 + 1)
        status = 0 if i % 10 == 0 else (1 if amount <= 10000 else 2 if amount <= 20000 else 3)
        rows.append((f"c{i}", status, float(amount), 0.0, 0.0, 0.0, 0.0, "1", "x", "Khác", "HEALTH"))
    feats = spark.createDataFrame(rows, "claim_id string, status int, log_claimed double, log_paid double, "
                                  "payout_ratio double, hospital_days_f double, days_from_start_f double, "
                                  "claim_type_s string, treatment_type_s string, diagnosis_group string, insurance_type_s string")
    feats = feats.withColumn("log_claimed", F.log1p("log_claimed"))
    scored = models.claim_outcome_model(feats)
    acc = models.holdout_accuracy(scored)
    assert acc > 0.8
    assert scored.where("role = 'open'").count() == 60


def test_claim_model_runs_on_landing_data(spark, base_dir):
    scored = jobs.claim_outcome_model(spark, base_dir)
    acc = models.holdout_accuracy(scored)
    assert not math.isnan(acc) and 0.0 <= acc <= 1.0
    assert scored.count() == spark.read.parquet(f"{base_dir}/claims.parquet").count()
