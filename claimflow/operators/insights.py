"""Reports over the published tables: insurer breakdowns, diagnosis statistics, sketches,
audit sampling, outliers and the claim rejection model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions import success_status, upper_trim, utc_date

# Codes are standard when they look like ICD-10: a capital letter, two digits, then
# up to three letters or digits (dots are already removed by cleaning).
STANDARD_CODE_PATTERN = r"^[A-Z][0-9]{2}[A-Z0-9]{0,3}$"

AUDIT_RATE = 0.02
AUDIT_SMALL_STRATUM = 50
AUDIT_SEED = 20240210

QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01
TOP_CODES = 10


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def monthly_claims_by_insurer(master: DataFrame) -> DataFrame:
    b2b = master.where(F.col("is_b2b_trx_new") == 1)
    return b2b.groupBy("insurer_name", month_start(F.col("invoice_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("consultations"),
        F.sum(F.coalesce(success_status("status_discharge"), F.lit(False)).cast("long")).alias("successful"),
        F.sum("claim_amount_new").cast("decimal(29,2)").alias("claim_amount"),
    )


def monthly_claims_by_department(master: DataFrame) -> DataFrame:
    """B2B consultations and claim amounts per insurer, department and invoice month, unknown ones under NULL."""
    b2b = master.where(F.col("is_b2b_trx_new") == 1)
    return b2b.groupBy("insurer_name", F.col("doctor_dpt_name").alias("department"), month_start(F.col("invoice_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("consultations"), F.sum("claim_amount_new").cast("decimal(29,2)").alias("claim_amount")
    )


def funnel_rates_by_insurer(master: DataFrame) -> DataFrame:
    return master.groupBy("insurer_name").agg(
        F.count(F.lit(1)).alias("consultations"),
        F.avg("rx_flag").cast("double").alias("rx_rate"),
        F.avg("order_flag").cast("double").alias("order_rate"),
        F.avg("success_flag").cast("double").alias("success_rate"),
    )


def fraud_flag_rates_by_insurer(master: DataFrame) -> DataFrame:
    return fraud_flag_rates(master, "insurer_name")


def fraud_flag_rates(master: DataFrame, key: str) -> DataFrame:
    """Per ``key`` value (NULL a group): consultations and how many carry each fraud flag."""

    def one(c):
        return F.sum(F.coalesce((F.col(c) == 1), F.lit(False)).cast("long"))

    anyf = (F.col("is_consult_in_a_day") == 1) | (F.col("multiple_prescription_order") == 1) | (F.col("multiple_icdx") == 1)
    return master.groupBy(key).agg(
        F.count(F.lit(1)).alias("consultations"),
        one("is_consult_in_a_day").alias("same_day"),
        one("multiple_prescription_order").alias("repeat_rx"),
        one("multiple_icdx").alias("repeat_dx"),
        F.sum(F.coalesce(anyf, F.lit(False)).cast("long")).alias("any_flag"),
    )


def flagged_profile_summary(flags: DataFrame) -> DataFrame:
    def flagged(c):
        return F.countDistinct(F.when(F.col(c) == 1, F.col("consultation_id")))

    return flags.groupBy("profile_id").agg(
        F.countDistinct("consultation_id").alias("consultations"),
        flagged("is_consult_in_a_day").alias("same_day"),
        flagged("multiple_prescription_order").alias("repeat_rx"),
        flagged("multiple_icdx").alias("repeat_dx"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def visit_frequency_segments(first_trx: DataFrame) -> DataFrame:
    return (
        first_trx.where(F.col("profile_id").isNotNull())
        .groupBy("consult_per_user")
        .agg(F.count(F.lit(1)).alias("profiles"), F.sum("max_trx").cast("bigint").alias("consultations"))
    )


def payor_member_counts(member_dim: DataFrame) -> DataFrame:
    return member_dim.groupBy("payor_name", "corporate_name").agg(F.countDistinct("member_code").alias("members"))


def consultation_type_mix(facts: DataFrame) -> DataFrame:
    local_month = month_start(utc_date(F.col("created_at") + F.expr("INTERVAL 7 HOURS")))
    return (
        facts.where(F.col("created_at").isNotNull())
        .groupBy(local_month.alias("month"), "consultation_type")
        .agg(
            F.count(F.lit(1)).alias("consultations"),
            F.sum(F.coalesce(F.col("consultation_status") == "COMPLETED", F.lit(False)).cast("long")).alias("completed"),
        )
    )


def invoice_lag_by_insurer(invoices: DataFrame, current: DataFrame) -> DataFrame:
    inv = invoices.where(F.col("invoice_date").isNotNull() & F.col("consultation_id").isNotNull())
    cur = current.select(F.col("id").alias("consultation_id"), "created_at")
    j = inv.join(cur, "consultation_id")
    lag = F.datediff(utc_date("invoice_date"), utc_date("created_at"))
    return j.groupBy(
        upper_trim("insurance_name").alias("insurer"), month_start(utc_date("invoice_date")).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.avg(lag).cast("double").alias("mean_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def rejection_rates(invoices: DataFrame) -> DataFrame:
    """Invoice outcomes per insurer and invoice month, with the rejected share of decided ones.

    Insurer is the upper-cased trimmed insurer name and month the first day of the
    invoice's UTC month (NULL names and dates are groups of their own). Statuses are
    compared upper-cased and trimmed; an invoice is decided when it is approved,
    partially approved or rejected. The rate is NULL for a group with none decided.
    """
    status = upper_trim("final_status")

    def count_of(value):
        return F.sum((status == value).cast("long"))

    agg = invoices.groupBy(
        upper_trim("insurance_name").alias("insurer"), month_start(utc_date("invoice_date")).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.coalesce(count_of("APPROVED"), F.lit(0)).alias("approved"),
        F.coalesce(count_of("PARTIAL APPROVED"), F.lit(0)).alias("partial_approved"),
        F.coalesce(count_of("REJECTED"), F.lit(0)).alias("rejected"),
        F.coalesce(count_of("PENDING"), F.lit(0)).alias("pending"),
    )
    decided = F.col("approved") + F.col("partial_approved") + F.col("rejected")
    return agg.withColumn("rejection_rate", F.when(decided > 0, F.col("rejected") / decided).cast("double"))


# -- diagnosis statistics ------------------------------------------------------------------
def diagnosis_code_frequency(codes: DataFrame) -> DataFrame:
    c = codes.where(F.col("icdx").isNotNull())
    return c.groupBy("icdx").agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("consultation_id").alias("consultations"))


def diagnosis_cooccurrence(codes: DataFrame) -> DataFrame:
    """Unordered pairs of distinct codes recorded on the same consultation, with counts.

    Codes are made distinct per consultation before pairing, so a consultation with
    many ledger rows contributes each of its pairs once. The pairing is an inner
    self-join on ``consultation_id`` (a sparse incidence-matrix product); adaptive
    execution splits the partitions of consultations with unusually many codes.
    """
    sets = codes.where(F.col("icdx").isNotNull() & F.col("consultation_id").isNotNull()).select("consultation_id", "icdx").distinct()
    a = sets.select("consultation_id", F.col("icdx").alias("code_a"))
    b = sets.select("consultation_id", F.col("icdx").alias("code_b"))
    pairs = a.join(b, "consultation_id").where(F.col("code_a") < F.col("code_b"))
    return pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("consultations"))


def nonstandard_codes(codes: DataFrame) -> DataFrame:
    c = codes.where(F.col("icdx").isNotNull() & ~F.regexp_like("icdx", F.lit(STANDARD_CODE_PATTERN)))
    return c.groupBy("icdx").agg(F.count(F.lit(1)).alias("occurrences"))


def diagnosis_by_consultation_type(codes: DataFrame, facts: DataFrame) -> DataFrame:
    c = codes.where(F.col("icdx").isNotNull() & F.col("consultation_id").isNotNull())
    j = c.join(facts.select("consultation_id", "consultation_type"), "consultation_id")
    return j.groupBy("consultation_type", "icdx").agg(F.count(F.lit(1)).alias("occurrences"))


def top_diagnoses_per_insurer(codes: DataFrame, master: DataFrame, top: int = TOP_CODES) -> DataFrame:
    """Ten most frequent codes per insurer; counts are aggregated before ranking."""
    c = codes.where(F.col("icdx").isNotNull() & F.col("consultation_id").isNotNull())
    j = c.join(master.select("consultation_id", "insurer_name"), "consultation_id")
    counts = j.groupBy("insurer_name", "icdx").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("insurer_name").orderBy(F.col("occurrences").desc(), F.col("icdx").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("insurer_name", "rank", "icdx", "occurrences")


def invalid_diagnosis_text(ledger: DataFrame, clean: Column) -> DataFrame:
    """Ledger rows (repeats kept) whose diagnosis text yields no non-NULL code."""
    x = ledger.where(F.col("icdx").isNotNull()).select("consultation_id", "icdx", clean.alias("__codes"))
    bad = x.where(F.size(F.filter("__codes", lambda c: c.isNotNull())) == 0)
    return bad.select("consultation_id", "icdx", F.size("__codes").cast("bigint").alias("pieces"))


def diagnosis_feed_disagreement(discharges: DataFrame, invoices: DataFrame, clean) -> DataFrame:
    """Ids whose discharge and invoice diagnosis texts clean to different code sets."""

    def side(df, name):
        x = df.where(F.col("consultation_id").isNotNull() & F.col("icdx").isNotNull()).select(
            "consultation_id", F.explode(clean(F.col("icdx"))).alias("code")
        )
        return x.groupBy("consultation_id").agg(
            F.array_sort(F.collect_set("code")).alias(name)
        )

    # Every id with text on both sides is kept even when all its codes are NULL.
    d_ids = discharges.where(F.col("consultation_id").isNotNull() & F.col("icdx").isNotNull()).select("consultation_id").distinct()
    i_ids = invoices.where(F.col("consultation_id").isNotNull() & F.col("icdx").isNotNull()).select("consultation_id").distinct()
    ids = d_ids.join(i_ids, "consultation_id")
    j = ids.join(side(discharges, "discharge_codes"), "consultation_id", "left").join(
        side(invoices, "invoice_codes"), "consultation_id", "left"
    )
    empty = F.array().cast("array<string>")
    j = j.select(
        "consultation_id",
        F.coalesce("discharge_codes", empty).alias("discharge_codes"),
        F.coalesce("invoice_codes", empty).alias("invoice_codes"),
    )
    return j.where(F.col("discharge_codes") != F.col("invoice_codes"))


def repair_hits(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """How often each repair rule's key occurs among step-3 tokens (fixed-size rule table broadcast)."""
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("hits"))
    return counts.join(F.broadcast(rules), "token").select("token", "replacement", "hits")


# -- sketches and sampling -----------------------------------------------------------------
def approx_distinct_patients(master: DataFrame) -> DataFrame:
    """Distinct profiles per insurer and month.

    Counted over the distinct (insurer, month, profile) rows, which combine before the
    shuffle, so counts are exact whatever a group's size.
    """
    rows = master.where(F.col("profile_id").isNotNull()).select(
        "insurer_name", month_start(F.col("invoice_date")).alias("month"), "profile_id"
    )
    return rows.distinct().groupBy("insurer_name", "month").agg(F.count(F.lit(1)).alias("patients"))


def approx_claim_quantiles(master: DataFrame) -> DataFrame:
    b2b = master.where(F.col("is_b2b_trx_new") == 1)
    q = F.percentile_approx("claim_amount_new", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    agg = b2b.groupBy("insurer_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "insurer_name",
        "n",
        *[F.col("q")[i].cast("decimal(19,2)").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
    )


def heavy_hitter_codes(codes: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Codes above ``share`` of all non-NULL code rows, with their counts.

    Counting is a map-side-combined aggregate over a small key space (codes), which is
    exact and as cheap as a sketch; the threshold compares with the total, a scalar
    subquery over the same counts.
    """
    c = codes.where(F.col("icdx").isNotNull())
    counts = c.groupBy("icdx").agg(F.count(F.lit(1)).alias("occurrences"))
    total = counts.agg(F.sum("occurrences")).scalar()
    return counts.where(F.col("occurrences") > total * F.lit(share)).select("icdx", "occurrences")


def audit_sample(master: DataFrame, rate: float = AUDIT_RATE, small: int = AUDIT_SMALL_STRATUM, seed: int = AUDIT_SEED) -> DataFrame:
    """Reproducible stratified sample of B2B claims: a seeded hash of the id decides.

    Strata under ``small`` rows are taken whole. The draw depends on the consultation
    id and the seed only, so reruns and re-partitionings select the same rows.
    """
    b2b = master.where(F.col("is_b2b_trx_new") == 1).select("consultation_id", "insurer_name", "claim_amount_new")
    sizes = b2b.groupBy(F.col("insurer_name").alias("__stratum")).agg(F.count(F.lit(1)).alias("__n"))
    j = b2b.join(sizes, b2b["insurer_name"].eqNullSafe(sizes["__stratum"]))
    u = F.pmod(F.xxhash64(F.col("consultation_id"), F.lit(seed)), F.lit(2**53)) / F.lit(float(2**53))
    return j.where((F.col("__n") < small) | (u < rate)).select("consultation_id", "insurer_name", "claim_amount_new")


def anomalous_claim_amounts(master: DataFrame, sigmas: float = 3.0) -> DataFrame:
    b2b = master.where(F.col("is_b2b_trx_new") == 1).withColumn("__amt", F.col("claim_amount_new").cast("double"))
    stats = b2b.groupBy(F.col("insurer_name").alias("__group")).agg(
        F.avg("__amt").alias("__mean"), F.stddev_pop("__amt").alias("__sd")
    )
    j = b2b.join(stats, b2b["insurer_name"].eqNullSafe(stats["__group"]))
    out = j.where((F.col("__sd") > 0) & (F.col("__amt") > F.col("__mean") + sigmas * F.col("__sd")))
    return out.select(
        "consultation_id", "insurer_name", "claim_amount_new", ((F.col("__amt") - F.col("__mean")) / F.col("__sd")).alias("z")
    )


# -- claim rejection model -----------------------------------------------------------------
REJECTION_REG = 0.01
NULL_LEVEL = "\u0000null"


def rejection_features(invoices: DataFrame) -> DataFrame:
    amount = (F.coalesce("invoice_consult_fee", F.lit(0)) + F.coalesce("invoice_rx_fee", F.lit(0))).cast("double") / 1e6
    no_code = F.when(F.col("icdx").isNull() | ~F.regexp_like("icdx", F.lit("[0-9]")), 1.0).otherwise(0.0)
    status = upper_trim("final_status")
    label = F.when(status == "APPROVED", 0.0).when(status == "REJECTED", 1.0)
    return invoices.select(
        "invoice_claim_id",
        amount.alias("amount"),
        no_code.alias("no_code"),
        F.coalesce(upper_trim("insurance_name"), F.lit(NULL_LEVEL)).alias("insurer"),
        label.alias("label"),
    )


def claim_rejection_scores(invoices: DataFrame) -> DataFrame:
    """Fit an L2-regularised logistic regression on approved/rejected invoices; score all.

    Objective: mean log-loss + 0.01 * ||w||^2 / 2 over non-intercept weights, features
    unstandardised: Spark ML's ``LogisticRegression`` with ``regParam=0.01`` and
    ``elasticNetParam=0`` minimises exactly this, distributed (L-BFGS over partitions).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    feats = rejection_features(invoices)
    train = feats.where(F.col("label").isNotNull())
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCol="insurer", outputCol="insurer_ix", handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=["insurer_ix"], outputCols=["insurer_vec"], dropLast=False, handleInvalid="keep"),
            VectorAssembler(inputCols=["amount", "no_code", "insurer_vec"], outputCol="features"),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                regParam=REJECTION_REG,
                elasticNetParam=0.0,
                standardization=False,
                fitIntercept=True,
                maxIter=1000,
                tol=1e-10,
            ),
        ]
    )
    model = pipe.fit(train)
    scored = model.transform(feats.where(F.col("invoice_claim_id").isNotNull()))
    from pyspark.ml.functions import vector_to_array

    return scored.select("invoice_claim_id", vector_to_array("probability")[1].alias("score"))
