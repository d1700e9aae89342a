"""Reports and checks built on the refresh stages. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions import json_scalar
from claimflow.operators import codes, consultations, insights, quality, visits
from claimflow.plans.pipeline import QUARANTINE, Warehouse
from claimflow.sources.tables import Sources


# -- feeds and reconciliation --------------------------------------------------------------
def feed_key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that no consultation can be tied to (no id, or an id that does not exist)."""
    return Warehouse(spark, data_dir).replace(QUARANTINE)


def unmatched_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharges with no invoice for the same consultation: claims not yet billed."""
    w = Warehouse(spark, data_dir)
    cols = ["consultation_id", "old_consultation_id", "status_discharge", "consultation_date", "payor_name"]
    return quality.unmatched(w.discharges, w.invoices, cols)


def unmatched_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices with no discharge for the same consultation."""
    w = Warehouse(spark, data_dir)
    cols = ["consultation_id", "old_consult_id", "invoice_claim_id", "invoice_date", "insurance_name", "final_status"]
    return quality.unmatched(w.invoices, w.discharges, cols)


def feed_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once in either claim feed."""
    s = Sources(spark, data_dir)
    return quality.duplicate_rows(s.discharge_feed, "discharge", "consultation_id", "old_consultation_id").unionByName(
        quality.duplicate_rows(s.invoice_feed, "invoice", "consult_id", "old_consult_id")
    )


def claim_fee_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched discharge/invoice pairs whose invoiced fees differ from the approved prices."""
    w = Warehouse(spark, data_dir)
    return quality.fee_discrepancy(w.discharges, w.invoices)


def legacy_migration_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many feed rows the legacy id migration resolves, per feed."""
    w = Warehouse(spark, data_dir)
    return quality.migration_coverage(w.src.discharge_feed, "discharge", "consultation_id", "old_consultation_id", w.id_map).unionByName(
        quality.migration_coverage(w.src.invoice_feed, "invoice", "consult_id", "old_consult_id", w.id_map)
    )


def ledger_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consultations whose claims fan out into several ledger rows."""
    w = Warehouse(spark, data_dir)
    return quality.ledger_multiplicity(w.discharges, w.invoices, w.ledger)


def invoice_lag_by_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from consultation to invoice per insurer and invoice month."""
    w = Warehouse(spark, data_dir)
    return insights.invoice_lag_by_insurer(w.invoices, w.current)


# -- reference data and payloads -----------------------------------------------------------
def profile_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account codes carried by more than one patient profile."""
    return quality.profile_code_conflicts(Sources(spark, data_dir).profiles)


def member_plan_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member cards on several plans or on no plan."""
    return quality.member_plan_conflicts(Sources(spark, data_dir).plan_member)


def insurer_alias_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insurer lookup keys that map to more than one canonical name."""
    return quality.insurer_alias_conflicts(Sources(spark, data_dir).insurer_alias)


def payor_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member cards per payor and corporate."""
    return insights.payor_member_counts(Warehouse(spark, data_dir).member_dim)


def json_payload_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consultations whose JSON payloads cannot yield the insurance or identity fields."""
    return quality.json_payload_defects(Warehouse(spark, data_dir).current)


def status_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consultations whose re-ingested rows disagree on status."""
    w = Warehouse(spark, data_dir)
    return quality.status_change_history(w.src.consultation, w.current)


def department_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consultations whose department is missing from the department table."""
    w = Warehouse(spark, data_dir)
    return quality.department_coverage(w.current, w.src.department)


# -- consultations and patients ------------------------------------------------------------
def consultation_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly general-practice and specialist consultation counts by local month."""
    return insights.consultation_type_mix(Warehouse(spark, data_dir).facts)


def visit_frequency_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient profiles per completed-visit frequency segment."""
    return insights.visit_frequency_segments(consultations.first_transaction(Warehouse(spark, data_dir).facts))


def visit_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Care episodes per patient, split by more than seven days without a visit."""
    return visits.visit_episodes(Warehouse(spark, data_dir).facts)


def profile_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours since the same patient's previous consultation."""
    return visits.visit_gaps(Warehouse(spark, data_dir).facts)


def shared_card_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member cards used by three or more patient profiles."""
    cur = Warehouse(spark, data_dir).current
    return visits.shared_card_profiles(cur, json_scalar("insurance_data", "member_code"))


def shared_card_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of patient profiles linked by shared member cards or user accounts."""
    cur = Warehouse(spark, data_dir).current
    return visits.shared_card_rings(cur, json_scalar("insurance_data", "member_code"))


# -- fraud and insurer reports -------------------------------------------------------------
def burst_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consultations among three or more visits of a patient with one code within seven days."""
    return visits.burst_visits(Warehouse(spark, data_dir).portal)


def flagged_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile, consultations flagged by each fraud rule and the date range."""
    return insights.flagged_profile_summary(Warehouse(spark, data_dir).flags)


def fraud_flag_rates_by_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of consultations carrying each fraud flag, per insurer."""
    return insights.fraud_flag_rates_by_insurer(Warehouse(spark, data_dir).master)


def doctor_fraud_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consultations per doctor and how many carry each fraud flag, to rank doctors for review."""
    return insights.fraud_flag_rates(Warehouse(spark, data_dir).master, "doctor_id")


def insurer_rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice outcome counts and rejection rate per insurer and invoice month."""
    return insights.rejection_rates(Warehouse(spark, data_dir).invoices)


def monthly_claims_by_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly B2B claim counts and amounts per insurer."""
    return insights.monthly_claims_by_insurer(Warehouse(spark, data_dir).master)


def funnel_rates_by_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescription, order and success rates per insurer."""
    return insights.funnel_rates_by_insurer(Warehouse(spark, data_dir).master)


def unresolved_insurer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw insurer names no lookup resolves, so reporting falls back to the payor name."""
    from claimflow.operators import reporting

    w = Warehouse(spark, data_dir)
    p = w.portal.select("consultation_id", "insurance_name", "payor_code", "payor_name")
    r = reporting.resolve_insurer(p.where(F.col("insurance_name").isNotNull()), w.src.insurer_alias)
    miss = r.where(F.col("__insurer_tier") == 5)
    return miss.groupBy(F.col("insurance_name").alias("raw_name")).agg(
        F.count(F.lit(1)).alias("consultations"), F.sum(F.col("payor_name").isNull().cast("long")).alias("fallback_null")
    )


def approx_distinct_patients_by_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patient profiles per insurer and month (exact when small)."""
    return insights.approx_distinct_patients(Warehouse(spark, data_dir).master)


def approx_claim_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of B2B claim amounts per insurer."""
    return insights.approx_claim_quantiles(Warehouse(spark, data_dir).master)


def claim_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 2% stratified audit sample of B2B claims per insurer."""
    return insights.audit_sample(Warehouse(spark, data_dir).master)


def anomalous_claim_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """B2B claims more than three standard deviations above their insurer's mean."""
    return insights.anomalous_claim_amounts(Warehouse(spark, data_dir).master)


def claim_rejection_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejection probability of every invoice from a model fit on approved/rejected invoices."""
    return insights.claim_rejection_scores(Warehouse(spark, data_dir).invoices)


# -- diagnosis reports ---------------------------------------------------------------------
def diagnosis_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and consultations per cleaned diagnosis code."""
    return insights.diagnosis_code_frequency(Warehouse(spark, data_dir).codes)


def diagnosis_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of cleaned codes recorded together on a consultation, with consultation counts."""
    return insights.diagnosis_cooccurrence(Warehouse(spark, data_dir).codes)


def nonstandard_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned codes that do not look like ICD-10 codes."""
    return insights.nonstandard_codes(Warehouse(spark, data_dir).codes)


def diagnosis_by_consultation_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned code counts split by general practice and specialist consultations."""
    w = Warehouse(spark, data_dir)
    return insights.diagnosis_by_consultation_type(w.codes, w.facts)


def top_diagnoses_per_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent cleaned codes per resolved insurer."""
    w = Warehouse(spark, data_dir)
    return insights.top_diagnoses_per_insurer(w.codes, w.master)


def approx_top_diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter diagnosis codes: those above 1% of all code rows."""
    return insights.heavy_hitter_codes(Warehouse(spark, data_dir).codes)


def invalid_diagnosis_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows whose diagnosis text yields no usable code."""
    return insights.invalid_diagnosis_text(Warehouse(spark, data_dir).ledger, codes.clean_codes(F.col("icdx")))


def diagnosis_feed_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consultations whose discharge and invoice diagnoses clean to different code sets."""
    w = Warehouse(spark, data_dir)
    return insights.diagnosis_feed_disagreement(w.discharges, w.invoices, codes.clean_codes)


def diagnosis_repair_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each fixed repair rule fires on ledger diagnosis tokens."""
    w = Warehouse(spark, data_dir)
    return insights.repair_hits(codes.step3_tokens(w.ledger), codes.repair_rules_frame(spark))
