"""The life of insurance claims: status history, settlement, late invoicing and questionable invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions import local_time, success_status, trim_ws, upper_trim, utc_date
from claimflow.operators.joins import spread_join
from claimflow.operators.reporting import INVOICE_DATE_FLOOR

SETTLED_STATUSES = ("APPROVED", "PARTIAL APPROVED", "REJECTED")
PAID_STATUSES = ("APPROVED", "PARTIAL APPROVED")
VOID_ORDER_STATUSES = ("CANCELLED", "RETURNED")


def status_history(log: DataFrame) -> DataFrame:
    """One row per period in which a claim kept a status: ``claim_id, status, valid_from, valid_to``.

    The log may be repeated and out of order. Of several entries for one moment the one with the
    greatest event id counts. The last period of a claim has no ``valid_to``.
    """
    entries = log.where("claim_id IS NOT NULL AND status IS NOT NULL AND changed_at IS NOT NULL")
    moments = entries.groupBy("claim_id", "changed_at").agg(F.max(F.struct("event_id", upper_trim("status").alias("status"))).alias("last"))
    in_order = Window.partitionBy("claim_id").orderBy("changed_at")
    changes = moments.select("claim_id", "changed_at", "last.status").withColumn("before", F.lag("status").over(in_order))
    starts = changes.where("before IS NULL OR before <> status")
    return starts.select("claim_id", "status", F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(in_order).alias("valid_to"))


def settlement_lag(invoices: DataFrame, discharges: DataFrame, history: DataFrame) -> DataFrame:
    """Claims per insurer, how many are settled, and mean, median and longest days from discharge to settlement.

    The median is exact: claims are counted per insurer and lag, and the middle ones are found in
    the running totals, so no task holds all claims of an insurer.
    """
    claims = invoices.where("consultation_id IS NOT NULL AND invoice_claim_id IS NOT NULL").select(
        "consultation_id", "invoice_claim_id", upper_trim("insurance_name").alias("insurer")
    ).distinct()
    sent = discharges.where("consultation_id IS NOT NULL").groupBy("consultation_id").agg(utc_date(F.min("consultation_date")).alias("discharged"))
    last = history.where(F.col("valid_to").isNull() & F.col("status").isin(*SETTLED_STATUSES))
    settled = last.select(F.col("claim_id").alias("invoice_claim_id"), utc_date("valid_from").alias("settled_on"))
    lags = claims.join(sent, "consultation_id", "left").join(settled, "invoice_claim_id", "left")
    counts = lags.groupBy("insurer", F.datediff("settled_on", "discharged").alias("lag")).agg(F.count("*").alias("n"))

    known = F.when(F.col("lag").isNotNull(), F.col("n")).otherwise(0)
    by_insurer = Window.partitionBy("insurer")
    counts = counts.withColumn("upto", F.sum(known).over(by_insurer.orderBy(F.col("lag").asc_nulls_last()))).withColumn("all", F.sum(known).over(by_insurer))

    def nth(place: Column) -> Column:
        return F.min(F.when(F.col("upto") >= place, F.col("lag")))

    return counts.groupBy("insurer").agg(
        F.sum("n").alias("claims"), F.sum(known).alias("settled"),
        (F.sum(F.col("lag") * F.col("n")) / F.nullif(F.sum(known), F.lit(0))).cast("double").alias("mean_lag_days"),
        ((nth(F.ceil(F.col("all") / 2)) + nth(F.floor(F.col("all") / 2) + 1)) / 2).cast("double").alias("median_lag_days"),
        F.max("lag").alias("max_lag_days"),
    )


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def runoff_estimate(invoices: DataFrame, current: DataFrame) -> DataFrame:
    """Expected final invoice amount per insurer and visit month, by the chain-ladder method.

    Amounts form a triangle of visit month and delay in months. How much the known months grew
    from one delay to the next, per insurer, is applied to the months that are still open at the
    latest visit month. ``invoiced`` is what was known by then, ``outcome`` all that came later too.
    """
    visits = current.where("created_at IS NOT NULL").select(F.col("id").alias("consultation_id"), utc_date(local_time("created_at")).alias("visit"))
    amount = F.coalesce("invoice_consult_fee", F.lit(0)) + F.coalesce("invoice_rx_fee", F.lit(0))
    billed = utc_date("invoice_date")
    delay = F.when(billed >= F.lit(INVOICE_DATE_FLOOR), F.greatest(_month_number(billed) - _month_number(F.col("visit")), F.lit(0)))
    triangle = (
        invoices.drop("old_consult_id").distinct().join(visits, "consultation_id")
        .groupBy(upper_trim("insurance_name").alias("insurer"), F.trunc("visit", "month").alias("visit_month"), F.coalesce(delay, F.lit(0)).alias("delay"))
        .agg(F.sum(amount).cast("decimal(29,2)").alias("amount"))
    )
    # Months between each visit month and the latest of all: the delays known by then.
    age = triangle.agg(F.max(_month_number(F.col("visit_month")))).scalar() - _month_number(F.col("visit_month"))
    triangle = triangle.withColumn("age", age)

    # An amount counts towards every later delay; growth from k to k + 1 needs both to be known.
    steps = F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), F.col("age") - 1)
    seen = triangle.where("age > 0 AND delay <= age").select("insurer", "delay", "amount", F.explode(steps).alias("step"))
    growth = seen.groupBy("insurer", "step").agg(F.sum("amount").alias("after"), F.sum(F.when(F.col("delay") <= F.col("step"), F.col("amount"))).alias("before"))
    growth = growth.where("before <> 0").select(F.col("insurer").alias("of"), "step", (F.col("after").cast("double") / F.col("before").cast("double")).alias("factor"))

    months = triangle.groupBy("insurer", "visit_month", "age").agg(
        F.coalesce(F.sum(F.when(F.col("delay") <= F.col("age"), F.col("amount"))), F.lit(0)).cast("decimal(29,2)").alias("invoiced"),
        F.sum("amount").cast("decimal(29,2)").alias("outcome"),
    )
    to_come = months.join(growth, F.col("insurer").eqNullSafe(F.col("of")) & (F.col("step") >= F.col("age")), "left")
    return to_come.groupBy("insurer", "visit_month", "invoiced", "outcome").agg(F.coalesce(F.product("factor"), F.lit(1.0)).alias("growth")).select(
        "insurer", "visit_month", "invoiced", (F.col("invoiced").cast("double") * F.col("growth")).alias("expected"), "outcome"
    )


def audit_exceptions(invoices: DataFrame, discharges: DataFrame, med_order: DataFrame) -> DataFrame:
    """``(invoice_claim_id, issue)`` of invoiced claims to question before payment.

    Issues: ``order_unknown`` and ``order_cancelled`` (drugs are billed on an order that doesn't
    exist or was cancelled or returned), ``billed_twice`` (another claim bills the same
    consultation) and ``no_success`` (approved without a successful discharge). Every check adds a
    flag to the invoice rows; one aggregate turns the flags into issues.
    """
    claims = invoices.where("invoice_claim_id IS NOT NULL")
    orders = F.filter(F.array(trim_ws("invoice_order_id"), trim_ws("invoice_order_id2")), lambda o: o.isNotNull() & (o != ""))
    rows = claims.select(
        "invoice_claim_id", "consultation_id", upper_trim("final_status").isin(*PAID_STATUSES).alias("paid"),
        F.explode_outer(F.when(F.col("invoice_rx_fee") > 0, orders)).alias("order"),
    ).distinct()
    known = med_order.select(F.col("id").cast("string").alias("known_order"), upper_trim("order_status").isin(*VOID_ORDER_STATUSES).alias("void"))
    ids = claims.where("consultation_id IS NOT NULL").groupBy(F.col("consultation_id").alias("billed_id"))
    twice = ids.agg((F.min("invoice_claim_id") != F.max("invoice_claim_id")).alias("twice"))
    success = discharges.where(success_status("status_discharge")).select(F.col("consultation_id").alias("success_id")).distinct()
    checked = spread_join(rows, known, [("order", "known_order")])
    checked = spread_join(spread_join(checked, twice, [("consultation_id", "billed_id")]), success, [("consultation_id", "success_id")])
    flags = {
        "order_unknown": F.col("order").isNotNull() & F.col("known_order").isNull(),
        "order_cancelled": F.col("void"),
        "billed_twice": F.col("twice"),
        "no_success": F.col("paid") & F.col("consultation_id").isNotNull() & F.col("success_id").isNull(),
    }
    per_claim = checked.groupBy("invoice_claim_id").agg(*(F.max(flag).alias(issue) for issue, flag in flags.items()))
    issues = F.array_compact(F.array(*(F.when(F.col(issue), issue) for issue in flags)))
    return per_claim.select("invoice_claim_id", F.explode(issues).alias("issue"))


def retention_cohorts(consultation: DataFrame, completed: str) -> DataFrame:
    """Share of each month's new patients who complete a consultation in that and in each later month.

    A patient's active months are bits of one number per five years, which combine before any
    shuffle; patients with the same months are then counted together.
    """
    span = 60
    month = _month_number(utc_date(local_time("created_at"))) - 1
    active = consultation.where((F.col("consultation_status") == completed) & F.col("patient_profile_id").isNotNull() & F.col("created_at").isNotNull())
    bits = active.select("patient_profile_id", month.alias("month")).groupBy("patient_profile_id", F.floor(F.col("month") / span).cast("int").alias("era")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, month % {span})")).alias("bits")
    )
    alike = bits.groupBy("patient_profile_id").agg(F.array_sort(F.collect_list(F.struct("era", "bits"))).alias("eras")).groupBy("eras").agg(F.count("*").alias("n"))
    in_era = lambda era: F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(span - 1)), lambda bit: era["bits"].bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bit)) != 0),
        lambda bit: era["era"] * span + bit,
    )
    months = alike.select("n", F.flatten(F.transform("eras", in_era)).alias("months"))
    seen = months.select("n", F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = seen.groupBy("first", (F.col("month") - F.col("first")).cast("int").alias("months_later")).agg(F.sum("n").alias("active_profiles"))
    cohort = F.sum(F.when(F.col("months_later") == 0, F.col("active_profiles"))).over(Window.partitionBy("first"))
    return counts.withColumn("cohort_profiles", cohort).select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int"), F.lit(1)).alias("cohort_month"),
        "months_later", "cohort_profiles", "active_profiles", (F.col("active_profiles") / F.col("cohort_profiles")).alias("share"),
    )
