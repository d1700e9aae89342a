"""Patient visit analytics: episodes, gaps between visits, seven-day bursts, shared cards.

A clinic pool profile or card can hold a large share of all rows, so no job here
sorts a profile's rows in one task. Visits are first aggregated to calendar buckets
(days or hours) per profile, which are bounded by the calendar, and windows run over
those buckets; row-level answers are joined back by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions import literal_split, success_status, trim_ws, utc_date
from claimflow.operators.graph import connected_components

EPISODE_GAP_HOURS = 168
BURST_SPAN_DAYS = 7
BURST_MIN_VISITS = 3
SHARED_CARD_MIN_PROFILES = 3


def _hours(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def visit_episodes(visits: DataFrame, gap_hours: int = EPISODE_GAP_HOURS) -> DataFrame:
    """Care episodes per profile: a new one starts after more than ``gap_hours`` without a visit.

    Gaps inside one calendar day are under 24 hours, so episodes can only break
    between days: rows are reduced to per-(profile, day) first/last times and counts,
    and the break test runs over those day buckets.
    """
    v = visits.where(F.col("profile_id").isNotNull() & F.col("created_at").isNotNull())
    days = v.groupBy("profile_id", utc_date("created_at").alias("day")).agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"), F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("profile_id").orderBy("day")
    prev_last = F.lag("last_at").over(w)
    starts = F.when(prev_last.isNull() | (_hours(F.col("first_at"), prev_last) > gap_hours), 1).otherwise(0)
    days = days.withColumn("__start", starts)
    days = days.withColumn("episode_no", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return days.groupBy("profile_id", "episode_no").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n").cast("bigint").alias("consultations")
    )


def visit_gaps(visits: DataFrame) -> DataFrame:
    """Hours since the same profile's latest strictly earlier visit, for every visit.

    Distinct visit times are bucketed by hour. Inside a bucket the previous distinct
    time comes from a window over that (profile, hour) only; the first time of a bucket
    looks back to the latest time of the profile's previous non-empty hour, found by a
    window over hour buckets.
    """
    v = visits.where(F.col("profile_id").isNotNull() & F.col("created_at").isNotNull())
    times = v.select("profile_id", "created_at").distinct().withColumn("__hour", F.date_trunc("hour", "created_at"))
    inner = Window.partitionBy("profile_id", "__hour").orderBy("created_at")
    times = times.withColumn("__prev_in", F.lag("created_at").over(inner))
    hours = times.groupBy("profile_id", "__hour").agg(F.max("created_at").alias("__hour_max"))
    outer = Window.partitionBy("profile_id").orderBy("__hour")
    hours = hours.withColumn("__prev_hour_max", F.lag("__hour_max").over(outer)).drop("__hour_max")
    times = times.join(hours, ["profile_id", "__hour"]).withColumn(
        "__prev", F.coalesce("__prev_in", "__prev_hour_max")
    )
    j = v.join(times.select("profile_id", "created_at", "__prev"), ["profile_id", "created_at"])
    return j.select("consultation_id", "profile_id", _hours(F.col("created_at"), F.col("__prev")).cast("double").alias("gap_hours"))


def burst_visits(portal: DataFrame, span_days: int = BURST_SPAN_DAYS, min_visits: int = BURST_MIN_VISITS) -> DataFrame:
    """Consultations that are one of ``min_visits``+ visits of a profile with one code within ``span_days``.

    Tokens are the ',' pieces of the diagnosis text, trimmed and upper-cased, '' dropped.
    Per (profile, token), distinct consultations are counted per date; a date window
    ``[s, s + span]`` qualifies when it holds ``min_visits`` or more, and a visit on
    date ``t`` is flagged when some qualifying window starts in ``[t - span, t]``. Both
    are range windows over distinct dates, never over rows.
    """
    base = portal.where(
        success_status("status_discharge") & F.col("profile_id").isNotNull() & F.col("invoice_date").isNotNull()
    ).select("consultation_id", "profile_id", F.col("invoice_date").alias("date"), "icdx")
    tokens = (
        base.select("consultation_id", "profile_id", "date", F.explode(literal_split("icdx", ",")).alias("token"))
        .withColumn("token", F.upper(trim_ws("token")))
        .where(F.col("token") != "")
        .distinct()
    )
    per_day = tokens.groupBy("profile_id", "token", "date").agg(F.count(F.lit(1)).alias("n"))
    dn = F.unix_date("date")
    w = Window.partitionBy("profile_id", "token").orderBy(dn)
    per_day = per_day.withColumn("__ahead", F.sum("n").over(w.rangeBetween(0, span_days)))
    per_day = per_day.withColumn("__starts", (F.col("__ahead") >= min_visits).cast("int"))
    per_day = per_day.withColumn("__covered", F.max("__starts").over(w.rangeBetween(-span_days, 0)))
    flagged = per_day.where(F.col("__covered") == 1).select("profile_id", "token", "date")
    hits = tokens.join(flagged, ["profile_id", "token", "date"], "left_semi")
    return hits.groupBy("consultation_id", "date", "profile_id").agg(F.count(F.lit(1)).cast("int").alias("codes"))


def shared_card_profiles(current: DataFrame, member_code: Column, min_profiles: int = SHARED_CARD_MIN_PROFILES) -> DataFrame:
    """Member cards used by ``min_profiles`` or more distinct patient profiles."""
    v = current.select("patient_profile_id", "created_at", member_code.alias("member_code")).where(
        F.col("patient_profile_id").isNotNull() & F.col("member_code").isNotNull()
    )
    per = v.groupBy("member_code").agg(
        F.countDistinct("patient_profile_id").alias("profiles"),
        F.count(F.lit(1)).alias("consultations"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return per.where(F.col("profiles") >= min_profiles)


def shared_card_rings(current: DataFrame, member_code: Column) -> DataFrame:
    """Profiles linked, directly or through others, by a shared member card or user account.

    The graph is bipartite (profile-card and profile-user edges), so a card used by
    very many profiles adds one edge per profile instead of one per pair of profiles.
    """
    v = current.where(F.col("patient_profile_id").isNotNull()).select(
        F.concat(F.lit("p:"), F.col("patient_profile_id").cast("string")).alias("p"),
        member_code.alias("card"),
        F.col("patient_user_id").cast("string").alias("user"),
    )
    card_edges = v.where(F.col("card").isNotNull()).select(F.col("p").alias("u"), F.concat(F.lit("c:"), "card").alias("v"))
    user_edges = v.where(F.col("user").isNotNull()).select(F.col("p").alias("u"), F.concat(F.lit("u:"), "user").alias("v"))
    comps = connected_components(card_edges.unionByName(user_edges))
    profiles = comps.where(F.col("node").startswith("p:")).select(
        F.substring("node", 3, 1_000_000).cast("bigint").alias("profile_id"), "component"
    )
    rings = profiles.groupBy("component").agg(F.min("profile_id").alias("ring_id"), F.count(F.lit(1)).alias("ring_size"))
    return profiles.join(rings.where(F.col("ring_size") >= 2), "component").select("profile_id", "ring_id", "ring_size")
