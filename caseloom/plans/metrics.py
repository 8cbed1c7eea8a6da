"""Operational measures built on the marts: provider response times, visit
attendance per referral and 72-hour visit timeliness per removal episode.

Each is one aggregation or one keyed join over mart rows, so it scales with
the marts it reads; none needs a window over a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.functions import columns as C
from caseloom.operators import versions
from caseloom.plans.base import dedupe_copies


def provider_response_times(provider_mart: DataFrame) -> DataFrame:
    """Hours from a provider receiving a referral to its accept or reject decision.

    Rows without a handoff time or a decision keep NULL hours; a decision
    recorded before the handoff gives negative hours, so such data shows up.
    """
    hours = (F.unix_timestamp("dt_provider_decision") - F.unix_timestamp("dt_provider_received")) / 3600.0
    return provider_mart.select(
        "id_visitation_referral", "id_provider", "provider_name", "dt_provider_received",
        "dt_provider_decision", "provider_decision",
        F.round(hours, 2).alias("hours_to_decision")).distinct()


def visit_attendance_summary(reports: DataFrame) -> DataFrame:
    """Per referral: live report counts by outcome and the first and last visit dates.

    One partial aggregation per referral over distinct current, undeleted
    report versions, so a referral with a large share of the reports is
    combined map-side.
    """
    live = dedupe_copies(versions.live(reports), "versionId")
    attended = F.col("reportType").isin("Parent", "Sibling")
    missed = F.col("reportType") == "Missed-no-show"
    return live.groupBy(F.col("serviceReferralId").alias("id_visitation_referral")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.col("state") == "approved", 1)).alias("approved_reports"),
        F.count(F.when(attended, 1)).alias("attended_visits"),
        F.count(F.when(missed, 1)).alias("missed_visits"),
        F.count(F.when(attended & F.coalesce(F.col("virtual"), F.lit(False)), 1)).alias("virtual_visits"),
        F.min(F.when(attended, F.col("date"))).alias("dt_first_attended_visit"),
        F.max(F.when(attended, F.col("date"))).alias("dt_last_attended_visit"))


def episode_visit_timeliness(removal_episodes: DataFrame, within_days: int = 3) -> DataFrame:
    """Days from the removal (placement) date to the first attended visit of each episode,
    and whether the visit happened within ``within_days`` days."""
    days = F.datediff("dt_first_attended_visit", "dt_opd_coalesced")
    return removal_episodes.select(
        "id_child_removal_episode", "id_person", "dt_opd_coalesced", "dt_first_attended_visit",
        "fl_first_referral_72_hour", days.alias("days_to_first_visit"),
        F.when(days.isNotNull(), C.flag_10(days <= within_days)).alias("fl_visit_within_window"))


def monthly_visit_billing(visit_reports: DataFrame, reports: DataFrame) -> DataFrame:
    """Per provider and month: attended and missed visits, visit minutes and travel distance.

    ``visit_reports`` is the visit report mart, of which approved reports count; type and date
    come from the same version of the raw ``reports``.  A visit that stops before it starts ran
    past midnight.  Reports without a provider or a date form groups of their own.
    """
    details = versions.one_per_entity(versions.live(reports), "reportType", "date").withColumnRenamed("id", "id_visit_report")
    approved = visit_reports.where(F.col("fl_approved") == 1).join(details, "id_visit_report")
    attended = F.col("reportType").isin("Parent", "Sibling")
    seconds = F.unix_timestamp("dt_visit_stop") - F.unix_timestamp("dt_visit_start")
    minutes = F.when(seconds < 0, seconds + 86400).otherwise(seconds) / 60
    return approved.groupBy("id_provider", F.trunc("date", "month").alias("month")).agg(
        F.count_if(attended).alias("attended_visits"),
        F.count_if(F.col("reportType") == "Missed-no-show").alias("missed_visits"),
        F.coalesce(F.sum(F.when(attended, minutes)), F.lit(0.0)).alias("visit_minutes"),
        F.coalesce(F.sum("travel_distance_child_to_visit"), F.lit(0.0)).alias("travel_distance"))
