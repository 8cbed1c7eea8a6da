"""Roster operators over the people embedded in referral and report documents.

A referral lists its children and parents as JSON arrays; visit reports list
attendees.  Rosters are built with generators and higher-order array
functions on each row, so the only shuffles are the final de-duplication and
the joins to the reports on the referral id, where a referral that owns a large
share of the reports is dealt over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom import config
from caseloom.functions import columns as C
from caseloom.functions import json as J
from caseloom.operators.skew import HotKeys, split_join
from caseloom.sources import schemas

ROSTER_COLUMNS = ("id_visitation_referral", "id_person", "first_name", "last_name", "role",
                  "cd_role", "dt_opd")


def roster(referral_versions: DataFrame, referral: str = "id") -> DataFrame:
    """Distinct (referral, person, names, role, code, OPD) from the child and parent arrays.

    Names are kept exactly as entered; a NULL, empty or unparseable array adds nothing.
    """
    child, parent = config.ROLE_CHILD, config.ROLE_PARENT
    children = F.transform(
        J.elements("childDetails", schemas.CHILD_DETAILS),
        lambda e: F.struct(
            e["childFamlinkPersonID"].alias("id_person"), e["childFirstName"].alias("first_name"),
            e["childLastName"].alias("last_name"), F.lit(child[0]).alias("role"),
            F.lit(child[1]).alias("cd_role"), C.safe_date(e["childOpd"]).alias("dt_opd")))
    parents = F.transform(
        J.elements("parentGuardianDetails", schemas.PARENT_GUARDIAN_DETAILS),
        lambda e: F.struct(
            e["parentGuardianId"].alias("id_person"), e["parentGuardianFirstName"].alias("first_name"),
            e["parentGuardianLastName"].alias("last_name"), F.lit(parent[0]).alias("role"),
            F.lit(parent[1]).alias("cd_role"), F.lit(None).cast("date").alias("dt_opd")))
    people = referral_versions.select(
        F.col(referral).alias("id_visitation_referral"),
        F.inline(F.concat(children, parents)))
    return people.select(*ROSTER_COLUMNS).distinct()


def reconcile_roles(roster_rows: DataFrame) -> DataFrame:
    """One role per person: a parent who is also a dated child on the referral becomes a child.

    Rows without a person id are dropped.  Per (referral, person) the number
    of rows and the earliest child OPD are aggregated and joined back, then a
    Parent row on a pair with several rows and a child OPD is recoded.
    """
    kept = roster_rows.where(F.col("id_person").isNotNull() & (F.col("id_person") != ""))
    pair = ["id_visitation_referral", "id_person"]
    stats = kept.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(F.when(F.col("role") == config.ROLE_CHILD[0], F.col("dt_opd"))).alias("_child_opd"))
    recode = ((F.col("role") == config.ROLE_PARENT[0]) & (F.col("_rows") > 1)
              & F.col("_child_opd").isNotNull())
    child = config.ROLE_CHILD
    return (kept.join(stats, pair)
            .select(
                "id_visitation_referral", "id_person", "first_name", "last_name",
                F.when(recode, F.lit(child[0])).otherwise(F.col("role")).alias("role"),
                F.when(recode, F.lit(child[1])).otherwise(F.col("cd_role")).alias("cd_role"),
                F.when(recode, F.col("_child_opd")).otherwise(F.col("dt_opd")).alias("dt_opd"))
            .distinct())


def _is_true(c: Column) -> Column:
    return J.is_true_text(c)


SAFETY_FLAG_COLUMNS = (
    ("fl_safety_issue_anger_outburst", "angerOutbursts"),
    ("fl_safety_issue_inappropriate_conversation", "inappropriateConversation"),
    ("fl_safety_issue_no_contact_order", "restrainingOrder"),
    ("fl_safety_issue_dv", "domesticViolence"),
)


def array_profile(referral_versions: DataFrame) -> DataFrame:
    """Four any-true safety flags (1/NULL) and distinct child and parent counts per version.

    When any of the three arrays is missing, empty or unparseable, all six
    outputs are NULL, as the referral mart has always reported them.  Each
    document is parsed once into a column that the flags and counts share.
    """
    parsed = (referral_versions
              .withColumn("_kids", J.parse_array("childDetails", schemas.CHILD_DETAILS))
              .withColumn("_adults", J.parse_array("parentGuardianDetails", schemas.PARENT_GUARDIAN_DETAILS))
              .withColumn("_issues", J.parse_array("safetyIssues", schemas.SAFETY_ISSUES)))
    kids, adults, issues = F.col("_kids"), F.col("_adults"), F.col("_issues")
    complete = (F.coalesce(F.size(kids), F.lit(0)) > 0) & (F.coalesce(F.size(adults), F.lit(0)) > 0) \
        & (F.coalesce(F.size(issues), F.lit(0)) > 0)
    child_ids = F.filter(F.transform(kids, lambda e: e["childFamlinkPersonID"]),
                         lambda x: x.isNotNull() & (x != ""))
    parent_ids = F.filter(F.transform(adults, lambda e: e["parentGuardianId"]), lambda x: x.isNotNull())

    def flagged(key: str):
        return lambda e: _is_true(e[key])

    flags = [F.when(complete & F.exists(issues, flagged(key)), F.lit(1)).alias(name)
             for name, key in SAFETY_FLAG_COLUMNS]
    return parsed.select(
        *referral_versions.columns, *flags,
        F.when(complete, F.size(F.array_distinct(child_ids)).cast("long")).alias("child_count"),
        F.when(complete, F.size(F.array_distinct(parent_ids)).cast("long")).alias("parent_count"))


def roster_by_referral(roster_rows: DataFrame) -> DataFrame:
    """The fully named roster members of each referral as one array column ``members``.

    The array is bounded by the referral's own embedded child and parent lists.
    """
    named = roster_rows.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
    return named.groupBy("id_visitation_referral").agg(
        F.array_distinct(F.collect_list(F.struct("first_name", "last_name", "role"))).alias("members"))


def absence_flags(reports: DataFrame, roster_rows: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """fl_any_parent_missed and fl_any_missed per report version; ``hot`` lists referrals with many reports."""
    members = roster_by_referral(roster_rows).withColumnRenamed(
        "id_visitation_referral", "serviceReferralId")
    return mark_absences(split_join(reports, members, "serviceReferralId", "left", hot or [], "versionId"))


def mark_absences(reports: DataFrame) -> DataFrame:
    """fl_any_parent_missed and fl_any_missed of reports with their referral's roster in ``members``.

    A member is absent when no attendee has the same first and last name and a
    relationship equal to the member's role.  A 'Missed-no-show' report sets
    both flags.
    """
    reports = reports.withColumn("_attendees", J.elements("visitAttendees", schemas.VISIT_ATTENDEES))
    attendees = F.col("_attendees")

    def absent(m: Column) -> Column:
        # an attendee with a missing field is nobody on the roster
        return ~F.exists(attendees, lambda a: F.coalesce(
            (a["attendeeFirstName"] == m["first_name"]) & (a["attendeeLastName"] == m["last_name"])
            & (a["attendeeRelationship"] == m["role"]), F.lit(False)))

    roster_col = F.coalesce(F.col("members"), F.array().cast("array<struct<first_name:string,last_name:string,role:string>>"))
    missed = F.coalesce(F.col("reportType") == "Missed-no-show", F.lit(False))
    any_absent = F.exists(roster_col, absent)
    parent_absent = F.exists(roster_col, lambda m: (m["role"] == config.ROLE_PARENT[0]) & absent(m))
    return reports.select(
        "*",
        C.flag_10(missed | parent_absent).alias("fl_any_parent_missed"),
        C.flag_10(missed | any_absent).alias("fl_any_missed")).drop("members", "_attendees")
