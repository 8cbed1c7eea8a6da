"""Operators on small hand-built rows: the traps of the reporting model.

All people, ids and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from caseloom.functions import columns as C
from caseloom.operators import roster, tenant, versions, workflow
from caseloom.plans import assessments, audits, episodes as episode_plans, marts
from caseloom.sources import schemas

from caseloom_helpers import frame

T = dt.datetime


LOG = "id_visitation_referral long, id_organization long, cd_event int, dt_event date, dt_action timestamp"


def test_not_in_keeps_unknown_and_drops_null_when_excluded_exists(spark):
    reports = spark.createDataFrame([(1, 10), (2, 20), (3, 99), (4, None)], "id long, ref long")
    excluded = spark.createDataFrame([(20,)], "id long")
    kept = {r.id for r in tenant.not_in(reports, "ref", excluded).collect()}
    assert kept == {1, 3}
    nothing = spark.createDataFrame([], "id long")
    assert {r.id for r in tenant.not_in(reports, "ref", nothing).collect()} == {1, 2, 3, 4}


def test_excluded_ids_need_no_tenant_version(spark):
    refs = frame(spark, "service_referrals", [
        {"versionId": 1, "id": 10, "organizationId": 5}, {"versionId": 2, "id": 10, "organizationId": 9},
        {"versionId": 3, "id": 20, "organizationId": 9}])
    contracts = spark.createDataFrame([(5, 21), (9, 7)], "contractedOrganizationId long, contractOwnerId long")
    ex = tenant.excluded_ids(refs, tenant.tenant_organization_ids(contracts))
    assert [r.id for r in ex.collect()] == [20]


def test_never_deleted_drops_the_whole_referral(spark):
    refs = frame(spark, "service_referrals", [
        {"versionId": 1, "id": 10, "isCurrentVersion": False, "deletedAt": T(2024, 1, 1)},
        {"versionId": 2, "id": 10, "isCurrentVersion": True},
        {"versionId": 3, "id": 20, "isCurrentVersion": True}])
    assert [r.id for r in versions.never_deleted(refs).collect()] == [20]


def test_handoff_time_is_previous_versions_update(spark):
    orgs = frame(spark, "organizations", [{"id": 300, "routingOrg": True}, {"id": 5, "routingOrg": False}])
    refs = frame(spark, "service_referrals", [
        {"versionId": 1, "id": 10, "organizationId": 300, "updatedAt": T(2024, 1, 1, 9)},
        {"versionId": 2, "id": 10, "organizationId": 5, "updatedAt": T(2024, 1, 1, 11)}])
    got = workflow.handoffs(refs, workflow.router_ids(orgs)).collect()
    assert [(r.organizationId, r.dt_provider_received) for r in got] == [(5, T(2024, 1, 1, 9))]


def test_owner_returning_keeps_first_start(spark):
    refs = frame(spark, "service_referrals", [
        {"versionId": 1, "id": 10, "organizationId": 1, "versionCreatedAt": T(2024, 1, 1), "formVersion": "Ingested"},
        {"versionId": 2, "id": 10, "organizationId": 2, "versionCreatedAt": T(2024, 1, 5), "formVersion": "Ingested"},
        {"versionId": 3, "id": 10, "organizationId": 1, "versionCreatedAt": T(2024, 1, 9), "formVersion": "Ingested"}])
    reports = frame(spark, "visit_reports", [
        {"versionId": i, "id": i, "serviceReferralId": 10, "createdAt": at}
        for i, at in enumerate([T(2023, 12, 31), T(2024, 1, 4, 23), T(2024, 1, 5), T(2031, 5, 5)])])
    log = spark.createDataFrame([], LOG)
    owned = marts.owner_at_report_time(reports.join(marts.provider_history(refs, log), "serviceReferralId"))
    assert [r.id_provider for r in owned.orderBy("id").collect()] == [None, 1, 2, 2]


def test_tied_decision_is_null(spark):
    df = spark.createDataFrame([(T(2024, 1, 1), T(2024, 1, 1)), (T(2024, 1, 2), None), (None, None)],
                               "dt_provider_accepted timestamp, dt_provider_rejected timestamp")
    codes = [r.cd_provider_decision for r in workflow.latest_decision(df).collect()]
    assert codes == [None, 1, None]


def test_resolution_defaults_to_start_plus_180_days(spark):
    refs = frame(spark, "service_referrals", [{
        "versionId": 1, "id": 10, "isCurrentVersion": True, "formVersion": "Ingested",
        "startDate": dt.date(2024, 1, 1), "createdAt": T(2023, 12, 1)}])
    stages = frame(spark, "timeline_stages", [])
    types = frame(spark, "stage_types", [{"id": 11, "name": "Resolved", "defaultOrder": 11}])
    got = episode_plans.referral_end_dates(refs, stages, types).collect()
    assert got[0].dt_referral_resolved == dt.date(2024, 6, 29)


def test_profile_is_null_without_safety_issues(spark):
    refs = frame(spark, "service_referrals", [{
        "versionId": 1, "id": 10,
        "childDetails": json.dumps([{"childFamlinkPersonID": "1"}, {"childFamlinkPersonID": "2"}]),
        "parentGuardianDetails": json.dumps([{"parentGuardianId": "3"}]), "safetyIssues": "[]"}])
    row = roster.array_profile(refs).collect()[0]
    assert (row.child_count, row.parent_count, row.fl_safety_issue_dv) == (None, None, None)


def test_parent_listed_as_dated_child_becomes_child(spark):
    refs = frame(spark, "service_referrals", [{
        "versionId": 1, "id": 10,
        "childDetails": json.dumps([{"childFamlinkPersonID": "7", "childFirstName": "Ana", "childLastName": "Ro",
                                     "childOpd": "2022-03-01"}]),
        "parentGuardianDetails": json.dumps([{"parentGuardianId": "7", "parentGuardianFirstName": "Ana",
                                              "parentGuardianLastName": "Ro"}])}])
    rows = roster.reconcile_roles(roster.roster(refs)).collect()
    assert [(r.role, r.cd_role, r.dt_opd) for r in rows] == [("Child", 1, dt.date(2022, 3, 1))]


def test_absent_child_sets_any_flag_only(spark):
    people = spark.createDataFrame(
        [(10, "9", "Ana", "Ro", "Parent", 2, None), (10, "8", "Lu", "Ro", "Child", 1, None)],
        "id_visitation_referral long, id_person string, first_name string, last_name string, role string, "
        "cd_role int, dt_opd date")
    reports = frame(spark, "visit_reports", [{
        "versionId": 1, "id": 1, "serviceReferralId": 10, "reportType": "Parent",
        "visitAttendees": json.dumps([{"attendeeFirstName": "Ana", "attendeeLastName": "Ro",
                                       "attendeeRelationship": "Parent"}])}])
    row = roster.absence_flags(reports, people).collect()[0]
    assert (row.fl_any_parent_missed, row.fl_any_missed) == (0, 1)


def test_deviation_skips_equivalent_labels_and_keeps_first_report(spark):
    cre = spark.createDataFrame([("c_1", 10, dt.date(2024, 1, 1), dt.date(2024, 6, 1))],
                                "id_child_removal_episode string, id_visitation_referral long, dt_start date, "
                                "dt_referral_resolved date")
    refs = frame(spark, "service_referrals", [{"versionId": 1, "id": 10, "isCurrentVersion": True,
                                               "levelOfSupervision": "Unsupervised"}])
    reports = frame(spark, "visit_reports", [
        {"versionId": i, "id": i, "isCurrentVersion": True, "serviceReferralId": 10, "levelOfSupervision": t,
         "date": dt.date(2024, 2, i)} for i, t in ((1, "Transport Only"), (2, "Monitored"), (3, "Monitored"))])
    got = episode_plans.supervision_level_deviations(cre, refs, reports).collect()
    assert [(r.id_visit_source, r.supervision_level_report) for r in got] == [(2, "Monitored")]


def test_guard_drops_latest_milestone_after_visit(spark):
    refs = frame(spark, "service_referrals", [
        {"versionId": 1, "id": 10, "organizationId": 5, "versionCreatedAt": T(2024, 1, 1), "formVersion": "Ingested"}])
    reports = frame(spark, "visit_reports", [
        {"versionId": 1, "id": 1, "serviceReferralId": 10, "createdAt": T(2024, 1, 6), "date": dt.date(2024, 1, 5)}])
    log = spark.createDataFrame(
        [(10, 5, 8, dt.date(2024, 1, 1), T(2024, 1, 1)), (10, 5, 8, dt.date(2024, 1, 9), T(2024, 1, 9)),
         (10, 5, 10, None, T(2024, 1, 3, 9)), (10, 6, 10, None, T(2024, 1, 4))], LOG)
    row = marts.owner_at_report_time(reports.join(marts.provider_history(refs, log), "serviceReferralId")).first()
    assert (row.dt_provider_accepted, row.dt_first_visit_scheduled) == (None, dt.date(2024, 1, 3))


def test_names_join_with_and_without_null_parts(spark):
    df = spark.createDataFrame([(None, "Ana")], "last string, first string")
    row = df.select(C.last_comma_first("last", "first").alias("a"),
                    C.first_space_last_strict("first", "last").alias("b")).collect()[0]
    assert (row.a, row.b) == (", Ana", None)


def test_leap_day_birthday_age(spark):
    df = spark.createDataFrame([(dt.date(2021, 2, 28), dt.date(2020, 2, 29)),
                                (dt.date(2021, 3, 1), dt.date(2020, 2, 29))], "at date, born date")
    assert [r.age for r in df.select(C.whole_years_between("at", "born").alias("age")).collect()] == [0, 1]


def test_assignment_max_is_missing_when_any_form_lacks_it(spark):
    forms = frame(spark, "cansforms", [
        {"caseId": "a", "assignment1": 5, "assignment2": 1000, "assignment3": -1},
        {"caseId": "a", "assignment1": None, "assignment2": 2000, "assignment3": -1}])
    row = assessments.assessment_case_assignments(forms).collect()[0]
    assert row.dt_fpc is None and row.dt_eoi is None
    assert row.dt_trans == dt.datetime(1970, 1, 1, 0, 0, 2)


def test_ratings_drop_minus_one_and_people_without_ratings(spark):
    item = {"Id": "x1", "Rating": -1, "Comment": "a\tb  c "}
    assessment = {"FamilyFunctioningRatings": [item], "CaregiverAdvocacyRatings": None,
                  "ChildFunctioningList": [{"id": "p1", "Ratings": []}, {"id": "p2", "Ratings": [item]}],
                  "CaregiverFunctioningList": None}
    forms = spark.createDataFrame([("a", [assessment])], "caseId string, Assessments " +
                                  schemas.CANSFORMS["Assessments"].dataType.simpleString())
    fam = assessments.item_ratings(forms, "FamilyFunctioningRatings").collect()
    assert [(r.rating, r.comment, r.assessment_sequence) for r in fam] == [(None, "a b c ", 1)]
    kids = assessments.person_ratings(forms, "ChildFunctioningList").collect()
    assert [r.person_id for r in kids] == ["p2"]


def test_group_maximum_keeps_ties_and_first_per_group_keeps_one(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 3, "c"), (2, 1, "d")], "k long, v long, tag string")
    assert sorted(r.tag for r in versions.at_group_maximum(df, ["k"], "v").collect()) == ["a", "b", "d"]
    firsts = versions.first_per_group(df, ["k"], [F.col("v").desc(), F.col("tag").asc()]).collect()
    assert sorted(r.tag for r in firsts) == ["a", "d"]


def test_encode_first_match_wins_with_like_rules(spark):
    rules = [("Initial", 1, False), ("%Emergent 72%", 6, True), ("%", 9, True)]
    df = spark.createDataFrame([("Initial",), ("Emergent 72 hr",), ("x",), (None,)], "r string")
    assert [r.c for r in df.select(C.encode("r", rules).alias("c")).collect()] == [1, 6, 9, None]


def test_copies_are_told_apart_by_all_columns(spark):
    rows = [(1, "a", None), (1, None, "a"), (2, "a", "b"), (2, "b", "a"), (3, "a", None), (3, "a", None), (3, "a", None),
            (4, "", None), (4, None, None), (5, "a", "b"), (None, "a", "b"), (None, "a", "b")]
    found = audits.duplicate_keys(spark.createDataFrame(rows, "id long, x string, y string"), "t", "id")
    assert sorted(map(tuple, found.collect())) == [("t", "1", 2, False), ("t", "2", 2, False), ("t", "3", 3, True), ("t", "4", 2, False)]
