"""Hand-written rows and expected results for rules that span several tables.

All people, referrals and ratings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

from pyspark.sql import functions as F

from caseloom.operators import skew
from caseloom.plans import assessments, caseload, episodes, identities, incidents, marts, metrics

from caseloom_helpers import frame

D = dt.date


def test_split_join_equals_plain_join(spark):
    rng = random.Random(1)
    rows = [(i, 1 if i % 3 else rng.randrange(40)) for i in range(3000)] + [(9000, None)]
    reports = spark.createDataFrame(rows, "versionId long, k long").repartition(4)
    facts = spark.createDataFrame([(k, f"f{k}") for k in range(0, 40, 2)] + [(1, "a"), (1, "b")], "k long, fact string")
    hot = skew.hot_keys(reports, "k", parts=16)
    assert [k for k, _ in hot] == [1] and hot[0][1] >= 10
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = skew.split_join(reports, facts, "k", how, hot, "versionId")
        want = reports.join(facts, "k", how)
        assert got.columns == want.columns
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    # The hot key's rows lie in many slots of about equal size.
    slots = Counter(r[0] for r in reports.where("k = 1").select(F.pmod(F.xxhash64("versionId"), F.lit(hot[0][1]))).collect())
    assert max(slots.values()) < 3 * sorted(slots.values())[len(slots) // 2]


def referral(i, received, **more):
    return {"versionId": i, "id": i, "isCurrentVersion": True, "formVersion": "Ingested", "organizationId": 5,
            "routingOrganizationId": 300, "regionId": 1, "createdAt": dt.datetime(*received, 12), **more}


def test_daily_caseload_counts_each_day(spark):
    refs = [
        referral(1, (2024, 1, 1), endDate=D(2024, 1, 4)),
        referral(2, (2024, 1, 2), endDate=D(2024, 1, 2)),  # never open
        referral(3, (2024, 1, 3), endDate=D(2024, 1, 6), regionId=None),
        referral(4, (2024, 1, 3), endDate=D(2024, 1, 5), deletedAt=dt.datetime(2024, 2, 1)),  # not covered
    ]
    stages = [{"id": 1, "ServiceReferralId": 1, "StageTypeId": 8, "createdAt": dt.datetime(2024, 1, 3, 1),
               "deletedAt": dt.datetime(2024, 1, 9)}]
    got = caseload.daily_open_referrals(
        frame(spark, "service_referrals", refs), frame(spark, "timeline_stages", stages),
        frame(spark, "stage_types", [{"id": 8, "name": "Accepted", "defaultOrder": 2}]),
        frame(spark, "organizations", [{"id": 5, "name": "a"}, {"id": 300, "name": "b"}]),
        frame(spark, "organization_contracts", [{"contractedOrganizationId": 5, "contractOwnerId": 21}]))
    days = [D(2024, 1, d) for d in range(1, 6)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, *x) for x in zip(days, (1, 1, 0, 0, 0), (1, 1, 1, 0, 0), (1, 1, 0, 0, 0))]
        + [(None, *x) for x in zip(days, (0, 0, 1, 0, 0), (0, 0, 1, 1, 1), (0, 0, 1, 1, 1))], key=str)


def children(*people):
    return json.dumps([{"childFamlinkPersonID": i, "childFirstName": a, "childLastName": b} for i, a, b in people])


def test_missing_ids_are_found_but_never_guessed(spark):
    listed = {
        1: [(None, " ana ", "RO"), ("7", "Lu", "Ro"), ("", "Bo", "Li"), (" ", None, "Ro"), (None, "Ida", "Ek")],
        2: [("11", "Ana", "Ro")],  # an old version of referral 1
        3: [("12", "Ana", "Ro"), (21, "bo", "li"), ("31", "Ida", "Ek")],
        4: [("32", "IDA", "EK "), ("21 ", "Bo", "Li")],
    }
    refs = [{"versionId": v, "id": 1 if v < 3 else v, "isCurrentVersion": v != 2, "formVersion": "Ingested",
             "childDetails": children(*people)} for v, people in listed.items()]
    refs.append({"versionId": 9, "id": 9, "isCurrentVersion": True, "formVersion": "Ingested", "childDetails": "[{"})
    got = identities.missing_child_id_resolution(frame(spark, "service_referrals", refs))
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, 1, " ana ", "RO", "referral", 1, "11"), (1, 3, 1, "Bo", "Li", "all", 1, "21"),
        (1, 4, 1, None, "Ro", None, 0, None), (1, 5, 1, "Ida", "Ek", "all", 2, None)]


def test_item_change_compares_first_and_last_assessment(spark):
    def rated(*items):
        return [{"Id": i, "Rating": r, "Comment": None} for i, r in items]

    forms = [
        ("a", [{"FamilyFunctioningRatings": rated(("x", 1), ("x", 9), (None, 2), ("y", 3))},
               None,
               {"FamilyFunctioningRatings": rated(("x", -1), (None, 2), ("y", None))},
               {"FamilyFunctioningRatings": rated(("x", 4), ("x", 0)),
                "ChildFunctioningList": [{"id": "1", "Ratings": rated(("x", 3))}, None]},
               {"ChildFunctioningList": [{"id": "1", "Ratings": rated(("x", 1))}, {"id": "2", "Ratings": rated(("x", 5))},
                                         {"id": "3", "Ratings": None}]}]),
        ("a", [{"FamilyFunctioningRatings": rated(("x", 2))}, {"FamilyFunctioningRatings": rated(("x", 1))}]),
        ("gone", [{"FamilyFunctioningRatings": rated(("x", 2))}, {"FamilyFunctioningRatings": rated(("x", 1))}]),
        ("a", None),
    ]
    forms = frame(spark, "cansforms", [{"caseId": c, "Assessments": a} for c, a in forms])
    cases = frame(spark, "assessment_cases", [
        {"caseId": "a", "caseProfile": {"caseStatus": "active"}}, {"caseId": "gone", "caseProfile": {"caseStatus": "deleted"}}])
    got = assessments.assessment_item_change(forms, cases)
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("ChildFunctioningList", "x", 1, 1, 0, 0, -2.0), ("FamilyFunctioningRatings", "x", 2, 1, 0, 1, 1.0),
        ("FamilyFunctioningRatings", None, 1, 0, 1, 0, 0.0)]


def test_supervision_follows_the_latest_versions(spark):
    cre = spark.createDataFrame(
        [("a", 1, D(2024, 1, 1), D(2024, 3, 1)), ("b", 1, D(2024, 1, 1), D(2024, 3, 1)), ("a", 2, D(2024, 2, 1), D(2024, 6, 1))],
        "id_child_removal_episode string, id_visitation_referral long, dt_start date, dt_referral_resolved date")
    refs = frame(spark, "service_referrals", [
        {"versionId": v, "id": i, "isCurrentVersion": True, "levelOfSupervision": level}
        for v, i, level in ((1, 1, "Supervised"), (2, 1, "Monitored"), (3, 2, "Monitored"))])
    reports = frame(spark, "visit_reports", [
        {"versionId": v, "id": i, "isCurrentVersion": True, "serviceReferralId": 1, "levelOfSupervision": level, "date": D(2024, 2, v)}
        for v, i, level in ((1, 10, "Supervised"), (2, 10, "Monitored"), (3, 11, "Supervised"), (4, 12, "Supervised"))])
    deviations = episodes.supervision_level_deviations(cre, refs, reports)
    assert [tuple(r) for r in deviations.collect()] == [(1, 11, D(2024, 2, 3), "Monitored", "Supervised")]
    levels = episodes.child_removal_supervision_level(cre, refs, reports)
    assert sorted((r[0], r[2], r[3], r.id_referral_source, r.id_visit_source) for r in levels.collect()) == [
        ("a_11", D(2024, 1, 1), D(2024, 6, 1), 1, 11), ("b_11", D(2024, 1, 1), D(2024, 3, 1), 1, 11)]


def test_marts_have_one_row_per_key(spark):
    kids = json.dumps([{"childFamlinkPersonID": "7", "childFirstName": n, "childLastName": "Ro"} for n in ("Ana", "ANA")])
    refs = frame(spark, "service_referrals", [
        referral(1, (2024, 1, 1), versionId=v, childDetails=kids, dshsOffice=f"Hill ({v})") for v in (1, 2)])
    contracts = frame(spark, "organization_contracts", [{"contractedOrganizationId": 5, "contractOwnerId": 21}])
    people = marts.visitation_referral_participant(refs, contracts).collect()
    assert [r.id_visitation_referral_participant for r in people] == ["7_1_1"]
    mart = marts.visitation_referral(
        refs, frame(spark, "timeline_stages", []),
        frame(spark, "organizations", [{"id": 5, "name": "a"}, {"id": 300, "name": "b"}]), contracts,
        frame(spark, "staff_users", []), frame(spark, "visit_reports", [])).collect()
    assert [(r.id_visitation_referral, r.cd_region, r.cd_office) for r in mart] == [(1, 1, 2)]


def test_billing_counts_approved_visits_per_provider_and_month(spark):
    def at(day, hour):
        return dt.datetime(2024, 1, day, hour)

    raw, mart = [], []
    for i, (kind, day, provider, approved, start, stop, miles) in enumerate([
        ("Parent", D(2024, 1, 5), 7, 1, at(5, 9), at(5, 11), 2.5),
        ("Sibling", D(2024, 1, 31), 7, 1, at(31, 23), at(31, 1), None),  # past midnight
        ("Missed-no-show", D(2024, 1, 9), 7, 1, at(9, 9), at(9, 10), 4.0),
        ("Parent", D(2024, 1, 9), 7, 0, at(9, 9), at(9, 10), 4.0),
        (None, D(2024, 2, 1), None, 1, at(1, 9), None, None),
        ("Parent", None, 7, 1, None, None, None),
    ]):
        raw += [{"versionId": 2 * i + 1, "id": i, "isCurrentVersion": True, "reportType": kind, "date": day},
                {"versionId": 2 * i, "id": i, "isCurrentVersion": True, "reportType": "Parent", "date": D(2020, 1, 1)}]
        mart.append((i, provider, approved, start, stop, miles))
    mart = spark.createDataFrame(mart, "id_visit_report long, id_provider long, fl_approved int, dt_visit_start timestamp, "
                                       "dt_visit_stop timestamp, travel_distance_child_to_visit double")
    got = metrics.monthly_visit_billing(mart, frame(spark, "visit_reports", raw))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (7, D(2024, 1, 1), 2, 1, 240.0, 6.5), (None, D(2024, 2, 1), 0, 0, 0.0, 0.0), (7, None, 1, 0, 0.0, 0.0)], key=str)


def test_draft_options_of_incident_parties_and_actions(spark):
    mart = spark.createDataFrame([(1, 10, D(2024, 3, 1)), (2, 10, None)],
                                 "id_incident_report long, id_visitation_referral long, dt_incident date")
    parties = frame(spark, "incident_parties", [
        {"id": i, "unusualIncidentReportId": incident, "firstName": "Ana", "lastName": "Ro", "involvedPartyTypeId": 6,
         "otherInvolvedPartyType": text, "deletedAt": gone}
        for i, incident, text, gone in ((1, 1, "Neighbour", None), (2, 1, None, dt.datetime(2024, 4, 1)), (3, 2, "x", None))])
    refs = frame(spark, "service_referrals", [])

    def roles(**options):
        rows = incidents.incident_report_participant(parties, mart, refs, **options).collect()
        return sorted((r.id_incident_report_participant, r.role) for r in rows)

    assert roles() == [(1, None), (2, None)]
    assert roles(drop_deleted_parties=True, role_from_text=True) == [(1, "Neighbour")]

    actions = spark.createDataFrame(
        [(1, 1, 101, None, None), (2, 1, 999, None, None), (3, 7, 101, None, None), (4, 1, 101, None, dt.datetime(2024, 4, 1))],
        "id long, unusualIncidentReportId long, actionTakenId long, otherActionTaken string, deletedAt timestamp")
    types = spark.createDataFrame([(101, "Called")], "id long, name string")

    def taken(*scope, **options):
        return sorted((r.id_incident_report_action, r.action_taken)
                      for r in incidents.incident_report_action(actions, types, *scope, **options).collect())

    assert taken() == [(1, "Called"), (2, None), (3, "Called")]
    assert taken(mart) == [(1, "Called"), (2, None)]
    assert taken(mart, require_type=True) == [(1, "Called")]
