"""Billing figures, double bookings and waiting times on small rows and against brute force.

All people, visits and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseloom.operators.percentiles import exact_percentiles
from caseloom.plans import billing, transitions
from caseloom.sources import sinks

from caseloom_helpers import frame

D = dt.date


def test_percentiles_equal_those_of_sorted_values(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "a", "a", None]), rng.choice([7, rng.randrange(3000), rng.randrange(-50, 50)])) for _ in range(900)]
    rows += [("one", 5), ("two", 1), ("two", 1001), ("none", None)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    df = spark.createDataFrame(rows, "k string, v long")
    for width in (1, 100, 10_000):
        got = exact_percentiles(df, ["k"], "v", {"least": 0.0, "mid": 0.5, "high": 0.9, "most": 1.0}, width).collect()
        assert {r.k for r in got} == set(groups) and len(got) == len(groups)
        for r in got:
            assert list(r[1:]) == pytest.approx(np.percentile(groups[r.k], [0, 50, 90, 100]).tolist())


def test_transitions_follow_time_then_workflow_order(spark):
    def at(hour):
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)

    log = spark.createDataFrame([
        (1, 10, 7, 1, at(0)), (1, 11, 7, 1, at(0)),  # one event at two organizations
        (1, 10, 8, 2, at(1.5)), (1, 10, 9, 3, at(1.5)), (1, 10, 9, 3, at(4)),
        (2, 10, 8, 2, at(3)), (2, 10, 7, 1, at(0)), (2, 10, 7, 1, at(9)), (2, 10, 8, 2, at(19)),
        (3, 10, 7, 1, at(0)), (None, 10, 7, 1, at(0)), (None, 10, 8, 2, at(1)), (3, 10, 99, None, at(5)),
    ], "id_visitation_referral long, id_organization long, cd_event int, order_event int, dt_action timestamp")
    got = transitions.workflow_transition_times(log).collect()
    assert sorted((*r[:5], round(r[5], 9)) for r in got) == [
        (7, 8, 3, 2, 3.0, 8.6), (8, 7, 1, 1, 6.0, 6.0), (8, 9, 1, 1, 0.0, 0.0), (9, 9, 1, 1, 2.5, 2.5)]


def test_intake_times_are_read_as_minutes(spark):
    texts = {"45": 45, " 90 MIN": 90, "1:30": 90, "0:05 ": 5, "1:75": 0, "": 0, None: 0, "-5": 0, "2 hours": 0, "9" * 30: 0}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", billing.minutes_spent(F.col("t"))).collect()
    assert {t: n for t, n in rows} == texts


def test_intakes_count_by_the_latest_version(spark):
    refs = [{"versionId": v, "id": i, "isCurrentVersion": True, "formVersion": "Ingested", "organizationId": 5,
             "routingOrganizationId": 300, "intakeDateCompleted": day, "intakeTotalTime": time}
            for v, i, day, time in ((1, 1, D(2024, 1, 3), "10"), (2, 1, D(2024, 2, 3), "1:10"), (3, 2, D(2024, 2, 9), None),
                                    (4, 3, None, "60"))]
    got = billing.monthly_intake_billing(
        frame(spark, "service_referrals", refs), frame(spark, "organizations", [{"id": 5, "name": "a"}, {"id": 300, "name": "b"}]),
        frame(spark, "organization_contracts", [{"contractedOrganizationId": 5, "contractOwnerId": 21}]))
    assert [tuple(r) for r in got.collect()] == [(5, D(2024, 2, 1), 2, 70)]


def test_billing_delivery_joins_what_it_wrote(spark):
    visits = spark.createDataFrame(
        [(7, D(2024, 1, 1), 2, 1, 240.1, 6.5), (None, None, 0, 0, 0.0, 0.0)],
        "id_provider long, month date, attended_visits long, missed_visits long, visit_minutes double, travel_distance double")
    intakes = spark.createDataFrame([(7, D(2024, 1, 1), 3, 70), (8, D(2024, 1, 1), 1, 0)],
                                    "id_provider long, month date, completed_intakes long, intake_minutes long")
    incidents = billing.monthly_incident_billing(spark.createDataFrame(
        [(1, 7, D(2024, 1, 9)), (1, 7, D(2024, 1, 9)), (2, 7, D(2024, 1, 31)), (3, 7, None), (4, None, None)],
        "id_incident_report long, id_provider long, dt_incident date"))
    root = tempfile.mkdtemp(prefix="billing-")
    got = billing.deliver_billing(spark, visits, intakes, incidents, root, dt.datetime(2024, 2, 1, 8))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (7, D(2024, 1, 1), 2, 1, 240.1, 6.5, 3, 70, 2), (8, D(2024, 1, 1), 0, 0, 0.0, 0.0, 1, 0, 0),
        (7, None, 0, 0, 0.0, 0.0, 0, 0, 1), (None, None, 0, 0, 0.0, 0.0, 0, 0, 1)], key=str)
    runs = sinks.published_runs(spark, root).collect()
    assert {r.table_name: r.row_count for r in runs} == {
        "visit_report_billing_data": 2, "referral_intake_billing_data": 2, "ui_report_billing_data": 3}
    assert all("/2024-02-01/" in r.path for r in runs)
