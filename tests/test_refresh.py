"""Snapshots, manifests, exports and the streaming table: round trips and reruns."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseloom import jobs
from caseloom.plans import refresh
from caseloom.sources import sinks
from caseloom.sources.readers import RawTables
from caseloom.streaming import current_state

from caseloom_helpers import data_root

AS_OF = dt.datetime(2025, 1, 1)


@pytest.fixture()
def sample(spark):
    return os.path.join(data_root(), "sf0.01")


def test_base_layer_manifest_matches_queries_and_rerun_publishes_new_version(spark, sample):
    root = tempfile.mkdtemp(prefix="base-")
    raw = RawTables(spark, sample)
    first = {r.table_name: r.row_count for r in refresh.base_layer_refresh(spark, raw, root, AS_OF, "r1").collect()}
    assert set(first) == {
        "tenant_organizations", "tenant_service_referrals", "excluded_referral_ids", "tenant_timeline_stages",
        "tenant_visit_reports", "tenant_incident_reports", "tenant_incident_parties", "stage_types_copy"}
    for name, count in first.items():
        assert getattr(jobs, name)(spark, sample).count() == count, name
    stamped = sinks.read_snapshot(spark, root, "tenant_organizations")
    assert "dt_view_refreshed" in stamped.columns
    assert "dt_view_refreshed" not in sinks.read_snapshot(spark, root, "tenant_visit_reports").columns
    refresh.base_layer_refresh(spark, raw, root, dt.datetime(2025, 2, 1), "r2")
    latest = sinks.read_snapshot(spark, root, "tenant_organizations")
    assert latest.select(F.max("dt_view_refreshed")).first()[0] == dt.datetime(2025, 2, 1)
    assert latest.count() == first["tenant_organizations"]


def test_unpublished_run_stays_invisible(spark, sample):
    root = tempfile.mkdtemp(prefix="partial-")
    raw = RawTables(spark, sample)
    refresh.base_layer_refresh(spark, raw, root, AS_OF, "r1")
    # a later run that wrote a table but stopped before publishing its manifest
    sinks.write_snapshot(spark.range(3).toDF("id"), root, "tenant_organizations", "r9", AS_OF)
    assert sinks.read_snapshot(spark, root, "tenant_organizations").count() != 3


def test_rating_files_read_back_to_the_same_rows(spark, sample):
    folder = tempfile.mkdtemp(prefix="ratings-")
    raw = RawTables(spark, sample)
    counts = {r.table_name: r.row_count for r in refresh.assessment_ratings_export(spark, raw, folder, AS_OF).collect()}
    for name, count in counts.items():
        expected = getattr(jobs, name)(spark, sample)
        back = (spark.read.option("header", True).option("sep", "|").option("multiLine", True)
                .schema(T.StructType(expected.schema.fields + [T.StructField("dt_extracted", T.TimestampType())]))
                .csv(sinks.latest_path(spark, folder, name)))
        assert back.count() == count == expected.count(), name
        text_cols = [c for c, t in expected.dtypes if t == "string"]
        # empty fields read back as NULL, so compare with blanks treated alike
        norm = [F.coalesce(F.col(c), F.lit("")).alias(c) if c in text_cols else F.col(c) for c in expected.columns]
        assert back.select(*norm).exceptAll(expected.select(*norm)).count() == 0, name
        assert back.where(F.col("dt_extracted") != F.lit(AS_OF)).count() == 0, name


def test_current_state_survives_replay_and_restart(spark, sample):
    folder = tempfile.mkdtemp(prefix="stream-")
    source = f"{sample}/[s]ervice_referrals.parquet"
    current_state.run_current_state(spark, source, f"{folder}/state", f"{folder}/ckpt", max_files_per_trigger=1)
    first = current_state.current_state(spark, f"{folder}/state").cache()
    first.count()
    # restart from the saved progress: nothing new, same table
    current_state.run_current_state(spark, source, f"{folder}/state", f"{folder}/ckpt")
    again = current_state.current_state(spark, f"{folder}/state")
    assert first.count() == again.count() == again.select("id").distinct().count()
    assert first.exceptAll(again).count() == 0
    # a fresh checkpoint replays every row into the same state table: no duplicates
    current_state.run_current_state(spark, source, f"{folder}/state", f"{folder}/ckpt2")
    replayed = current_state.current_state(spark, f"{folder}/state")
    assert replayed.exceptAll(first).count() == 0 and first.exceptAll(replayed).count() == 0


def test_marts_have_no_cartesian_products_or_python_udfs(spark, sample):
    names = ["visitation_referral", "visitation_referral_provider", "visit_report", "child_referral_episode",
             "child_removal_episode", "visit_report_participant", "visitation_referral_action_log"]
    for name in names:
        plan = getattr(jobs, name)(spark, sample)._jdf.queryExecution().executedPlan().toString()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (name, bad)


def test_mart_refresh_writes_every_mart_with_the_rows_of_its_query(spark, sample):
    root = tempfile.mkdtemp(prefix="marts-")
    raw = RawTables(spark, sample)
    listing = {r.table_name: r.row_count for r in refresh.mart_refresh(spark, raw, root, AS_OF, "m1").collect()}
    assert "visit_report" in listing and "child_removal_episode" in listing
    for name in ("visitation_referral", "visitation_referral_provider", "visitation_referral_action_log",
                 "visit_report_participant", "child_referral_episode", "incident_report", "transport_detail",
                 "visit_report"):
        assert getattr(jobs, name)(spark, sample).count() == listing[name], name
    snapshot = sinks.read_snapshot(spark, root, "visitation_referral_provider")
    assert snapshot.drop("dt_view_refreshed").exceptAll(jobs.visitation_referral_provider(spark, sample)).count() == 0


def test_marked_unique_tables_skip_the_copy_shuffle(spark, sample):
    from caseloom.plans import base
    folder = tempfile.mkdtemp(prefix="unique-")
    raw = RawTables(spark, sample)
    base.mark_unique(raw.visit_reports, "versionId").write.mode("overwrite").parquet(folder)
    staged = spark.read.parquet(folder)
    deduped = base.dedupe_copies(staged.where("isCurrentVersion"), "versionId")
    assert "Exchange" not in deduped._jdf.queryExecution().executedPlan().toString()
    assert deduped.count() == base.dedupe_copies(raw.visit_reports.where("isCurrentVersion"), "versionId").count()


def test_filters_reach_the_scan_and_unused_columns_are_pruned(spark, sample):
    plan = jobs.visit_checklist(spark, sample)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "visit_reports" in line)
    assert "EqualTo(isCurrentVersion,true)" in scan and "IsNull(deletedAt)" in scan
    read_schema = scan.split("ReadSchema:")[1]
    assert "observations" in read_schema
    for unused in ("comments", "transportDetails", "visitAttendees"):
        assert unused not in read_schema, unused
