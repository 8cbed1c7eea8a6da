"""Delivered assessment tables: each form shows its own face sheet, and row counts are exact."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from caseloom import jobs
from caseloom.plans import assessments, refresh
from caseloom.session import job_folder
from caseloom.sources import sinks
from caseloom.sources.readers import RawTables
from caseloom.streaming import current_state

from caseloom_helpers import data_root


def test_two_forms_of_a_case_show_their_own_face_sheets(spark):
    raw = RawTables(spark, os.path.join(data_root(), "sf0.01"))
    live = assessments.active_assessment_cases(raw.assessment_cases).select("id_case")
    case = raw.assessment_cases.join(live, F.col("caseId") == F.col("id_case"), "left_semi").where("providerId > 1").limit(1)
    number = case.first()["caseId"]
    form = raw.cansforms.where("FaceSheet is not null").limit(1)

    def sheet(family: str, names: str):
        own = F.col("FaceSheet").withField("Family", F.lit(family)).withField("CaseID", F.lit(names))
        return form.withColumn("caseId", F.lit(number)).withColumn("FaceSheet", own)

    forms = sheet("ash", number).unionByName(sheet("birch", number)).unionByName(sheet("cedar", "another case"))
    got = assessments.assessment_common(forms, case).select("tx_case_name").collect()
    assert sorted(r.tx_case_name for r in got) == ["ash", "ash", "birch"]


def test_a_text_that_ends_in_a_backslash_is_one_row(spark):
    rows = spark.createDataFrame([('a "b|" \\',), ("c|d\\",), ("e",)], "note string").coalesce(1)
    listing = refresh._delimited(spark, {"notes": rows}, tempfile.mkdtemp(prefix="notes-"), dt.datetime(2025, 1, 1))
    assert listing.first()["row_count"] == 3


def test_a_later_export_is_the_one_that_readers_find(spark):
    root = tempfile.mkdtemp(prefix="notes-")
    for count in (2, 0, 3):
        listing = refresh._delimited(spark, {"notes": spark.range(count)}, root, dt.datetime(2025, 1, 1))
        assert listing.first()["row_count"] == count
        found = spark.read.option("header", True).option("sep", "|").csv(sinks.latest_path(spark, root, "notes"))
        assert found.count() == count


def test_a_filter_that_leaves_nothing_counts_no_rows(spark):
    root = tempfile.mkdtemp(prefix="none-")
    none = spark.range(9).groupBy("id").count().where("id < 0").join(spark.range(5), "id")
    assert sinks.write_snapshot(none, root, "none", "r1")[1] == 0


def test_a_legacy_table_is_loaded_once(spark):
    folder = tempfile.mkdtemp(prefix="legacy-")
    raw = RawTables(spark, os.path.join(data_root(), "sf0.01"))
    refresh.assessment_tables_legacy_load(spark, raw, folder)
    with pytest.raises(AnalysisException, match="already exists"):
        refresh.assessment_tables_legacy_load(spark, raw, folder)


def test_the_referral_stream_resumes_in_its_folder(spark):
    source = os.path.join(data_root(), "sf0.01")
    first = jobs.referral_current_state_stream(spark, source)
    state = f"{job_folder(spark, 'referral_current_state', source)}/state"
    commits = current_state.committed_state(spark, state)
    again = jobs.referral_current_state_stream(spark, source)
    assert current_state.committed_state(spark, state) == commits
    assert first.count() == again.count() > 0


def test_one_changed_referral_rewrites_one_bucket(spark):
    source, state = (tempfile.mkdtemp(prefix=p) for p in ("source-", "state-"))
    rows = pq.read_table(os.path.join(data_root(), "sf0.001", "service_referrals.parquet"))
    pq.write_table(rows, f"{source}/1.parquet")
    current_state.run_current_state(spark, source, state, f"{state}/ckpt", buckets=8)
    before, old = current_state.committed_state(spark, state), current_state.current_state(spark, state)
    known = {r.id: r for r in old.collect()}
    newest = old.orderBy(F.desc("version_id")).first()
    at = rows.column("versionId").to_pylist().index(newest.version_id)
    changed = rows.slice(at, 1).to_pylist()[0] | {"versionId": 10**12, "referralState": "Reopened"}
    pq.write_table(type(rows).from_pylist([changed], schema=rows.schema), f"{source}/2.parquet")
    current_state.run_current_state(spark, source, state, f"{state}/ckpt")
    after = current_state.committed_state(spark, state)
    assert after.buckets == 8 and sum(after.paths[b] != before.paths[b] for b in before.paths) == 1
    now = {r.id: r for r in current_state.current_state(spark, state).collect()}
    assert now.pop(newest.id).referral_state == "Reopened" and known.pop(newest.id)
    assert now == known


def test_a_file_replaced_under_its_name_is_streamed_again(spark):
    source = tempfile.mkdtemp(prefix="source-")
    rows = pq.read_table(os.path.join(data_root(), "sf0.001", "service_referrals.parquet"))
    file = f"{source}/service_referrals.parquet"
    pq.write_table(rows.slice(0, len(rows) // 3), file)
    before = jobs.referral_current_state_stream(spark, source).count()
    pq.write_table(rows, file)
    whole = jobs.referral_current_state_stream(spark, os.path.join(data_root(), "sf0.001"))
    after = jobs.referral_current_state_stream(spark, source)
    assert before < after.count() and sorted(after.collect()) == sorted(whole.collect())


def test_unreadable_commits_stop_the_stream(spark):
    state = tempfile.mkdtemp(prefix="state-")
    assert current_state.committed_state(spark, state).paths == {}
    os.mkdir(f"{state}/_commits")
    with open(f"{state}/_commits/part.parquet", "w") as file:
        file.write("not a table")  # deliberately damaged
    with pytest.raises(Exception, match="(?i)parquet"):
        current_state.committed_state(spark, state)


def test_the_refresh_holds_all_marts_with_their_labels(spark):
    source = os.path.join(data_root(), "sf0.001")
    listing = {r.table_name: r.row_count for r in jobs.mart_refresh(spark, source).collect()}
    assert len(listing) == 17
    root = job_folder(spark, "marts", source)
    for name in ("provider_county_lookup", "incident_report_action", "incident_report_participant"):
        written = sinks.read_snapshot(spark, root, name).drop("dt_view_refreshed")
        expected = getattr(jobs, name)(spark, source)
        assert written.count() == expected.count() == listing[name]
        assert written.exceptAll(expected).count() == 0


def test_latest_published_marts_are_exported(spark):
    at, marts_root, root = dt.datetime(2025, 1, 1), tempfile.mkdtemp(prefix="marts-"), tempfile.mkdtemp(prefix="exports-")
    for run, rows in (("r1", 2), ("r2", 3)):
        path, count = sinks.write_snapshot(spark.range(rows).toDF("id"), marts_root, "referrals", run)
        sinks.publish(sinks.manifest(spark, [("referrals", count, path)], at), marts_root, run)
    exported = refresh.mart_csv_export(spark, marts_root, root, at.date(), at)
    assert [tuple(r) for r in exported.collect()] == [("referrals", 3, at)]
    folder = sinks.latest_path(spark, root, "referrals")
    assert "/2025-01-01/" in folder and spark.read.option("header", True).csv(folder).count() == 3
