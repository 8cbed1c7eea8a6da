"""An update of the published marts equals a full build, whatever changed in the raw tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from caseloom import jobs
from caseloom.plans import incremental
from caseloom.sources import sinks
from caseloom.sources.readers import RawTables

from caseloom_helpers import data_root


def test_update_after_edits_and_deletions_equals_a_full_build(spark):
    source, root, at = os.path.join(data_root(), "sf0.001"), tempfile.mkdtemp(prefix="marts-"), dt.datetime(2025, 1, 1)
    whole = RawTables(spark, source)
    assignments = spark.read.parquet(f"{source}/user_assignments.parquet")
    # An earlier state: some rows are missing, some differ, and some are there that have gone since.
    some = F.pmod(F.xxhash64("id"), F.lit(23)) == 5
    early = whole
    for table in incremental.OF_REFERRALS:
        early = early.with_table(table, getattr(whole, table).where(~some))
    edited = F.when(F.pmod(F.xxhash64("id"), F.lit(31)) == 7, F.lit("Open")).otherwise(F.col("referralState"))
    gone = whole.service_referrals.limit(5).withColumns({"id": F.col("id") + 10**9, "versionId": F.col("versionId") + 10**9})
    early = early.with_table("service_referrals", early.service_referrals.withColumn("referralState", edited).unionByName(gone))

    first = {r.table_name: r for r in incremental.update_marts(spark, early, assignments, root, at).collect()}
    second = {r.table_name: r for r in incremental.update_marts(spark, whole, assignments, root, at).collect()}
    third = incremental.update_marts(spark, whole, assignments, root, at).collect()
    for name in incremental.KEYS:
        updated, full = sinks.read_snapshot(spark, root, name).drop(incremental.STAMP), getattr(jobs, name)(spark, source)
        assert updated.exceptAll(full).isEmpty() and full.exceptAll(updated).isEmpty()
        now = second[name]
        assert now.row_count == now.added + now.changed + now.unchanged
        assert first[name].row_count == now.removed + now.changed + now.unchanged
    assert any(r.changed or r.removed for r in second.values()) and second["visit_report"].unchanged
    assert all(r.row_count == r.unchanged for r in third)
