"""Brings the published marts of referrals and visits up to date without rebuilding them.

Each run publishes, beside the marts, a signature of every referral: an order-free sum of the
hashes of all raw rows that concern it.  The next run compares signatures, so new, edited and
removed rows all count, whatever their timestamps say.  Marts are rebuilt for the referrals
that differ, and for those of the same children, since a child's referrals share removal
episodes.  All other rows are carried over from the last published run.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions import json as J
from caseloom.plans import episodes, marts, visits
from caseloom.sources import schemas, sinks
from caseloom.sources.readers import RawTables

KEYS = {
    "visitation_referral": ("id_visitation_referral", "id_visit_coordinator"),
    "visit_report": ("id_visit_report",),
    "transport_detail": ("id_visit_transport",),
    "child_referral_episode": ("id_child_referral",),
    "child_removal_episode": ("id_child_removal_episode",),
}
#: Raw tables with rows per referral, and those that any mart row may depend on.
OF_REFERRALS = {"service_referrals": "id", "timeline_stages": "ServiceReferralId", "visit_reports": "serviceReferralId"}
SHARED = ("organizations", "organization_contracts", "referral_routes", "stage_types", "staff_users")
STAMP = "dt_view_refreshed"


def _hash_sum(rows: DataFrame) -> Column:
    return F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))


def referral_signatures(r: RawTables, assignments: DataFrame) -> DataFrame:
    """One number per referral id that changes when any raw row about the referral does.

    The sum does not depend on the order of rows and combines before the shuffle, so whole
    rows are not moved.  Shared tables have one number in all, under a NULL id.
    """
    parts = [getattr(r, table).groupBy(F.col(key).alias("id")).agg(_hash_sum(getattr(r, table)).alias("part"))
             .where("id is not null") for table, key in OF_REFERRALS.items()]
    of_versions = r.visit_reports.select(F.col("versionId").alias("assignmentId"), F.col("serviceReferralId").alias("id"))
    assigned = assignments.select("assignmentId", "userId").join(of_versions, "assignmentId")
    parts.append(assigned.groupBy("id").agg(_hash_sum(assigned).alias("part")))
    parts += [getattr(r, table).agg(_hash_sum(getattr(r, table)).alias("part")).select(
        F.lit(None).cast("long").alias("id"), F.coalesce("part", F.lit(0)).alias("part")) for table in SHARED]
    numbered = [p.withColumn("part", F.xxhash64(F.lit(n), "part").cast("decimal(38,0)")) for n, p in enumerate(parts)]
    return reduce(DataFrame.unionByName, numbered).groupBy("id").agg(F.sum("part").alias("signature"))


def _person(c: str) -> Column:
    """What child ids are told apart by in the marts: their number; all others count as one person."""
    return F.coalesce(F.col(c).try_cast("long"), F.lit(-1).cast("long")).alias("person")


def _only(r: RawTables, ids: DataFrame) -> RawTables:
    """The raw tables with the rows of some referrals (column ``id``)."""
    for table, key in OF_REFERRALS.items():
        r = r.with_table(table, getattr(r, table).join(ids.withColumnRenamed("id", key), key, "left_semi"))
    return r


def compare(before: DataFrame | None, after: DataFrame, keys: tuple[str, ...]) -> tuple[int, int, int, int]:
    """Rows added, removed, changed and unchanged between two versions of a table with unique keys."""
    sides = [(after, "new")] + ([(before, "old")] if before is not None else [])
    hashed = [df.drop(STAMP).select(*keys, F.xxhash64(*[c for c in df.columns if c != STAMP]).alias("hash"), F.lit(side).alias("side"))
              for df, side in sides]
    both = reduce(DataFrame.unionByName, hashed).groupBy(*keys).agg(
        *[F.max(F.when(F.col("side") == s, F.col("hash"))).alias(s) for s in ("old", "new")])
    old, new = F.col("old"), F.col("new")
    return tuple(both.agg(
        F.count_if(old.isNull()), F.count_if(new.isNull()), F.count_if(old != new), F.count_if(old == new)).first())


def update_marts(spark: SparkSession, r: RawTables, assignments: DataFrame, root: str, as_of: _dt.datetime) -> DataFrame:
    """Publish the five marts for the raw tables as they are now, all together or none.

    Returns per mart its row_count and how many rows were added, removed, changed and left
    unchanged since the run before.  The first run, and one after a change to a shared table
    (organizations, contracts, routes, stage types, staff), builds everything.
    """
    run, entries, report = sinks.new_run_id(), [], []
    last = sinks.latest_tables(spark, root)

    def old(name: str) -> DataFrame:
        return spark.read.parquet(last[name])

    def put(name: str, df: DataFrame) -> DataFrame:
        path, count = sinks.write_snapshot(df, root, name, run, as_of if name in KEYS else None)
        entries.append((name, count, path))
        written = spark.read.parquet(path)
        if name in KEYS:
            report.append((name, count, *compare(old(name) if last else None, written, KEYS[name])))
        return written.drop(STAMP)

    with sinks.scratch_folder(spark, root) as scratch:
        def keep(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{scratch}/{name}")
            return spark.read.parquet(f"{scratch}/{name}")

        signatures = put("referral_signatures", referral_signatures(r, assignments))
        changed = related = people = None
        if last:
            now, then = signatures.alias("now"), old("referral_signatures").alias("then")
            differ = now.join(then, F.col("now.id").eqNullSafe(F.col("then.id")), "full").where(
                ~F.col("now.signature").eqNullSafe(F.col("then.signature")))
            changed = keep(differ.select(F.coalesce("now.id", "then.id").alias("id")), "changed")
        if changed is not None and changed.where("id is null").isEmpty():
            listed = r.service_referrals.select(
                "id", F.explode(J.elements("childDetails", schemas.CHILD_DETAILS)["childFamlinkPersonID"]).alias("child"))
            listed = keep(listed.where("trim(child) <> ''").select("id", _person("child")).distinct(), "listed")
            before = old("child_referral_episode").select(
                F.col("id_visitation_referral").alias("id"), _person("id_person"))
            people = keep(listed.unionByName(before).join(changed, "id", "left_semi").select("person").distinct(), "people")
            related = keep(listed.join(people, "person", "left_semi").select("id").unionByName(changed).distinct(), "related")

        def updated(name: str, built: DataFrame, stale: DataFrame | None, key: Column) -> DataFrame:
            """The rebuilt rows, and those of the last run whose key isn't among the stale ones."""
            if stale is None:
                return put(name, built)
            field = stale.columns[0]
            rows = old(name).drop(STAMP).withColumn("_key", key)
            rows = rows.join(stale.withColumnRenamed(field, "_key"), "_key", "left_anti").drop("_key")
            if "fl_visitation_ended" in rows.columns:  # the one column that time alone changes
                day = "dt_referral_resolved" if "dt_referral_resolved" in rows.columns else "dt_last_referral_resolved"
                rows = rows.withColumn("fl_visitation_ended", episodes.has_ended(day, as_of))
            return put(name, built.unionByName(rows))

        own, wide = (r if ids is None else _only(r, ids) for ids in (changed if related is not None else None, related))
        if related is None:
            changed = None
        referral = F.col("id_visitation_referral")

        children = episodes.child_referral_episode(
            wide.service_referrals, r.organization_contracts, r.referral_routes, wide.timeline_stages, r.stage_types,
            wide.visit_reports, as_of)
        if people is not None:
            children = children.withColumn("person", _person("id_person")).join(people, "person", "left_semi").drop("person")
        cre = updated("child_referral_episode", children, people, _person("id_person"))
        rolled = cre
        if people is not None:
            rolled = cre.withColumn("person", _person("id_person")).join(people, "person", "left_semi").drop("person")
        updated("child_removal_episode", episodes.child_removal_episode(rolled), people, _person("id_person"))
        mart = updated("visitation_referral", marts.visitation_referral(
            own.service_referrals, own.timeline_stages, r.organizations, r.organization_contracts, r.staff_users,
            own.visit_reports), changed, referral)
        log = marts.visitation_referral_action_log(
            wide.service_referrals, wide.timeline_stages, r.organizations, r.organization_contracts, r.referral_routes,
            r.stage_types)
        updated("visit_report", marts.visit_report(
            wide.service_referrals, wide.visit_reports, r.organization_contracts, r.staff_users, mart, log, cre,
            assignments), related, referral)
        updated("transport_detail", visits.transport_detail(
            own.visit_reports, own.service_referrals, r.organization_contracts, r.staff_users), changed, referral)
    sinks.publish(sinks.manifest(spark, entries, as_of), root, run)
    return spark.createDataFrame(
        report, "table_name string, row_count long, added long, removed long, changed long, unchanged long")
