"""Refresh and delivery jobs: rebuild the base layer and the marts as
published snapshots, and deliver delimited exports with row-count manifests.

Every job reads the raw extracts once per table through ``RawTables``; a mart
that other marts read (the child-referral mart, the referral mart, the action
log, the provider directory, the incident mart) is written first and read back
from its snapshot, which both cuts the lineage and computes it once.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.columns import timestamp_lit
from caseloom.plans import assessments, base, episodes, incidents, marts, providers, referrals, visits
from caseloom.sources import sinks
from caseloom.sources.readers import RawTables

# Base tables written without a refresh stamp.
UNSTAMPED_BASE = ("excluded_referral_ids", "tenant_timeline_stages", "tenant_visit_reports")


def base_layer_refresh(spark: SparkSession, r: RawTables, root: str, as_of: _dt.datetime,
                       run_id: str | None = None) -> DataFrame:
    """Write the eight base tables as one published run; returns (table_name, row_count).

    The exclusion set is written first and read back, so the stage, report and
    incident tables filter against the written table instead of recomputing it.
    """
    run = run_id or sinks.new_run_id()
    path, count = sinks.write_snapshot(base.excluded_referral_ids(r.service_referrals, r.organization_contracts),
                                       root, "excluded_referral_ids", run)
    excluded = spark.read.parquet(path)
    entries = [("excluded_referral_ids", count, path)]
    incident_rows = base.tenant_incident_report_rows(r.incident_reports, excluded)
    tables = {
        "tenant_organizations": lambda: base.tenant_organizations(r.organizations, r.organization_contracts),
        "tenant_service_referrals": lambda: base.tenant_service_referrals(r.service_referrals,
                                                                          r.organization_contracts),
        "tenant_timeline_stages": lambda: base.tenant_timeline_stages(r.timeline_stages, excluded),
        "tenant_visit_reports": lambda: base.tenant_visit_reports(r.visit_reports, excluded),
        "tenant_incident_reports": lambda: base.tenant_incident_reports(r.incident_reports, excluded),
        "tenant_incident_parties": lambda: base.tenant_incident_parties(r.incident_parties, incident_rows),
        "stage_types_copy": lambda: base.stage_types_copy(r.stage_types),
    }
    for name, build in tables.items():
        stamp = None if name in UNSTAMPED_BASE else as_of
        path, count = sinks.write_snapshot(build(), root, name, run, stamp)
        entries.append((name, count, path))
    listing = sinks.manifest(spark, entries, as_of)
    sinks.publish(listing, root, run)
    return listing.select("table_name", "row_count")


def mart_refresh(spark: SparkSession, r: RawTables, root: str, as_of: _dt.datetime,
                 run_id: str | None = None, assignments: DataFrame | None = None,
                 party_types: DataFrame | None = None,
                 extra: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    """Rebuild every mart in dependency order as one published run.

    Upstream marts are written first and read back from their run folder by
    the marts that depend on them, and the exclusion set is staged once.
    ``extra`` adds marts built from inputs the caller supplies (for example
    county bridges or incident actions); each builder receives the written
    incident mart.
    """
    with sinks.scratch_folder(spark, root) as staging:
        return _write_marts(spark, r, root, as_of, run_id or sinks.new_run_id(), staging, assignments, party_types, extra)


def _write_marts(spark: SparkSession, r: RawTables, root: str, as_of: _dt.datetime, run: str, staging: str,
                 assignments: DataFrame | None, party_types: DataFrame | None,
                 extra: dict[str, Callable[[DataFrame], DataFrame]] | None) -> DataFrame:
    entries: list[tuple[str, int, str]] = []

    def put(name: str, df: DataFrame) -> DataFrame:
        path, count = sinks.write_snapshot(df, root, name, run, as_of)
        entries.append((name, count, path))
        return spark.read.parquet(path).drop("dt_view_refreshed")

    # Work every mart repeats is staged once per run: the exclusion set, and
    # the stage and report tables with their copies dropped (marked unique, so
    # the marts skip their own de-duplication shuffle).
    base.excluded_referral_ids(r.service_referrals, r.organization_contracts).write.parquet(
        f"{staging}/excluded_referral_ids")
    excluded = spark.read.parquet(f"{staging}/excluded_referral_ids")
    for table, key in (("timeline_stages", "id"), ("visit_reports", "versionId")):
        base.mark_unique(getattr(r, table), key).write.parquet(f"{staging}/{table}")
        r = r.with_table(table, spark.read.parquet(f"{staging}/{table}"))

    cre = put("child_referral_episode", episodes.child_referral_episode(
        r.service_referrals, r.organization_contracts, r.referral_routes, r.timeline_stages,
        r.stage_types, r.visit_reports, as_of))
    put("child_removal_episode", episodes.child_removal_episode(cre))
    put("child_removal_supervision_level",
        episodes.child_removal_supervision_level(cre, r.service_referrals, r.visit_reports))
    referral_mart = put("visitation_referral", marts.visitation_referral(
        r.service_referrals, r.timeline_stages, r.organizations, r.organization_contracts, r.staff_users,
        r.visit_reports, excluded=excluded))
    put("visitation_referral_provider", referrals.visitation_referral_provider(
        r.service_referrals, r.timeline_stages, r.organizations, r.organization_contracts, r.staff_users,
        excluded=excluded))
    participants = put("visitation_referral_participant", marts.visitation_referral_participant(
        r.service_referrals, r.organization_contracts))
    log = put("visitation_referral_action_log", marts.visitation_referral_action_log(
        r.service_referrals, r.timeline_stages, r.organizations, r.organization_contracts,
        r.referral_routes, r.stage_types, excluded=excluded))
    put("visit_report", marts.visit_report(
        r.service_referrals, r.visit_reports, r.organization_contracts, r.staff_users, referral_mart, log,
        cre, assignments))
    put("visit_report_participant", marts.visit_report_participant(
        r.service_referrals, r.visit_reports, r.organization_contracts, participants))
    put("transport_detail", visits.transport_detail(
        r.visit_reports, r.service_referrals, r.organization_contracts, r.staff_users, excluded=excluded))
    put("provider_directory", providers.provider_directory(r.organizations, r.organization_contracts))
    put("provider_office_lookup", providers.provider_office_lookup(r.service_referrals, r.organization_contracts))
    put("provider_region_lookup", providers.provider_region_lookup(r.service_referrals, r.organization_contracts))
    incident_mart = put("incident_report", incidents.incident_report(
        r.incident_reports, r.service_referrals, r.organizations, r.organization_contracts, r.staff_users,
        excluded=excluded))
    put("incident_report_participant", incidents.incident_report_participant(
        r.incident_parties, incident_mart, r.service_referrals, party_types, contracts=r.organization_contracts))
    for name, build in (extra or {}).items():
        put(name, build(incident_mart))
    listing = sinks.manifest(spark, entries, as_of)
    sinks.publish(listing, root, run)
    return listing.select("table_name", "row_count")


def dated_csv_export(spark: SparkSession, tables: dict[str, DataFrame], export_root: str, run_date: _dt.date,
                     exported_at: _dt.datetime) -> DataFrame:
    """Write tables as comma-separated folders under a dated folder.

    Each run has a folder of its own there and is published in ``export_root`` when complete.
    Missing values are written as ``NA``.  Returns the manifest (table_name,
    row_count, exported_at), which is also written beside the files.
    """
    run = sinks.new_run_id()
    folder = f"{export_root.rstrip('/')}/{run_date.isoformat()}/run={run}"
    rows = []
    for name, df in tables.items():
        out = f"{folder}/{name}.csv"
        rows.append((name, sinks.export_csv(df, out), out))
    listing = sinks.manifest(spark, rows, exported_at)
    result = listing.select("table_name", "row_count", F.col("as_of").alias("exported_at"))
    sinks.export_csv(result, f"{folder}/manifest.csv")
    sinks.publish(listing, export_root, run)
    return result


def mart_csv_export(spark: SparkSession, marts_root: str, export_root: str, run_date: _dt.date,
                    exported_at: _dt.datetime) -> DataFrame:
    """Export the latest published marts as dated comma-separated files; returns their manifest."""
    tables = {name: spark.read.parquet(path) for name, path in sinks.latest_tables(spark, marts_root).items()}
    if not tables:
        raise FileNotFoundError(f"no published marts under {marts_root}")
    return dated_csv_export(spark, tables, export_root, run_date, exported_at)


def _delimited(spark: SparkSession, tables: dict[str, DataFrame], root: str,
               extracted_at: _dt.datetime) -> DataFrame:
    """Write pipe-delimited tables as one published run, which replaces the run before for readers."""
    run, rows = sinks.new_run_id(), []
    folder = f"{root.rstrip('/')}/run={run}"
    for name, df in tables.items():
        stamped = df.withColumn("dt_extracted", timestamp_lit(extracted_at))
        out = f"{folder}/{name}"
        rows.append((name, sinks.export_csv(stamped, out, sep="|", null_value=""), out))
    listing = sinks.manifest(spark, rows, extracted_at)
    sinks.export_csv(listing.select("table_name", "row_count"), f"{folder}/manifest", sep="|", null_value="")
    sinks.publish(listing, root, run)
    return listing.select("table_name", "row_count")


def assessment_ratings_export(spark: SparkSession, r: RawTables, folder: str,
                              extracted_at: _dt.datetime) -> DataFrame:
    """The four rating tables as pipe-delimited folders with dt_extracted and a manifest."""
    tables = {name: build(r.cansforms, r.assessment_cases)
              for name, build in assessments.RATING_TABLES.items()}
    return _delimited(spark, tables, folder, extracted_at)


def assessment_extract(spark: SparkSession, r: RawTables, providers_df: DataFrame, folder: str,
                       extracted_at: _dt.datetime) -> DataFrame:
    """Whole assessment delivery: wide case table, providers and four rating tables."""
    tables = {name: build(r.cansforms, r.assessment_cases)
              for name, build in assessments.RATING_TABLES.items()}
    tables["assessment_providers"] = assessments.assessment_providers(r.assessment_cases, providers_df)
    tables["assessment_common"] = assessments.assessment_common(r.cansforms, r.assessment_cases)
    return _delimited(spark, tables, folder, extracted_at)


def assessment_tables_legacy_load(spark: SparkSession, r: RawTables, folder: str) -> DataFrame:
    """Load the retired wide rating tables as new tables; an existing table stops the load."""
    rows = []
    for name, df in assessments.legacy_rating_tables(r.cansforms, r.assessment_cases).items():
        path = f"{folder}/{name}"
        rows.append((name, sinks.write_table(df, path), path))
    return sinks.manifest(spark, rows, _dt.datetime(1970, 1, 1)).select("table_name", "row_count")
