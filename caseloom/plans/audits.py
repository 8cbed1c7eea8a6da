"""Data checks that run before the marts: key uniqueness and embedded JSON health.

Both report problems as rows instead of failing a refresh, so a bad extract
is visible and quarantined while the rest of the run goes on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.functions.json import only_document
from caseloom.plans.base import dedupe_copies
from caseloom.sources import schemas

AUDIT_COLUMNS = ("table_name", "key_value", "copies", "identical")


def _fingerprint(df: DataFrame) -> Column:
    """128 bits that tell rows apart.  Hashes skip missing values, so where those lie counts too."""
    columns = [F.col(c) for c in df.columns]
    missing = [c.isNull() for c in columns]
    return F.struct(F.xxhash64(*missing, *columns), F.xxhash64(*reversed(columns), *missing))


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values held by two or more rows, with whether those rows are identical.

    Rows are compared by fingerprints of all their columns, of which the least and the greatest
    per key suffice, so whole rows are never shuffled and a key with many copies costs no more
    than others.  NULL keys are not reported.
    """
    per_key = df.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), _fingerprint(df).alias("print")).groupBy("key").agg(
        F.count("*").alias("copies"), (F.min("print") == F.max("print")).alias("identical"))
    return per_key.where("copies > 1").select(
        F.lit(table_name).alias("table_name"), F.col("key").cast("string").alias("key_value"), "copies", "identical")


def several_current_versions(referrals: DataFrame) -> DataFrame:
    """Referral ids with more than one current, undeleted version."""
    live = referrals.where(F.col("isCurrentVersion") & F.col("deletedAt").isNull() & F.col("id").isNotNull())
    return (live.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit("service_referrals.current").alias("table_name"),
                    F.col("id").cast("string").alias("key_value"), F.col("copies").cast("long"),
                    F.lit(False).alias("identical")))


def key_uniqueness_audit(organizations: DataFrame, referrals: DataFrame, stages: DataFrame,
                         reports: DataFrame, incidents: DataFrame, parties: DataFrame,
                         contracts: DataFrame, owner_id: int = 21) -> DataFrame:
    """Every promised-unique key value that occurs more than once."""
    checks = [
        duplicate_keys(organizations, "organizations", "id"),
        duplicate_keys(referrals, "service_referrals", "versionId"),
        duplicate_keys(stages, "timeline_stages", "id"),
        duplicate_keys(reports, "visit_reports", "versionId"),
        duplicate_keys(incidents, "incident_reports", "id"),
        duplicate_keys(parties, "incident_parties", "id"),
        duplicate_keys(contracts.where(F.col("contractOwnerId") == owner_id), "organization_contracts",
                       "contractedOrganizationId"),
        several_current_versions(referrals),
    ]
    return reduce(DataFrame.unionByName, checks)


EXPECTED_KIND = {
    "childDetails": "ARRAY", "parentGuardianDetails": "ARRAY", "safetyIssues": "ARRAY",
    "visitAttendees": "ARRAY", "transportDetails": "ARRAY", "observations": "OBJECT",
}

VALIDATION_COLUMNS = ("table_name", "column_name", "rows", "null_values", "empty_values",
                      "bad_values", "good_values")


def _marks(table: str, column: str):
    text = F.col(column)
    opening = "[" if EXPECTED_KIND[column] == "ARRAY" else "{"
    bad = text.isNotNull() & ~F.coalesce(F.startswith(only_document(text), F.lit(opening)), F.lit(False))
    return F.struct(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        text.isNull().alias("_null"),
        F.coalesce(F.regexp_replace(text, r"^\s+|\s+$", "").isin("[]", "{}"), F.lit(False)).alias("_empty"),
        bad.alias("_bad"))


def _checked(df: DataFrame, table: str, id_col: str = "versionId") -> DataFrame:
    """One scan of ``df`` yields a mark row for each of its JSON columns."""
    marks = [_marks(table, c) for c in schemas.JSON_COLUMNS[table]]
    return df.select(F.col(id_col).alias("version_id"), F.inline(F.array(*marks)))


def json_checks(referrals: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per (table, column, version) with null, empty and bad marks."""
    return _checked(referrals, "service_referrals").unionByName(
        _checked(dedupe_copies(reports, "versionId"), "visit_reports"))


def json_validation_counts(checks: DataFrame) -> DataFrame:
    counts = checks.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_null"), 1)).alias("null_values"),
        F.count(F.when(F.col("_empty"), 1)).alias("empty_values"),
        F.count(F.when(F.col("_bad"), 1)).alias("bad_values"))
    return counts.select(*VALIDATION_COLUMNS[:-1],
                         (F.col("rows") - F.col("null_values") - F.col("bad_values")).alias("good_values"))


def json_quarantine(checks: DataFrame) -> DataFrame:
    """The rows holding unparseable JSON: table, column and version id."""
    return checks.where(F.col("_bad")).select("table_name", "column_name", "version_id")
