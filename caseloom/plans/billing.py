"""Monthly figures that providers are paid by: visits, referral intakes and incident reports."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseloom.plans import base, marts, refresh
from caseloom.sources import sinks

GROUP = ["id_provider", "month"]
FIGURES = {
    "attended_visits": "bigint", "missed_visits": "bigint", "visit_minutes": "double", "travel_distance": "double",
    "completed_intakes": "bigint", "intake_minutes": "bigint", "incident_reports": "bigint",
}


def minutes_spent(text: Column) -> Column:
    """Minutes in ``90``, ``90 min`` or, as hours and minutes, ``1:30``; 0 for any other text."""
    bare = F.lower(F.regexp_replace(text, r"\s", ""))
    minutes = F.regexp_extract(bare, "^([0-9]+)(min)?$", 1).try_cast("long")
    hours, rest = (F.regexp_extract(bare, "^([0-9]+):([0-5][0-9])$", part).try_cast("long") for part in (1, 2))
    return F.coalesce(minutes, hours * 60 + rest, F.lit(0))


def monthly_intake_billing(referrals: DataFrame, organizations: DataFrame, contracts: DataFrame) -> DataFrame:
    """Completed intakes and the minutes they took, of the referrals that reports cover."""
    covered = marts.reported_referrals(referrals, organizations, base.excluded_referral_ids(referrals, contracts))
    month = F.trunc("intakeDateCompleted", "month").alias("month")
    return covered.where("intakeDateCompleted is not null").groupBy(F.col("organizationId").alias("id_provider"), month).agg(
        F.count("*").alias("completed_intakes"), F.sum(minutes_spent(F.col("intakeTotalTime"))).alias("intake_minutes"))


def monthly_incident_billing(incident_reports: DataFrame) -> DataFrame:
    """Incidents of the incident mart; one that the mart repeats counts once per provider."""
    once = incident_reports.select("id_provider", F.trunc("dt_incident", "month").alias("month"), "id_incident_report").distinct()
    return once.groupBy(GROUP).agg(F.count("*").alias("incident_reports"))


def deliver_billing(spark: SparkSession, visits: DataFrame, intakes: DataFrame, incidents: DataFrame, root: str,
                    at: dt.datetime) -> DataFrame:
    """Write the three billing tables as one dated export and return their figures side by side.

    One row per provider and month with figures in any of them; those of the others are 0.
    """
    tables = {"visit_report_billing_data": visits, "referral_intake_billing_data": intakes, "ui_report_billing_data": incidents}
    refresh.dated_csv_export(spark, tables, root, at.date(), at)
    parts = []
    for name, path in sinks.latest_tables(spark, root).items():
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in tables[name].schema])
        written = spark.read.schema(schema).option("header", True).option("nullValue", "NA").csv(path)
        parts.append(written.select(*GROUP, *[
            (F.col(c) if c in written.columns else F.lit(0)).cast(kind).alias(c) for c, kind in FIGURES.items()]))
    return reduce(DataFrame.unionByName, parts).groupBy(GROUP).agg(*[F.sum(c).alias(c) for c in FIGURES])
