"""The daily caseload of each region, from the days on which referrals open and close."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseloom.functions import columns as C
from caseloom.plans import base, episodes, marts


def daily_open_referrals(referrals: DataFrame, stages: DataFrame, stage_types: DataFrame,
                         organizations: DataFrame, contracts: DataFrame) -> DataFrame:
    """Referrals received, open and waiting for a provider, per region and day.

    A referral is open from the day it is received until the day before it is resolved, and
    waits until the day before its first acceptance.  It adds one to the count on the day it
    opens and takes one off on the day it closes; running sums over a calendar of all days
    give the counts, so no row per referral and day is made.  Days without any are included.
    """
    excluded = base.excluded_referral_ids(referrals, contracts)
    covered = marts.reported_referrals(referrals, organizations, excluded).select(
        F.col("id").alias("id_visitation_referral"), F.col("regionId").cast("int").alias("cd_region"),
        C.utc_date("createdAt").alias("received"))
    ends = episodes.referral_end_dates(referrals, stages, stage_types).groupBy("id_visitation_referral").agg(
        F.min("dt_referral_resolved").alias("resolved"))
    accepted = episodes.first_accepted(stages).select(
        "id_visitation_referral", C.utc_date("dt_first_accepted_at").alias("accepted"))
    spans = (covered.join(ends, "id_visitation_referral", "left").join(accepted, "id_visitation_referral", "left")
             .withColumn("resolved", F.greatest("received", "resolved"))
             .withColumn("assigned", F.greatest("received", F.least("resolved", "accepted"))))

    def change(day: str, received: int, opened: int, waiting: int):
        return F.struct(F.col(day).alias("day"), F.lit(received).alias("received"), F.lit(opened).alias("opened"),
                        F.lit(waiting).alias("waiting"), F.lit(False).alias("listed"))

    changes = spans.select("cd_region", F.inline(F.array(
        change("received", 1, 1, 1), change("resolved", 0, -1, 0), change("assigned", 0, 0, -1))))
    last = F.greatest(F.max("received"), F.max(F.date_sub("resolved", 1)))
    calendar = spans.groupBy("cd_region").agg(F.count("*")).select(
        "cd_region",
        F.explode(F.sequence(spans.agg(F.min("received")).scalar(), spans.agg(last).scalar())).alias("day"),
        *[F.lit(0).alias(c) for c in ("received", "opened", "waiting")], F.lit(True).alias("listed"))
    days = changes.unionByName(calendar).groupBy("cd_region", "day").agg(
        *[F.sum(c).alias(c) for c in ("received", "opened", "waiting")], F.max("listed").alias("listed"))
    so_far = Window.partitionBy("cd_region").orderBy("day")  # one row per day of a region
    return days.select(
        "cd_region", "day", F.col("received").alias("received_referrals"),
        F.sum("opened").over(so_far).alias("open_referrals"),
        F.sum("waiting").over(so_far).alias("waiting_referrals"), "listed").where("listed").drop("listed")
