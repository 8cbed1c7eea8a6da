"""How long referrals take from one workflow event to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseloom.operators.percentiles import exact_percentiles

HOUR = 3_600_000_000  # microseconds


def workflow_transition_times(action_log: DataFrame) -> DataFrame:
    """How often each event follows another, in how many referrals, and the median and 90th
    percentile of the hours between them.

    Events of one kind at one time count once, whatever their organization; events at the same
    time follow the workflow's order.  Rows without a referral or outside that order are left out.
    """
    events = action_log.where("id_visitation_referral is not null and order_event is not null").select(
        "id_visitation_referral", "cd_event", "order_event", "dt_action").distinct()
    in_order = Window.partitionBy("id_visitation_referral").orderBy("dt_action", "order_event")
    steps = events.select(
        "id_visitation_referral", F.col("cd_event").alias("from_event"), F.lead("cd_event").over(in_order).alias("to_event"),
        (F.unix_micros(F.lead("dt_action").over(in_order)) - F.unix_micros("dt_action")).alias("micros"),
    ).where("to_event is not null")
    pair = ["from_event", "to_event"]
    # Summed per referral first, so that a frequent pair's referrals are never gathered in one task.
    counts = steps.groupBy(*pair, "id_visitation_referral").agg(F.count("*").alias("n")).groupBy(pair).agg(
        F.sum("n").alias("transitions"), F.count("*").alias("referrals"))
    times = exact_percentiles(steps, pair, "micros", {"median": 0.5, "p90": 0.9}, width=HOUR)
    return counts.join(times, pair, "left").select(
        *pair, "transitions", "referrals", (F.col("median") / HOUR).alias("median_hours"), (F.col("p90") / HOUR).alias("p90_hours"))
