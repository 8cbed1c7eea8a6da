"""Results do not depend on input order or partitioning."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from caseloom.plans import episodes, marts, referrals
from caseloom.sources.readers import RawTables

from caseloom_helpers import data_root


class Shuffled:
    """Raw tables re-partitioned and re-ordered at random."""

    def __init__(self, raw: RawTables, partitions: int, seed: int):
        self.raw, self.partitions, self.seed = raw, partitions, seed

    def __getattr__(self, name):
        df = getattr(self.raw, name)
        return df.repartition(self.partitions).orderBy(F.rand(self.seed)).repartition(self.partitions)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_marts_ignore_input_order(spark):
    raw = RawTables(spark, os.path.join(data_root(), "odd"))
    mixed = Shuffled(raw, 5, 11)
    as_of = dt.datetime(2025, 1, 1)
    for build in (
        lambda r: referrals.visitation_referral_provider(r.service_referrals, r.timeline_stages, r.organizations,
                                                         r.organization_contracts, r.staff_users),
        lambda r: episodes.child_referral_episode(r.service_referrals, r.organization_contracts, r.referral_routes,
                                                  r.timeline_stages, r.stage_types, r.visit_reports, as_of),
        lambda r: marts.visitation_referral_participant(r.service_referrals, r.organization_contracts),
    ):
        _same(build(raw), build(mixed))
