"""Cleaning rules and the NOT IN filter agree with plain Python models on generated inputs."""

from __future__ import annotations

import datetime as dt
import random
import re

DAY = dt.date(2024, 5, 1)


# Clock texts and the hour and minute they mean; None where they mean no time.
CLOCKS = {
    "9:05a": (9, 5), "09:05 am": (9, 5), "9:05 AM": (9, 5), "12:30 PM": (12, 30), "1:00p": (13, 0),
    "11:59 pm": (23, 59), "12:00 am": (0, 0), "00:30 am": (0, 30), "00:15 PM": (12, 15),
    "0": None, "": None, "9:05": None, "13:05 pm": None, "0:30 am": None, "9:60 am": None, "9:5 am": None,
    "9:05  am": None, "noon": None, None: None,
}


def _int_or_none(text):
    return int(text) if text and re.fullmatch(r"[0-9]+", text) and int(text) < 2**31 else None


def test_not_in_matches_sql_null_rules(spark):
    from caseloom.operators import tenant
    rng = random.Random(9)
    for trial in range(4):
        rows = [(i, rng.choice([None, 1, 2, 3, 4])) for i in range(40)]
        excluded = [rng.choice([1, 2, 5]) for _ in range(trial)]  # the first trial excludes nothing
        left = spark.createDataFrame(rows, "i long, k long")
        right = spark.createDataFrame([(e,) for e in excluded], "id long")
        got = sorted(r.i for r in tenant.not_in(left, "k", right).collect())
        if excluded:
            want = sorted(i for i, k in rows if k is not None and k not in excluded)
        else:
            want = sorted(i for i, _ in rows)
        assert got == want, trial
