"""Rules that small hand-written rows show best."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseloom.functions import json as J
from caseloom.operators import versions


def test_only_one_complete_document_counts(spark):
    texts = {
        '[{"a": 1}]': '[{"a":1}]', '\n\t[1, 2]\n': "[1,2]", '{"a": 1, "a": 2}': '{"a":1,"a":2}',
        "[1] x": None, "[1], [2]": None, '[{"a": 1': None, "": None, None: None,
        '"[1, 2]"': None, '"{}"': None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.d for r in df.select("t", J.only_document(F.col("t")).alias("d")).collect()}
    assert {t: d and d.replace(" ", "") for t, d in got.items()} == texts


def test_a_document_is_checked_and_read_once(spark):
    df = spark.createDataFrame([("[1]",)], "t string").repartition(1)
    plan = df.select(J.elements("t", T.ArrayType(T.StringType())).alias("all"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 2


def test_highest_live_version_stands_for_an_entity(spark):
    df = spark.createDataFrame([(1, 10, "old"), (1, 11, "new"), (2, 5, None)], "id long, versionId long, owner string")
    assert sorted(map(tuple, versions.one_per_entity(df, "owner").collect())) == [(1, "new"), (2, None)]

