"""Person ids for children that a referral lists by name alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.functions import json as J
from caseloom.operators import versions
from caseloom.operators.skew import hot_keys, split_join
from caseloom.sources import schemas


def _trimmed(c: str) -> Column:
    """Text without white space at either end, blank as NULL."""
    return F.nullif(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), F.lit(""))


def _name_key(first: str, last: str) -> Column:
    """One key for both names in any case; NULL if either is missing."""
    def fold(c: str) -> Column:
        return F.lower(F.upper(_trimmed(c)))  # both, as some letters have no single counterpart

    return F.concat(fold(first), F.lit("\n"), fold(last))


def missing_child_id_resolution(referrals: DataFrame) -> DataFrame:
    """Children without a person id on current referral versions, and the id that others of the name have.

    Listings of the same referral, in any of its versions, are asked first, and those of all
    referrals only if none of them has an id.  Several different ids are counted but never
    guessed between.
    """
    listed = referrals.select(
        "versionId", "id", "isCurrentVersion", "deletedAt", "formVersion",
        F.posexplode(J.elements("childDetails", schemas.CHILD_DETAILS)).alias("_at", "_child"))
    listed = listed.select(
        "*", _trimmed("_child.childFamlinkPersonID").alias("person"),
        _name_key("_child.childFirstName", "_child.childLastName").alias("name"))
    known = listed.where(F.col("person").isNotNull() & F.col("name").isNotNull()).select("id", "name", "person").distinct()
    found = F.count("*").alias("n"), F.min("person").alias("who")
    own = known.groupBy("id", "name").agg(F.struct(*found).alias("own"))
    everyone = known.select("name", "person").distinct().groupBy("name").agg(F.struct(*found).alias("everyone"))

    missing = versions.live_ingested(listed).where("person is null").join(own, ["id", "name"], "left")
    missing = split_join(missing, everyone, "name", "left", hot_keys(missing, "name"), "versionId")
    pick = F.coalesce("own", "everyone")
    return missing.select(
        F.col("versionId").alias("version_id"), (F.col("_at") + 1).cast("int").alias("child_position"),
        F.col("id").alias("id_visitation_referral"),
        F.col("_child.childFirstName").alias("first_name"), F.col("_child.childLastName").alias("last_name"),
        F.when(F.col("own").isNotNull(), F.lit("referral")).when(F.col("everyone").isNotNull(), F.lit("all"))
        .alias("match_scope"),
        F.coalesce(pick["n"], F.lit(0)).alias("candidates"), F.when(pick["n"] == 1, pick["who"]).alias("id_person"))
