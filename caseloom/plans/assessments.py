"""Assessment extract: live cases, the wide case table, the provider list and
four long rating tables flattened from nested form documents.

Forms are nested documents (case -> assessments -> persons -> rated items).
Flattening uses generators on each form row, so the work is spread over the
forms' partitions with no shuffle; only the case filter is a (semi) join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseloom import config
from caseloom.functions import columns as C

ITEM_COLUMNS = ("id_case", "type_of_assessment", "assessment_sequence", "item_id", "rating", "comment")
PERSON_COLUMNS = ("id_case", "type_of_assessment", "assessment_sequence", "person_id", "item_id",
                  "rating", "comment")


def active_assessment_cases(cases: DataFrame) -> DataFrame:
    """Cases whose status is present and not exactly 'deleted'."""
    status = F.col("caseProfile.caseStatus")
    return cases.where(status.isNotNull() & (status != "deleted")).select(
        F.col("caseId").alias("id_case"), status.alias("case_status"))


def forms_of_active_cases(forms: DataFrame, cases: DataFrame) -> DataFrame:
    """Forms whose case is live; case ids match exactly, NULL matching NULL."""
    live = active_assessment_cases(cases).select("id_case")
    return forms.join(live, forms["caseId"].eqNullSafe(live["id_case"]), "left_semi")


def _rating(c: Column) -> Column:
    return F.when(c != -1, c)


def _assessments(forms: DataFrame) -> DataFrame:
    return forms.select(F.col("caseId").alias("id_case"),
                        F.posexplode("Assessments").alias("_pos", "_assessment")).select(
        "id_case", (F.col("_pos") + 1).cast("int").alias("assessment_sequence"), "_assessment")


def item_ratings(forms: DataFrame, list_name: str) -> DataFrame:
    """One row per (form, assessment, item) of a per-assessment rating list."""
    items = _assessments(forms).select(
        "id_case", "assessment_sequence", F.explode(F.col("_assessment")[list_name]).alias("_item"))
    return items.select(
        "id_case", F.lit(list_name).alias("type_of_assessment"), "assessment_sequence",
        F.col("_item.Id").alias("item_id"), _rating(F.col("_item.Rating")).alias("rating"),
        C.squish_inner(F.col("_item.Comment")).alias("comment"))


def person_ratings(forms: DataFrame, list_name: str) -> DataFrame:
    """One row per (form, assessment, person, item) of a per-person rating list."""
    people = _assessments(forms).select(
        "id_case", "assessment_sequence", F.explode(F.col("_assessment")[list_name]).alias("_person"))
    items = people.select("id_case", "assessment_sequence", F.col("_person.id").alias("person_id"),
                          F.explode("_person.Ratings").alias("_item"))
    return items.select(
        "id_case", F.lit(list_name).alias("type_of_assessment"), "assessment_sequence", "person_id",
        F.col("_item.Id").alias("item_id"), _rating(F.col("_item.Rating")).alias("rating"),
        C.squish_inner(F.col("_item.Comment")).alias("comment"))


def family_functioning_ratings(forms: DataFrame, cases: DataFrame) -> DataFrame:
    return item_ratings(forms_of_active_cases(forms, cases), "FamilyFunctioningRatings")


def caregiver_advocacy_ratings(forms: DataFrame, cases: DataFrame) -> DataFrame:
    return item_ratings(forms_of_active_cases(forms, cases), "CaregiverAdvocacyRatings")


def child_functioning_ratings(forms: DataFrame, cases: DataFrame) -> DataFrame:
    return person_ratings(forms_of_active_cases(forms, cases), "ChildFunctioningList")


def caregiver_functioning_ratings(forms: DataFrame, cases: DataFrame) -> DataFrame:
    return person_ratings(forms_of_active_cases(forms, cases), "CaregiverFunctioningList")


RATING_TABLES = {
    "family_functioning_ratings": family_functioning_ratings,
    "caregiver_advocacy_ratings": caregiver_advocacy_ratings,
    "child_functioning_ratings": child_functioning_ratings,
    "caregiver_functioning_ratings": caregiver_functioning_ratings,
}


def all_ratings(forms: DataFrame, cases: DataFrame) -> DataFrame:
    """The four rating tables stacked by name (person_id NULL for the family types)."""
    live = forms_of_active_cases(forms, cases)
    parts = [item_ratings(live, n) for n in config.ASSESSMENT_ITEM_LISTS]
    parts += [person_ratings(live, n) for n in config.ASSESSMENT_PERSON_LISTS]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def assessment_rating_counts(forms: DataFrame, cases: DataFrame) -> DataFrame:
    """Per case and assessment type: rated items, missing ratings, persons and assessments."""
    rows = all_ratings(forms, cases)
    return rows.groupBy("id_case", "type_of_assessment").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count(F.when(F.col("rating").isNull(), 1)).alias("missing_ratings"),
        F.count_distinct("person_id").alias("persons"),
        F.count_distinct("assessment_sequence").alias("assessments"))


def _rated_items(kind: str, ratings: Column, person: Column, assessment: Column) -> Column:
    """Valid ratings of one list as (series, assessment, rating); a series is one item of one person."""
    items = F.transform(ratings, lambda r: F.struct(
        F.struct(F.lit(kind).alias("type_of_assessment"), person.cast("string").alias("person_id"),
                 r["Id"].alias("item_id")).alias("series"),
        assessment.alias("assessment"), _rating(r["Rating"]).alias("rating")))
    return F.filter(items, lambda r: r["rating"].isNotNull())


def _flat(nested: Column) -> Column:
    """The elements of an array of arrays, of which some may be NULL."""
    return F.flatten(F.filter(nested, lambda x: x.isNotNull()))


def assessment_item_change(forms: DataFrame, cases: DataFrame) -> DataFrame:
    """Per rated item: how many series fell, stayed or rose from a form's first assessment to its last.

    A series needs ratings in two assessments; where one assessment rates it twice, the first
    listed rating counts.  Each form is worked out within its own row.
    """
    def of_family(kind: str) -> Column:
        return _flat(F.transform("Assessments", lambda a, n: _rated_items(kind, a[kind], F.lit(None), n)))

    def of_people(kind: str) -> Column:
        return _flat(F.transform("Assessments", lambda a, n: _flat(
            F.transform(a[kind], lambda p: _rated_items(kind, p["Ratings"], p["id"], n)))))

    items = [*map(of_family, config.ASSESSMENT_ITEM_LISTS), *map(of_people, config.ASSESSMENT_PERSON_LISTS)]
    rated = forms_of_active_cases(forms, cases).select(F.concat(*[
        F.coalesce(x, F.array()) for x in items]).alias("rated"))

    def first_and_last(series: Column) -> Column:
        own = F.filter("rated", lambda r: r["series"].eqNullSafe(series))
        last = F.element_at(own, -1)["assessment"]
        return F.struct(series["type_of_assessment"].alias("type_of_assessment"), series["item_id"].alias("item_id"),
                        (F.get(own, 0)["assessment"] < last).alias("repeated"),
                        (F.get(F.filter(own, lambda r: r["assessment"] == last), 0)["rating"]
                         - F.get(own, 0)["rating"]).alias("change"))

    series = F.array_distinct(F.transform("rated", lambda r: r["series"]))
    moves = rated.select(F.inline(F.transform(series, first_and_last))).where("repeated")
    return moves.groupBy("type_of_assessment", "item_id").agg(
        F.count("*").alias("series"), F.count_if(F.col("change") < 0).alias("fell"),
        F.count_if(F.col("change") == 0).alias("unchanged"), F.count_if(F.col("change") > 0).alias("rose"),
        F.avg("change").alias("mean_change"))


def max_unless_missing(c: str) -> Column:
    """Maximum over the group, NULL when any input is NULL."""
    return F.when(F.count(F.col(c)) == F.count(F.lit(1)), F.max(c))


def assessment_case_assignments(forms: DataFrame) -> DataFrame:
    """Latest assignment times per case; NULL whenever one of its forms lacks one."""
    per_case = forms.groupBy(F.col("caseId").alias("id_case")).agg(
        *[max_unless_missing(f"assignment{i}").alias(f"_a{i}") for i in (1, 2, 3)])
    return per_case.select(
        "id_case",
        C.epoch_millis_to_timestamp("_a1").alias("dt_fpc"),
        C.epoch_millis_to_timestamp("_a2").alias("dt_trans"),
        C.epoch_millis_to_timestamp("_a3").alias("dt_eoi"))


def assessment_providers(cases: DataFrame, directory: DataFrame) -> DataFrame:
    """Providers named by the assessment cases, with name, phone and address.

    ``directory`` holds (providerId, name, phone, address): the case system's
    provider collection, or its organization table with the billing address.
    """
    named = cases.where(F.col("providerId").isNotNull()).select("providerId").distinct()
    return named.join(directory, "providerId", "left").select(
        F.col("providerId").alias("id_organization"), "name", "phone", "address")


def provider_directory_from_organizations(organizations: DataFrame) -> DataFrame:
    """The organization table shaped as an assessment provider collection."""
    return organizations.select(F.col("id").alias("providerId"), "name", "phone",
                                F.col("billingAddress").alias("address"))


COMMON_COLUMNS = (
    "id_case", "id_organization", "dt_submitted", "id_referral", "tx_case_name", "tx_office",
    "tx_therapist_organization", "tx_therapist", "tx_service_code", "dt_referral_received", "dt_iff",
    "dt_fpc", "dt_trans", "dt_eoi", "int_caregiver_count", "int_child_count", "tx_reason_for_referral",
    "tx_reason_for_eoi", "tx_reason_for_not_completed", "tx_natural_resources",
    "tx_additional_supports", "dt_fpc_facesheet", "dt_trans_facesheet", "dt_end_facesheet")


def _joined_list(c: Column) -> Column:
    return F.coalesce(F.array_join(c, "; ", "NA"), F.lit(""))


def assessment_common(forms: DataFrame, cases: DataFrame, drop_deleted: bool = True) -> DataFrame:
    """Wide case table: one row per live case and form (a case without forms keeps one row).

    Face-sheet fields come from the form's own face sheet when its CaseID names
    the case, else from the smallest face sheet of another form that does, so
    the row count never multiplies; end-of-intervention fields come
    from the row's form; assignment times are per case.  Provider 1 (a
    placeholder) and cases without a provider are left out, and all text is
    whitespace-squished.
    """
    case_rows = active_assessment_cases(cases).select("id_case") if drop_deleted else \
        cases.select(F.col("caseId").alias("id_case"))
    referrals = cases.select(F.col("caseId").alias("id_case"), F.col("providerId").alias("id_organization")) \
        .join(case_rows, "id_case", "left_semi").distinct()
    own_forms = forms.select(F.col("caseId").alias("id_case"), "EndOfIntervention", "FaceSheet")
    sheets = (forms.where(F.col("FaceSheet.CaseID").isNotNull())
              .groupBy(F.col("FaceSheet.CaseID").alias("id_case"))
              .agg(F.min("FaceSheet").alias("_sheet")))
    assignments = assessment_case_assignments(forms)
    rows = (referrals.where(F.col("id_organization") != config.SKIPPED_ASSESSMENT_PROVIDER_ID)
            .join(own_forms, "id_case", "left")
            .join(assignments, "id_case", "left")
            .join(sheets, "id_case", "left"))
    own = F.col("FaceSheet")
    sheet = F.when(own["CaseID"] == F.col("id_case"), own).otherwise(F.col("_sheet"))
    eoi = F.col("EndOfIntervention")

    def lowered(c: Column) -> Column:
        return F.lower(F.nullif(c, F.lit("")))

    wide = rows.select(
        "id_case", "id_organization",
        F.lit(None).cast("date").alias("dt_submitted"),
        sheet["ReferralID"].alias("id_referral"),
        lowered(sheet["Family"]).alias("tx_case_name"), lowered(sheet["Office"]).alias("tx_office"),
        sheet["Agency"].alias("tx_therapist_organization"), sheet["Provider"].alias("tx_therapist"),
        sheet["ServiceType"].alias("tx_service_code"),
        C.safe_date(sheet["DateReferral"]).alias("dt_referral_received"),
        C.safe_date(sheet["DateFirstMeeting"]).alias("dt_iff"),
        "dt_fpc", "dt_trans", "dt_eoi",
        sheet["NumCaregivers"].alias("int_caregiver_count"), sheet["NumChildren"].alias("int_child_count"),
        sheet["ReasonForServiceReferral"].alias("tx_reason_for_referral"),
        eoi["ReasonForEOI"].alias("tx_reason_for_eoi"),
        eoi["NotCompleted"].alias("tx_reason_for_not_completed"),
        _joined_list(eoi["Community"]).alias("tx_natural_resources"),
        _joined_list(eoi["Additional"]).alias("tx_additional_supports"),
        C.safe_date(sheet["DateFPC"]).alias("dt_fpc_facesheet"),
        C.safe_date(sheet["DateTrans"]).alias("dt_trans_facesheet"),
        C.safe_date(sheet["DateEnd"]).alias("dt_end_facesheet"))
    # every text column is whitespace-squished, as the delivered table always was
    return C.apply_to_columns(wide, C.squish, types=[T.StringType])


def case_level_common(forms: DataFrame, cases: DataFrame) -> DataFrame:
    """One row per case (deleted ones included): provider, face sheet and assignment fields.

    Used by the retired wide rating tables, which carried no end-of-intervention
    lists; one row per case keeps the join to the ratings from multiplying.
    """
    referrals = cases.select(F.col("caseId").alias("id_case"), F.col("providerId").alias("id_organization"))
    per_case = referrals.groupBy("id_case").agg(F.min("id_organization").alias("id_organization"))
    sheets = (forms.where(F.col("FaceSheet.CaseID").isNotNull())
              .groupBy(F.col("FaceSheet.CaseID").alias("id_case"))
              .agg(F.min("FaceSheet").alias("_sheet")))
    rows = per_case.join(sheets, "id_case", "left").join(assessment_case_assignments(forms), "id_case", "left")
    sheet = F.col("_sheet")
    return rows.select(
        "id_case", "id_organization", sheet["ReferralID"].alias("id_referral"),
        F.lower(F.nullif(sheet["Family"], F.lit(""))).alias("tx_case_name"),
        F.lower(F.nullif(sheet["Office"], F.lit(""))).alias("tx_office"),
        sheet["Agency"].alias("tx_therapist_organization"), sheet["Provider"].alias("tx_therapist"),
        sheet["ServiceType"].alias("tx_service_code"),
        C.safe_date(sheet["DateReferral"]).alias("dt_referral_received"),
        C.safe_date(sheet["DateFirstMeeting"]).alias("dt_iff"), "dt_fpc", "dt_trans", "dt_eoi",
        sheet["NumCaregivers"].alias("int_caregiver_count"), sheet["NumChildren"].alias("int_child_count"),
        sheet["ReasonForServiceReferral"].alias("tx_reason_for_referral"))


def legacy_rating_tables(forms: DataFrame, cases: DataFrame) -> dict[str, DataFrame]:
    """Retired variant: each rating table, deleted cases kept, joined to its case's row."""
    common = case_level_common(forms, cases)
    out = {}
    for name in config.ASSESSMENT_ITEM_LISTS:
        out[name] = item_ratings(forms, name).join(common, "id_case", "inner")
    for name in config.ASSESSMENT_PERSON_LISTS:
        out[name] = person_ratings(forms, name).join(common, "id_case", "inner")
    return out


def assessment_ratings_wide_legacy(forms: DataFrame, cases: DataFrame) -> DataFrame:
    """The four retired wide rating tables stacked by name."""
    tables = list(legacy_rating_tables(forms, cases).values())
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables).select(
        *PERSON_COLUMNS, *[c for c in case_level_common(forms, cases).columns if c != "id_case"])
