"""Declared schemas of the raw extracts and of the embedded JSON documents.

Reading with a declared schema keeps a job from depending on schema
inference, lets Catalyst prune columns before the scan, and makes a drifted
extract fail loudly instead of silently changing types.  Every id is a long;
JSON columns arrive as text and are parsed once, with every leaf read as a
string, because the case system stores leaves as strings or booleans
interchangeably.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _B, _D, _TS = (T.LongType(), T.IntegerType(), T.StringType(),
                           T.BooleanType(), T.DateType(), T.TimestampType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_AUDIT = (("createdAt", _TS), ("updatedAt", _TS), ("deletedAt", _TS))

ORGANIZATIONS = _struct(
    ("id", _L), ("name", _S), ("routingOrg", _B), ("famlinkId", _S), ("regionId", _I),
    ("contactName", _S), ("phone", _S), ("email", _S), ("billingAddress", _S), ("city", _S),
    ("state", _S), ("postalCode", _S), ("visitationOnSaturday", _B), ("visitationOnSunday", _B),
    ("searchable", _B), ("hasSocialWorkers", _B), ("bilingualSupportTypeId", _I),
    ("holidayAvailabilityTypeId", _I), ("languagesSupported", _S), ("holidaysClosed", _S),
    *_AUDIT)

ORGANIZATION_CONTRACTS = _struct(("contractedOrganizationId", _L), ("contractOwnerId", _L))

REFERRAL_ROUTES = _struct(("destination_org_id", _L), ("routing_field_value", _S))

STAGE_TYPES = _struct(("id", _I), ("name", _S), ("label", _S), ("defaultOrder", _I), *_AUDIT)

STAFF_USERS = _struct(
    ("id", _L), ("firstName", _S), ("lastName", _S), ("email", _S), ("organizationId", _L),
    ("createdAt", _TS), ("deletedAt", _TS))

SERVICE_REFERRALS = _struct(
    ("versionId", _L), ("id", _L), ("isCurrentVersion", _B), ("versionCreatedAt", _TS),
    ("organizationId", _L), ("routingOrganizationId", _L), ("formVersion", _S),
    ("referralState", _S), ("referralReason", _S), ("serviceType", _S),
    ("levelOfSupervision", _S), ("visitTransportationType", _S), ("startDate", _D),
    ("endDate", _D), ("intakeDateCompleted", _D), ("intakeTotalTime", _S),
    ("visitFrequency", _S), ("hoursPerVisit", _S), ("visitPlanId", _S), ("caseNumber", _S),
    ("regionId", _I), ("dshsOffice", _S), ("socialWorkerId", _L),
    ("socialWorkerFirstName", _S), ("socialWorkerLastName", _S),
    ("caseDetailsFirstName", _S), ("caseDetailsLastName", _S),
    ("safetyIssuesExplanation", _S), ("childDetails", _S), ("parentGuardianDetails", _S),
    ("safetyIssues", _S), *_AUDIT)

TIMELINE_STAGES = _struct(
    ("id", _L), ("ServiceReferralId", _L), ("OrganizationId", _L), ("UserId", _L),
    ("StageTypeId", _I), ("date", _D), ("timestamp", _TS), ("isEdit", _B), ("reason", _S),
    ("explanation", _S), *_AUDIT)

VISIT_REPORTS = _struct(
    ("versionId", _L), ("id", _L), ("isCurrentVersion", _B), ("versionCreatedAt", _TS),
    ("serviceReferralId", _L), ("formVersion", _S), ("state", _S), ("reportType", _S),
    ("visitType", _S), ("levelOfSupervision", _S), ("cancellationType", _S), ("causedBy", _S),
    ("caseNumber", _S), ("visitLocationType", _S), ("date", _D), ("time", _S),
    ("endTime", _S), ("virtual", _B), ("comments", _S), ("visitAttendees", _S),
    ("transportDetails", _S), ("observations", _S), ("approvedAt", _TS),
    ("approvedById", _L), *_AUDIT)

INCIDENT_REPORTS = _struct(
    ("id", _L), ("serviceReferralId", _L), ("incidentNarrative", _S), ("date", _D),
    ("approvedAt", _TS), ("approvedById", _L), ("submittedById", _L),
    ("staffNotifiedFirstName", _S), ("staffNotifiedLastName", _S), ("staffNotifiedPhone", _S),
    ("staffNotifiedEmail", _S), ("staffNotifiedByMeans", _S), *_AUDIT)

INCIDENT_PARTIES = _struct(
    ("id", _L), ("unusualIncidentReportId", _L), ("firstName", _S), ("lastName", _S),
    ("birthDate", _D), ("involvedPartyTypeId", _I), ("otherInvolvedPartyType", _S), *_AUDIT)

# Assessment documents.
RATING_ITEM = _struct(("Id", _S), ("Rating", _I), ("Comment", _S))
RATED_PERSON = _struct(("id", _S), ("Ratings", T.ArrayType(RATING_ITEM, True)))
ASSESSMENT = _struct(
    ("FamilyFunctioningRatings", T.ArrayType(RATING_ITEM, True)),
    ("CaregiverAdvocacyRatings", T.ArrayType(RATING_ITEM, True)),
    ("ChildFunctioningList", T.ArrayType(RATED_PERSON, True)),
    ("CaregiverFunctioningList", T.ArrayType(RATED_PERSON, True)))
FACE_SHEET = _struct(
    ("CaseID", _S), ("ReferralID", _S), ("Family", _S), ("Office", _S), ("Agency", _S),
    ("Provider", _S), ("ServiceType", _S), ("ReasonForServiceReferral", _S),
    ("DateReferral", _S), ("DateFirstMeeting", _S), ("DateFPC", _S), ("DateTrans", _S),
    ("DateEnd", _S), ("NumCaregivers", _I), ("NumChildren", _I))
END_OF_INTERVENTION = _struct(
    ("ReasonForEOI", _S), ("NotCompleted", _S), ("Community", T.ArrayType(_S, True)),
    ("Additional", T.ArrayType(_S, True)))

ASSESSMENT_CASES = _struct(
    ("caseId", _S), ("caseProfile", _struct(("caseStatus", _S))), ("providerId", _L),
    ("createdAt", _TS))

CANSFORMS = _struct(
    ("caseId", _S), ("FaceSheet", FACE_SHEET), ("EndOfIntervention", END_OF_INTERVENTION),
    ("Assessments", T.ArrayType(ASSESSMENT, True)), ("assignment1", _L), ("assignment2", _L),
    ("assignment3", _L))

RAW_TABLES: dict[str, T.StructType] = {
    "organizations": ORGANIZATIONS,
    "organization_contracts": ORGANIZATION_CONTRACTS,
    "referral_routes": REFERRAL_ROUTES,
    "stage_types": STAGE_TYPES,
    "staff_users": STAFF_USERS,
    "service_referrals": SERVICE_REFERRALS,
    "timeline_stages": TIMELINE_STAGES,
    "visit_reports": VISIT_REPORTS,
    "incident_reports": INCIDENT_REPORTS,
    "incident_parties": INCIDENT_PARTIES,
    "assessment_cases": ASSESSMENT_CASES,
    "cansforms": CANSFORMS,
}

# Embedded JSON documents, every leaf as text.
CHILD_DETAILS = T.ArrayType(_struct(
    ("childFamlinkPersonID", _S), ("childFirstName", _S), ("childLastName", _S),
    ("childOpd", _S), ("initialVisitOutcome", _S)))
PARENT_GUARDIAN_DETAILS = T.ArrayType(_struct(
    ("parentGuardianId", _S), ("parentGuardianFirstName", _S), ("parentGuardianLastName", _S)))
SAFETY_ISSUES = T.ArrayType(_struct(
    ("issueExhibitorId", _S), ("issueExhibitorRole", _S),
    ("angerOutbursts", _S), ("inappropriateTouching", _S), ("inappropriateConversation", _S),
    ("substanceAbuse", _S), ("leaveWithChild", _S), ("threateningBehavior", _S),
    ("medicallyComplex", _S), ("restrainingOrder", _S), ("domesticViolence", _S),
    ("other", _S)))
VISIT_ATTENDEES = T.ArrayType(_struct(
    ("attendeeFirstName", _S), ("attendeeLastName", _S), ("attendeeRelationship", _S)))
TRANSPORT_DETAILS = T.ArrayType(_struct(
    ("directionOfTransport", _S), ("transportStartTime", _S), ("transportEndTime", _S),
    ("transportDistance", _S), ("driver", _S), ("child", _S)))
# The questionnaire is read as a struct of its known questions rather than a
# map, so a repeated key cannot fail the parse and unused questions are pruned.
OBSERVATION_QUESTIONS = (
    "parentOnTimeForVisit", "childOnTime", "parentStayedForEntireVisit",
    "parentReadyToMeetNeedsOfTheChild", "parentMetChildsNeeds", "parentPlayedWithChild",
    "parentSetLimitsWithChildAndManagedBehavior", "parentHelpedChildSayGoodbye",
    "visitLocationFreeOfSafetyHazards", "supervisorHadToInterveneToMaintainChildSafety",
    "unusualIncidents")
_ANSWERS = _struct(("answers", _struct(("yes", _S), ("no", _S), ("na", _S))))
OBSERVATIONS = _struct(*[(q, _ANSWERS) for q in OBSERVATION_QUESTIONS])

JSON_COLUMNS: dict[str, dict[str, T.DataType]] = {
    "service_referrals": {
        "childDetails": CHILD_DETAILS,
        "parentGuardianDetails": PARENT_GUARDIAN_DETAILS,
        "safetyIssues": SAFETY_ISSUES,
    },
    "visit_reports": {
        "visitAttendees": VISIT_ATTENDEES,
        "transportDetails": TRANSPORT_DETAILS,
        "observations": OBSERVATIONS,
    },
}
