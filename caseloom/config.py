"""Constants and code maps of the visitation reporting model.

The values below must match the case system's own vocabulary exactly, so they
are stated here as plain text in their natural order.
"""

from __future__ import annotations


# Contract owner whose organizations form the tenant slice.
TENANT_OWNER_ID = 21

# A referral with no other end is resolved this many days after its start.
RESOLUTION_DAYS = 180

# The 72-hour intake routing organizations.
EMERGENT_ROUTER_IDS = (339, 340, 341, 342, 343)

# Region left out of the provider region lookup.
SKIPPED_REGION_ID = 7

# Placeholder provider left out of the wide assessment case table.
SKIPPED_ASSESSMENT_PROVIDER_ID = 1

# Involved-party type that denotes a child.
CHILD_PARTY_TYPE_ID = 1

# Workflow stage type ids.
STAGE_RECEIVED = 7
STAGE_ACCEPTED = 8
STAGE_SCHEDULING_CONFIRMED = 9
STAGE_SCHEDULED = 10
STAGE_RESOLVED = 11
STAGE_REJECTED = 12
STAGE_QUEUED = 13  # derived: a handoff from a router to a provider

# Session setting of the reporting instant (ISO text, UTC).
AS_OF_CONF_KEY = "caseloom.asOf"

# Route text that marks a 72-hour initial visit referral.
EMERGENT_ROUTE_PHRASE = "Emergent 72-hour initial visit"

# 72-hour initial visit outcome labels, coded 1-17 in this order.
OUTCOME_72_HOUR_LABELS = (
    "Visit Completed Within 3 Days of Placement",
    "Cancelled or Missed Visit (Visit Report Needed)",
    "Family Contact Information Incorrect",
    "Caregiver Contact Information Incorrect",
    "Unresponsive Parents",
    "Unresponsive Caregivers",
    "Conflict with Parent or Caregiver Schedule",
    "Parent Refused",
    "Child Refused",
    "Placement Refused",
    "Attorney Refused for Parent",
    "Child Returned Home",
    "Unable to Coordinate Visit with Incarcerated Parent",
    "DCYF Canceled Referral",
    "Not a 72 Hour Referral",
    "Referral Received Post 72 Hours",
    "Tribe Assumed Jurisdiction",
)
NOT_A_72_HOUR_REFERRAL = "Not a 72 Hour Referral"

# Visit report states: approved 1, in-progress 2, in-review 3.
REPORT_STATE_CODES = (("approved", 1), ("in-progress", 2), ("in-review", 3))

# Visit supervision levels as reported on visits.
VISIT_SUPERVISION_CODES = (
    ("Unsupervised", 1),
    ("Monitored", 2),
    ("Supervised", 3),
    ("Transport Only", 4),
    ("Supported Visitation", 5),
)

# Referral supervision level codes: "Unsupervised" is tested twice in the
# source system, so "Supervised" has no code of its own.
REFERRAL_SUPERVISION_CODES = (("Unsupervised", 1), ("Monitored", 2))

# Labels treated as the same supervision level when looking for deviations.
EQUIVALENT_SUPERVISION_LABELS = ("Unsupervised", "Transport Only")

# Service types as coded on visit reports.
VISIT_SERVICE_TYPE_CODES = (
    ("Parent / Child", 1),
    ("Parent / Child with Transportation", 2),
    ("Sibling", 3),
    ("Sibling with Transportation", 4),
    ("Transportation Only", 5),
)

# Referral type codes on the referral mart.
REFERRAL_TYPE_CODES = (("Parent / Child", 1), ("Sibling", 2))

# Transportation types: with 1, without 2, only 3; "required" for 1 and 3.
TRANSPORTATION_CODES = (
    ("With Transportation", 1),
    ("Without Transportation", 2),
    ("Transportation Only", 3),
)
TRANSPORT_REQUIRED_CODES = (1, 3)

# Visit location types.
LOCATION_TYPE_CODES = (
    ("Provider site", 1),
    ("Parent home", 2),
    ("Administrative office", 3),
    ("Relative home", 4),
    ("Park", 5),
    ("Restaurant", 6),
    ("Library", 7),
    ("Other", 8),
)

# Attendee roles; NULL is coded 15 and an unknown label 0.
ATTENDEE_ROLE_CODES = (
    ("Child", 1),
    ("Parent", 2),
    ("CASA", 3),
    ("Case Manager", 4),
    ("CPA Worker", 5),
    ("Custodial Parent", 6),
    ("Family Member", 7),
    ("Foster Parent", 8),
    ("Guardian Ad Litem", 9),
    ("Provider", 10),
    ("Relative Caregiver", 11),
    ("Sibling", 12),
    ("Social Worker", 13),
    ("Other", 14),
)
ATTENDEE_ROLE_NULL_CODE = 15
ATTENDEE_ROLE_UNKNOWN_CODE = 0

# Roster roles.
ROLE_CHILD = ("Child", 1)
ROLE_PARENT = ("Parent", 2)

# Referral reason rules, first match wins: (pattern, code, uses LIKE).
REFERRAL_REASON_RULES = (
    ("Initial", 1, False),
    ("%Re-referral - Parent%", 2, True),
    ("Re-referral - Provider dropped", 3, False),
    ("Update - Changes to visit location, frequency, duration or level of supervision", 4, False),
    ("Reauthorization - All supervised visits every 6 months", 5, False),
    ("%Emergent 72%", 6, True),
)

# Provider directory labels.
BILINGUAL_SUPPORT_LABELS = (
    (1, "No language support offered"),
    (2, "No, use interpreter"),
    (3, "Yes, specifically these languages:"),
)
HOLIDAY_AVAILABILITY_LABELS = (
    (1, "Open all holidays (normal hours)"),
    (2, "Open all holidays (modified hours)"),
    (3, "Open some holidays (call for details)"),
    (4, "Closed only on these holidays:"),
)

# Visit modality codes on the visit report: Virtual 1, In-person 2, Missed 3.
VISIT_MODALITY_CODES = (("Virtual", 1), ("In-person", 2), ("Missed-no-show", 3))

# Workflow order of event codes in the action log: 7, 13, 8, 12, 9, 10, 11.
EVENT_ORDER = (7, 13, 8, 12, 9, 10, 11)
QUEUED_EVENT_TEXT = "Queued: Referral placed in provider queue on:"

# Organization type on the action log: emergent 2, else router 1, else 0.
ORG_TYPE_EMERGENT = (2, "Emergent Organization")
ORG_TYPE_ROUTER = (1, "Routing Organization")
ORG_TYPE_PROVIDER = (0, "Provider")

# Observation questions of the visit checklist, in output order.
CHECKLIST_QUESTIONS = (
    "parentOnTimeForVisit",
    "childOnTime",
    "parentStayedForEntireVisit",
    "parentReadyToMeetNeedsOfTheChild",
    "parentMetChildsNeeds",
    "parentPlayedWithChild",
    "parentSetLimitsWithChildAndManagedBehavior",
    "parentHelpedChildSayGoodbye",
    "visitLocationFreeOfSafetyHazards",
    "supervisorHadToInterveneToMaintainChildSafety",
    "unusualIncidents",
)

# Safety issue flags carried by each element of a referral's safetyIssues.
SAFETY_ISSUE_FLAGS = (
    "angerOutbursts",
    "inappropriateTouching",
    "inappropriateConversation",
    "substanceAbuse",
    "leaveWithChild",
    "threateningBehavior",
    "medicallyComplex",
    "restrainingOrder",
    "domesticViolence",
    "other",
)

# Assessment rating lists: per-assessment item lists and per-person lists.
ASSESSMENT_ITEM_LISTS = ("FamilyFunctioningRatings", "CaregiverAdvocacyRatings")
ASSESSMENT_PERSON_LISTS = ("ChildFunctioningList", "CaregiverFunctioningList")
