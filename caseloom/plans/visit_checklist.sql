-- Observation questions of live report versions decoded to 1 yes, 0 no, 2 not applicable.
WITH r AS (SELECT DISTINCT * FROM visit_reports WHERE isCurrentVersion AND deletedAt IS NULL),
o AS (SELECT versionId, CASE WHEN json_valid(observations) AND json_type(observations) = 'OBJECT' THEN CAST(observations AS JSON) END AS obs FROM r)
SELECT versionId AS version_id,
  CASE WHEN (obs->'parentOnTimeForVisit'->'answers'->>'yes') = 'true' THEN 1 WHEN (obs->'parentOnTimeForVisit'->'answers'->>'no') = 'true' THEN 0 WHEN (obs->'parentOnTimeForVisit'->'answers'->>'na') = 'true' THEN 2 END AS fl_parent_on_time_for_visit
,
  CASE WHEN (obs->'childOnTime'->'answers'->>'yes') = 'true' THEN 1 WHEN (obs->'childOnTime'->'answers'->>'no') = 'true' THEN 0 WHEN (obs->'childOnTime'->'answers'->>'na') = 'true' THEN 2 END AS fl_child_on_time
,
  CASE WHEN (obs->'parentStayedForEntireVisit'->'answers'->>'yes') = 'true' THEN 1 WHEN (obs->'parentStayedForEntireVisit'->'answers'->>'no') = 'true' THEN 0 WHEN (obs->'parentStayedForEntireVisit'->'answers'->>'na') = 'true' THEN 2 END AS fl_parent_stayed_for_entire_visit
,
  CASE WHEN (obs->'parentReadyToMeetNeedsOfTheChild'->'answers'->>'yes') = 'true' THEN 1 WHEN (obs->'parentReadyToMeetNeedsOfTheChild'->'answers'->>'no') = 'true' THEN 0 WHEN (obs->'parentReadyToMeetNeedsOfTheChild'->'answers'->>'na') = 'true' THEN 2 END AS fl_parent_ready_to_meet_needs_of_the_child
,
  CASE WHEN (obs->'parentMetChildsNeeds'->'answers'->>'yes') = 'true' THEN 1 WHEN (obs->'parentMetChildsNeeds'->'answers'->>'no') = 'true' THEN 0 WHEN (obs->'parentMetChildsNeeds'->'answers'->>'na') = 'true' THEN 2 END AS fl_parent_met_childs_needs
,
  CASE WHEN (obs->'parentPlayedWithChild'->'answers'->>'yes') = 'true' THEN 1 WHEN (obs->'parentPlayedWithChild'->'answers'->>'no') = 'true' THEN 0 WHEN (obs->'parentPlayedWithChild'->'answers'->>'na') = 'true' THEN 2 END AS fl_parent_played_with_child
,
  CASE WHEN (obs->'parentSetLimitsWithChildAndManagedBehavior'->'answers'->>'yes') = 'true' THEN 1 WHEN (obs->'parentSetLimitsWithChildAndManagedBehavior'->'answers'->>'no') = 'true' THEN 0 WHEN (obs->'parentSetLimitsWithChildAndManagedBehavior'->'answers'->>'na') = 'true' THEN 2 END AS fl_parent_set_limits_with_child_and_managed_behavior
,
  CASE WHEN (obs->'parentHelpedChildSayGoodbye'->'answers'->>'yes') = 'true' THEN 1 WHEN (obs->'parentHelpedChildSayGoodbye'->'answers'->>'no') = 'true' THEN 0 WHEN (obs->'parentHelpedChildSayGoodbye'->'answers'->>'na') = 'true' THEN 2 END AS fl_parent_helped_child_say_goodbye
,
  CASE WHEN (obs->'visitLocationFreeOfSafetyHazards'->'answers'->>'yes') = 'true' THEN 1 WHEN (obs->'visitLocationFreeOfSafetyHazards'->'answers'->>'no') = 'true' THEN 0 WHEN (obs->'visitLocationFreeOfSafetyHazards'->'answers'->>'na') = 'true' THEN 2 END AS fl_visit_location_free_of_safety_hazards
,
  CASE WHEN (obs->'supervisorHadToInterveneToMaintainChildSafety'->'answers'->>'yes') = 'true' THEN 1 WHEN (obs->'supervisorHadToInterveneToMaintainChildSafety'->'answers'->>'no') = 'true' THEN 0 WHEN (obs->'supervisorHadToInterveneToMaintainChildSafety'->'answers'->>'na') = 'true' THEN 2 END AS fl_supervisor_had_to_intervene_to_maintain_child_safety
,
  CASE WHEN (obs->'unusualIncidents'->'answers'->>'yes') = 'true' THEN 1 WHEN (obs->'unusualIncidents'->'answers'->>'no') = 'true' THEN 0 WHEN (obs->'unusualIncidents'->'answers'->>'na') = 'true' THEN 2 END AS fl_unusual_incidents
FROM o
