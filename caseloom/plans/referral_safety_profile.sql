-- Safety flags and distinct child and parent counts per live ingested referral version.
WITH live AS (
  SELECT * FROM service_referrals
  WHERE isCurrentVersion AND deletedAt IS NULL AND formVersion = 'Ingested'
), p AS (
  SELECT id,
    CASE WHEN json_valid(childDetails) AND json_type(childDetails) = 'ARRAY' THEN CAST(childDetails AS JSON[]) END AS kids,
    CASE WHEN json_valid(parentGuardianDetails) AND json_type(parentGuardianDetails) = 'ARRAY' THEN CAST(parentGuardianDetails AS JSON[]) END AS adults,
    CASE WHEN json_valid(safetyIssues) AND json_type(safetyIssues) = 'ARRAY' THEN CAST(safetyIssues AS JSON[]) END AS issues
  FROM live
), c AS (
  SELECT *, coalesce(len(kids), 0) > 0 AND coalesce(len(adults), 0) > 0 AND coalesce(len(issues), 0) > 0 AS complete
  FROM p
)
SELECT id AS id_visitation_referral,
  CASE WHEN complete AND list_bool_or(list_transform(issues, lambda x: coalesce((x->>'angerOutbursts') = 'true', false))) THEN 1 END AS fl_safety_issue_anger_outburst,
  CASE WHEN complete AND list_bool_or(list_transform(issues, lambda x: coalesce((x->>'inappropriateConversation') = 'true', false))) THEN 1 END AS fl_safety_issue_inappropriate_conversation,
  CASE WHEN complete AND list_bool_or(list_transform(issues, lambda x: coalesce((x->>'restrainingOrder') = 'true', false))) THEN 1 END AS fl_safety_issue_no_contact_order,
  CASE WHEN complete AND list_bool_or(list_transform(issues, lambda x: coalesce((x->>'domesticViolence') = 'true', false))) THEN 1 END AS fl_safety_issue_dv,
  CASE WHEN complete THEN CAST(len(list_distinct(list_filter(list_transform(kids, lambda x: x->>'childFamlinkPersonID'), lambda y: y IS NOT NULL AND y <> ''))) AS BIGINT) END AS child_count,
  CASE WHEN complete THEN CAST(len(list_distinct(list_filter(list_transform(adults, lambda x: x->>'parentGuardianId'), lambda y: y IS NOT NULL))) AS BIGINT) END AS parent_count
FROM c
