-- One row per live case's form, assessment and CaregiverAdvocacyRatings item; rating -1 is missing.
WITH live AS (
  SELECT caseId FROM assessment_cases
  WHERE caseProfile.caseStatus IS NOT NULL AND caseProfile.caseStatus <> 'deleted'
), f AS (
  SELECT * FROM cansforms WHERE caseId IN (SELECT caseId FROM live)
), a AS (
  SELECT caseId, CAST(generate_subscripts(Assessments, 1) AS INTEGER) AS seq, unnest(Assessments) AS asmt FROM f
), i AS (
  SELECT caseId, seq, unnest(asmt.CaregiverAdvocacyRatings) AS item FROM a
)
SELECT caseId AS id_case, 'CaregiverAdvocacyRatings' AS type_of_assessment, seq AS assessment_sequence,
       item.Id AS item_id, CASE WHEN item.Rating <> -1 THEN item.Rating END AS rating,
       regexp_replace(item."Comment", '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+', ' ', 'g') AS comment
FROM i
