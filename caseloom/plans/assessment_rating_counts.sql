-- Item rows, missing ratings, persons and assessments per live case and rating list.
WITH live AS (
  SELECT caseId FROM assessment_cases
  WHERE caseProfile.caseStatus IS NOT NULL AND caseProfile.caseStatus <> 'deleted'
), f AS (
  SELECT * FROM cansforms WHERE caseId IN (SELECT caseId FROM live)
), a AS (
  SELECT caseId, CAST(generate_subscripts(Assessments, 1) AS INTEGER) AS seq, unnest(Assessments) AS asmt FROM f
), fam AS (
  SELECT caseId, seq, 'FamilyFunctioningRatings' AS t, CAST(NULL AS VARCHAR) AS person_id, unnest(asmt.FamilyFunctioningRatings) AS item FROM a
  UNION ALL
  SELECT caseId, seq, 'CaregiverAdvocacyRatings', NULL, unnest(asmt.CaregiverAdvocacyRatings) FROM a
), ppl AS (
  SELECT caseId, seq, 'ChildFunctioningList' AS t, unnest(asmt.ChildFunctioningList) AS person FROM a
  UNION ALL
  SELECT caseId, seq, 'CaregiverFunctioningList', unnest(asmt.CaregiverFunctioningList) FROM a
), per AS (
  SELECT caseId, seq, t, person.id AS person_id, unnest(person.Ratings) AS item FROM ppl
), rows AS (
  SELECT caseId, seq, t, person_id, CASE WHEN item.Rating <> -1 THEN item.Rating END AS rating FROM fam
  UNION ALL
  SELECT caseId, seq, t, person_id, CASE WHEN item.Rating <> -1 THEN item.Rating END FROM per
)
SELECT caseId AS id_case, t AS type_of_assessment, count(*) AS item_rows,
       count(*) - count(rating) AS missing_ratings, count(DISTINCT person_id) AS persons,
       count(DISTINCT seq) AS assessments
FROM rows GROUP BY caseId, t
