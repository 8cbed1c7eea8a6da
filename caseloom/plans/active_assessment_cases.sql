-- Cases whose status is present and not exactly 'deleted'.
SELECT caseId AS id_case, caseProfile.caseStatus AS case_status
FROM assessment_cases
WHERE caseProfile.caseStatus IS NOT NULL AND caseProfile.caseStatus <> 'deleted'
