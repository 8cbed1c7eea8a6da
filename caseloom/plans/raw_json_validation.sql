-- Null, empty and unparseable counts of every embedded JSON column (report copies once).
WITH reports AS (SELECT DISTINCT * FROM visit_reports)
SELECT 'service_referrals' AS table_name, 'childDetails' AS column_name, count(*) AS rows, count(*) - count(childDetails) AS null_values,
       count(CASE WHEN trim(childDetails) IN ('[]', '{}') THEN 1 END) AS empty_values,
       count(CASE WHEN childDetails IS NOT NULL AND coalesce(CASE WHEN json_valid(childDetails) THEN json_type(childDetails) END, '') <> 'ARRAY' THEN 1 END) AS bad_values,
       count(*) - (count(*) - count(childDetails)) - count(CASE WHEN childDetails IS NOT NULL AND coalesce(CASE WHEN json_valid(childDetails) THEN json_type(childDetails) END, '') <> 'ARRAY' THEN 1 END) AS good_values
FROM service_referrals
UNION ALL
SELECT 'service_referrals' AS table_name, 'parentGuardianDetails' AS column_name, count(*) AS rows, count(*) - count(parentGuardianDetails) AS null_values,
       count(CASE WHEN trim(parentGuardianDetails) IN ('[]', '{}') THEN 1 END) AS empty_values,
       count(CASE WHEN parentGuardianDetails IS NOT NULL AND coalesce(CASE WHEN json_valid(parentGuardianDetails) THEN json_type(parentGuardianDetails) END, '') <> 'ARRAY' THEN 1 END) AS bad_values,
       count(*) - (count(*) - count(parentGuardianDetails)) - count(CASE WHEN parentGuardianDetails IS NOT NULL AND coalesce(CASE WHEN json_valid(parentGuardianDetails) THEN json_type(parentGuardianDetails) END, '') <> 'ARRAY' THEN 1 END) AS good_values
FROM service_referrals
UNION ALL
SELECT 'service_referrals' AS table_name, 'safetyIssues' AS column_name, count(*) AS rows, count(*) - count(safetyIssues) AS null_values,
       count(CASE WHEN trim(safetyIssues) IN ('[]', '{}') THEN 1 END) AS empty_values,
       count(CASE WHEN safetyIssues IS NOT NULL AND coalesce(CASE WHEN json_valid(safetyIssues) THEN json_type(safetyIssues) END, '') <> 'ARRAY' THEN 1 END) AS bad_values,
       count(*) - (count(*) - count(safetyIssues)) - count(CASE WHEN safetyIssues IS NOT NULL AND coalesce(CASE WHEN json_valid(safetyIssues) THEN json_type(safetyIssues) END, '') <> 'ARRAY' THEN 1 END) AS good_values
FROM service_referrals
UNION ALL
SELECT 'visit_reports' AS table_name, 'visitAttendees' AS column_name, count(*) AS rows, count(*) - count(visitAttendees) AS null_values,
       count(CASE WHEN trim(visitAttendees) IN ('[]', '{}') THEN 1 END) AS empty_values,
       count(CASE WHEN visitAttendees IS NOT NULL AND coalesce(CASE WHEN json_valid(visitAttendees) THEN json_type(visitAttendees) END, '') <> 'ARRAY' THEN 1 END) AS bad_values,
       count(*) - (count(*) - count(visitAttendees)) - count(CASE WHEN visitAttendees IS NOT NULL AND coalesce(CASE WHEN json_valid(visitAttendees) THEN json_type(visitAttendees) END, '') <> 'ARRAY' THEN 1 END) AS good_values
FROM reports
UNION ALL
SELECT 'visit_reports' AS table_name, 'transportDetails' AS column_name, count(*) AS rows, count(*) - count(transportDetails) AS null_values,
       count(CASE WHEN trim(transportDetails) IN ('[]', '{}') THEN 1 END) AS empty_values,
       count(CASE WHEN transportDetails IS NOT NULL AND coalesce(CASE WHEN json_valid(transportDetails) THEN json_type(transportDetails) END, '') <> 'ARRAY' THEN 1 END) AS bad_values,
       count(*) - (count(*) - count(transportDetails)) - count(CASE WHEN transportDetails IS NOT NULL AND coalesce(CASE WHEN json_valid(transportDetails) THEN json_type(transportDetails) END, '') <> 'ARRAY' THEN 1 END) AS good_values
FROM reports
UNION ALL
SELECT 'visit_reports' AS table_name, 'observations' AS column_name, count(*) AS rows, count(*) - count(observations) AS null_values,
       count(CASE WHEN trim(observations) IN ('[]', '{}') THEN 1 END) AS empty_values,
       count(CASE WHEN observations IS NOT NULL AND coalesce(CASE WHEN json_valid(observations) THEN json_type(observations) END, '') <> 'OBJECT' THEN 1 END) AS bad_values,
       count(*) - (count(*) - count(observations)) - count(CASE WHEN observations IS NOT NULL AND coalesce(CASE WHEN json_valid(observations) THEN json_type(observations) END, '') <> 'OBJECT' THEN 1 END) AS good_values
FROM reports
