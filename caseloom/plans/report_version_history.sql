-- Version counts, first approval, latest state and a deleted flag per report.
WITH r AS (SELECT DISTINCT * FROM visit_reports)
SELECT id AS id_visit_report, count(DISTINCT versionId) AS versions,
       count(CASE WHEN isCurrentVersion AND deletedAt IS NULL THEN 1 END) AS current_versions,
       min(CASE WHEN state = 'approved' THEN updatedAt END) AS dt_first_approved,
       arg_max_null(state, versionId) AS latest_state,
       max(CASE WHEN deletedAt IS NOT NULL THEN 1 ELSE 0 END) AS fl_deleted
FROM r GROUP BY id
