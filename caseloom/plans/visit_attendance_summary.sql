-- Live report counts by outcome and first and last attended visit dates per referral.
WITH r AS (SELECT DISTINCT * FROM visit_reports WHERE isCurrentVersion AND deletedAt IS NULL)
SELECT serviceReferralId AS id_visitation_referral, count(*) AS reports,
       count(CASE WHEN state = 'approved' THEN 1 END) AS approved_reports,
       count(CASE WHEN reportType IN ('Parent', 'Sibling') THEN 1 END) AS attended_visits,
       count(CASE WHEN reportType = 'Missed-no-show' THEN 1 END) AS missed_visits,
       count(CASE WHEN reportType IN ('Parent', 'Sibling') AND coalesce(virtual, false) THEN 1 END) AS virtual_visits,
       min(CASE WHEN reportType IN ('Parent', 'Sibling') THEN date END) AS dt_first_attended_visit,
       max(CASE WHEN reportType IN ('Parent', 'Sibling') THEN date END) AS dt_last_attended_visit
FROM r GROUP BY serviceReferralId
