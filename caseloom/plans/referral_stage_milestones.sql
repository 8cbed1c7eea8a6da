-- Milestones per (referral, organization) over distinct stages with a referral id.
WITH s AS (SELECT DISTINCT * FROM timeline_stages WHERE ServiceReferralId IS NOT NULL)
SELECT ServiceReferralId AS id_visitation_referral, OrganizationId AS id_organization,
       max(CASE WHEN StageTypeId = 8 THEN timestamp END) AS dt_provider_accepted,
       max(CASE WHEN StageTypeId = 12 THEN timestamp END) AS dt_provider_rejected,
       min(CASE WHEN StageTypeId = 9 THEN date END) AS dt_first_scheduling_confirmation,
       max(CASE WHEN StageTypeId = 9 THEN date END) AS dt_latest_scheduling_confirmation,
       min(CASE WHEN StageTypeId = 10 THEN timestamp END) AS dt_first_visit_scheduled,
       min(CASE WHEN StageTypeId = 11 THEN timestamp END) AS dt_provider_resolved,
       nullif(count(CASE WHEN StageTypeId = 10 THEN 1 END), 0) AS schedule_attempt_count
FROM s
GROUP BY ServiceReferralId, OrganizationId
