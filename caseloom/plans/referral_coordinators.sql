-- Users on the latest-created Received (7) stage per (referral, organization), ties kept.
WITH s AS (SELECT DISTINCT * FROM timeline_stages
           WHERE ServiceReferralId IS NOT NULL AND StageTypeId = 7),
l AS (SELECT *, max(createdAt) OVER (PARTITION BY ServiceReferralId, OrganizationId) AS latest FROM s)
SELECT DISTINCT l.ServiceReferralId AS id_visitation_referral, l.OrganizationId AS id_organization,
       l.UserId AS id_visit_coordinator,
       coalesce(u.lastName, '') || ', ' || coalesce(u.firstName, '') AS visit_coordinator_name
FROM l JOIN staff_users u ON l.UserId = u.id
WHERE l.createdAt = l.latest
