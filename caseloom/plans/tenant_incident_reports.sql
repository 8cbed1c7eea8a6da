-- Incidents whose referral is not excluded.
WITH excluded AS (
  SELECT DISTINCT id FROM service_referrals
  WHERE id NOT IN (SELECT id FROM service_referrals
                   WHERE organizationId IN (SELECT contractedOrganizationId FROM organization_contracts
                                            WHERE contractOwnerId = 21))
)
SELECT id, serviceReferralId AS service_referral_id, date, approvedAt AS approved_at,
       approvedById AS approved_by_id, submittedById AS submitted_by_id, deletedAt AS deleted_at
FROM incident_reports
WHERE serviceReferralId NOT IN (SELECT id FROM excluded)
