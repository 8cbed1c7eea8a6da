-- Distinct stages whose referral is not excluded (SQL NOT IN: NULL ids go unless the set is empty).
WITH excluded AS (
  SELECT DISTINCT id FROM service_referrals
  WHERE id NOT IN (SELECT id FROM service_referrals
                   WHERE organizationId IN (SELECT contractedOrganizationId FROM organization_contracts
                                            WHERE contractOwnerId = 21))
), stages AS (SELECT DISTINCT * FROM timeline_stages)
SELECT id, ServiceReferralId AS service_referral_id, OrganizationId AS organization_id,
       UserId AS user_id, StageTypeId AS stage_type_id, date, timestamp, isEdit AS is_edit,
       createdAt AS created_at, deletedAt AS deleted_at
FROM stages
WHERE ServiceReferralId NOT IN (SELECT id FROM excluded)
