-- Referral ids none of whose versions is owned by a tenant organization.
SELECT DISTINCT id FROM service_referrals
WHERE id NOT IN (
  SELECT id FROM service_referrals
  WHERE organizationId IN (SELECT contractedOrganizationId FROM organization_contracts
                           WHERE contractOwnerId = 21)
    AND id IS NOT NULL)
