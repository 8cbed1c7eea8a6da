-- Distinct regions (not 7, not NULL) on current ingested tenant referral versions.
WITH tenant_orgs AS (
  SELECT contractedOrganizationId AS id FROM organization_contracts WHERE contractOwnerId = 21
), pairs AS (
  SELECT DISTINCT organizationId, regionId FROM service_referrals
  WHERE organizationId IN (SELECT id FROM tenant_orgs) AND isCurrentVersion AND formVersion = 'Ingested'
    AND regionId IS NOT NULL AND regionId <> 7
)
SELECT organizationId AS id_provider, regionId AS cd_region, 'Region ' || CAST(regionId AS VARCHAR) AS region
FROM pairs
