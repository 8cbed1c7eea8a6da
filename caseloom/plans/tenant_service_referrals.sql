-- Tenant-owned referral versions, six type flags and a rank counted after the tenant filter.
WITH kept AS (
  SELECT * FROM service_referrals
  WHERE organizationId IN (SELECT contractedOrganizationId FROM organization_contracts
                           WHERE contractOwnerId = 21)
)
SELECT versionId AS version_id, id, organizationId AS organization_id,
       isCurrentVersion AS is_current_version, deletedAt AS deleted_at,
       formVersion = 'Ingested' AS is_ingested,
       serviceType = 'Sibling' AS is_sibling_visit,
       serviceType = 'Parent / Child' AS is_parent_child_visit,
       serviceType = 'Transportation Only' AS is_transportation_only_visit,
       serviceType = 'Parent / Child with Transportation' AS is_parent_child_visit_with_transport,
       serviceType = 'Sibling with Transportation' AS is_sibling_visit_with_transport,
       CAST(row_number() OVER (PARTITION BY id ORDER BY versionId) AS INTEGER) AS version_rank
FROM kept
