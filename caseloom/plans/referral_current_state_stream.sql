-- Referrals whose highest-versionId version is current and undeleted, with that version's columns.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY versionId DESC) AS rn
  FROM service_referrals WHERE id IS NOT NULL
)
SELECT id, versionId AS version_id, organizationId AS organization_id,
       routingOrganizationId AS routing_organization_id, formVersion AS form_version,
       referralState AS referral_state, startDate AS start_date, endDate AS end_date,
       updatedAt AS updated_at
FROM ranked
WHERE rn = 1 AND isCurrentVersion AND deletedAt IS NULL
