-- Ownership intervals of non-deleted ingested versions; as_of is 2025-01-01 UTC.
WITH p AS (
  SELECT id, organizationId AS organization_id, min(versionCreatedAt) AS dt_start
  FROM service_referrals
  WHERE formVersion = 'Ingested' AND deletedAt IS NULL
  GROUP BY 1, 2
)
SELECT id, organization_id, dt_start,
       coalesce(lead(dt_start) OVER (PARTITION BY id ORDER BY dt_start, organization_id)
                - INTERVAL 1 MILLISECOND,
                TIMESTAMPTZ '2025-01-01 00:00:00+00') AS dt_end
FROM p
