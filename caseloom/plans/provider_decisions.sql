-- Later of the latest accept (8) and latest reject (12) per (referral, organization).
WITH s AS (SELECT DISTINCT * FROM timeline_stages WHERE ServiceReferralId IS NOT NULL),
p AS (
  SELECT ServiceReferralId AS id_visitation_referral, OrganizationId AS id_organization,
         max(CASE WHEN StageTypeId = 8 THEN timestamp END) AS a,
         max(CASE WHEN StageTypeId = 12 THEN timestamp END) AS r
  FROM s WHERE StageTypeId IN (8, 12)
  GROUP BY 1, 2
), c AS (
  SELECT *, CASE WHEN (a IS NULL AND r IS NOT NULL) OR r > a THEN 2
                 WHEN (a IS NOT NULL AND r IS NULL) OR a > r THEN 1 END AS cd
  FROM p
)
SELECT id_visitation_referral, id_organization, cd AS cd_provider_decision,
       CASE cd WHEN 1 THEN 'Accepted' WHEN 2 THEN 'Rejected' END AS provider_decision,
       CASE cd WHEN 1 THEN a WHEN 2 THEN r END AS dt_provider_decision
FROM c
