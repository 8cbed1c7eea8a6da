-- Referral ids with at least one soft-deleted version.
SELECT id, count(*) AS versions, count(deletedAt) AS deleted_versions,
       min(deletedAt) AS dt_first_deleted
FROM service_referrals
GROUP BY id
HAVING count(deletedAt) > 0
