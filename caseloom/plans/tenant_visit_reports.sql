-- Report versions (copies once) whose referral is not excluded.
WITH excluded AS (
  SELECT DISTINCT id FROM service_referrals
  WHERE id NOT IN (SELECT id FROM service_referrals
                   WHERE organizationId IN (SELECT contractedOrganizationId FROM organization_contracts
                                            WHERE contractOwnerId = 21))
), reports AS (SELECT DISTINCT * FROM visit_reports)
SELECT versionId AS version_id, id, serviceReferralId AS service_referral_id,
       isCurrentVersion AS is_current_version, formVersion AS form_version, state,
       reportType AS report_type, date, deletedAt AS deleted_at
FROM reports
WHERE serviceReferralId NOT IN (SELECT id FROM excluded)
