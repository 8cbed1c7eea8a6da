-- Parties of the tenant incidents.
WITH excluded AS (
  SELECT DISTINCT id FROM service_referrals
  WHERE id NOT IN (SELECT id FROM service_referrals
                   WHERE organizationId IN (SELECT contractedOrganizationId FROM organization_contracts
                                            WHERE contractOwnerId = 21))
), incidents AS (
  SELECT id FROM incident_reports WHERE serviceReferralId NOT IN (SELECT id FROM excluded)
)
SELECT id, unusualIncidentReportId AS incident_report_id, firstName AS first_name,
       lastName AS last_name, birthDate AS birth_date, involvedPartyTypeId AS party_type_id,
       otherInvolvedPartyType AS other_party_type, deletedAt AS deleted_at
FROM incident_parties
WHERE unusualIncidentReportId IN (SELECT id FROM incidents)
