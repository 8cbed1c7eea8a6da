-- Incidents of non-excluded referrals joined to live ingested tenant versions, the directory and both users.
WITH tenant_orgs AS (
  SELECT contractedOrganizationId AS id FROM organization_contracts WHERE contractOwnerId = 21
), excluded AS (
  SELECT DISTINCT id FROM service_referrals
  WHERE id NOT IN (SELECT id FROM service_referrals WHERE organizationId IN (SELECT id FROM tenant_orgs))
), inc AS (
  SELECT * FROM incident_reports WHERE serviceReferralId NOT IN (SELECT id FROM excluded)
), cur AS (
  SELECT * FROM service_referrals
  WHERE organizationId IN (SELECT id FROM tenant_orgs) AND isCurrentVersion AND deletedAt IS NULL
    AND formVersion = 'Ingested'
), dir AS (
  SELECT * FROM organizations WHERE id IN (SELECT id FROM tenant_orgs)
)
SELECT i.id AS id_incident_report, i.serviceReferralId AS id_visitation_referral,
       i.incidentNarrative AS incident_narrative, i.createdAt AS dt_reported, i.date AS dt_incident,
       c.dshsOffice AS office, c.organizationId AS id_provider, d.name AS provider_name,
       d.contactName AS provider_contact_name, d.phone AS provider_contact_phone,
       TRY_CAST(nullif(regexp_replace(split_part(d.famlinkId, '/', 1), '[^0-9]', '', 'g'), '') AS INTEGER) AS id_external_provider,
       coalesce(c.socialWorkerFirstName, '') || ' ' || coalesce(c.socialWorkerLastName, '') AS name_worker,
       c.caseNumber AS id_case,
       coalesce(c.caseDetailsFirstName, '') || ' ' || coalesce(c.caseDetailsLastName, '') AS case_name,
       coalesce(i.staffNotifiedFirstName, '') || ' ' || coalesce(i.staffNotifiedLastName, '') AS name_staff_reported_to,
       i.staffNotifiedPhone AS phone_staff_reported_to, i.staffNotifiedEmail AS email_staff_reported_to,
       i.staffNotifiedByMeans AS contact_method,
       coalesce(s.firstName, '') || ' ' || coalesce(s.lastName, '') AS submitted_by_name,
       coalesce(a.firstName, '') || ' ' || coalesce(a.lastName, '') AS approved_by_name,
       CAST(timezone('UTC', i.approvedAt) AS DATE) AS dt_approved
FROM inc i
JOIN cur c ON i.serviceReferralId = c.id
JOIN dir d ON c.organizationId = d.id
JOIN staff_users a ON i.approvedById = a.id
JOIN staff_users s ON i.submittedById = s.id
