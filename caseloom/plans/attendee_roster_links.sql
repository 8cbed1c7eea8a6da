-- Attendees of live report versions with the roster person of the same referral and names, and
-- whether the roster role equals the attendee's relationship.
WITH live AS (
  SELECT * FROM service_referrals WHERE isCurrentVersion AND deletedAt IS NULL
), kids AS (
  SELECT id, unnest(CAST(childDetails AS JSON[])) AS e FROM live
  WHERE json_valid(childDetails) AND json_type(childDetails) = 'ARRAY'
), adults AS (
  SELECT id, unnest(CAST(parentGuardianDetails AS JSON[])) AS e FROM live
  WHERE json_valid(parentGuardianDetails) AND json_type(parentGuardianDetails) = 'ARRAY'
), roster AS (
  SELECT DISTINCT id AS ref, e->>'childFamlinkPersonID' AS person, e->>'childFirstName' AS first_name,
         e->>'childLastName' AS last_name, 'Child' AS role FROM kids
  UNION
  SELECT DISTINCT id, e->>'parentGuardianId', e->>'parentGuardianFirstName', e->>'parentGuardianLastName', 'Parent'
  FROM adults
), reports AS (
  SELECT DISTINCT * FROM visit_reports WHERE isCurrentVersion AND deletedAt IS NULL
), att AS (
  SELECT DISTINCT id, versionId, serviceReferralId, e->>'attendeeFirstName' AS first_name,
         e->>'attendeeLastName' AS last_name, e->>'attendeeRelationship' AS relationship
  FROM (SELECT *, unnest(CAST(visitAttendees AS JSON[])) AS e FROM reports
        WHERE json_valid(visitAttendees) AND json_type(visitAttendees) = 'ARRAY')
)
SELECT DISTINCT a.id AS id_visit_report, a.versionId AS version_id, a.serviceReferralId AS id_visitation_referral,
       a.first_name, a.last_name, a.relationship, r.person AS id_person, r.role AS roster_role,
       coalesce(r.role = a.relationship, false) AS same_role
FROM att a LEFT JOIN roster r
  ON a.serviceReferralId = r.ref AND a.first_name = r.first_name AND a.last_name = r.last_name
