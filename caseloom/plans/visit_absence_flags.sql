-- Whether any parent, or anyone, on the referral roster is missing from a live report's attendees.
WITH live AS (
  SELECT * FROM service_referrals
  WHERE isCurrentVersion AND deletedAt IS NULL AND formVersion = 'Ingested'
), kids AS (
  SELECT id, unnest(CAST(childDetails AS JSON[])) AS e FROM live
  WHERE json_valid(childDetails) AND json_type(childDetails) = 'ARRAY'
), adults AS (
  SELECT id, unnest(CAST(parentGuardianDetails AS JSON[])) AS e FROM live
  WHERE json_valid(parentGuardianDetails) AND json_type(parentGuardianDetails) = 'ARRAY'
), roster AS (
  SELECT id AS id_visitation_referral, e->>'childFamlinkPersonID' AS id_person,
         e->>'childFirstName' AS first_name, e->>'childLastName' AS last_name,
         'Child' AS role, 1 AS cd_role,
         CASE WHEN regexp_full_match(e->>'childOpd', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(e->>'childOpd', '%Y-%m-%d') AS DATE) END AS dt_opd
  FROM kids
  UNION
  SELECT id, e->>'parentGuardianId', e->>'parentGuardianFirstName', e->>'parentGuardianLastName',
         'Parent', 2, CAST(NULL AS DATE)
  FROM adults
), r AS (
  SELECT DISTINCT * FROM visit_reports WHERE isCurrentVersion AND deletedAt IS NULL
), named AS (
  SELECT * FROM roster WHERE first_name IS NOT NULL AND last_name IS NOT NULL
), att AS (
  SELECT versionId, e->>'attendeeFirstName' AS f, e->>'attendeeLastName' AS l,
         e->>'attendeeRelationship' AS rel
  FROM (SELECT versionId, unnest(CAST(visitAttendees AS JSON[])) AS e FROM r
        WHERE json_valid(visitAttendees) AND json_type(visitAttendees) = 'ARRAY')
), m AS (
  SELECT r.versionId, n.role,
         NOT EXISTS (SELECT 1 FROM att a WHERE a.versionId = r.versionId AND a.f = n.first_name
                     AND a.l = n.last_name AND a.rel = n.role) AS absent
  FROM r JOIN named n ON r.serviceReferralId = n.id_visitation_referral
), agg AS (
  SELECT versionId, bool_or(absent) AS any_absent, bool_or(absent AND role = 'Parent') AS parent_absent
  FROM m GROUP BY 1
)
SELECT r.id AS id_visit_report, r.versionId AS version_id,
       CASE WHEN r.reportType = 'Missed-no-show' OR coalesce(agg.parent_absent, false) THEN 1 ELSE 0 END AS fl_any_parent_missed,
       CASE WHEN r.reportType = 'Missed-no-show' OR coalesce(agg.any_absent, false) THEN 1 ELSE 0 END AS fl_any_missed
FROM r LEFT JOIN agg USING (versionId)
