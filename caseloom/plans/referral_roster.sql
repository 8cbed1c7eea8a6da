-- Distinct children and parents of live ingested referral versions.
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
)
SELECT * FROM roster
