-- Roster with parents who are also dated children on the referral recoded as children.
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
), kept AS (
  SELECT * FROM roster WHERE id_person IS NOT NULL AND id_person <> ''
), stats AS (
  SELECT id_visitation_referral, id_person, count(*) AS n,
         min(CASE WHEN role = 'Child' THEN dt_opd END) AS child_opd
  FROM kept GROUP BY 1, 2
)
SELECT DISTINCT k.id_visitation_referral, k.id_person, k.first_name, k.last_name,
       CASE WHEN k.role = 'Parent' AND s.n > 1 AND s.child_opd IS NOT NULL THEN 'Child' ELSE k.role END AS role,
       CASE WHEN k.role = 'Parent' AND s.n > 1 AND s.child_opd IS NOT NULL THEN 1 ELSE k.cd_role END AS cd_role,
       CASE WHEN k.role = 'Parent' AND s.n > 1 AND s.child_opd IS NOT NULL THEN s.child_opd ELSE k.dt_opd END AS dt_opd
FROM kept k JOIN stats s USING (id_visitation_referral, id_person)
