-- Promised-unique keys held by several rows, and referrals with several live current versions.
WITH
o AS (SELECT id AS k, count(*) AS n FROM organizations WHERE id IS NOT NULL GROUP BY 1),
o1 AS (SELECT id AS k, count(*) AS n FROM (SELECT DISTINCT * FROM organizations) WHERE id IS NOT NULL GROUP BY 1),
sr AS (SELECT versionId AS k, count(*) AS n FROM service_referrals WHERE versionId IS NOT NULL GROUP BY 1),
sr1 AS (SELECT versionId AS k, count(*) AS n FROM (SELECT DISTINCT * FROM service_referrals) WHERE versionId IS NOT NULL GROUP BY 1),
ts AS (SELECT id AS k, count(*) AS n FROM timeline_stages WHERE id IS NOT NULL GROUP BY 1),
ts1 AS (SELECT id AS k, count(*) AS n FROM (SELECT DISTINCT * FROM timeline_stages) WHERE id IS NOT NULL GROUP BY 1),
vr AS (SELECT versionId AS k, count(*) AS n FROM visit_reports WHERE versionId IS NOT NULL GROUP BY 1),
vr1 AS (SELECT versionId AS k, count(*) AS n FROM (SELECT DISTINCT * FROM visit_reports) WHERE versionId IS NOT NULL GROUP BY 1),
ir AS (SELECT id AS k, count(*) AS n FROM incident_reports WHERE id IS NOT NULL GROUP BY 1),
ir1 AS (SELECT id AS k, count(*) AS n FROM (SELECT DISTINCT * FROM incident_reports) WHERE id IS NOT NULL GROUP BY 1),
ip AS (SELECT id AS k, count(*) AS n FROM incident_parties WHERE id IS NOT NULL GROUP BY 1),
ip1 AS (SELECT id AS k, count(*) AS n FROM (SELECT DISTINCT * FROM incident_parties) WHERE id IS NOT NULL GROUP BY 1),
oc AS (SELECT contractedOrganizationId AS k, count(*) AS n FROM organization_contracts
       WHERE contractOwnerId = 21 AND contractedOrganizationId IS NOT NULL GROUP BY 1),
oc1 AS (SELECT contractedOrganizationId AS k, count(*) AS n FROM (SELECT DISTINCT * FROM organization_contracts
        WHERE contractOwnerId = 21) WHERE contractedOrganizationId IS NOT NULL GROUP BY 1)
SELECT 'organizations' AS table_name, CAST(a.k AS VARCHAR) AS key_value, a.n AS copies, b.n = 1 AS identical FROM o a JOIN o1 b USING (k) WHERE a.n > 1
UNION ALL SELECT 'service_referrals', CAST(a.k AS VARCHAR), a.n, b.n = 1 FROM sr a JOIN sr1 b USING (k) WHERE a.n > 1
UNION ALL SELECT 'timeline_stages', CAST(a.k AS VARCHAR), a.n, b.n = 1 FROM ts a JOIN ts1 b USING (k) WHERE a.n > 1
UNION ALL SELECT 'visit_reports', CAST(a.k AS VARCHAR), a.n, b.n = 1 FROM vr a JOIN vr1 b USING (k) WHERE a.n > 1
UNION ALL SELECT 'incident_reports', CAST(a.k AS VARCHAR), a.n, b.n = 1 FROM ir a JOIN ir1 b USING (k) WHERE a.n > 1
UNION ALL SELECT 'incident_parties', CAST(a.k AS VARCHAR), a.n, b.n = 1 FROM ip a JOIN ip1 b USING (k) WHERE a.n > 1
UNION ALL SELECT 'organization_contracts', CAST(a.k AS VARCHAR), a.n, b.n = 1 FROM oc a JOIN oc1 b USING (k) WHERE a.n > 1
UNION ALL SELECT 'service_referrals.current', CAST(id AS VARCHAR), count(*), false
          FROM service_referrals WHERE isCurrentVersion AND deletedAt IS NULL AND id IS NOT NULL
          GROUP BY id HAVING count(*) > 1
