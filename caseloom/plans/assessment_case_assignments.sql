-- Latest assignment per case, NULL when any form lacks it; -1 is none; epoch ms to timestamp.
WITH g AS (
  SELECT caseId,
         CASE WHEN count(assignment1) = count(*) THEN max(assignment1) END AS a1,
         CASE WHEN count(assignment2) = count(*) THEN max(assignment2) END AS a2,
         CASE WHEN count(assignment3) = count(*) THEN max(assignment3) END AS a3
  FROM cansforms GROUP BY caseId
)
SELECT caseId AS id_case,
       CASE WHEN a1 <> -1 THEN TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(a1 * 1000) END AS dt_fpc,
       CASE WHEN a2 <> -1 THEN TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(a2 * 1000) END AS dt_trans,
       CASE WHEN a3 <> -1 THEN TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(a3 * 1000) END AS dt_eoi
FROM g
