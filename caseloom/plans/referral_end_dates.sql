-- Earliest of the valid Resolved stage date (UTC), the end date and start (or creation) + 180 days.
WITH live AS (
  SELECT * FROM service_referrals
  WHERE isCurrentVersion AND deletedAt IS NULL AND formVersion = 'Ingested'
), s AS (
  SELECT DISTINCT t.*, st.defaultOrder, st.name AS type_name
  FROM timeline_stages t JOIN stage_types st ON t.StageTypeId = st.id
  WHERE t.deletedAt IS NULL
), starts AS (
  SELECT ServiceReferralId AS id, max(id) AS start_id FROM s
  WHERE defaultOrder = 1 AND NOT isEdit GROUP BY 1
), res AS (
  SELECT s.ServiceReferralId AS id, min(s.timestamp) AS resolved_at
  FROM s LEFT JOIN starts ON s.ServiceReferralId = starts.id
  WHERE s.type_name = 'Resolved' AND (starts.start_id IS NULL OR s.id >= starts.start_id)
  GROUP BY 1
), j AS (
  SELECT l.id, l.endDate, l.startDate, l.createdAt,
         CASE WHEN coalesce(l.referralState <> 'Reopened', true)
              THEN CAST(timezone('UTC', r.resolved_at) AS DATE) END AS stage_date
  FROM live l LEFT JOIN res r ON l.id = r.id
)
SELECT id AS id_visitation_referral, stage_date AS dt_resolved_stage, endDate AS dt_end,
       least(stage_date, endDate,
             CAST(coalesce(startDate, CAST(timezone('UTC', createdAt) AS DATE)) + INTERVAL 180 DAY AS DATE)) AS dt_referral_resolved
FROM j
