-- uses: dim_inspection_lot
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)
), plants AS (
  SELECT DISTINCT plant FROM dim_inspection_lot
), lots AS (
  SELECT plant, lot_creation_date AS created, lot_quantity, is_decision_made AS made, usage_decision_date AS decided
  FROM dim_inspection_lot
)
SELECT p.plant, d.day,
  count(*) FILTER (l.created = d.day) AS created_lots,
  count(*) FILTER (l.made AND l.decided = d.day) AS decided_lots,
  count(*) FILTER (l.created <= d.day AND (NOT l.made OR l.decided > d.day)) AS open_lots,
  CAST(coalesce(sum(l.lot_quantity) FILTER (l.created <= d.day AND (NOT l.made OR l.decided > d.day)), 0) AS BIGINT) AS open_quantity,
  CAST(max(d.day - l.created) FILTER (l.created <= d.day AND (NOT l.made OR l.decided > d.day)) AS INTEGER) AS oldest_open_days
FROM plants p CROSS JOIN days d JOIN lots l ON l.plant IS NOT DISTINCT FROM p.plant
GROUP BY p.plant, d.day
