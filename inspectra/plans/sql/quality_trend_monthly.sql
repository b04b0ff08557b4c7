-- uses: fct_inspection_lot_lifecycle, dim_inspection_lot
SELECT s.month, coalesce(a.lots, 0)::BIGINT AS lots, coalesce(a.accepted, 0)::BIGINT AS accepted_lots,
  coalesce(a.decided, 0)::BIGINT AS decided_lots,
  CASE WHEN coalesce(a.decided, 0) > 0 THEN a.accepted::DOUBLE / a.decided END AS first_pass_yield,
  coalesce(a.defects, 0)::BIGINT AS defect_quantity, coalesce(a.inspected, 0)::BIGINT AS inspected_quantity,
  CASE WHEN coalesce(a.inspected, 0) > 0 THEN coalesce(a.defects, 0)::DOUBLE * 1000000 / a.inspected END AS defect_ppm
FROM (SELECT DISTINCT date_trunc('month', d)::DATE AS month
      FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) g(d)) s
LEFT JOIN (SELECT date_trunc('month', f.created_date)::DATE AS month, count(*) AS lots,
             count(*) FILTER (WHERE f.is_accepted) AS accepted, count(*) FILTER (WHERE f.is_accepted OR f.is_rejected) AS decided,
             sum(f.total_defect_quantity) AS defects, sum(d.lot_quantity) AS inspected
           FROM fct_inspection_lot_lifecycle f JOIN dim_inspection_lot d ON f.inspection_lot_number = d.inspection_lot_number
           GROUP BY 1) a ON s.month = a.month
