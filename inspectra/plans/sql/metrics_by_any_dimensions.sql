-- uses: fct_inspection_lot_lifecycle
-- The four metrics for each of the 24 choices of grain and dimensions.
SELECT g AS time_grain,
  CASE g WHEN 'day' THEN created_date WHEN 'week' THEN date_trunc('week', created_date)::DATE WHEN 'month' THEN date_trunc('month', created_date)::DATE
    WHEN 'quarter' THEN date_trunc('quarter', created_date)::DATE WHEN 'year' THEN date_trunc('year', created_date)::DATE END AS period_start,
  s AS by_lot_status, CASE WHEN s THEN lot_status END AS lot_status, m AS by_material, CASE WHEN m THEN material_number END AS material_number,
  count(*) FILTER (is_accepted) AS accepted_lots, count(*) FILTER (is_accepted OR is_rejected) AS decided_lots,
  count(*) FILTER (is_accepted) / nullif(count(*) FILTER (is_accepted OR is_rejected), 0)::DOUBLE AS first_pass_yield,
  sum(total_defect_quantity)::BIGINT AS total_defect_quantity
FROM fct_inspection_lot_lifecycle, (VALUES ('none'), ('day'), ('week'), ('month'), ('quarter'), ('year')) AS a(g), (VALUES (true), (false)) AS b(s), (VALUES (true), (false)) AS c(m)
GROUP BY 1, 2, 3, 4, 5, 6
