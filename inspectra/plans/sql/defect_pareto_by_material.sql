-- uses: fct_quality_defect, dim_inspection_lot
SELECT material_number, quantity, CAST(row_number() OVER (ORDER BY quantity DESC, material_number ASC NULLS FIRST) AS BIGINT) AS rank,
  CASE WHEN total > 0 THEN quantity::DOUBLE / total END AS share,
  CASE WHEN total > 0 THEN (sum(quantity) OVER (ORDER BY quantity DESC, material_number ASC NULLS FIRST ROWS UNBOUNDED PRECEDING))::DOUBLE / total END AS cumulative_share
FROM (SELECT l.material_number, coalesce(sum(f.defect_quantity), 0)::BIGINT AS quantity, sum(coalesce(sum(f.defect_quantity), 0)) OVER () AS total
      FROM fct_quality_defect f JOIN dim_inspection_lot l ON f.inspection_lot_sid = l.inspection_lot_sid
      GROUP BY l.material_number)
