-- uses: fct_inspection_lot_lifecycle
SELECT material_number, date_trunc('month', created_date)::DATE AS created_month,
  sum(total_defect_quantity)::BIGINT AS total_defect_quantity
FROM fct_inspection_lot_lifecycle GROUP BY 1, 2
