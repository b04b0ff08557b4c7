-- uses: fct_inspection_lot_lifecycle
SELECT material_number, created_month, accepted_lots, decided_lots,
  CASE WHEN decided_lots > 0 THEN accepted_lots::DOUBLE / decided_lots END AS first_pass_yield
FROM (SELECT material_number, date_trunc('month', created_date)::DATE AS created_month,
        count(*) FILTER (WHERE is_accepted)::BIGINT AS accepted_lots,
        count(*) FILTER (WHERE is_accepted OR is_rejected)::BIGINT AS decided_lots
      FROM fct_inspection_lot_lifecycle GROUP BY 1, 2)
