-- uses: fct_inspection_lot_lifecycle
SELECT date_trunc('month', created_date)::DATE AS created_month, lot_status,
  count(*) FILTER (WHERE is_accepted OR is_rejected)::BIGINT AS decided_lots
FROM fct_inspection_lot_lifecycle GROUP BY 1, 2
