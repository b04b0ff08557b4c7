-- uses: fct_inspection_lot_lifecycle
SELECT created_date, count(*) FILTER (WHERE is_accepted)::BIGINT AS accepted_lots
FROM fct_inspection_lot_lifecycle GROUP BY created_date
