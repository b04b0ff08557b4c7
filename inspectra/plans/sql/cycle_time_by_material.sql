-- uses: fct_inspection_lot_lifecycle
SELECT material_number, count(days_to_decision)::BIGINT AS decided_count,
  avg(days_to_decision)::DOUBLE AS avg_days_to_decision, min(days_to_decision)::INTEGER AS min_days_to_decision,
  max(days_to_decision)::INTEGER AS max_days_to_decision
FROM fct_inspection_lot_lifecycle GROUP BY material_number
